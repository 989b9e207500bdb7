"""Several text columns as one, which takes less room in a shuffle and sorts like them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_END, _ESCAPE, _FILLED = "\x00", "\x01", "\x02"


def pack_texts(*cols: str) -> Column:
    """One text for several: different for different values, and in their order by bytes, nulls first.

    A value is its text between a mark that it isn't null and an end character below all others.
    """
    parts = []
    for c in cols:
        text = F.replace(F.col(c), F.lit(_ESCAPE), F.lit(_ESCAPE + _FILLED))
        text = F.replace(text, F.lit(_END), F.lit(_ESCAPE + _ESCAPE))
        parts.append(F.coalesce(F.concat(F.lit(_FILLED), text), F.lit("")))
    return F.concat_ws(_END, *parts)


def unpack_texts(packed: str, names) -> list[Column]:
    """The columns that `pack_texts` made one of."""
    found = []
    for i, name in enumerate(names, 1):
        part = F.split_part(F.col(packed), F.lit(_END), F.lit(i))
        text = F.replace(F.substring(part, 2, 1 << 30), F.lit(_ESCAPE + _ESCAPE), F.lit(_END))
        found.append(F.when(part != "", F.replace(text, F.lit(_ESCAPE + _FILLED), F.lit(_ESCAPE))).alias(name))
    return found
