"""Column expressions over identifiers; all run JVM-side inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweave.catalog import USER_ID_SEPARATOR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_user_id(user_id, separator: str = USER_ID_SEPARATOR) -> tuple[Column, Column]:
    """Split a user id at its first separator into (login, domain).

    No separator gives two nulls; 'a@b@c' gives 'a' and 'b@c'; '@b' gives ''
    and 'b'. `separator` is a plain string, not a pattern.
    """
    c = _col(user_id)
    pos = F.instr(c, separator)
    has = pos > 0
    login = F.when(has, F.substring(c, F.lit(1), pos - 1))
    domain = F.when(has, F.substring(c, pos + len(separator), F.lit(1 << 30)))
    return login, domain


def day_of(time) -> Column:
    """Day number of a time in seconds: floor(time / 86400)."""
    return F.floor(_col(time) / 86400).cast("int")


def hour_of(time) -> Column:
    return F.floor(_col(time) / 3600).cast("int")


def length_prefixed(*cols) -> Column:
    """An injective string encoding of several string columns (for hashing tuples)."""
    parts = []
    for c in cols:
        c = _col(c)
        parts += [F.length(c).cast("string"), F.lit(":"), c]
    return F.concat(*parts)
