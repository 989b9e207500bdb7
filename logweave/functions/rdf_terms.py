"""RDF term formatting as native column expressions.

Blank nodes (`_:cu5`), predicates (`<time>`), quoted literals with escapes,
typed literals (`"5"^^<iri>`) and UTC dateTime literals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweave.catalog import XSD_DATETIME


def blank(prefix: str, id_col) -> Column:
    """Id column to blank node label, e.g. `_:cu5`."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.concat(F.lit("_:" + prefix), c.cast("string"))


def predicate(name: str) -> Column:
    return F.lit(f"<{name}>")


def escape_literal_text(c: Column) -> Column:
    """Escape backslash first, then double quote, line feed and carriage return."""
    c = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    c = F.replace(c, F.lit('"'), F.lit('\\"'))
    c = F.replace(c, F.lit("\n"), F.lit("\\n"))
    return F.replace(c, F.lit("\r"), F.lit("\\r"))


def literal(value, datatype: str | None = None) -> Column:
    """Value to a quoted literal, optionally tagged `^^<datatype>`; null stays null."""
    c = F.col(value) if isinstance(value, str) else value
    text = F.concat(F.lit('"'), escape_literal_text(c.cast("string")), F.lit('"'))
    if datatype:
        text = F.concat(text, F.lit(f"^^<{datatype}>"))
    return text


def datetime_literal(seconds, epoch_seconds: int = 0) -> Column:
    """Seconds after an epoch to `"YYYY-MM-DDTHH:MM:SSZ"^^<xsd:dateTime>`, always with seconds."""
    # A zone-free timestamp as text doesn't depend on the session's time zone, as date_format would.
    text = F.concat(F.replace(utc_instant(seconds, epoch_seconds).cast("string"), F.lit(" "), F.lit("T")), F.lit("Z"))
    return F.concat(F.lit('"'), text, F.lit(f'"^^<{XSD_DATETIME}>'))


def utc_instant(seconds, epoch_seconds: int = 0) -> Column:
    """Seconds after an epoch (itself seconds after 1970-01-01 UTC) as a UTC timestamp_ntz."""
    c = F.col(seconds) if isinstance(seconds, str) else seconds
    base = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", c.cast("long") + F.lit(epoch_seconds), base)


def rdf_line(s: Column, p: Column, o: Column) -> Column:
    """Triple to one N-Triples style line; any null term makes the line null."""
    return F.concat(s, F.lit(" "), p, F.lit(" "), o, F.lit(" ."))
