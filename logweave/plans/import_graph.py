"""Load exported RDF text back as typed nodes of every type, without a graph database."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.catalog import EDGE_PREDICATES, NODE_TYPES, TYPE_PREDICATE
from logweave.operators.validate import parse_int
from logweave.session import materialize
from logweave.sources.rdf import is_good, triple_of

# Columns of an imported node and their types; the predicate has the same name in camel case.
NODE_COLUMNS = (
    "user string, computer string, source_computer string, destination_computer string, resolved_computer string, "
    "computer_user string, source_computer_user string, destination_computer_user string, id string, login string, "
    "domain string, auth_type string, logon_type string, auth_orientation string, outcome string, process_name string, "
    "event_type string, source_port int, destination_port int, protocol string, packets int, bytes bigint, time int, "
    "start_time int, end_time bigint, duration int, occurrences int"
)


def predicate_of(column: str) -> str:
    """start_time and end_time hold `start` and `end`; source_port holds `sourcePort`."""
    if column in ("start_time", "end_time"):
        return column.removesuffix("_time")
    first, *rest = column.split("_")
    return first + "".join(word.capitalize() for word in rest)


def greatest(column: str) -> Column:
    """The greatest object of a node's predicate: a blank node for edges, else a literal's text."""
    name = predicate_of(column)
    value = "object_node" if name in EDGE_PREDICATES else "value"
    return F.max(F.when(F.col("predicate") == name, F.col(value))).alias(column)


def import_nodes(lines: DataFrame, out_dir: str) -> DataFrame:
    """One row per node of a known type in RDF `lines` (line_no, line), read from the table that is written.

    The text is parsed once. All properties of a node, of whatever type, come from one aggregation by its
    subject; repeated lines change nothing, and of several values the greatest is taken. `out_dir` gets the
    nodes, partitioned by type, and the malformed lines under `_rejects`.
    """
    out = out_dir.rstrip("/")
    good = is_good(F.col("line"))
    triple = F.when(good, F.struct(*triple_of(F.col("line")))).alias("triple")
    parsed = materialize(lines.select("line_no", F.when(~good, F.col("line")).alias("line"), triple), "parsed-rdf")
    parsed.where("triple is null").select("line_no", "line").write.mode("overwrite").parquet(f"{out}/_rejects")

    columns = [c.split() for c in NODE_COLUMNS.split(", ")]
    kind = F.max(F.when((F.col("predicate") == TYPE_PREDICATE) & F.col("value").isin(*NODE_TYPES), F.col("value")))
    nodes = parsed.where("triple is not null").select("triple.*").groupBy(F.col("subject").alias("node")).agg(
        kind.alias("node_type"), *[greatest(c) for c, _ in columns])
    typed = nodes.where("node_type is not null").select(
        "node", "node_type", *[F.col(c) if t == "string" else parse_int(c, t).alias(c) for c, t in columns])
    typed.write.mode("overwrite").partitionBy("node_type").parquet(f"{out}/nodes")
    return lines.sparkSession.read.schema(typed.schema).parquet(f"{out}/nodes").select(*typed.columns)
