"""Checks and rebuilds over read-back triples: schema violations, typed nodes, statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.catalog import DECLARED_PREDICATES, EDGE_PREDICATES, INTEGER_PREDICATES, NODE_TYPES, TYPE_PREDICATE
from logweave.operators.keys import union_all

INT_TEXT = r"^-?[0-9]+\z"
# Columns whose values exceed what their kind of property says: interval ends past 32 bits, protocol names.
WIDER_COLUMNS = {"end_time": "bigint", "protocol": "string"}


def parse_int(text, kind: str = "int") -> F.Column:
    """An optional minus and digits within the range of `kind`, else null."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(INT_TEXT), c.try_cast(kind))


def schema_violations(good: DataFrame, bad: DataFrame) -> DataFrame:
    """(line_no, kind) for bad lines, undeclared predicates, mistyped values and dangling edges.

    Dangling edges are found with an anti-join of edge objects against typed
    subjects, which adaptive execution splits when one target is very popular.
    """
    p = F.col("predicate")
    declared = p.isin(*DECLARED_PREDICATES)
    is_edge = p.isin(*EDGE_PREDICATES)
    mistyped = (
        (is_edge & F.col("object_node").isNull())
        | (~is_edge & F.col("object_node").isNotNull())
        | (p.isin(*INTEGER_PREDICATES) & F.col("value").isNotNull() & ~F.col("value").rlike(INT_TEXT))
    )
    kinds = good.select(
        "line_no",
        F.explode(F.array(
            F.when(~declared, F.lit("undeclared_predicate")),
            F.when(mistyped, F.lit("mistyped_value")),
        )).alias("kind"),
    ).where(F.col("kind").isNotNull())
    typed = good.where(p == TYPE_PREDICATE).select(F.col("subject").alias("_typed")).distinct()
    edges = good.where(is_edge & F.col("object_node").isNotNull()).select("line_no", "object_node")
    dangling = (edges.join(typed, F.col("object_node") == F.col("_typed"), "left_anti")
                .select("line_no", F.lit("dangling_edge").alias("kind")))
    bad_lines = bad.select("line_no", F.lit("bad_line").alias("kind"))
    return union_all([bad_lines, kinds, dangling]).distinct()


def typed_nodes(good: DataFrame, node_type: str) -> DataFrame:
    """One row per subject typed `node_type`, one column per declared property.

    A single aggregation per subject: edges take the greatest object label,
    literals the greatest value; integers parse after that choice.
    """
    nt = NODE_TYPES[node_type]
    p = F.col("predicate")
    aggs = [F.max(F.when((p == TYPE_PREDICATE) & (F.col("value") == nt.name), F.lit(1))).alias("_is_type")]
    names = []
    for prop in nt.props:
        field = "object_node" if prop.kind == "edge" else "value"
        aggs.append(F.max(F.when(p == prop.predicate, F.col(field))).alias(prop.column))
        names.append(prop)
    grouped = good.groupBy("subject").agg(*aggs).where(F.col("_is_type") == 1)
    cols = [F.col("subject").alias("node")]
    for prop in names:
        c = F.col(prop.column)
        kind = WIDER_COLUMNS.get(prop.column, {"integer": "int", "long": "bigint"}.get(prop.kind, "string"))
        cols.append(c if kind == "string" else parse_int(c, kind).alias(prop.column))
    return grouped.select(*cols)


def graph_statistics(good: DataFrame) -> DataFrame:
    """Nodes and triples per type value: subjects with that type line, and their good lines."""
    per_subject = good.groupBy("subject").agg(F.count(F.lit(1)).alias("_lines"))
    types = good.where(F.col("predicate") == TYPE_PREDICATE).where(F.col("value").isNotNull()) \
        .select("subject", F.col("value").alias("node_type")).distinct()
    joined = types.join(per_subject, "subject")
    return joined.groupBy("node_type").agg(
        F.count(F.lit(1)).cast("long").alias("nodes"), F.sum("_lines").cast("long").alias("triples"))
