"""Node tables to triples, driven by the catalog.

One generator serves every node type: a node row becomes an array of
(predicate, object) structs - its type, one per edge and one per non-null
property - which is exploded and filtered. This stays inside whole-stage
codegen and reads each node table once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from logweave.catalog import NODE_TYPES, TYPE_PREDICATE
from logweave.functions.rdf_terms import blank, datetime_literal, literal, predicate, rdf_line


def _entries(node_type: str, typed: bool = False, datetime_epoch: int | None = None, only_props=None) -> list[tuple[Column, Column]]:
    """(predicate, object) of each line that a node of one type can have; the object is null where it has none."""
    nt = NODE_TYPES[node_type]
    entries = [(predicate(TYPE_PREDICATE), F.lit(f'"{nt.name}"'))]
    for prop in nt.props:
        if only_props is not None and prop.predicate not in only_props:
            continue
        if prop.kind == "edge":
            obj = blank(NODE_TYPES[prop.target].prefix, prop.column)
        elif datetime_epoch is not None and prop.predicate in ("time", "start", "end"):
            obj = datetime_literal(prop.column, datetime_epoch)
        else:
            obj = literal(prop.column, prop.datatype if typed else None)
        entries.append((predicate(prop.predicate), obj))
    return entries


def triples(nodes: DataFrame, node_type: str, typed: bool = False, datetime_epoch: int | None = None,
            only_props=None) -> DataFrame:
    """Triples (s, p, o) of the nodes of one type.

    typed: tag every literal except type names with its XML Schema datatype.
    datetime_epoch: when given, time/start/end objects become UTC dateTime
    literals that many seconds after 1970-01-01.
    only_props: restrict to these predicates (the type triple is always kept).
    """
    entries = [F.struct(p.alias("p"), o.alias("o")) for p, o in _entries(node_type, typed, datetime_epoch, only_props)]
    exploded = nodes.select(blank(NODE_TYPES[node_type].prefix, "node_id").alias("s"), F.explode(F.array(*entries)).alias("t"))
    return exploded.where(F.col("t.o").isNotNull()).select("s", F.col("t.p").alias("p"), F.col("t.o").alias("o"))


def node_texts(nodes: DataFrame, node_type: str) -> DataFrame:
    """The lines of `triples` as one text (`value`) for each node, which is faster to write than a row for each line."""
    subject = blank(NODE_TYPES[node_type].prefix, "node_id")
    return nodes.select(F.concat_ws("\n", *[rdf_line(subject, p, o) for p, o in _entries(node_type)]).alias("value"))


def type_triples(graph, node_type: str, typed: bool = False, datetime_epoch: int | None = None,
                 found: Observation | None = None) -> DataFrame:
    """Triples of all nodes of one type of a graph; `found` observes `node_counts` on the way.

    Events whose logins can't be broadcast give their own properties without being joined, and their edges from
    the links between events and logins.
    """
    nt = NODE_TYPES[node_type]
    apart = graph.links_apart(node_type)
    nodes = graph.own_properties(node_type) if apart else graph.nodes(node_type)
    if found is not None:
        nodes = nodes.observe(found, *node_counts(node_type))
    own = [prop.predicate for prop in nt.props if prop.kind != "edge"] if apart else None
    out = triples(nodes, node_type, typed, datetime_epoch, own)
    if not apart:
        return out
    return out.unionByName(graph.login_links(node_type).select(
        blank(nt.prefix, "node_id").alias("s"), F.concat(F.lit("<"), "edge", F.lit(">")).alias("p"),
        blank(NODE_TYPES["ComputerUser"].prefix, "login_id").alias("o")))


def graph_triples(graph, node_types, typed: bool = False, datetime_epoch: int | None = None) -> DataFrame:
    """Union of the triples of several node types of one graph."""
    graph.prepare(node_types)
    parts = [type_triples(graph, t, typed=typed, datetime_epoch=datetime_epoch) for t in node_types]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def node_counts(node_type: str) -> list[Column]:
    """Aggregates over a node table: `nodes`, and `triples`, which are the type line, edges and non-null properties.

    Every node has all edges of its type, so their columns may be missing.
    """
    props = NODE_TYPES[node_type].props
    per_node = F.lit(1 + sum(prop.kind == "edge" for prop in props))
    for prop in props:
        if prop.kind != "edge":
            per_node = per_node + F.when(F.col(prop.column).isNotNull(), 1).otherwise(0)
    return [F.count(F.lit(1)).alias("nodes"), F.coalesce(F.sum(per_node), F.lit(0)).alias("triples")]


def count_triples(nodes: DataFrame, node_type: str) -> tuple[int, int]:
    """(nodes, triples) of a node table in one aggregate."""
    row = nodes.agg(*node_counts(node_type)).first()
    return int(row["nodes"]), int(row["triples"])
