"""Incremental dictionaries: add a later batch of logs without renumbering known entities.

New keys are those of the batch absent from the stored dictionary (an
anti-join); they are numbered densely in byte order after the existing ids,
and the extended dictionary is written as a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.catalog import EXPORT_TYPES, NODE_TYPES
from logweave.functions.rdf_terms import rdf_line
from logweave.operators.keys import union_all
from logweave.operators.numbering import Numbered, dense_ids
from logweave.operators.triples import triples, type_triples
from logweave.plans.export import graph_export
from logweave.plans.graph import EventGraph, event_columns, other_computers
from logweave.session import materialize
from logweave.sources.logs import Logs, split_by_time


def extend_dictionary(existing: DataFrame, candidates: DataFrame, keys, existing_rows: int,
                      batch: int | None = None) -> DataFrame:
    """Existing (node_id, *keys) rows plus new keys of `candidates` numbered from existing_rows + 1.

    With `batch`, a `first_batch` column records the batch that introduced each key
    (existing rows keep theirs).
    """
    keys = list(keys)
    new = candidates.select(*keys).where(F.greatest(*[F.col(k).isNotNull() for k in keys])
                                         if len(keys) > 1 else F.col(keys[0]).isNotNull()).distinct()
    new = new.join(existing.select(*keys), [new[k].eqNullSafe(existing[k]) for k in keys], "left_anti")
    numbered = dense_ids(new, keys, name="dict-extension", split_ties=False).df.withColumn(
        "node_id", F.col("node_id") + F.lit(existing_rows))
    if batch is not None:
        numbered = numbered.withColumn("first_batch", F.lit(batch))
    return existing.unionByName(numbered)


def _offset_ids(df: DataFrame, order, offset: int, name: str) -> DataFrame:
    """Dense ids in `order`, numbered from offset + 1."""
    numbered = dense_ids(df, order, name=name).df
    return numbered.withColumn("node_id", F.col("node_id") + F.lit(offset))


def _measured(df: DataFrame, key_cols) -> Numbered:
    """A dictionary with its row count and size estimate, for size-checked broadcasts."""
    size = F.lit(48).cast("long")
    for c in key_cols:
        size = size + F.coalesce(F.octet_length(c), F.lit(0)).cast("long")
    r = df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(size), F.lit(0)).alias("b")).first()
    return Numbered(df, int(r["n"]), int(r["b"]))


def _append(new: DataFrame, folder: str, compressed: bool) -> None:
    """Append triples as new part files of an existing RDF folder."""
    lines = new.select(rdf_line(F.col("s"), F.col("p"), F.col("o")).alias("value"))
    writer = lines.write.mode("append")
    if compressed:
        writer = writer.option("compression", "gzip")
    writer.text(folder)


def incremental_export(logs: Logs, out_dir: str, cut: int, compressed: bool = True) -> DataFrame:
    """Export the rows before `cut`, then add the later rows to that export in place.

    New users, computers and logins are numbered after the existing ones in
    byte order; new auth, proc and dns rows become new nodes numbered after
    the existing ones; a collapsed flow or red-team row identical to an
    existing node raises that node's occurrences (its old `<occurrences>`
    line is replaced), otherwise it becomes a new node. New triples are
    appended as new part files; only the flow and red-team folders are
    rewritten, carrying every other old line over unchanged.
    Returns (node_type, new_nodes, updated_nodes, total_nodes).
    """
    spark = logs.auth.sparkSession
    out = out_dir.rstrip("/")
    first, second = split_by_time(logs, cut)
    g1 = EventGraph(first)
    base = {r["node_type"]: r["nodes"] for r in graph_export(g1, out, compressed=compressed).collect()}
    g2 = EventGraph(second)

    users = materialize(extend_dictionary(
        g1.user_ids.df.select("node_id", "id"),
        g2.pairs.where(F.col("user").isNotNull()).select(F.col("user").alias("id")), ["id"], g1.user_ids.rows),
        "inc-users")
    comp_candidates = union_all([g2.pairs.where(F.col("computer").isNotNull()).select(F.col("computer").alias("id")),
                                 other_computers(g2.logs)])
    computers = materialize(extend_dictionary(g1.computer_ids.df.select("node_id", "id"), comp_candidates, ["id"],
                                              g1.computer_ids.rows), "inc-computers")
    logins = materialize(extend_dictionary(
        g1.login_ids.df.select("node_id", "user", "computer"),
        g2.pairs.where(F.col("user").isNotNull() & F.col("computer").isNotNull()), ["user", "computer"],
        g1.login_ids.rows), "inc-logins")
    merged = EventGraph(second, dictionaries={
        "user_ids": _measured(users, ["id"]), "computer_ids": _measured(computers, ["id"]),
        "login_ids": _measured(logins, ["user", "computer"])})

    rows = []
    for node_type, old_rows in (("User", g1.user_ids.rows), ("Computer", g1.computer_ids.rows),
                                ("ComputerUser", g1.login_ids.rows)):
        new = merged.nodes(node_type).where(F.col("node_id") > old_rows)
        _append(triples(new, node_type), f"{out}/{NODE_TYPES[node_type].directory}", compressed)
        rows.append((node_type, new.count(), 0))

    for node_type in ("AuthEvent", "ProcessEvent", "DnsEvent"):
        new = merged.numbered_rows(node_type).withColumn("node_id", F.col("node_id") + F.lit(base[node_type]))
        merged.use_rows(node_type, new)
        _append(type_triples(merged, node_type), f"{out}/{NODE_TYPES[node_type].directory}", compressed)
        rows.append((node_type, new.count(), 0))

    for node_type in ("CompromiseEvent", "FlowDuration"):
        nt = NODE_TYPES[node_type]
        cols = [c for c in event_columns(node_type) if c != "occurrences"]
        old = g1.events(node_type).select(F.col("node_id").alias("_id"), *cols, F.col("occurrences").alias("_old"))
        fresh = merged.linked(node_type)
        met = materialize(fresh.join(old, [fresh[c].eqNullSafe(old[c]) for c in cols], "left").select(
            "_id", "_old", *[fresh[c] for c in cols], "occurrences"), f"inc-met-{nt.prefix}", compression="zstd")
        matched = met.where(F.col("_id").isNotNull()).select(
            F.col("_id").alias("node_id"), *cols,
            (F.coalesce("_old", F.lit(1)) + F.coalesce("occurrences", F.lit(1))).cast("int").alias("occurrences"))
        unmatched = met.where(F.col("_id").isNull()).select(*cols, "occurrences")
        new = _offset_ids(unmatched, list(nt.order), base[node_type], nt.prefix).select("node_id", *event_columns(node_type))
        folder = f"{out}/{nt.directory}"
        old_lines = materialize(spark.read.text(folder), f"inc-lines-{nt.prefix}", compression="zstd")
        updated = matched.select(F.concat(F.lit(f"_:{nt.prefix}"), F.col("node_id").cast("string")).alias("_s"))
        kept = old_lines.join(updated, (F.substring_index("value", " ", 1) == F.col("_s"))
                              & (F.split("value", " ", 3)[1] == "<occurrences>"), "left_anti")
        replacement = triples(matched, node_type,
                              only_props=("occurrences",)).where(F.col("p") == "<occurrences>")
        added = triples(new, node_type).unionByName(replacement)
        lines = kept.unionByName(added.select(rdf_line(F.col("s"), F.col("p"), F.col("o")).alias("value")))
        writer = lines.write.mode("overwrite")
        if compressed:
            writer = writer.option("compression", "gzip")
        writer.text(folder)
        rows.append((node_type, new.count(), matched.count()))

    order = {t: i for i, t in enumerate(EXPORT_TYPES)}
    result = sorted(((t, n, u, base[t] + n) for t, n, u in rows), key=lambda r: order[r[0]])
    return spark.createDataFrame(result, "node_type string, new_nodes bigint, updated_nodes bigint, "
                                         "total_nodes bigint")
