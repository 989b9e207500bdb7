"""Iterative graph algorithms over the computer network, as rounds of DataFrame joins.

Nodes are numbered densely in byte order of their names, so 'smallest id by
bytes' is 'smallest number'. Edges are deduplicated with a partial aggregate
before any round, so a computer receiving a tenth of all authentications adds
one edge per distinct partner, not one per row. Each round joins the edge
list with the small per-node state, aggregates per target and writes the new
state below the checkpoint root, so lineage stays one round deep and a lost
executor never replays earlier rounds. Rounds run until nothing changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.operators.keys import lookup_ids, union_all
from logweave.operators.numbering import Numbered, dense_ids
from logweave.session import materialize


def number_nodes(names: DataFrame, col: str = "name") -> Numbered:
    """Distinct non-null names numbered 1..n in byte order."""
    ids = names.where(F.col(col).isNotNull()).select(F.col(col).alias("name")).distinct()
    return dense_ids(ids, ["name"], name="graph-nodes", split_ties=False, size_cols=["name"])


def encode_edges(edges: DataFrame, nodes: Numbered, src: str = "src", dst: str = "dst") -> DataFrame:
    """Replace the two name columns of an edge table by node numbers `s` and `d`."""
    e = lookup_ids(edges, nodes.df, {src: "name"}, "node_id", "s", nodes.est_bytes)
    return lookup_ids(e, nodes.df, {dst: "name"}, "node_id", "d", nodes.est_bytes)


def _write_with_metrics(df: DataFrame, name: str, *metrics) -> tuple[DataFrame, dict]:
    """Materialize `df` and return it with metrics computed from the written (small) state."""
    stored = materialize(df, name)
    return stored, stored.agg(*metrics).first().asDict()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, label): the smallest node number in each node's undirected component.

    Min-label propagation: each round every node takes the smallest label
    among itself and its neighbours. `nodes` has column `node`; `edges` has
    `s`, `d` (both directions are considered).
    """
    und = union_all([edges.select("s", "d"), edges.select(F.col("d").alias("s"), F.col("s").alias("d"))])
    und = materialize(und.where(F.col("s") != F.col("d")).distinct(), "cc-edges")
    labels = materialize(nodes.select("node", F.col("node").alias("label")), "cc-labels")
    while True:
        offers = und.join(labels.select(F.col("node").alias("s"), F.col("label").alias("offer")), "s") \
            .groupBy(F.col("d").alias("node")).agg(F.min("offer").alias("offer"))
        new = labels.join(offers, "node", "left").select(
            "node", F.least("label", F.coalesce("offer", "label")).alias("label"),
            (F.coalesce("offer", "label") < F.col("label")).alias("_changed"))
        new, m = _write_with_metrics(new, "cc-labels", F.count_if("_changed").alias("changed"))
        labels = new.drop("_changed")
        if m["changed"] == 0:
            return labels


def bfs_hops(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """(node, hops): fewest directed edges from any source; sources have 0.

    `edges` has `s`, `d`; `sources` has `node`. Each round expands only the
    newest frontier and drops nodes already visited.
    """
    e = materialize(edges.select("s", "d").where(F.col("s") != F.col("d")).distinct(), "bfs-edges")
    visited = materialize(sources.select("node").distinct().withColumn("hops", F.lit(0)), "bfs-visited")
    frontier, hop = visited, 0
    while True:
        hop += 1
        nxt = (e.join(frontier.select(F.col("node").alias("s")), "s").select(F.col("d").alias("node")).distinct()
               .join(visited.select("node"), "node", "left_anti").withColumn("hops", F.lit(hop)))
        nxt, m = _write_with_metrics(nxt, "bfs-frontier", F.count(F.lit(1)).alias("n"))
        if m["n"] == 0:
            return visited
        visited = materialize(visited.unionByName(nxt), "bfs-visited")
        frontier = nxt


def earliest_arrival(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """(node, reached_time, hops) of time-respecting spread.

    `edges` has `s`, `d`, `t`: crossing at time t is possible once s is
    reached at a time <= t. `seeds` has `node`, `time` (reached at hop 0).
    Round k computes the earliest arrival using at most k steps; only nodes
    that improved in the last round are relaxed, and a node's hops is the
    round of its last improvement.
    """
    e = materialize(edges.select("s", "d", "t").where(F.col("s") != F.col("d")).distinct(), "spread-edges")
    state = materialize(seeds.groupBy("node").agg(F.min("time").alias("reached_time")).withColumn("hops", F.lit(0)),
                        "spread-state")
    frontier, k = state, 0
    while True:
        k += 1
        cand = (e.join(frontier.select(F.col("node").alias("s"), F.col("reached_time").alias("_r")), "s")
                .where(F.col("t") >= F.col("_r"))
                .groupBy(F.col("d").alias("node")).agg(F.min("t").alias("_cand")))
        joined = state.join(cand, "node", "full_outer")
        improved = F.col("_cand").isNotNull() & (F.col("reached_time").isNull() | (F.col("_cand") < F.col("reached_time")))
        new = joined.select(
            "node",
            F.when(improved, F.col("_cand")).otherwise(F.col("reached_time")).alias("reached_time"),
            F.when(improved, F.lit(k)).otherwise(F.col("hops")).alias("hops"),
            improved.alias("_improved"))
        new, m = _write_with_metrics(new, "spread-state", F.count_if("_improved").alias("improved"))
        if m["improved"] == 0:
            return new.drop("_improved")
        state = new.drop("_improved")
        frontier = new.where("_improved").drop("_improved")


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """(node, rank): stationary PageRank with dangling mass spread evenly; ranks sum to 1.

    Power iteration; each round writes the new ranks and reads the L1 change
    and the dangling mass from them. Iteration stops once the change bounds the
    per-node relative error by `tolerance` (contraction factor `damping`).
    """
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    e = materialize(edges.select("s", "d").where(F.col("s") != F.col("d")).distinct(), "pr-edges")
    out_deg = e.groupBy(F.col("s").alias("node")).agg(F.count(F.lit(1)).alias("_deg"))
    base = materialize(nodes.select("node").join(out_deg, "node", "left"), "pr-nodes")
    weighted = materialize(e.join(out_deg.withColumnRenamed("node", "s"), "s"), "pr-weighted")
    ranks = base.select("node", F.lit(1.0 / n).alias("rank"), "_deg")
    dangling = ranks.where(F.col("_deg").isNull()).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    # Stop when the bound damping/(1-damping) * L1 change falls below tolerance times the smallest rank.
    limit = tolerance * (1 - damping) / n * (1 - damping) / damping
    while True:
        contrib = (weighted.join(ranks.select(F.col("node").alias("s"), "rank"), "s")
                   .groupBy(F.col("d").alias("node")).agg(F.sum(F.col("rank") / F.col("_deg")).alias("_in")))
        new = ranks.join(contrib, "node", "left").select(
            "node", "_deg", F.col("rank").alias("_old"),
            (F.lit((1 - damping) / n) + F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) + F.lit(dangling / n)))
            .alias("rank"))
        new, m = _write_with_metrics(new, "pr-ranks", F.sum(F.abs(F.col("rank") - F.col("_old"))).alias("delta"),
                                 F.sum(F.when(F.col("_deg").isNull(), F.col("rank"))).alias("dangling"))
        ranks = new.drop("_old")
        dangling = float(m["dangling"] or 0.0)
        if float(m["delta"] or 0.0) <= limit:
            return ranks.select("node", "rank")


def label_propagation(memberships: DataFrame) -> DataFrame:
    """(item, label): communities of items that share members, on the bipartite member-item graph.

    `memberships` has `member`, `item` (numbers). Items start with their own number. In turn, members
    take the label most of their items have and items the label with the most votes of their members.
    A member's vote is split over its items, so one that is everywhere hardly counts, and one with a
    single item, which links nothing, has none. Ties go to the
    smaller label. Each change raises the summed votes of agreeing pairs, or keeps them and lowers a
    label, so labels can't alternate for ever and the rounds end when none changes.
    """
    pairs = memberships.select("member", "item").distinct()
    share = pairs.groupBy("member").agg(
        F.when(F.count(F.lit(1)) > 1, F.floor(F.lit(float(1 << 30)) / F.count(F.lit(1)))).otherwise(0).alias("vote"))
    pairs = materialize(pairs.join(share, "member"), "lpa-pairs")
    items = materialize(pairs.select("item").distinct().withColumn("label", F.col("item")), "lpa-items")
    members = pairs.select("member").distinct().withColumn("label", F.lit(None).cast("long"))

    def settle(labels: DataFrame, key: str, others: DataFrame, other: str) -> tuple[DataFrame, int]:
        votes = pairs.join(others.withColumnRenamed("label", "offer"), other).groupBy(key, "offer").agg(
            F.sum("vote").alias("votes"))
        votes = votes.join(labels, key)
        new = votes.groupBy(key).agg(
            F.max_by("offer", F.struct(F.col("votes"), -F.col("offer"))).alias("new"), F.first("label").alias("label"))
        new, m = _write_with_metrics(
            new.select(key, F.col("new").alias("label"), (~F.col("new").eqNullSafe(F.col("label"))).alias("_changed")),
            "lpa-labels", F.count_if("_changed").alias("changed"))
        return new.drop("_changed"), m["changed"]

    while True:
        members, _ = settle(members, "member", items, "item")
        items, changed = settle(items, "item", members, "member")
        if not changed:
            return items
