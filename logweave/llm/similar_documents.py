"""Links between documents with a Jaccard similarity of 0.8 or more, found by a chosen-path join.

Documents are sets of five-word shingles, drawn from by MinHash: equal values at one place of two
signatures are a shared token, as likely as the sets are similar. All documents start in one bucket.
Each bucket is split on two sampled places, again and again, until few documents share one. Small
buckets are compared in full. A similar pair survives a run with a known chance, so runs
are repeated until the target recall. Every link is then confirmed on the full sets.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.repeated_passages import span_hashes, word_codes
from logweave.llm.texts import map_texts, small_side
from logweave.operators.graph_algorithms import connected_components
from logweave.session import materialize

SHINGLE = 5
PLACES = 64
BRANCHES = 2
SMALL_BUCKET = 64
DEEPEST = 5
BLOCK = 512
_RANDOM = np.random.default_rng(7)
FACTORS = _RANDOM.integers(1, 2**63, PLACES, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of all runs of five words; a shorter text is one shingle, one without words has none."""
    codes = word_codes((text or "").encode().split())
    return np.unique(span_hashes(codes, min(SHINGLE, len(codes)))) if len(codes) else codes


def signature(hashes: np.ndarray) -> np.ndarray:
    """For each place, the lowest 32-bit hash of any shingle."""
    low = np.full(PLACES, 2**32 - 1, np.uint32)
    for start in range(0, len(hashes), 1024):
        mixed = hashes[start : start + 1024] * FACTORS[:, None]
        np.minimum(low, (mixed >> np.uint64(32)).astype(np.uint32).min(1), out=low)
    return low


def runs_for(recall: float, similarity: float) -> int:
    """Runs after which a pair of just this similarity has shared a bucket with chance `recall`."""
    survives = 1.0
    for _ in range(DEEPEST):
        survives = 1 - (1 - similarity * survives) ** BRANCHES
    return math.ceil(math.log(1 - recall) / math.log(1 - survives))


def chosen_buckets(sets: DataFrame, runs: int) -> DataFrame:
    """(bucket, id, n): buckets of two or more sets after all splits. `sets` has id and signature.

    A bucket is done when it is small, or when it has kept over half of the one above it: its sets are
    alike, so more splits would only repeat it.
    """
    places = sets.select("id", "signature", F.lit(1 << 62).alias("above"), F.explode(F.sequence(F.lit(1), F.lit(runs)).cast("array<bigint>")).alias("bucket"))
    done: list[DataFrame] = []
    for depth in range(1, DEEPEST + 1):
        branch = F.explode(F.sequence(F.lit(1), F.lit(BRANCHES))).alias("branch")
        place = F.pmod(F.xxhash64("bucket", "branch"), F.lit(PLACES)).cast("int")
        split = places.select("id", "signature", "above", "bucket", branch).select(
            "id", "above", F.xxhash64("bucket", "branch", F.substring("signature", place * 4 + 1, F.lit(4))).alias("bucket"))
        # Equal buckets of other branches and runs hold the same sets: one of each is enough.
        sizes = split.groupBy("bucket").agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("same")).where("n > 1")
        sizes = sizes.groupBy("n", "same").agg(F.min("bucket").alias("bucket")).select("bucket", "n")
        shared = materialize(split.join(sizes, "bucket"), "path-buckets")
        whole = (F.col("n") <= SMALL_BUCKET) | (F.col("n") * 2 > F.col("above")) | F.lit(depth == DEEPEST)
        done.append(shared.where(whole).drop("above"))
        large = shared.where(~whole)
        if depth == DEEPEST or large.isEmpty():
            break
        places = large.select("id", "bucket", F.col("n").alias("above")).join(sets, "id")
    return reduce(DataFrame.unionByName, done)


def in_block_pairs(members: DataFrame, group: str) -> DataFrame:
    """Each row once for every pair of blocks of its group that it is in; `n` is the group's size.

    A group of any size is thereby compared in full by tasks of at most about two blocks of rows.
    """
    blocks = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("id", F.lit(1)), blocks)
    dealt = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return dealt.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("other", "n")


def linked_pairs(rows: pd.DataFrame, close: np.ndarray) -> np.ndarray:
    """`close` without pairs that another pair of blocks compares, and without the diagonal."""
    own = rows["own"].to_numpy()
    if rows["low"].iloc[0] != rows["high"].iloc[0]:
        close = close & (own[:, None] != own[None, :])
    np.fill_diagonal(close, False)
    return close


def forest(ids: np.ndarray, close: np.ndarray) -> pd.DataFrame:
    """Links (s, d) from the smallest id of all that `close` connects to the others, few and often the same."""
    todo, found = set(range(len(ids))), []
    while todo:
        group = reach = [todo.pop()]
        while reach:
            near = np.nonzero(close[reach].any(0))[0].tolist()
            reach = [j for j in near if j in todo]
            todo.difference_update(reach)
            group = group + reach
        first = min(ids[k] for k in group)
        found += [(first, ids[k]) for k in group if ids[k] != first]
    return pd.DataFrame(found, columns=["s", "d"], dtype="int64")


def likely_links(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links between sets of one pair of blocks whose signatures agree in a share of `least` places."""
    signs = np.frombuffer(b"".join(rows["signature"]), np.uint32).reshape(-1, PLACES)
    close = np.zeros((len(signs), len(signs)), np.int16)
    for k in range(PLACES):
        close += signs[:, k, None] == signs[None, :, k]
    return forest(rows["id"].to_numpy(), linked_pairs(rows, close >= least * PLACES))


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.nonzero(times > 1)[0]
    number = np.full(len(times), -1)
    number[common] = np.arange(len(common))
    used = number[place] >= 0
    rows, place = rows[used], number[place[used]]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, len(common), 4096):
        part = (place >= start) & (place < start + 4096)
        has = np.zeros((len(sets), 4096), np.float32)
        has[rows[part], place[part] - start] = 1
        shared += has @ has.T
    return shared


def confirmed_links(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """(s, d, links): how many documents each set of one pair of blocks is linked to, and connecting links."""
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
    shared, size = shared_shingles(sets), np.array([len(s) for s in sets], float)
    close = linked_pairs(rows, shared >= least * (size[:, None] + size[None, :] - shared) - 1e-6)
    counted = pd.DataFrame({"s": rows["id"], "d": rows["id"], "links": close @ rows["copies"].to_numpy()})
    return pd.concat([counted[counted["links"] > 0], forest(rows["id"].to_numpy(), close).assign(links=0)])


def components(links: DataFrame) -> DataFrame:
    """(id, label) of all ids in `links` (s, d); the label is the smallest id that they connect to."""
    nodes = links.select(F.explode(F.array("s", "d")).alias("node")).distinct()
    return connected_components(nodes, links).select(F.col("node").alias("id"), "label")


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.8, recall: float = 0.999
) -> DataFrame:
    """One row per row of `docs`: its class and how many other documents it is linked to.

    Two documents are linked if the Jaccard similarity of their five-word shingles is `least` or more;
    `class_id` is the smallest id that links lead to. Copies are compared once and count as links.
    Links of just `least` similarity are found with a chance of `recall` or more, closer ones more
    surely. Texts without words have no links. Ids are integers; a repeated id counts as copies.
    """

    def measure(texts: list[str | None]) -> list[pa.Array]:
        sets = [*map(shingles, texts)]
        return [
            pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
            pa.array([signature(s).tobytes() for s in sets], pa.binary())]

    keyed = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    marked = materialize(map_texts(keyed, ["id"], "text", "same binary, signature binary", measure), "shingle-sets")
    copies = materialize(marked.where("same is not null").groupBy("same").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")), "shingle-copies")
    sets = marked.join(copies, (marked["same"] == copies["same"]) & (marked["id"] == copies["first"])).select(
        "id", "signature").dropDuplicates(["id"])

    buckets = chosen_buckets(sets, runs_for(recall, least)).join(sets, "id")
    margin = 3.5 * math.sqrt(least * (1 - least) / PLACES)
    likely = in_block_pairs(buckets, "bucket").groupBy("bucket", "low", "high").applyInPandas(
        lambda rows: likely_links(rows, least - margin), "s long, d long")
    groups = components(materialize(likely.distinct(), "likely-links"))
    groups = groups.join(groups.groupBy("label").agg(F.count(F.lit(1)).alias("n")), "label")
    groups = materialize(groups.join(copies.select(F.col("first").alias("id"), "copies"), "id"), "likely-groups")

    texts = keyed.join(small_side(groups, 40), "id").dropDuplicates(["id"])
    full = map_texts(
        texts, ["id", "label", "n", "copies"], "text", "shingles binary",
        lambda found: [pa.array([shingles(t).tobytes() for t in found], pa.binary())])
    confirmed = materialize(in_block_pairs(full, "label").groupBy("label", "low", "high").applyInPandas(
        lambda rows: confirmed_links(rows, least), "s long, d long, links long"), "confirmed-links")
    classes = components(confirmed.select("s", "d"))
    counts = confirmed.groupBy(F.col("s").alias("id")).agg(F.sum("links").alias("links"))
    linked = copies.join(classes.join(counts, "id").withColumnRenamed("id", "first"), "first", "left")
    return marked.select("id", "same").join(linked, "same", "left").select(
        F.col("id").alias(id_col), F.coalesce("label", "first", "id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"))
