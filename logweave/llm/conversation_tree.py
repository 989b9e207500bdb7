"""The prefix tree of conversations: which openings they share, how often, and what sharing them saves.

Conversations are sorted by their turns and cut into shards of bounded size at sampled splitters. Only
nodes on the path of a splitter can have members in two shards; their tree, the skeleton, is known to
all workers. A shard finishes every other node by itself, and the skeleton's nodes are put together from
what each shard found. A turn is moved as the digest of its path, so equal digests mean equal openings.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.texts import keep_share, small_side
from logweave.session import materialize

DRAWS_PER_SHARD = 8
IDS_IN_CHUNK = 1 << 16
ROOT = b""

PATHS = "id long, keys array<binary>, words array<long>"
NODES = (
    "key binary, parent binary, depth long, least long, parent_least long, n_convs long, n_children long, "
    "n_leaves long, words long, saved long, ends string, shard int, chunk int, part string"
)
RESULT = ("least", "depth", "parent_least", "n_convs", "n_children", "n_leaves", "saved", "ends")
Splitter = tuple[list[bytes], int]


def path_of(turns: list[dict] | None) -> tuple[list[bytes], list[int]]:
    """For each turn the digest of the conversation up to it, and the words of its text."""
    keys, words, last = [], [], ROOT
    for turn in turns or []:
        role, text = ((turn and turn[k] or "").encode() for k in ("role", "text"))
        last = hashlib.blake2b(b"%d:%b%b%b" % (len(role), role, last, text), digest_size=16).digest()
        keys.append(last)
        words.append(len(text.split()))
    return keys, words


def paths_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            paths = [path_of(turns) for turns in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                part.column(0), pa.array([k for k, _ in paths], pa.list_(pa.binary())), pa.array([w for _, w in paths], pa.list_(pa.int64())),
            ], ["id", "keys", "words"])


def sampled_splitters(paths: DataFrame, turns_in_shard: int) -> list[Splitter]:
    """The last (path, id) of every shard but the last one, from a sample that grows with the number of shards only."""
    size = F.size("keys") + 1
    total = paths.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(size), F.lit(0)).alias("turns")).first()
    shards = -(-total["turns"] // turns_in_shard)
    if shards < 2:
        return []
    drawn = paths.where(keep_share(F.col("id"), DRAWS_PER_SHARD * shards / total["rows"])).select("keys", "id", size.alias("size"))
    rows = sorted(([bytes(k) for k in r["keys"]], r["id"], r["size"]) for r in drawn.collect())
    step, seen, splitters = sum(r[2] for r in rows) / shards, 0, []
    for keys, key_id, turns in rows:
        seen += turns
        if seen >= step * (len(splitters) + 1) and len(splitters) < shards - 1:
            splitters.append((keys, key_id))
    return splitters


@dataclass
class Node:
    """An open node of the tree while the members that start with it pass by."""

    key: bytes
    words: int = 0
    least: int = 1 << 63
    convs: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: list[int] = field(default_factory=list)
    below: list[dict] = field(default_factory=list)  # finished children, which wait for this node's smallest member


def digest(ids: Iterable[str]) -> str:
    h = hashlib.sha256()
    for k, text in enumerate(ids):
        h.update(("," if k else "").encode() + text.encode())
    return h.hexdigest()


def finish_shard(rows: list[tuple[list[bytes], int, list[int]]], skeleton: frozenset[bytes], shard: int) -> list[dict]:
    """All nodes of a shard's conversations: finished ones ("node"), and parts of those of the skeleton.

    A part has the sums over what the shard finished below the node; the ids of members that end at it
    follow in order, in chunks ("ends").
    """
    out: list[dict] = []
    open_nodes = [Node(ROOT)]

    def close() -> None:
        node, parent = open_nodes.pop(), open_nodes[-1] if open_nodes else None
        shared = node.key in skeleton
        if not shared:
            node.leaves = node.leaves or 1
            node.saved += (node.convs - 1) * node.words
        record = {
            "key": node.key, "parent": parent and parent.key, "depth": len(open_nodes), "least": node.least, "n_convs": node.convs,
            "n_children": node.children, "n_leaves": node.leaves, "words": node.words, "saved": node.saved, "part": "shared" if shared else "node",
        }
        for child in node.below if not shared else ():
            child["parent_least"] = node.least
        if shared:
            for n, start in enumerate(range(0, len(node.ends), IDS_IN_CHUNK)):
                text = ",".join(map(str, node.ends[start : start + IDS_IN_CHUNK]))
                out.append({"key": node.key, "ends": text, "shard": shard, "chunk": n, "part": "ends"})
        else:
            record["ends"] = digest(map(str, node.ends))
        out.append(record)
        if parent:
            parent.convs += node.convs
            parent.least = min(parent.least, node.least)
            if not shared:
                parent.children += 1
                parent.leaves += node.leaves
                parent.saved += node.saved
                parent.below.append(record)

    for keys, conv, words in sorted(rows):
        while len(open_nodes) > len(keys) + 1 or len(open_nodes) > 1 and open_nodes[-1].key != keys[len(open_nodes) - 2]:
            close()
        for depth in range(len(open_nodes) - 1, len(keys)):
            open_nodes.append(Node(keys[depth], words[depth]))
        last = open_nodes[-1]
        last.convs += 1
        last.least = min(last.least, conv)
        last.ends.append(conv)
    while open_nodes:
        close()
    return out


def finish_skeleton(shared: list[dict]) -> list[dict]:
    """Whole nodes of the skeleton from the sums of their parts, children before parents."""
    nodes = {n["key"]: n for n in shared}
    for node in sorted(shared, key=lambda n: -n["depth"]):
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved"] += (node["n_convs"] - 1) * node["words"]
        if parent := nodes.get(node["parent"]):
            node["parent_least"] = parent["least"]
            parent["n_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved"] += node["saved"]
    return shared


def joined_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, digest) of chunks of ids that arrive sorted by key and place; one chunk is held at a time."""
    chunks = ((k, t) for b in batches for k, t in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True))
    for key, group in groupby(chunks, key=lambda c: c[0]):
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest(t for _, t in group)])], ["key", "digest"])


def conversation_tree(convs: DataFrame, id_col: str = "conv_id", turns_col: str = "turns", turns_in_shard: int = 100_000) -> DataFrame:
    """One row per node: a distinct sequence of the first `depth` turns of some conversation, from the empty one at 0.

    `convs` has a row per conversation; its turns are an array of structs with `role` and `text`, of which
    null counts as empty. A node is named by `least`, its smallest member, and `depth`; `parent_least` names
    its parent (null for the root). Members are the conversations that start with it (`n_convs`); `ends` is the
    SHA-256 of the ids of those that end there, ascending and joined by commas. `n_children` counts
    the next nodes, `n_leaves` the childless nodes at or below it, and `saved` the words at or below it that
    need to be read only once. Conversations without turns belong to the root. A repeated row is
    a member again; rows without an id are left out. Without conversations there are no nodes.
    """
    spark = convs.sparkSession
    turns = F.transform(convs[turns_col], lambda t: F.struct(t["role"].cast("string").alias("role"), t["text"].cast("string").alias("text")))
    rows = convs.select(convs[id_col].cast("long").alias("id"), turns.alias("turns")).where("id is not null")
    paths = materialize(rows.mapInArrow(paths_of, PATHS), "conversation-paths")
    splitters = sampled_splitters(paths, turns_in_shard)
    skeleton = frozenset([ROOT, *(k for keys, _ in splitters for k in keys)])

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            places = zip(b.column(1).to_pylist(), b.column(0).to_pylist(), strict=True)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array([bisect_left(splitters, p) for p in places], pa.int32())], [*b.schema.names, "shard"])

    def finish(shard: pa.Table) -> pa.Table:
        columns = (shard.column(c).to_pylist() for c in ("keys", "id", "words"))
        found = finish_shard([*zip(*columns, strict=True)], skeleton, shard.column("shard")[0].as_py())
        return pa.Table.from_pylist(found, node_schema)

    node_schema = pa.schema([
        (f.split()[0], {"binary": pa.binary(), "long": pa.int64(), "int": pa.int32(), "string": pa.string()}[f.split()[1]]) for f in NODES.split(", ")])
    dealt = paths.mapInArrow(deal, f"{PATHS}, shard int")
    found = materialize(dealt.groupBy("shard").applyInArrow(finish, NODES), "conversation-nodes")

    parts = found.where("part = 'shared'").groupBy("key").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("least").alias("least"), F.first("words").alias("words"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")])
    # As many rows as the splitters have turns: this driver has held them already.
    whole = finish_skeleton([{**r.asDict(), "parent_least": None} for r in parts.collect()])
    shared = spark.createDataFrame(whole, "key binary, least long, depth long, parent_least long, n_convs long, n_children long, n_leaves long, saved long")
    chunks = found.where("part = 'ends'").repartition("key").sortWithinPartitions("key", "shard", "chunk").select("key", "ends")
    digests = chunks.mapInArrow(joined_digests, "key binary, digest string")
    top = shared.join(digests, "key", "left").withColumn("ends", F.coalesce("digest", F.lit(digest([]))))

    finished = found.where("part = 'node'")
    parents = small_side(shared.select(F.col("key").alias("parent"), F.col("least").alias("shared_least")), 64)
    below = finished.join(parents, "parent", "left").withColumn("parent_least", F.coalesce("parent_least", "shared_least"))
    return below.select(*RESULT).unionAll(top.select(*RESULT))
