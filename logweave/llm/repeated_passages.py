"""Repeated passages found with a sparse suffix array over all documents.

Only suffixes that start at minimisers are kept: words whose following few hash lowest in their
neighbourhood, which are the same words wherever a passage is repeated. Each has a head, its first
words, and the windows of `LEAST_WORDS` words around the head. Sorted, suffixes with the same head and
windows are neighbours. Where only the heads are equal, the windows are grouped one by one, so every
passage of `LEAST_WORDS` words or more that occurs twice is found, however many texts share a part of it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.texts import map_texts, return_memory, small_side, worker_state
from logweave.session import materialize

LEAST_WORDS = 50
WINDOW = 9  # one suffix is kept among so many neighbours
GRAM = 5
HEAD = LEAST_WORDS - WINDOW + 1  # a match of LEAST_WORDS holds a kept suffix and so many of its words
SIDE = WINDOW - 1  # how many words before a head its first window starts
MOST_KNOWN = 300_000  # words whose hashes a worker keeps
BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 2**64)

_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def word_codes(words: list[bytes]) -> np.ndarray:
    """64-bit hashes of words, the same on every worker."""
    known: dict[bytes, int] = worker_state("word codes", dict)
    if len(known) > MOST_KNOWN:
        known.clear()
    for w in set(words).difference(known):
        known[w] = xxhash.xxh3_64_intdigest(w)
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def span_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every `size` words in a row, by where they start."""
    n = len(codes)
    while len(_POWERS[0]) <= n:
        for k, b in enumerate((BASE, UNBASE)):
            more = _POWERS[k] * np.uint64(pow(b, len(_POWERS[k]), 2**64))
            _POWERS[k] = np.concatenate([_POWERS[k], more])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * _POWERS[0][:n], dtype=np.uint64)])
    h = (sums[size:] - sums[:-size]) * _POWERS[1][: n - size + 1]
    h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ h >> np.uint64(32)


def kept_suffixes(codes: np.ndarray) -> np.ndarray:
    """Where the kept suffixes start that have a whole head."""
    if len(codes) < LEAST_WORDS:
        return np.zeros(0, np.int64)
    grams = span_hashes(codes, GRAM)
    lowest = np.lib.stride_tricks.sliding_window_view(grams, WINDOW).argmin(1)
    starts = np.unique(lowest + np.arange(len(lowest)))
    starts = starts[starts <= len(codes) - HEAD]
    # Heads that lie in a run of one repeated word are alike; one in a window is enough.
    same = np.r_[False, grams[1:] == grams[:-1]]
    run_start = np.maximum.accumulate(np.where(same, 0, np.arange(len(grams))))
    inside = run_start[starts] == run_start[starts + HEAD - GRAM]
    return starts[~inside | ((starts - run_start[starts]) % WINDOW == 0)]


def suffix_rows(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, hashes of the heads, 32-bit hashes of the windows around each head; 0 where the text has none)."""
    codes = word_codes(text.encode().split())
    starts = kept_suffixes(codes)
    if not len(starts):
        return starts, np.zeros(0, np.uint64), np.zeros((0, WINDOW), np.uint32)
    windows = np.maximum(span_hashes(codes, LEAST_WORDS) >> np.uint64(32), np.uint64(1)).astype(np.uint32)
    windows = np.pad(windows, SIDE)
    return starts, span_hashes(codes, HEAD)[starts], windows[starts[:, None] + np.arange(WINDOW)]


PACKED = ["w0", "w1", "w2", "w3", "w4"]  # the hashes of the windows: two in each, the last one alone
COLUMNS = ["head", *PACKED, "id", "row", "start"]


def compare_sorted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matches of sorted suffixes with the first one that has the same head and windows, and windows left to compare.

    The latter have a `head` and no other place. They belong to the first suffixes of their kind whose
    head others share, and to those at both ends, which may go on in the neighbouring partitions.
    """
    first, listed = None, False  # the first suffix like the last one read, and whether its windows are out
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([first, table]).combine_chunks() if first else table
        head = table["head"].to_numpy()
        windows = window_hashes(table)
        new = np.r_[True, (head[1:] != head[:-1]) | (windows[1:] != windows[:-1]).any(1)]
        firsts = np.nonzero(new)[0]
        shared = head[firsts[1:]] == head[firsts[:-1]]
        wanted = np.r_[first is None, shared] | np.r_[shared, False]
        again = np.nonzero(~new)[0]
        yield matches(table, windows, again, firsts[np.cumsum(new)[again] - 1])
        yield single_windows(table, windows, firsts[wanted & ~np.r_[listed, np.zeros(len(firsts) - 1, bool)]])
        listed = bool(wanted[-1]) or (listed and len(firsts) == 1)
        first = table.slice(firsts[-1], 1)
    if first and not listed:
        yield single_windows(first, window_hashes(first), np.zeros(1, np.int64))
    return_memory()


def window_hashes(table: pa.Table) -> np.ndarray:
    """The hashes that `PACKED` columns hold, one row per suffix."""
    pairs = np.column_stack([table[c].to_numpy() for c in PACKED[:-1]])
    return np.column_stack([pairs.view(np.uint32), table[PACKED[-1]].to_numpy().view(np.uint32)])


def matches(table: pa.Table, windows: np.ndarray, at: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
    """The words that all windows of the suffixes `at` cover, which are those of the suffixes `other` too."""
    start, there = table["start"].to_numpy() - SIDE, windows[at] != 0
    left, right = there.argmax(1), SIDE - there[:, ::-1].argmax(1)
    return result_batch(table, at, start[at] + left, start[at] + right + LEAST_WORDS, {
        "other_id": table["id"].take(pa.array(other)), "other_row": table["row"].take(pa.array(other)),
        "other_from": pa.array(start[other] + left, pa.int32())})


def single_windows(table: pa.Table, windows: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """Each window of the suffixes `at` with its hash."""
    k, place = np.nonzero(windows[at])
    begin = table["start"].to_numpy()[at[k]] - SIDE + place
    return result_batch(table, at[k], begin, begin + LEAST_WORDS, {
        "head": table["head"].take(pa.array(at[k])), "window": pa.array(windows[at[k], place].view(np.int32))})


def result_batch(table: pa.Table, at: np.ndarray, begin: np.ndarray, end: np.ndarray, more: dict[str, pa.Array]) -> pa.RecordBatch:
    """One batch of the mixed result of `compare_sorted`; columns that are not in `more` are null."""
    kind = table.schema.field("id").type
    columns = {"id": table["id"].take(pa.array(at)), "row": table["row"].take(pa.array(at)),
               "from_word": pa.array(begin, pa.int32()), "to_word": pa.array(end, pa.int32())}
    for name, t in [("other_id", kind), ("other_row", pa.int64()), ("other_from", pa.int32()), ("head", pa.int64()), ("window", pa.int32())]:
        columns[name] = more.get(name, pa.nulls(len(at), t))
    return pa.table(columns).combine_chunks().to_batches()[0] if len(at) else pa.RecordBatch.from_pylist([], pa.table(columns).schema)


def passages_by_row(keyed: DataFrame) -> DataFrame:
    """`repeated_passages` of rows (id, row, text), where `row` tells apart rows with the same id."""
    kind = keyed.schema["id"].dataType.simpleString()

    def measure(texts: list[str | None]) -> list[pa.Array]:
        made = [suffix_rows(t or "") for t in texts]
        ends = np.r_[0, np.cumsum([len(m[0]) for m in made])].astype(np.int32)
        starts, heads, windows = (np.concatenate([m[k] for m in made]) for k in range(3))
        pairs = np.ascontiguousarray(windows[:, :-1]).view(np.int64)
        parts = [heads.view(np.int64), *pairs.T, np.ascontiguousarray(windows[:, -1]).view(np.int32), starts.astype(np.int32)]
        rows = pa.StructArray.from_arrays([pa.array(p) for p in parts], ["head", *PACKED, "start"])
        return [pa.ListArray.from_arrays(pa.array(ends), rows)]

    suffixes = map_texts(
        keyed, ["id", "row"], "text",
        "suffixes array<struct<head:bigint,w0:bigint,w1:bigint,w2:bigint,w3:bigint,w4:int,start:int>>", measure)
    suffixes = suffixes.select("id", "row", F.inline("suffixes")).select(*COLUMNS)
    schema = (f"id {kind}, row long, from_word int, to_word int, other_id {kind}, other_row long, other_from int, "
              "head long, window int")
    # The id and place in the key let one very common passage fill many partitions.
    found = materialize(
        suffixes.repartitionByRange(*COLUMNS).sortWithinPartitions(*COLUMNS).mapInArrow(compare_sorted, schema), "suffix-matches")

    place = F.struct("id", "row", "from_word")
    windows = found.where("head is not null").select("head", "window", "to_word", place.alias("place"))
    shared = windows.groupBy("head", "window").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    shared = small_side(materialize(shared.where("first <> last").drop("last"), "shared-windows"), 64)
    again = windows.join(shared, ["head", "window"]).where("place <> first").select(
        "place.*", "to_word", F.col("first.id").alias("other_id"), F.col("first.row").alias("other_row"),
        F.col("first.from_word").alias("other_from"))
    matched = found.where("head is null").drop("head", "window").unionByName(again)

    both = matched.select(F.inline(F.array(
        F.struct("id", "row", "from_word", "to_word", "other_id", F.lit(True).alias("repeats")),
        F.struct(F.col("other_id").alias("id"), F.col("other_row").alias("row"), F.col("other_from").alias("from_word"),
                 (F.col("other_from") + F.col("to_word") - F.col("from_word")).alias("to_word"),
                 F.col("id").alias("other_id"), F.lit(False).alias("repeats")))))
    both = both.groupBy("id", "row", "repeats", "from_word").agg(
        F.max("to_word").alias("to_word"), F.min("other_id").alias("other_id"))
    in_text = Window.partitionBy("id", "row", "repeats").orderBy("from_word")
    reached = F.max("to_word").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    apart = both.withColumn("_new", (F.coalesce(reached, F.lit(-1)) < F.col("from_word")).cast("int"))
    joined = apart.withColumn("_passage", F.sum("_new").over(in_text)).groupBy("id", "row", "repeats", "_passage")
    return joined.agg(
        F.min("from_word").alias("from_word"), F.max("to_word").alias("to_word"), F.min("other_id").alias("other_id"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per passage of `LEAST_WORDS` words or more that occurs more than once.

    `from_word` and `to_word` (exclusive) count white-space separated words of the text. `repeats` is
    true where an earlier occurrence exists, by id, then place: dropping all such passages leaves each
    text somewhere. It is false for passages that later ones repeat. `other_id` is a row with an equal
    passage. Neighbouring and overlapping matches are joined. Null and short texts have no rows; rows
    that share an id are searched as different documents.
    """
    keyed = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"))
    return passages_by_row(keyed).select(F.col("id").alias(id_col), "from_word", "to_word", "repeats", "other_id")


def without_words(text: str, spans: list[tuple[int, int]]) -> str:
    """`text` without the words in `spans` (sorted, apart) and the white space behind each of them."""
    data, kept, at, word = text.encode(), [], 0, 0
    for begin, end in spans:
        # Splitting off the first words leaves the rest as it is, with its white space.
        parts = data[at:].split(None, begin - word)
        start = len(data) - len(parts[-1]) if len(parts) > begin - word else len(data)
        rest = data[start:].split(None, end - begin)
        stop = len(data) - len(rest[-1]) if len(rest) > end - begin else len(data)
        kept.append(data[at:start])
        at, word = stop, end
    return b"".join([*kept, data[at:]]).decode()


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` without passages that an earlier document or place has; rows left without a word go.

    Rows that share an id, or have none, are different documents: of equal rows one stays whole.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else without_words(t, sorted((s["from_word"], s["to_word"]) for s in found))
                          for t, found in zip(texts, spans, strict=True)], dtype=object)

    # Written once, so that the search and the cut number the rows alike.
    rows = materialize(
        docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), F.monotonically_increasing_id().alias("row")), "repeat-rows")
    doc = rows["doc"]
    keyed = rows.select(doc[id_col].alias("id"), "row", doc[text_col].alias("text"))
    spans = passages_by_row(keyed).where("repeats").groupBy(F.col("row").alias("cut_row")).agg(
        F.collect_list(F.struct("from_word", "to_word")).alias("spans"))
    spans = small_side(materialize(spans, "repeat-spans"), 64)
    # Only texts with something to cut go to Python.
    text = F.when(spans["spans"].isNotNull(), doc[text_col])
    shorter = cut(text, F.coalesce(spans["spans"], F.array().cast("array<struct<from_word:int,to_word:int>>")))
    joined = rows.join(spans, rows["row"] == spans["cut_row"], "left").select("doc", shorter.alias("shorter"))
    kept = joined.where(F.col("shorter").isNull() | F.col("shorter").rlike(r"[^\x20\x09-\x0D]"))
    return kept.select(*[
        F.coalesce("shorter", F.col("doc")[c]).alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns])
