"""Sharding by sampled splitters: ranges of text hashes with nearly equal bytes in each shard.

Keys are drawn with odds that grow with their rows' size, quantiles of the sample become splitters,
and every range is then measured over all rows. Overfull ranges are divided until none is left that
can be. Equal texts have neighbouring keys and stay together, unless they fill whole ranges.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.mixing import unit
from logweave.session import materialize

RANGES_PER_SHARD = 64
SAMPLE_PER_RANGE = 30
WHOLE_RANGES = 2  # copies of a text that fill no more ranges stay together
LOW_BITS = 31  # a key is the text's CRC-32 above 31 bits of the id's hash


def splitters(keys: np.ndarray, weights: np.ndarray, ranges: int) -> np.ndarray:
    """Keys that cut the weighted sample into `ranges` equal parts, moved to the start of a text's keys.

    Where over `WHOLE_RANGES` cuts fall into the keys of one text, it is a large group of copies: they stay inside.
    """
    if not len(keys):
        return np.zeros(0, np.int64)
    order = np.argsort(keys)
    reached = np.cumsum(weights[order])
    cuts = keys[order][np.searchsorted(reached, reached[-1] * np.arange(1, ranges) / ranges)]
    texts, at, times = np.unique(cuts >> LOW_BITS, return_inverse=True, return_counts=True)
    return np.unique(np.where(times[at] > WHOLE_RANGES, cuts, texts[at] << LOW_BITS))


def divided(cuts: np.ndarray, overfull: dict[int, int]) -> np.ndarray:
    """`cuts` and further ones, evenly spaced between texts, that divide each overfull range into so many parts."""
    edges = np.r_[0, cuts, (1 << 63) - 1]
    new = [int(edges[r]) + (int(edges[r + 1]) - int(edges[r])) * k // parts for r, parts in overfull.items() for k in range(1, parts)]
    return np.unique(np.r_[cuts, np.array(new, np.int64) >> LOW_BITS << LOW_BITS])


def range_of(key: Column, cuts: np.ndarray) -> Column:
    """Number of the range between `cuts` that holds the key."""

    @F.pandas_udf("int")
    def find(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, keys.to_numpy(), side="right").astype(np.int32))

    return find(key)


def shard_by_bytes(
    docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", row_bytes: int = 8, seed: int = 0
) -> DataFrame:
    """One row per row of `docs`: `size`, `text_crc32`, its `shard` and its `slot` there, without gaps from 0.

    A row's size is the UTF-8 bytes of its text plus `row_bytes`; null texts have none and share the CRC-32
    of the empty text. Shards differ by a few ranges of 1/64 shard, or by the largest row.
    """
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(data) + row_bytes).cast("long").alias("size"), F.crc32(data).alias("text_crc32"))
    low = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << LOW_BITS))
    rows = materialize(rows.withColumn("key", F.shiftleft("text_crc32", LOW_BITS) + low), "shard-keys")
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    ranges = shards * RANGES_PER_SHARD
    step = max(1.0, total / (ranges * SAMPLE_PER_RANGE))  # the sample has about total / step keys, however many rows
    sample = rows.where(unit(F.col("id"), seed + 1) < F.col("size") / step).select(
        "key", F.greatest("size", F.lit(step)).alias("weight")).toPandas()
    cuts = splitters(sample["key"].to_numpy(np.int64), sample["weight"].to_numpy(float), ranges)

    while True:
        measured = rows.groupBy(range_of(F.col("key"), cuts).alias("range")).agg(
            F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"),
            F.min("key").alias("first"), F.max("key").alias("last")).orderBy("range").toPandas()
        several_texts = measured["first"] // (1 << LOW_BITS) < measured["last"] // (1 << LOW_BITS)
        full = measured[(measured["bytes"] > 2.5 * total / ranges) & several_texts]
        refined = divided(cuts, {int(r): int(b * ranges // total) for r, b in zip(full["range"], full["bytes"], strict=True)})
        if len(refined) == len(cuts):
            break
        cuts = refined

    measured["bytes_before"] = measured["bytes"].cumsum() - measured["bytes"]
    measured["rows_before"] = measured["rows"].cumsum() - measured["rows"]
    starts = docs.sparkSession.createDataFrame(
        measured[["range", "bytes_before", "rows_before"]], "range int, bytes_before long, rows_before long")
    placed = rows.withColumn("range", range_of(F.col("key"), cuts)).join(F.broadcast(starts), "range")
    in_order = Window.partitionBy("range").orderBy("key", "id")
    of_text = Window.partitionBy("range", "text_crc32")
    before = F.col("bytes_before") + F.coalesce(F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = placed.withColumns({"_before": before, "_row": F.col("rows_before") + F.row_number().over(in_order) - 1})
    middle = F.min("_before").over(of_text) + F.sum("size").over(of_text) / 2
    placed = materialize(placed.withColumn(
        "shard", F.least(F.floor(middle * shards / F.lit(max(1, total))), F.lit(shards - 1)).cast("int")), "shard-rows")
    first = placed.groupBy("shard").agg(F.min("_row").alias("_first"))
    return placed.join(F.broadcast(first), "shard").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("_row") - F.col("_first")).alias("slot"))
