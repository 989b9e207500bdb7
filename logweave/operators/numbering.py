"""Id assignment: distributed dense numbering and shuffle-free unique ids."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.session import materialize

_POS_BITS = 33
_POS_MASK = (1 << _POS_BITS) - 1
# Equal rows are kept apart in runs of this many bits: a number that rarely changes takes no room in a shuffle.
_RUN_BITS = 12


@dataclass
class Numbered:
    """A numbered table plus its row count and an estimate of its size in bytes."""

    df: DataFrame
    rows: int
    est_bytes: int


def _order(cols) -> list[Column]:
    return [(F.col(c) if isinstance(c, str) else c).asc_nulls_first() for c in cols]


def dense_ids(
    df: DataFrame,
    order_by,
    id_col: str = "node_id",
    name: str = "numbered",
    split_ties: bool = True,
    size_cols=(),
    restore: Callable[[DataFrame], DataFrame] | None = None,
) -> Numbered:
    """Number rows 1..n without gaps in ascending order of `order_by`, nulls first.

    Strings compare by their UTF-8 bytes. The plan is distributed: a global
    sort range-partitions the rows, `monotonically_increasing_id` records each
    row's (partition, position), the sorted table is materialized below the
    checkpoint root, and each partition's offset is added from a table with one
    row per partition. With `split_ties` a tiebreak per run of rows is appended to the
    sort key so even a huge group of identical rows can be spread over many
    range partitions; such rows are interchangeable, so the numbering of any
    distinct row is unaffected. `size_cols` are string columns whose bytes are
    summed for a broadcast size estimate. `restore` is applied to the sorted
    rows before they are written, to undo what made them smaller for the sort.
    """
    spark = df.sparkSession
    keys = _order(order_by)
    base = df
    if split_ties:
        base = base.withColumn("_tie", F.shiftright(F.monotonically_increasing_id(), _RUN_BITS))
        keys.append(F.col("_tie").asc())
    ranked = base.orderBy(*keys).withColumn("_pos", F.monotonically_increasing_id())
    if split_ties:
        ranked = ranked.drop("_tie")
    # Dictionaries, which have no ties, stay larger: Spark judges by the size of files what it may broadcast.
    small = {"compression": "zstd", "parquet.writer.version": "v2"} if split_ties else {}
    stored = materialize(restore(ranked) if restore else ranked, name, **small)
    size_expr = F.lit(0).cast("long")
    for c in size_cols:
        size_expr = size_expr + F.coalesce(F.octet_length(c), F.lit(0)).cast("long")
    per_part = (
        stored.groupBy(F.shiftright("_pos", _POS_BITS).alias("_part"))
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(size_expr).alias("_bytes"))
        .collect()
    )
    # One small row per partition: cumulative offsets become a literal lookup.
    counts = {int(r["_part"]): int(r["_n"]) for r in per_part}
    total = sum(counts.values())
    est_bytes = sum(int(r["_bytes"] or 0) for r in per_part) + 48 * total
    offsets, run = [], 0
    for p in range(max(counts) + 1 if counts else 0):
        offsets.append(run)
        run += counts.get(p, 0)
    if offsets:
        offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]),
                              (F.shiftright("_pos", _POS_BITS) + 1).cast("int"))
    else:
        offset = F.lit(0).cast("long")
    out = stored.withColumn(
        id_col, offset + F.col("_pos").bitwiseAND(F.lit(_POS_MASK)) + F.lit(1)
    ).drop("_pos")
    cols = [id_col] + [c for c in out.columns if c != id_col]
    return Numbered(out.select(*cols), total, est_bytes)


def unique_ids(df: DataFrame, id_col: str = "node_id") -> DataFrame:
    """Unique, sparse ids with no shuffle; values depend on the partitioning."""
    return df.select(F.monotonically_increasing_id().alias(id_col), *df.columns)
