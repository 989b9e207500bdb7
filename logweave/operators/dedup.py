"""Duplicate handling: collapse identical rows with a repeat count, or keep them all."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_OF_A_TASK = 500_000


def collapse_duplicates(df: DataFrame, col: str = "occurrences") -> DataFrame:
    """One row per distinct row; `occurrences` is the copy count when above 1, else null.

    Nulls group as equal. The count is a partial aggregate, so a hot group
    is combined map-side before the shuffle.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return counted.withColumn(col, F.when(F.col("_n") > 1, F.col("_n").cast("int"))).drop("_n")


def keep_duplicates(df: DataFrame, col: str = "occurrences") -> DataFrame:
    """Keep every row and add a null `occurrences`, so both modes share one schema."""
    return df.withColumn(col, F.lit(None).cast("int"))


def row_digest(df: DataFrame) -> list[Column]:
    """Columns that stand for a whole row: which columns are null (bit i for the i-th), and 128 bits of hash.

    Equal rows have equal digests; different ones differ up to a chance of about n * n / 2^129 among n rows.
    Grouping by them takes a fraction of the memory that grouping by the row takes.
    """
    nulls = reduce(Column.bitwiseOR, [F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
                                      for i, c in enumerate(df.columns)])
    return [nulls.alias("_nulls"), F.xxhash64(*df.columns).alias("_hash"),
            F.xxhash64(F.lit("other half"), *df.columns).alias("_other")]


def equal_rows(df: DataFrame, *also: Column) -> DataFrame:
    """The digest of each distinct row, with columns that depend on the row alone, and its number of copies `_n`.

    Digests are shuffled before they are counted: most rows of a log are distinct, and counting them where they are
    read would hold a whole file split in memory to save little. A task gets about ROWS_OF_A_TASK of them.
    """
    digests = df.select(*row_digest(df), *also)
    return digests.repartition(max(2, df.count() // ROWS_OF_A_TASK + 1), "_hash").groupBy(*digests.columns).agg(F.count(F.lit(1)).alias("_n"))


def duplicated_groups(df: DataFrame) -> DataFrame:
    """One row: distinct rows occurring more than once, and surplus rows (rows minus distinct rows)."""
    counted = equal_rows(df)
    return counted.agg(
        F.count_if(F.col("_n") > 1).cast("long").alias("duplicated_groups"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("surplus_rows"),
    )
