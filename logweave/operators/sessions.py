"""Sessionization: split each key's activity into sessions separated by more than a gap.

Two levels keep a busy key from landing in one task: rows are first cut
into partial sessions within (key, day) buckets - so one key's rows spread
over as many tasks as it has active days - and the much smaller set of
partial sessions is then merged per key where the silence between them is
at most the gap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(rows: DataFrame, keys, gap: int, bucket: int = 86400, target: str = "dst_computer",
               weight: str = "n", task_rows: int = 1_000_000) -> DataFrame:
    """Sessions (keys..., session_start, session_end, events, targets) from rows (keys..., time, target, weight).

    `weight` counts how many input rows a row stands for; targets counts
    distinct non-null `target` values per session. Rows are dealt to as many tasks as keep about
    `task_rows` in each, so that the memory for sorting them doesn't grow with the input.
    """
    keys = list(keys)
    b = rows.withColumn("_bucket", F.floor(F.col("time") / bucket))
    tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // task_rows))
    b = b.repartition(tasks, *keys, "_bucket")
    w1 = Window.partitionBy(*keys, "_bucket").orderBy("time")
    starts = F.when(F.lag("time").over(w1).isNull() | ((F.col("time") - F.lag("time").over(w1)) > gap), 1).otherwise(0)
    b = b.withColumn("_sid", F.sum(starts).over(w1.rowsBetween(Window.unboundedPreceding, 0)))
    partial = b.groupBy(*keys, "_bucket", "_sid").agg(
        F.min("time").alias("_start"), F.max("time").alias("_end"), F.sum(weight).alias("_events"),
        F.collect_set(target).alias("_targets"))
    w2 = Window.partitionBy(*keys).orderBy("_start", "_end")
    prev_end = F.max("_end").over(w2.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(prev_end.isNull() | ((F.col("_start") - prev_end) > gap), 1).otherwise(0)
    merged = partial.withColumn("_new", new).withColumn(
        "_session", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    out = merged.groupBy(*keys, "_session").agg(
        F.min("_start").alias("session_start"), F.max("_end").alias("session_end"),
        F.sum("_events").cast("long").alias("events"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_targets")))).cast("long").alias("targets"))
    return out.select(*keys, F.col("session_start").cast("int"), F.col("session_end").cast("int"), "events",
                      "targets")
