"""Process lifetimes: pair Start and End events of one login and process.

Per login and process the events are ordered by time with Start before End at
equal time. A Start directly followed by an End is one closed lifetime; any
other Start or End is a half-open lifetime with a null duration.

Events are paired within a day, so a busy process fills as many tasks as it has
days. What a day leaves open at its edges - its first event, and its last one if
that is a Start - then meets the neighbouring days: at most two rows per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.identifiers import day_of


def pair_lifetimes(events: DataFrame, key) -> DataFrame:
    """Lifetimes (*key, start_time, end_time, duration) from process events, per value of the columns `key`."""
    order = ["time", "is_end"]
    seen = events.where(F.col("event_type").isin("Start", "End")).select(
        *key, "time", (F.col("event_type") == "End").alias("is_end"), day_of("time").alias("day"))
    in_day = Window.partitionBy(*key, "day").orderBy(*order)
    days = seen.select("*", F.lead(F.struct(*order)).over(in_day).alias("next"), F.lag("is_end").over(in_day).alias("after_end"))
    ended_by = F.when(F.col("next.is_end"), F.col("next.time"))
    null = F.lit(None).cast("int")

    within = days.where(F.when(F.col("is_end"), F.col("after_end")).otherwise(F.col("next").isNotNull())).select(
        *key, F.when(~F.col("is_end"), F.col("time")).alias("start_time"), F.when(F.col("is_end"), F.col("time")).otherwise(ended_by).alias("end_time"))

    # A day's first Start is here even if its own day has settled it: an End of a later day must not skip it.
    edges = days.where(F.col("after_end").isNull() | (~F.col("is_end") & F.col("next").isNull())).select(
        *key, *order, (F.col("is_end") | F.col("next").isNull()).alias("open"))
    across = Window.partitionBy(*key).orderBy(*order, "open")
    edges = edges.select("*", F.lead(F.struct(*order)).over(across).alias("next"),
                         F.lag(~F.col("is_end") & F.col("open")).over(across).alias("after_open_start"))
    left = edges.where(F.col("open") & ~(F.col("is_end") & F.coalesce("after_open_start", F.lit(False)))).select(
        *key, F.when(~F.col("is_end"), F.col("time")).otherwise(null).alias("start_time"),
        F.when(F.col("is_end"), F.col("time")).otherwise(ended_by).alias("end_time"))
    return within.unionByName(left).withColumn("duration", F.col("end_time") - F.col("start_time"))
