"""Profiles of the five logs: row counts, nulls, duplicates, unexpected values and rejects.

Each measure is a global aggregate over one scan per log (null counts of all
columns in one pass); duplicate counts group on digests of whole rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from logweave.catalog import EXPECTED_EVENT_TYPES, LOG_ORDER, LOGS
from logweave.operators.dedup import duplicated_groups, equal_rows
from logweave.operators.keys import union_all
from logweave.plans.graph import EVENT_LOGS, valid_rows
from logweave.sources.logs import Logs


def count_columns(df: DataFrame, cond) -> DataFrame:
    """One row: for every column, the number of rows where `cond(column)` holds, plus `rows`."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  *[F.count_if(cond(F.col(c))).cast("long").alias(c) for c in df.columns])


def null_counts(df: DataFrame, log: str) -> DataFrame:
    """(log, column_name, nulls, rows) for every column of one log, zeros included."""
    counted = count_columns(df, lambda c: c.isNull())
    cols = df.columns
    stacked = counted.select(
        F.col("rows").cast("long").alias("rows"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("nulls"))
                            for c in cols])).alias("x"))
    return stacked.select(F.lit(log).alias("log"), "x.column_name", F.col("x.nulls").cast("long").alias("nulls"),
                          "rows")


def null_shares(logs: Logs) -> DataFrame:
    """Per log column with nulls: null count, row count and share."""
    allc = union_all([null_counts(df, n) for n, df in logs.items()])
    return allc.where(F.col("nulls") > 0).select(
        "log", "column_name", "nulls", "rows", (F.col("nulls") / F.col("rows")).cast("double").alias("share"))


def unexpected_event_types(proc: DataFrame) -> DataFrame:
    """One row: total rows, rows with a non-null type other than Start or End, and their share in percent.

    The share is truncated to one decimal place and null for an empty log.
    """
    unexpected = F.col("event_type").isNotNull() & ~F.col("event_type").isin(*EXPECTED_EVENT_TYPES)
    counted = proc.agg(F.count(F.lit(1)).cast("long").alias("total"),
                       F.count_if(unexpected).cast("long").alias("unexpected"))
    share = F.floor(F.try_divide(F.col("unexpected") * 1000, F.col("total"))) / 10
    return counted.select("total", "unexpected", share.cast("double").alias("share_percent"))


def duplicate_profile(logs: Logs) -> DataFrame:
    """(log, duplicated_groups, surplus_rows) for every log."""
    return union_all([duplicated_groups(df).select(F.lit(n).alias("log"), "*") for n, df in logs.items()])


def dedup_advice(logs: Logs, dedup: dict[str, bool] | None = None) -> DataFrame:
    """Flag logs with duplicates left in ('enable') and logs deduplicated for nothing ('disable')."""
    switches = {n: LOGS[n].dedup for n in LOG_ORDER}
    switches.update(dedup or {})
    spark = logs.auth.sparkSession
    sw = spark.createDataFrame([(n, switches[n]) for n in LOG_ORDER],
                               StructType([StructField("log", StringType()), StructField("dedup", BooleanType())]))
    d = duplicate_profile(logs).join(F.broadcast(sw), "log")
    advice = (F.when(~F.col("dedup") & (F.col("duplicated_groups") > 0), "enable")
              .when(F.col("dedup") & (F.col("duplicated_groups") == 0), "disable").otherwise("keep"))
    return d.select("log", "dedup", "duplicated_groups", advice.alias("advice"))


def log_measures(df: DataFrame, log: str) -> DataFrame:
    """All measures of one log from the sizes of its groups of equal rows, so that it is read once."""
    n = F.col("_n")
    unexpected = F.lit(False)
    if log == "proc":
        unexpected = F.col("event_type").isNotNull() & ~F.col("event_type").isin(*EXPECTED_EVENT_TYPES)
    measures = [("rows", None, F.sum(n)), ("duplicated_groups", None, F.count_if(n > 1)), ("surplus_rows", None, F.sum(n - 1)),
                ("unexpected_event_types", None, F.sum(F.when(F.col("_unexpected"), n))),
                *[("nulls", c, F.sum(F.when(F.col("_nulls").bitwiseAND(F.lit(1 << i)) != 0, n))) for i, c in enumerate(df.columns)]]
    totals = equal_rows(df, unexpected.alias("_unexpected")).agg(F.array(*[
        F.struct(F.lit(measure).alias("measure"), F.lit(column).cast("string").alias("column_name"),
                 F.coalesce(value, F.lit(0)).cast("long").alias("value"))
        for measure, column, value in measures if measure != "unexpected_event_types" or log == "proc"]).alias("found"))
    return totals.select(F.lit(log).alias("log"), F.inline("found")).where((F.col("measure") != "nulls") | (F.col("value") > 0))


def profile_logs(logs: Logs) -> DataFrame:
    """Long-format profile: rows, nulls per column, duplicated groups, surplus rows, unexpected types."""
    return union_all([log_measures(df, n) for n, df in logs.items()])


def reject_audit(graph) -> DataFrame:
    """Per log: input rows, rejected rows, event nodes and nodes weighted by repeat count.

    Every accepted row finds its entities (the dictionaries are built from
    the same rows), so nodes are the accepted rows, or their distinct rows for
    collapsed logs, and no row needs to be joined to be counted.
    input_rows = weighted_nodes + rejected_rows holds for every log.
    """
    parts = []
    for log in EVENT_LOGS.values():
        df = graph.logs.get(log)
        ok = valid_rows(df, log)
        counts = df.agg(F.count(F.lit(1)).cast("long").alias("input_rows"),
                        F.count_if(~ok).cast("long").alias("rejected_rows"),
                        F.count_if(ok).cast("long").alias("weighted_nodes"))
        if graph.dedup[log]:
            nodes = df.where(ok).distinct().agg(F.count(F.lit(1)).cast("long").alias("nodes"))
            parts.append(union_all([
                counts.select(F.lit(log).alias("log"), "input_rows", "rejected_rows", "weighted_nodes",
                              F.lit(None).cast("long").alias("nodes")),
                nodes.select(F.lit(log).alias("log"), *[F.lit(None).cast("long").alias(c) for c in
                                                        ("input_rows", "rejected_rows", "weighted_nodes")], "nodes"),
            ]))
        else:
            parts.append(counts.select(F.lit(log).alias("log"), "input_rows", "rejected_rows", "weighted_nodes",
                                       F.col("weighted_nodes").alias("nodes")))
    allp = union_all(parts).groupBy("log").agg(
        *[F.max(c).alias(c) for c in ("input_rows", "rejected_rows", "nodes", "weighted_nodes")])
    return allp


def write_rejects(graph, path: str) -> None:
    """Keep the rejected rows of every log for inspection, one Parquet folder per log."""
    for log in LOG_ORDER:
        graph.rejects(log).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{log}")


def row_counts(logs: Logs) -> DataFrame:
    """Rows per log and the total (log 'total'), from one rollup over a tagged union of the logs."""
    tagged = union_all([df.select(F.lit(n).alias("log")) for n, df in logs.items()])
    counted = tagged.rollup("log").agg(F.count(F.lit(1)).cast("long").alias("rows"))
    return counted.select(F.coalesce("log", F.lit("total")).alias("log"), "rows")


def unexpected_rows(proc: DataFrame) -> DataFrame:
    """Process rows with a non-null event type other than exactly Start or End."""
    return proc.where(F.col("event_type").isNotNull() & ~F.col("event_type").isin(*EXPECTED_EVENT_TYPES))
