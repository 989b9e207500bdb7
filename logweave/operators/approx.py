"""Approximate and sampled summaries that stay cheap at full scale.

Distinct counts use mergeable HLL sketches built in the partial aggregate,
so each task ships one small sketch per group instead of its distinct values;
quantiles use Spark's bounded-error percentile sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.identifiers import day_of, length_prefixed
from logweave.operators.keys import union_all
from logweave.sources.logs import Logs

# log2 of the HLL register count: 2^14 registers, about 0.8 % relative standard error.
HLL_LG_K = 14


def _distinct_estimate(col) -> F.Column:
    """Estimated distinct values; sketches skip empty strings, so callers pass length-prefixed text."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K)).cast("long")


def approx_distinct_sources(auth: DataFrame) -> DataFrame:
    """Per target computer: estimated distinct source users and the exact attempt count."""
    return auth.where(F.col("dst_computer").isNotNull()).groupBy("dst_computer").agg(
        F.coalesce(_distinct_estimate(length_prefixed("src_user")), F.lit(0)).cast("long").alias("sources"),
        F.count(F.lit(1)).cast("long").alias("attempts"))


def approx_bytes_quantiles(flow: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per destination port: flow count and the 50th, 90th and 99th percentile of bytes.

    The rank error is at most n / accuracy.
    """
    f = flow.where(F.col("dst_port").isNotNull() & F.col("bytes").isNotNull())
    q = F.percentile_approx("bytes", [0.5, 0.9, 0.99], accuracy)
    per = f.groupBy("dst_port").agg(F.count(F.lit(1)).cast("long").alias("flows"), q.alias("_q"))
    return per.select("dst_port", "flows", F.col("_q")[0].cast("long").alias("p50"),
                      F.col("_q")[1].cast("long").alias("p90"), F.col("_q")[2].cast("long").alias("p99"))


def heavy_targets(auth: DataFrame, share: float = 0.01) -> DataFrame:
    """Target computers receiving at least `share` of all authentication attempts, with their counts.

    Per-target counts are combined map-side, so each task holds one counter
    per distinct target it sees; the total is a metadata-cheap count.
    """
    total = auth.count()
    counts = auth.where(F.col("dst_computer").isNotNull()).groupBy("dst_computer").agg(
        F.count(F.lit(1)).cast("long").alias("estimate"))
    return counts.where(F.col("estimate") >= F.lit(share * total))


def approx_daily_logins(logs: Logs) -> DataFrame:
    """Per day: estimated distinct logins (user, computer) and distinct users across auth and proc."""
    auth = logs.auth.select(day_of("time").alias("day"), F.inline(F.array(
        F.struct(F.col("src_user").alias("user"), F.col("src_computer").alias("computer")),
        F.struct(F.col("dst_user").alias("user"), F.col("dst_computer").alias("computer")))))
    proc = logs.proc.select(day_of("time").alias("day"), F.col("user_name").alias("user"), "computer")
    pairs = union_all([auth, proc]).where(F.col("day").isNotNull() & F.col("user").isNotNull()
                                          & F.col("computer").isNotNull())
    return pairs.groupBy("day").agg(_distinct_estimate(length_prefixed("user", "computer")).alias("logins"),
                                    _distinct_estimate(length_prefixed("user")).alias("users"))


def sample_logs(logs: Logs, out_dir: str, fraction: float = 0.01, seed: int = 42) -> list[tuple[str, int, int]]:
    """Keep each row of each log independently with probability `fraction`; write the samples.

    A row is kept by the hash of its file, its place there and the seed, so the
    same rows are kept however the files are split into tasks. Returns (log, rows, sampled) per log; the sample is counted from
    the written table.
    """
    spark = logs.auth.sparkSession
    out = []
    for name, df in logs.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        place = F.xxhash64(F.col("_metadata.file_name"), F.col("_metadata.row_index"), F.lit(seed))
        kept = F.pmod(place, F.lit(1 << 30)) < F.lit(int(fraction * (1 << 30)))
        df.where(kept).write.mode("overwrite").parquet(path)
        out.append((name, df.count(), spark.read.parquet(path).count()))
    return out
