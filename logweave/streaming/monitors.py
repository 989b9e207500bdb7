"""Streaming jobs over the logs as they arrive.

Each job reads a log folder as a file stream and keeps its progress in a
checkpoint below `state_dir`; calling it again after a stop resumes from the
last committed micro-batch. Results equal the batch result over all rows
that have arrived, however late: aggregates are merged from per-batch
partials (see `partials`), and alerts and first sightings are emitted once
through an emission log keyed by batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.catalog import AUTH_SCHEMA, DNS_SCHEMA, FLOW_SCHEMA, LOGS
from logweave.functions.identifiers import hour_of
from logweave.operators.sessions import sessionize
from logweave.streaming.partials import combine, compact, file_stream, read_partials, run_available, write_partial

FAIL = "Fail"


def _dirs(state_dir: str, name: str) -> tuple[str, str]:
    base = state_dir.rstrip("/")
    return f"{base}/{name}", f"{base}/checkpoint-{name}"


def _earlier(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """Partials committed by batches before `batch_id` (a replayed batch ignores its own earlier output)."""
    return read_partials(spark, path, schema, before=batch_id)


def _distinct(df: DataFrame) -> DataFrame:
    return df.distinct()


def hourly_target_counts(spark: SparkSession, auth_path: str, state_dir: str, max_files: int | None = None,
                         compact_every: int = 32) -> DataFrame:
    """Authentication attempts and failures per target computer and hour."""
    parts, ck = _dirs(state_dir, "hourly")

    def handle(df: DataFrame, batch_id: int) -> None:
        p = (df.where(F.col("time").isNotNull() & F.col("dst_computer").isNotNull())
             .groupBy("dst_computer", hour_of("time").alias("hour"))
             .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("outcome") == FAIL).alias("failures")))
        write_partial(p, parts, batch_id)

    run_available(file_stream(spark, auth_path, AUTH_SCHEMA, max_files), handle, ck)
    schema = "dst_computer string, hour int, attempts bigint, failures bigint"

    def merge(df: DataFrame) -> DataFrame:
        return combine(df, ["dst_computer", "hour"], sums=["attempts", "failures"])

    compact(spark, parts, schema, merge, compact_every)
    return merge(read_partials(spark, parts, schema))


def log_profile(spark: SparkSession, log_paths: dict[str, str], state_dir: str, max_files: int | None = None,
                compact_every: int = 32) -> DataFrame:
    """Running row and null counts for every column of every log."""
    results = []
    for log, path in log_paths.items():
        schema = LOGS[log].schema
        parts, ck = _dirs(state_dir, f"profile-{log}")

        def handle(df: DataFrame, batch_id: int, parts=parts, schema=schema, log=log) -> None:
            counts = df.agg(F.count(F.lit(1)).alias("rows"),
                            *[F.count_if(F.col(f.name).isNull()).alias(f.name) for f in schema.fields])
            long = counts.select("rows", F.explode(F.array(*[
                F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("nulls")) for f in schema.fields
            ])).alias("x")).select(F.lit(log).alias("log"), "x.column_name", "rows", "x.nulls")
            write_partial(long, parts, batch_id)

        run_available(file_stream(spark, path, schema, max_files), handle, ck)
        part_schema = "log string, column_name string, rows bigint, nulls bigint"
        compact(spark, parts, part_schema,
                lambda df: combine(df, ["log", "column_name"], sums=["rows", "nulls"]), compact_every)
        results.append(read_partials(spark, parts, part_schema))
    allp = results[0]
    for r in results[1:]:
        allp = allp.unionByName(r)
    return combine(allp, ["log", "column_name"], sums=["rows", "nulls"])


def failed_logon_bursts(spark: SparkSession, auth_path: str, state_dir: str, size: int = 600, threshold: int = 5,
                        max_files: int | None = None, compact_every: int = 32) -> DataFrame:
    """Alerts for users failing `threshold` or more times in an aligned window of `size` seconds.

    Each alert is appended once to an alert log, in the batch where the
    merged count first reaches the threshold; the returned rows carry the
    final counts.
    """
    counts, ck = _dirs(state_dir, "burst-counts")
    targets, _ = _dirs(state_dir, "burst-targets")
    alerts, _ = _dirs(state_dir, "burst-alerts")
    key = ["src_user", "window_start"]

    def handle(df: DataFrame, batch_id: int) -> None:
        fails = df.where(F.col("src_user").isNotNull() & F.col("time").isNotNull() & (F.col("outcome") == FAIL)) \
            .withColumn("window_start", (F.floor(F.col("time") / size) * size).cast("int"))
        write_partial(fails.groupBy(*key).agg(F.count(F.lit(1)).alias("failures")), counts, batch_id)
        write_partial(fails.where(F.col("dst_computer").isNotNull()).select(*key, "dst_computer").distinct(),
                      targets, batch_id)
        touched = fails.select(*key).distinct()
        upto = _earlier(spark, counts, "src_user string, window_start int, failures bigint", batch_id + 1)
        reached = (upto.join(touched, key).groupBy(*key).agg(F.sum("failures").alias("failures"))
                   .where(F.col("failures") >= threshold).select(*key))
        emitted = _earlier(spark, alerts, "src_user string, window_start int", batch_id)
        write_partial(reached.join(emitted, key, "left_anti"), alerts, batch_id)

    run_available(file_stream(spark, auth_path, AUTH_SCHEMA, max_files), handle, ck)
    count_schema = "src_user string, window_start int, failures bigint"
    compact(spark, counts, count_schema, lambda df: combine(df, key, sums=["failures"]), compact_every)
    compact(spark, targets, "src_user string, window_start int, dst_computer string", _distinct, compact_every)
    compact(spark, alerts, "src_user string, window_start int", _distinct, compact_every)
    fired = read_partials(spark, alerts, "src_user string, window_start int")
    total = combine(read_partials(spark, counts, count_schema), key, sums=["failures"])
    tgt = read_partials(spark, targets, "src_user string, window_start int, dst_computer string") \
        .groupBy(*key).agg(F.count_distinct("dst_computer").cast("long").alias("targets"))
    out = fired.join(total, key).join(tgt, key, "left")
    return out.select("src_user", "window_start", "failures", F.coalesce("targets", F.lit(0)).cast("long")
                      .alias("targets"))


def first_seen_logins(spark: SparkSession, auth_path: str, state_dir: str, max_files: int | None = None,
                      compact_every: int = 32) -> DataFrame:
    """Each (user, computer) login pair once, with its earliest time and whether it ever acted as source."""
    seen, ck = _dirs(state_dir, "logins-seen")
    emitted_path, _ = _dirs(state_dir, "logins-emitted")
    key = ["user_name", "computer"]

    def handle(df: DataFrame, batch_id: int) -> None:
        pairs = df.select("time", F.inline(F.array(
            F.struct(F.col("src_user").alias("user_name"), F.col("src_computer").alias("computer"),
                     F.lit(1).alias("is_source")),
            F.struct(F.col("dst_user").alias("user_name"), F.col("dst_computer").alias("computer"),
                     F.lit(0).alias("is_source"))))).where(F.col("user_name").isNotNull() & F.col("computer").isNotNull())
        p = pairs.groupBy(*key).agg(F.min("time").alias("first_time"), F.max("is_source").alias("is_source"))
        write_partial(p, seen, batch_id)
        before = _earlier(spark, emitted_path, "user_name string, computer string", batch_id)
        write_partial(p.select(*key).join(before, key, "left_anti"), emitted_path, batch_id)

    run_available(file_stream(spark, auth_path, AUTH_SCHEMA, max_files), handle, ck)
    seen_schema = "user_name string, computer string, first_time int, is_source int"

    def merge(df: DataFrame) -> DataFrame:
        return combine(df, key, mins=["first_time"], maxs=["is_source"])

    compact(spark, seen, seen_schema, merge, compact_every)
    compact(spark, emitted_path, "user_name string, computer string", _distinct, compact_every)
    merged = merge(read_partials(spark, seen, seen_schema))
    return merged.select(*key, "first_time",
                         F.when(F.col("is_source") == 1, "source").otherwise("destination").alias("role"))


FLOW_COLS = [f.name for f in FLOW_SCHEMA.fields]


def flow_collapse(spark: SparkSession, flow_path: str, state_dir: str, max_files: int | None = None,
                  compact_every: int = 32) -> DataFrame:
    """Flow rows collapsed over all columns with occurrence counts; rejected rows set aside per batch."""
    parts, ck = _dirs(state_dir, "flow-groups")
    rejects, _ = _dirs(state_dir, "flow-rejects")
    valid = (F.col("time").isNotNull() & F.col("duration").isNotNull() & F.col("src_computer").isNotNull()
             & F.col("dst_computer").isNotNull())

    def handle(df: DataFrame, batch_id: int) -> None:
        write_partial(df.where(valid).groupBy(*FLOW_COLS).agg(F.count(F.lit(1)).alias("n")), parts, batch_id)
        write_partial(df.where(~valid), rejects, batch_id)

    run_available(file_stream(spark, flow_path, FLOW_SCHEMA, max_files), handle, ck)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FLOW_SCHEMA.fields) + ", n bigint"
    compact(spark, parts, schema, lambda df: combine(df, FLOW_COLS, sums=["n"]), compact_every)
    merged = combine(read_partials(spark, parts, schema), FLOW_COLS, sums=["n"])
    return merged.select(*FLOW_COLS, (F.col("time").cast("long") + F.col("duration").cast("long")).alias("end_time"),
                         F.when(F.col("n") > 1, F.col("n").cast("int")).alias("occurrences"))


def login_sessions(spark: SparkSession, auth_path: str, state_dir: str, gap: int = 1800,
                   max_files: int | None = None, compact_every: int = 32) -> DataFrame:
    """Sessions per (user, source computer) separated by more than `gap` seconds of silence.

    Each batch stores its rows as they come (grouping rows that hardly repeat
    would hold them all in memory); sessions are cut from all stored rows, so a
    late row can still bridge or extend earlier sessions.
    """
    parts, ck = _dirs(state_dir, "session-rows")

    def handle(df: DataFrame, batch_id: int) -> None:
        rows = df.where(F.col("src_user").isNotNull() & F.col("src_computer").isNotNull() & F.col("time").isNotNull())
        write_partial(rows.select("src_user", "src_computer", "time", "dst_computer", F.lit(1).cast("long").alias("n")),
                      parts, batch_id)

    run_available(file_stream(spark, auth_path, AUTH_SCHEMA, max_files), handle, ck)
    schema = "src_user string, src_computer string, time int, dst_computer string, n bigint"
    keys = ["src_user", "src_computer", "time", "dst_computer"]
    compact(spark, parts, schema, lambda df: combine(df, keys, sums=["n"]), compact_every)
    return sessionize(read_partials(spark, parts, schema), ["src_user", "src_computer"], gap)


def dns_auth_join(spark: SparkSession, dns_path: str, auth_path: str, state_dir: str, gap: int = 60,
                  max_files: int | None = None) -> DataFrame:
    """Pairs of a resolution and an authentication from the asking to the resolved computer within `gap`.

    Both logs arrive as one stream. Each batch stores its rows and joins them with each other and with
    the earlier rows near them in time, so a pair is found once, by the batch that completes it, however
    late its rows are.
    """
    stored, ck = _dirs(state_dir, "dns-auth-rows")
    found, _ = _dirs(state_dir, "dns-auth-found")
    dns = file_stream(spark, dns_path, DNS_SCHEMA, max_files).select(
        F.lit("dns").alias("log"), "time", "src_computer", F.col("resolved_computer").alias("dst_computer"),
        F.lit(None).cast("string").alias("src_user"))
    auth = file_stream(spark, auth_path, AUTH_SCHEMA, max_files).select(
        F.lit("auth").alias("log"), "time", "src_computer", "dst_computer", "src_user")
    schema = "time int, src_computer string, dst_computer string, src_user string, batch_id bigint, log string"

    def handle(df: DataFrame, batch_id: int) -> None:
        df.dropna(subset=["time", "src_computer", "dst_computer"]).write.mode("overwrite").partitionBy("log").parquet(
            f"{stored}/batch_id={batch_id}")
        rows = spark.read.schema(schema).parquet(stored)
        new = rows.where(F.col("batch_id") == batch_id)
        first, last = new.agg(F.min("time"), F.max("time")).first()
        old = rows.where((F.col("batch_id") < batch_id) & F.col("time").between((first or 0) - gap, (last or 0) + gap))
        pairs = _within(new, new, gap)
        if batch_id > 0:
            pairs = pairs.unionByName(_within(new, old, gap)).unionByName(_within(old, new, gap))
        write_partial(pairs, found, batch_id)

    run_available(dns.unionByName(auth), handle, ck)
    return read_partials(spark, found, "dns_time int, auth_time int, src_computer string, dst_computer string, src_user string")


def _within(asked: DataFrame, used: DataFrame, gap: int) -> DataFrame:
    """Resolutions of `asked` with the authentications of `used` that follow within `gap`.

    Rows meet by computers and stretch of time, so that a busy pair of computers is spread over tasks.
    """
    stretch = max(gap, 1)
    d = asked.where("log = 'dns'").select(F.col("time").alias("dns_time"), "src_computer", "dst_computer", F.explode(F.array(
        F.floor(F.col("time") / stretch), F.floor(F.col("time") / stretch) + 1)).alias("_stretch"))
    a = used.where("log = 'auth'").select(F.col("time").alias("auth_time"), "src_computer", "dst_computer", "src_user",
                                          F.floor(F.col("time") / stretch).alias("_stretch"))
    pairs = d.join(a, ["src_computer", "dst_computer", "_stretch"]).where(
        (F.col("auth_time") >= F.col("dns_time")) & (F.col("auth_time") - F.col("dns_time") <= gap))
    return pairs.select("dns_time", "auth_time", "src_computer", "dst_computer", "src_user")
