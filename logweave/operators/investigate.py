"""Questions of an investigation: what happened around a compromise, who was behind a flow, what calls home."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.analytics import SUCCESS, sized_broadcast
from logweave.operators.keys import union_all
from logweave.sources.logs import Logs

# Logon types of a person at the computer itself or at its remote desktop.
PERSONAL_LOGONS = ("Interactive", "RemoteInteractive", "CachedInteractive", "Unlock")

# What each log shows in the columns of a timeline; None where it has nothing to show.
TIMELINE = {
    "auth": ("src_user", "src_computer", "dst_computer", "logon_type", "outcome"),
    "proc": ("user_name", "computer", None, "process_name", "event_type"),
    "flow": (None, "src_computer", "dst_computer", "dst_port", None),
    "dns": (None, "src_computer", "resolved_computer", None, None),
}


def incident_timeline(logs: Logs, window: int = 3600) -> DataFrame:
    """Every log row that names a compromised computer within `window` seconds after the compromise.

    Incidents are the distinct (time, target computer) of the red-team log. Rows meet them on the computer
    and a slice of time, so that a busy computer is spread over many tasks. A row that names the computer
    twice appears once; repeated rows repeat.
    """
    width = max(window, 1)
    incidents = logs.red.where("time is not null and dst_computer is not null").select(
        F.col("time").alias("incident_time"), F.col("dst_computer").alias("computer")).distinct()
    slices = F.sequence(F.floor(F.col("incident_time") / width), F.floor((F.col("incident_time") + window) / width))
    incidents = sized_broadcast(incidents.select("*", F.explode(slices).alias("slice")), ["computer"])
    shown = ("user_name", "src_computer", "dst_computer", "item", "status")
    rows = union_all([
        logs.get(log).select(F.lit(log).alias("log"), "time", *[
            (F.col(c) if c else F.lit(None)).cast("string").alias(name) for name, c in zip(shown, columns)])
        for log, columns in TIMELINE.items()])
    named = rows.select("*", F.explode(F.array_distinct(F.array("src_computer", "dst_computer"))).alias("named"),
                        F.floor(F.col("time") / width).alias("row_slice"))
    found = named.join(incidents, (F.col("named") == F.col("computer")) & (F.col("row_slice") == F.col("slice"))
                       & F.col("time").between(F.col("incident_time"), F.col("incident_time") + window))
    return found.select("incident_time", "computer", "log", "time", *shown)


def flow_users(flow: DataFrame, auth: DataFrame, window: int = 28800) -> DataFrame:
    """Each flow with the person who last logged on at its source computer, at most `window` seconds before.

    At equal times the first user in byte order counts. Flows and logons are sorted together by computer and
    slice of time, an eighth of the window. The last logon of a slice is copied to the slices that it
    reaches, so a flow finds its logon in its own slice, and a busy computer fills many tasks. Flows
    without a source computer or time take no part in the sort and get nulls.
    """
    width = max(window // 8, 1)
    logons = auth.where((F.col("outcome") == SUCCESS) & (F.col("auth_orientation") == "LogOn") & F.col("logon_type").isin(*PERSONAL_LOGONS)
                        & F.col("dst_user").isNotNull() & F.col("dst_computer").isNotNull() & F.col("time").isNotNull())
    logons = logons.groupBy(F.col("dst_computer").alias("at"), "time").agg(F.min("dst_user").alias("user_name")).select(
        "at", F.floor(F.col("time") / width).alias("slice"), F.struct("time", "user_name").alias("logon"))
    later = F.sequence(F.col("slice") + 1, F.greatest(F.col("slice") + 1, F.floor((F.col("logon.time") + window) / width)))
    carried = logons.groupBy("at", "slice").agg(F.max("logon").alias("logon")).select("at", F.explode(later).alias("slice"), "logon")
    carried = carried.groupBy("at", "slice").agg(F.max("logon").alias("logon"))

    columns = flow.columns
    row = F.struct(*columns)
    placed = F.col("src_computer").isNotNull() & F.col("time").isNotNull()
    flows = flow.where(placed).select(F.col("src_computer").alias("at"), F.floor(F.col("time") / width).alias("slice"),
                                      F.col("time").alias("when"), row.alias("flow"))
    both = flows.unionByName(logons.unionByName(carried).withColumn("when", F.col("logon.time")), allowMissingColumns=True)
    # Nulls come first: logons before the flows of the same second.
    until_now = Window.partitionBy("at", "slice").orderBy("when", F.col("flow").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    last = both.withColumn("logon", F.last("logon", ignorenulls=True).over(until_now)).where("flow is not null")
    recent = F.col("logon.time") >= F.col("when") - window
    found = last.select("flow.*", F.when(recent, F.col("logon.user_name")).alias("user_name"), F.when(recent, F.col("logon.time")).alias("logon_time"))
    rest = flow.where(~placed).select(*columns, F.lit(None).cast("string").alias("user_name"), F.lit(None).cast("int").alias("logon_time"))
    return found.unionByName(rest)


def beaconing_flows(flow: DataFrame, min_contacts: int = 10) -> DataFrame:
    """Pairs of computers and a port (null is one too) with at least `min_contacts` contacts, and how regular they are.

    Contacts are distinct times. `regularity` is the share of the intervals between neighbouring contacts
    that differ from the median one by at most a tenth of it. Repeated rows are combined before the
    shuffle, so a busy pair brings no more rows than there are seconds.
    """
    group = ["src_computer", "dst_computer", "dst_port"]
    times = flow.where("src_computer is not null and dst_computer is not null and time is not null").select(*group, "time").distinct()
    whole = Window.partitionBy(*group)
    steps = times.select(*group, "time", (F.col("time") - F.lag("time").over(whole.orderBy("time"))).alias("gap"),
                         F.count(F.lit(1)).over(whole).alias("contacts")).where(F.col("contacts") >= min_contacts)
    gaps = steps.groupBy(*group, "contacts", "gap").agg(F.count("gap").alias("n"), F.min("time").alias("first"), F.max("time").alias("last"))
    # The lower median is the first gap that, with all shorter ones, makes up half of them.
    so_far = F.sum("n").over(whole.orderBy("gap").rowsBetween(Window.unboundedPreceding, 0))
    half = gaps.withColumn("half", F.when(2 * so_far >= F.col("contacts") - 1, F.col("gap")))
    near = half.withColumn("median", F.min("half").over(whole))
    regular = F.sum(F.when(10 * F.abs(F.col("gap") - F.col("median")).cast("long") <= F.col("median"), F.col("n")).otherwise(0))
    return near.groupBy(*group, "contacts").agg(
        F.min("first").alias("first_time"), F.max("last").alias("last_time"), F.max("median").alias("median_interval"),
        F.try_divide(regular, F.sum("n")).cast("double").alias("regularity"))
