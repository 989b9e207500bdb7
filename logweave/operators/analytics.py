"""Security analytics over the typed logs.

All of these are aggregations with map-side partial combine, so a hot key
(one server receiving a tenth of all logons) is reduced before the shuffle.
Time-window joins (a compromise and the hour around it, a resolution and the
minute after it) join on the entity key plus a time bucket, so one busy user
or computer is spread over many buckets instead of one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.identifiers import day_of, hour_of, split_user_id
from logweave.operators.keys import union_all
from logweave.session import broadcast_limit
from logweave.sources.logs import Logs

SUCCESS, FAIL = "Success", "Fail"


def _cnt():
    return F.count(F.lit(1)).cast("long")


def sized_broadcast(df: DataFrame, string_cols=()) -> DataFrame:
    """Broadcast `df` only when its measured size is under the limit (one pass over a small table)."""
    size = F.lit(48).cast("long")
    for c in string_cols:
        size = size + F.coalesce(F.octet_length(c), F.lit(0)).cast("long")
    est = df.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    limit = broadcast_limit(df.sparkSession)
    return F.broadcast(df) if 0 <= est <= limit else df


def daily_login_fan_out(auth: DataFrame) -> DataFrame:
    """Per user and day: successful logons and distinct computers logged on to."""
    ok = auth.where((F.col("auth_orientation") == "LogOn") & (F.col("outcome") == SUCCESS)
                    & F.col("time").isNotNull() & F.col("src_user").isNotNull() & F.col("dst_computer").isNotNull())
    return ok.groupBy("src_user", day_of("time").alias("day")).agg(
        _cnt().alias("logons"), F.count_distinct("dst_computer").cast("long").alias("targets"))


def failed_logon_rate(auth: DataFrame) -> DataFrame:
    """Per source user: attempts, failures and the failure share."""
    return auth.where(F.col("src_user").isNotNull()).groupBy("src_user").agg(
        _cnt().alias("attempts"), F.count_if(F.col("outcome") == FAIL).cast("long").alias("failures")
    ).withColumn("fail_share", (F.col("failures") / F.col("attempts")).cast("double"))


def new_login_edges(auth: DataFrame, baseline: int = 604800) -> DataFrame:
    """User-to-computer edges whose first successful authentication is at or after `baseline`."""
    ok = auth.where(F.col("src_user").isNotNull() & F.col("dst_computer").isNotNull()
                    & F.col("time").isNotNull() & (F.col("outcome") == SUCCESS))
    edges = ok.groupBy("src_user", "dst_computer").agg(F.min("time").alias("first_time"), _cnt().alias("events"))
    return edges.where(F.col("first_time") >= baseline)


def hourly_event_counts(logs: Logs) -> DataFrame:
    """Rows of every log per hour of the observation window."""
    parts = [df.where(F.col("time").isNotNull()).select(F.lit(n).alias("log"), hour_of("time").alias("hour"))
             for n, df in logs.items()]
    return union_all(parts).groupBy("log", "hour").agg(_cnt().alias("events"))


def top_auth_targets(auth: DataFrame, n: int = 10) -> DataFrame:
    """The n most attempted target computers with attempts and distinct source users."""
    per = auth.where(F.col("dst_computer").isNotNull()).groupBy("dst_computer").agg(
        _cnt().alias("attempts"), F.count_distinct("src_user").cast("long").alias("sources"))
    top = per.orderBy(F.col("attempts").desc(), F.col("dst_computer").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("attempts").desc(), F.col("dst_computer").asc()))
    return top.select(rank.cast("int").alias("rank"), "dst_computer", "attempts", "sources")


def process_lifetime_stats(lifetimes: DataFrame) -> DataFrame:
    """Per process name: closed, open-start and open-end lifetimes and closed duration spread."""
    closed = F.col("start_time").isNotNull() & F.col("end_time").isNotNull()
    return lifetimes.groupBy("process_name").agg(
        F.count_if(closed).cast("long").alias("closed"),
        F.count_if(F.col("start_time").isNotNull() & F.col("end_time").isNull()).cast("long").alias("open_start"),
        F.count_if(F.col("start_time").isNull() & F.col("end_time").isNotNull()).cast("long").alias("open_end"),
        F.min(F.when(closed, F.col("duration"))).alias("min_duration"),
        F.max(F.when(closed, F.col("duration"))).alias("max_duration"),
        F.avg(F.when(closed, F.col("duration"))).cast("double").alias("mean_duration"),
    )


def flow_volume_by_pair(flow: DataFrame) -> DataFrame:
    """Per computer pair: distinct flows, packets and bytes (repeated rows once) and the largest flow."""
    distinct = flow.where(F.col("src_computer").isNotNull() & F.col("dst_computer").isNotNull()).distinct()
    return distinct.groupBy("src_computer", "dst_computer").agg(
        _cnt().alias("flows"),
        F.coalesce(F.sum(F.col("packets").cast("long")), F.lit(0)).cast("long").alias("packets"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes"),
        F.max("bytes").alias("max_bytes"))


def port_profile(flow: DataFrame) -> DataFrame:
    """Per destination port (null included): flows, distinct clients, bytes and distinct protocols."""
    return flow.groupBy("dst_port").agg(
        _cnt().alias("flows"), F.count_distinct("src_computer").cast("long").alias("clients"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes"),
        F.count_distinct("protocol").cast("long").alias("protocols"))


def compromise_context(red: DataFrame, auth: DataFrame, window: int = 3600) -> DataFrame:
    """For each distinct compromise, the user's authentications within +-window seconds of it.

    Compromises are joined to auth rows on (user, time bucket of width
    `window`); each compromise is copied to the buckets its range touches.
    """
    keys = ["time", "user_name", "src_computer", "dst_computer"]
    comps = red.where(F.col("time").isNotNull() & F.col("user_name").isNotNull()
                      & F.col("src_computer").isNotNull() & F.col("dst_computer").isNotNull()).select(*keys).distinct()
    probes = comps.select(*keys, F.explode(F.sequence(F.floor((F.col("time") - window) / window),
                                                      F.floor((F.col("time") + window) / window))).alias("_b"))
    probes = sized_broadcast(probes, ["user_name", "src_computer", "dst_computer"])
    a = auth.where(F.col("time").isNotNull() & F.col("src_user").isNotNull()).select(
        F.col("src_user").alias("_u"), F.col("time").alias("_t"), F.col("dst_computer").alias("_d"),
        F.col("outcome").alias("_o"), F.floor(F.col("time") / window).alias("_ab"))
    m = a.join(probes, (F.col("_u") == F.col("user_name")) & (F.col("_ab") == F.col("_b"))
               & F.col("_t").between(F.col("time") - window, F.col("time") + window))
    agg = m.groupBy(*keys).agg(_cnt().alias("auth_events"), F.count_distinct("_d").cast("long").alias("targets"),
                               F.count_if(F.col("_o") == FAIL).cast("long").alias("failures"))
    out = comps.join(agg, keys, "left")
    return out.select(*keys, *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                               for c in ("auth_events", "targets", "failures")])


def dns_then_auth(dns: DataFrame, auth: DataFrame, gap: int = 60) -> DataFrame:
    """Per (asking, resolved) pair: resolutions, and how many are followed within `gap` seconds
    by an authentication from the asking to the resolved computer.

    Each dns row is kept once by a semi-join on (pair, time bucket); the
    distinct auth times of the resolved pairs are copied to the bucket before theirs.
    """
    d = dns.where(F.col("time").isNotNull() & F.col("src_computer").isNotNull()
                  & F.col("resolved_computer").isNotNull())
    a = (auth.where(F.col("time").isNotNull() & F.col("src_computer").isNotNull() & F.col("dst_computer").isNotNull())
         .select(F.col("src_computer").alias("_s"), F.col("dst_computer").alias("_r"), F.col("time").alias("_t")))
    resolved = d.select("src_computer", "resolved_computer").distinct()
    resolved = sized_broadcast(resolved, ["src_computer", "resolved_computer"])
    a = a.join(resolved, (F.col("_s") == F.col("src_computer")) & (F.col("_r") == F.col("resolved_computer")), "left_semi").distinct()
    a = a.select("*", F.explode(F.array(F.floor(F.col("_t") / gap), F.floor(F.col("_t") / gap) - 1)).alias("_b"))
    followed = d.join(a, (F.col("src_computer") == F.col("_s")) & (F.col("resolved_computer") == F.col("_r"))
                      & (F.floor(F.col("time") / gap) == F.col("_b"))
                      & F.col("_t").between(F.col("time"), F.col("time") + gap), "left_semi")
    tagged = union_all([
        d.select("src_computer", "resolved_computer", F.lit(1).alias("_res"), F.lit(0).alias("_fol")),
        followed.select("src_computer", "resolved_computer", F.lit(0).alias("_res"), F.lit(1).alias("_fol")),
    ])
    return tagged.groupBy("src_computer", "resolved_computer").agg(
        F.sum("_res").cast("long").alias("resolutions"), F.sum("_fol").cast("long").alias("followed"))


def machine_account_roaming(auth: DataFrame) -> DataFrame:
    """Machine accounts (login part ending in '$') authenticating from a computer other than their own."""
    login = F.substring_index(F.col("src_user"), "@", 1)
    home = F.substring(login, F.lit(1), F.length(login) - 1)
    roaming = auth.where(F.col("src_user").isNotNull() & login.endswith("$") & F.col("src_computer").isNotNull()
                         & (F.col("src_computer") != home))
    return roaming.groupBy("src_user", "src_computer").agg(
        _cnt().alias("events"), F.min("time").alias("first_time"), F.max("time").alias("last_time"))


def domain_summary(graph) -> DataFrame:
    """Per user domain: users, logins and authentication events started by its logins.

    A login's domain is its user's, so every count is taken on user names and
    split at the end; no log row is joined to a dictionary.
    """
    def domain_of(c):
        return split_user_id(c, graph.separator)[1]

    users = graph.user_ids.df.groupBy(domain_of("id").alias("domain")).agg(F.count(F.lit(1)).alias("users"))
    logins = graph.login_ids.df.groupBy(domain_of("user").alias("domain")).agg(F.count(F.lit(1)).alias("logins"))
    per_user = graph.accepted("auth").groupBy("src_user").agg(F.count(F.lit(1)).alias("_n"))
    events = per_user.groupBy(domain_of("src_user").alias("domain")).agg(F.sum("_n").alias("auth_events"))
    zero = F.lit(0).cast("long")
    parts = [users.select("domain", F.col("users").cast("long").alias("users"), zero.alias("logins"),
                          zero.alias("auth_events")),
             logins.select("domain", zero.alias("users"), F.col("logins").cast("long").alias("logins"),
                           zero.alias("auth_events")),
             events.select("domain", zero.alias("users"), zero.alias("logins"),
                           F.col("auth_events").cast("long").alias("auth_events"))]
    out = union_all(parts).groupBy("domain").agg(*[F.sum(c).cast("long").alias(c)
                                                   for c in ("users", "logins", "auth_events")])
    return out.where(F.col("users") > 0)


def rare_processes(proc: DataFrame, k: int = 3) -> DataFrame:
    """Process names seen on fewer than k computers, with event count and first time."""
    p = proc.where(F.col("process_name").isNotNull() & F.col("computer").isNotNull())
    per = p.groupBy("process_name").agg(F.count_distinct("computer").cast("long").alias("computers"),
                                        _cnt().alias("events"), F.min("time").alias("first_time"))
    return per.where(F.col("computers") < k)


def computer_degree(auth: DataFrame) -> DataFrame:
    """Per computer in any edge: distinct targets, distinct sources and self-authentications."""
    both = auth.where(F.col("src_computer").isNotNull() & F.col("dst_computer").isNotNull())
    edges = both.where(F.col("src_computer") != F.col("dst_computer")).select("src_computer", "dst_computer").distinct()
    zero = F.lit(0).cast("long")
    parts = [
        edges.select(F.col("src_computer").alias("computer"), F.lit(1).cast("long").alias("o"),
                     zero.alias("i"), zero.alias("s")),
        edges.select(F.col("dst_computer").alias("computer"), zero.alias("o"), F.lit(1).cast("long").alias("i"),
                     zero.alias("s")),
        both.where(F.col("src_computer") == F.col("dst_computer")).select(
            F.col("src_computer").alias("computer"), zero.alias("o"), zero.alias("i"), F.lit(1).cast("long").alias("s")),
    ]
    agg = union_all(parts).groupBy("computer").agg(F.sum("o").alias("out_degree"), F.sum("i").alias("in_degree"),
                                                  F.sum("s").alias("self_events"))
    return agg.where((F.col("out_degree") > 0) | (F.col("in_degree") > 0)).select(
        "computer", *[F.col(c).cast("long") for c in ("out_degree", "in_degree", "self_events")])


def daily_active_users(auth: DataFrame) -> DataFrame:
    """Per day: distinct users with a successful authentication and how many were first seen that day."""
    ok = auth.where(F.col("src_user").isNotNull() & F.col("time").isNotNull() & (F.col("outcome") == SUCCESS))
    days = ok.select("src_user", day_of("time").alias("day")).distinct()
    first = days.groupBy("src_user").agg(F.min("day").alias("day"))
    tagged = union_all([days.select("day", F.lit(1).alias("_a"), F.lit(0).alias("_n")),
                        first.select("day", F.lit(0).alias("_a"), F.lit(1).alias("_n"))])
    return tagged.groupBy("day").agg(F.sum("_a").cast("long").alias("active"),
                                     F.sum("_n").cast("long").alias("new_users"))
