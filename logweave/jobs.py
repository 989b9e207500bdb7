"""Ready-to-run jobs: each takes a SparkSession and a folder of Parquet tables.

These are the user-facing entry points: they read the five logs (or the raw
text tables) from `tables_dir`, run one operator or plan over the whole
tables and return a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.catalog import EVENT_TYPES, EXPORT_TYPES, LOG_ORDER, LOGS, NODE_TYPES
from logweave.operators import analytics, approx, chains, investigate, learning, profile, traverse, validate
from logweave.operators import graph_algorithms as algorithms
from logweave.operators.keys import lookup_ids, union_all
from logweave.operators.numbering import Numbered
from logweave.operators.triples import graph_triples, type_triples
from logweave.plans import deliveries, export, incremental
from logweave.plans.graph import EventGraph, user_table
from logweave.plans.import_graph import import_nodes
from logweave.session import scratch_path
from logweave.sources import raw
from logweave.sources.logs import read_logs, read_table, split_by_time
from logweave.sources.rdf import parse_rdf_lines, read_rdf_text
from logweave.streaming import export as stream_export
from logweave.streaming import monitors


def _graph(spark: SparkSession, tables_dir: str, ids: str = "ordered") -> EventGraph:
    return EventGraph(read_logs(spark, tables_dir), ids=ids)


# Entities -----------------------------------------------------------------

def users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users seen anywhere in the logs, numbered 1..n in byte order, with login and domain."""
    return _graph(spark, tables_dir).users


def computers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Computers named in any of the nine computer columns, numbered 1..n in byte order."""
    return _graph(spark, tables_dir).computers


def computer_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins: distinct (user, computer) pairings, numbered and linked to user and computer ids."""
    return _graph(spark, tables_dir).computer_users


# Events -------------------------------------------------------------------
# Their ids are unique, but not those of the exported graph: no log is sorted for them.

def auth_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every authentication row linked to its source and destination logins (repeats kept)."""
    return _graph(spark, tables_dir, ids="fast").events("AuthEvent")


def process_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every process start or end row linked to its login (repeats and odd types kept)."""
    return _graph(spark, tables_dir, ids="fast").events("ProcessEvent")


def dns_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every DNS resolution linked to the asking and the resolved computer."""
    return _graph(spark, tables_dir, ids="fast").events("DnsEvent")


def compromise_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Red-team rows collapsed with repeat counts, linked to the source login and target computer."""
    return _graph(spark, tables_dir, ids="fast").events("CompromiseEvent")


def flow_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows collapsed with repeat counts, as intervals between two computers."""
    return _graph(spark, tables_dir, ids="fast").events("FlowDuration")


def process_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Process lifetimes from paired Start and End events, unmatched halves kept open."""
    return _graph(spark, tables_dir, ids="fast").process_durations


# Traversals ---------------------------------------------------------------

def user_logons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: ten users, their logins and where each login authenticates to, as flat rows."""
    return traverse.user_logons(_graph(spark, tables_dir))


def nested_logons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship traversal as one nested row per user with sorted arrays."""
    return traverse.nested_logons(_graph(spark, tables_dir))


def first_users(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first n users by node id."""
    return traverse.first_nodes(_graph(spark, tables_dir).users, n)


def login_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each login with the names its user and computer edges point to."""
    return traverse.login_endpoints(_graph(spark, tables_dir))


def reverse_hop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per computer, incoming edge and node type, the number of pointing nodes."""
    return traverse.reverse_hop(_graph(spark, tables_dir, ids="fast"))


def incoming_edges(spark: SparkSession, tables_dir: str, target: str = "ComputerUser") -> DataFrame:
    """Per node of a type (default: logins), incoming edge and node type, the number of pointing nodes."""
    return traverse.incoming_edges(_graph(spark, tables_dir, ids="fast"), target)


def reverse_hop_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and login, incoming edge and node type, the number of pointing nodes, with names."""
    return traverse.reverse_hop_logins(_graph(spark, tables_dir))


def filtered_hop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per login, failed authentication events it started (0 if none)."""
    return traverse.filtered_hop(_graph(spark, tables_dir, ids="fast"))


def find_by_value(spark: SparkSession, tables_dir: str, prop: str = "outcome", value: str = "Fail") -> DataFrame:
    """Nodes whose indexed string property equals a value (default: failed authentications)."""
    return traverse.find_by_value(_graph(spark, tables_dir), prop, value)


def find_by_range(spark: SparkSession, tables_dir: str, prop: str = "time", lo: int = 0,
                  hi: int = 86399) -> DataFrame:
    """Event and flow nodes whose indexed integer property is in [lo, hi] (default: day 0)."""
    return traverse.find_by_range(_graph(spark, tables_dir), prop, lo, hi)


def find_by_datetime(spark: SparkSession, tables_dir: str, start: str = "1970-01-02 00:00:00",
                     until: str = "1970-01-03 00:00:00", epoch: str = "1970-01-01 00:00:00") -> DataFrame:
    """Events and flows in a calendar range, with the hour each falls into (default: day 1)."""
    return traverse.find_by_datetime(_graph(spark, tables_dir), start, until, epoch)


# Triples and export ---------------------------------------------------------

def _triples_job(node_type: str, doc: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return type_triples(_graph(spark, tables_dir), node_type)

    job.__doc__ = doc
    return job


user_triples = _triples_job("User", "Each user as triples: type, id, and login and domain when the id splits.")
computer_triples = _triples_job("Computer", "Each computer as two triples: type and id.")
computer_user_triples = _triples_job("ComputerUser", "Each login as triples: type and edges to its user and computer.")
auth_triples = _triples_job("AuthEvent", "Each auth event as triples: type, both logins, non-null properties, time.")
process_triples = _triples_job("ProcessEvent", "Each process event as triples: type, login, name, type, time.")
dns_triples = _triples_job("DnsEvent", "Each DNS event as triples: type, both computers and time.")
compromise_triples = _triples_job("CompromiseEvent", "Each compromise as triples: login, target, time, repeats.")
flow_triples = _triples_job("FlowDuration", "Each collapsed flow as triples: computers, properties, interval, repeats.")
process_duration_triples = _triples_job(
    "ProcessDuration", "Each process lifetime as triples: type, login, name and the known interval ends.")


def rdf_typed_literals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All eight node types as triples whose literals carry XML Schema datatype tags."""
    return graph_triples(_graph(spark, tables_dir), EXPORT_TYPES, typed=True)


def rdf_datetime_literals(spark: SparkSession, tables_dir: str, epoch_seconds: int = 0) -> DataFrame:
    """Event and flow triples with time, start and end written as UTC dateTime literals."""
    return graph_triples(_graph(spark, tables_dir), EVENT_TYPES, datetime_epoch=epoch_seconds)


def graph_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None, typed: bool = False,
                 datetime_epoch: int | None = None, dedup: dict[str, bool] | None = None) -> DataFrame:
    """Build the graph and write each node type as gzip RDF text; returns nodes and lines per type.

    `typed` adds datatypes to literals, `datetime_epoch` writes times as dateTime literals, and `dedup`
    says by log (auth, proc, flow, dns, red) whether repeated rows become one node.
    """
    out = out_dir or scratch_path(spark, "export")
    graph = EventGraph(read_logs(spark, tables_dir), dedup=dedup)
    return export.graph_export(graph, out, typed=typed, datetime_epoch=datetime_epoch)


def configured_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export with datatypes, calendar times and repeated rows of every log as one node; describes the written text."""
    out = out_dir or scratch_path(spark, "export")
    graph_export(spark, tables_dir, out, typed=True, datetime_epoch=0, dedup=dict.fromkeys(LOGS, True))
    return export.describe_export(spark, out)


def resume_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export that keeps node types finished by an earlier run and rewrites only unfinished ones."""
    out = out_dir or scratch_path(spark, "export")
    return export.resume_export(_graph(spark, tables_dir), out)


# Reading RDF back -----------------------------------------------------------

def _rdf(spark: SparkSession, tables_dir: str):
    return parse_rdf_lines(read_table(spark, tables_dir, "rdf_lines").select("line_no", "line"))


def rdf_read(spark: SparkSession, tables_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Exported RDF lines as triples with escapes undone; malformed lines are written to `rejects_dir`."""
    good, bad = _rdf(spark, tables_dir)
    bad.write.mode("overwrite").parquet(rejects_dir or scratch_path(spark, "rdf-rejects"))
    return good.select("line_no", "subject", "predicate", "object_node", "value", "datatype")


def rdf_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The malformed lines of exported RDF, with their line numbers."""
    _, bad = _rdf(spark, tables_dir)
    return bad


def import_graph(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exported RDF as nodes of all nine types, written as one table by type, with the malformed lines beside it."""
    lines = read_table(spark, tables_dir, "rdf_lines").select("line_no", "line")
    return import_nodes(lines, out_dir or scratch_path(spark, "imported"))


def triples_to_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authentication event nodes rebuilt from read-back triples, one column per property."""
    good, _ = _rdf(spark, tables_dir)
    nodes = validate.typed_nodes(good, "AuthEvent")
    return nodes.select("node", F.col("src_computer_user_id").alias("source_computer_user"),
                        F.col("dst_computer_user_id").alias("destination_computer_user"), "auth_type",
                        "logon_type", "auth_orientation", "outcome", "time", "occurrences")


def schema_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad lines, undeclared predicates, mistyped values and dangling edges of exported RDF."""
    good, bad = _rdf(spark, tables_dir)
    return validate.schema_violations(good, bad)


def graph_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes and triples per node type of exported RDF."""
    good, _ = _rdf(spark, tables_dir)
    return validate.graph_statistics(good)


def rdf_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write process event triples as text, read them back and rebuild the event rows."""
    out = out_dir or scratch_path(spark, "round-trip")
    graph = _graph(spark, tables_dir)
    _, lines = export.export_type(graph, "ProcessEvent", out)
    good, _ = parse_rdf_lines(read_rdf_text(spark, f"{out.rstrip('/')}/{NODE_TYPES['ProcessEvent'].directory}"))
    # A compressed file is read by one task, however large; nodes are rebuilt from parts of about a million lines.
    nodes = validate.typed_nodes(good.repartition(lines // 1_000_000 + 1, "subject"), "ProcessEvent")
    return nodes.select(
        F.regexp_extract("node", r"^_:proc([0-9]+)$", 1).cast("long").alias("node_id"),
        F.regexp_extract("computer_user_id", r"^_:cu([0-9]+)$", 1).cast("long").alias("computer_user_id"),
        "process_name", "event_type", "time", "occurrences")


# Profiles -------------------------------------------------------------------

def profile_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, nulls per column, duplicated groups, surplus rows and unexpected process types per log."""
    return profile.profile_logs(read_logs(spark, tables_dir))


def null_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each log column with nulls: null count, row count and share."""
    return profile.null_shares(read_logs(spark, tables_dir))


def unexpected_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Process events whose type is neither Start nor End, and their share in percent."""
    return profile.unexpected_event_types(read_logs(spark, tables_dir).proc)


def dedup_advice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of the per-log deduplication switches against the duplicates in the data."""
    return profile.dedup_advice(read_logs(spark, tables_dir))


def reject_audit(spark: SparkSession, tables_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Per log: input rows, rejected rows, nodes and weighted nodes; keeps the rejected rows."""
    graph = _graph(spark, tables_dir, ids="fast")
    profile.write_rejects(graph, rejects_dir or scratch_path(spark, "rejects"))
    return profile.reject_audit(graph)


# Raw text ---------------------------------------------------------------------

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_lines").select("line_no", "file", "line")


def csv_scan_auth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw authentication lines parsed with the fixed nine-column schema."""
    return raw.parse_lines(raw.log_lines_of(_lines(spark, tables_dir), "auth").select("line_no", "line"), "auth")


def csv_scan_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw flow lines parsed with the fixed nine-column schema."""
    return raw.parse_lines(raw.log_lines_of(_lines(spark, tables_dir), "flow").select("line_no", "line"), "flow")


def quarantine_bad_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw lines without the exact shape of their file, also written to a quarantine folder."""
    bad = raw.quarantine(_lines(spark, tables_dir))
    path = f"{(out_dir or scratch_path(spark, 'staged')).rstrip('/')}/_quarantine"
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stage_logs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed Parquet copies of the raw files, written once; returns the rows of each copy."""
    return raw.stage_logs(_lines(spark, tables_dir), out_dir or scratch_path(spark, "staged"))


def raw_logs_to_graph(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Five raw text logs to the written graph in one call; returns nodes and lines per type.

    `out_dir` gets the typed copy (`staged`), which later calls read instead of the text, and the RDF text
    with its rejects (`graph`).
    """
    out = (out_dir or scratch_path(spark, "delivery")).rstrip("/")
    if not raw.is_staged(spark, f"{out}/staged"):
        raw.stage_logs(_lines(spark, tables_dir), f"{out}/staged")
    return export.graph_export(EventGraph(raw.staged_logs(spark, f"{out}/staged")), f"{out}/graph")


def append_delivery(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Add one delivery of raw log lines (line_no, file, line) to the graph that earlier runs left in `out_dir`."""
    staged = scratch_path(spark, "delivery")
    raw.stage_logs(lines, staged)
    return deliveries.append_delivery(raw.staged_logs(spark, staged), out_dir)


# Analytics ------------------------------------------------------------------

def _log(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_logs(spark, tables_dir).get(name)


def daily_login_fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and day: successful logons and distinct computers logged on to."""
    return analytics.daily_login_fan_out(_log(spark, tables_dir, "auth"))


def failed_logon_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source user: attempts, failures and failure share (password guessing)."""
    return analytics.failed_logon_rate(_log(spark, tables_dir, "auth"))


def lateral_movement_chains(spark: SparkSession, tables_dir: str, window: int = 3600, min_hops: int = 3) -> DataFrame:
    """Logons that end a chain of hops from computer to computer (an intruder's trace), with its length and start."""
    return chains.lateral_movement_chains(_log(spark, tables_dir, "auth"), window, min_hops)


def new_login_edges(spark: SparkSession, tables_dir: str, baseline: int = 604800) -> DataFrame:
    """User-to-computer edges first seen after a baseline week (lateral movement signal)."""
    return analytics.new_login_edges(_log(spark, tables_dir, "auth"), baseline)


def hourly_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every log per hour, for activity timelines."""
    return analytics.hourly_event_counts(read_logs(spark, tables_dir))


def top_auth_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most attempted target computers."""
    return analytics.top_auth_targets(_log(spark, tables_dir, "auth"))


def process_lifetime_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per process name: closed and open lifetimes and the spread of closed durations."""
    return analytics.process_lifetime_stats(_graph(spark, tables_dir, ids="fast").process_durations)


def flow_volume_by_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic between each pair of computers, repeated rows counted once."""
    return analytics.flow_volume_by_pair(_log(spark, tables_dir, "flow"))


def port_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per destination port: flows, distinct clients, bytes and protocols."""
    return analytics.port_profile(_log(spark, tables_dir, "flow"))


def compromise_context(spark: SparkSession, tables_dir: str, window: int = 3600) -> DataFrame:
    """Each known compromise with the user's authentication activity in the hour around it."""
    logs = read_logs(spark, tables_dir)
    return analytics.compromise_context(logs.red, logs.auth, window)


def incident_timeline(spark: SparkSession, tables_dir: str, window: int = 3600) -> DataFrame:
    """What every log shows on each compromised computer in the hour after the compromise."""
    return investigate.incident_timeline(read_logs(spark, tables_dir), window)


def flow_users(spark: SparkSession, tables_dir: str, window: int = 28800) -> DataFrame:
    """Each flow with the person who last logged on at its source computer within eight hours."""
    logs = read_logs(spark, tables_dir)
    return investigate.flow_users(logs.flow, logs.auth, window)


def beaconing_flows(spark: SparkSession, tables_dir: str, min_contacts: int = 10) -> DataFrame:
    """Computers that contact another one again and again, with how regular the intervals are (malware calling home)."""
    return investigate.beaconing_flows(_log(spark, tables_dir, "flow"), min_contacts)


def dns_then_auth(spark: SparkSession, tables_dir: str, gap: int = 60) -> DataFrame:
    """Resolutions followed within a minute by an authentication to the resolved computer."""
    logs = read_logs(spark, tables_dir)
    return analytics.dns_then_auth(logs.dns, logs.auth, gap)


def machine_account_roaming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Machine accounts authenticating from a computer other than their own."""
    return analytics.machine_account_roaming(_log(spark, tables_dir, "auth"))


def domain_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user domain: users, logins and authentication events."""
    return analytics.domain_summary(_graph(spark, tables_dir, ids="fast"))


def rare_processes(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Process names seen on fewer than k computers."""
    return analytics.rare_processes(_log(spark, tables_dir, "proc"), k)


def computer_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per computer: distinct authentication targets and sources, and self-authentications."""
    return analytics.computer_degree(_log(spark, tables_dir, "auth"))


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: active users with a successful authentication and how many were new."""
    return analytics.daily_active_users(_log(spark, tables_dir, "auth"))


# Graph algorithms -------------------------------------------------------------

def _auth_edges(auth: DataFrame, success_only: bool) -> DataFrame:
    cond = F.col("src_computer").isNotNull() & F.col("dst_computer").isNotNull() & (
        F.col("src_computer") != F.col("dst_computer"))
    if success_only:
        cond = cond & (F.col("outcome") == "Success")
    return auth.where(cond)


def _named(result: DataFrame, nodes, key: str = "node", out: str = "computer") -> DataFrame:
    return lookup_ids(result, nodes.df.select(F.col("node_id").alias("_n"), F.col("name").alias(out)),
                      {key: "_n"}, out, out, nodes.est_bytes)


def computer_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of computers linked by authentications, flows and name resolutions."""
    logs = read_logs(spark, tables_dir)
    graph = EventGraph(logs, ids="fast")
    comps = graph.computer_ids
    nodes = Numbered(comps.df.select("node_id", F.col("id").alias("name")), comps.rows, comps.est_bytes)
    pairs = union_all([
        logs.auth.select(F.col("src_computer").alias("src"), F.col("dst_computer").alias("dst")),
        logs.flow.select(F.col("src_computer").alias("src"), F.col("dst_computer").alias("dst")),
        logs.dns.select(F.col("src_computer").alias("src"), F.col("resolved_computer").alias("dst")),
    ]).where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))).distinct()
    edges = algorithms.encode_edges(pairs, nodes)
    labels = algorithms.connected_components(nodes.df.select(F.col("node_id").alias("node")), edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("size"))
    named = _named(_named(labels.join(sizes, "label"), nodes), nodes, key="label", out="component")
    return named.select("computer", "component", "size")


def reachable_from_compromise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Computers reachable by successful authentications from red-team source computers, with hops."""
    logs = read_logs(spark, tables_dir)
    e = _auth_edges(logs.auth, True).select(F.col("src_computer").alias("src"), F.col("dst_computer").alias("dst"))
    names = union_all([e.select(F.col("src").alias("name")), e.select(F.col("dst").alias("name")),
                       logs.red.select(F.col("src_computer").alias("name"))])
    nodes = algorithms.number_nodes(names)
    sources = lookup_ids(logs.red.where(F.col("src_computer").isNotNull()).select("src_computer"), nodes.df,
                         {"src_computer": "name"}, "node_id", "node", nodes.est_bytes)
    hops = algorithms.bfs_hops(algorithms.encode_edges(e.distinct(), nodes), sources)
    return _named(hops, nodes).select("computer", F.col("hops").cast("int"))


def hops_to_busiest_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authentication hops from each computer to the most targeted computer."""
    auth = read_logs(spark, tables_dir).auth
    target = (auth.where(F.col("dst_computer").isNotNull()).groupBy("dst_computer").agg(F.count(F.lit(1)).alias("n"))
              .orderBy(F.col("n").desc(), F.col("dst_computer").asc()).limit(1))
    e = _auth_edges(auth, False).select(F.col("dst_computer").alias("src"), F.col("src_computer").alias("dst"))
    names = union_all([auth.select(F.col("src_computer").alias("name")), auth.select(F.col("dst_computer").alias("name"))])
    nodes = algorithms.number_nodes(names)
    sources = lookup_ids(target, nodes.df, {"dst_computer": "name"}, "node_id", "node", nodes.est_bytes)
    hops = algorithms.bfs_hops(algorithms.encode_edges(e.distinct(), nodes), sources)
    return _named(hops, nodes).select("computer", F.col("hops").cast("int"))


def time_respecting_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest time each computer could be reached from a compromise by time-ordered authentications."""
    logs = read_logs(spark, tables_dir)
    e = _auth_edges(logs.auth, True).where(F.col("time").isNotNull()).select(
        F.col("src_computer").alias("src"), F.col("dst_computer").alias("dst"), F.col("time").alias("t"))
    seeds = logs.red.where(F.col("time").isNotNull() & F.col("src_computer").isNotNull()
                           & F.col("dst_computer").isNotNull()).select(F.col("dst_computer").alias("name"), "time")
    nodes = algorithms.number_nodes(union_all([e.select(F.col("src").alias("name")), e.select(F.col("dst").alias("name")),
                                               seeds.select("name")]))
    seeds = lookup_ids(seeds, nodes.df, {"name": "name"}, "node_id", "node", nodes.est_bytes)
    spread = algorithms.earliest_arrival(algorithms.encode_edges(e.distinct(), nodes), seeds)
    return _named(spread, nodes).select("computer", F.col("reached_time").cast("int"), F.col("hops").cast("int"))


def computer_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of computers in the directed authentication graph (damping 0.85)."""
    auth = read_logs(spark, tables_dir).auth
    names = union_all([auth.select(F.col("src_computer").alias("name")), auth.select(F.col("dst_computer").alias("name"))])
    nodes = algorithms.number_nodes(names)
    e = _auth_edges(auth, False).select(F.col("src_computer").alias("src"), F.col("dst_computer").alias("dst")).distinct()
    ranks = algorithms.pagerank(nodes.df.select(F.col("node_id").alias("node")), algorithms.encode_edges(e, nodes))
    return _named(ranks, nodes).select("computer", F.col("rank").cast("double"))


def login_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Communities of computers sharing users, by label propagation on the login graph.

    Returns computer, community (the name of the computer whose label won) and size.
    """
    graph = _graph(spark, tables_dir)
    memberships = graph.computer_users.select(F.col("user_id").alias("member"), F.col("computer_id").alias("item"))
    labels = algorithms.label_propagation(memberships)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("size"))
    comps = graph.computer_ids
    nodes = Numbered(comps.df.select("node_id", F.col("id").alias("name")), comps.rows, comps.est_bytes)
    named = _named(_named(labels.join(sizes, "label"), nodes, key="item"), nodes, key="label", out="community")
    return named.select("computer", "community", "size")


# Approximate summaries and sampling ------------------------------------------

def approx_distinct_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per target computer: estimated distinct source users (HLL sketch) and exact attempts."""
    return approx.approx_distinct_sources(_log(spark, tables_dir, "auth"))


def approx_bytes_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per destination port: median, 90th and 99th percentile of flow bytes."""
    return approx.approx_bytes_quantiles(_log(spark, tables_dir, "flow"))


def approx_heavy_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Computers receiving at least one percent of all authentication attempts."""
    return approx.heavy_targets(_log(spark, tables_dir, "auth"))


def approx_daily_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: estimated distinct logins and distinct users across auth and proc."""
    return approx.approx_daily_logins(read_logs(spark, tables_dir))


def sample_logs(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42,
                out_dir: str | None = None) -> DataFrame:
    """A reproducible Bernoulli sample of every log, written as tables; returns rows and sampled counts."""
    counts = approx.sample_logs(read_logs(spark, tables_dir), out_dir or scratch_path(spark, "samples"),
                                fraction, seed)
    return spark.createDataFrame(counts, "log string, rows bigint, sampled bigint")


# Incremental dictionaries -----------------------------------------------------

BATCH_CUT = 2419200


def incremental_user_ids(spark: SparkSession, tables_dir: str, cut: int = BATCH_CUT,
                         out_dir: str | None = None) -> DataFrame:
    """User dictionary of a first batch (time < cut), extended by the second batch without renumbering."""
    first, second = split_by_time(read_logs(spark, tables_dir), cut)
    g1, g2 = EventGraph(first), EventGraph(second)
    existing = g1.user_ids.df.select("node_id", "id").withColumn("first_batch", F.lit(1))
    stored = f"{(out_dir or scratch_path(spark, 'users')).rstrip('/')}"
    existing.write.mode("overwrite").parquet(f"{stored}/v1")
    candidates = g2.pairs.where(F.col("user").isNotNull()).select(F.col("user").alias("id"))
    merged = incremental.extend_dictionary(spark.read.parquet(f"{stored}/v1"), candidates, ["id"],
                                           g1.user_ids.rows, batch=2)
    merged.write.mode("overwrite").parquet(f"{stored}/v2")
    out = user_table(spark.read.parquet(f"{stored}/v2"))
    return out.join(spark.read.parquet(f"{stored}/v2").select("id", "first_batch"), "id").select(
        "id", "node_id", "login", "domain", F.col("first_batch").cast("int"))


# Streaming ----------------------------------------------------------------------

def _table_path(tables_dir: str, log: str) -> str:
    """A glob matching exactly the log's table, whether it is one Parquet file or a folder of them."""
    return f"{tables_dir.rstrip('/')}/{LOGS[log].table}.parque[t]"


def stream_hourly_target_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Streaming count of authentication attempts and failures per target computer and hour."""
    return monitors.hourly_target_counts(spark, _table_path(tables_dir, "auth"),
                                         state_dir or scratch_path(spark, "stream"))


def stream_failed_logon_bursts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Streaming alert: five or more failed authentications of a user within ten minutes."""
    return monitors.failed_logon_bursts(spark, _table_path(tables_dir, "auth"),
                                        state_dir or scratch_path(spark, "stream"))


def stream_login_sessions(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Streaming sessions of each login separated by thirty minutes of silence."""
    return monitors.login_sessions(spark, _table_path(tables_dir, "auth"), state_dir or scratch_path(spark, "stream"))


def stream_flow_collapse(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Streaming collapse of repeated flow rows into flow nodes with occurrence counts."""
    return monitors.flow_collapse(spark, _table_path(tables_dir, "flow"), state_dir or scratch_path(spark, "stream"))


def stream_first_seen_logins(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Each login pair once, with its first time and role, from the authentication stream."""
    return monitors.first_seen_logins(spark, _table_path(tables_dir, "auth"),
                                      state_dir or scratch_path(spark, "stream"))


def stream_dns_auth_join(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream-stream join of resolutions with authentications to the resolved computer within a minute."""
    return monitors.dns_auth_join(spark, _table_path(tables_dir, "dns"), _table_path(tables_dir, "auth"),
                                  state_dir or scratch_path(spark, "stream"))


def stream_log_profile(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running row and null counts per column of the five logs as they stream in."""
    return monitors.log_profile(spark, {log: _table_path(tables_dir, log) for log in LOG_ORDER},
                                state_dir or scratch_path(spark, "stream"))


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per log and in total."""
    return profile.row_counts(read_logs(spark, tables_dir))


# Learning -------------------------------------------------------------------------

def compromise_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every authentication event scored for compromise by a model trained on red-team labels."""
    logs = read_logs(spark, tables_dir)
    _, scored = learning.compromise_classifier(logs.auth, logs.red)
    return scored


def login_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and day: activity and its anomaly score against the user's own earlier days."""
    logs = read_logs(spark, tables_dir)
    return learning.login_anomaly_scores(logs.auth, logs.proc)


def user_behaviour_clusters(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Users clustered by activity profile, with the distance to their cluster centre."""
    logs = read_logs(spark, tables_dir)
    return learning.user_behaviour_clusters(logs.auth, logs.proc, k)


def incremental_export(spark: SparkSession, tables_dir: str, cut: int = BATCH_CUT,
                       out_dir: str | None = None) -> DataFrame:
    """Export the rows before day 28, then add the later rows in place; new, updated and total nodes per type."""
    return incremental.incremental_export(read_logs(spark, tables_dir), out_dir or scratch_path(spark, "export"), cut)


def stream_export_auth(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streaming RDF export of authentication events with dictionaries extended batch by batch."""
    return stream_export.export_auth_stream(spark, _table_path(tables_dir, "auth"),
                                            out_dir or scratch_path(spark, "stream-export"))


def duplicate_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log: distinct rows occurring more than once, and surplus rows beyond the first copies."""
    return profile.duplicate_profile(read_logs(spark, tables_dir))


def unexpected_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The process rows whose event type is neither Start nor End, for inspection."""
    return profile.unexpected_rows(read_logs(spark, tables_dir).proc)
