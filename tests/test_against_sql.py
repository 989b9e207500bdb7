"""Every job with a checking SQL statement returns the same multiset of rows as DuckDB."""

import pytest

from logweave import jobs
from logweave.operators import analytics_sql, chains_sql, graph_algorithms_sql, investigate_sql, profile_sql, traverse_sql, triples_sql, validate_sql
from logweave.plans import export_sql, graph_sql, incremental_sql
from logweave.sources import raw_sql
from logweave.streaming import monitors_sql
from oracle import compare

CASES = {
    "users": (jobs.users, graph_sql.USERS_SQL),
    "computers": (jobs.computers, graph_sql.COMPUTERS_SQL),
    "computer_users": (jobs.computer_users, graph_sql.COMPUTER_USERS_SQL),
    "process_durations": (jobs.process_durations, graph_sql.PROCESS_DURATIONS_SQL),
    "user_logons": (jobs.user_logons, traverse_sql.USER_LOGONS_SQL),
    "first_users": (jobs.first_users, traverse_sql.FIRST_USERS_SQL),
    "login_endpoints": (jobs.login_endpoints, traverse_sql.LOGIN_ENDPOINTS_SQL),
    "reverse_hop": (jobs.reverse_hop, traverse_sql.REVERSE_HOP_SQL),
    "incoming_edges": (jobs.incoming_edges, traverse_sql.INCOMING_EDGES_SQL),
    "filtered_hop": (jobs.filtered_hop, traverse_sql.FILTERED_HOP_SQL),
    "find_by_value": (jobs.find_by_value, traverse_sql.FIND_BY_VALUE_SQL),
    "find_by_range": (jobs.find_by_range, traverse_sql.FIND_BY_RANGE_SQL),
    "find_by_datetime": (jobs.find_by_datetime, traverse_sql.FIND_BY_DATETIME_SQL),
    "user_triples": (jobs.user_triples, triples_sql.USER_TRIPLES_SQL),
    "computer_triples": (jobs.computer_triples, triples_sql.COMPUTER_TRIPLES_SQL),
    "computer_user_triples": (jobs.computer_user_triples, triples_sql.COMPUTER_USER_TRIPLES_SQL),
    "auth_triples": (jobs.auth_triples, triples_sql.AUTH_TRIPLES_SQL),
    "process_triples": (jobs.process_triples, triples_sql.PROCESS_TRIPLES_SQL),
    "dns_triples": (jobs.dns_triples, triples_sql.DNS_TRIPLES_SQL),
    "compromise_triples": (jobs.compromise_triples, triples_sql.COMPROMISE_TRIPLES_SQL),
    "flow_triples": (jobs.flow_triples, triples_sql.FLOW_TRIPLES_SQL),
    "rdf_typed_literals": (jobs.rdf_typed_literals, triples_sql.RDF_TYPED_LITERALS_SQL),
    "rdf_datetime_literals": (jobs.rdf_datetime_literals, triples_sql.RDF_DATETIME_LITERALS_SQL),
    "graph_export": (jobs.graph_export, validate_sql.GRAPH_EXPORT_SQL),
    "rdf_read": (jobs.rdf_read, validate_sql.RDF_READ_SQL),
    "import_graph": (jobs.import_graph, validate_sql.IMPORT_GRAPH_SQL),
    "lateral_movement_chains": (jobs.lateral_movement_chains, chains_sql.LATERAL_MOVEMENT_CHAINS_SQL),
    "triples_to_nodes": (jobs.triples_to_nodes, validate_sql.TRIPLES_TO_NODES_SQL),
    "schema_violations": (jobs.schema_violations, validate_sql.SCHEMA_VIOLATIONS_SQL),
    "graph_statistics": (jobs.graph_statistics, validate_sql.GRAPH_STATISTICS_SQL),
    "rdf_round_trip": (jobs.rdf_round_trip, validate_sql.RDF_ROUND_TRIP_SQL),
    "profile_logs": (jobs.profile_logs, profile_sql.PROFILE_LOGS_SQL),
    "null_shares": (jobs.null_shares, profile_sql.NULL_SHARES_SQL),
    "unexpected_share": (jobs.unexpected_share, profile_sql.UNEXPECTED_SHARE_SQL),
    "dedup_advice": (jobs.dedup_advice, profile_sql.DEDUP_ADVICE_SQL),
    "reject_audit": (jobs.reject_audit, profile_sql.REJECT_AUDIT_SQL),
    "csv_scan_auth": (jobs.csv_scan_auth, raw_sql.CSV_SCAN_AUTH_SQL),
    "csv_scan_flows": (jobs.csv_scan_flows, raw_sql.CSV_SCAN_FLOWS_SQL),
    "quarantine_bad_lines": (jobs.quarantine_bad_lines, raw_sql.QUARANTINE_BAD_LINES_SQL),
    "stage_logs": (jobs.stage_logs, raw_sql.STAGE_LOGS_SQL),
    "daily_login_fan_out": (jobs.daily_login_fan_out, analytics_sql.DAILY_LOGIN_FAN_OUT_SQL),
    "failed_logon_rate": (jobs.failed_logon_rate, analytics_sql.FAILED_LOGON_RATE_SQL),
    "new_login_edges": (jobs.new_login_edges, analytics_sql.NEW_LOGIN_EDGES_SQL),
    "hourly_event_counts": (jobs.hourly_event_counts, analytics_sql.HOURLY_EVENT_COUNTS_SQL),
    "top_auth_targets": (jobs.top_auth_targets, analytics_sql.TOP_AUTH_TARGETS_SQL),
    "process_lifetime_stats": (jobs.process_lifetime_stats, analytics_sql.PROCESS_LIFETIME_STATS_SQL),
    "flow_volume_by_pair": (jobs.flow_volume_by_pair, analytics_sql.FLOW_VOLUME_BY_PAIR_SQL),
    "port_profile": (jobs.port_profile, analytics_sql.PORT_PROFILE_SQL),
    "compromise_context": (jobs.compromise_context, analytics_sql.COMPROMISE_CONTEXT_SQL),
    "dns_then_auth": (jobs.dns_then_auth, analytics_sql.DNS_THEN_AUTH_SQL),
    "machine_account_roaming": (jobs.machine_account_roaming, analytics_sql.MACHINE_ACCOUNT_ROAMING_SQL),
    "domain_summary": (jobs.domain_summary, analytics_sql.DOMAIN_SUMMARY_SQL),
    "rare_processes": (jobs.rare_processes, analytics_sql.RARE_PROCESSES_SQL),
    "computer_degree": (jobs.computer_degree, analytics_sql.COMPUTER_DEGREE_SQL),
    "daily_active_users": (jobs.daily_active_users, analytics_sql.DAILY_ACTIVE_USERS_SQL),
    "incremental_user_ids": (jobs.incremental_user_ids, incremental_sql.INCREMENTAL_USER_IDS_SQL),
    "row_counts": (jobs.row_counts, profile_sql.ROW_COUNTS_SQL),
    "nested_logons": (jobs.nested_logons, traverse_sql.NESTED_LOGONS_SQL),
    "process_duration_triples": (jobs.process_duration_triples, triples_sql.PROCESS_DURATION_TRIPLES_SQL),
    "computer_components": (jobs.computer_components, graph_algorithms_sql.COMPUTER_COMPONENTS_SQL),
    "reachable_from_compromise": (jobs.reachable_from_compromise, graph_algorithms_sql.REACHABLE_FROM_COMPROMISE_SQL),
    "hops_to_busiest_target": (jobs.hops_to_busiest_target, graph_algorithms_sql.HOPS_TO_BUSIEST_TARGET_SQL),
    "stream_hourly_target_counts": (jobs.stream_hourly_target_counts, monitors_sql.STREAM_HOURLY_TARGET_COUNTS_SQL),
    "stream_flow_collapse": (jobs.stream_flow_collapse, monitors_sql.STREAM_FLOW_COLLAPSE_SQL),
    "incremental_export": (jobs.incremental_export, incremental_sql.INCREMENTAL_EXPORT_SQL),
    "incident_timeline": (jobs.incident_timeline, investigate_sql.INCIDENT_TIMELINE_SQL),
    "flow_users": (jobs.flow_users, investigate_sql.FLOW_USERS_SQL),
    "beaconing_flows": (jobs.beaconing_flows, investigate_sql.BEACONING_FLOWS_SQL),
    "reverse_hop_logins": (jobs.reverse_hop_logins, traverse_sql.REVERSE_HOP_LOGINS_SQL),
    "configured_export": (jobs.configured_export, export_sql.CONFIGURED_EXPORT_SQL),
    "duplicate_profile": (jobs.duplicate_profile, profile_sql.DUPLICATE_PROFILE_SQL),
    "unexpected_values": (jobs.unexpected_values, profile_sql.UNEXPECTED_VALUES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_smallest_scale(spark, small, name):
    job, sql = CASES[name]
    ok, msg = compare(job(spark, small), sql, small)
    assert ok, msg


# The odd tables hold nulls, repeated rows and repeated keys.
ODD_CASES = ["users", "computers", "computer_users",
             "process_durations", "user_logons", "auth_triples", "flow_triples", "profile_logs", "null_shares",
             "reject_audit", "csv_scan_auth", "csv_scan_flows", "quarantine_bad_lines", "schema_violations",
             "rdf_read", "triples_to_nodes", "graph_statistics", "dns_then_auth", "compromise_context",
             "domain_summary", "machine_account_roaming", "computer_degree", "incoming_edges", "incremental_user_ids", "duplicate_profile", "unexpected_values",
             "incident_timeline", "flow_users", "beaconing_flows", "reverse_hop_logins", "configured_export"]


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_sql_on_odd_rows(spark, odd, name):
    job, sql = CASES[name]
    ok, msg = compare(job(spark, odd), sql, odd)
    assert ok, msg


EVENTS = {
    "auth": (jobs.auth_events, graph_sql.AUTH_EVENTS_SQL),
    "process": (jobs.process_events, graph_sql.PROCESS_EVENTS_SQL),
    "dns": (jobs.dns_events, graph_sql.DNS_EVENTS_SQL),
    "compromise": (jobs.compromise_events, graph_sql.COMPROMISE_EVENTS_SQL),
    "flow": (jobs.flow_durations, graph_sql.FLOW_DURATIONS_SQL),
}


@pytest.mark.parametrize("tables", ["small", "odd"])
@pytest.mark.parametrize("name", EVENTS)
def test_events_match_sql_and_have_unique_ids(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    job, sql = EVENTS[name]
    events = job(spark, folder)
    ok, msg = compare(events.drop("node_id"), sql, folder)
    assert ok, msg
    assert events.where("node_id is null").isEmpty()
    assert events.select("node_id").distinct().count() == events.count()


def test_auth_events_are_not_sorted(spark, small):
    plan = jobs.auth_events(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" not in plan
