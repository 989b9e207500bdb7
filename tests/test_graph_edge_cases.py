"""Graph building on a hand-built edge-case set, checked against counts worked out by hand."""

import pytest
from pyspark.sql import functions as F

from edge_logs import write_edge_logs
from logweave import jobs
from logweave.plans.graph import EventGraph
from logweave.sources.logs import read_logs


@pytest.fixture(scope="module")
def edge_dir(spark, tmp_path_factory):
    return write_edge_logs(spark, str(tmp_path_factory.mktemp("edge")))


def test_entities_in_byte_order(spark, edge_dir):
    users = [(r.node_id, r.id, r.login, r.domain) for r in jobs.users(spark, edge_dir).orderBy("node_id").collect()]
    assert users == [(1, "C10$@D1", "C10$", "D1"), (2, "SYSTEM", None, None), (3, "U1@D1", "U1", "D1"),
                     (4, "U9@D1", "U9", "D1"), (5, "a@b@c", "a", "b@c")]
    comps = [r.id for r in jobs.computers(spark, edge_dir).orderBy("node_id").collect()]
    assert comps == ["C1", "C10", "C2", "C3", "C4", "C5"]
    cu = [(r.user_id, r.computer_id) for r in jobs.computer_users(spark, edge_dir).orderBy("node_id").collect()]
    assert cu == [(1, 2), (2, 2), (3, 1), (3, 3), (4, 1), (5, 3)]


def test_export_counts(spark, edge_dir, tmp_path):
    counts = {r.node_type: (r.nodes, r.triples) for r in jobs.graph_export(spark, edge_dir, str(tmp_path)).collect()}
    assert counts == {
        "User": (5, 18), "Computer": (6, 12), "ComputerUser": (6, 18), "AuthEvent": (4, 29),
        "ProcessEvent": (5, 25), "DnsEvent": (1, 4), "CompromiseEvent": (2, 9), "FlowDuration": (2, 19),
    }
    lines = spark.read.text(f"{tmp_path}/proc-events.rdf").collect()
    assert any(r.value.endswith('<processName> "P\\\\3" .') for r in lines)


def test_collapsed_repeats_and_intervals(spark, edge_dir):
    red = sorted((r.time, r.occurrences) for r in jobs.compromise_events(spark, edge_dir).collect())
    assert red == [(7, 3), (8, None)]
    flows = sorted((r.start_time, r.end_time, r.occurrences, r.bytes) for r in jobs.flow_durations(spark, edge_dir).collect())
    assert flows == [(60, 70, 2, 5000000000), (61, 61, None, None)]


def test_process_lifetimes(spark, edge_dir):
    got = sorted((r.process_name, r.start_time, r.end_time, r.duration)
                 for r in jobs.process_durations(spark, edge_dir).collect())
    assert got == sorted([("P1", 5, 9, 4), ("P1", 11, None, None), ("P2", None, 10, None)])


def test_profiles(spark, edge_dir):
    advice = {r.log: (r.duplicated_groups, r.advice) for r in jobs.dedup_advice(spark, edge_dir).collect()}
    assert advice == {"auth": (1, "enable"), "proc": (0, "keep"), "flow": (1, "keep"), "dns": (0, "keep"),
                      "red": (1, "keep")}
    share = jobs.unexpected_share(spark, edge_dir).first()
    assert (share.total, share.unexpected, share.share_percent) == (5, 1, 20.0)


def test_reject_law(spark, edge_dir):
    for r in jobs.reject_audit(spark, edge_dir).collect():
        assert r.input_rows == r.weighted_nodes + r.rejected_rows, r
    audit = {r.log: r.rejected_rows for r in jobs.reject_audit(spark, edge_dir).collect()}
    assert audit == {"auth": 1, "proc": 0, "flow": 0, "dns": 1, "red": 0}


def test_no_python_udf_in_plans(spark, edge_dir):
    graph = EventGraph(read_logs(spark, edge_dir))
    for t in ("AuthEvent", "FlowDuration", "CompromiseEvent"):
        plan = graph.nodes(t)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_fast_ids_do_not_shuffle_logs(spark, edge_dir):
    graph = EventGraph(read_logs(spark, edge_dir), ids="fast")
    plan = graph.events("ProcessEvent")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan and "Exchange rangepartitioning" not in plan
    assert graph.events("ProcessEvent").select(F.count_distinct("node_id")).first()[0] == 5
