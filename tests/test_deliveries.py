"""Deliveries added by separate calls: totals equal those of one export over all lines so far, and ids stay."""

import duckdb
import pytest
from pyspark.sql import functions as F

from logweave import jobs
from logweave.catalog import EXPORT_TYPES, LOGS
from logweave.operators.validate_sql import GRAPH_EXPORT_SQL
from logweave.plans import deliveries
from logweave.sources.raw import stage_logs, staged_logs

# Distinct accepted rows that occur both in this delivery and before it.
UPDATED = {
    "FlowDuration": "flow_log WHERE time IS NOT NULL AND duration IS NOT NULL AND src_computer IS NOT NULL AND dst_computer IS NOT NULL",
    "CompromiseEvent": "redteam_log WHERE time IS NOT NULL AND user_name IS NOT NULL AND src_computer IS NOT NULL AND dst_computer IS NOT NULL",
}


def logs_of(spark, lines, folder):
    stage_logs(lines, folder)
    con = duckdb.connect()
    for name, log in staged_logs(spark, folder).items():
        con.register(LOGS[name].table, log.toArrow())
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_three_deliveries(spark, data_root, tmp_path, folder):
    out = str(tmp_path / "out")
    lines = spark.read.parquet(f"{data_root}/{folder}/log_lines.parquet").select("line_no", "file", "line")
    names, before = {}, {t: 0 for t in EXPORT_TYPES}
    for n in (1, 2, 3):
        result = jobs.append_delivery(spark, lines.where(F.pmod("line_no", F.lit(3)) == n - 1), out).collect()
        so_far = logs_of(spark, lines.where(F.pmod("line_no", F.lit(3)) < n), str(tmp_path / f"all{n}"))
        own = logs_of(spark, lines.where(F.pmod("line_no", F.lit(3)) == n - 1), str(tmp_path / f"own{n}"))
        earlier = logs_of(spark, lines.where(F.pmod("line_no", F.lit(3)) < n - 1), str(tmp_path / f"earlier{n}"))
        expected = sorted((t, nodes, triples or 0) for t, nodes, triples in so_far.execute(GRAPH_EXPORT_SQL).fetchall())
        assert sorted((r.node_type, r.total_nodes, r.total_triples) for r in result) == expected
        for r in result:
            assert (r.delivery, r.new_nodes) == (n, r.total_nodes - before[r.node_type])
            repeated = 0
            if r.node_type in UPDATED:
                query = f"SELECT DISTINCT * FROM {UPDATED[r.node_type]}"
                repeated = len(set(own.execute(query).fetchall()) & set(earlier.execute(query).fetchall()))
            assert r.updated_nodes == repeated, r
            before[r.node_type] = r.total_nodes
        ids = {r.value for r in deliveries.exported_lines(spark, out, "User").where("value like '% <id> %'").collect()}
        assert names.setdefault("users", ids) <= ids
        names["users"] = ids
    assert deliveries.finished_deliveries(spark, out).count() == 24

    written = {t: deliveries.exported_lines(spark, out, t) for t in EXPORT_TYPES}
    assert {t: df.count() for t, df in written.items()} == {r.node_type: r.total_triples for r in result}
    # As text without ids, flows and compromises with their occurrences equal those of one export of everything.
    jobs.raw_logs_to_graph(spark, f"{data_root}/{folder}", str(tmp_path / "whole"))
    for t, directory in (("FlowDuration", "flow-durations.rdf"), ("CompromiseEvent", "compromise-events.rdf")):
        whole = spark.read.text(f"{tmp_path}/whole/graph/{directory}")
        assert bodies(written[t]) == bodies(whole)
    # Every edge leads to a node that is written.
    terms = spark.read.text([f"{out}/deliveries/{n}/rdf/*" for n in (1, 2, 3)]).select(F.split("value", " ").alias("t"))
    defined = terms.where("t[1] = '<dgraph.type>'").select(F.col("t")[0].alias("o"))
    assert defined.distinct().count() == defined.count()
    assert terms.select(F.col("t")[2].alias("o")).where("o like '\\_:%'").join(defined, "o", "left_anti").isEmpty()


def bodies(lines):
    """Each node's literals, sorted, without its label and its edges, whose ids depend on the order of deliveries."""
    parts = lines.select(F.substring_index("value", " ", 1).alias("s"), F.expr("substr(value, instr(value, ' '))").alias("rest"))
    nodes = parts.where("rest not like '% \\_:%'").groupBy("s").agg(F.sort_array(F.collect_list("rest")).alias("b"))
    return sorted(map(str, (r.b for r in nodes.collect())))


def test_a_stopped_delivery_changes_nothing_and_is_written_again(spark, small, tmp_path, monkeypatch):
    out = str(tmp_path / "out")
    lines = spark.read.parquet(f"{small}/log_lines.parquet").select("line_no", "file", "line")
    jobs.append_delivery(spark, lines.where("line_no % 2 = 0"), out)
    before = sorted(deliveries.exported_lines(spark, out, "FlowDuration").collect())

    def fail(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(deliveries, "count_triples", fail)
        with pytest.raises(OSError):
            jobs.append_delivery(spark, lines.where("line_no % 2 = 1"), out)
    assert sorted(deliveries.exported_lines(spark, out, "FlowDuration").collect()) == before
    again = jobs.append_delivery(spark, lines.where("line_no % 2 = 1"), out).collect()
    whole = {r.node_type: (r.nodes, r.triples) for r in jobs.raw_logs_to_graph(spark, small).collect()}
    assert {r.node_type: (r.total_nodes, r.total_triples) for r in again} == whole


def test_an_empty_delivery(spark, small, tmp_path):
    out = str(tmp_path / "out")
    lines = spark.read.parquet(f"{small}/log_lines.parquet").select("line_no", "file", "line")
    assert {r.total_nodes for r in jobs.append_delivery(spark, lines.limit(0), out).collect()} == {0}
    first = jobs.append_delivery(spark, lines, out).collect()
    second = jobs.append_delivery(spark, lines.limit(0), out).collect()
    assert [(r.node_type, r.total_nodes, r.total_triples) for r in first] == [(r.node_type, r.total_nodes, r.total_triples) for r in second]
