"""Raw text to the written graph: staging in one scan, and the graph that SQL finds in the parsed lines."""

import duckdb
import pytest

from logweave import jobs
from logweave.operators.validate_sql import GRAPH_EXPORT_SQL
from logweave.sources.raw import stage_logs, staged_logs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_counts_equal_sql_and_later_runs_need_no_text(spark, data_root, tmp_path, folder):
    out = str(tmp_path / "out")
    first = sorted(map(tuple, jobs.raw_logs_to_graph(spark, f"{data_root}/{folder}", out).collect()))
    con = duckdb.connect()
    for name, log in staged_logs(spark, f"{out}/staged").items():
        table = {"auth": "auth_log", "proc": "proc_log", "flow": "flow_log", "dns": "dns_log", "red": "redteam_log"}[name]
        con.register(table, log.toArrow())
    assert first == sorted(con.execute(GRAPH_EXPORT_SQL).fetchall()) and len(first) == 8
    assert first == sorted(map(tuple, jobs.raw_logs_to_graph(spark, str(tmp_path / "gone"), out).collect()))


def test_staged_rows_equal_the_typed_scan(spark, small, tmp_path):
    jobs.stage_logs(spark, small, str(tmp_path))
    logs = staged_logs(spark, str(tmp_path))
    for log, scan in ((logs.auth, jobs.csv_scan_auth), (logs.flow, jobs.csv_scan_flows)):
        parsed = scan(spark, small).drop("line_no")
        assert log.exceptAll(parsed).isEmpty() and parsed.exceptAll(log).isEmpty()
    bad = spark.read.parquet(f"{tmp_path}/_quarantine")
    expected = jobs.quarantine_bad_lines(spark, small)
    assert bad.exceptAll(expected).isEmpty() and expected.exceptAll(bad).isEmpty()


def test_files_without_rows(spark, tmp_path):
    lines = spark.createDataFrame([(1, "dns.txt", ""), (2, "dns.txt", ""), (3, "notes.txt", "1,a,b")], "line_no long, file string, line string")
    assert [tuple(r) for r in stage_logs(lines, str(tmp_path / "a")).collect()] == [("dns.txt", 0)]
    assert stage_logs(lines.limit(0), str(tmp_path / "b")).collect() == []
    assert staged_logs(spark, str(tmp_path / "b")).auth.collect() == []


def test_a_line_feed_behind_a_port_is_bad(spark, tmp_path):
    line = "1,0,C1,80\n,C2,N5,6,1,1"
    stage_logs(spark.createDataFrame([(1, "flows.txt", line)], "line_no long, file string, line string"), str(tmp_path / "c"))
    assert spark.read.parquet(f"{tmp_path}/c/_quarantine").count() == 1
