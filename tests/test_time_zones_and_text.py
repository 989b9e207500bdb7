"""Results that must not depend on the session, on how files are split, or on odd text."""

import pytest
from pyspark.sql import functions as F

from logweave import jobs
from logweave.operators.validate import parse_int, typed_nodes
from logweave.sources.raw import stage_logs


@pytest.fixture
def new_york(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_integers_have_no_line_end_and_flows_keep_late_ends(spark):
    df = spark.createDataFrame([("5\n",), ("-5",), ("3000000000",)], "v string")
    assert [r[0] for r in df.select(parse_int("v")).collect()] == [None, -5, None]
    rows = [("_:f", p, None, v) for p, v in (
        ("dgraph.type", "FlowDuration"), ("end", "3000000000"), ("bytes", "4000000000"), ("protocol", "tcp"))]
    node = typed_nodes(spark.createDataFrame(rows, "subject string, predicate string, object_node string, value string"),
                       "FlowDuration").first()
    assert (node.end_time, node.bytes, node.protocol) == (3000000000, 4000000000, "tcp")


def test_sample_is_the_same_however_files_are_split(spark, data_root, tmp_path):
    found = []
    for size in ("128m", "64k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        jobs.sample_logs(spark, f"{data_root}/sf0.01", 0.01, 42, str(tmp_path / size)).collect()
        found.append(sorted(map(str, spark.read.parquet(str(tmp_path / size / "auth")).collect())))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0] == found[1] and found[0]


def test_staged_copies_serve_later_runs_without_the_text(spark, small, tmp_path):
    lines = spark.read.parquet(f"{small}/log_lines.parquet")
    copy = str(tmp_path / "text")
    lines.write.parquet(copy)
    first = stage_logs(spark.read.parquet(copy), str(tmp_path / "staged")).collect()
    gone = spark.read.schema(lines.schema).parquet(copy).where(F.raise_error(F.lit("the text was read")).isNull())
    assert stage_logs(gone, str(tmp_path / "staged")).collect() == first


def test_distinct_sources_count_an_empty_name(spark):
    from logweave.operators.approx import approx_distinct_sources

    auth = spark.createDataFrame([("", "C1"), ("U1", "C1")], "src_user string, dst_computer string")
    assert approx_distinct_sources(auth).first().sources == 2
