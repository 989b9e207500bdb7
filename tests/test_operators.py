"""Property tests of the generic operators against brute-force versions and exact round trips."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from logweave import jobs
from logweave.catalog import LOGS, NODE_TYPES
from logweave.operators.dedup import duplicated_groups
from logweave.operators.numbering import dense_ids
from logweave.operators.sessions import sessionize
from logweave.operators.triples import triples


def test_dense_ids_equal_row_number_with_hot_ties(spark):
    # A third of the rows share one key; identical rows must still get adjacent numbers.
    df = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("k"), (F.col("id") % 97).cast("string")))
        .alias("k"), (F.col("id") % 5).alias("v")).repartition(7)
    got = dense_ids(df, ["k", "v"], name="t").df
    assert got.select(F.count_distinct("node_id"), F.min("node_id"), F.max("node_id")).first() == (3000, 1, 3000)
    brute = df.withColumn("rn", F.row_number().over(Window.orderBy("k", "v")))
    # Ranges of ids per distinct key must coincide with the brute-force numbering.
    a = got.groupBy("k", "v").agg(F.min("node_id").alias("lo"), F.max("node_id").alias("hi"))
    b = brute.groupBy("k", "v").agg(F.min("rn").alias("lo"), F.max("rn").alias("hi"))
    assert sorted(a.collect()) == sorted(b.collect())


def test_dense_ids_on_empty_input(spark):
    df = spark.range(0).select(F.col("id").cast("string").alias("k"))
    numbered = dense_ids(df, ["k"], name="empty")
    assert numbered.rows == 0 and numbered.df.count() == 0


def test_stage_logs_writes_once(spark, small, tmp_path):
    out = str(tmp_path / "staged")
    first = sorted(jobs.stage_logs(spark, small, out).collect())
    stamp = os.path.getmtime(out + "/logs/log=auth")
    second = sorted(jobs.stage_logs(spark, small, out).collect())
    assert first == second and os.path.getmtime(out + "/logs/log=auth") == stamp
    assert os.path.isdir(out + "/_quarantine")


def test_reject_law_on_full_tables(spark, small):
    for r in jobs.reject_audit(spark, small).collect():
        assert r.input_rows == r.weighted_nodes + r.rejected_rows


def test_export_options_reach_the_written_text(spark, small, tmp_path):
    out = str(tmp_path / "graph")
    counts = {r.node_type: r.nodes for r in jobs.graph_export(spark, small, out, typed=True, datetime_epoch=0, dedup={"flow": False}).collect()}
    flows = spark.read.parquet(f"{small}/flow_log.parquet").where("time is not null and duration is not null and src_computer is not null and dst_computer is not null")
    assert counts["FlowDuration"] == flows.count()
    times = spark.read.text(f"{out}/{NODE_TYPES['DnsEvent'].directory}").where("value like '% <time> %'")
    assert not times.isEmpty() and times.where("value not like '%T%dateTime> .'").isEmpty()


def test_lifetimes_equal_a_plain_walk_over_the_events(spark):
    """Few processes over four days, so that events meet at midnight, repeat and share a second."""
    import random

    from logweave.operators.durations import pair_lifetimes

    rng = random.Random(5)
    rows = [(rng.choice(["P1", "P2", None]), rng.randrange(4) * 86400 + rng.choice([0, 1, 2, 86398, 86399]), rng.choice(["Start", "End", "Stop "]))
            for _ in range(60)] + [("P3", 5, "Start"), ("P3", 300000, "End"), ("P4", 9, "End")]
    expected = []
    for name in {r[0] for r in rows}:
        begun = None
        for time, is_end in sorted((t, k == "End") for n, t, k in rows if n == name and k in ("Start", "End")):
            if is_end:
                expected.append((name, begun, time))
                begun = None
            else:
                if begun is not None:
                    expected.append((name, begun, None))
                begun = time
        if begun is not None:
            expected.append((name, begun, None))
    found = pair_lifetimes(spark.createDataFrame(rows, "process_name string, time int, event_type string"), ["process_name"])
    assert sorted(map(str, expected)) == sorted(str((r.process_name, r.start_time, r.end_time)) for r in found.collect())


def test_duplicates_are_grouped_without_carrying_whole_rows(spark, capsys):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", None), ("ab", "c"), ("a", "bc")], "x string, y string")
    found = duplicated_groups(df)
    assert tuple(found.first()) == (1, 1)
    found.explain()
    keys = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert keys and not any("x#" in line or "y#" in line for line in keys)


def test_duplicate_profile_counts_made_up_repeats(spark, tmp_path, capsys):
    for table, schema in ((spec.table, spec.schema) for spec in LOGS.values()):
        row = tuple(None if f.name != "time" else 5 for f in schema.fields)
        other = tuple(None if f.name != "time" else 6 for f in schema.fields)
        spark.createDataFrame([row, row, row, other], schema).write.parquet(f"{tmp_path}/{table}.parquet")
    found = jobs.duplicate_profile(spark, str(tmp_path))
    assert {tuple(r) for r in found.collect()} == {(log, 1, 2) for log in LOGS}
    found.explain()
    assert "hashpartitioning(time#" not in capsys.readouterr().out


def test_sessions_are_cut_by_more_tasks_when_there_are_more_rows(spark, capsys):
    rows = spark.range(1000).select(F.lit("U1").alias("user"), (F.col("id") * 3600).cast("int").alias("time"),
                                    F.lit("C1").alias("dst_computer"), F.lit(1).alias("n"))
    sessions = sessionize(rows, ["user"], 1800, task_rows=20)
    sessions.explain()
    assert "_bucket#" in (out := capsys.readouterr().out) and ", 50)" in out
    assert sessions.count() == 1000
