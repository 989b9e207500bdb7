"""Paths taken only at scale: shuffle lookups beyond the broadcast limit, sessions across day buckets."""

from pyspark.sql import functions as F

from logweave import jobs
from logweave.functions.packing import pack_texts, unpack_texts
from logweave.operators import dedup, numbering
from logweave.operators.sessions import sessionize
from oracle import compare
from logweave.plans import graph, graph_sql
from logweave.plans.graph import EventGraph
from logweave.session import materialize
from logweave.sources.logs import read_logs
from logweave.operators import triples_sql, validate_sql


def test_lookups_without_broadcast_give_the_same_graph(spark, small):
    spark.conf.set("logweave.broadcast.maxBytes", "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        events = jobs.auth_events(spark, small)
        plan = events._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan
        ok, msg = compare(events.drop("node_id"), graph_sql.AUTH_EVENTS_SQL, small)
        assert ok, msg
        ok, msg = compare(jobs.flow_triples(spark, small), triples_sql.FLOW_TRIPLES_SQL, small)
        assert ok, msg
    finally:
        spark.conf.unset("logweave.broadcast.maxBytes")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _brute_sessions(rows, gap):
    out = {}
    for key in sorted({(u, c) for u, c, _, _ in rows}):
        items = sorted((t, d) for u, c, t, d in rows if (u, c) == key)
        current = None
        for t, d in items:
            if current is None or t - current["end"] > gap:
                current = {"start": t, "end": t, "events": 0, "targets": set()}
                out.setdefault(key, []).append(current)
            current["end"] = t
            current["events"] += 1
            if d is not None:
                current["targets"].add(d)
    return sorted((k[0], k[1], s["start"], s["end"], s["events"], len(s["targets"]))
                  for k, ss in out.items() for s in ss)


def test_sessions_cross_day_buckets(spark):
    # Made-up activity: sessions that run across midnight, a gap of exactly the limit, and a late bridge.
    day = 86400
    rows = [("U1@D", "C1", day - 600, "C2"), ("U1@D", "C1", day - 10, "C3"), ("U1@D", "C1", day + 1000, "C2"),
            ("U1@D", "C1", day + 2800, None), ("U1@D", "C1", day + 4601, "C4"), ("U1@D", "C1", 2 * day + 5, "C2"),
            ("U2@D", "C9", 2 * day - 1, "C1"), ("U2@D", "C9", 2 * day + 1799, "C1"), ("U2@D", "C9", 2 * day + 1799, "C1")]
    df = spark.createDataFrame(rows, "src_user string, src_computer string, time int, dst_computer string") \
        .withColumn("n", F.lit(1).cast("long"))
    got = sorted(tuple(r) for r in sessionize(df, ["src_user", "src_computer"], 1800).collect())
    assert got == _brute_sessions(rows, 1800)


def test_packed_texts_sort_like_their_columns_and_come_back(spark):
    # Made-up texts with the characters that packing itself uses.
    values = [None, "", "\x00", "\x00\x01", "\x01", "\x01\x01", "\x01\x02", "\x02", "a", "a\x00", "a\x01b", "aé", "b"]
    df = spark.createDataFrame([(x, y) for x in values for y in values], "x string, y string").select(
        "x", "y", pack_texts("x", "y").alias("packed"))
    rows = df.orderBy(F.col("x").asc_nulls_first(), F.col("y").asc_nulls_first()).collect()
    assert [r.packed for r in rows] == sorted({r.packed for r in rows})
    assert df.select("x", "y", *unpack_texts("packed", ["u", "v"])).where("NOT (x <=> u AND y <=> v)").count() == 0


def test_events_are_linked_to_many_logins_in_one_join_of_names_and_numbers(spark, small, tmp_path):
    spark.conf.set("logweave.broadcast.maxBytes", "0")
    try:
        found = jobs.auth_triples(spark, small)
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Join Inner") == 1
        ok, msg = compare(found, triples_sql.AUTH_TRIPLES_SQL, small)
        assert ok, msg
        ok, msg = compare(jobs.process_triples(spark, small), triples_sql.PROCESS_TRIPLES_SQL, small)
        assert ok, msg
        ok, msg = compare(jobs.graph_export(spark, small, str(tmp_path / "out")), validate_sql.GRAPH_EXPORT_SQL, small)
        assert ok, msg
    finally:
        spark.conf.unset("logweave.broadcast.maxBytes")


def test_tasks_that_group_rows_get_bounded_parts(spark, monkeypatch):
    monkeypatch.setattr(dedup, "ROWS_OF_A_TASK", 100)
    rows = spark.range(1000).select((F.col("id") % 900).alias("x"))
    counted = dedup.equal_rows(rows)
    assert counted.rdd.getNumPartitions() == 11
    assert counted.where("_n > 1").count() == 100


def test_nodes_read_back_are_rebuilt_from_bounded_parts(spark, small):
    plan = jobs.rdf_round_trip(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [subject" in plan


def test_collapsed_rows_are_shuffled_once_to_be_counted_and_numbered(spark, small, monkeypatch):
    plans = []

    def keep_plan(df, name, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, name, **options)

    monkeypatch.setattr(numbering, "materialize", keep_plan)
    rows = EventGraph(read_logs(spark, small), dedup={"auth": True}).numbered_rows("AuthEvent")
    assert plans[0].count("Exchange ") == 1
    assert rows.count() == rows.drop("node_id", "occurrences").distinct().count()


def test_events_are_linked_by_hashes_that_stand_for_one_login_each(spark, small, monkeypatch):
    def weak_hash(user, computer, seed):  # with the first seed, many logins have the same one
        return F.xxhash64(F.lit(seed), user, computer) % (100 if seed == 0 else 1 << 62)

    monkeypatch.setattr(graph, "login_hash", weak_hash)
    found = EventGraph(read_logs(spark, small))
    assert found.login_seed == 1
    links = found.hashed_links("AuthEvent")
    assert dict(links.dtypes) == {"_link": "bigint", "_login": "bigint"}
    events = found.events("AuthEvent")
    assert links.count() == events.count() + events.where("src_computer_user_id <> dst_computer_user_id").count()
    want = events.selectExpr("node_id", "stack(2, 'sourceComputerUser', src_computer_user_id, "
                             "'destinationComputerUser', dst_computer_user_id) AS (edge, login_id)")
    got = found.login_links("AuthEvent")
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
