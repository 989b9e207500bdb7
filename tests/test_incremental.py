"""Incremental export: counts match the batch arithmetic and the merged graph stays consistent."""

from pyspark.sql import functions as F

from logweave.plans.graph import EventGraph
from logweave.plans.incremental import incremental_export
from logweave.plans.incremental_sql import INCREMENTAL_EXPORT_SQL
from logweave.sources.logs import read_logs
from oracle import compare


def test_incremental_export(spark, small, tmp_path):
    out = str(tmp_path / "graph")
    counts = incremental_export(read_logs(spark, small), out, 2419200)
    ok, msg = compare(counts, INCREMENTAL_EXPORT_SQL, small)
    assert ok, msg
    lines = spark.read.text(out + "/*.rdf").select(F.split("value", " ", 3).alias("t"))
    triples = lines.select(F.col("t")[0].alias("s"), F.col("t")[1].alias("p"), F.regexp_replace(F.col("t")[2], r" \.$", "").alias("o"))
    # Every node has one type line and at most one occurrences line.
    per = triples.groupBy("s", "p").count()
    assert per.where("p IN ('<dgraph.type>', '<occurrences>') AND count > 1").count() == 0
    # Every edge points to a defined node.
    typed = triples.where("p = '<dgraph.type>'").select(F.col("s").alias("o"))
    edges = triples.where(F.col("o").startswith("_:"))
    assert edges.join(typed, "o", "left_anti").count() == 0
    totals = {r.node_type: r.total_nodes for r in counts.collect()}
    nodes = {r.o.strip('"'): r["count"] for r in triples.where("p = '<dgraph.type>'").groupBy("o").count().collect()}
    assert nodes == totals


def test_new_events_are_numbered_before_they_are_linked(spark, small, tmp_path, monkeypatch):
    whole_rows = []
    linked = EventGraph.linked
    monkeypatch.setattr(EventGraph, "linked", lambda graph, node_type: whole_rows.append(node_type) or linked(graph, node_type))
    spark.conf.set("logweave.broadcast.maxBytes", "0")
    try:
        ok, msg = compare(incremental_export(read_logs(spark, small), str(tmp_path / "graph"), 2419200), INCREMENTAL_EXPORT_SQL, small)
    finally:
        spark.conf.unset("logweave.broadcast.maxBytes")
    assert ok, msg
    assert whole_rows == ["CompromiseEvent", "FlowDuration"]
