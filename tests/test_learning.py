"""Learning jobs: held-out quality of the classifier, and sanity of anomaly scores and clusters."""

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from logweave import jobs
from logweave.operators import learning
from logweave.sources.logs import read_logs


def test_classifier_ranks_held_out_compromises_high(spark, data_root):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    logs = read_logs(spark, f"{data_root}/sf0.1")
    # Hold out half of the days: train on even days, evaluate on odd days.
    even = (F.floor(F.col("time") / 86400) % 2 == 0)
    model, _ = learning.compromise_classifier(logs.auth.where(even), logs.red.where(even))
    held = learning.event_features(learning.labelled_auth(logs.auth.where(~even), logs.red.where(~even)))
    scored = model.transform(held.withColumn("weight", F.lit(1.0)))
    assert scored.where("label = 1").count() >= 20
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(scored)
    assert auc >= 0.9, auc


def test_classifier_scores_every_event(spark, odd):
    scored = jobs.compromise_classifier(spark, odd)
    auth = spark.read.parquet(f"{odd}/auth_log.parquet").where("time IS NOT NULL")
    assert scored.count() == auth.count()
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1) | F.col("score").isNull()).count() == 0


def test_classifier_scores_in_a_session_that_observed_metrics(spark, small):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    scored = jobs.compromise_classifier(spark, small)
    assert scored.where("score BETWEEN 0 AND 1").count() == spark.read.parquet(f"{small}/auth_log.parquet").count()


def test_anomaly_scores_flag_a_burst(spark):
    # Made-up history: a user with 3 quiet days, then a day with many failures to many targets.
    auth_rows = [(d * 86400 + i, "U1@D", "U1@D", "C1", f"C{2 + i % 3}", None, None, "LogOn", "Success")
                 for d in range(3) for i in range(5)]
    auth_rows += [(3 * 86400 + i, "U1@D", "U1@D", "C1", f"C{10 + i}", None, None, "LogOn", "Fail") for i in range(60)]
    from logweave.catalog import AUTH_SCHEMA, PROC_SCHEMA
    auth = spark.createDataFrame(auth_rows, AUTH_SCHEMA)
    proc = spark.createDataFrame([], PROC_SCHEMA)
    scores = {r.day: r.score for r in learning.login_anomaly_scores(auth, proc).collect()}
    assert scores[0] is None and scores[1] is None
    assert scores[3] > 10 and (scores[2] or 0) < 1


def test_clusters_cover_every_user(spark, small):
    out = jobs.user_behaviour_clusters(spark, small)
    auth, proc = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("auth_log", "proc_log"))
    users = auth.select("src_user").union(auth.select("dst_user")).union(proc.select("user_name")).dropna().distinct()
    assert out.count() == users.count()
    assert out.where((F.col("cluster") < 0) | (F.col("cluster") >= 8) | (F.col("distance") < 0)).count() == 0
    again = {r.user: r.cluster for r in jobs.user_behaviour_clusters(spark, small).collect()}
    assert again == {r.user: r.cluster for r in out.collect()}
