"""Learning over authentication behaviour: a compromise classifier, per-user anomaly scores, user clusters.

Features are aggregates built with DataFrame joins and windows over
per-(user, day) or per-user tables, so the heavy work is a few map-side
combined aggregations over the logs; the models are Spark ML estimators.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.identifiers import day_of
from logweave.session import materialize, scratch_path

CATEGORIES = ["auth_type", "logon_type", "auth_orientation", "outcome"]
RED_KEY = ["time", "src_user", "src_computer", "dst_computer"]


def labelled_auth(auth: DataFrame, red: DataFrame) -> DataFrame:
    """Auth rows with label 1 when a red-team row has the same time, user, source and target."""
    marks = red.select(F.col("time"), F.col("user_name").alias("src_user"), "src_computer", "dst_computer") \
        .dropna().distinct().withColumn("label", F.lit(1.0))
    return auth.join(marks, RED_KEY, "left").withColumn("label", F.coalesce("label", F.lit(0.0)))


def event_features(auth: DataFrame) -> DataFrame:
    """Per auth row: its categories plus its user's daily activity, novelty of the edge and shape flags."""
    # Flags are taken before the joins, so that the names behind them need not be shuffled.
    a = auth.where(F.col("time").isNotNull()).select(
        "*", day_of("time").alias("day"),
        F.coalesce((F.col("src_computer") == F.col("dst_computer")).cast("double"), F.lit(0.0)).alias("local"),
        F.coalesce((F.col("src_user") != F.col("dst_user")).cast("double"), F.lit(0.0)).alias("user_switch"),
        F.coalesce(F.substring_index("src_user", "@", 1).endswith("$").cast("double"), F.lit(0.0)).alias("machine_account"))
    daily = a.groupBy(F.col("src_user").alias("_user"), F.col("day").alias("_day")).agg(
        F.count(F.lit(1)).alias("user_day_events"),
        F.count_if(F.col("outcome") == "Fail").alias("user_day_failures"),
        F.count_distinct("dst_computer").alias("user_day_targets"))
    first_edge = a.groupBy(F.col("src_user").alias("_from"), F.col("dst_computer").alias("_to")).agg(
        F.min("time").alias("_first"))
    # Null-safe keys: events without a user are scored too.
    out = a.join(daily, F.col("src_user").eqNullSafe(F.col("_user")) & (F.col("day") == F.col("_day"))).join(
        first_edge, F.col("src_user").eqNullSafe(F.col("_from")) & F.col("dst_computer").eqNullSafe(F.col("_to")))
    return out.select(
        "*",
        F.coalesce((F.col("time") == F.col("_first")).cast("double"), F.lit(0.0)).alias("new_edge"),
        ((F.col("time") % 86400) / 3600).alias("hour_of_day"),
        F.log1p("user_day_events").alias("log_events"), F.log1p("user_day_failures").alias("log_failures"),
        F.log1p("user_day_targets").alias("log_targets"),
    ).drop("_first", "_user", "_day", "_from", "_to")


NUMERIC = ["new_edge", "local", "user_switch", "machine_account", "hour_of_day", "log_events", "log_failures",
           "log_targets"]


def _pipeline():
    indexer = StringIndexer(inputCols=CATEGORIES, outputCols=[f"{c}_ix" for c in CATEGORIES], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORIES], outputCols=[f"{c}_oh" for c in CATEGORIES])
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORIES] + NUMERIC, outputCol="features",
                                handleInvalid="keep")
    model = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=50,
                               regParam=0.01)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def _weighted(df: DataFrame) -> DataFrame:
    """Balance the rare positive class: positives weigh negatives/positives."""
    counts = df.groupBy("label").count().collect()
    n = {r["label"]: r["count"] for r in counts}
    ratio = (n.get(0.0, 1) / n[1.0]) if n.get(1.0) else 1.0
    return df.withColumn("weight", F.when(F.col("label") == 1.0, F.lit(ratio)).otherwise(F.lit(1.0)))


def _stored(model: PipelineModel, spark: SparkSession) -> PipelineModel:
    """The model as written and read back.

    A freshly trained regression keeps a summary that refers to its session, and a session that has
    observed metrics can't be sent to executors with the model. A stored model has no summary.
    """
    path = scratch_path(spark, "model")
    model.save(path)
    return PipelineModel.load(path)


def compromise_classifier(auth: DataFrame, red: DataFrame, train_before: int | None = None):
    """Train on labelled auth events (optionally only those before `train_before`) and score all of them.

    Returns (model, scored) where scored has the event columns, label and score (probability of compromise).
    The features are written once; training and scoring read them from there.
    """
    features = event_features(labelled_auth(auth, red)).select(*RED_KEY, *CATEGORIES, *NUMERIC, "label")
    data = materialize(features, "event-features")
    train = data if train_before is None else data.where(F.col("time") < train_before)
    model = _stored(_pipeline().fit(_weighted(train)), data.sparkSession)
    scored = model.transform(data.withColumn("weight", F.lit(1.0)))
    return model, scored.select(*RED_KEY, "outcome", "label",
                                vector_to_array("probability")[1].alias("score"))


def login_anomaly_scores(auth: DataFrame, proc: DataFrame) -> DataFrame:
    """Per user and day: activity and an anomaly score against that user's own earlier days.

    The score is the largest z-score of the day's events, failures, targets,
    sources and processes against the mean and deviation of the user's
    previous days (null on a user's first two days).
    """
    a = auth.where(F.col("time").isNotNull() & F.col("src_user").isNotNull()).withColumn("day", day_of("time"))
    daily = a.groupBy(F.col("src_user").alias("user"), "day").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("outcome") == "Fail").alias("failures"),
        F.count_distinct("dst_computer").alias("targets"), F.count_distinct("src_computer").alias("sources"))
    p = proc.where(F.col("time").isNotNull() & F.col("user_name").isNotNull()).groupBy(
        F.col("user_name").alias("user"), day_of("time").alias("day")).agg(F.count(F.lit(1)).alias("processes"))
    d = daily.join(p, ["user", "day"], "left").fillna(0, ["processes"])
    past = Window.partitionBy("user").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    zs = []
    for c in ("events", "failures", "targets", "sources", "processes"):
        mean, sd, n = F.avg(c).over(past), F.stddev_samp(c).over(past), F.count(c).over(past)
        zs.append(F.when(n >= 2, F.abs(F.col(c) - mean) / F.greatest(F.coalesce(sd, F.lit(0.0)), F.lit(1.0))))
    return d.select("user", "day", "events", "failures", "targets", "sources", "processes",
                    F.greatest(*zs).alias("score"))


def user_profiles(auth: DataFrame, proc: DataFrame) -> DataFrame:
    """Per user of either log: activity profile features (targets, times, processes, failures), 0 where it has none."""
    a = auth.where(F.col("src_user").isNotNull())
    hour = (F.col("time") % 86400) / 3600
    prof = a.groupBy(F.col("src_user").alias("user")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("dst_computer").alias("targets"),
        F.count_distinct("src_computer").alias("sources"),
        (F.count_if(F.col("outcome") == "Fail") / F.count(F.lit(1))).alias("fail_share"),
        (F.count_if((hour < 6) | (hour >= 22)) / F.count(F.lit(1))).alias("night_share"))
    procs = proc.where(F.col("user_name").isNotNull()).groupBy(F.col("user_name").alias("user")).agg(
        F.count(F.lit(1)).alias("process_events"), F.count_distinct("process_name").alias("processes"))
    named = auth.select(F.explode(F.array("src_user", "dst_user")).alias("user")).union(proc.select("user_name"))
    return named.where("user is not null").distinct().join(prof, "user", "left").join(procs, "user", "left").fillna(0)


def user_behaviour_clusters(auth: DataFrame, proc: DataFrame, k: int = 8, seed: int = 42) -> DataFrame:
    """Users clustered by activity profile with k-means; distance to the centre marks outliers."""
    prof = user_profiles(auth, proc)
    cols = ["events", "targets", "sources", "process_events", "processes"]
    feats = prof.select("user", *[F.log1p(c).alias(c) for c in cols], "fail_share", "night_share")
    # A fixed placement and order of rows makes the seeded initialisation reproducible.
    parts = int(feats.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    feats = feats.repartition(parts, "user").sortWithinPartitions("user")
    assembler = VectorAssembler(inputCols=cols + ["fail_share", "night_share"], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(feats)
    out = model.transform(feats)
    centres = model.stages[-1].clusterCenters()
    centre_col = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    vec = vector_to_array("features")
    dist = F.sqrt(F.aggregate(F.zip_with(vec, F.element_at(centre_col, F.col("cluster") + 1),
                                         lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v))
    return out.select("user", F.col("cluster").cast("int"), dist.alias("distance"))
