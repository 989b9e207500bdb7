"""Session helpers: scratch locations for materialized intermediates and output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from `spark.checkpoint.dir` or the SparkContext; intermediates that
    must survive the loss of an executor are written below it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "no checkpoint folder: set spark.checkpoint.dir to a folder every executor can reach"
            )
        # A single-machine session: its own disk is shared by all its executor threads.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="logweave-ck-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root."""
    return f"{checkpoint_root(spark)}/logweave/{name}-{uuid.uuid4().hex[:12]}"


def only_if_absent(error: AnalysisException) -> None:
    """Return if a read failed because nothing has been written there yet; raise any other failure."""
    if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
        raise error


def materialize(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write `df` as Parquet, with the writer's `options`, under the checkpoint root and read it back.

    This cuts the lineage: later stages read fixed, replicated files, so a
    lost executor cannot make a non-deterministic upstream stage (a range
    sample, a shuffle order) produce different values on recomputation.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").options(**{"compression": "snappy"} | options).parquet(path)
    return spark.read.parquet(path)


def broadcast_limit(spark: SparkSession) -> int:
    """Largest estimated size, in bytes, of a lookup table that may be broadcast."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760") == "-1":
        return -1
    return int(spark.conf.get("logweave.broadcast.maxBytes", str(DEFAULT_BROADCAST_LIMIT)))
