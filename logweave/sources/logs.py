"""Typed log tables: the five security logs as DataFrames with fixed schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.catalog import LOG_ORDER, LOGS


@dataclass
class Logs:
    """The five logs of one observation window."""

    auth: DataFrame
    proc: DataFrame
    flow: DataFrame
    dns: DataFrame
    red: DataFrame

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self):
        return [(n, self.get(n)) for n in LOG_ORDER]

    def map(self, fn) -> "Logs":
        return Logs(**{n: fn(n, df) for n, df in self.items()})


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_log(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one log's Parquet table with the log's fixed schema (never inferred from the files)."""
    spec = LOGS[name]
    return spark.read.schema(spec.schema).parquet(f"{tables_dir.rstrip('/')}/{spec.table}.parquet")


def read_logs(spark: SparkSession, tables_dir: str) -> Logs:
    """Load the five logs of one directory of Parquet tables."""
    return Logs(**{n: read_log(spark, tables_dir, n) for n in LOG_ORDER})


def split_by_time(logs: Logs, cut: int) -> tuple[Logs, Logs]:
    """Two batches: rows with time < cut, and the rest; rows with null time are in neither."""
    first = logs.map(lambda n, df: df.where(F.col("time") < cut))
    second = logs.map(lambda n, df: df.where(F.col("time") >= cut))
    return first, second
