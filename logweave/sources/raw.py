"""Raw log text: typed scans of delivered CSV lines, quarantine of malformed lines, staging.

The logs arrive as headerless comma-separated lines with `?` for null. A
typed scan keeps every non-empty line and turns placeholders and unparsable
fields into nulls; the quarantine sets aside lines that do not have the exact
shape of their file so they can be inspected; staging parses each file once
into a typed Parquet copy that later runs read instead of the text.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from logweave.catalog import LOG_ORDER, LOGS
from logweave.session import only_if_absent
from logweave.sources.logs import Logs

DIGITS = r"^[0-9]+\z"
SIGNED_DIGITS = r"^-?[0-9]+\z"


def _fields(line: Column) -> Column:
    """The fields of a line split at commas, after dropping one trailing carriage return."""
    return F.split(F.regexp_replace(line, "\r$", ""), ",", -1)


def _field_value(raw: Column) -> Column:
    """A field with wrapping double quotes removed; `?` or empty becomes null."""
    quoted = (F.length(raw) >= 2) & raw.startswith('"') & raw.endswith('"')
    unquoted = F.when(quoted, F.substring(raw, F.lit(2), F.length(raw) - 2)).otherwise(raw)
    return F.when((unquoted == "?") | (unquoted == ""), F.lit(None)).otherwise(unquoted)


def _typed(value: Column, data_type) -> Column:
    """Text to the field's type: numbers must be an optional minus and digits that fit."""
    if isinstance(data_type, StringType):
        return value
    return F.when(value.rlike(SIGNED_DIGITS), value.try_cast(data_type))


def parse_lines(lines: DataFrame, log: str, line_col: str = "line") -> DataFrame:
    """Typed rows of one log from its raw lines; every non-empty line gives one row.

    Missing trailing fields are null and fields beyond the schema are ignored.
    Other columns of `lines` (such as line_no) are kept in front.
    """
    spec = LOGS[log]
    keep = [c for c in lines.columns if c not in (line_col, "file")]
    parts = _fields(F.col(line_col))
    typed = [
        _typed(_field_value(F.get(F.col("_f"), i)), f.dataType).alias(f.name)
        for i, f in enumerate(spec.schema.fields)
    ]
    return (lines.where(F.col(line_col) != "").select(*keep, parts.alias("_f")).select(*keep, *typed))


def log_lines_of(lines: DataFrame, log: str) -> DataFrame:
    return lines.where(F.col("file") == LOGS[log].file)


def _port(c: Column) -> Column:
    return c.rlike(r"^([0-9]+|N[0-9]+|\?)\z")


def _count(c: Column) -> Column:
    return c.rlike(r"^([0-9]+|\?)\z")


def _flow_rules(f: Column) -> Column:
    """Flow duration is digits; ports digits, N and digits, or ?; packets and bytes digits or ?."""
    return (F.get(f, 1).rlike(DIGITS) & _port(F.get(f, 3)) & _port(F.get(f, 5))
            & _count(F.get(f, 7)) & _count(F.get(f, 8)))


def good_line(line: Column, file: Column) -> Column:
    """Whether a raw line has the exact shape of its file (see the module docs)."""
    f = F.split(line, ",", -1)
    cond = F.lit(False)
    for log in LOG_ORDER:
        spec = LOGS[log]
        n = len(spec.schema.fields)
        ok = F.size(f) == n
        for i, field in enumerate(spec.schema.fields):
            v = F.get(f, i)
            ok = ok & (v != "") & ~v.rlike("[\"\r\t]") & ~v.rlike("^ | $")
            if field.name not in spec.optional:
                ok = ok & ~v.contains("?")
        t = F.get(f, 0)
        ok = ok & t.rlike(DIGITS) & t.try_cast("int").isNotNull()
        if log == "flow":
            ok = ok & _flow_rules(f)
        cond = F.when(file == spec.file, ok).otherwise(cond)
    return F.coalesce(cond, F.lit(False))


def quarantine(lines: DataFrame) -> DataFrame:
    """Lines (line_no, file, line) that are not good, empty lines included; repeats judged one by one."""
    return lines.where(~good_line(F.col("line"), F.col("file"))).select("line_no", "file", "line")


STAGE_SCHEMA = StructType([StructField("file", StringType(), False), StructField("rows", LongType(), False)])
# Columns of all logs; those that logs share have one type.
ALL_FIELDS = {f.name: f for log in LOG_ORDER for f in LOGS[log].schema.fields}
STAGED_SCHEMA = StructType([
    *ALL_FIELDS.values(), StructField("parsed", BooleanType()), StructField("bad_line_no", LongType()),
    StructField("bad_file", StringType()), StructField("bad_line", StringType()), StructField("log", StringType())])


def _manifest(spark: SparkSession, path: str):
    try:
        rows = spark.read.schema(STAGE_SCHEMA).json(path).collect()
    except AnalysisException as error:
        only_if_absent(error)
        return None
    return rows[0]["rows"] if rows else None


def all_lines(lines: DataFrame) -> DataFrame:
    """Every line once: its log, the typed fields that this log has, and the line itself if it is not good."""
    log = F.lit("other")
    for name in LOG_ORDER:
        log = F.when(F.col("file") == LOGS[name].file, name).otherwise(log)
    fields = []
    for name, field in ALL_FIELDS.items():
        places = {n: LOGS[n].schema.names.index(name) for n in LOG_ORDER if name in LOGS[n].schema.names}
        of_log = F.lit(None)
        for n, i in places.items():
            of_log = F.when(F.col("log") == n, F.get("f", i)).otherwise(of_log)
        fields.append(_typed(_field_value(of_log), field.dataType).alias(name))
    bad = ~good_line(F.col("line"), F.col("file"))
    split = lines.select("line_no", "file", "line", log.alias("log"), _fields(F.col("line")).alias("f"), bad.alias("bad"))
    return split.select(
        *fields, (F.col("line") != "").alias("parsed"), *[F.when(F.col("bad"), F.col(c)).alias(f"bad_{c}") for c in ("line_no", "file", "line")], "log")


def is_staged(spark: SparkSession, out_dir: str) -> bool:
    """Whether a complete copy lies in `out_dir`, so that the text is no longer needed."""
    return _manifest(spark, f"{out_dir.rstrip('/')}/_manifest") is not None


def stage_logs(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write a typed Parquet copy of all raw files unless a complete one exists; returns rows per file.

    One scan of the text feeds the typed rows of the five logs, a partition each, and the bad lines, which
    are then written beside them under `_quarantine`. Rows are counted while they are written. The copy is
    complete once its manifest exists, which is written last; an incomplete one is overwritten. Files
    that hold only empty lines have 0 rows.
    """
    spark = lines.sparkSession
    out = out_dir.rstrip("/")
    if not is_staged(spark, out):
        found = Observation()
        counts = [c for n in LOG_ORDER for c in (
            F.count_if(F.col("log") == n).alias(f"{n}_lines"), F.count_if((F.col("log") == n) & F.col("parsed")).alias(f"{n}_rows"))]
        all_lines(lines).observe(found, *counts).write.mode("overwrite").partitionBy("log").parquet(f"{out}/logs")
        bad = _read_copy(spark, out).where("bad_file is not null or bad_line is not null or bad_line_no is not null")
        bad.select(*[F.col(f"bad_{c}").alias(c) for c in ("line_no", "file", "line")]).write.mode("overwrite").parquet(f"{out}/_quarantine")
        # The first row keeps the manifest readable if no file is there.
        rows = [("", 0), *((LOGS[n].file, found.get[f"{n}_rows"]) for n in LOG_ORDER if found.get[f"{n}_lines"])]
        spark.createDataFrame(rows, STAGE_SCHEMA).coalesce(1).write.mode("overwrite").json(f"{out}/_manifest")
    return spark.read.schema(STAGE_SCHEMA).json(f"{out}/_manifest").where("file <> ''")


def _read_copy(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(STAGED_SCHEMA).parquet(f"{out}/logs")


def staged_logs(spark: SparkSession, out_dir: str) -> Logs:
    """The five logs from the copy that `stage_logs` wrote; a file that was missing gives an empty log."""
    copy = _read_copy(spark, out_dir.rstrip("/")).where("parsed")
    return Logs(**{n: copy.where(F.col("log") == n).select(*LOGS[n].schema.names) for n in LOG_ORDER})


def read_staged(spark: SparkSession, out_dir: str, log: str) -> DataFrame:
    """Read a staged typed copy of one log."""
    return spark.read.schema(LOGS[log].schema).parquet(f"{out_dir.rstrip('/')}/{LOGS[log].table}")


def read_csv_log(spark: SparkSession, path: str, log: str, mode: str = "PERMISSIVE") -> DataFrame:
    """Read headerless CSV files of one log with its fixed schema; `?` is null.

    In the default permissive mode unparsable fields become null.
    """
    return (spark.read.schema(LOGS[log].schema).option("header", "false").option("nullValue", "?")
            .option("mode", mode).csv(path))


def load_log(spark: SparkSession, csv_path: str, staged_dir: str, log: str, stage: bool = True) -> DataFrame:
    """One log, preferring a complete typed Parquet copy over its CSV text.

    A complete copy (its manifest exists) is read whether or not staging is
    on; otherwise the CSV is read with the fixed schema and, with `stage`,
    written once as the typed copy that later calls read. With neither, the
    read raises.
    """
    spec = LOGS[log]
    out = staged_dir.rstrip("/")
    copy, manifest = f"{out}/{spec.table}", f"{out}/_manifest/{spec.table}"
    if _manifest(spark, manifest) is not None:
        return read_staged(spark, out, log)
    df = read_csv_log(spark, csv_path, log)
    if not stage:
        return df
    df.write.mode("overwrite").parquet(copy)
    n = spark.read.parquet(copy).count()
    spark.createDataFrame([(spec.file, n)], STAGE_SCHEMA).coalesce(1).write.mode("overwrite").json(manifest)
    return read_staged(spark, out, log)
