"""A graph export that grows by one delivery of logs at a time, each added by a run of its own.

A run knows its own logs and the output folder, nothing else. Each delivery has one folder there:

    deliveries/<n>/rdf/<node type>          the lines of its new nodes, never touched again
    deliveries/<n>/occurrences/<node type>  the `occurrences` lines of all repeated flows and compromises so far
    deliveries/<n>/state/<node type>        its new users, computers and logins with their ids, and how often it
                                            holds each distinct flow and compromise
    deliveries/<n>/_rejects/<log>           its rows with a null key, time or duration
    versions                                one file per finished delivery, written last

Readers take the folders up to the last finished delivery. A run that stops midway changes nothing for them,
and the next run writes that delivery's folder anew. Only one run may add to an output at a time.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.catalog import EXPORT_TYPES, LOGS, NODE_TYPES
from logweave.functions.rdf_terms import blank, literal, predicate, rdf_line
from logweave.operators.keys import union_all
from logweave.operators.numbering import Numbered, dense_ids
from logweave.operators.triples import count_triples, triples
from logweave.plans.export import write_rejects
from logweave.plans.graph import EVENT_LOGS, RAW_ORDER, EventGraph, other_computers
from logweave.session import materialize, only_if_absent
from logweave.sources.logs import Logs
from logweave.sources.rdf import write_rdf

VERSIONS = ("delivery int, node_type string, new_nodes bigint, updated_nodes bigint, total_nodes bigint, "
            "total_triples bigint, dictionary_bytes bigint")
# Dictionary of each entity type, and the names that its ids stand for.
ENTITY_KEYS = {"User": ("user_ids", ["id"]), "Computer": ("computer_ids", ["id"]), "ComputerUser": ("login_ids", ["user", "computer"])}
COLLAPSED = tuple(t for t, log in EVENT_LOGS.items() if LOGS[log].dedup)


def finished_deliveries(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per finished delivery and node type: nodes added and updated by it, nodes and lines after it."""
    try:
        found = spark.read.schema(VERSIONS).json(f"{out_dir.rstrip('/')}/versions")
    except AnalysisException as error:
        only_if_absent(error)
        found = spark.createDataFrame([], VERSIONS)
    return found.drop("dictionary_bytes")


def exported_lines(spark: SparkSession, out_dir: str, node_type: str) -> DataFrame:
    """The RDF lines (`value`) of one node type as the last finished delivery left them."""
    last = finished_deliveries(spark, out_dir).agg(F.max("delivery")).first()[0]
    if last is None:
        return spark.createDataFrame([], "value string")
    root, folder = f"{out_dir.rstrip('/')}/deliveries", NODE_TYPES[node_type].directory
    paths = [f"{root}/{n}/rdf/{folder}" for n in range(1, last + 1)]
    return spark.read.text(paths + [f"{root}/{last}/occurrences/{folder}"] * (node_type in COLLAPSED))


class _Delivery:
    """One delivery on its way into the output."""

    def __init__(self, logs: Logs, out_dir: str):
        self.spark = logs.auth.sparkSession
        self.out = out_dir.rstrip("/")
        try:
            rows = self.spark.read.schema(VERSIONS).json(f"{self.out}/versions")
            last = rows.where(F.col("delivery") == rows.agg(F.max("delivery")).first()[0]).collect()
        except AnalysisException as error:
            only_if_absent(error)
            last = []
        self.before = {r["node_type"]: r for r in last}
        self.number = last[0]["delivery"] + 1 if last else 1
        self.graph = EventGraph(logs)

    def known(self, node_type: str, column: str = "total_nodes") -> int:
        return self.before[node_type][column] if self.before else 0

    def path(self, kind: str, node_type: str, number: int | None = None) -> str:
        return f"{self.out}/deliveries/{number or self.number}/{kind}/{NODE_TYPES[node_type].directory}"

    def state(self, node_type: str, schema: str, upto: int) -> DataFrame:
        if upto == 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[self.path("state", node_type, n) for n in range(1, upto + 1)])

    def names(self, node_type: str) -> DataFrame:
        """Distinct names of one entity type in this delivery."""
        pairs = self.graph.pairs
        if node_type == "User":
            return pairs.where("user is not null").select(F.col("user").alias("id")).distinct()
        if node_type == "Computer":
            paired = pairs.where("computer is not null").select(F.col("computer").alias("id"))
            return union_all([paired, other_computers(self.graph.logs)]).distinct()
        return pairs.where("user is not null and computer is not null")

    def extend_dictionary(self, node_type: str) -> Numbered:
        """Store the names that no earlier delivery had, numbered on in byte order; returns the whole dictionary."""
        _, keys = ENTITY_KEYS[node_type]
        schema = ", ".join(["node_id bigint", *[f"{k} string" for k in keys]])
        rows, size = self.known(node_type), self.known(node_type, "dictionary_bytes")
        new = self.names(node_type).join(self.state(node_type, schema, self.number - 1), keys, "left_anti")
        added = dense_ids(new, keys, name="new-names", split_ties=False, size_cols=keys)
        added.df.withColumn("node_id", F.col("node_id") + rows).write.mode("overwrite").parquet(self.path("state", node_type))
        return Numbered(self.state(node_type, schema, self.number), rows + added.rows, size + added.est_bytes)

    def number_events(self, node_type: str) -> None:
        rows = self.graph.numbered_rows(node_type)
        self.graph.use_rows(node_type, rows.withColumn("node_id", F.col("node_id") + self.known(node_type)))

    def merge_repeats(self, node_type: str) -> tuple[int, int]:
        """Number the distinct rows that are new and count on those that earlier deliveries had.

        Equal rows have equal times, so only the stored rows of this delivery's time span are read. Both sides
        meet in one aggregation, in which nulls are equal and a hot row is combined before the shuffle.
        Returns how many nodes are updated, and how many of them had no `occurrences` line before.
        """
        log = EVENT_LOGS[node_type]
        fields = LOGS[log].schema.fields
        names = [f.name for f in fields]
        schema = ", ".join(["node_id bigint", *[f"{f.name} {f.dataType.simpleString()}" for f in fields], "rows bigint"])
        first, last = self.graph.accepted(log).agg(F.min("time"), F.max("time")).first()
        stored = self.state(node_type, schema, self.number - 1).where(F.col("time").between(F.lit(first), F.lit(last)))
        zero = F.lit(0).cast("long")
        both = union_all([
            self.graph.accepted(log).select(*names, F.lit(None).cast("long").alias("node_id"), F.lit(1).cast("long").alias("rows"), zero.alias("earlier")),
            stored.select(*names, "node_id", zero.alias("rows"), F.col("rows").alias("earlier"))])
        merged = materialize(both.groupBy(*names).agg(
            F.max("node_id").alias("node_id"), F.sum("rows").alias("rows"), F.sum("earlier").alias("earlier")).where("rows > 0"), "repeats")

        new = dense_ids(merged.where("node_id is null").select(*names, "rows"), list(RAW_ORDER[node_type]), name="new-rows").df
        new = new.withColumn("node_id", F.col("node_id") + self.known(node_type))
        updated = merged.where("node_id is not null")
        new.select("node_id", *names, "rows").unionByName(updated.select("node_id", *names, "rows")).write.mode("overwrite").parquet(
            self.path("state", node_type))
        occurrences = F.when(F.col("rows") > 1, F.col("rows")).cast("int")
        self.graph.use_rows(node_type, new.select("node_id", *names, occurrences.alias("occurrences")))
        self._write_occurrences(node_type, new.where("rows > 1").select("node_id", "rows"),
                                updated.select("node_id", (F.col("rows") + F.col("earlier")).alias("rows")))
        counts = updated.agg(F.count(F.lit(1)), F.count_if(F.col("earlier") == 1)).first()
        return counts[0], counts[1]

    def _write_occurrences(self, node_type: str, new: DataFrame, updated: DataFrame) -> None:
        """The `occurrences` lines so far: earlier ones as they are, but for updated nodes."""
        subject = blank(NODE_TYPES[node_type].prefix, "node_id")
        lines = new.unionByName(updated).select(rdf_line(subject, predicate("occurrences"), literal("rows")).alias("value"))
        if self.number > 1:
            earlier = self.spark.read.text(self.path("occurrences", node_type, self.number - 1))
            replaced = updated.select(subject.alias("subject"))
            lines = lines.unionByName(earlier.join(replaced, F.substring_index("value", " ", 1) == F.col("subject"), "left_anti"))
        lines.write.mode("overwrite").option("compression", "gzip").text(self.path("occurrences", node_type))

    def write_new_nodes(self, node_type: str) -> tuple[int, int]:
        """Write the lines of this delivery's new nodes; returns (nodes, lines with those of `occurrences`)."""
        new = F.col("node_id") > self.known(node_type)
        lines = triples(self.graph.nodes(node_type).where(new), node_type)
        if node_type in COLLAPSED:
            lines = lines.where(F.col("p") != "<occurrences>")
        write_rdf(lines, self.path("rdf", node_type))
        return count_triples(self.graph.own_properties(node_type).where(new), node_type)

    def add(self, parallel: int) -> DataFrame:
        self.graph.pairs
        with ThreadPoolExecutor(parallel) as pool:
            dictionaries = {t: pool.submit(self.extend_dictionary, t) for t in ENTITY_KEYS}
            repeats = {t: pool.submit(self.merge_repeats, t) for t in COLLAPSED}
            others = [pool.submit(self.number_events, t) for t in EVENT_LOGS if t not in COLLAPSED]
            rejects = pool.submit(write_rejects, self.graph, f"{self.out}/deliveries/{self.number}")
            for job in (*others, rejects):
                job.result()
            dictionaries = {t: job.result() for t, job in dictionaries.items()}
            repeats = {t: job.result() for t, job in repeats.items()}
            self.graph.use_dictionaries({ENTITY_KEYS[t][0]: d for t, d in dictionaries.items()})
            written = dict(zip(EXPORT_TYPES, pool.map(self.write_new_nodes, EXPORT_TYPES)))
        rows = []
        for t, (nodes, lines) in written.items():
            updated, first_repeats = repeats.get(t, (0, 0))
            rows.append((self.number, t, nodes, updated, self.known(t) + nodes, self.known(t, "total_triples") + lines + first_repeats,
                         dictionaries[t].est_bytes if t in dictionaries else 0))
        version = self.spark.createDataFrame(rows, VERSIONS)
        version.coalesce(1).write.mode("append").json(f"{self.out}/versions")
        return version.drop("dictionary_bytes")


def append_delivery(logs: Logs, out_dir: str, parallel: int = 4) -> DataFrame:
    """Add the logs of one delivery to the graph in `out_dir`, which earlier runs left there or which is new.

    Known users, computers and logins keep their ids; new ones take the next numbers in byte order. Every
    accepted authentication, process and DNS row becomes a node. A flow or compromise that an earlier
    delivery had raises the `occurrences` of its node. Each call adds its logs once more, so a delivery
    that is already finished must not be given again. Returns one row per node type, see
    `finished_deliveries`.
    """
    return _Delivery(logs, out_dir).add(parallel)
