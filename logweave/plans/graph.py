"""Build the event graph from the five logs.

Entities (users, computers, logins) are derived once from one scan per log and
numbered densely in byte order; every log row is then linked to them by
key-to-id lookups. The plan per log is scan -> filter -> lookup joins ->
optional collapse -> id assignment, with no shuffle of a log when its
dictionary is broadcast and ids are not ordered.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.catalog import LOGS, NODE_TYPES, USER_ID_SEPARATOR
from logweave.functions.identifiers import split_user_id
from logweave.functions.packing import pack_texts, unpack_texts
from logweave.operators.dedup import collapse_duplicates, keep_duplicates
from logweave.operators.keys import lookup_ids, stack_pairs, union_all
from logweave.operators.numbering import Numbered, dense_ids, unique_ids
from logweave.session import broadcast_limit, materialize
from logweave.sources.logs import Logs

ID_MODES = ("ordered", "fast")


def valid_rows(df: DataFrame, log: str) -> Column:
    """Condition that a row of `log` can become an event: required columns non-null."""
    cond = F.lit(True)
    for c in LOGS[log].required:
        cond = cond & F.col(c).isNotNull()
    return cond


def observed_pairs(logs: Logs) -> DataFrame:
    """Distinct (user, computer) pairs as they occur in the logs, null parts kept.

    One scan each of auth, proc and red; the distinct is a partial aggregate,
    so the shuffle carries at most the distinct pairs of each task.
    """
    auth = stack_pairs(logs.auth, [("src_user", "src_computer"), ("dst_user", "dst_computer")])
    proc = stack_pairs(logs.proc, [("user_name", "computer")])
    red = stack_pairs(logs.red, [("user_name", "src_computer")])
    pairs = union_all([auth, proc, red])
    return pairs.where(F.col("user").isNotNull() | F.col("computer").isNotNull()).distinct()


def other_computers(logs: Logs) -> DataFrame:
    """Computer names of the columns that never pair with a user."""
    flow = logs.flow.select(F.explode(F.array("src_computer", "dst_computer")).alias("id"))
    dns = logs.dns.select(F.explode(F.array("src_computer", "resolved_computer")).alias("id"))
    red = logs.red.select(F.col("dst_computer").alias("id"))
    return union_all([flow, dns, red]).where(F.col("id").isNotNull()).distinct()


def flow_interval(df: DataFrame) -> DataFrame:
    """Flow rows with their start and end instead of `time`."""
    return (df.withColumnRenamed("time", "start_time")
            .withColumn("end_time", F.col("start_time").cast("long") + F.col("duration").cast("long")))


def login_hash(user: str, computer: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), user, computer)


def user_table(ids: DataFrame, separator: str = USER_ID_SEPARATOR) -> DataFrame:
    """Add login and domain, split at the first separator, to a (node_id, id) table."""
    login, domain = split_user_id("id", separator)
    return ids.select("node_id", "id", login.alias("login"), domain.alias("domain"))


class EventGraph:
    """Node tables of the graph, built lazily and materialized once.

    ids='ordered' numbers event nodes 1..n in the catalog's column order
    (reproducible across runs); ids='fast' gives unique ids with no shuffle.
    `dedup` overrides the per-log collapse switches; `dictionaries` supplies
    stored entity dictionaries (for instance extended by a later batch).
    """

    def __init__(self, logs: Logs, ids: str = "ordered", dedup: dict[str, bool] | None = None,
                 separator: str = USER_ID_SEPARATOR, dictionaries: dict[str, Numbered] | None = None):
        if ids not in ID_MODES:
            raise ValueError(f"ids must be one of {ID_MODES}")
        self.logs = logs
        self.ids = ids
        self.dedup = {n: LOGS[n].dedup for n in LOGS}
        self.dedup.update(dedup or {})
        self.separator = separator
        self._events: dict[str, DataFrame] = {}
        self._numbered: dict[str, DataFrame] = {}
        self.use_dictionaries(dictionaries or {})

    def use_dictionaries(self, dictionaries: dict[str, Numbered]) -> None:
        """Stored dictionaries (user_ids, computer_ids, login_ids) replace derived ones."""
        for name, table in dictionaries.items():
            if name not in ("user_ids", "computer_ids", "login_ids"):
                raise KeyError(name)
            self.__dict__[name] = table

    def use_rows(self, node_type: str, rows: DataFrame) -> None:
        """Take `rows`, prepared and numbered elsewhere, as the events of one type."""
        self._numbered[node_type] = rows

    # Entities -------------------------------------------------------------

    @cached_property
    def pairs(self) -> DataFrame:
        return materialize(observed_pairs(self.logs), "pairs")

    @cached_property
    def user_ids(self) -> Numbered:
        ids = self.pairs.where(F.col("user").isNotNull()).select(F.col("user").alias("id")).distinct()
        return dense_ids(ids, ["id"], name="users", split_ties=False, size_cols=["id"])

    @cached_property
    def computer_ids(self) -> Numbered:
        paired = self.pairs.where(F.col("computer").isNotNull()).select(F.col("computer").alias("id"))
        ids = union_all([paired, other_computers(self.logs)]).distinct()
        return dense_ids(ids, ["id"], name="computers", split_ties=False, size_cols=["id"])

    @cached_property
    def login_ids(self) -> Numbered:
        """Dictionary (node_id, user, computer) of logins, numbered by user then computer bytes."""
        both = self.pairs.where(F.col("user").isNotNull() & F.col("computer").isNotNull())
        return dense_ids(both, ["user", "computer"], name="logins", split_ties=False,
                         size_cols=["user", "computer"])

    def prepare_entities(self, names=("user_ids", "computer_ids", "login_ids"), parallel: int = 3) -> None:
        """Build the named dictionaries concurrently (each is its own Spark job chain)."""
        self.pairs
        with ThreadPoolExecutor(parallel) as pool:
            list(pool.map(lambda name: getattr(self, name), names))

    def prepare(self, node_types, parallel: int = 4) -> None:
        """Build the dictionaries and number the events of `node_types`, all concurrently.

        Event numbering does not depend on the dictionaries, so the large
        range sorts run while the dictionaries are being built.
        """
        with ThreadPoolExecutor(parallel) as pool:
            entities = pool.submit(self.prepare_entities)
            numbering = ([pool.submit(self.numbered_rows, t) for t in node_types if t in EVENT_LOGS]
                         if self.ids == "ordered" else [])
            entities.result()
            if any(self.links_apart(t) for t in node_types):
                self.login_seed
            for f in numbering:
                f.result()

    @property
    def users(self) -> DataFrame:
        return user_table(self.user_ids.df, self.separator)

    @property
    def computers(self) -> DataFrame:
        return self.computer_ids.df.select("node_id", "id")

    @cached_property
    def computer_users(self) -> DataFrame:
        logins = self.login_ids.df
        linked = lookup_ids(logins, self.user_ids.df, {"user": "id"}, "node_id", "user_id",
                            self.user_ids.est_bytes)
        linked = lookup_ids(linked, self.computer_ids.df, {"computer": "id"}, "node_id", "computer_id",
                            self.computer_ids.est_bytes)
        return linked.select("node_id", "user_id", "computer_id")

    def _login_lookup(self, df, user_col, computer_col, out):
        return lookup_ids(df, self.login_ids.df, {user_col: "user", computer_col: "computer"},
                          "node_id", out, self.login_ids.est_bytes)

    def _computer_lookup(self, df, col, out):
        return lookup_ids(df, self.computer_ids.df, {col: "id"}, "node_id", out,
                          self.computer_ids.est_bytes)

    # Events ---------------------------------------------------------------

    def accepted(self, log: str) -> DataFrame:
        df = self.logs.get(log)
        return df.where(valid_rows(df, log))

    def rejects(self, log: str) -> DataFrame:
        """Rows of `log` that cannot become an event (a null key, time or duration)."""
        df = self.logs.get(log)
        return df.where(~valid_rows(df, log)).withColumn("log", F.lit(log))

    def _repeats(self, df: DataFrame, log: str) -> DataFrame:
        return collapse_duplicates(df) if self.dedup[log] else keep_duplicates(df)

    def prepared(self, log: str) -> DataFrame:
        """Accepted rows of `log`, collapsed with repeat counts when its dedup switch is on."""
        return self._repeats(self.accepted(log), log)

    def _link_rows(self, log: str, df: DataFrame) -> DataFrame:
        """Replace the natural keys of prepared rows by entity ids."""
        if log == "auth":
            df = self._login_lookup(df, "src_user", "src_computer", "src_computer_user_id")
            df = self._login_lookup(df, "dst_user", "dst_computer", "dst_computer_user_id")
        elif log == "proc":
            df = self._login_lookup(df, "user_name", "computer", "computer_user_id")
        elif log == "dns":
            df = self._computer_lookup(df, "src_computer", "src_computer_id")
            df = self._computer_lookup(df, "resolved_computer", "resolved_computer_id")
        elif log == "red":
            df = self._login_lookup(df, "user_name", "src_computer", "computer_user_id")
            df = self._computer_lookup(df, "dst_computer", "dst_computer_id")
        elif log == "flow":
            df = self._computer_lookup(df, "src_computer", "src_computer_id")
            df = flow_interval(self._computer_lookup(df, "dst_computer", "dst_computer_id"))
        else:
            raise KeyError(log)
        return df

    def linked(self, node_type: str) -> DataFrame:
        """Event rows of one type linked to entity ids, before id assignment."""
        log = EVENT_LOGS[node_type]
        return self._link_rows(log, self.prepared(log)).select(*event_columns(node_type))

    def numbered_rows(self, node_type: str) -> DataFrame:
        """Prepared rows of one type with reproducible ids, numbered on their natural keys.

        Dictionary ids follow the byte order of the names they stand for, so
        ordering by names gives the same ids as ordering by the looked-up
        ids: events are numbered without waiting for the dictionaries, and
        the range sort never replays the lookups.
        """
        if node_type not in self._numbered:
            self._numbered[node_type] = self._number(node_type, self.accepted(EVENT_LOGS[node_type]),
                                                     NODE_TYPES[node_type].prefix)
        return self._numbered[node_type]

    def _number(self, node_type: str, rows: DataFrame, name: str) -> DataFrame:
        """Number accepted rows, collapsed if their log is, with the texts behind the time as one column meanwhile."""
        kinds, columns = dict(rows.dtypes), rows.columns
        time, *others = RAW_ORDER[node_type]
        texts = list(takewhile(lambda c: kinds[c] == "string", others))
        packed = rows.select(*[c for c in columns if c not in texts], pack_texts(*texts).alias("_texts"))
        order = [time, "_texts", *others[len(texts):]]
        if self.dedup[EVENT_LOGS[node_type]]:
            # Equal rows meet in the ranges that the sort needs, so one shuffle serves both.
            packed = packed.repartitionByRange(*[F.col(c).asc_nulls_first() for c in order])

        def restore(df: DataFrame) -> DataFrame:
            whole = dict(zip(texts, unpack_texts("_texts", texts)))
            return df.select(*[whole.get(c, F.col(c)) for c in columns], "occurrences", "_pos")

        return dense_ids(self._repeats(packed, EVENT_LOGS[node_type]), order, name=name, restore=restore).df

    def links_apart(self, node_type: str) -> bool:
        """Whether events are linked by `login_links`: they have numbers, and the logins are too many to broadcast."""
        return (self.ids == "ordered" and node_type in LOGIN_EDGES
                and self.login_ids.est_bytes > broadcast_limit(self.logs.auth.sparkSession))

    @cached_property
    def login_seed(self) -> int:
        """A seed with which no two logins have the same `login_hash`, so that the hash stands for the login."""
        seed = 0
        while self.login_ids.df.select(F.count_distinct(login_hash("user", "computer", seed))).first()[0] < self.login_ids.rows:
            seed += 1
        return seed

    def hashed_links(self, node_type: str) -> DataFrame:
        """(_link, _login) for each login of an event: the event's number with a bit for each edge to it, and its hash."""
        edges = LOGIN_EDGES[node_type]
        events = self.numbered_rows(node_type).select(
            "node_id", *[login_hash(*names, self.login_seed).alias(edge) for edge, names in edges.items()])
        links = []
        for i, edge in enumerate(edges):
            bits = [F.when(F.col(other) == F.col(edge), 1 << k).otherwise(0) for k, other in enumerate(edges)]
            link = F.struct((F.shiftleft("node_id", len(edges)) + sum(bits)).alias("_link"), F.col(edge).alias("_login"))
            links.append(F.when(~F.col(edge).isin(*[F.col(e) for e in list(edges)[:i]]), link) if i else link)
        return events.select(F.inline(F.array_compact(F.array(*links))))

    def login_links(self, node_type: str) -> DataFrame:
        """(node_id, edge, login_id) for each edge from an event to a login.

        Only hashes of logins and the numbers of events are shuffled, once for all edges, not names or whole events.
        """
        edges = LOGIN_EDGES[node_type]
        # The dictionary's files can look small enough to broadcast when its rows aren't.
        logins = self.login_ids.df.select("node_id", login_hash("user", "computer", self.login_seed).alias("_login")).hint("merge")
        found = lookup_ids(self.hashed_links(node_type), logins, {"_login": "_login"}, "node_id", "login_id",
                           self.login_ids.est_bytes)
        leading = [F.when(F.col("_link").bitwiseAND(F.lit(1 << i)) != 0, F.lit(e)) for i, e in enumerate(edges)]
        return found.select(F.shiftright("_link", len(edges)).alias("node_id"),
                            F.explode(F.array_compact(F.array(*leading))).alias("edge"), "login_id")

    def own_properties(self, node_type: str, times: tuple[int, int] | None = None) -> DataFrame:
        """Nodes with the ids of `nodes` and their own properties; the nodes that they link to aren't looked up.

        `times` (first, last) keeps the events that start within it. Ids follow the time, so only these
        are sorted; the earlier ones are counted.
        """
        if node_type == "ComputerUser":
            return self.login_ids.df
        if node_type not in EVENT_LOGS:
            return self.nodes(node_type)
        start = "start_time" if node_type == "FlowDuration" else "time"
        if self.ids != "ordered":
            nodes = self.events(node_type)
            return nodes.where(F.col(start).between(*times)) if times else nodes
        if times is None:
            rows = self.numbered_rows(node_type)
        else:
            log = EVENT_LOGS[node_type]
            earlier = self.prepared(log).where(F.col("time") < times[0]).count()
            rows = self._number(node_type, self.accepted(log).where(F.col("time").between(*times)),
                                f"{NODE_TYPES[node_type].prefix}-slice")
            rows = rows.withColumn("node_id", F.col("node_id") + earlier)
        return flow_interval(rows) if node_type == "FlowDuration" else rows

    def events(self, node_type: str) -> DataFrame:
        """Event nodes of one type, with node_id first and the catalog's columns."""
        if node_type not in self._events:
            cols = event_columns(node_type)
            log = EVENT_LOGS[node_type]
            if self.ids == "ordered":
                df = self._link_rows(log, self.numbered_rows(node_type))
            else:
                # Ids are taken where the row order is fixed (the scan, or a written copy of
                # collapsed rows), so recomputing a lost partition after a shuffle gives the same ids.
                ided = unique_ids(self.prepared(log))
                if self.dedup[log]:
                    ided = materialize(ided, f"{NODE_TYPES[node_type].prefix}-ids")
                df = self._link_rows(log, ided)
            self._events[node_type] = df.select("node_id", *cols)
        return self._events[node_type]

    @cached_property
    def process_durations(self) -> DataFrame:
        from logweave.operators.durations import pair_lifetimes

        lifetimes = pair_lifetimes(self.prepared("proc"), ["user_name", "computer", "process_name"])
        return self._login_lookup(lifetimes, "user_name", "computer", "computer_user_id").select(
            "computer_user_id", "process_name", "start_time", "end_time", "duration")

    @cached_property
    def numbered_durations(self) -> DataFrame:
        """Process lifetimes with ids 1..n in (login, process, start, end) order."""
        nt = NODE_TYPES["ProcessDuration"]
        return dense_ids(self.process_durations, list(nt.order), name=nt.prefix).df

    def nodes(self, node_type: str) -> DataFrame:
        if node_type == "User":
            return self.users
        if node_type == "Computer":
            return self.computers
        if node_type == "ComputerUser":
            return self.computer_users
        if node_type == "ProcessDuration":
            return self.numbered_durations
        return self.events(node_type)


EVENT_LOGS = {"AuthEvent": "auth", "ProcessEvent": "proc", "DnsEvent": "dns", "CompromiseEvent": "red",
              "FlowDuration": "flow"}

# Edges from events to logins, with the names of the login.
LOGIN_EDGES = {
    "AuthEvent": {"sourceComputerUser": ("src_user", "src_computer"), "destinationComputerUser": ("dst_user", "dst_computer")},
    "ProcessEvent": {"computerUser": ("user_name", "computer")},
}

# Natural-key order that yields the catalog's id order (names sort like the ids they map to).
RAW_ORDER = {
    "AuthEvent": ("time", "src_user", "src_computer", "dst_user", "dst_computer", "auth_type", "logon_type",
                  "auth_orientation", "outcome"),
    "ProcessEvent": ("time", "user_name", "computer", "process_name", "event_type"),
    "DnsEvent": ("time", "src_computer", "resolved_computer"),
    "CompromiseEvent": ("time", "user_name", "src_computer", "dst_computer"),
    "FlowDuration": ("time", "src_computer", "dst_computer", "src_port", "dst_port", "protocol", "packets", "bytes",
                     "duration"),
}

EVENT_COLUMNS = {
    "AuthEvent": ["src_computer_user_id", "dst_computer_user_id", "auth_type", "logon_type",
                  "auth_orientation", "outcome", "time", "occurrences"],
    "ProcessEvent": ["computer_user_id", "process_name", "event_type", "time", "occurrences"],
    "DnsEvent": ["src_computer_id", "resolved_computer_id", "time", "occurrences"],
    "CompromiseEvent": ["computer_user_id", "dst_computer_id", "time", "occurrences"],
    "FlowDuration": ["src_computer_id", "dst_computer_id", "src_port", "dst_port", "protocol", "packets",
                     "bytes", "start_time", "end_time", "duration", "occurrences"],
}


def event_columns(node_type: str) -> list[str]:
    return EVENT_COLUMNS[node_type]
