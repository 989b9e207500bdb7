"""Declarative catalog: log schemas, node types, predicates and default switches.

Everything that names a column, a predicate or a node type lives here, so the
graph builder, the triple writer, the RDF reader, the traversals and the schema
validator all agree on one description of the graph.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(spec: str) -> StructType:
    kinds = {"int": IntegerType(), "string": StringType(), "bigint": LongType()}
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name, kinds[kind], True))
    return StructType(fields)


# The five security logs, in file column order, with their snake_case names.
AUTH_SCHEMA = _schema(
    "time int, src_user string, dst_user string, src_computer string, dst_computer string,"
    " auth_type string, logon_type string, auth_orientation string, outcome string"
)
PROC_SCHEMA = _schema("time int, user_name string, computer string, process_name string, event_type string")
FLOW_SCHEMA = _schema(
    "time int, duration int, src_computer string, src_port int, dst_computer string, dst_port int,"
    " protocol string, packets int, bytes bigint"
)
DNS_SCHEMA = _schema("time int, src_computer string, resolved_computer string")
RED_SCHEMA = _schema("time int, user_name string, src_computer string, dst_computer string")


@dataclass(frozen=True)
class LogSpec:
    """One input log: short name, table name, raw file name, schema and defaults."""

    name: str
    table: str
    file: str
    schema: StructType
    dedup: bool
    # Columns that must be non-null for a row to become an event node.
    required: tuple[str, ...]
    # Columns whose value may be `?` in a well-formed raw line.
    optional: tuple[str, ...] = ()


LOGS: dict[str, LogSpec] = {
    "auth": LogSpec(
        "auth", "auth_log", "auth.txt", AUTH_SCHEMA, False,
        ("time", "src_user", "dst_user", "src_computer", "dst_computer"),
        ("auth_type", "logon_type", "auth_orientation", "outcome"),
    ),
    "proc": LogSpec("proc", "proc_log", "proc.txt", PROC_SCHEMA, False, ("time", "user_name", "computer")),
    "flow": LogSpec(
        "flow", "flow_log", "flows.txt", FLOW_SCHEMA, True,
        ("time", "duration", "src_computer", "dst_computer"),
        ("src_port", "dst_port", "protocol", "packets", "bytes"),
    ),
    "dns": LogSpec("dns", "dns_log", "dns.txt", DNS_SCHEMA, False, ("time", "src_computer", "resolved_computer")),
    "red": LogSpec("red", "redteam_log", "redteam.txt", RED_SCHEMA, True, ("time", "user_name", "src_computer", "dst_computer")),
}
LOG_ORDER = ("auth", "proc", "flow", "dns", "red")

# Process event types that form lifetimes; anything else is unexpected.
EXPECTED_EVENT_TYPES = ("Start", "End")

# Separator between login and domain in a user id.
USER_ID_SEPARATOR = "@"

# XML Schema datatype IRIs used for typed literals.
XSD_STRING = "http://www.w3.org/2001/XMLSchema#string"
XSD_INTEGER = "http://www.w3.org/2001/XMLSchema#integer"
XSD_LONG = "http://www.w3.org/2001/XMLSchema#long"
XSD_DATETIME = "http://www.w3.org/2001/XMLSchema#dateTime"

# Predicate holding a node's type name.
TYPE_PREDICATE = "dgraph.type"


@dataclass(frozen=True)
class Prop:
    """One outgoing triple of a node type.

    kind is 'edge' (object is a blank node of type `target`), 'string',
    'integer' or 'long' (object is a literal). Optional properties emit no
    triple when null.
    """

    predicate: str
    column: str
    kind: str
    target: str | None = None
    optional: bool = False

    @property
    def datatype(self) -> str | None:
        return {"string": XSD_STRING, "integer": XSD_INTEGER, "long": XSD_LONG}.get(self.kind)


@dataclass(frozen=True)
class NodeType:
    name: str
    prefix: str
    directory: str
    props: tuple[Prop, ...]
    # Columns (besides node_id) that order ids when ids are reproducible.
    order: tuple[str, ...] = ()
    time_props: tuple[str, ...] = field(default=())


def _edge(p, c, t):
    return Prop(p, c, "edge", t)


# The graph: eight node types written by the export, plus opt-in process lifetimes.
NODE_TYPES: dict[str, NodeType] = {
    "User": NodeType(
        "User", "user", "users.rdf",
        (Prop("id", "id", "string"), Prop("login", "login", "string", optional=True),
         Prop("domain", "domain", "string", optional=True)),
        ("id",),
    ),
    "Computer": NodeType("Computer", "comp", "computers.rdf", (Prop("id", "id", "string"),), ("id",)),
    "ComputerUser": NodeType(
        "ComputerUser", "cu", "computerUsers.rdf",
        (_edge("user", "user_id", "User"), _edge("computer", "computer_id", "Computer")),
    ),
    "AuthEvent": NodeType(
        "AuthEvent", "auth", "auth-events.rdf",
        (_edge("sourceComputerUser", "src_computer_user_id", "ComputerUser"),
         _edge("destinationComputerUser", "dst_computer_user_id", "ComputerUser"),
         Prop("authType", "auth_type", "string", optional=True),
         Prop("logonType", "logon_type", "string", optional=True),
         Prop("authOrientation", "auth_orientation", "string", optional=True),
         Prop("outcome", "outcome", "string", optional=True),
         Prop("time", "time", "integer"),
         Prop("occurrences", "occurrences", "integer", optional=True)),
        ("time", "src_computer_user_id", "dst_computer_user_id", "auth_type", "logon_type",
         "auth_orientation", "outcome"),
        ("time",),
    ),
    "ProcessEvent": NodeType(
        "ProcessEvent", "proc", "proc-events.rdf",
        (_edge("computerUser", "computer_user_id", "ComputerUser"),
         Prop("processName", "process_name", "string"),
         Prop("eventType", "event_type", "string"),
         Prop("time", "time", "integer"),
         Prop("occurrences", "occurrences", "integer", optional=True)),
        ("time", "computer_user_id", "process_name", "event_type"),
        ("time",),
    ),
    "DnsEvent": NodeType(
        "DnsEvent", "dns", "dns-events.rdf",
        (_edge("sourceComputer", "src_computer_id", "Computer"),
         _edge("resolvedComputer", "resolved_computer_id", "Computer"),
         Prop("time", "time", "integer"),
         Prop("occurrences", "occurrences", "integer", optional=True)),
        ("time", "src_computer_id", "resolved_computer_id"),
        ("time",),
    ),
    "CompromiseEvent": NodeType(
        "CompromiseEvent", "red", "compromise-events.rdf",
        (_edge("computerUser", "computer_user_id", "ComputerUser"),
         _edge("destinationComputer", "dst_computer_id", "Computer"),
         Prop("time", "time", "integer"),
         Prop("occurrences", "occurrences", "integer", optional=True)),
        ("time", "computer_user_id", "dst_computer_id"),
        ("time",),
    ),
    "FlowDuration": NodeType(
        "FlowDuration", "flow", "flow-durations.rdf",
        (_edge("sourceComputer", "src_computer_id", "Computer"),
         _edge("destinationComputer", "dst_computer_id", "Computer"),
         Prop("sourcePort", "src_port", "integer", optional=True),
         Prop("destinationPort", "dst_port", "integer", optional=True),
         Prop("protocol", "protocol", "integer", optional=True),
         Prop("packets", "packets", "integer", optional=True),
         Prop("bytes", "bytes", "long", optional=True),
         Prop("start", "start_time", "integer"),
         Prop("end", "end_time", "integer"),
         Prop("duration", "duration", "integer"),
         Prop("occurrences", "occurrences", "integer", optional=True)),
        ("start_time", "src_computer_id", "dst_computer_id", "src_port", "dst_port", "protocol",
         "packets", "bytes", "duration"),
        ("start", "end"),
    ),
    "ProcessDuration": NodeType(
        "ProcessDuration", "procdur", "proc-durations.rdf",
        (_edge("computerUser", "computer_user_id", "ComputerUser"),
         Prop("processName", "process_name", "string"),
         Prop("start", "start_time", "integer", optional=True),
         Prop("end", "end_time", "integer", optional=True),
         Prop("duration", "duration", "integer", optional=True)),
        ("computer_user_id", "process_name", "start_time", "end_time"),
        ("start", "end"),
    ),
}

# Node types written by a full export, in output order.
EXPORT_TYPES = (
    "User", "Computer", "ComputerUser", "AuthEvent", "ProcessEvent", "DnsEvent", "CompromiseEvent",
    "FlowDuration",
)
EVENT_TYPES = ("AuthEvent", "ProcessEvent", "DnsEvent", "CompromiseEvent", "FlowDuration")

# Predicates declared by the graph schema, edges and integer-valued ones.
DECLARED_PREDICATES = (
    "dgraph.type", "id", "login", "domain", "user", "computer", "computerUser", "sourceComputerUser",
    "destinationComputerUser", "sourceComputer", "destinationComputer", "resolvedComputer", "authType",
    "logonType", "authOrientation", "outcome", "processName", "eventType", "time", "start", "end",
    "duration", "occurrences", "sourcePort", "destinationPort", "protocol", "packets", "bytes",
)
EDGE_PREDICATES = (
    "user", "computer", "computerUser", "sourceComputerUser", "destinationComputerUser", "sourceComputer",
    "destinationComputer", "resolvedComputer",
)
INTEGER_PREDICATES = (
    "time", "start", "end", "duration", "occurrences", "sourcePort", "destinationPort", "protocol",
    "packets", "bytes",
)
# Indexed string properties (exact lookups) and integer properties (range lookups).
EXACT_INDEXED = ("id", "login", "domain", "authType", "logonType", "authOrientation", "outcome",
                 "processName", "eventType")
INT_INDEXED = ("time", "start", "end", "duration", "occurrences", "sourcePort", "destinationPort",
               "protocol", "packets", "bytes")


def node_type_by_prefix(prefix: str) -> NodeType:
    for t in NODE_TYPES.values():
        if t.prefix == prefix:
            return t
    raise KeyError(prefix)
