"""Checking SQL (DuckDB dialect) for the description of an export with all options on."""

from logweave.catalog import EXPORT_TYPES, NODE_TYPES, TYPE_PREDICATE, XSD_DATETIME
from logweave.plans.graph_sql import ENTITIES

_TABLES = {"User": "users", "Computer": "computers", "ComputerUser": "computer_users", "AuthEvent": "auth_events",
           "ProcessEvent": "process_events", "DnsEvent": "dns_events", "CompromiseEvent": "compromise_events",
           "FlowDuration": "flow_durations"}


def _object(prop) -> str:
    if prop.kind == "edge":
        return f"'_:{NODE_TYPES[prop.target].prefix}' || {prop.column}"
    if prop.predicate in ("time", "start", "end"):
        return f"""strftime(TIMESTAMP '1970-01-01' + to_seconds({prop.column}), '"%Y-%m-%dT%H:%M:%SZ"^^<{XSD_DATETIME}>')"""
    text = f"CAST({prop.column} AS VARCHAR)"
    for plain, escaped in (("'\\'", "'\\\\'"), ("'\"'", "'\\\"'"), ("chr(10)", "'\\n'"), ("chr(13)", "'\\r'")):
        text = f"replace({text}, {plain}, {escaped})"
    return f"""'"' || {text} || '"^^<{prop.datatype}>'"""


def _lines(node_type: str) -> str:
    """(node_type, predicate, object, datatype) of one type, equal authentications, processes and lookups as one node."""
    props = NODE_TYPES[node_type].props
    nodes = _TABLES[node_type]
    if node_type in ("AuthEvent", "ProcessEvent", "DnsEvent"):
        columns = ", ".join(p.column for p in props if p.column != "occurrences")
        nodes = f"(SELECT {columns}, CASE WHEN count(*) > 1 THEN count(*) END AS occurrences FROM {nodes} GROUP BY {columns})"
    parts = [f"""SELECT '{node_type}' AS node_type, '{TYPE_PREDICATE}' AS predicate, '"{node_type}"' AS object, NULL AS datatype FROM {nodes}"""]
    for p in props:
        tag = XSD_DATETIME if p.predicate in ("time", "start", "end") else p.datatype
        parts.append(f"SELECT '{node_type}', '{p.predicate}', {_object(p)}, {f"'{tag}'" if tag else 'NULL'} FROM {nodes} WHERE {p.column} IS NOT NULL")
    return "\nUNION ALL ".join(parts)


CONFIGURED_EXPORT_SQL = ENTITIES + ",\nlines AS (" + "\nUNION ALL ".join(_lines(t) for t in EXPORT_TYPES) + """)
SELECT node_type, predicate, count(*) AS triples, count(DISTINCT object) AS objects, max(datatype) AS datatype,
       min(object) AS least_object, max(object) AS greatest_object
FROM lines GROUP BY node_type, predicate
"""
