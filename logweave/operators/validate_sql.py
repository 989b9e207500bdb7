"""Checking SQL (DuckDB dialect) for reading exported RDF back and checking it."""

from logweave.catalog import EDGE_PREDICATES, NODE_TYPES
from logweave.plans.graph_sql import ENTITIES
from logweave.plans.import_graph import NODE_COLUMNS, predicate_of

# Shape of a good line: subject label, predicate name, then a blank or a literal object.
_GOOD = r'''^_:([A-Za-z0-9]+) <([^<>\s]+)> (?:_:([A-Za-z0-9]+)|"((?:[^"\\]|\\[\\"nr])*)"(?:\^\^<([^<>\s]+)>)?) \.$'''

_UNESCAPE = ("array_to_string(list_transform(string_split(g4, '\\\\'), "
             "lambda x: replace(replace(replace(x, '\\\"', '\"'), '\\n', chr(10)), '\\r', chr(13))), '\\')")

PARSED = f"""
WITH raw AS (
  SELECT line_no, line, regexp_matches(line, '{_GOOD}') AS good,
         regexp_extract(line, '{_GOOD}', 1) AS g1, regexp_extract(line, '{_GOOD}', 2) AS g2,
         regexp_extract(line, '{_GOOD}', 3) AS g3, regexp_extract(line, '{_GOOD}', 4) AS g4,
         regexp_extract(line, '{_GOOD}', 5) AS g5
  FROM rdf_lines),
good AS (
  SELECT line_no, '_:' || g1 AS subject, g2 AS predicate,
         CASE WHEN g3 <> '' THEN '_:' || g3 END AS object_node,
         CASE WHEN g3 = '' THEN {_UNESCAPE} END AS value,
         CASE WHEN g5 <> '' THEN g5 END AS datatype
  FROM raw WHERE good),
bad AS (SELECT line_no FROM raw WHERE NOT coalesce(good, false))
"""

RDF_READ_SQL = PARSED + "SELECT line_no, subject, predicate, object_node, value, datatype FROM good"

GRAPH_STATISTICS_SQL = PARSED + """,
types AS (SELECT DISTINCT subject, value AS node_type FROM good WHERE predicate = 'dgraph.type' AND value IS NOT NULL),
per AS (SELECT subject, count(*) AS n FROM good GROUP BY subject)
SELECT t.node_type, CAST(count(*) AS BIGINT) AS nodes, CAST(sum(p.n) AS BIGINT) AS triples
FROM types t JOIN per p ON p.subject = t.subject GROUP BY t.node_type
"""

_INT = "CASE WHEN regexp_matches({v}, '^-?[0-9]+$') THEN TRY_CAST({v} AS INTEGER) END"

TRIPLES_TO_NODES_SQL = PARSED + f""",
agg AS (
  SELECT subject,
         max(CASE WHEN predicate = 'dgraph.type' AND value = 'AuthEvent' THEN 1 END) AS is_auth,
         max(CASE WHEN predicate = 'sourceComputerUser' THEN object_node END) AS source_computer_user,
         max(CASE WHEN predicate = 'destinationComputerUser' THEN object_node END) AS destination_computer_user,
         max(CASE WHEN predicate = 'authType' THEN value END) AS auth_type,
         max(CASE WHEN predicate = 'logonType' THEN value END) AS logon_type,
         max(CASE WHEN predicate = 'authOrientation' THEN value END) AS auth_orientation,
         max(CASE WHEN predicate = 'outcome' THEN value END) AS outcome,
         max(CASE WHEN predicate = 'time' THEN value END) AS time_text,
         max(CASE WHEN predicate = 'occurrences' THEN value END) AS occ_text
  FROM good GROUP BY subject)
SELECT subject AS node, source_computer_user, destination_computer_user, auth_type, logon_type, auth_orientation,
       outcome, {_INT.format(v="time_text")} AS time, {_INT.format(v="occ_text")} AS occurrences
FROM agg WHERE is_auth = 1
"""

_DECLARED = ("'dgraph.type', 'id', 'login', 'domain', 'user', 'computer', 'computerUser', 'sourceComputerUser', "
             "'destinationComputerUser', 'sourceComputer', 'destinationComputer', 'resolvedComputer', 'authType', "
             "'logonType', 'authOrientation', 'outcome', 'processName', 'eventType', 'time', 'start', 'end', "
             "'duration', 'occurrences', 'sourcePort', 'destinationPort', 'protocol', 'packets', 'bytes'")
_EDGES = ("'user', 'computer', 'computerUser', 'sourceComputerUser', 'destinationComputerUser', "
          "'sourceComputer', 'destinationComputer', 'resolvedComputer'")
_INTS = ("'time', 'start', 'end', 'duration', 'occurrences', 'sourcePort', 'destinationPort', 'protocol', "
         "'packets', 'bytes'")

SCHEMA_VIOLATIONS_SQL = PARSED + f""",
typed AS (SELECT DISTINCT subject FROM good WHERE predicate = 'dgraph.type')
SELECT line_no, 'bad_line' AS kind FROM bad
UNION SELECT line_no, 'undeclared_predicate' FROM good WHERE predicate NOT IN ({_DECLARED})
UNION SELECT line_no, 'mistyped_value' FROM good
  WHERE (predicate IN ({_EDGES}) AND object_node IS NULL)
     OR (predicate NOT IN ({_EDGES}) AND object_node IS NOT NULL)
     OR (predicate IN ({_INTS}) AND value IS NOT NULL AND NOT regexp_matches(value, '^-?[0-9]+$'))
UNION SELECT line_no, 'dangling_edge' FROM good
  WHERE predicate IN ({_EDGES}) AND object_node IS NOT NULL AND object_node NOT IN (SELECT subject FROM typed)
"""

# The round trip must give back the process events with their ordered ids.
RDF_ROUND_TRIP_SQL = ENTITIES + "SELECT * FROM process_events"

GRAPH_EXPORT_SQL = ENTITIES + """
SELECT node_type, CAST(nodes AS BIGINT) AS nodes, CAST(triples AS BIGINT) AS triples FROM (
SELECT 'User' AS node_type, CAST(count(*) AS BIGINT) AS nodes,
       CAST(sum(2 + (login IS NOT NULL)::INT + (domain IS NOT NULL)::INT) AS BIGINT) AS triples FROM users
UNION ALL SELECT 'Computer', count(*), 2 * count(*) FROM computers
UNION ALL SELECT 'ComputerUser', count(*), 3 * count(*) FROM computer_users
UNION ALL SELECT 'AuthEvent', count(*), sum(4 + (auth_type IS NOT NULL)::INT + (logon_type IS NOT NULL)::INT
       + (auth_orientation IS NOT NULL)::INT + (outcome IS NOT NULL)::INT + (occurrences IS NOT NULL)::INT)
  FROM auth_events
UNION ALL SELECT 'ProcessEvent', count(*), sum(2 + (process_name IS NOT NULL)::INT + (event_type IS NOT NULL)::INT
       + 1 + (occurrences IS NOT NULL)::INT) FROM process_events
UNION ALL SELECT 'DnsEvent', count(*), sum(4 + (occurrences IS NOT NULL)::INT) FROM dns_events
UNION ALL SELECT 'CompromiseEvent', count(*), sum(4 + (occurrences IS NOT NULL)::INT) FROM compromise_events
UNION ALL SELECT 'FlowDuration', count(*), sum(6 + (src_port IS NOT NULL)::INT + (dst_port IS NOT NULL)::INT
       + (protocol IS NOT NULL)::INT + (packets IS NOT NULL)::INT + (bytes IS NOT NULL)::INT
       + (occurrences IS NOT NULL)::INT) FROM flow_durations)
"""

RESUME_EXPORT_SQL = GRAPH_EXPORT_SQL


def _imported() -> str:
    """All nodes of known types, one column per property, as in `import_nodes`."""
    columns = []
    for column, kind in (c.split() for c in NODE_COLUMNS.split(", ")):
        name = predicate_of(column)
        value = f"max(CASE WHEN predicate = '{name}' THEN {'object_node' if name in EDGE_PREDICATES else 'value'} END)"
        columns.append(f"{value} AS {column}" if kind == "string" else
                       f"CASE WHEN regexp_matches({value}, '^-?[0-9]+$') THEN TRY_CAST({value} AS {kind}) END AS {column}")
    types = ", ".join(f"'{t}'" for t in NODE_TYPES)
    kind = f"max(CASE WHEN predicate = 'dgraph.type' AND value IN ({types}) THEN value END)"
    return f"SELECT subject AS node, {kind} AS node_type, {', '.join(columns)} FROM good GROUP BY subject HAVING {kind} IS NOT NULL"


IMPORT_GRAPH_SQL = PARSED + _imported()
