"""Checking SQL (DuckDB dialect) for the traversal jobs, over the log views."""

from logweave.plans.graph_sql import ENTITIES

_ROOTS = """,
roots AS (SELECT * FROM users ORDER BY node_id LIMIT 10),
root_logins AS (
  SELECT r.node_id AS user_node_id, l.node_id AS login_node_id, l.u, l.c
  FROM roots r JOIN logins l ON l.u = r.id),
root_events AS (
  SELECT rl.login_node_id, d.node_id AS dst_login_node_id, a.dst_user, a.dst_computer
  FROM root_logins rl JOIN auth_log a ON a.src_user = rl.u AND a.src_computer = rl.c
  JOIN logins d ON d.u = a.dst_user AND d.c = a.dst_computer
  WHERE a.time IS NOT NULL)
"""

USER_LOGONS_SQL = ENTITIES + _ROOTS + """
SELECT r.node_id AS user_node_id, r.id AS user_id, r.login, r.domain, rl.login_node_id, rl.c AS login_computer,
       e.dst_login_node_id, e.dst_user, e.dst_computer
FROM roots r LEFT JOIN root_logins rl ON rl.user_node_id = r.node_id
LEFT JOIN root_events e ON e.login_node_id = rl.login_node_id
"""

FIRST_USERS_SQL = ENTITIES + "SELECT node_id, id, login, domain FROM users ORDER BY node_id LIMIT 10"

LOGIN_ENDPOINTS_SQL = ENTITIES + """
SELECT cu.node_id AS login_node_id, cu.user_id AS user_node_id, cu.u AS user_id,
       cu.computer_id AS computer_node_id, cu.c AS computer_id
FROM computer_users cu
"""

REVERSE_HOP_SQL = ENTITIES + """,
pointing AS (
  SELECT computer_id AS cid, 'computer' AS edge, 'ComputerUser' AS node_type FROM computer_users
  UNION ALL SELECT src_computer_id, 'sourceComputer', 'DnsEvent' FROM dns_events
  UNION ALL SELECT src_computer_id, 'sourceComputer', 'FlowDuration' FROM flow_durations
  UNION ALL SELECT dst_computer_id, 'destinationComputer', 'CompromiseEvent' FROM compromise_events
  UNION ALL SELECT dst_computer_id, 'destinationComputer', 'FlowDuration' FROM flow_durations
  UNION ALL SELECT resolved_computer_id, 'resolvedComputer', 'DnsEvent' FROM dns_events)
SELECT c.id AS computer, p.edge, p.node_type, CAST(count(*) AS BIGINT) AS nodes
FROM pointing p JOIN computers c ON c.node_id = p.cid GROUP BY ALL
"""

INCOMING_EDGES_SQL = ENTITIES + """,
pointing AS (
  SELECT src_computer_user_id AS node_id, 'sourceComputerUser' AS edge, 'AuthEvent' AS node_type FROM auth_events
  UNION ALL SELECT dst_computer_user_id, 'destinationComputerUser', 'AuthEvent' FROM auth_events
  UNION ALL SELECT computer_user_id, 'computerUser', 'ProcessEvent' FROM process_events
  UNION ALL SELECT computer_user_id, 'computerUser', 'CompromiseEvent' FROM compromise_events)
SELECT node_id, edge, node_type, CAST(count(*) AS BIGINT) AS nodes FROM pointing GROUP BY ALL
"""

FILTERED_HOP_SQL = ENTITIES + """,
failed AS (SELECT src_computer_user_id AS id, count(*) AS n FROM auth_events WHERE outcome = 'Fail' GROUP BY ALL)
SELECT cu.node_id AS login_node_id, cu.u AS user_id, cu.c AS computer_id,
       CAST(coalesce(f.n, 0) AS BIGINT) AS failed_events
FROM computer_users cu LEFT JOIN failed f ON f.id = cu.node_id
"""

FIND_BY_VALUE_SQL = ENTITIES + """
SELECT 'AuthEvent' AS node_type, node_id FROM auth_events WHERE outcome = 'Fail'
"""

FIND_BY_RANGE_SQL = ENTITIES + """
SELECT 'AuthEvent' AS node_type, node_id FROM auth_events WHERE time BETWEEN 0 AND 86399
UNION ALL SELECT 'ProcessEvent', node_id FROM process_events WHERE time BETWEEN 0 AND 86399
UNION ALL SELECT 'DnsEvent', node_id FROM dns_events WHERE time BETWEEN 0 AND 86399
UNION ALL SELECT 'CompromiseEvent', node_id FROM compromise_events WHERE time BETWEEN 0 AND 86399
"""

FIND_BY_DATETIME_SQL = ENTITIES + """,
instants AS (
  SELECT 'AuthEvent' AS node_type, node_id, time AS t FROM auth_events
  UNION ALL SELECT 'ProcessEvent', node_id, time FROM process_events
  UNION ALL SELECT 'DnsEvent', node_id, time FROM dns_events
  UNION ALL SELECT 'CompromiseEvent', node_id, time FROM compromise_events
  UNION ALL SELECT 'FlowDuration', node_id, start_time FROM flow_durations)
SELECT node_type, node_id,
       date_trunc('hour', TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(t AS BIGINT))) AS hour
FROM instants WHERE t >= 86400 AND t < 172800
"""

NESTED_LOGONS_SQL = ENTITIES + _ROOTS + """,
per_login AS (
  SELECT login_node_id,
         list({'dst_login_node_id': dst_login_node_id, 'dst_user': dst_user, 'dst_computer': dst_computer}
              ORDER BY dst_login_node_id, dst_user, dst_computer) AS logs_onto
  FROM root_events GROUP BY login_node_id),
per_user AS (
  SELECT rl.user_node_id,
         list({'login_node_id': rl.login_node_id, 'computer': rl.c,
               'logs_onto': coalesce(p.logs_onto, [])} ORDER BY rl.login_node_id) AS logins
  FROM root_logins rl LEFT JOIN per_login p ON p.login_node_id = rl.login_node_id GROUP BY rl.user_node_id)
SELECT r.node_id AS user_node_id, r.id AS user_id, r.login, r.domain, coalesce(u.logins, []) AS logins
FROM roots r LEFT JOIN per_user u ON u.user_node_id = r.node_id
"""

REVERSE_HOP_LOGINS_SQL = ENTITIES + """,
pointing AS (
  SELECT src_computer_user_id AS id, 'sourceComputerUser' AS edge, 'AuthEvent' AS node_type FROM auth_events
  UNION ALL SELECT dst_computer_user_id, 'destinationComputerUser', 'AuthEvent' FROM auth_events
  UNION ALL SELECT computer_user_id, 'computerUser', 'ProcessEvent' FROM process_events
  UNION ALL SELECT computer_user_id, 'computerUser', 'CompromiseEvent' FROM compromise_events)
SELECT 'ComputerUser' AS target_type, id AS target_id, u AS user_name, c AS computer, edge, node_type, count(*) AS nodes
FROM pointing JOIN logins ON node_id = id GROUP BY ALL
UNION ALL SELECT 'User', user_id, u, NULL, 'user', 'ComputerUser', count(*) FROM computer_users GROUP BY ALL
"""
