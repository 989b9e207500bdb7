"""Checking SQL (DuckDB dialect) for the graph's node tables.

Each constant states what one job returns, over views named like the Parquet
tables (auth_log, proc_log, flow_log, dns_log, redteam_log). Tests run them in
DuckDB and compare with the Spark jobs. Event ids are the reproducible ones:
1..n in the node type's column order, nulls first.
"""

ENTITIES = """
WITH user_ids AS (
  SELECT src_user AS id FROM auth_log UNION SELECT dst_user FROM auth_log
  UNION SELECT user_name FROM proc_log UNION SELECT user_name FROM redteam_log),
users AS (
  SELECT CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS node_id, id,
         CASE WHEN strpos(id, '@') > 0 THEN substr(id, 1, strpos(id, '@') - 1) END AS login,
         CASE WHEN strpos(id, '@') > 0 THEN substr(id, strpos(id, '@') + 1) END AS domain
  FROM user_ids WHERE id IS NOT NULL),
computer_ids AS (
  SELECT src_computer AS id FROM auth_log UNION SELECT dst_computer FROM auth_log
  UNION SELECT computer FROM proc_log
  UNION SELECT src_computer FROM flow_log UNION SELECT dst_computer FROM flow_log
  UNION SELECT src_computer FROM dns_log UNION SELECT resolved_computer FROM dns_log
  UNION SELECT src_computer FROM redteam_log UNION SELECT dst_computer FROM redteam_log),
computers AS (
  SELECT CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS node_id, id FROM computer_ids WHERE id IS NOT NULL),
pairs AS (
  SELECT src_user AS u, src_computer AS c FROM auth_log UNION SELECT dst_user, dst_computer FROM auth_log
  UNION SELECT user_name, computer FROM proc_log UNION SELECT user_name, src_computer FROM redteam_log),
logins AS (
  SELECT CAST(row_number() OVER (ORDER BY u, c) AS BIGINT) AS node_id, u, c FROM pairs
  WHERE u IS NOT NULL AND c IS NOT NULL),
computer_users AS (
  SELECT l.node_id, us.node_id AS user_id, cs.node_id AS computer_id, l.u, l.c
  FROM logins l JOIN users us ON us.id = l.u JOIN computers cs ON cs.id = l.c),
auth_events AS (
  SELECT CAST(row_number() OVER (ORDER BY a.time, s.node_id, d.node_id, a.auth_type NULLS FIRST,
           a.logon_type NULLS FIRST, a.auth_orientation NULLS FIRST, a.outcome NULLS FIRST) AS BIGINT) AS node_id,
         s.node_id AS src_computer_user_id, d.node_id AS dst_computer_user_id, a.auth_type, a.logon_type,
         a.auth_orientation, a.outcome, a.time, CAST(NULL AS INTEGER) AS occurrences
  FROM auth_log a JOIN logins s ON s.u = a.src_user AND s.c = a.src_computer
  JOIN logins d ON d.u = a.dst_user AND d.c = a.dst_computer
  WHERE a.time IS NOT NULL),
process_events AS (
  SELECT CAST(row_number() OVER (ORDER BY p.time, l.node_id, p.process_name NULLS FIRST,
           p.event_type NULLS FIRST) AS BIGINT) AS node_id,
         l.node_id AS computer_user_id, p.process_name, p.event_type, p.time, CAST(NULL AS INTEGER) AS occurrences
  FROM proc_log p JOIN logins l ON l.u = p.user_name AND l.c = p.computer
  WHERE p.time IS NOT NULL),
dns_events AS (
  SELECT CAST(row_number() OVER (ORDER BY d.time, s.node_id, r.node_id) AS BIGINT) AS node_id,
         s.node_id AS src_computer_id, r.node_id AS resolved_computer_id, d.time,
         CAST(NULL AS INTEGER) AS occurrences
  FROM dns_log d JOIN computers s ON s.id = d.src_computer JOIN computers r ON r.id = d.resolved_computer
  WHERE d.time IS NOT NULL),
red_groups AS (
  SELECT time, user_name, src_computer, dst_computer, count(*) AS n FROM redteam_log
  WHERE time IS NOT NULL AND user_name IS NOT NULL AND src_computer IS NOT NULL AND dst_computer IS NOT NULL
  GROUP BY ALL),
compromise_events AS (
  SELECT CAST(row_number() OVER (ORDER BY g.time, l.node_id, c.node_id) AS BIGINT) AS node_id,
         l.node_id AS computer_user_id, c.node_id AS dst_computer_id, g.time,
         CAST(CASE WHEN g.n > 1 THEN g.n END AS INTEGER) AS occurrences
  FROM red_groups g JOIN logins l ON l.u = g.user_name AND l.c = g.src_computer
  JOIN computers c ON c.id = g.dst_computer),
flow_groups AS (
  SELECT time, duration, src_computer, src_port, dst_computer, dst_port, protocol, packets, bytes,
         count(*) AS n FROM flow_log
  WHERE time IS NOT NULL AND duration IS NOT NULL AND src_computer IS NOT NULL AND dst_computer IS NOT NULL
  GROUP BY ALL),
flow_durations AS (
  SELECT CAST(row_number() OVER (ORDER BY g.time, s.node_id, d.node_id, g.src_port NULLS FIRST,
           g.dst_port NULLS FIRST, g.protocol NULLS FIRST, g.packets NULLS FIRST, g.bytes NULLS FIRST,
           g.duration) AS BIGINT) AS node_id,
         s.node_id AS src_computer_id, d.node_id AS dst_computer_id, g.src_port, g.dst_port, g.protocol,
         g.packets, g.bytes, g.time AS start_time, CAST(g.time AS BIGINT) + g.duration AS end_time, g.duration,
         CAST(CASE WHEN g.n > 1 THEN g.n END AS INTEGER) AS occurrences
  FROM flow_groups g JOIN computers s ON s.id = g.src_computer JOIN computers d ON d.id = g.dst_computer)
"""

USERS_SQL = ENTITIES + "SELECT node_id, id, login, domain FROM users"
COMPUTERS_SQL = ENTITIES + "SELECT node_id, id FROM computers"
COMPUTER_USERS_SQL = ENTITIES + "SELECT node_id, user_id, computer_id FROM computer_users"
# Without the ids of events, which may be any unique numbers.
AUTH_EVENTS_SQL = ENTITIES + "SELECT * EXCLUDE (node_id) FROM auth_events"
PROCESS_EVENTS_SQL = ENTITIES + "SELECT * EXCLUDE (node_id) FROM process_events"
DNS_EVENTS_SQL = ENTITIES + "SELECT * EXCLUDE (node_id) FROM dns_events"
COMPROMISE_EVENTS_SQL = ENTITIES + "SELECT * EXCLUDE (node_id) FROM compromise_events"
FLOW_DURATIONS_SQL = ENTITIES + "SELECT * EXCLUDE (node_id) FROM flow_durations"

# Process lifetimes: per (login, process) in time order, Start before End at equal time.
PROCESS_DURATIONS_SQL = ENTITIES + """,
se AS (
  SELECT computer_user_id, process_name, time, CASE WHEN event_type = 'End' THEN 1 ELSE 0 END AS is_end
  FROM process_events WHERE event_type IN ('Start', 'End')),
seq AS (
  SELECT *, row_number() OVER (ORDER BY computer_user_id, process_name NULLS FIRST, time, is_end) AS g FROM se),
nb AS (
  SELECT s.*, n.is_end AS next_end, n.time AS next_time,
         (n.computer_user_id = s.computer_user_id AND n.process_name IS NOT DISTINCT FROM s.process_name) AS next_same,
         p.is_end AS prev_end,
         (p.computer_user_id = s.computer_user_id AND p.process_name IS NOT DISTINCT FROM s.process_name) AS prev_same
  FROM seq s LEFT JOIN seq n ON n.g = s.g + 1 LEFT JOIN seq p ON p.g = s.g - 1)
SELECT computer_user_id, process_name, time AS start_time, next_time AS end_time, next_time - time AS duration
FROM nb WHERE is_end = 0 AND coalesce(next_same, false) AND next_end = 1
UNION ALL
SELECT computer_user_id, process_name, time, NULL, NULL
FROM nb WHERE is_end = 0 AND NOT (coalesce(next_same, false) AND coalesce(next_end, 0) = 1)
UNION ALL
SELECT computer_user_id, process_name, NULL, time, NULL
FROM nb WHERE is_end = 1 AND NOT (coalesce(prev_same, false) AND coalesce(prev_end, 1) = 0)
"""
