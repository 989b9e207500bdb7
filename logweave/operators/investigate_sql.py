"""Checking SQL (DuckDB dialect) for the questions of an investigation."""

INCIDENT_TIMELINE_SQL = """
WITH incidents AS (
  SELECT DISTINCT time AS incident_time, dst_computer AS computer FROM redteam_log WHERE time IS NOT NULL AND dst_computer IS NOT NULL),
entries AS (
  SELECT 'auth' AS log, time, src_user AS user_name, src_computer, dst_computer, logon_type AS item, outcome AS status FROM auth_log
  UNION ALL SELECT 'proc', time, user_name, computer, NULL, process_name, event_type FROM proc_log
  UNION ALL SELECT 'flow', time, NULL, src_computer, dst_computer, CAST(dst_port AS VARCHAR), NULL FROM flow_log
  UNION ALL SELECT 'dns', time, NULL, src_computer, resolved_computer, NULL, NULL FROM dns_log)
SELECT incident_time, computer, log, time, user_name, src_computer, dst_computer, item, status
FROM incidents JOIN entries ON computer IN (src_computer, dst_computer) AND time BETWEEN incident_time AND incident_time + 3600
"""

FLOW_USERS_SQL = """
WITH logons AS (
  SELECT dst_computer, time AS logon_time, min(dst_user) AS user_name FROM auth_log
  WHERE outcome = 'Success' AND auth_orientation = 'LogOn' AND dst_user IS NOT NULL AND dst_computer IS NOT NULL
    AND logon_type IN ('Interactive', 'RemoteInteractive', 'CachedInteractive', 'Unlock') GROUP BY 1, 2)
SELECT f.*, CASE WHEN logon_time >= time - 28800 THEN user_name END AS user_name,
       CASE WHEN logon_time >= time - 28800 THEN logon_time END AS logon_time
FROM flow_log f ASOF LEFT JOIN logons l ON f.src_computer = l.dst_computer AND f.time >= l.logon_time
"""

BEACONING_FLOWS_SQL = """
WITH times AS (
  SELECT DISTINCT src_computer, dst_computer, dst_port, time FROM flow_log WHERE src_computer IS NOT NULL AND dst_computer IS NOT NULL),
gaps AS (
  SELECT *, time - lag(time) OVER (PARTITION BY src_computer, dst_computer, dst_port ORDER BY time) AS gap FROM times),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY src_computer, dst_computer, dst_port ORDER BY gap NULLS LAST) AS place,
         count(gap) OVER (PARTITION BY src_computer, dst_computer, dst_port) AS n FROM gaps),
medians AS (
  SELECT *, max(CASE WHEN place = (n + 1) // 2 THEN gap END) OVER (PARTITION BY src_computer, dst_computer, dst_port) AS median FROM ranked)
SELECT src_computer, dst_computer, dst_port, count(*) AS contacts, min(time) AS first_time, max(time) AS last_time,
       max(median) AS median_interval, count(*) FILTER (10 * abs(gap - median) <= median) / count(gap) AS regularity
FROM medians GROUP BY 1, 2, 3 HAVING count(*) >= 10
"""
