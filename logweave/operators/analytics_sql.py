"""Checking SQL (DuckDB dialect) for the security analytics, over the log views."""

from logweave.plans.graph_sql import ENTITIES, PROCESS_DURATIONS_SQL

DAILY_LOGIN_FAN_OUT_SQL = """
SELECT src_user, CAST(floor(time / 86400) AS INTEGER) AS day, CAST(count(*) AS BIGINT) AS logons,
       CAST(count(DISTINCT dst_computer) AS BIGINT) AS targets
FROM auth_log WHERE auth_orientation = 'LogOn' AND outcome = 'Success' AND time IS NOT NULL
  AND src_user IS NOT NULL AND dst_computer IS NOT NULL
GROUP BY ALL
"""

FAILED_LOGON_RATE_SQL = """
SELECT src_user, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE outcome = 'Fail') AS BIGINT) AS failures,
       CAST(count(*) FILTER (WHERE outcome = 'Fail') AS DOUBLE) / count(*) AS fail_share
FROM auth_log WHERE src_user IS NOT NULL GROUP BY src_user
"""

NEW_LOGIN_EDGES_SQL = """
SELECT src_user, dst_computer, min(time) AS first_time, CAST(count(*) AS BIGINT) AS events
FROM auth_log WHERE src_user IS NOT NULL AND dst_computer IS NOT NULL AND time IS NOT NULL AND outcome = 'Success'
GROUP BY ALL HAVING min(time) >= 604800
"""

HOURLY_EVENT_COUNTS_SQL = """
SELECT log, CAST(floor(time / 3600) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS events FROM (
  SELECT 'auth' AS log, time FROM auth_log UNION ALL SELECT 'proc', time FROM proc_log
  UNION ALL SELECT 'flow', time FROM flow_log UNION ALL SELECT 'dns', time FROM dns_log
  UNION ALL SELECT 'red', time FROM redteam_log)
WHERE time IS NOT NULL GROUP BY ALL
"""

TOP_AUTH_TARGETS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY attempts DESC, dst_computer) AS INTEGER) AS rank, dst_computer,
       attempts, sources FROM (
  SELECT dst_computer, CAST(count(*) AS BIGINT) AS attempts, CAST(count(DISTINCT src_user) AS BIGINT) AS sources
  FROM auth_log WHERE dst_computer IS NOT NULL GROUP BY dst_computer)
ORDER BY attempts DESC, dst_computer LIMIT 10
"""

FLOW_VOLUME_BY_PAIR_SQL = """
SELECT src_computer, dst_computer, CAST(count(*) AS BIGINT) AS flows,
       CAST(coalesce(sum(packets), 0) AS BIGINT) AS packets, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes,
       max(bytes) AS max_bytes
FROM (SELECT DISTINCT * FROM flow_log WHERE src_computer IS NOT NULL AND dst_computer IS NOT NULL)
GROUP BY src_computer, dst_computer
"""

PORT_PROFILE_SQL = """
SELECT dst_port, CAST(count(*) AS BIGINT) AS flows, CAST(count(DISTINCT src_computer) AS BIGINT) AS clients,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes, CAST(count(DISTINCT protocol) AS BIGINT) AS protocols
FROM flow_log GROUP BY dst_port
"""

COMPROMISE_CONTEXT_SQL = """
WITH c AS (SELECT DISTINCT time, user_name, src_computer, dst_computer FROM redteam_log
           WHERE time IS NOT NULL AND user_name IS NOT NULL AND src_computer IS NOT NULL AND dst_computer IS NOT NULL)
SELECT c.time, c.user_name, c.src_computer, c.dst_computer, CAST(count(a.time) AS BIGINT) AS auth_events,
       CAST(count(DISTINCT a.dst_computer) AS BIGINT) AS targets,
       CAST(count(*) FILTER (WHERE a.outcome = 'Fail') AS BIGINT) AS failures
FROM c LEFT JOIN auth_log a ON a.src_user = c.user_name AND a.time BETWEEN c.time - 3600 AND c.time + 3600
GROUP BY c.time, c.user_name, c.src_computer, c.dst_computer
"""

DNS_THEN_AUTH_SQL = """
WITH d AS (SELECT * FROM dns_log WHERE time IS NOT NULL AND src_computer IS NOT NULL AND resolved_computer IS NOT NULL)
SELECT src_computer, resolved_computer, CAST(count(*) AS BIGINT) AS resolutions,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM auth_log a WHERE a.src_computer = d.src_computer
            AND a.dst_computer = d.resolved_computer AND a.time BETWEEN d.time AND d.time + 60)) AS BIGINT) AS followed
FROM d GROUP BY src_computer, resolved_computer
"""

MACHINE_ACCOUNT_ROAMING_SQL = """
WITH m AS (SELECT *, split_part(src_user, '@', 1) AS lg FROM auth_log
           WHERE src_user IS NOT NULL AND src_computer IS NOT NULL)
SELECT src_user, src_computer, CAST(count(*) AS BIGINT) AS events, min(time) AS first_time, max(time) AS last_time
FROM m WHERE ends_with(lg, '$') AND src_computer <> substr(lg, 1, length(lg) - 1)
GROUP BY src_user, src_computer
"""

DOMAIN_SUMMARY_SQL = ENTITIES + """,
per_login AS (SELECT src_computer_user_id AS id, count(*) AS n FROM auth_events GROUP BY ALL),
l AS (SELECT u.domain, count(*) AS logins, coalesce(sum(p.n), 0) AS ev
      FROM computer_users cu JOIN users u ON u.node_id = cu.user_id LEFT JOIN per_login p ON p.id = cu.node_id
      GROUP BY u.domain),
uu AS (SELECT domain, count(*) AS users FROM users GROUP BY domain)
SELECT uu.domain, CAST(uu.users AS BIGINT) AS users, CAST(coalesce(l.logins, 0) AS BIGINT) AS logins,
       CAST(coalesce(l.ev, 0) AS BIGINT) AS auth_events
FROM uu LEFT JOIN l ON l.domain IS NOT DISTINCT FROM uu.domain
"""

RARE_PROCESSES_SQL = """
SELECT process_name, CAST(count(DISTINCT computer) AS BIGINT) AS computers, CAST(count(*) AS BIGINT) AS events,
       min(time) AS first_time
FROM proc_log WHERE process_name IS NOT NULL AND computer IS NOT NULL
GROUP BY process_name HAVING count(DISTINCT computer) < 3
"""

COMPUTER_DEGREE_SQL = """
WITH e AS (SELECT DISTINCT src_computer AS s, dst_computer AS d FROM auth_log
           WHERE src_computer IS NOT NULL AND dst_computer IS NOT NULL AND src_computer <> dst_computer),
c AS (SELECT s AS computer FROM e UNION SELECT d FROM e)
SELECT computer,
       CAST((SELECT count(*) FROM e WHERE e.s = c.computer) AS BIGINT) AS out_degree,
       CAST((SELECT count(*) FROM e WHERE e.d = c.computer) AS BIGINT) AS in_degree,
       CAST((SELECT count(*) FROM auth_log a WHERE a.src_computer = c.computer AND a.dst_computer = c.computer)
            AS BIGINT) AS self_events
FROM c
"""

DAILY_ACTIVE_USERS_SQL = """
WITH d AS (SELECT DISTINCT src_user, CAST(floor(time / 86400) AS INTEGER) AS day FROM auth_log
           WHERE src_user IS NOT NULL AND time IS NOT NULL AND outcome = 'Success'),
f AS (SELECT src_user, min(day) AS first_day FROM d GROUP BY src_user)
SELECT d.day, CAST(count(*) AS BIGINT) AS active,
       CAST(count(*) FILTER (WHERE f.first_day = d.day) AS BIGINT) AS new_users
FROM d JOIN f USING (src_user) GROUP BY d.day
"""

PROCESS_LIFETIME_STATS_SQL = """
SELECT process_name,
       CAST(count(*) FILTER (WHERE start_time IS NOT NULL AND end_time IS NOT NULL) AS BIGINT) AS closed,
       CAST(count(*) FILTER (WHERE start_time IS NOT NULL AND end_time IS NULL) AS BIGINT) AS open_start,
       CAST(count(*) FILTER (WHERE start_time IS NULL AND end_time IS NOT NULL) AS BIGINT) AS open_end,
       min(duration) AS min_duration, max(duration) AS max_duration, CAST(avg(duration) AS DOUBLE) AS mean_duration
FROM (""" + PROCESS_DURATIONS_SQL + """) GROUP BY process_name
"""
