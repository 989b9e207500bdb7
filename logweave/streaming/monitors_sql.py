"""Checking SQL (DuckDB dialect) for the streaming jobs: the whole-table result they must reach."""

STREAM_HOURLY_TARGET_COUNTS_SQL = """
SELECT dst_computer, CAST(floor(time / 3600) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE outcome = 'Fail') AS BIGINT) AS failures
FROM auth_log WHERE time IS NOT NULL AND dst_computer IS NOT NULL GROUP BY ALL
"""

STREAM_FAILED_LOGON_BURSTS_SQL = """
SELECT src_user, CAST(floor(time / 600) * 600 AS INTEGER) AS window_start, CAST(count(*) AS BIGINT) AS failures,
       CAST(count(DISTINCT dst_computer) AS BIGINT) AS targets
FROM auth_log WHERE src_user IS NOT NULL AND time IS NOT NULL AND outcome = 'Fail'
GROUP BY ALL HAVING count(*) >= 5
"""

STREAM_LOGIN_SESSIONS_SQL = """
WITH r AS (SELECT src_user, src_computer, time, dst_computer FROM auth_log
           WHERE src_user IS NOT NULL AND src_computer IS NOT NULL AND time IS NOT NULL),
s AS (SELECT *, CASE WHEN lag(time) OVER w IS NULL OR time - lag(time) OVER w > 1800 THEN 1 ELSE 0 END AS st
      FROM r WINDOW w AS (PARTITION BY src_user, src_computer ORDER BY time)),
g AS (SELECT *, sum(st) OVER (PARTITION BY src_user, src_computer ORDER BY time, st DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM s)
SELECT src_user, src_computer, CAST(min(time) AS INTEGER) AS session_start, CAST(max(time) AS INTEGER) AS session_end,
       CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT dst_computer) AS BIGINT) AS targets
FROM g GROUP BY src_user, src_computer, sid
"""

STREAM_FLOW_COLLAPSE_SQL = """
SELECT time, duration, src_computer, src_port, dst_computer, dst_port, protocol, packets, bytes,
       CAST(time AS BIGINT) + duration AS end_time, CAST(CASE WHEN count(*) > 1 THEN count(*) END AS INTEGER) AS occurrences
FROM flow_log WHERE time IS NOT NULL AND duration IS NOT NULL AND src_computer IS NOT NULL AND dst_computer IS NOT NULL
GROUP BY time, duration, src_computer, src_port, dst_computer, dst_port, protocol, packets, bytes
"""

STREAM_FIRST_SEEN_LOGINS_SQL = """
WITH p AS (SELECT src_user AS user_name, src_computer AS computer, time, 1 AS src FROM auth_log
           UNION ALL SELECT dst_user, dst_computer, time, 0 FROM auth_log)
SELECT user_name, computer, min(time) AS first_time, CASE WHEN max(src) = 1 THEN 'source' ELSE 'destination' END AS role
FROM p WHERE user_name IS NOT NULL AND computer IS NOT NULL GROUP BY user_name, computer
"""

STREAM_DNS_AUTH_JOIN_SQL = """
SELECT d.time AS dns_time, a.time AS auth_time, a.src_computer, a.dst_computer, a.src_user
FROM dns_log d JOIN auth_log a ON a.src_computer = d.src_computer AND a.dst_computer = d.resolved_computer
 AND a.time BETWEEN d.time AND d.time + 60
WHERE d.time IS NOT NULL AND a.time IS NOT NULL
"""

_COLUMNS = {
    "auth": ("auth_log", ("time", "src_user", "dst_user", "src_computer", "dst_computer", "auth_type", "logon_type",
                          "auth_orientation", "outcome")),
    "proc": ("proc_log", ("time", "user_name", "computer", "process_name", "event_type")),
    "flow": ("flow_log", ("time", "duration", "src_computer", "src_port", "dst_computer", "dst_port", "protocol",
                          "packets", "bytes")),
    "dns": ("dns_log", ("time", "src_computer", "resolved_computer")),
    "red": ("redteam_log", ("time", "user_name", "src_computer", "dst_computer")),
}

STREAM_LOG_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{log}' AS log, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) - count({c}) AS BIGINT) AS nulls FROM {table}"
    for log, (table, cols) in _COLUMNS.items() for c in cols)
