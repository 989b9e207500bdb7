"""Checking SQL (DuckDB dialect) for the log profiles."""

from logweave.plans.graph_sql import ENTITIES

_LOG_COLUMNS = {
    "auth": ("auth_log", ("time", "src_user", "dst_user", "src_computer", "dst_computer", "auth_type", "logon_type",
                          "auth_orientation", "outcome")),
    "proc": ("proc_log", ("time", "user_name", "computer", "process_name", "event_type")),
    "flow": ("flow_log", ("time", "duration", "src_computer", "src_port", "dst_computer", "dst_port", "protocol",
                          "packets", "bytes")),
    "dns": ("dns_log", ("time", "src_computer", "resolved_computer")),
    "red": ("redteam_log", ("time", "user_name", "src_computer", "dst_computer")),
}

NULLS = "WITH nulls AS (" + "\nUNION ALL ".join(
    f"SELECT '{log}' AS log, '{c}' AS column_name, CAST(count(*) - count({c}) AS BIGINT) AS nulls, "
    f"CAST(count(*) AS BIGINT) AS rows FROM {table}"
    for log, (table, cols) in _LOG_COLUMNS.items() for c in cols) + ")\n"

NULL_SHARES_SQL = NULLS + "SELECT log, column_name, nulls, rows, nulls / rows AS share FROM nulls WHERE nulls > 0"

UNEXPECTED_SHARE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE event_type IS NOT NULL AND event_type NOT IN ('Start', 'End')) AS BIGINT)
         AS unexpected,
       CAST(floor(count(*) FILTER (WHERE event_type IS NOT NULL AND event_type NOT IN ('Start', 'End')) * 1000
         / NULLIF(count(*), 0)) / 10 AS DOUBLE) AS share_percent
FROM proc_log
"""

DUPS = "dups AS (" + "\nUNION ALL ".join(
    f"SELECT '{log}' AS log, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicated_groups, "
    f"CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows "
    f"FROM (SELECT count(*) AS n FROM {table} GROUP BY {', '.join(cols)})"
    for log, (table, cols) in _LOG_COLUMNS.items()) + ")\n"

DEDUP_ADVICE_SQL = "WITH " + DUPS + """
SELECT log, log IN ('flow', 'red') AS dedup, duplicated_groups,
       CASE WHEN log NOT IN ('flow', 'red') AND duplicated_groups > 0 THEN 'enable'
            WHEN log IN ('flow', 'red') AND duplicated_groups = 0 THEN 'disable' ELSE 'keep' END AS advice
FROM dups
"""

PROFILE_LOGS_SQL = NULLS + ", " + DUPS + """
SELECT log, 'rows' AS measure, CAST(NULL AS VARCHAR) AS column_name, max(rows) AS value FROM nulls GROUP BY log
UNION ALL SELECT log, 'nulls', column_name, nulls FROM nulls WHERE nulls > 0
UNION ALL SELECT log, 'duplicated_groups', NULL, duplicated_groups FROM dups
UNION ALL SELECT log, 'surplus_rows', NULL, surplus_rows FROM dups
UNION ALL SELECT 'proc', 'unexpected_event_types', NULL,
  CAST(count(*) FILTER (WHERE event_type IS NOT NULL AND event_type NOT IN ('Start', 'End')) AS BIGINT)
  FROM proc_log
"""

REJECT_AUDIT_SQL = ENTITIES + """
SELECT log, CAST(input_rows AS BIGINT) AS input_rows, CAST(rejected_rows AS BIGINT) AS rejected_rows,
       CAST(nodes AS BIGINT) AS nodes, CAST(weighted_nodes AS BIGINT) AS weighted_nodes FROM (
SELECT 'auth' AS log, CAST((SELECT count(*) FROM auth_log) AS BIGINT) AS input_rows,
       CAST((SELECT count(*) FROM auth_log WHERE time IS NULL OR src_user IS NULL OR dst_user IS NULL
             OR src_computer IS NULL OR dst_computer IS NULL) AS BIGINT) AS rejected_rows,
       CAST((SELECT count(*) FROM auth_events) AS BIGINT) AS nodes,
       CAST((SELECT count(*) FROM auth_events) AS BIGINT) AS weighted_nodes
UNION ALL SELECT 'proc', (SELECT count(*) FROM proc_log),
       (SELECT count(*) FROM proc_log WHERE time IS NULL OR user_name IS NULL OR computer IS NULL),
       (SELECT count(*) FROM process_events), (SELECT count(*) FROM process_events)
UNION ALL SELECT 'flow', (SELECT count(*) FROM flow_log),
       (SELECT count(*) FROM flow_log WHERE time IS NULL OR duration IS NULL OR src_computer IS NULL
        OR dst_computer IS NULL),
       (SELECT count(*) FROM flow_durations), (SELECT sum(coalesce(occurrences, 1)) FROM flow_durations)
UNION ALL SELECT 'dns', (SELECT count(*) FROM dns_log),
       (SELECT count(*) FROM dns_log WHERE time IS NULL OR src_computer IS NULL OR resolved_computer IS NULL),
       (SELECT count(*) FROM dns_events), (SELECT count(*) FROM dns_events)
UNION ALL SELECT 'red', (SELECT count(*) FROM redteam_log),
       (SELECT count(*) FROM redteam_log WHERE time IS NULL OR user_name IS NULL OR src_computer IS NULL
        OR dst_computer IS NULL),
       (SELECT count(*) FROM compromise_events), (SELECT coalesce(sum(coalesce(occurrences, 1)), 0)
        FROM compromise_events))
"""

ROW_COUNTS_SQL = """
SELECT coalesce(log, 'total') AS log, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT 'auth' AS log FROM auth_log UNION ALL SELECT 'proc' FROM proc_log UNION ALL SELECT 'flow' FROM flow_log
  UNION ALL SELECT 'dns' FROM dns_log UNION ALL SELECT 'red' FROM redteam_log)
GROUP BY ROLLUP (log)
"""

DUPLICATE_PROFILE_SQL = "WITH " + DUPS + "SELECT log, duplicated_groups, surplus_rows FROM dups"

UNEXPECTED_VALUES_SQL = """
SELECT * FROM proc_log WHERE event_type IS NOT NULL AND event_type NOT IN ('Start', 'End')
"""
