"""Checking SQL (DuckDB dialect) for chains of logons."""

LATERAL_MOVEMENT_CHAINS_SQL = """
WITH RECURSIVE steps AS (
  SELECT DISTINCT src_user, time, src_computer, dst_computer FROM auth_log
  WHERE outcome = 'Success' AND src_computer <> dst_computer AND src_user IS NOT NULL AND time IS NOT NULL),
chains AS (
  SELECT *, 1 AS hops, time AS start_time FROM steps
  UNION SELECT s.*, c.hops + 1, c.start_time FROM chains c JOIN steps s
    ON s.src_user = c.src_user AND s.src_computer = c.dst_computer AND s.time BETWEEN c.time + 1 AND c.time + 3600)
SELECT src_user, time, src_computer, dst_computer, CAST(max(hops) AS INTEGER) AS hops,
       CAST(arg_min(start_time, (-hops, start_time)) AS INTEGER) AS start_time
FROM chains GROUP BY 1, 2, 3, 4 HAVING max(hops) >= 3
"""
