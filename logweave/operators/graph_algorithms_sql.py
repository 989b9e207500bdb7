"""Checking SQL (DuckDB dialect) for the reachability jobs, by recursive closure."""

_COMPUTERS = """
SELECT src_computer AS n FROM auth_log UNION SELECT dst_computer FROM auth_log UNION SELECT computer FROM proc_log
UNION SELECT src_computer FROM flow_log UNION SELECT dst_computer FROM flow_log
UNION SELECT src_computer FROM dns_log UNION SELECT resolved_computer FROM dns_log
UNION SELECT src_computer FROM redteam_log UNION SELECT dst_computer FROM redteam_log
"""

COMPUTER_COMPONENTS_SQL = f"""
WITH RECURSIVE nodes AS (SELECT n FROM ({_COMPUTERS}) WHERE n IS NOT NULL),
e AS (SELECT src_computer AS s, dst_computer AS d FROM auth_log UNION SELECT src_computer, dst_computer FROM flow_log
      UNION SELECT src_computer, resolved_computer FROM dns_log),
u AS (SELECT s, d FROM e WHERE s IS NOT NULL AND d IS NOT NULL AND s <> d UNION SELECT d, s FROM e
      WHERE s IS NOT NULL AND d IS NOT NULL AND s <> d),
reach(a, b) AS (SELECT n, n FROM nodes UNION SELECT r.a, u.d FROM reach r JOIN u ON u.s = r.b),
comp AS (SELECT a AS computer, min(b) AS component FROM reach GROUP BY a)
SELECT computer, component, CAST(count(*) OVER (PARTITION BY component) AS BIGINT) AS size FROM comp
"""

REACHABLE_FROM_COMPROMISE_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT src_computer AS s, dst_computer AS d FROM auth_log
      WHERE outcome = 'Success' AND src_computer IS NOT NULL AND dst_computer IS NOT NULL AND src_computer <> dst_computer),
bfs(node, hops) AS (
  SELECT DISTINCT src_computer, 0 FROM redteam_log WHERE src_computer IS NOT NULL
  UNION SELECT e.d, b.hops + 1 FROM bfs b JOIN e ON e.s = b.node
  WHERE b.hops < (SELECT count(*) FROM (SELECT s FROM e UNION SELECT d FROM e)))
SELECT node AS computer, CAST(min(hops) AS INTEGER) AS hops FROM bfs GROUP BY node
"""

HOPS_TO_BUSIEST_TARGET_SQL = """
WITH RECURSIVE t AS (SELECT dst_computer FROM auth_log WHERE dst_computer IS NOT NULL GROUP BY 1
                     ORDER BY count(*) DESC, dst_computer LIMIT 1),
e AS (SELECT DISTINCT src_computer AS s, dst_computer AS d FROM auth_log
      WHERE src_computer IS NOT NULL AND dst_computer IS NOT NULL AND src_computer <> dst_computer),
bfs(node, hops) AS (
  SELECT dst_computer, 0 FROM t
  UNION SELECT e.s, b.hops + 1 FROM bfs b JOIN e ON e.d = b.node
  WHERE b.hops < (SELECT count(*) FROM (SELECT s FROM e UNION SELECT d FROM e)))
SELECT node AS computer, CAST(min(hops) AS INTEGER) AS hops FROM bfs GROUP BY node
"""
