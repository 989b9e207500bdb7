"""Checking SQL (DuckDB dialect) for typed scans of raw log lines and the quarantine."""


def _field(i: int) -> str:
    x = f"f[{i + 1}]"
    unq = (f"CASE WHEN length({x}) >= 2 AND starts_with({x}, '\"') AND ends_with({x}, '\"') "
           f"THEN substr({x}, 2, length({x}) - 2) ELSE {x} END")
    return f"CASE WHEN ({unq}) IN ('?', '') THEN NULL ELSE ({unq}) END"


def _num(i: int, kind: str) -> str:
    v = _field(i)
    return f"CASE WHEN regexp_matches({v}, '^-?[0-9]+$') THEN TRY_CAST({v} AS {kind}) END"


def _scan(file: str, cols) -> str:
    exprs = []
    for i, (name, kind) in enumerate(cols):
        exprs.append(f"{_field(i) if kind == 'VARCHAR' else _num(i, kind)} AS {name}")
    return (f"WITH l AS (SELECT line_no, string_split(regexp_replace(line, '\\r$', ''), ',') AS f "
            f"FROM log_lines WHERE file = '{file}' AND line <> '')\n"
            f"SELECT line_no, {', '.join(exprs)} FROM l")


CSV_SCAN_AUTH_SQL = _scan("auth.txt", [
    ("time", "INTEGER"), ("src_user", "VARCHAR"), ("dst_user", "VARCHAR"), ("src_computer", "VARCHAR"),
    ("dst_computer", "VARCHAR"), ("auth_type", "VARCHAR"), ("logon_type", "VARCHAR"),
    ("auth_orientation", "VARCHAR"), ("outcome", "VARCHAR")])

CSV_SCAN_FLOWS_SQL = _scan("flows.txt", [
    ("time", "INTEGER"), ("duration", "INTEGER"), ("src_computer", "VARCHAR"), ("src_port", "INTEGER"),
    ("dst_computer", "VARCHAR"), ("dst_port", "INTEGER"), ("protocol", "VARCHAR"), ("packets", "INTEGER"),
    ("bytes", "BIGINT")])

# Field counts and the 1-based positions of optional fields per raw file.
_SHAPES = {"auth.txt": (9, (6, 7, 8, 9)), "proc.txt": (5, ()), "flows.txt": (9, (4, 6, 7, 8, 9)),
           "dns.txt": (3, ()), "redteam.txt": (4, ())}


def _good(file: str) -> str:
    n, optional = _SHAPES[file]
    conds = [f"len(f) = {n}"]
    for i in range(1, n + 1):
        conds.append(f"f[{i}] <> '' AND NOT regexp_matches(f[{i}], '[\"\\r\\t]') "
                     f"AND NOT regexp_matches(f[{i}], '^ | $')")
        if i not in optional:
            conds.append(f"NOT contains(f[{i}], '?')")
    conds.append("regexp_matches(f[1], '^[0-9]+$') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL")
    if file == "flows.txt":
        conds.append("regexp_matches(f[2], '^[0-9]+$')")
        conds.append("regexp_matches(f[4], '^([0-9]+|N[0-9]+|\\?)$') AND regexp_matches(f[6], '^([0-9]+|N[0-9]+|\\?)$')")
        conds.append("regexp_matches(f[8], '^([0-9]+|\\?)$') AND regexp_matches(f[9], '^([0-9]+|\\?)$')")
    return f"(file = '{file}' AND " + " AND ".join(f"({c})" for c in conds) + ")"


QUARANTINE_BAD_LINES_SQL = (
    "WITH l AS (SELECT line_no, file, line, string_split(line, ',') AS f FROM log_lines)\n"
    "SELECT line_no, file, line FROM l WHERE NOT coalesce(" + " OR ".join(_good(f) for f in _SHAPES) + ", false)"
)

STAGE_LOGS_SQL = """
SELECT file, CAST(count(*) FILTER (WHERE line <> '') AS BIGINT) AS rows FROM log_lines
WHERE file IN ('auth.txt', 'proc.txt', 'flows.txt', 'dns.txt', 'redteam.txt')
GROUP BY file
"""
