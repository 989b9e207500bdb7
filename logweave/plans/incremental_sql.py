"""Checking SQL (DuckDB dialect) for the incremental user dictionary (batch cut at day 28)."""

INCREMENTAL_USER_IDS_SQL = """
WITH b1 AS (
  SELECT src_user AS id FROM auth_log WHERE time < 2419200 UNION SELECT dst_user FROM auth_log WHERE time < 2419200
  UNION SELECT user_name FROM proc_log WHERE time < 2419200 UNION SELECT user_name FROM redteam_log WHERE time < 2419200),
b2 AS (
  SELECT src_user AS id FROM auth_log WHERE time >= 2419200 UNION SELECT dst_user FROM auth_log WHERE time >= 2419200
  UNION SELECT user_name FROM proc_log WHERE time >= 2419200
  UNION SELECT user_name FROM redteam_log WHERE time >= 2419200),
first AS (SELECT id, row_number() OVER (ORDER BY id) AS node_id, 1 AS first_batch FROM b1 WHERE id IS NOT NULL),
second AS (
  SELECT id, (SELECT count(*) FROM first) + row_number() OVER (ORDER BY id) AS node_id, 2 AS first_batch
  FROM b2 WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM first)),
d AS (SELECT * FROM first UNION ALL SELECT * FROM second)
SELECT id, CAST(node_id AS BIGINT) AS node_id,
       CASE WHEN strpos(id, '@') > 0 THEN substr(id, 1, strpos(id, '@') - 1) END AS login,
       CASE WHEN strpos(id, '@') > 0 THEN substr(id, strpos(id, '@') + 1) END AS domain,
       CAST(first_batch AS INTEGER) AS first_batch
FROM d
"""

_B = "2419200"
_USERS = ("SELECT src_user AS id FROM auth_log WHERE {c} UNION SELECT dst_user FROM auth_log WHERE {c} "
          "UNION SELECT user_name FROM proc_log WHERE {c} UNION SELECT user_name FROM redteam_log WHERE {c}")
_COMPS = " UNION ".join(f"SELECT {col} FROM {t} WHERE {{c}}" for t, col in (
    ("auth_log", "src_computer"), ("auth_log", "dst_computer"), ("proc_log", "computer"), ("flow_log", "src_computer"),
    ("flow_log", "dst_computer"), ("dns_log", "src_computer"), ("dns_log", "resolved_computer"),
    ("redteam_log", "src_computer"), ("redteam_log", "dst_computer")))
_PAIRS = ("SELECT src_user AS u, src_computer AS c FROM auth_log WHERE {c} UNION SELECT dst_user, dst_computer "
          "FROM auth_log WHERE {c} UNION SELECT user_name, computer FROM proc_log WHERE {c} "
          "UNION SELECT user_name, src_computer FROM redteam_log WHERE {c}")
_AUTH = ("SELECT * FROM auth_log WHERE {c} AND src_user IS NOT NULL AND dst_user IS NOT NULL "
         "AND src_computer IS NOT NULL AND dst_computer IS NOT NULL")
_PROC = "SELECT * FROM proc_log WHERE {c} AND user_name IS NOT NULL AND computer IS NOT NULL"
_DNS = "SELECT * FROM dns_log WHERE {c} AND src_computer IS NOT NULL AND resolved_computer IS NOT NULL"
_RED = ("SELECT DISTINCT * FROM redteam_log WHERE {c} AND user_name IS NOT NULL AND src_computer IS NOT NULL "
        "AND dst_computer IS NOT NULL")
_FLOW = ("SELECT DISTINCT * FROM flow_log WHERE {c} AND duration IS NOT NULL AND src_computer IS NOT NULL "
         "AND dst_computer IS NOT NULL")


def _ctes() -> str:
    parts = []
    for name, q in (("u", _USERS), ("c", _COMPS), ("l", _PAIRS), ("a", _AUTH), ("p", _PROC), ("d", _DNS),
                    ("r", _RED), ("f", _FLOW)):
        parts.append(f"{name}1 AS ({q.format(c='time < ' + _B)})")
        parts.append(f"{name}2 AS ({q.format(c='time >= ' + _B)})")
    return "WITH " + ",\n".join(parts)


def _entity(t: str, n: str, notnull: str) -> str:
    return (f"SELECT '{t}' AS node_type, (SELECT count(*) FROM (SELECT * FROM {n}2 EXCEPT SELECT * FROM {n}1) "
            f"WHERE {notnull}) AS new_nodes, 0 AS updated_nodes, (SELECT count(*) FROM (SELECT * FROM {n}1 UNION "
            f"SELECT * FROM {n}2) WHERE {notnull}) AS total_nodes")


def _rows(t: str, n: str) -> str:
    return (f"SELECT '{t}', (SELECT count(*) FROM {n}2), 0, (SELECT count(*) FROM {n}1) + (SELECT count(*) FROM {n}2)")


def _collapsed(t: str, n: str) -> str:
    return (f"SELECT '{t}', (SELECT count(*) FROM (SELECT * FROM {n}2 EXCEPT SELECT * FROM {n}1)), "
            f"(SELECT count(*) FROM (SELECT * FROM {n}2 INTERSECT SELECT * FROM {n}1)), "
            f"(SELECT count(*) FROM (SELECT * FROM {n}1 UNION SELECT * FROM {n}2))")


INCREMENTAL_EXPORT_SQL = _ctes() + "\nSELECT node_type, CAST(new_nodes AS BIGINT) AS new_nodes, " \
    "CAST(updated_nodes AS BIGINT) AS updated_nodes, CAST(total_nodes AS BIGINT) AS total_nodes FROM (\n" + \
    "\nUNION ALL ".join([
        _entity("User", "u", "id IS NOT NULL"), _entity("Computer", "c", "src_computer IS NOT NULL"),
        _entity("ComputerUser", "l", "u IS NOT NULL AND c IS NOT NULL"), _rows("AuthEvent", "a"),
        _rows("ProcessEvent", "p"), _rows("DnsEvent", "d"), _collapsed("CompromiseEvent", "r"),
        _collapsed("FlowDuration", "f")]) + ")"
