"""Checking SQL (DuckDB dialect) for the triple jobs, over the log views."""

from logweave.plans.graph_sql import ENTITIES, PROCESS_DURATIONS_SQL


def _lit(expr: str, tag: str = "") -> str:
    """Quoted literal with backslash, quote, line feed and carriage return escaped."""
    esc = (f"replace(replace(replace(replace(CAST({expr} AS VARCHAR), '\\', '\\\\'), '\"', '\\\"'), "
           f"chr(10), '\\n'), chr(13), '\\r')")
    suffix = f" || '^^<{tag}>'" if tag else ""
    return f"('\"' || {esc} || '\"'{suffix})"


XS = "http://www.w3.org/2001/XMLSchema#string"
XI = "http://www.w3.org/2001/XMLSchema#integer"
XL = "http://www.w3.org/2001/XMLSchema#long"
XDT = "http://www.w3.org/2001/XMLSchema#dateTime"


def _dt(expr: str) -> str:
    return (f"('\"' || strftime(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST({expr} AS BIGINT)), "
            f"'%Y-%m-%dT%H:%M:%SZ') || '\"^^<{XDT}>')")


def _rows(prefix: str, table: str, type_name: str, props) -> str:
    """UNION ALL of one select per property; props are (predicate, object expression)."""
    s = f"'_:{prefix}' || CAST(node_id AS VARCHAR)"
    parts = [f"SELECT {s} AS s, '<dgraph.type>' AS p, '\"{type_name}\"' AS o FROM {table}"]
    for pred, obj in props:
        parts.append(f"SELECT {s}, '<{pred}>', {obj} FROM {table} WHERE {obj} IS NOT NULL")
    return "\nUNION ALL ".join(parts)


def _edge(prefix: str, col: str) -> str:
    return f"('_:{prefix}' || CAST({col} AS VARCHAR))"


def _props(kind: str, tagged: bool = False, datetime: bool = False):
    t = (lambda x: x) if tagged else (lambda x: "")

    def lit(c, tag):
        return _lit(c, t(tag))

    def tm(c):
        return _dt(c) if datetime else lit(c, XI)

    return {
        "User": [("id", lit("id", XS)), ("login", lit("login", XS)), ("domain", lit("domain", XS))],
        "Computer": [("id", lit("id", XS))],
        "ComputerUser": [("user", _edge("user", "user_id")), ("computer", _edge("comp", "computer_id"))],
        "AuthEvent": [("sourceComputerUser", _edge("cu", "src_computer_user_id")),
                      ("destinationComputerUser", _edge("cu", "dst_computer_user_id")),
                      ("authType", lit("auth_type", XS)), ("logonType", lit("logon_type", XS)),
                      ("authOrientation", lit("auth_orientation", XS)), ("outcome", lit("outcome", XS)),
                      ("time", tm("time")), ("occurrences", lit("occurrences", XI))],
        "ProcessEvent": [("computerUser", _edge("cu", "computer_user_id")),
                         ("processName", lit("process_name", XS)), ("eventType", lit("event_type", XS)),
                         ("time", tm("time")), ("occurrences", lit("occurrences", XI))],
        "DnsEvent": [("sourceComputer", _edge("comp", "src_computer_id")),
                     ("resolvedComputer", _edge("comp", "resolved_computer_id")),
                     ("time", tm("time")), ("occurrences", lit("occurrences", XI))],
        "CompromiseEvent": [("computerUser", _edge("cu", "computer_user_id")),
                            ("destinationComputer", _edge("comp", "dst_computer_id")),
                            ("time", tm("time")), ("occurrences", lit("occurrences", XI))],
        "FlowDuration": [("sourceComputer", _edge("comp", "src_computer_id")),
                         ("destinationComputer", _edge("comp", "dst_computer_id")),
                         ("sourcePort", lit("src_port", XI)), ("destinationPort", lit("dst_port", XI)),
                         ("protocol", lit("protocol", XI)), ("packets", lit("packets", XI)),
                         ("bytes", lit("bytes", XL)), ("start", tm("start_time")), ("end", tm("end_time")),
                         ("duration", lit("duration", XI)), ("occurrences", lit("occurrences", XI))],
    }[kind]


_TABLES = {
    "User": ("user", "users"), "Computer": ("comp", "computers"), "ComputerUser": ("cu", "computer_users"),
    "AuthEvent": ("auth", "auth_events"), "ProcessEvent": ("proc", "process_events"),
    "DnsEvent": ("dns", "dns_events"), "CompromiseEvent": ("red", "compromise_events"),
    "FlowDuration": ("flow", "flow_durations"),
}


def _triples(kind: str, tagged: bool = False, datetime: bool = False) -> str:
    prefix, table = _TABLES[kind]
    return _rows(prefix, table, kind, _props(kind, tagged, datetime))


USER_TRIPLES_SQL = ENTITIES + _triples("User")
COMPUTER_TRIPLES_SQL = ENTITIES + _triples("Computer")
COMPUTER_USER_TRIPLES_SQL = ENTITIES + _triples("ComputerUser")
AUTH_TRIPLES_SQL = ENTITIES + _triples("AuthEvent")
PROCESS_TRIPLES_SQL = ENTITIES + _triples("ProcessEvent")
DNS_TRIPLES_SQL = ENTITIES + _triples("DnsEvent")
COMPROMISE_TRIPLES_SQL = ENTITIES + _triples("CompromiseEvent")
FLOW_TRIPLES_SQL = ENTITIES + _triples("FlowDuration")
RDF_TYPED_LITERALS_SQL = ENTITIES + "\nUNION ALL ".join(_triples(k, tagged=True) for k in _TABLES)
RDF_DATETIME_LITERALS_SQL = ENTITIES + "\nUNION ALL ".join(
    _triples(k, datetime=True) for k in ("AuthEvent", "ProcessEvent", "DnsEvent", "CompromiseEvent", "FlowDuration"))


# Process lifetimes (as the lifetime SQL defines them), numbered 1..n by login, process, start, end.
PROCESS_DURATION_TRIPLES_SQL = (
    "WITH pd AS (" + PROCESS_DURATIONS_SQL + "),\n"
    "procdur AS (SELECT CAST(row_number() OVER (ORDER BY computer_user_id, process_name NULLS FIRST, "
    "start_time NULLS FIRST, end_time NULLS FIRST) AS BIGINT) AS node_id, * FROM pd)\n"
    + _rows("procdur", "procdur", "ProcessDuration", [
        ("computerUser", _edge("cu", "computer_user_id")), ("processName", _lit("process_name")),
        ("start", _lit("start_time")), ("end", _lit("end_time")), ("duration", _lit("duration"))]))
