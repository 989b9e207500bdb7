"""A 19-row set of logs covering the edge cases of graph building, written as Parquet tables."""

from logweave.catalog import LOGS

# Made-up rows for the tests: a duplicate with dedup off, ids with no and two separators,
# null properties and keys, Start/End pairing cases, a backslash in a process name,
# non-numeric ports merged to null, bytes above 32 bits and a triplicated red-team row.
ROWS = {
    "auth": [
        (1, "U1@D1", "U1@D1", "C1", "C2", "Kerberos", "Network", "LogOn", "Success"),
        (1, "U1@D1", "U1@D1", "C1", "C2", "Kerberos", "Network", "LogOn", "Success"),
        (2, "C10$@D1", "SYSTEM", "C10", "C10", None, None, "TGS", "Fail"),
        (3, "a@b@c", "U1@D1", "C2", "C1", "NTLM", None, "LogOn", "Success"),
        (4, None, "U1@D1", "C1", "C1", None, "Network", "LogOff", "Success"),
    ],
    "proc": [
        (5, "U1@D1", "C1", "P1", "Start"),
        (9, "U1@D1", "C1", "P1", "End"),
        (10, "U1@D1", "C1", "P2", "End"),
        (11, "U1@D1", "C1", "P1", "Start"),
        (12, "U1@D1", "C1", "P\\3", "Other"),
    ],
    "flow": [
        (60, 10, "C1", None, "C2", 445, "6", 3, 5000000000),
        (60, 10, "C1", None, "C2", 445, "6", 3, 5000000000),
        (61, 0, "C2", 80, "C3", None, "17", None, None),
    ],
    "dns": [(2, "C1", "C4"), (3, None, "C4")],
    "red": [(7, "U9@D1", "C1", "C5"), (7, "U9@D1", "C1", "C5"), (7, "U9@D1", "C1", "C5"), (8, "U1@D1", "C1", "C2")],
}


def write_edge_logs(spark, folder: str) -> str:
    for log, rows in ROWS.items():
        spec = LOGS[log]
        spark.createDataFrame(rows, spec.schema).coalesce(1).write.parquet(f"{folder}/{spec.table}.parquet")
    return folder
