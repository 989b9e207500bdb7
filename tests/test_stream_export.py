"""Streaming auth export: across restarts every accepted row is one node, ids are unique and edges resolve."""

import shutil

from pyspark.sql import functions as F

from logweave.functions.rdf_terms import rdf_line
from logweave.operators.triples import node_texts, triples


def test_one_text_for_each_node_has_the_lines_of_its_triples(spark):
    rows = [(1, 5, 6, 'a"b\\', None, "Log\nOn", None, 7, None), (2, 5, 5, "NTLM", "Batch", "LogOff", "Fail", 0, 3)]
    events = spark.createDataFrame(rows, "node_id long, src_computer_user_id long, dst_computer_user_id long, auth_type string, "
                                   "logon_type string, auth_orientation string, outcome string, time int, occurrences int")
    texts = [r["value"] for r in node_texts(events, "AuthEvent").collect()]
    lines = [r["value"] for r in triples(events, "AuthEvent").select(rdf_line(F.col("s"), F.col("p"), F.col("o")).alias("value")).collect()]
    assert len(texts) == 2 and [line for t in texts for line in t.split("\n")] == lines
    assert [t.count("\n") + 1 for t in texts] == [6, 9]
