"""Raw CSV files: the staged copy wins once complete; the CSV read keeps placeholders as nulls."""

import os

from logweave.sources.raw import load_log
from logweave.sources.logs import read_table


def test_csv_then_staged_copy(spark, small, tmp_path):
    lines = read_table(spark, small, "log_lines").where("file = 'dns.txt'").select("line")
    csv = str(tmp_path / "dns")
    lines.coalesce(1).write.text(csv)
    staged = str(tmp_path / "staged")
    first = load_log(spark, csv, staged, "dns")
    assert os.path.isdir(staged + "/_manifest/dns_log")
    stamp = os.path.getmtime(staged + "/dns_log")
    second = load_log(spark, csv, staged, "dns")
    assert os.path.getmtime(staged + "/dns_log") == stamp
    assert sorted(first.collect()) == sorted(second.collect())
    assert first.schema.fieldNames() == ["time", "src_computer", "resolved_computer"]
    assert first.count() == lines.where("line <> ''").count()


def test_missing_everything_raises(spark, tmp_path):
    import pytest

    with pytest.raises(Exception):
        load_log(spark, str(tmp_path / "none"), str(tmp_path / "staged"), "auth").count()
