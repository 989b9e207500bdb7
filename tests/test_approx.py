"""Approximate summaries stay within their stated error bounds of the exact values."""

import math

import pytest

from logweave import jobs
from oracle import duckdb_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_distinct_sources_within_bounds(spark, folder):
    _, exact = duckdb_rows("SELECT dst_computer, count(DISTINCT src_user), count(*) FROM auth_log "
                           "WHERE dst_computer IS NOT NULL GROUP BY 1", folder)
    got = {r.dst_computer: (r.sources, r.attempts) for r in jobs.approx_distinct_sources(spark, folder).collect()}
    assert set(got) == {r[0] for r in exact}
    for c, n, attempts in exact:
        est, att = got[c]
        assert att == attempts
        assert est == n if n <= 100 else abs(est - n) <= 0.1 * n


def test_bytes_quantiles_rank_error(spark, folder):
    _, rows = duckdb_rows("SELECT dst_port, list(bytes ORDER BY bytes) FROM flow_log WHERE dst_port IS NOT NULL "
                          "AND bytes IS NOT NULL GROUP BY 1", folder)
    got = {r.dst_port: r for r in jobs.approx_bytes_quantiles(spark, folder).collect()}
    assert set(got) == {r[0] for r in rows}
    for port, values in rows:
        n = len(values)
        assert got[port].flows == n
        for q, v in ((0.5, got[port].p50), (0.9, got[port].p90), (0.99, got[port].p99)):
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n or abs(lo - target) <= 0.01 * n + 1


def test_heavy_targets_thresholds(spark, folder):
    _, total = duckdb_rows("SELECT count(*) FROM auth_log", folder)
    n = total[0][0]
    _, counts = duckdb_rows("SELECT dst_computer, count(*) FROM auth_log WHERE dst_computer IS NOT NULL GROUP BY 1",
                            folder)
    got = {r.dst_computer: r.estimate for r in jobs.approx_heavy_targets(spark, folder).collect()}
    for c, f in counts:
        if f >= 0.01 * n:
            assert c in got
        if f < 0.009 * n:
            assert c not in got
        if c in got:
            assert abs(got[c] - f) <= 0.001 * n


def test_daily_logins_within_bounds(spark, folder):
    _, exact = duckdb_rows("""
        WITH p AS (SELECT time, src_user AS u, src_computer AS c FROM auth_log
                   UNION ALL SELECT time, dst_user, dst_computer FROM auth_log
                   UNION ALL SELECT time, user_name, computer FROM proc_log)
        SELECT floor(time / 86400)::INT, count(DISTINCT (u, c)), count(DISTINCT u) FROM p
        WHERE time IS NOT NULL AND u IS NOT NULL AND c IS NOT NULL GROUP BY 1""", folder)
    got = {r.day: (r.logins, r.users) for r in jobs.approx_daily_logins(spark, folder).collect()}
    assert set(got) == {r[0] for r in exact}
    for day, logins, users in exact:
        for est, n in zip(got[day], (logins, users)):
            assert est == n if n <= 100 else abs(est - n) <= 0.05 * n


def test_sample_is_reproducible_and_within_bounds(spark, folder, tmp_path):
    a = {r.log: (r.rows, r.sampled) for r in jobs.sample_logs(spark, folder, out_dir=str(tmp_path / "a")).collect()}
    b = {r.log: (r.rows, r.sampled) for r in jobs.sample_logs(spark, folder, out_dir=str(tmp_path / "b")).collect()}
    assert a == b
    for log, (rows, sampled) in a.items():
        f = 0.01
        assert abs(sampled - rows * f) <= 5 * math.sqrt(rows * f * (1 - f)) + 1e-9
    kept = spark.read.parquet(str(tmp_path / "a" / "auth"))
    full = spark.read.parquet(f"{folder}/auth_log.parquet")
    assert kept.exceptAll(full).count() == 0
