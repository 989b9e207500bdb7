"""Streaming jobs reach the whole-table result across a stop and restart, with late rows in the second run."""

import shutil

import pytest
from pyspark.sql import functions as F

from logweave.catalog import LOGS
from logweave.streaming import monitors, monitors_sql
from oracle import compare


def _split(spark, src, dest, log, parts):
    """Write a log as `parts` files, ordered so that the later files hold rows that are hours late."""
    df = spark.read.parquet(f"{src}/{LOGS[log].table}.parquet")
    # Rows of odd hours arrive after all others: late by any amount relative to their neighbours.
    late = (F.floor(F.col("time") / 3600) % 2 == 1)
    on_time, delayed = df.where(~late | F.col("time").isNull()), df.where(late)
    on_time.repartition(parts).write.parquet(f"{dest}/first")
    delayed.repartition(parts).write.parquet(f"{dest}/second")


@pytest.fixture(scope="module")
def staged(spark, small, tmp_path_factory):
    base = tmp_path_factory.mktemp("streams")
    for log in ("auth", "dns", "flow", "proc", "red"):
        _split(spark, small, str(base / log), log, 3)
    return base


def _two_runs(staged, tmp_path, logs, run):
    """Run once with the first files, then again after the late files arrive; return the final result."""
    inputs = {}
    for log in logs:
        inbox = tmp_path / f"in-{log}"
        shutil.copytree(staged / log / "first", inbox)
        inputs[log] = str(inbox)
    state = str(tmp_path / "state")
    run(inputs, state)
    for log in logs:
        for f in (staged / log / "second").glob("part-*"):
            shutil.copy(f, tmp_path / f"in-{log}" / ("late-" + f.name))
    return run(inputs, state)


CASES = {
    "hourly": (["auth"], lambda s, i, st: monitors.hourly_target_counts(s, i["auth"], st, 1),
               monitors_sql.STREAM_HOURLY_TARGET_COUNTS_SQL),
    "bursts": (["auth"], lambda s, i, st: monitors.failed_logon_bursts(s, i["auth"], st, max_files=1),
               monitors_sql.STREAM_FAILED_LOGON_BURSTS_SQL),
    "sessions": (["auth"], lambda s, i, st: monitors.login_sessions(s, i["auth"], st, max_files=1),
                 monitors_sql.STREAM_LOGIN_SESSIONS_SQL),
    "flows": (["flow"], lambda s, i, st: monitors.flow_collapse(s, i["flow"], st, 1),
              monitors_sql.STREAM_FLOW_COLLAPSE_SQL),
    "first_seen": (["auth"], lambda s, i, st: monitors.first_seen_logins(s, i["auth"], st, 1),
                   monitors_sql.STREAM_FIRST_SEEN_LOGINS_SQL),
    "dns_auth": (["dns", "auth"], lambda s, i, st: monitors.dns_auth_join(s, i["dns"], i["auth"], st, max_files=1),
                 monitors_sql.STREAM_DNS_AUTH_JOIN_SQL),
    "profile": (["auth", "proc", "flow", "dns", "red"], lambda s, i, st: monitors.log_profile(s, i, st, 1),
                monitors_sql.STREAM_LOG_PROFILE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_restart_with_late_rows_matches_whole_table(spark, small, staged, tmp_path, name):
    logs, run, sql = CASES[name]
    result = _two_runs(staged, tmp_path, logs, lambda inputs, state: run(spark, inputs, state))
    ok, msg = compare(result, sql, small)
    assert ok, msg


COMPACTING = {
    "hourly": lambda s, i, st: monitors.hourly_target_counts(s, i["auth"], st, 1, compact_every=1),
    "bursts": lambda s, i, st: monitors.failed_logon_bursts(s, i["auth"], st, max_files=1, compact_every=1),
    "sessions": lambda s, i, st: monitors.login_sessions(s, i["auth"], st, max_files=1, compact_every=1),
    "first_seen": lambda s, i, st: monitors.first_seen_logins(s, i["auth"], st, 1, compact_every=1),
    "flows": lambda s, i, st: monitors.flow_collapse(s, i["flow"], st, 1, compact_every=1),
}


@pytest.mark.parametrize("name", sorted(COMPACTING))
def test_compacted_partials_give_the_same_result(spark, small, staged, tmp_path, name):
    logs, _, sql = CASES[name]
    run = COMPACTING[name]
    result = _two_runs(staged, tmp_path, logs, lambda inputs, state: run(spark, inputs, state))
    ok, msg = compare(result, sql, small)
    assert ok, msg
    assert any(p.name == "_compacted" for p in (tmp_path / "state").rglob("_compacted"))


def test_bursts_alert_once(spark, small, staged, tmp_path):
    _two_runs(staged, tmp_path, ["auth"],
              lambda i, st: monitors.failed_logon_bursts(spark, i["auth"], st, max_files=1))
    alerts = spark.read.parquet(str(tmp_path / "state" / "burst-alerts"))
    assert alerts.count() == alerts.select("src_user", "window_start").distinct().count()


def test_dns_auth_join_keeps_no_rows_in_streaming_state(spark, small, tmp_path):
    monitors.dns_auth_join(spark, f"{small}/dns_log.parque[t]", f"{small}/auth_log.parque[t]", str(tmp_path))
    assert not list(tmp_path.glob("checkpoint-*/state/*"))
