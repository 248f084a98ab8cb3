"""Attempt outcomes, counter and metric events, run reports and windows on a
small retry history."""

import datetime as dt

import pytest

from zonalytics.operators import attempts as AT
from zonalytics.operators import counters as C
from zonalytics.operators import windows as W

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
# id, seconds after T0, incoming retry count, cache hit, backend ok, latency.
HISTORY = [
    ("r1", 1, 0, True, True, 0.01),
    ("r2", 5, 0, False, True, 0.20),
    ("r3", 10, 0, False, False, 0.05),
    ("r3", 12, 1, False, True, 0.30),
    ("r4", 59, 0, False, False, 0.06),
    ("r4", 60, 1, False, False, 0.07),
    ("r4", 62, 2, False, False, 0.08),
    ("r5", 70, 0, False, False, 0.04),
    ("r5", 72, 1, True, False, 0.02),
]


@pytest.fixture(scope="module")
def attempts(spark):
    rows = [(i, T0 + dt.timedelta(seconds=s), n, "Q1", "Z1", "0.5", None, None, hit, ok, lat)
            for i, s, n, hit, ok, lat in HISTORY]
    schema = ("request_id string, attempt_ts timestamp, retry_count int, query_type string, zone_id string, conf string, "
              "zone_b string, bins string, cache_hit boolean, backend_ok boolean, latency_s double")
    return spark.createDataFrame(rows, schema)


def test_outcomes(attempts):
    got = [r["outcome"] for r in AT.attempt_outcomes(attempts).orderBy("attempt_ts").collect()]
    assert got == ["hit", "miss", "retry", "recovery", "retry", "retry", "dlq", "retry", "hit"]


def test_routing(attempts):
    routed = AT.retry_dlq_route(attempts).collect()
    assert sorted((r["request_id"], r["retry_count"], r["topic"]) for r in routed) == [
        ("r3", 1, "reintentos_topic"), ("r4", 1, "reintentos_topic"), ("r4", 2, "reintentos_topic"),
        ("r4", 3, "dlq_topic"), ("r5", 1, "reintentos_topic")]


def test_counter_events_and_reports(attempts):
    events = AT.counter_events(attempts)
    names = [r["event"] for r in events.collect()]
    assert len(names) == 14
    assert {n: names.count(n) for n in set(names)} == {"hit": 2, "miss": 1, "recovery": 1, "falla_temporal": 5, "retry": 4, "dlq": 1}
    assert C.hit_miss_summary(events).first()["total"] == 14
    summary = C.run_summary(events).first().asDict()
    assert summary["successes"] == 4 and summary["throughput"] == 0.08
    assert summary["p50_s"] == 0.11 and summary["p95_s"] == 0.285


def test_metric_windows(attempts):
    events = AT.metric_events(attempts)
    first = AT.metric_events(attempts.filter("request_id = 'r3'")).orderBy("timestamp").first()
    assert (first["retries"], first["status"], first["cache_status"]) == (1, "error", "miss")
    rows = {r["window_start"].minute: r for r in W.window_metrics(events).collect()}
    assert (rows[0]["throughput"], rows[0]["p50_latency"], rows[0]["p95_latency"], rows[0]["hit_rate"], rows[0]["retry_rate"]) == (
        3, pytest.approx(60.0), pytest.approx(300.0), 0.2, 0.6)
    assert (rows[1]["throughput"], rows[1]["p50_latency"], rows[1]["p95_latency"], rows[1]["hit_rate"], rows[1]["retry_rate"]) == (
        1, pytest.approx(40.0), pytest.approx(80.0), 0.25, 1.0)
    approx = {r["window_start"].minute: (r["p50_latency"], r["p95_latency"]) for r in W.window_percentiles_approx(events).collect()}
    assert approx[0] == (pytest.approx(60.0), pytest.approx(300.0))


def test_chains_and_dead_letters(attempts):
    chains = {r["request_id"]: r for r in AT.retry_chains(attempts.unionByName(attempts.limit(1))).collect()}
    assert chains["r1"]["attempts"] == 1
    assert chains["r4"]["dead_lettered"] and not chains["r4"]["answered"] and chains["r4"]["final"] == "dlq"
    assert chains["r5"]["answered"] and chains["r5"]["final"] == "hit"
    dead = AT.dead_letters(attempts).collect()
    assert [(r["request_id"], r["retry_count"]) for r in dead] == [("r4", 3)]
