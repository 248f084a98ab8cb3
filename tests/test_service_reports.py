"""Reports on the answer service against plain replays of the logs."""

from collections import Counter, OrderedDict, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonalytics.operators import attempts as AT
from zonalytics.operators import reuse as R
from zonalytics.plans import attempts, requests

from .conftest import tables

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return tables(request.param)


@pytest.fixture(scope="module")
def lines(spark, folder):
    """Distinct attempts with their outcome, and whether their parameters are valid."""
    log = spark.read.parquet(f"{folder}/attempt_log.parquet").distinct()
    return AT.as_requests(log).withColumn("outcome", AT.outcome()).collect()


def minute(t):
    return t.replace(second=0, microsecond=0)


def good(r):
    return r.outcome in AT.SUCCESS_OUTCOMES


def test_outages(spark, folder, lines):
    calls = defaultdict(list)
    for r in lines:
        if not r.cache_hit and r.valid:
            calls[minute(r.attempt_ts)].append(r)
    down = sorted(m for m, c in calls.items() if 2 * sum(not good(r) for r in c) > len(c))
    runs = []
    for m in down:
        if runs and (m - runs[-1][-1]).total_seconds() == 60:
            runs[-1].append(m)
        else:
            runs.append([m])
    by_id = defaultdict(list)
    for r in lines:
        by_id[r.request_id].append(r)
    expected = {}
    for run in runs:
        inside = [r for m in run for r in calls[m]]
        first = {}
        for r in sorted((r for r in inside if not good(r) and r.request_id is not None), key=lambda r: r.attempt_ts):
            first.setdefault(r.request_id, r.attempt_ts)
        recovered = {i for i, t in first.items() if any(good(r) and r.attempt_ts > t for r in by_id[i])}
        dead = {i for i, t in first.items() if i not in recovered and any(r.outcome == "dlq" and r.attempt_ts >= t for r in by_id[i])}
        expected[run[0]] = (int((run[-1] - run[0]).total_seconds()) + 60, len(inside), sum(not good(r) for r in inside), len(first), len(recovered), len(dead))
    got = {r.start_ts: (int((r.end_ts - r.start_ts).total_seconds()), r.calls, r.failed, r.requests, r.recovered, r.dead_lettered) for r in attempts.outage_job(spark, folder).collect()}
    assert got == expected and got


def test_load_profile(spark, folder, lines):
    spans = []
    for r in lines:
        took = 0 if r.latency_s is None or not np.isfinite(r.latency_s) else round(r.latency_s * 1e6)
        if not r.cache_hit and took > 0:
            start = int(r.attempt_ts.timestamp()) * 1_000_000 + r.attempt_ts.microsecond
            spans.append((start, start + took))
    us, calls, busy = 60_000_000, Counter(), Counter()
    for s, e in spans:
        for m in range(s // us, (e - 1) // us + 1):
            calls[m] += 1
            busy[m] += min(e, (m + 1) * us) - max(s, m * us)
    starts, ends = (np.sort(x) for x in zip(*spans, strict=True))
    running = lambda t: int(np.searchsorted(starts, t, "right") - np.searchsorted(ends, t, "right"))
    peak = {m: running(m * us) for m in calls}
    for s in starts:
        peak[s // us] = max(peak[s // us], running(s))
    got = {int(r.minute_start.timestamp()) // 60: (r.calls, r.peak, round(r.busy_s * 1e6)) for r in attempts.load_profile_job(spark, folder).collect()}
    assert got == {m: (calls[m], peak[m], busy[m]) for m in calls}


def test_service_levels(spark, folder, lines):
    sent = {}
    for r in requests.decoded(spark, folder).filter("decoded and request_id is not null").select("request_id", "kafka_ts").collect():
        sent[r.request_id] = min(sent.get(r.request_id, r.kafka_ts), r.kafka_ts)
    waits = {}
    for r in lines:
        if r.request_id in sent and good(r):
            took = 0.0 if r.latency_s is None or np.isnan(r.latency_s) else r.latency_s
            wait = (r.attempt_ts - sent[r.request_id]).total_seconds() + took
            waits[r.request_id] = min(waits.get(r.request_id, wait), wait)
    minutes = defaultdict(list)
    for i, t in sent.items():
        minutes[minute(t)].append(waits.get(i))
    got = {r.minute_start: r for r in attempts.service_level_job(spark, folder).collect()}
    assert set(got) == set(minutes)
    for m, all_waits in minutes.items():
        answered = [w for w in all_waits if w is not None]
        r = got[m]
        assert (r.requests, r.answered, r.within_5s) == (len(all_waits), len(answered), sum(w <= 5 for w in answered))
        if answered:
            assert np.allclose([r.p50_wait_s, r.p95_wait_s], np.percentile(answered, [50, 95]))


def lru_hits(keys, capacity):
    store, hits = OrderedDict(), 0
    for key in keys:
        hits += key in store
        store[key] = True
        store.move_to_end(key)
        if len(store) > capacity:
            store.popitem(last=False)
    return hits


def test_stores_of_limited_size(spark, folder):
    rows = requests.answerable(spark, folder).select("kafka_ts", "kafka_partition", "kafka_offset", "request_key").collect()
    keys = [r.request_key for r in sorted(rows)]
    for capacities in ([25, 100, 250], [1, 3]):
        found = R.hit_rate_by_capacity(requests.answerable(spark, folder), capacities).collect()
        assert {r.capacity: (r.requests, r.hits) for r in found} == {c: (len(keys), lru_hits(keys, c)) for c in capacities}


def test_stores_without_requests(spark, folder):
    none = requests.answerable(spark, folder).filter("false")
    assert [tuple(r) for r in R.hit_rate_by_capacity(none, [5]).collect()] == [(5, 0, 0, None)]


def test_dead_letters_are_replayed_once(spark, folder, lines):
    answered = {r.request_id for r in lines if good(r) and r.request_id is not None}
    params = ("request_id", "tipo", "zona", "conf", "zona_b", "bins")
    expected = {tuple(r[c] for c in params): not r.valid for r in lines if r.outcome == "dlq" and r.request_id not in answered}
    got = attempts.replay_job(spark, folder)
    rows = got.collect()
    assert {tuple(r)[:6]: r.failed for r in rows} == expected and len(rows) == len(expected)
    assert all(r.failed or any(x is not None for x in tuple(r)[8:]) for r in rows)


def test_warm_results_equal_answers_from_raw_buildings(spark, folder):
    columns = ["request_key", "count", "avg_area", "total_area", "n", "density", "density_a", "density_b", "winner", "distribution"]
    warm = requests.warmup_job(spark, folder)
    assert warm.count() == warm.select("request_key").distinct().count()
    answered = requests.answers(spark, folder).filter(F.col("valid") & F.col("query_type").isin("Q1", "Q2", "Q3", "Q4", "Q5"))
    close = lambda df: {r.request_key: [round(x, 6) if isinstance(x, float) else x for x in r] for r in df.select(*columns).collect()}
    assert close(warm) == close(answered)


def test_demand(spark, folder):
    asked = defaultdict(set)
    for r in requests.decoded(spark, folder).filter("decoded and request_id is not null").collect():
        asked[r.zona].add(r.request_id)
        if r.tipo == "Q4":
            asked[r.zona_b or "Z2"].add(r.request_id)
    rows = requests.demand_job(spark, folder).collect()
    for r in rows:
        assert r.requests == len(asked[r.zone_id])
        assert r.demand_rank == 1 + sum(o.requests > r.requests for o in rows) and r.density_rank == 1 + sum(o.density > r.density for o in rows)
        assert r.gap == r.density_rank - r.demand_rank
