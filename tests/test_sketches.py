"""Distributed exact percentiles, heavy hitters and distinct-key sketches."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonalytics.operators.quantiles import exact_percentiles, global_percentiles
from zonalytics.operators.traffic import distinct_keys_per_minute, heavy_hitters


def test_percentiles_match_numpy(spark):
    random.seed(3)
    rows = []
    for g, n in enumerate([1, 2, 7, 20, 2500]):
        rows += [(g, random.choice([random.random() * 100, 5.0, 7.5])) for _ in range(n)]
    rows.append((9, None))
    df = spark.createDataFrame(rows, "g int, v double")
    lin = {r["g"]: r for r in exact_percentiles(df, ["g"], "v", [0.5, 0.95]).collect()}
    near = {r["g"]: r for r in exact_percentiles(df, ["g"], "v", [0.5, 0.95], method="nearest").collect()}
    assert 9 not in lin
    for g in range(5):
        xs = np.sort([v for gg, v in rows if gg == g])
        assert lin[g]["p50"] == pytest.approx(np.percentile(xs, 50), rel=1e-12)
        assert lin[g]["p95"] == pytest.approx(np.percentile(xs, 95), rel=1e-12)
        for p, name in ((0.5, "p50"), (0.95, "p95")):
            assert near[g][name] == xs[max(math.ceil(p * len(xs)), 1) - 1]
    everything = np.array([v for _, v in rows if v is not None])
    assert global_percentiles(df, "v", [0.5]).first()["p50"] == pytest.approx(np.percentile(everything, 50))


def test_heavy_hitter_bounds(spark):
    random.seed(5)
    keys = [f"hot{i}" for i in range(5)] + [f"k{i}" for i in range(3000)]
    weights = [800, 300, 120, 60, 40] + [1] * 3000
    rows = [(random.choices(keys, weights)[0],) for _ in range(20000)]
    df = spark.createDataFrame(rows, "request_key string").repartition(6)
    n = len(rows)
    truth = {}
    for (k,) in rows:
        truth[k] = truth.get(k, 0) + 1
    got = {r["request_key"]: r["est_records"] for r in heavy_hitters(df, counters=1000).collect()}
    for k, f in truth.items():
        if f >= 0.01 * n:
            assert k in got
        if f < 0.005 * n:
            assert k not in got
    for k, est in got.items():
        assert truth[k] <= est <= truth[k] + 0.001 * n


def test_distinct_keys_small_windows_exact(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 3, 2, 8, 0, tzinfo=dt.timezone.utc)
    rows = [(f"key{i % 17}", t0 + dt.timedelta(seconds=i % 50)) for i in range(300)]
    rows += [(f"big{i}", t0 + dt.timedelta(minutes=1, seconds=i % 60)) for i in range(5000)]
    df = spark.createDataFrame(rows, "request_key string, ts timestamp")
    got = {r["window_start"].minute: r["approx_keys"] for r in distinct_keys_per_minute(df).collect()}
    assert got[0] == 17
    assert abs(got[1] - 5000) <= 0.05 * 5000
