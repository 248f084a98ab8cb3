"""Operators on hot values, many small groups and unusable zone bounds."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from zonalytics.operators.membership import with_zone_ids
from zonalytics.operators.quantiles import exact_percentiles
from zonalytics.operators.reuse import _whole_groups
from zonalytics.operators.traffic import heavy_hitters


def test_percentiles_of_mostly_equal_values(spark):
    groups = {"same": [0.0] * 5000 + [1.5, -2.0, 7.25], "spread": [i * i / 7 - 300 for i in range(999)], "one": [3.0]}
    rows = [(k, v) for k, values in groups.items() for v in values]
    got = exact_percentiles(spark.createDataFrame(rows, "k string, v double"), ["k"], "v", [0.0, 0.5, 0.95, 1.0]).collect()
    assert len(got) == len(groups)
    for r in got:
        assert r["n"] == len(groups[r["k"]])
        assert [r["p0"], r["p50"], r["p95"], r["p100"]] == pytest.approx(list(np.percentile(groups[r["k"]], [0, 50, 95, 100])))


def test_groups_stay_whole_in_bounded_frames():
    sizes = [1, 1, 70, 3, 3, 3, 40, 1]
    rows = pd.DataFrame({"k": np.repeat([f"k{i}" for i in range(len(sizes))], sizes), "i": range(sum(sizes))})
    frames = list(_whole_groups((rows.iloc[i : i + 4] for i in range(0, len(rows), 4)), ["k"], rows=8))
    assert pd.concat(frames, ignore_index=True).equals(rows)
    assert sum(f["k"].nunique() for f in frames) == len(sizes)
    assert max(len(f) for f in frames) <= 70 + 8 + 4 and len(frames) > 2


def test_unusable_bounds_hold_nothing_in_either_strategy(spark):
    nan = float("nan")
    zones = spark.createDataFrame(
        [("bad1", nan, 1.0, 0.0, 1.0), ("good", 0.0, 1.0, 0.0, 1.0), ("bad2", 0.0, nan, 0.0, 1.0), ("bad3", None, 1.0, 0.0, 1.0)],
        "zone_id string, lat_min double, lat_max double, lon_min double, lon_max double",
    )
    points = spark.createDataFrame([(0.5, 0.5), (2.0, 0.5), (nan, 0.5), (None, 0.5)], "latitude double, longitude double")
    for limit in (0, 256):
        got = with_zone_ids(points, zones, inline_limit=limit, cell_degrees=0.25).filter(F.size("zone_ids") > 0)
        assert [(r["latitude"], r["zone_ids"]) for r in got.collect()] == [(0.5, ["good"])]
    assert with_zone_ids(points, zones, prefilter=True).filter(F.size("zone_ids") > 0).count() == 1


def test_few_counters_still_find_every_frequent_key(spark):
    keys = [f"rare{i}" for i in range(3000)] + ["hot"] * 1500 + ["warm"] * 600
    df = spark.createDataFrame([(k,) for k in keys], "request_key string").repartition(3)
    got = {r["request_key"]: r["est_records"] for r in heavy_hitters(df, counters=20, support=0.1).collect()}
    for key, true in (("hot", 1500), ("warm", 600)):
        assert true <= got[key] <= true + len(keys) / 20
