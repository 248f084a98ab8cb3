"""Zone queries on a handful of buildings placed on the edges that matter."""

import math

import pytest
from pyspark.sql import functions as F

from zonalytics.operators import buildings as B
from zonalytics.operators import zone_queries as Z
from zonalytics.operators.membership import with_zone_ids, zone_memberships
from zonalytics.sources.buildings import typed_measures
from zonalytics.sources.zones import read_zones

NAN = float("nan")
# latitude, longitude, area_in_meters, confidence: ordinary, on the threshold,
# just below it, in the Z1/Z4 overlap on a bucket edge, on the Z1/Z2 shared
# corner with confidence 1.0, on a low bucket edge, in a zone emptied by the
# filter, with missing and NaN confidence, outside every zone, and without a
# latitude.
ROWS = [
    (-33.425, -70.620, 100.0, 0.9),
    (-33.425, -70.610, 50.0, 0.5),
    (-33.425, -70.605, 30.0, 0.49),
    (-33.440, -70.635, 200.0, 0.6),
    (-33.420, -70.600, 80.0, 1.0),
    (-33.400, -70.570, 120.0, 0.2),
    (-33.500, -70.760, 60.0, 0.0),
    (-33.460, -70.660, 40.0, None),
    (-33.460, -70.660, 40.0, NAN),
    (-33.000, -70.000, 999.0, 0.99),
    (None, -70.620, 10.0, 0.8),
]
SCHEMA = "latitude double, longitude double, area_in_meters double, confidence double"


@pytest.fixture(scope="module")
def zones(spark):
    return read_zones(spark)


@pytest.fixture(scope="module")
def members(spark, zones):
    raw = spark.createDataFrame(ROWS, SCHEMA)
    return zone_memberships(typed_measures(raw), zones)


def as_map(df, key, *cols):
    return {r[key]: tuple(r[c] for c in cols) for r in df.collect()}


def test_counts_areas_and_densities(members, zones):
    stats = as_map(Z.zone_stats_at(members, zones, 0.5), "zone_id", "count", "avg_area", "total_area", "n", "density")
    assert stats["Z1"] == (4, 107.5, 430.0, 4, 4 / 14.4)
    assert stats["Z2"] == (1, 80.0, 80.0, 1, 1 / 99.4)
    assert stats["Z3"] == (0, 0.0, 0.0, 0, 0.0)
    assert stats["Z4"] == (1, 200.0, 200.0, 1, 1 / 22.4)
    assert stats["Z5"] == (0, 0.0, 0.0, 0, 0.0)


def test_histograms_and_bucket_edges(members, zones):
    rows = Z.q5_confidence_histogram(members, zones, 5).collect()
    got = {}
    for r in rows:
        got.setdefault(r["zone_id"], [0] * 5)[r["bucket"]] = r["count"]
    assert got == {"Z1": [0, 0, 3, 0, 2], "Z2": [0, 1, 0, 0, 1], "Z3": [1, 0, 0, 0, 0], "Z4": [0, 0, 1, 0, 0]}
    edges = {r["bucket"]: (r["min"], r["max"]) for r in rows if r["zone_id"] == "Z1"}
    assert edges[3][0] == 3 * (1.0 / 5) and edges[4][1] == 1.0


def test_pair_winners_and_ties(members, zones):
    m = as_map(Z.pair_density_matrix(members, zones, 0.5).select(F.concat("zone_a", F.lit("-"), "zone_b").alias("k"), "winner"), "k", "winner")
    assert m["Z1-Z2"] == ("Z1",) and m["Z2-Z4"] == ("Z4",)
    assert m["Z3-Z5"] == ("Z5",) and m["Z5-Z3"] == ("Z3",) and m["Z1-Z1"] == ("Z1",)


def test_overlaps_corners_and_coverage(spark, zones):
    raw = typed_measures(spark.createDataFrame(ROWS, SCHEMA))
    overlaps = as_map(B.zone_overlaps(raw, zones).select(F.concat("zone_a", F.lit("-"), "zone_b").alias("k"), "buildings"), "k", "buildings")
    assert overlaps == {"Z1-Z4": (1,), "Z1-Z2": (1,)}
    coverage = as_map(B.zone_coverage(raw, zones), "zone_id", "members", "shared")
    assert coverage["Z1"] == (5, 2) and coverage["Z5"] == (0, 0) and coverage[None] == (1, 0)


def test_grid_strategy_agrees_with_inline(spark, zones):
    raw = typed_measures(spark.createDataFrame(ROWS, SCHEMA))
    inline = sorted(tuple(r["zone_ids"]) for r in with_zone_ids(raw, zones).collect())
    grid = sorted(tuple(r["zone_ids"]) for r in with_zone_ids(raw, zones, inline_limit=0, cell_degrees=0.007).collect())
    assert inline == grid


def test_a_world_sized_zone_among_many_small_ones(spark):
    boxes = [("world", -90.0, 90.0, -180.0, 180.0, 1.0)] + [(f"s{i:03}", i / 10, i / 10 + 0.05, 0.0, 0.05, 1.0) for i in range(300)]
    many = spark.createDataFrame(boxes, "zone_id string, lat_min double, lat_max double, lon_min double, lon_max double, area_km2 double")
    points = spark.createDataFrame([(i / 10 + d, 0.01) for i in range(0, 300, 7) for d in (0.0, 0.04, 0.07)] + [(None, 1.0), (-90.0, -180.0)], "latitude double, longitude double")
    for r in with_zone_ids(points, many).collect():
        inside = [z for z, a, b, c, d, _ in boxes if r.latitude is not None and a <= r.latitude <= b and c <= r.longitude <= d]
        assert r.zone_ids == sorted(inside)


def test_refreshing_a_tile_equals_building_the_table_anew(spark, zones, tmp_path):
    from zonalytics.plans.zones import in_tile, refresh_tile
    from zonalytics.sources.storage import PartedTable

    raw = typed_measures(spark.createDataFrame(ROWS, SCHEMA))
    box = zones.filter("zone_id = 'Z1'").first()
    tile = {"lat_min": box.lat_min, "lat_max": (box.lat_min + box.lat_max) / 2, "lon_min": box.lon_min, "lon_max": box.lon_max}
    table = PartedTable(spark, str(tmp_path / "zoned"), "zone_id")
    table.replace(zone_memberships(raw, zones))
    delivery = raw.filter(in_tile(tile) & (F.col("confidence") >= 0.7))
    anew = zone_memberships(raw.filter(~F.coalesce(in_tile(tile), F.lit(False))).unionByName(delivery), zones)
    order = lambda df: sorted(map(repr, df.select("zone_id", "latitude", "longitude", "area", "confidence").collect()))
    first = refresh_tile(table, delivery, tile, zones).collect()
    assert order(table.read()) == order(anew) and len(first) == zones.count()
    again = {r.zone_id: r for r in refresh_tile(table, delivery, tile, zones).collect()}
    assert order(table.read()) == order(anew) and all(r.members_before == r.members_after == {x.zone_id: x for x in first}[z].members_after for z, r in again.items())


def test_laws_on_real_tables(spark):
    from zonalytics.plans import zones as plans
    from .conftest import tables

    d = tables("sf0.01")
    mem = plans.members(spark, d)
    cat = plans.catalog(spark, d)
    q1 = as_map(Z.q1_count(mem, cat, 0.5), "zone_id", "count")
    q2 = as_map(Z.q2_area_stats(mem, cat, 0.5), "zone_id", "n")
    assert q1 == q2
    curve = {}
    for r in Z.threshold_curve(mem, cat).collect():
        curve.setdefault(r["zone_id"], []).append((r["threshold"], r["count"]))
    for zone, points in curve.items():
        counts = [c for _, c in sorted(points)]
        assert counts == sorted(counts, reverse=True)
        assert dict(points)[0.5] == q1[zone][0]
    hist = {}
    for r in Z.q5_confidence_histogram(mem, cat, 5).collect():
        hist[r["zone_id"]] = hist.get(r["zone_id"], 0) + r["count"]
    in_range = as_map(mem.filter((F.col("confidence") >= 0) & (F.col("confidence") <= 1) & ~F.isnan("confidence"))
                      .groupBy("zone_id").count(), "zone_id", "count")
    assert {k: (v,) for k, v in hist.items() if v} == {k: v for k, v in in_range.items()}
    assert not math.isnan(sum(v[0] for v in q1.values()))


def test_grid_strategy_agrees_on_real_tables(spark):
    from zonalytics.plans import zones as plans
    from zonalytics.sources.buildings import buildings_scan
    from zonalytics.sources.tables import table_path
    from .conftest import tables

    d = tables("sf0.01")
    raw = buildings_scan(spark, table_path(d, "buildings"))
    cat = plans.catalog(spark, d)
    inline = with_zone_ids(raw, cat).groupBy(F.col("zone_ids").cast("string").alias("z")).count()
    grid = with_zone_ids(raw, cat, inline_limit=0, cell_degrees=0.01).groupBy(F.col("zone_ids").cast("string").alias("z")).count()
    assert sorted(map(tuple, inline.collect())) == sorted(map(tuple, grid.collect()))
