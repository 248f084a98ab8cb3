"""Settlements against a comparison of every pair of buildings."""

import math
import random

from zonalytics.operators.settlements import EARTH_RADIUS_M, settlement_coverage

SCHEMA = "latitude double, longitude double"
ZONES = "zone_id string, lat_min double, lat_max double, lon_min double, lon_max double, area_km2 double"


def metres(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(h)))


def brute_force(points, boxes):
    group = list(range(len(points)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, p in enumerate(points):
        for j in range(i):
            if metres(p, points[j]) <= 100:
                group[root(i)] = root(j)
    found = {}
    for i, p in enumerate(points):
        found.setdefault(root(i), []).append(p)
    inside = lambda p: any(a <= p[0] <= b and c <= p[1] <= d for _, a, b, c, d, _ in boxes)
    return sorted((*min(g), max(p[0] for p in g), min(p[1] for p in g), max(p[1] for p in g), len(g), sum(map(inside, g))) for g in found.values())


def test_equals_the_comparison_of_all_pairs(spark):
    rng = random.Random(7)
    town = lambda lat, lon, n, spread: [(lat + rng.uniform(-spread, spread), lon + rng.uniform(-spread, spread) / max(0.01, math.cos(math.radians(lat)))) for _ in range(n)]
    points = town(-33.4, -70.6, 250, 0.006) + town(0.0, 10.0, 120, 0.004) + town(64.1, -21.9, 120, 0.004)
    points += [(-33.4, -70.6)] * 5
    # On both sides of the date line, around a pole, and a street of many cells.
    points += [(10.0, 180.0), (10.0, -180.0), (10.0003, 179.9996), (10.0, -179.9995)]
    points += [(89.9996, 0.0), (89.9996, 180.0), (89.9997, -90.0), (90.0, 12.0), (-90.0, 5.0)]
    points += [(48.0, 2.0 + i * 0.0013) for i in range(60)]
    boxes = [("a", -33.4, -33.3, -70.7, -70.5, 1.0), ("b", -33.41, -33.39, -70.61, -70.6, 1.0)]
    odd = [(None, 1.0), (1.0, None), (float("nan"), 1.0), (1.0, float("nan")), (91.0, 0.0), (0.0, -181.0)]
    found = settlement_coverage(spark.createDataFrame(points + odd, SCHEMA), spark.createDataFrame(boxes, ZONES))
    assert sorted(map(tuple, found.collect())) == brute_force(points, boxes)


def test_cells_that_only_inner_places_link(spark):
    # Two columns of places 99 m apart at one height only, where neither is outermost.
    step = 99 / EARTH_RADIUS_M * 180 / math.pi
    points = [(0.00001, 0.0006), (0.0003, 0.0004), (0.0006, 0.0006), (0.0003, 0.0004 + step)]
    found = settlement_coverage(spark.createDataFrame(points, SCHEMA), spark.createDataFrame([], ZONES))
    assert sorted(map(tuple, found.collect())) == brute_force(points, [])


def test_without_buildings(spark):
    assert settlement_coverage(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], ZONES)).collect() == []
