"""Point-in-box zone membership.

Each zone is tested on its own with closed bounds, so a building in an overlap
or on a shared corner belongs to every zone that holds it; null or NaN
coordinates belong to none.  Membership is computed per building row as an
array of zone ids, which later operators explode into one row per membership.

Two strategies give the same arrays:

* a small catalog (size checked) is inlined as literal box predicates: no
  join, no shuffle, one pass over the buildings, and the catalog's outer
  envelope can be pushed down to the Parquet scan;
* a large catalog is cut into grid cells about as large as each zone; buildings
  equi-join the cells of each size on their one cell and are tested exactly
  against its candidates, so the cost is linear in buildings, not buildings x
  zones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Catalogs up to this many zones are inlined as literal predicates.
INLINE_ZONE_LIMIT = 256
# Grid cell edge, in degrees, for large catalogs.
DEFAULT_CELL_DEGREES = 0.01

BOUNDS = ("lat_min", "lat_max", "lon_min", "lon_max")


def usable_point(lat: Column, lon: Column) -> Column:
    return lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)


def in_box(lat: Column, lon: Column, lat_min, lat_max, lon_min, lon_max) -> Column:
    """Closed-box test; every edge and corner is inside."""
    return (lat >= lat_min) & (lat <= lat_max) & (lon >= lon_min) & (lon <= lon_max)


def _is_box(row) -> bool:
    """Whether all bounds are numbers; a zone without them holds nothing."""
    return all(row[b] is not None and not math.isnan(row[b]) for b in BOUNDS)


def small_catalog(zones: DataFrame, limit: int = INLINE_ZONE_LIMIT) -> list | None:
    """The catalog rows when there are at most ``limit`` of them, else None."""
    rows = zones.select("zone_id", *BOUNDS).limit(limit + 1).collect()
    return rows if len(rows) <= limit else None


def _inline_zone_ids(lat: Column, lon: Column, rows: list) -> Column:
    hits = []
    for r in rows:
        if r["zone_id"] is None or not _is_box(r):
            continue
        cond = in_box(lat, lon, F.lit(r["lat_min"]), F.lit(r["lat_max"]), F.lit(r["lon_min"]), F.lit(r["lon_max"]))
        hits.append(F.when(cond, F.lit(r["zone_id"])))
    if not hits:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*hits))


def envelope_filter(lat: Column, lon: Column, rows: list) -> Column | None:
    """A literal predicate on the catalog's outer box, which reaches the scan."""
    boxes = [r for r in rows if _is_box(r)]
    if not boxes:
        return None
    return in_box(
        lat, lon,
        F.lit(min(r["lat_min"] for r in boxes)), F.lit(max(r["lat_max"] for r in boxes)),
        F.lit(min(r["lon_min"] for r in boxes)), F.lit(max(r["lon_max"] for r in boxes)),
    )


def _grid_zone_ids(buildings: DataFrame, zones: DataFrame, lat: str, lon: str, cell: float) -> DataFrame:
    g = F.lit(cell)
    box_ok = F.lit(True)
    for b in BOUNDS:
        box_ok = box_ok & F.col(b).isNotNull() & ~F.isnan(F.col(b))
    box_ok = box_ok & (F.col("lat_min") <= F.col("lat_max")) & (F.col("lon_min") <= F.col("lon_max"))
    # A box lies in cells about as large as itself, so it has nine of them at most.
    side = F.greatest(F.col("lat_max") - F.col("lat_min"), F.col("lon_max") - F.col("lon_min")) / g
    level = F.when(side > 1, F.ceil(F.log2(side))).otherwise(0).cast("int")
    boxes = zones.filter(box_ok & F.col("zone_id").isNotNull()).withColumn("_level", level)
    la, lo = F.col(lat), F.col(lon)
    ok = usable_point(la, lo)
    found = buildings.withColumn("_found", F.array().cast("array<string>"))
    # Few sizes occur: each is twice the one before.
    for row in boxes.select("_level").distinct().collect():
        size = g * float(2 ** row["_level"])
        cells = (
            boxes.filter(F.col("_level") == row["_level"])
            .withColumn("_cy", F.explode(F.sequence(F.floor(F.col("lat_min") / size), F.floor(F.col("lat_max") / size))))
            .withColumn("_cx", F.explode(F.sequence(F.floor(F.col("lon_min") / size), F.floor(F.col("lon_max") / size))))
            .groupBy("_cy", "_cx")
            .agg(F.collect_list(F.struct("zone_id", *BOUNDS)).alias("_cands"))
        )
        keyed = found.withColumn("_cy", F.when(ok, F.floor(la / size))).withColumn("_cx", F.when(ok, F.floor(lo / size)))
        matched = F.transform(
            F.filter("_cands", lambda z: in_box(la, lo, z["lat_min"], z["lat_max"], z["lon_min"], z["lon_max"])),
            lambda z: z["zone_id"],
        )
        both = F.concat("_found", F.coalesce(matched, F.array().cast("array<string>")))
        found = keyed.join(cells, ["_cy", "_cx"], "left").withColumn("_found", both).drop("_cy", "_cx", "_cands")
    return found.withColumn("zone_ids", F.array_sort("_found")).drop("_found")


def with_zone_ids(
    buildings: DataFrame,
    zones: DataFrame,
    lat: str = "latitude",
    lon: str = "longitude",
    prefilter: bool = False,
    inline_limit: int = INLINE_ZONE_LIMIT,
    cell_degrees: float = DEFAULT_CELL_DEGREES,
) -> DataFrame:
    """Adds ``zone_ids``: the sorted ids of every zone whose box holds the row.

    With ``prefilter`` rows outside the catalog's outer box are dropped early
    (the predicate is pushed to the scan); leave it off to keep every row.
    """
    rows = small_catalog(zones, inline_limit)
    if rows is None:
        return _grid_zone_ids(buildings, zones, lat, lon, cell_degrees)
    la, lo = F.col(lat), F.col(lon)
    if prefilter:
        env = envelope_filter(la, lo, rows)
        buildings = buildings.filter(env) if env is not None else buildings.limit(0)
    ids = _inline_zone_ids(la, lo, rows)
    return buildings.withColumn("zone_ids", F.array_sort(F.when(usable_point(la, lo), ids).otherwise(F.array().cast("array<string>"))))


def explode_memberships(assigned: DataFrame, *cols: str) -> DataFrame:
    """One row per (building row, zone) pair, carrying ``cols``.

    ``explode_outer`` plus a null filter, rather than ``explode``: Spark would
    otherwise add a ``size(zone_ids) > 0`` filter below the generator and
    evaluate every box test twice per row.
    """
    return assigned.select(F.explode_outer("zone_ids").alias("zone_id"), *cols).filter(F.col("zone_id").isNotNull())


def zone_memberships(buildings: DataFrame, zones: DataFrame, **kw) -> DataFrame:
    """Zone id, coordinates and the two measures for every membership.

    ``buildings`` holds typed measures (``latitude, longitude, area, confidence``).
    """
    assigned = with_zone_ids(buildings, zones, prefilter=True, **kw)
    return explode_memberships(assigned, "latitude", "longitude", "area", "confidence")
