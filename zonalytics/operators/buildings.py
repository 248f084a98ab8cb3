"""Row-level building operators and catalog coverage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalytics.operators.membership import explode_memberships, in_box, usable_point, with_zone_ids


def bbox_filter(buildings: DataFrame, box: dict, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Rows whose centroid lies in ``box`` (keys lat_min, lat_max, lon_min, lon_max),
    all edges included.  Literal bounds let the filter reach the Parquet scan."""
    la, lo = F.col(lat), F.col(lon)
    return buildings.filter(
        usable_point(la, lo)
        & in_box(la, lo, F.lit(float(box["lat_min"])), F.lit(float(box["lat_max"])),
                 F.lit(float(box["lon_min"])), F.lit(float(box["lon_max"])))
    )


def building_projection(buildings: DataFrame) -> DataFrame:
    """The two measures zone queries use: ``area`` and ``confidence``."""
    return buildings.select(F.col("area_in_meters").alias("area"), F.col("confidence"))


def passes_confidence(conf_col, threshold) -> "F.Column":
    """Inclusive threshold; null and NaN never pass (Spark orders NaN above all)."""
    return conf_col.isNotNull() & ~F.isnan(conf_col) & (conf_col >= threshold)


def confidence_filter(buildings: DataFrame, conf: float = 0.0, col: str = "confidence") -> DataFrame:
    """Rows whose confidence reaches ``conf``; a pushed-down scan predicate."""
    return buildings.filter(passes_confidence(F.col(col), F.lit(float(conf))))


def duplicate_rows(buildings: DataFrame) -> DataFrame:
    """Every distinct row that occurs at least twice, with its number of copies.

    Grouping treats null as equal to null and NaN as equal to NaN; the partial
    aggregate before the shuffle keeps a heavily repeated row cheap.
    """
    cols = buildings.columns
    return buildings.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2)


def zone_coverage(buildings: DataFrame, zones: DataFrame) -> DataFrame:
    """Members per catalog zone, how many of them lie in another zone too, and
    one row (zone_id null) for usable buildings outside every zone."""
    assigned = with_zone_ids(buildings, zones).filter(usable_point(F.col("latitude"), F.col("longitude")))
    n = F.size("zone_ids")
    per_zone = (
        assigned.filter(n > 0)
        .select(F.explode("zone_ids").alias("zone_id"), (n > 1).alias("_shared"))
        .groupBy("zone_id")
        .agg(F.count(F.lit(1)).alias("members"), F.count_if("_shared").alias("shared"))
    )
    catalog = zones.select("zone_id")
    zoned = catalog.join(per_zone, "zone_id", "left").select(
        "zone_id",
        F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
        F.coalesce("shared", F.lit(0)).cast("bigint").alias("shared"),
    )
    outside = assigned.filter(n == 0).agg(F.count(F.lit(1)).alias("members")).select(
        F.lit(None).cast("string").alias("zone_id"), F.col("members").cast("bigint"), F.lit(0).cast("bigint").alias("shared")
    )
    return zoned.unionByName(outside)


def zone_overlaps(buildings: DataFrame, zones: DataFrame) -> DataFrame:
    """Buildings lying in two zones at once, per unordered zone pair (a < b).

    Pairs are formed inside one building's small membership array, never
    between rows, so the work stays linear in buildings.
    """
    assigned = with_zone_ids(buildings, zones, prefilter=True).filter(F.size("zone_ids") > 1)
    ids = F.col("zone_ids")
    pairs = F.flatten(
        F.transform(
            ids,
            lambda a, i: F.transform(F.slice(ids, i + 2, F.size(ids)), lambda b: F.struct(a.alias("zone_a"), b.alias("zone_b"))),
        )
    )
    return (
        assigned.select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.zone_a").alias("zone_a"), F.col("p.zone_b").alias("zone_b"))
        .agg(F.count(F.lit(1)).alias("buildings"))
    )
