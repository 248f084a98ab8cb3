"""The zone catalog: closed latitude/longitude boxes with declared areas.

Declared areas need not match the boxes (density uses the declared one),
boxes may overlap or touch, and zone ids match exactly (case and blanks count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CATALOG_SCHEMA = "zone_id string, lat_min double, lat_max double, lon_min double, lon_max double, area_km2 double"

# The five default Santiago zones: id, lat_min, lat_max, lon_min, lon_max, declared km².
DEFAULT_ZONES = [
    ("Z1", -33.445, -33.420, -70.640, -70.600, 14.4),
    ("Z2", -33.420, -33.390, -70.600, -70.550, 99.4),
    ("Z3", -33.530, -33.490, -70.790, -70.740, 133.0),
    ("Z4", -33.470, -33.430, -70.670, -70.630, 22.4),
    ("Z5", -33.470, -33.430, -70.810, -70.760, 197.0),
]

# Area used for a zone the catalog lacks, so its density is count / 1.0.
UNKNOWN_ZONE_AREA = 1.0


def read_zones(spark: SparkSession, path: str | None = None) -> DataFrame:
    """The catalog from a Parquet path, or the default zones when none is given."""
    if path is None:
        return spark.createDataFrame(DEFAULT_ZONES, CATALOG_SCHEMA)
    raw = spark.read.parquet(path)
    return raw.select(
        F.col("zone_id").cast("string").alias("zone_id"),
        *[F.col(c).cast("double").alias(c) for c in ("lat_min", "lat_max", "lon_min", "lon_max", "area_km2")],
    )


def with_validity(zones: DataFrame) -> DataFrame:
    """Adds ``valid``: five usable numbers, ordered bounds and a positive area."""
    nums = [F.col(c) for c in ("lat_min", "lat_max", "lon_min", "lon_max", "area_km2")]
    ok = F.lit(True)
    for c in nums:
        ok = ok & c.isNotNull() & ~F.isnan(c)
    ok = ok & (F.col("lat_min") <= F.col("lat_max")) & (F.col("lon_min") <= F.col("lon_max")) & (F.col("area_km2") > 0)
    return zones.withColumn("valid", F.coalesce(ok, F.lit(False)))


def check_unique_ids(zones: DataFrame) -> None:
    """Fails when a zone id occurs twice; the catalog is small, so this is cheap."""
    dup = zones.groupBy("zone_id").count().filter(F.col("count") > 1).limit(5).collect()
    if dup:
        raise ValueError(f"zone ids occur more than once: {[r['zone_id'] for r in dup]}")


def zone_catalog(spark: SparkSession, path: str | None = None) -> DataFrame:
    """The checked catalog: unique ids, six columns unchanged, plus ``valid``."""
    zones = read_zones(spark, path)
    check_unique_ids(zones)
    return with_validity(zones)
