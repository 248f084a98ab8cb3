"""Building footprints as a footprint dataset delivers them.

Only four measures matter to zone queries; they are bound by column name so
extra columns (geometry, plus codes) and column order do not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MEASURES = ("latitude", "longitude", "area_in_meters", "confidence")


def _as_double(c: Column) -> Column:
    return c.try_cast("double")


def read_buildings(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw footprint rows from Parquet or from CSV with a header.

    Fails when the source cannot be read or a measure column is missing.
    """
    if fmt == "csv":
        raw = spark.read.option("header", "true").csv(path)
    else:
        raw = spark.read.format(fmt).load(path)
    missing = [c for c in MEASURES if c not in raw.columns]
    if missing:
        raise ValueError(f"buildings source {path} lacks columns {missing}")
    return raw


def typed_measures(raw: DataFrame) -> DataFrame:
    """The four measures as DOUBLE, by name, nothing rounded or repaired.

    ``usable`` tells whether the centroid can be placed in a zone at all
    (both coordinates present and not NaN).
    """
    lat = _as_double(F.col("latitude"))
    lon = _as_double(F.col("longitude"))
    return raw.select(
        lat.alias("latitude"),
        lon.alias("longitude"),
        _as_double(F.col("area_in_meters")).alias("area"),
        _as_double(F.col("confidence")).alias("confidence"),
        (lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)).alias("usable"),
    )


def buildings_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Every footprint row as typed measures plus the ``usable`` flag."""
    return typed_measures(read_buildings(spark, path, fmt))
