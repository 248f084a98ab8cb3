"""Zone jobs over a tables folder holding ``buildings`` and ``zones``.

Each job reads the raw tables, assigns buildings to zones and returns its
report; jobs that store a table write it as a new snapshot (a rerun replaces
the current table) and return the stored rows read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.operators import buildings as B
from zonalytics.operators import zone_queries as Z
from zonalytics.operators import settlements
from zonalytics.operators.membership import explode_memberships, with_zone_ids, zone_memberships
from zonalytics.session import output_dir
from zonalytics.sources.buildings import buildings_scan
from zonalytics.sources.storage import PartedTable, write_snapshot
from zonalytics.sources.tables import read_table, table_path
from zonalytics.sources.zones import read_zones, zone_catalog

# The confidence threshold and bucket count the zone reports use.
REPORT_CONF = 0.5
REPORT_BINS = 5
# Writers per zone when storing zoned buildings.
WRITERS_PER_ZONE = 8


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_zones(spark, table_path(tables_dir, "zones"))


def members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone memberships of the raw footprints: zone_id, coordinates, area, confidence."""
    return zone_memberships(buildings_scan(spark, table_path(tables_dir, "buildings")), catalog(spark, tables_dir))


def q1_count_job(spark: SparkSession, tables_dir: str, conf: float = REPORT_CONF) -> DataFrame:
    return Z.q1_count(members(spark, tables_dir), catalog(spark, tables_dir), conf)


def q2_area_stats_job(spark: SparkSession, tables_dir: str, conf: float = REPORT_CONF) -> DataFrame:
    return Z.q2_area_stats(members(spark, tables_dir), catalog(spark, tables_dir), conf)


def q3_density_job(spark: SparkSession, tables_dir: str, conf: float = REPORT_CONF) -> DataFrame:
    return Z.q3_density(members(spark, tables_dir), catalog(spark, tables_dir), conf)


def q5_histogram_job(spark: SparkSession, tables_dir: str, bins: int = REPORT_BINS) -> DataFrame:
    return Z.q5_confidence_histogram(members(spark, tables_dir), catalog(spark, tables_dir), bins)


def zone_report_job(spark: SparkSession, tables_dir: str, conf: float = REPORT_CONF, bins: int = REPORT_BINS) -> DataFrame:
    """Stores the per-zone report (Q1, Q2, Q3, Q5 list) and returns it read back."""
    report = Z.zone_report(members(spark, tables_dir), catalog(spark, tables_dir), conf, bins)
    path = write_snapshot(report.coalesce(1), output_dir(spark, "zone_report"))
    return spark.read.parquet(path)


def threshold_curve_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Z.threshold_curve(members(spark, tables_dir), catalog(spark, tables_dir))


def pair_matrix_job(spark: SparkSession, tables_dir: str, conf: float = REPORT_CONF) -> DataFrame:
    return Z.pair_density_matrix(members(spark, tables_dir), catalog(spark, tables_dir), conf)


def density_ranking_job(spark: SparkSession, tables_dir: str, conf: float = REPORT_CONF) -> DataFrame:
    return Z.density_ranking(members(spark, tables_dir), catalog(spark, tables_dir), conf)


def overlap_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.zone_overlaps(buildings_scan(spark, table_path(tables_dir, "buildings")), catalog(spark, tables_dir))


def coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.zone_coverage(buildings_scan(spark, table_path(tables_dir, "buildings")), catalog(spark, tables_dir))


def settlement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of close buildings and how much of each the zones cover, to find
    built-up places that need a zone."""
    return settlements.settlement_coverage(read_table(spark, tables_dir, "buildings"), catalog(spark, tables_dir))


def duplicate_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.duplicate_rows(read_table(spark, tables_dir, "buildings"))


def buildings_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return buildings_scan(spark, table_path(tables_dir, "buildings"))


def catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_catalog(spark, table_path(tables_dir, "zones"))


def bbox_filter_job(spark: SparkSession, tables_dir: str, zone_id: str = "Z7") -> DataFrame:
    """Buildings in one catalog zone's box; the box becomes literal scan bounds."""
    box = catalog(spark, tables_dir).filter(F.col("zone_id") == zone_id).limit(2).collect()
    if len(box) != 1:
        raise ValueError(f"zone {zone_id!r} is not in the catalog exactly once")
    return B.bbox_filter(read_table(spark, tables_dir, "buildings"), box[0].asDict())


def projection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.building_projection(read_table(spark, tables_dir, "buildings"))


def confidence_filter_job(spark: SparkSession, tables_dir: str, conf: float = REPORT_CONF) -> DataFrame:
    return B.confidence_filter(read_table(spark, tables_dir, "buildings"), conf)


def zone_assign_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return members(spark, tables_dir).select("zone_id", "latitude", "longitude", "area", "confidence")


def materialize_zoned_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores zoned measures partitioned by zone_id and returns them read back.

    Later zone queries read only the partitions of the zones they need.
    """
    scanned = buildings_scan(spark, table_path(tables_dir, "buildings"))
    assigned = with_zone_ids(scanned, catalog(spark, tables_dir), prefilter=True)
    # A deterministic spread key splits a zone holding many buildings over
    # several writers while keeping few files per zone.
    spread = F.pmod(F.xxhash64("latitude", "longitude", "area", "confidence"), F.lit(WRITERS_PER_ZONE))
    zoned = explode_memberships(assigned.withColumn("_spread", spread), "area", "confidence", "_spread")
    path = write_snapshot(
        zoned.repartition("zone_id", "_spread").drop("_spread"), output_dir(spark, "zoned_buildings"), partition_by=["zone_id"]
    )
    return spark.read.parquet(path).select("zone_id", "area", "confidence")


def in_tile(tile: dict) -> Column:
    """Whether a row lies in ``tile`` (lat_min, lat_max, lon_min, lon_max), without its upper edges."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return (lat >= tile["lat_min"]) & (lat < tile["lat_max"]) & (lon >= tile["lon_min"]) & (lon < tile["lon_max"])


def refresh_tile(table: PartedTable, delivery: DataFrame, tile: dict, zones: DataFrame, conf: float = REPORT_CONF) -> DataFrame:
    """Takes a new delivery of one map tile into the stored zone memberships.

    ``delivery`` (latitude, longitude, area, confidence) replaces everything stored
    from the tile.  Only zones that the tile meets are read and written; the old
    version stays readable.  Returns members and density of every catalog zone
    before and after.
    """
    before = table.folders()
    met = zones.filter((F.col("lat_min") < tile["lat_max"]) & (F.col("lat_max") >= tile["lat_min"])
                       & (F.col("lon_min") < tile["lon_max"]) & (F.col("lon_max") >= tile["lon_min"]))
    touched = [r["zone_id"] for r in met.select("zone_id").collect()]
    new = zone_memberships(delivery.filter(in_tile(tile)), zones)
    stored = table.read(touched)
    if stored is not None:
        new = new.unionByName(stored.filter(~in_tile(tile)))
    if touched:
        table.replace(new, touched)

    def state(folders: dict[str, str], name: str) -> DataFrame:
        rows = table.read_folders(folders)
        rows = new.limit(0) if rows is None else rows
        members = rows.groupBy("zone_id").agg(F.count(F.lit(1)).alias(f"members_{name}"))
        density = Z.q3_density(rows, zones, conf).withColumnRenamed("density", f"density_{name}")
        return density.join(members, "zone_id", "left").fillna(0, [f"members_{name}"])

    both = state(before, "before").join(state(table.folders(), "after"), "zone_id")
    return both.select("zone_id", "members_before", "members_after", "density_before", "density_after")
