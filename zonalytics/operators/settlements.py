"""Settlements: groups of buildings in which each lies close to another one.

Places are put into cells so small that all places of a cell are linked, so no
pairs are formed inside a cell, however many buildings it holds.  Neighbouring
cells are first compared by their outermost places, which links nearly all that
can be linked.  Only neighbours that are in different groups after that are
compared place by place.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonalytics.operators.components import connected_components
from zonalytics.operators.membership import with_zone_ids
from zonalytics.session import cut_lineage

EARTH_RADIUS_M = 6_371_008.8
LINK_M = 100.0
#: Cell side as a part of the link distance; the diagonal stays below the whole.
CELL_SIDE = 0.7


def distance_m(a: Column, b: Column) -> Column:
    """Great-circle distance of two (latitude, longitude) structs in metres."""
    north = F.sin(F.radians(b["latitude"] - a["latitude"]) / 2)
    east = F.sin(F.radians(b["longitude"] - a["longitude"]) / 2)
    h = north * north + F.cos(F.radians(a["latitude"])) * F.cos(F.radians(b["latitude"])) * east * east
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _row_height(link_m: float) -> float:
    return math.degrees(CELL_SIDE * link_m / EARTH_RADIUS_M)


def _columns(row: Column, link_m: float) -> Column:
    """Cells around the globe in a row; fewer towards the poles."""
    south = row * _row_height(link_m) - 90
    widest = F.least(F.abs(south), F.abs(south + _row_height(link_m)))
    around = 2 * math.pi * EARTH_RADIUS_M / (CELL_SIDE * link_m)
    return F.greatest(F.ceil(F.cos(F.radians(widest)) * around), F.lit(1)).cast("long")


def _cell(row: Column, column: Column) -> Column:
    return F.shiftleft(row, 32) + column


def places(buildings: DataFrame, zones: DataFrame, link_m: float = LINK_M) -> DataFrame:
    """One row per different centroid: its cell, its buildings and how many of
    them lie in a zone.  Rows without a point on the globe are left out."""
    lat, lon = F.col("latitude"), F.col("longitude")
    valid = buildings.filter(lat.between(-90, 90) & lon.between(-180, 180)).select("latitude", "longitude")
    counted = valid.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("buildings"))
    zoned = with_zone_ids(counted, zones)
    covered = F.when(F.size("zone_ids") > 0, F.col("buildings")).otherwise(0)
    # Degrees east of the date line, which both 180 and -180 stand for.
    located = zoned.withColumn("covered", covered).withColumn("east", F.pmod(lon + 180, F.lit(360.0)))
    located = located.withColumn("row", F.floor((lat + 90) / _row_height(link_m)).cast("long"))
    columns = _columns(F.col("row"), link_m)
    column = F.least(F.floor(F.col("east") / 360 * columns), columns - 1).cast("long")
    return located.withColumn("cell", _cell(F.col("row"), column)).drop("zone_ids")


def _cells(located: DataFrame) -> DataFrame:
    """Per cell: its totals, its extent and its outermost places in eight directions."""
    place, lat = F.struct("latitude", "longitude"), F.col("latitude")
    lon = F.col("longitude") * F.cos(F.radians(lat))
    outermost = [pick(place, by) for by in (lat, lon, lat + lon, lat - lon) for pick in (F.max_by, F.min_by)]
    return located.groupBy("cell", "row").agg(
        F.min(place).alias("anchor"), F.max("latitude").alias("lat_max"),
        F.min("longitude").alias("lon_min"), F.max("longitude").alias("lon_max"),
        F.sum("buildings").alias("buildings"), F.sum("covered").alias("covered"),
        F.min("east").alias("west_end"), F.max("east").alias("east_end"), F.max(F.abs(lat)).alias("steepest"),
        F.array_distinct(F.array(*outermost)).alias("outermost"),
    )


def _neighbours(cells: DataFrame, link_m: float) -> DataFrame:
    """Pairs of cells (a, b) that may hold linked places, each once, and whether
    their outermost places are linked (near)."""
    part = F.lit(math.sin(link_m / EARTH_RADIUS_M)) / F.cos(F.radians("steepest"))
    # Around a pole every longitude is close.
    reach = F.when(part < 1, F.degrees(F.asin(part)) * (1 + 1e-6)).otherwise(180.0)
    rows = cells.select("cell", "row", "outermost", "west_end", "east_end", reach.alias("reach"), F.explode(F.array(*[F.col("row") + i for i in range(3)])).alias("other_row"))
    columns = _columns(F.col("other_row"), link_m)
    first = F.floor((F.col("west_end") - F.col("reach")) / 360 * columns)
    last = F.least(F.floor((F.col("east_end") + F.col("reach")) / 360 * columns), first + columns - 1)
    wanted = rows.withColumn("columns", columns).withColumn("other_column", F.explode(F.sequence(first, last)))
    wanted = wanted.select(F.col("cell").alias("a"), F.col("outermost").alias("of_a"), _cell(F.col("other_row"), F.pmod("other_column", "columns")).alias("b"))
    others = cells.select(F.col("cell").alias("b"), F.col("outermost").alias("of_b"))
    near = F.exists("of_a", lambda p: F.exists("of_b", lambda q: distance_m(p, q) <= link_m))
    return wanted.filter("b > a").join(others, "b").select("a", "b", near.alias("near"))


def _grouped(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """``pairs`` with the groups of both cells; a cell without links is its own."""
    for side in ("a", "b"):
        named = groups.select(F.col("id").alias(side), F.col("component").alias(f"group_{side}"))
        pairs = pairs.join(named, side, "left").withColumn(f"group_{side}", F.coalesce(f"group_{side}", side))
    return pairs


def settlement_coverage(buildings: DataFrame, zones: DataFrame, link_m: float = LINK_M) -> DataFrame:
    """One row per settlement: its first place by latitude and longitude, its
    extent, its buildings, and how many of them lie in a zone.

    Buildings at most ``link_m`` metres apart belong to one settlement, and so do
    chains of them; repeated rows count each time.
    """
    located = cut_lineage(places(buildings, zones, link_m), "places")
    cells = cut_lineage(_cells(located), "settlement_cells")
    pairs = cut_lineage(_neighbours(cells, link_m), "neighbours")
    groups = connected_components(pairs.filter("near").select("a", "b"))
    apart = _grouped(pairs.filter("NOT near").select("a", "b"), groups).filter("group_a != group_b")
    point = F.struct("latitude", "longitude")
    for side in ("a", "b"):
        apart = apart.join(located.select(F.col("cell").alias(side), point.alias(f"place_{side}")), side)
    linked = apart.filter(distance_m(F.col("place_a"), F.col("place_b")) <= link_m)
    joined = connected_components(linked.select(F.col("group_a").alias("a"), F.col("group_b").alias("b")))
    group = cells.join(groups.withColumnRenamed("id", "cell"), "cell", "left").withColumn("id", F.coalesce("component", "cell")).drop("component")
    settled = group.join(joined, "id", "left").groupBy(F.coalesce("component", "id").alias("settlement")).agg(
        F.min("anchor").alias("anchor"), F.max("lat_max").alias("lat_max"), F.min("lon_min").alias("lon_min"),
        F.max("lon_max").alias("lon_max"), F.sum("buildings").alias("buildings"), F.sum("covered").alias("covered"),
    )
    return settled.select(
        F.col("anchor.latitude").alias("anchor_latitude"), F.col("anchor.longitude").alias("anchor_longitude"),
        "lat_max", "lon_min", "lon_max", "buildings", "covered",
    )
