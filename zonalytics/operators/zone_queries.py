"""The five zone queries and the reports built on them.

Inputs are zone memberships (``zone_id, area, confidence``, one row per
building and zone) and the catalog.  Everything reduces the memberships with a
partial aggregate first, so a zone holding a third of all buildings costs no
more than any other; results are joined to the catalog (a few rows) so every
catalog zone appears, zero-filled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonalytics.functions.numeric import histogram_bucket, histogram_edge
from zonalytics.operators.buildings import passes_confidence
from zonalytics.session import cut_lineage
from zonalytics.sources.zones import UNKNOWN_ZONE_AREA

DISTRIBUTION_TYPE = "array<struct<bucket:int,min:double,max:double,count:bigint>>"


def _usable_area(area: Column) -> Column:
    return area.isNotNull() & ~F.isnan(area)


def zone_totals_at(members: DataFrame, conf: float) -> DataFrame:
    """Per zone with members: passing count, and sum and count of usable areas."""
    p = passes_confidence(F.col("confidence"), F.lit(float(conf)))
    a = p & _usable_area(F.col("area"))
    return members.groupBy("zone_id").agg(
        F.count_if(p).alias("count"),
        F.sum(F.when(a, F.col("area"))).alias("area_total"),
        F.count_if(a).alias("area_n"),
    )


def _finish_stats(df: DataFrame) -> DataFrame:
    """Zero-filled count, Q2 fields and density from raw totals and an area."""
    count = F.coalesce(F.col("count"), F.lit(0)).cast("bigint")
    total = F.coalesce(F.col("area_total"), F.lit(0.0))
    n_area = F.coalesce(F.col("area_n"), F.lit(0))
    return (
        df.withColumn("count", count)
        .withColumn("total_area", total.cast("double"))
        .withColumn("avg_area", F.when(n_area > 0, total / n_area).otherwise(F.lit(0.0)))
        .withColumn("n", count)
        .withColumn("density", count / F.coalesce(F.col("area_km2"), F.lit(UNKNOWN_ZONE_AREA)))
    )


def zone_stats_at(members: DataFrame, zones: DataFrame, conf: float) -> DataFrame:
    """One row per catalog zone: count, avg_area, total_area, n, density at ``conf``."""
    totals = zone_totals_at(members, conf)
    joined = zones.select("zone_id", "area_km2").join(totals, "zone_id", "left")
    return _finish_stats(joined).select("zone_id", "count", "avg_area", "total_area", "n", "density")


def q1_count(members: DataFrame, zones: DataFrame, conf: float = 0.0) -> DataFrame:
    return zone_stats_at(members, zones, conf).select("zone_id", "count")


def q2_area_stats(members: DataFrame, zones: DataFrame, conf: float = 0.0) -> DataFrame:
    return zone_stats_at(members, zones, conf).select("zone_id", "avg_area", "total_area", "n")


def q3_density(members: DataFrame, zones: DataFrame, conf: float = 0.0) -> DataFrame:
    return zone_stats_at(members, zones, conf).select("zone_id", "density")


def confidence_profile(members: DataFrame) -> DataFrame:
    """Members reduced to one row per (zone, confidence value).

    The profile is as large as the number of distinct scores per zone, not the
    number of buildings; thresholds and histograms are computed from it.
    """
    a = _usable_area(F.col("area"))
    return members.groupBy("zone_id", "confidence").agg(
        F.count(F.lit(1)).alias("members"),
        F.sum(F.when(a, F.col("area"))).alias("area_total"),
        F.count_if(a).alias("area_n"),
    )


def stats_at_thresholds(profile: DataFrame, thresholds: DataFrame, bucket_width: float = 0.001) -> DataFrame:
    """Totals of members with ``confidence >= threshold`` for each requested
    (zone_id, threshold), by running sums in descending confidence order.

    Threshold markers sort after profile rows of equal confidence, so the
    comparison is inclusive.  The running sum is two-level: totals per
    (zone, confidence bucket) are summed over the higher buckets of the zone
    (a small table), and a running sum inside each (zone, bucket) adds the
    rest.  A zone with many distinct scores is thus spread over its buckets
    instead of being sorted in one task.  Zones absent from the profile get
    zeros.
    """
    conf = F.col("confidence")
    scores = profile.filter(conf.isNotNull() & ~F.isnan(conf)).select(
        "zone_id", conf.alias("t"), F.col("members").alias("c"),
        F.coalesce("area_total", F.lit(0.0)).alias("s"), F.col("area_n").alias("k"), F.lit(0).alias("marker"),
    )
    marks = thresholds.select(
        "zone_id", F.col("threshold").cast("double").alias("t"), F.lit(0).cast("bigint").alias("c"),
        F.lit(0.0).alias("s"), F.lit(0).cast("bigint").alias("k"), F.lit(1).alias("marker"),
    ).distinct()
    # Buckets only need to be monotone in t; clamping keeps extreme values
    # (a threshold of 1e308) from overflowing the bucket number.
    clamped = F.least(F.greatest(F.col("t"), F.lit(-1e9)), F.lit(1e9))
    rows = scores.unionByName(marks).withColumn("b", F.floor(clamped / F.lit(bucket_width)))
    per_bucket = rows.groupBy("zone_id", "b").agg(F.sum("c").alias("bc"), F.sum("s").alias("bs"), F.sum("k").alias("bk"))
    higher = Window.partitionBy("zone_id").orderBy(F.col("b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    above = per_bucket.select(
        "zone_id", "b",
        F.coalesce(F.sum("bc").over(higher), F.lit(0)).alias("ac"),
        F.coalesce(F.sum("bs").over(higher), F.lit(0.0)).alias("as_"),
        F.coalesce(F.sum("bk").over(higher), F.lit(0)).alias("ak"),
    )
    inside = Window.partitionBy("zone_id", "b").orderBy(F.col("t").desc(), F.col("marker")).rowsBetween(Window.unboundedPreceding, 0)
    running = rows.select(
        "zone_id", "b", "t", "marker",
        F.sum("c").over(inside).alias("rc"), F.sum("s").over(inside).alias("rs"), F.sum("k").over(inside).alias("rk"),
    ).filter(F.col("marker") == 1)
    return running.join(above, ["zone_id", "b"]).select(
        "zone_id", F.col("t").alias("threshold"),
        (F.col("rc") + F.col("ac")).alias("count"),
        (F.col("rs") + F.col("as_")).alias("area_total"),
        (F.col("rk") + F.col("ak")).alias("area_n"),
    )


def zone_stats_at_thresholds(profile: DataFrame, zones: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Finished statistics (count, avg_area, total_area, n, density) per requested
    (zone_id, threshold); a zone the catalog lacks has zeros and area 1.0."""
    raw = stats_at_thresholds(profile, thresholds)
    joined = raw.join(zones.select("zone_id", "area_km2"), "zone_id", "left")
    return _finish_stats(joined).select("zone_id", "threshold", "count", "avg_area", "total_area", "n", "density")


def histogram_rows(profile: DataFrame, wanted: DataFrame) -> DataFrame:
    """Equal-width confidence histograms for each wanted (zone_id, bins).

    Every zone with at least one member lists all ``bins`` buckets (zeros
    included); a zone with no member lists none.  Confidence thresholds play
    no part.
    """
    wanted = wanted.select("zone_id", F.col("bins").cast("int").alias("bins")).filter(F.col("bins") >= 1).distinct()
    # Members without a usable confidence keep a null bucket: their zone is not empty.
    counts = (
        profile.join(wanted, "zone_id")
        .withColumn("bucket", histogram_bucket(F.col("confidence"), F.col("bins")))
        .groupBy("zone_id", "bins", "bucket")
        .agg(F.sum("members").alias("count"))
    )
    filled = F.when(F.col("bucket").isNotNull(), F.struct(F.col("bucket").cast("int").alias("bucket"), "count"))
    found = counts.groupBy("zone_id", "bins").agg(F.map_from_entries(F.collect_list(filled)).alias("found"))
    buckets = found.withColumn("bucket", F.explode(F.sequence(F.lit(0), F.col("bins") - 1)))
    return buckets.select(
        "zone_id", "bins", "bucket",
        histogram_edge(F.col("bucket"), F.col("bins")).alias("min"),
        histogram_edge(F.col("bucket") + 1, F.col("bins")).alias("max"),
        F.coalesce(F.try_element_at("found", "bucket"), F.lit(0)).cast("bigint").alias("count"),
    )


def histogram_lists(profile: DataFrame, wanted: DataFrame) -> DataFrame:
    """(zone_id, bins, distribution) with the buckets as a list in bucket order;
    wanted zones with no member get an empty list."""
    rows = histogram_rows(profile, wanted)
    lists = rows.groupBy("zone_id", "bins").agg(
        F.array_sort(F.collect_list(F.struct("bucket", "min", "max", "count"))).alias("distribution")
    )
    w = wanted.select("zone_id", F.col("bins").cast("int").alias("bins")).distinct()
    return w.join(lists, ["zone_id", "bins"], "left").select(
        "zone_id", "bins", F.coalesce("distribution", F.array().cast(DISTRIBUTION_TYPE)).alias("distribution")
    )


def q5_confidence_histogram(members: DataFrame, zones: DataFrame, bins: int = 5) -> DataFrame:
    """Histogram rows (zone_id, bucket, min, max, count) for every catalog zone."""
    wanted = zones.select("zone_id", F.lit(int(bins)).alias("bins"))
    return histogram_rows(confidence_profile(members), wanted).drop("bins")


def density_compare(densities: DataFrame, pairs: DataFrame) -> DataFrame:
    """Q4 for each (zone_a, zone_b[, conf]) row of ``pairs`` given per-zone
    densities (zone_id[, threshold], density).  A tie goes to zone_b."""
    keys = [c for c in ("threshold",) if c in densities.columns]
    a = densities.select(F.col("zone_id").alias("zone_a"), *keys, F.col("density").alias("density_a"))
    b = densities.select(F.col("zone_id").alias("zone_b"), *keys, F.col("density").alias("density_b"))
    out = pairs.join(a, ["zone_a", *keys], "left").join(b, ["zone_b", *keys], "left")
    da = F.coalesce("density_a", F.lit(0.0))
    db = F.coalesce("density_b", F.lit(0.0))
    return out.withColumn("density_a", da).withColumn("density_b", db).withColumn(
        "winner", F.when(F.col("density_a") > F.col("density_b"), F.col("zone_a")).otherwise(F.col("zone_b"))
    )


def q4_density_compare(members: DataFrame, zones: DataFrame, pairs: DataFrame) -> DataFrame:
    """Q4 for each distinct (zone_a, zone_b, conf) of ``pairs``."""
    pairs = pairs.select("zone_a", "zone_b", F.col("conf").cast("double").alias("conf")).distinct()
    thresholds = (
        pairs.select(F.col("zone_a").alias("zone_id"), F.col("conf").alias("threshold"))
        .unionByName(pairs.select(F.col("zone_b").alias("zone_id"), F.col("conf").alias("threshold")))
    )
    # Stored, as the running sums read the profile twice.
    profile = cut_lineage(confidence_profile(members), "confidence_profile")
    stats = zone_stats_at_thresholds(profile, zones, thresholds)
    out = density_compare(stats.select("zone_id", "threshold", "density"), pairs.withColumnRenamed("conf", "threshold"))
    return out.select("zone_a", "zone_b", F.col("threshold").alias("conf"), "density_a", "density_b", "winner")


def zone_report(members: DataFrame, zones: DataFrame, conf: float = 0.0, bins: int = 5) -> DataFrame:
    """Q1, Q2, Q3 and the Q5 list for every catalog zone, from one profile."""
    profile = cut_lineage(confidence_profile(members), "confidence_profile")
    thresholds = zones.select("zone_id", F.lit(float(conf)).alias("threshold"))
    stats = zone_stats_at_thresholds(profile, zones, thresholds).drop("threshold")
    hist = histogram_lists(profile, zones.select("zone_id", F.lit(int(bins)).alias("bins"))).drop("bins")
    return stats.join(hist, "zone_id", "left").select(
        "zone_id", "count", "avg_area", "total_area", "n", "density",
        F.coalesce("distribution", F.array().cast(DISTRIBUTION_TYPE)).alias("distribution"),
    )


def threshold_curve(members: DataFrame, zones: DataFrame, steps: int = 20) -> DataFrame:
    """Members per catalog zone at every threshold k / steps, k = 0..steps.

    One pass: a conditional count per threshold in a single aggregate.
    """
    conf = F.col("confidence")
    grid = [k / steps for k in range(steps + 1)]
    aggs = [F.count_if(passes_confidence(conf, F.lit(t))).alias(f"c{k}") for k, t in enumerate(grid)]
    counts = members.groupBy("zone_id").agg(*aggs)
    curve = F.array(*[F.struct(F.lit(t).alias("threshold"), F.coalesce(F.col(f"c{k}"), F.lit(0)).cast("bigint").alias("count"))
                      for k, t in enumerate(grid)])
    return (
        zones.select("zone_id").join(counts, "zone_id", "left")
        .select("zone_id", F.explode(curve).alias("p"))
        .select("zone_id", "p.threshold", "p.count")
    )


def pair_density_matrix(members: DataFrame, zones: DataFrame, conf: float = 0.0) -> DataFrame:
    """Q4 for every ordered pair of catalog zones, a zone with itself included.

    The pairs join the catalog with itself, never with the data.
    """
    dens = q3_density(members, zones, conf)
    pairs = zones.select(F.col("zone_id").alias("zone_a")).crossJoin(zones.select(F.col("zone_id").alias("zone_b")))
    return density_compare(dens, pairs).select("zone_a", "zone_b", "density_a", "density_b", "winner")


def density_ranking(members: DataFrame, zones: DataFrame, conf: float = 0.0) -> DataFrame:
    """Catalog zones ranked densest first; ties share a rank, the next is skipped."""
    dens = q3_density(members, zones, conf)
    w = Window.orderBy(F.col("density").desc())
    return dens.select("zone_id", "density", F.rank().over(w).cast("int").alias("rank"))
