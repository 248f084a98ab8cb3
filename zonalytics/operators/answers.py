"""Answer whole tables of mixed zone requests in one job.

Requests are never joined to raw buildings.  Buildings are reduced to a
(zone, confidence) profile, requests to their distinct answer parameters
(type, zone, second zone, numeric conf, bins); each distinct parameter tuple
is answered once from the profile, and the answers are joined back to the
request rows.  The distinct step aggregates map-side, so a hot request that
makes up a large share of traffic costs one row in the answer table, and the
final join either broadcasts the small answer table (AQE decides from its
measured size) or splits skewed request partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalytics.functions.requests import ANSWERED_TYPES, UNKNOWN_TYPE_ERROR
from zonalytics.session import cut_lineage
from zonalytics.operators.zone_queries import (
    DISTRIBUTION_TYPE,
    confidence_profile,
    density_compare,
    histogram_lists,
    zone_stats_at_thresholds,
)

ANSWER_COLUMNS = (
    "count", "avg_area", "total_area", "n", "density", "density_a", "density_b", "winner", "distribution", "error",
)
_KEYS = ("_t", "_z", "_zb", "_c", "_b")


def _answer_keys(requests: DataFrame) -> DataFrame:
    """Per request row, the tuple that determines its answer (null when the row
    gets no computed answer: invalid or an unknown type)."""
    t = F.col("query_type")
    eligible = F.col("valid") & t.isin(*ANSWERED_TYPES)
    return requests.select(
        "*",
        F.when(eligible, t).alias("_t"),
        F.when(eligible, F.col("zone_id")).alias("_z"),
        F.when(eligible & (t == "Q4"), F.col("zone_b_text")).alias("_zb"),
        F.when(eligible & (t != "Q5"), F.col("conf_value")).alias("_c"),
        F.when(eligible & (t == "Q5"), F.col("bins_value")).alias("_b"),
    )


def compute_answers(params: DataFrame, profile: DataFrame, zones: DataFrame) -> DataFrame:
    """Answer columns for each distinct parameter tuple (_t, _z, _zb, _c, _b),
    from the buildings' (zone, confidence) profile."""
    t = F.col("_t")
    thresholds = (
        params.filter(t != "Q5").select(F.col("_z").alias("zone_id"), F.col("_c").alias("threshold"))
        .unionByName(params.filter(t == "Q4").select(F.col("_zb").alias("zone_id"), F.col("_c").alias("threshold")))
    )
    # Stored, as single zones and both sides of a comparison read it.
    stats = cut_lineage(zone_stats_at_thresholds(profile, zones, thresholds), "threshold_stats")

    single = params.filter(t.isin("Q1", "Q2", "Q3")).join(
        stats.withColumnRenamed("zone_id", "_z").withColumnRenamed("threshold", "_c"), ["_z", "_c"], "left"
    )
    single = single.select(*_KEYS, "count", "avg_area", "total_area", "n", "density")

    pairs = params.filter(t == "Q4").select(*_KEYS, F.col("_z").alias("zone_a"), F.col("_zb").alias("zone_b"), F.col("_c").alias("threshold"))
    compared = density_compare(stats.select("zone_id", "threshold", "density"), pairs).select(
        *_KEYS, "density_a", "density_b", "winner"
    )

    hist_params = params.filter(t == "Q5")
    hists = histogram_lists(profile, hist_params.select(F.col("_z").alias("zone_id"), F.col("_b").alias("bins")))
    lists = hist_params.join(
        hists.withColumnRenamed("zone_id", "_z").withColumnRenamed("bins", "_b"), ["_z", "_b"], "left"
    ).select(*_KEYS, F.coalesce("distribution", F.array().cast(DISTRIBUTION_TYPE)).alias("distribution"))

    return single.unionByName(compared, allowMissingColumns=True).unionByName(lists, allowMissingColumns=True)


def answer_requests(requests: DataFrame, members: DataFrame | None, zones: DataFrame,
                    profile: DataFrame | None = None) -> DataFrame:
    """One answer row per request row that names a type and a zone.

    ``requests`` are normalised, keyed requests.  A failed (invalid) row has
    every answer column null; an unknown type gets the error answer; a zone
    the catalog lacks gives zeros and an empty histogram.  A precomputed
    ``profile`` of the buildings may be passed instead of ``members``.
    """
    rows = _answer_keys(requests.filter(F.col("query_type").isNotNull() & F.col("zone_id").isNotNull()))
    # The distinct parameters, the profile and the answers are small; each is
    # checkpointed so the final plan is one join of the requests to a small
    # table, and a lost executor recomputes from there.
    params = cut_lineage(rows.select(*_KEYS).filter(F.col("_t").isNotNull()).distinct())
    if profile is None:
        profile = cut_lineage(confidence_profile(members))
    if params.isEmpty():  # nothing to look up
        profile = profile.limit(0)
    computed = compute_answers(params, profile, zones)
    answers = cut_lineage(computed.select(
        *[F.col(k).alias(f"_a{k}") for k in _KEYS], *[F.col(c).alias(f"_a_{c}") for c in ANSWER_COLUMNS if c != "error"]
    ))
    cond = [F.col(k).eqNullSafe(F.col(f"_a{k}")) for k in _KEYS]
    joined = rows.join(answers, cond, "left")
    t = F.col("query_type")
    valid = F.col("valid")

    def only(types, c):
        return F.when(valid & t.isin(*types), c)

    return joined.select(
        *[F.col(c) for c in rows.columns if c not in _KEYS],
        (~valid).alias("failed"),
        only(["Q1"], F.col("_a_count")).cast("bigint").alias("count"),
        only(["Q2"], F.col("_a_avg_area")).alias("avg_area"),
        only(["Q2"], F.col("_a_total_area")).alias("total_area"),
        only(["Q2"], F.col("_a_n")).cast("bigint").alias("n"),
        only(["Q3"], F.col("_a_density")).alias("density"),
        only(["Q4"], F.col("_a_density_a")).alias("density_a"),
        only(["Q4"], F.col("_a_density_b")).alias("density_b"),
        only(["Q4"], F.col("_a_winner")).alias("winner"),
        only(["Q5"], F.col("_a_distribution")).alias("distribution"),
        F.when(valid & ~t.isin(*ANSWERED_TYPES), F.lit(UNKNOWN_TYPE_ERROR)).alias("error"),
    )


def answer_json(answered: DataFrame) -> "F.Column":
    """The answer of a row as JSON text, null fields left out; null when failed."""
    return F.when(~F.col("failed"), F.to_json(F.struct(*[F.col(c) for c in ANSWER_COLUMNS])))
