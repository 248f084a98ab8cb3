"""Run reports from counter events (event name and latency in seconds).

The first-stage summary counts every posted event; the second-stage counters
total only successes (hit, miss, recovery).  Latency percentiles are exact,
interpolated and over successes, a missing latency counting as 0.
Throughput is successes over a fixed 50 seconds, whatever the run's length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalytics.functions.numeric import round_half_even
from zonalytics.operators.quantiles import global_percentiles

SUCCESS_EVENTS = ("hit", "miss", "recovery")
# Throughput divides successes by this many seconds.
RUN_SECONDS = 50.0

_COUNTED = {
    "hits": "hit", "misses": "miss", "recoveries": "recovery", "retries": "retry",
    "dlq_count": "dlq", "temporary_failures": "falla_temporal",
}


def hit_miss_summary(events: DataFrame) -> DataFrame:
    """hits, misses and the total of all decoded events."""
    e = F.col("event")
    return events.agg(
        F.count_if(e == "hit").alias("hits"), F.count_if(e == "miss").alias("misses"), F.count(F.lit(1)).alias("total")
    )


def outcome_counters(events: DataFrame) -> DataFrame:
    """The six counters and the total of successes."""
    e = F.col("event")
    return events.agg(
        *[F.count_if(e == name).alias(col) for col, name in _COUNTED.items()],
        F.count_if(e.isin(*SUCCESS_EVENTS)).alias("successes"),
    )


def success_latencies(events: DataFrame) -> DataFrame:
    return events.filter(F.col("event").isin(*SUCCESS_EVENTS)).select(
        F.coalesce(F.col("latency_s"), F.lit(0.0)).alias("latency_s")
    )


def latency_percentiles(events: DataFrame) -> DataFrame:
    """p50_s and p95_s over successes, 0 when there are none."""
    one = events.sparkSession.range(1).select(F.lit(0).alias("_k"))
    pct = global_percentiles(success_latencies(events), "latency_s", [0.5, 0.95], names=["p50_s", "p95_s"])
    return one.join(pct.withColumn("_k", F.lit(0)), "_k", "left").select(
        F.coalesce("p50_s", F.lit(0.0)).alias("p50_s"), F.coalesce("p95_s", F.lit(0.0)).alias("p95_s")
    )


def run_throughput(events: DataFrame) -> DataFrame:
    return events.agg((F.count_if(F.col("event").isin(*SUCCESS_EVENTS)) / F.lit(RUN_SECONDS)).alias("throughput"))


def run_summary(events: DataFrame) -> DataFrame:
    """The nine-field report: rounded throughput (2 places) and percentiles
    (4 places, ties to even on the scaled double), then the counters."""
    counters = outcome_counters(events).withColumn("_k", F.lit(0))
    pct = latency_percentiles(events).withColumn("_k", F.lit(0))
    return counters.join(pct, "_k").select(
        round_half_even(F.col("successes") / F.lit(RUN_SECONDS), 2).alias("throughput"),
        round_half_even(F.col("p50_s"), 4).alias("p50_s"),
        round_half_even(F.col("p95_s"), 4).alias("p95_s"),
        "successes", "hits", "misses", "recoveries", "retries", "dlq_count",
    )


def running_totals(events: DataFrame) -> DataFrame:
    """Both stages' counters in one aggregate (streaming-safe: no joins)."""
    e = F.col("event")
    return events.agg(
        F.count(F.lit(1)).alias("all_events"),
        *[F.count_if(e == name).alias(col) for col, name in _COUNTED.items()],
        F.count_if(e.isin(*SUCCESS_EVENTS)).alias("successes"),
    ).select("all_events", "hits", "misses", "recoveries", "retries", "dlq_count", "temporary_failures", "successes")
