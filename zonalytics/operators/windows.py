"""Per-minute metrics over metric events.

Events are grouped into one-minute event-time windows [start, start + 1 min)
with no other key; a minute with no event gives no row.  Per window:
throughput (successes, a count), p50 and p95 latency in milliseconds over all
attempts, hit rate and retry rate, failures counted in the denominators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalytics.operators.quantiles import exact_percentiles

WINDOW = "1 minute"
# Accuracy of the bounded-memory percentile sketch (rank error <= n / accuracy).
SKETCH_ACCURACY = 10000


def window_start(ts: str = "timestamp"):
    return F.window(ts, WINDOW).start


def placed(events: DataFrame) -> DataFrame:
    """Events that can be placed in a window (non-null timestamp)."""
    return events.filter(F.col("timestamp").isNotNull())


def tumbling_counts(events: DataFrame) -> DataFrame:
    """Rows per one-minute window, with the window's start and end."""
    return placed(events).groupBy(F.window("timestamp", WINDOW).alias("w")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "rows"
    )


def _rate(cond) -> "F.Column":
    return F.count_if(cond) / F.count(F.lit(1))


def window_measures(events: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Counts and rates per (window, keys): rows, throughput, hit_rate, retry_rate."""
    return placed(events).groupBy(window_start().alias("window_start"), *keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("status") == "success").alias("throughput"),
        _rate(F.col("cache_status") == "hit").alias("hit_rate"),
        _rate(F.coalesce(F.col("retries") > 0, F.lit(False))).alias("retry_rate"),
    )


def window_percentiles_exact(events: DataFrame, probs=(0.5, 0.95), keys: tuple[str, ...] = (),
                             names=("p50_latency", "p95_latency")) -> DataFrame:
    """Observed latency at rank ceil(p * n) per window, exact and distributed."""
    data = placed(events).select(window_start().alias("window_start"), *keys, "latency")
    return exact_percentiles(data, ["window_start", *keys], "latency", list(probs), method="nearest", names=list(names)).drop("n")


def window_percentiles_approx(events: DataFrame) -> DataFrame:
    """Approximate p50/p95 per window from a fixed-size sketch (rank error <= n / 10000)."""
    pct = F.percentile_approx("latency", [0.5, 0.95], SKETCH_ACCURACY)
    return placed(events).groupBy(window_start().alias("window_start")).agg(pct.alias("_p")).select(
        "window_start", F.col("_p")[0].alias("p50_latency"), F.col("_p")[1].alias("p95_latency")
    )


def window_metrics(events: DataFrame) -> DataFrame:
    """The five measures per window with exact percentiles; every window kept."""
    measures = window_measures(events)
    pct = window_percentiles_exact(events)
    return measures.join(pct, "window_start", "left").select(
        "window_start", "throughput", "p50_latency", "p95_latency", "hit_rate", "retry_rate"
    )


def window_metrics_by_type(events: DataFrame) -> DataFrame:
    """Measures per (window, raw query_type); a null type is its own group."""
    keyed = events.withColumn("_qt", F.coalesce(F.col("query_type"), F.lit("\u0000null")))
    measures = window_measures(keyed, ("_qt",))
    pct = window_percentiles_exact(keyed, probs=(0.95,), keys=("_qt",), names=("p95_latency",))
    return measures.join(pct, ["window_start", "_qt"], "left").select(
        "window_start",
        F.when(F.col("_qt") != "\u0000null", F.col("_qt")).alias("query_type"),
        "rows", "throughput", "hit_rate", "retry_rate", "p95_latency",
    )


def streaming_window_metrics(events: DataFrame) -> DataFrame:
    """The streaming form: one aggregate per window (no joins), with the
    percentile sketch in the state store, emitted when the window closes."""
    pct = F.percentile_approx("latency", [0.5, 0.95], SKETCH_ACCURACY)
    return events.groupBy(F.window("timestamp", WINDOW).alias("w")).agg(
        F.count_if(F.col("status") == "success").alias("throughput"),
        pct.alias("_p"),
        _rate(F.col("cache_status") == "hit").alias("hit_rate"),
        _rate(F.coalesce(F.col("retries") > 0, F.lit(False))).alias("retry_rate"),
    ).select(
        F.col("w.start").alias("window_start"), "throughput",
        F.col("_p")[0].alias("p50_latency"), F.col("_p")[1].alias("p95_latency"), "hit_rate", "retry_rate",
    )


def overall_percentiles_approx(events: DataFrame, probs=(0.5, 0.95, 0.99)) -> DataFrame:
    """p50, p95, p99 over all non-null latencies in one bounded-memory pass."""
    pct = F.percentile_approx("latency", list(probs), SKETCH_ACCURACY)
    return events.filter(F.col("latency").isNotNull()).agg(pct.alias("_p")).select(
        *[F.col("_p")[i].alias(f"p{int(round(p * 100))}_latency") for i, p in enumerate(probs)]
    )


def rejected_records(decoded: DataFrame) -> DataFrame:
    """Records that cannot be placed in a window: the timestamp came out null."""
    return decoded.filter(F.col("timestamp").isNull()).select("kafka_partition", "kafka_offset", "msg_value")
