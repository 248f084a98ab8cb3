"""Jobs over the consumer's ``attempt_log`` (and ``request_log`` where requests
are matched to their attempts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.functions.requests import decode_requests, with_request_key
from zonalytics.operators import attempts as AT
from zonalytics.operators import counters as C
from zonalytics.operators import windows as W
from zonalytics.operators.answers import ANSWER_COLUMNS, answer_requests
from zonalytics.operators.quantiles import exact_percentiles
from zonalytics.plans.zones import catalog, members
from zonalytics.session import cut_lineage, output_dir
from zonalytics.sources.storage import write_snapshot
from zonalytics.sources.tables import read_log, read_table


def attempt_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "attempt_log")


def outcome_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AT.attempt_outcomes(attempt_log(spark, tables_dir))


def route_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AT.retry_dlq_route(attempt_log(spark, tables_dir))


def metric_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AT.metric_events(attempt_log(spark, tables_dir))


def counter_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AT.counter_events(attempt_log(spark, tables_dir))


def chain_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AT.retry_chains(attempt_log(spark, tables_dir))


def dead_letter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AT.dead_letters(attempt_log(spark, tables_dir))


def _decoded_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_requests(read_log(spark, tables_dir, "request_log")).filter("decoded")


def queue_delay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AT.queue_delay(_decoded_requests(spark, tables_dir), attempt_log(spark, tables_dir))


def unanswered_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AT.unanswered(_decoded_requests(spark, tables_dir), attempt_log(spark, tables_dir))


def percentiles_by_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact interpolated p50/p95 of success latency per raw query type."""
    att = attempt_log(spark, tables_dir)
    ok = att.filter(AT.outcome().isin(*AT.SUCCESS_OUTCOMES)).select(
        F.coalesce(F.col("query_type"), F.lit("\u0000null")).alias("_qt"),
        F.coalesce(F.col("latency_s"), F.lit(0.0)).alias("latency_s"),
    )
    pct = exact_percentiles(ok, ["_qt"], "latency_s", [0.5, 0.95], names=["p50_s", "p95_s"])
    return pct.select(
        F.when(F.col("_qt") != "\u0000null", F.col("_qt")).alias("query_type"),
        F.col("n").alias("successes"), "p50_s", "p95_s",
    )


def run_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine-field run report from the counter events the attempts emit."""
    return C.run_summary(AT.counter_events(attempt_log(spark, tables_dir)))


def window_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute metrics from the metric events the attempts emit."""
    return W.window_metrics(AT.metric_events(attempt_log(spark, tables_dir)))


def latency_by_outcome_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts and exact interpolated p50/p95 latency per (raw query type,
    outcome): shows whether failures are slow (timeouts) or fast (rejected
    parameters), which the run report's success-only percentiles hide.
    Attempts without a latency count in ``attempts`` but not in the
    percentiles."""
    att = attempt_log(spark, tables_dir).select(
        F.coalesce(F.col("query_type"), F.lit("\u0000null")).alias("_qt"), AT.outcome().alias("outcome"), "latency_s"
    )
    counts = att.groupBy("_qt", "outcome").agg(F.count(F.lit(1)).alias("attempts"))
    pct = exact_percentiles(att, ["_qt", "outcome"], "latency_s", [0.5, 0.95], names=["p50_s", "p95_s"]).drop("n")
    return counts.join(pct, ["_qt", "outcome"], "left").select(
        F.when(F.col("_qt") != "\u0000null", F.col("_qt")).alias("query_type"), "outcome", "attempts", "p50_s", "p95_s"
    )


def recovery_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AT.recovery_rate(attempt_log(spark, tables_dir))


def outage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AT.outages(attempt_log(spark, tables_dir))


def load_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AT.load_profile(attempt_log(spark, tables_dir))


def service_level_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AT.service_levels(_decoded_requests(spark, tables_dir), attempt_log(spark, tables_dir))


def replay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replays dead-lettered requests that no other delivery answered, once each.

    Stores the answers, and the requests that can never be answered as dead
    letters with the reason; returns both, the latter marked as failed."""
    log = attempt_log(spark, tables_dir)
    answered = log.filter(AT.outcome().isin(*AT.SUCCESS_OUTCOMES) & F.col("request_id").isNotNull()).select("request_id").distinct()
    letters = AT.dead_letters(log).join(answered, "request_id", "left_anti").select("request_id", *AT.PARAM_COLUMNS).distinct()
    requests = cut_lineage(with_request_key(AT.as_requests(letters)), "replayed_requests")
    results = answer_requests(requests, members(spark, tables_dir), catalog(spark, tables_dir))
    unnamed = requests.filter("query_type is null or zone_id is null").withColumn("failed", F.lit(True))
    both = results.unionByName(unnamed, allowMissingColumns=True)
    columns = ["request_id", "query_type", "zone_id", "conf", F.col("zona_b").alias("zone_b"), "bins", "request_key", "failed", *ANSWER_COLUMNS]
    path = write_snapshot(both.select(*columns, "problem"), output_dir(spark, "replayed_requests"))
    replayed = spark.read.parquet(path)
    write_snapshot(replayed.filter("failed").select("request_id", *AT.PARAM_COLUMNS, F.col("problem").alias("reason")), output_dir(spark, "unanswerable_requests"))
    return replayed.drop("problem")
