"""Batch jobs over the metrics topic's records (``metric_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonalytics.functions.events import decode_metrics
from zonalytics.operators import windows as W
from zonalytics.session import output_dir
from zonalytics.sources.storage import write_snapshot
from zonalytics.sources.tables import read_log


def decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_metrics(read_log(spark, tables_dir, "metric_log"))


def decode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decoded(spark, tables_dir).select(
        "kafka_partition", "kafka_offset", "timestamp", "query_type", "latency", "cache_status", "retries", "status"
    )


def tumbling_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.tumbling_counts(decoded(spark, tables_dir))


def success_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.window_measures(decoded(spark, tables_dir)).select("window_start", "throughput")


def hit_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.window_measures(decoded(spark, tables_dir)).select("window_start", "hit_rate")


def retry_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.window_measures(decoded(spark, tables_dir)).select("window_start", "retry_rate")


def latency_percentiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.window_percentiles_approx(decoded(spark, tables_dir))


def window_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.window_metrics(decoded(spark, tables_dir))


def window_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfills every window with exact percentiles and stores the table
    (a rerun writes a new snapshot that replaces it); returns it read back."""
    path = write_snapshot(window_metrics(spark, tables_dir), output_dir(spark, "window_metrics"))
    return spark.read.parquet(path)


def by_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.window_metrics_by_type(decoded(spark, tables_dir))


def overall_percentiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.overall_percentiles_approx(decoded(spark, tables_dir))


def rejected_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantines records with no usable timestamp and returns the stored rows."""
    log = read_log(spark, tables_dir, "metric_log")
    rejected = W.rejected_records(decode_metrics(log, keep_raw=True))
    path = write_snapshot(rejected, output_dir(spark, "metric_quarantine"))
    return spark.read.parquet(path)
