"""Stream jobs whose topics are tables of a tables folder.

A logged topic table (``request_log``, ``counter_log``) is read as a
file-backed topic from its earliest record.  Each run gets fresh checkpoint
and output folders under the shared folder; the returned DataFrame reads the
sink's committed output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.functions.events import decode_metrics
from zonalytics.operators import attempts as AT
from zonalytics.session import new_run_dir
from zonalytics.sources import topics
from zonalytics.sources.storage import is_folder
from zonalytics.sources.tables import read_log, read_table, table_path
from zonalytics.streaming import metrics as SM
from zonalytics.streaming import requests as SR


def _table_topic(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """Where a stream finds the files of a table, which is one file or a folder of
    them: a folder and, if it holds other tables too, the file's name."""
    path = table_path(tables_dir, name)
    return (path, None) if is_folder(spark, path) else (tables_dir.rstrip("/"), f"{name}.parquet")


def request_source_job(spark: SparkSession, tables_dir: str, run_dir: str | None = None, retry_root: str | None = None) -> DataFrame:
    """Every record of the request topic and the retry topic, exactly once, read
    from the earliest offset.

    A job started again with the same ``run_dir`` resumes from its checkpoint.
    ``retry_root`` is where the request consumer publishes (its ``topics_root``);
    without one there are no retries.
    """
    run = run_dir or new_run_dir(spark, "request_source")
    stream = SR.request_stream(spark, _table_topic(spark, tables_dir, "request_log"), retry_root=retry_root or f"{run}/retries")
    SM.run_to_files(stream, f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out")


def request_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request stream without redelivered copies, state bounded by a
    10-minute watermark on broker time."""
    run = new_run_dir(spark, "request_dedup")
    stream = SR.request_stream(spark, _table_topic(spark, tables_dir, "request_log"))
    dedup = SR.FirstCopies(spark, run)
    SR.run_dedup(stream, dedup, f"{run}/checkpoint")
    return dedup.read()


def running_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both stages' counters over the counter stream since its start."""
    run = new_run_dir(spark, "running_totals")
    table = SR.TotalsTable(f"{run}/totals")
    folder, glob = _table_topic(spark, tables_dir, "counter_log")
    SR.run_totals(SR.counter_stream(spark, folder, glob), table, f"{run}/checkpoint")
    return table.read(spark)


def late_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric records a stream in arrival order drops as too late."""
    decoded = decode_metrics(read_log(spark, tables_dir, "metric_log"), keep_raw=True)
    return SM.late_rows(decoded).select("kafka_partition", "kafka_offset", "kafka_ts", "timestamp", "msg_value")


def metric_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric events of the attempt log as JSON text for the metrics topic."""
    return AT.metric_events(read_table(spark, tables_dir, "attempt_log")).select(AT.metric_json().alias("value"))


def topic_sink_job(spark: SparkSession, tables_dir: str, batch_id: int = 0) -> DataFrame:
    """Publishes routed failures as envelopes to their retry or dead-letter
    topic (once per batch id) and returns the published records."""
    run = new_run_dir(spark, "routed")
    routed = AT.retry_dlq_route(read_table(spark, tables_dir, "attempt_log"))
    topics.publish(AT.routed_envelopes(routed), run, batch_id, [AT.RETRY_TOPIC, AT.DLQ_TOPIC])
    return topics.read_published(spark, run).select("topic", "value")


def answer_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request consumer over the request topic until every request is
    answered or dead-lettered; the answers table read back."""
    from zonalytics.plans.zones import catalog, members
    from zonalytics.streaming.consumer import RequestConsumer, run_consumer

    run = new_run_dir(spark, "consumer")
    consumer = RequestConsumer(spark, members(spark, tables_dir), catalog(spark, tables_dir), run)
    run_consumer(spark, consumer, _table_topic(spark, tables_dir, "request_log"), f"{run}/checkpoint")
    return consumer.answers()


def retry_rounds_job(spark: SparkSession, tables_dir: str, max_attempts: int = AT.MAX_ATTEMPTS) -> DataFrame:
    """Re-runs failed requests round after round until each is answered or
    dead-lettered.  Each round's failures are written where the next round
    reads them; a request fails exactly when its parameters are invalid."""
    from zonalytics.functions.requests import prepared_requests

    run = new_run_dir(spark, "retry_rounds")
    prep = prepared_requests(read_log(spark, tables_dir, "request_log"))
    pending = prep.filter(F.col("query_type").isNotNull() & F.col("zone_id").isNotNull()).select(
        "kafka_partition", "kafka_offset", "request_id", "valid", F.lit(0).alias("retry_count")
    )
    pending.write.parquet(f"{run}/round-1")
    for r in range(1, max_attempts + 1):
        current = spark.read.parquet(f"{run}/round-{r}")
        attempts = F.col("retry_count") + 1
        done = current.filter("valid").select("kafka_partition", "kafka_offset", "request_id", attempts.cast("int").alias("attempts"),
                                             F.lit("answered").alias("final"))
        failed = current.filter(~F.col("valid")).withColumn("retry_count", attempts)
        dead = failed.filter(F.col("retry_count") >= max_attempts).select(
            "kafka_partition", "kafka_offset", "request_id", F.col("retry_count").cast("int").alias("attempts"),
            F.lit("dead_letter").alias("final"))
        done.unionByName(dead).write.parquet(f"{run}/final/round-{r}")
        again = failed.filter(F.col("retry_count") < max_attempts)
        again.write.parquet(f"{run}/round-{r + 1}")
        if spark.read.parquet(f"{run}/round-{r + 1}").limit(1).count() == 0:
            break
    return spark.read.parquet(f"{run}/final/round-*")


def live_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole service over the request topic until it is drained: requests
    answered or dead-lettered, every attempt's event counted, and the metrics of
    each closed minute read back from the index."""
    from zonalytics.plans.zones import catalog, members
    from zonalytics.streaming.consumer import RequestConsumer
    from zonalytics.streaming.service import ServiceMetrics, start_service, stop_when_drained

    run = new_run_dir(spark, "service")
    consumer = RequestConsumer(spark, members(spark, tables_dir), catalog(spark, tables_dir), f"{run}/consumer")
    metrics = ServiceMetrics(spark, f"{run}/metrics")
    stop_when_drained(start_service(spark, consumer, metrics, _table_topic(spark, tables_dir, "request_log"), f"{run}/checkpoint"))
    return metrics.index.read(spark)


def reuse_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit or miss of every answerable request as the stream decides it, by broker
    time, with its keys in Spark's state store."""
    from zonalytics.functions.requests import ANSWERED_TYPES, prepared_requests
    from zonalytics.streaming.reuse import reuse_stream

    run = new_run_dir(spark, "reuse_stream")
    requests = prepared_requests(SR.request_stream(spark, _table_topic(spark, tables_dir, "request_log")))
    marks = reuse_stream(requests.filter(F.col("valid") & F.col("query_type").isin(*ANSWERED_TYPES)))
    SM.run_to_files(marks, f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out")
