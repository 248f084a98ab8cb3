"""The streaming metrics job and its sinks.

Metric records are decoded permissively, bounded by a one-minute watermark on
their event time and aggregated into one-minute windows in append mode, so
each window is emitted once, when it closes.  Windows go to the metrics index
with the window start as document id; the offsets and the open windows live
in the query's checkpoint folder, so a restarted job continues where it
stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonalytics.functions.events import decode_metrics
from zonalytics.operators import windows as W
from zonalytics.session import session_conf
from zonalytics.sources import topics

WATERMARK = "1 minute"
# State partitions of the windowed aggregate.  Its only key is the window, so
# a micro-batch touches a few groups however large it is; more partitions
# would only add empty state stores.
STATE_PARTITIONS = 4
INDEX_FIELDS = ("window_start", "throughput", "p50_latency", "p95_latency", "hit_rate", "retry_rate")


class MetricsIndex:
    """A document index keyed by window start, stored as batch folders.

    Each micro-batch is written once per batch id; reading takes, per window
    start, the fields of the last write, so replays overwrite rather than
    duplicate and new windows are appended without rewriting others.
    """

    def __init__(self, path: str, doc_id: str = "window_start"):
        self.path = path.rstrip("/")
        self.doc_id = doc_id

    def write(self, docs: DataFrame, batch_id: int) -> bool:
        return topics.publish(docs.withColumn("_seq", F.lit(int(batch_id))).withColumn("topic", F.lit("index")),
                              self.path, batch_id, ["index"])

    def read(self, spark: SparkSession) -> DataFrame:
        raw = topics.read_published(spark, self.path)
        fields = [c for c in raw.columns if c not in (self.doc_id, "_seq", "topic")]
        return raw.groupBy(self.doc_id).agg(F.max_by(F.struct(*fields), "_seq").alias("_d")).select(self.doc_id, "_d.*")


def decoded_metric_stream(raw: DataFrame) -> DataFrame:
    return decode_metrics(raw)


def windowed(decoded: DataFrame, delay: str = WATERMARK) -> DataFrame:
    """Per-minute measures of a metric stream, append-ready."""
    placed = decoded.filter(F.col("timestamp").isNotNull()).withWatermark("timestamp", delay)
    return W.streaming_window_metrics(placed)


def windowed_counts(decoded: DataFrame, delay: str = WATERMARK) -> DataFrame:
    """Rows per one-minute window under the watermark; late rows are dropped."""
    placed = decoded.filter(F.col("timestamp").isNotNull()).withWatermark("timestamp", delay)
    return placed.groupBy(F.window("timestamp", W.WINDOW).alias("w")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "rows"
    )


def run_window_metrics(
    spark: SparkSession,
    source: DataFrame,
    index: MetricsIndex,
    checkpoint: str,
    fmt: str = "index",
    es_options: dict | None = None,
) -> StreamingQuery:
    """Runs the metrics job over everything available in ``source`` and stops.

    ``fmt="es"`` writes to an Elasticsearch index through its connector with
    the window start as document id; otherwise the file-backed index is used.
    """
    out = windowed(decoded_metric_stream(source))
    writer = out.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if fmt == "es":
        writer = writer.format("es").option("es.mapping.id", "window_start")
        for k, v in (es_options or {}).items():
            writer = writer.option(k, v)
    else:
        writer = writer.foreachBatch(lambda df, batch_id: index.write(df, batch_id))
    with session_conf(spark, {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)}):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def run_to_files(stream: DataFrame, path: str, checkpoint: str, mode: str = "append") -> StreamingQuery:
    """Runs ``stream`` over what is available into a Parquet folder (exactly
    once through the sink's own log) and stops."""
    query = (stream.writeStream.format("parquet").outputMode(mode).option("path", path)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def late_rows(decoded: DataFrame, delay_s: int = 60) -> DataFrame:
    """Rows a stream in arrival order drops as late: their window ended at or
    before the largest event time of all earlier records minus ``delay_s``.

    The running maximum is distributed: a maximum per arrival minute, a prefix
    over those (one row per minute), and a running maximum inside each minute.
    """
    order = ["kafka_ts", "kafka_partition", "kafka_offset"]
    rows = decoded.withColumn("_minute", F.date_trunc("minute", "kafka_ts"))
    per_minute = rows.groupBy("_minute").agg(F.max("timestamp").alias("_mmax"))
    before = Window.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_minute.select("_minute", F.max("_mmax").over(before).alias("_prev"))
    inside = Window.partitionBy("_minute").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    seen = rows.withColumn("_local", F.max("timestamp").over(inside)).join(prefix, "_minute", "left")
    latest = F.greatest(F.col("_local"), F.col("_prev"))
    window_end = F.window("timestamp", W.WINDOW).end
    late = F.col("timestamp").isNotNull() & latest.isNotNull() & (
        window_end <= latest - F.make_dt_interval(secs=F.lit(delay_s))
    )
    return seen.filter(late).drop("_minute", "_local", "_prev")
