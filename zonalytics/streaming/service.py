"""The live service: requests in, metrics of every minute out, until stopped.

Two chained streams.  The consumer answers requests and publishes a metric event
for every attempt; the second stream reads these events and keeps the metrics of
each minute in the index.

A retried attempt belongs to the minute of its request and can arrive long after
it, so a watermark would lose it.  Instead every batch adds partial counts for the
minutes it touches; a minute is indexed once it has closed, a minute after its
end, and again when a late attempt adds to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonalytics.functions.events import decode_metrics
from zonalytics.operators import windows as W
from zonalytics.sources import topics
from zonalytics.streaming.consumer import METRICS_TOPIC, RequestConsumer, start_consumer
from zonalytics.streaming.metrics import MetricsIndex

DELAY_S = 60


class ServiceMetrics:
    """Counts attempts by minute and latency; everything is stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, delay_s: int = DELAY_S):
        self.spark = spark
        self.root = root.rstrip("/")
        self.delay = F.make_dt_interval(secs=F.lit(delay_s))
        self.index = MetricsIndex(f"{self.root}/index")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        events = W.placed(decode_metrics(batch, "value"))
        counts = events.groupBy(W.window_start().alias("window_start"), "latency").agg(
            F.count(F.lit(1)).alias("events"), F.count_if(F.col("status") == "success").alias("successes"),
            F.count_if(F.col("cache_status") == "hit").alias("hits"), F.count_if(F.col("retries") > 0).alias("retried"),
            F.max("timestamp").alias("latest"))
        topics.publish(counts.select("*", F.lit(batch_id).alias("batch"), F.lit("counts").alias("topic")), self.root, batch_id, ["counts"])
        known = topics.read_published(self.spark, self.root, "counts").filter(F.col("batch") <= batch_id)
        closing = known.agg((F.max("latest") - self.delay).alias("now"), (F.max(F.when(F.col("batch") < batch_id, F.col("latest"))) - self.delay).alias("before")).first()
        if closing["now"] is None:
            return
        end = F.col("window_start") + F.make_dt_interval(mins=F.lit(1))
        news = F.max("batch") == batch_id
        if closing["before"] is not None:
            news |= F.max(end) > F.lit(closing["before"])
        touched = known.filter(end <= F.lit(closing["now"])).groupBy("window_start").agg(news.alias("news")).filter("news").select("window_start")
        self.index.write(self._measures(known.join(touched, "window_start", "left_semi")), batch_id)

    @staticmethod
    def _measures(counts: DataFrame) -> DataFrame:
        total = F.sum("events")
        percentile = lambda p: F.percentile("latency", F.lit(p), F.col("events"))
        return counts.groupBy("window_start").agg(
            F.sum("successes").alias("throughput"), percentile(0.5).alias("p50_latency"), percentile(0.95).alias("p95_latency"),
            (F.sum("hits") / total).alias("hit_rate"), (F.sum("retried") / total).alias("retry_rate"))


def start_service(spark: SparkSession, consumer: RequestConsumer, metrics: ServiceMetrics, requests: tuple[str, str | None],
                  checkpoint: str, **options) -> tuple[StreamingQuery, StreamingQuery]:
    """Starts both streams, which run until stopped and go on from ``checkpoint``
    when started again.  ``options`` are those of ``start_consumer``."""
    answering = start_consumer(spark, consumer, requests, f"{checkpoint}/requests", **options)
    events = topics.topic_glob(consumer.events_root, METRICS_TOPIC)
    topics.ensure_folder(spark, f"{consumer.events_root}/{METRICS_TOPIC}")
    counting = (spark.readStream.schema("value string").parquet(events).writeStream
                .option("checkpointLocation", f"{checkpoint}/metrics").foreachBatch(metrics.process).start())
    return answering, counting


def stop_when_drained(streams: tuple[StreamingQuery, StreamingQuery]) -> None:
    """Lets each stream take in everything there is, retries included, in the
    order of the chain, and stops it."""
    for query in streams:
        query.processAllAvailable()
        query.stop()
