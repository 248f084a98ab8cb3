"""Streaming jobs over the request topics and the counter stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.functions.events import decode_counters
from zonalytics.functions.requests import decode_requests
from zonalytics.operators.counters import running_totals
from zonalytics.sources import topics
from zonalytics.sources.storage import latest_snapshot, write_batch_snapshot

COUNTER_SCHEMA = "received_at timestamp, sender string, body string"


def request_stream(spark: SparkSession, requests: tuple[str, str | None], retry_root: str | None = None,
                   fmt: str = "parquet", files_per_batch: int | None = None, kafka_options: dict | None = None) -> DataFrame:
    """The request topic and the retry topic as one stream, from the earliest offset."""
    from zonalytics.operators.attempts import RETRY_TOPIC

    locations = [requests]
    if retry_root is not None:
        locations.append((topics.topic_glob(retry_root, RETRY_TOPIC), None) if fmt != "kafka" else (RETRY_TOPIC, None))
    return topics.topic_stream(spark, locations, fmt=fmt, starting="earliest", files_per_batch=files_per_batch,
                               kafka_options=kafka_options)


class FirstCopies:
    """Keeps the first copy of each request id seen by a stream.

    Per micro-batch: the batch's first record per id by (kafka_ts,
    kafka_partition, kafka_offset) is kept unless the id was already seen;
    the seen ids live in a small table written once per batch id, pruned to
    ids first seen within ``horizon_s`` of the latest broker time (the
    watermark), so state stays bounded.  Records without an id pass through.
    """

    def __init__(self, spark: SparkSession, root: str, horizon_s: int = 600):
        self.spark = spark
        self.root = root.rstrip("/")
        self.horizon_s = horizon_s
        self.out = f"{self.root}/out"
        self.seen_root = f"{self.root}/seen"

    def _seen(self) -> DataFrame:
        path = latest_snapshot(self.spark, self.seen_root)
        if path is None:
            return self.spark.createDataFrame([], "request_id string, first_ts timestamp")
        return self.spark.read.parquet(path)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        decoded = decode_requests(batch).filter("decoded")
        order = F.struct("kafka_ts", "kafka_partition", "kafka_offset")
        firsts = (
            decoded.filter(F.col("request_id").isNotNull())
            .groupBy("request_id")
            .agg(F.min(order).alias("_f"))
            .select("request_id", "_f.kafka_partition", "_f.kafka_offset", F.col("_f.kafka_ts").alias("first_ts"))
        )
        seen = self._seen()
        fresh = firsts.join(seen.select("request_id"), "request_id", "left_anti")
        no_id = decoded.filter(F.col("request_id").isNull()).select("request_id", "kafka_partition", "kafka_offset")
        rows = fresh.select("request_id", "kafka_partition", "kafka_offset").unionByName(no_id)
        topics.publish(rows.withColumn("topic", F.lit("first")), self.out, batch_id, ["first"])
        both = seen.unionByName(fresh.select("request_id", "first_ts"))
        latest = both.agg(F.max("first_ts").alias("_w"))
        horizon = F.make_dt_interval(secs=F.lit(self.horizon_s))
        kept = both.join(F.broadcast(latest), how="inner").filter(F.col("first_ts") > F.col("_w") - horizon)
        write_batch_snapshot(kept.select("request_id", "first_ts"), self.seen_root, batch_id)

    def read(self) -> DataFrame:
        return topics.read_published(self.spark, self.out, "first").drop("topic")


def run_dedup(stream: DataFrame, dedup: FirstCopies, checkpoint: str):
    query = (stream.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(dedup.process).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def counter_stream(spark: SparkSession, location: str, glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Posted counter events (received_at, sender, body) read as a stream from the start."""
    topics.ensure_folder(spark, location)
    reader = spark.readStream.schema(COUNTER_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(location)


def totals_stream(raw_counters: DataFrame) -> DataFrame:
    """Both stages' counters kept current over all decoded posts (complete mode)."""
    return running_totals(decode_counters(raw_counters).filter("decoded"))


class TotalsTable:
    """Latest totals row per micro-batch; reading returns the newest batch's row."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, totals: DataFrame, batch_id: int) -> bool:
        return topics.publish(totals.withColumn("_seq", F.lit(int(batch_id))).withColumn("topic", F.lit("totals")),
                              self.path, batch_id, ["totals"])

    def read(self, spark: SparkSession) -> DataFrame:
        raw = topics.read_published(spark, self.path)
        latest = raw.agg(F.max("_seq").alias("_m"))
        return raw.join(F.broadcast(latest), F.col("_seq") == F.col("_m")).drop("_seq", "_m", "topic")


def run_totals(stream: DataFrame, table: TotalsTable, checkpoint: str):
    query = (totals_stream(stream).writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
             .foreachBatch(lambda df, batch_id: table.write(df, batch_id)).trigger(availableNow=True).start())
    query.awaitTermination()
    return query
