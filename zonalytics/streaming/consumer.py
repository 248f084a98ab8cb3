"""The request consumer as a stream.

Each micro-batch of the request and retry topics is handled as a set:

* records that are not envelopes or lack a type or zone are dead-lettered
  with a reason;
* invalid requests fail: the count is raised and the envelope goes back to
  the retry topic, or to the dead-letter topic at the third failed attempt;
* cacheable requests reuse a stored answer that is still valid (60 s from its
  write), decided per key in broker order (time, partition, offset) together
  with the stored results of earlier batches; misses are answered from the
  buildings' profile and upserted into the stored results.  Times in envelopes
  are set by clients and decide nothing;
* valid requests of another type get the error answer and neither use nor
  write stored answers.

Every attempt emits one metric event, with the time its batch took to answer or
fail it, and its counter events.  All outputs are published once per batch id,
so a replayed batch adds nothing, and the query's checkpoint keeps offsets, so a
restart neither loses nor repeats.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonalytics.functions import json as J
from zonalytics.functions.requests import ANSWERED_TYPES, UNKNOWN_TYPE_ERROR, dead_letter_reason, decode_requests, with_request_key
from zonalytics.operators import attempts as AT
from zonalytics.operators import reuse as R
from zonalytics.operators.answers import answer_json, answer_requests
from zonalytics.operators.zone_queries import confidence_profile
from zonalytics.session import cut_lineage
from zonalytics.sources import topics
from zonalytics.sources.storage import latest_snapshot, write_batch_snapshot
from zonalytics.streaming.requests import request_stream

METRICS_TOPIC = "metrics-topic"
COUNTERS_TOPIC = "counters"
OUTPUT_COLUMNS = ("kafka_partition", "kafka_offset", "request_id", "request_key", "cache_status", "outcome", "attempts", "answer")
RESULT_SCHEMA = "request_key string, computed_at timestamp, expires_at timestamp, answer string"
# What answering a request takes; the texts of its record are only needed for failures.
ANSWER_INPUT = ("kafka_partition", "kafka_offset", "kafka_ts", "origin_partition", "origin_offset", "attempt_ts", "request_id", "request_key",
                "retry_count", "query_type", "zone_id", "zone_b_text", "conf_value", "bins_value", "valid")


class RequestConsumer:
    """Answers micro-batches of requests; outputs live under ``root``.

    With ``kafka``, the broker's options, retries, dead letters and events go to
    their topics on the broker too.
    """

    def __init__(self, spark: SparkSession, members: DataFrame, zones: DataFrame, root: str,
                 ttl_s: int = R.DEFAULT_TTL_S, retention_s: int = 600, kafka: dict | None = None):
        self.spark = spark
        self.retention_s = retention_s
        self.root = root.rstrip("/")
        self.ttl_s = ttl_s
        self.kafka = kafka
        self.zones = zones
        self.profile = cut_lineage(confidence_profile(members))
        self.answers_root = f"{self.root}/answers"
        self.topics_root = f"{self.root}/topics"
        self.events_root = f"{self.root}/events"
        self.results_root = f"{self.root}/results"

    # -- stored results -------------------------------------------------
    def _stored(self) -> DataFrame:
        path = latest_snapshot(self.spark, self.results_root)
        if path is None:
            # With the limit Spark knows that there are none, and plans no joins with them.
            return self.spark.createDataFrame([], RESULT_SCHEMA).limit(0)
        return self.spark.read.parquet(path)

    def _store(self, merged: DataFrame, batch_id: int) -> None:
        write_batch_snapshot(merged, self.results_root, batch_id)

    # -- one micro-batch ------------------------------------------------
    def process(self, batch: DataFrame, batch_id: int) -> None:
        origin = J.parse(F.col("msg_value"))
        exact = lambda name: F.get_json_object("msg_value", f"$.origin.{name}").try_cast("bigint")
        decoded = with_request_key(dead_letter_reason(decode_requests(batch, keep_raw=True)))
        # A record's own text is kept where it goes to the dead letters as it came.
        d = decoded.select(
            *[c for c in decoded.columns if c not in ("msg_value", "conf_text", "bins_text")],
            F.when(~_is_named(), F.col("msg_value")).alias("msg_value"),
            F.coalesce(J.integer(origin, "$.origin.partition"), F.col("kafka_partition")).alias("origin_partition"),
            F.coalesce(exact("offset"), F.col("kafka_offset")).alias("origin_offset"),
            F.coalesce(F.timestamp_micros(exact("micros")), F.col("kafka_ts")).alias("attempt_ts"),
        ).persist()
        try:
            self._process(d, batch_id)
        finally:
            d.unpersist()

    def _process(self, d: DataFrame, batch_id: int) -> None:
        picked_up = time.monotonic()
        named = _is_named()
        valid, t = F.col("valid"), F.col("query_type")
        is_cacheable = named & valid & t.isin(*ANSWERED_TYPES)
        is_direct = named & valid & ~t.isin(*ANSWERED_TYPES)
        is_failed = named & ~valid
        # One pass over the (persisted) batch decides which paths have work.
        sizes = d.agg(F.count_if(is_cacheable).alias("c"), F.count_if(is_direct).alias("d"),
                      F.count_if(is_failed).alias("f"), F.count_if(~named).alias("u")).first()
        count = F.coalesce(F.col("retry_count"), F.lit(0))
        outputs, attempts, routed = [], [], []

        if sizes["f"] or sizes["u"]:
            failed = d.filter(is_failed).withColumn("new_count", count + 1)
            routed.append(failed.select(
                F.when(F.col("new_count") < AT.MAX_ATTEMPTS, F.lit(AT.RETRY_TOPIC)).otherwise(F.lit(AT.DLQ_TOPIC)).alias("topic"),
                F.col("origin_partition").alias("kafka_partition"),
                (F.col("origin_offset") * 4 + F.col("new_count")).alias("kafka_offset"),
                F.current_timestamp().alias("kafka_ts"),
                self._envelope(F.col("new_count"), F.col("problem")).alias("msg_value"),
            ))
            routed.append(d.filter(~named).select(
                F.lit(AT.DLQ_TOPIC).alias("topic"), "kafka_partition", "kafka_offset", "kafka_ts",
                F.to_json(F.struct(F.col("msg_value").alias("raw"), F.col("reason").alias("reason"))).alias("msg_value"),
            ))
            outputs.append(failed.filter(F.col("new_count") >= AT.MAX_ATTEMPTS).select(
                "origin_partition", "origin_offset", "request_id", "request_key", F.lit("miss").alias("cache_status"),
                F.lit("dead_letter").alias("outcome"), F.col("new_count").alias("attempts"),
                F.lit(None).cast("string").alias("answer")))
            attempts.append(failed.select("request_id", "query_type", "retry_count", "attempt_ts",
                                          F.lit(False).alias("cache_hit"), F.lit(False).alias("backend_ok")))

        merged = None
        if sizes["c"]:
            cacheable = d.filter(is_cacheable).select(*ANSWER_INPUT)
            stored = self._stored()
            marked = cut_lineage(self._marks(cacheable, stored), partition_by="cache_status")
            misses = marked.filter(F.col("cache_status") == "miss")
            computed = answer_requests(misses.drop("cache_status", "reused_from"), None, self.zones, profile=self.profile)
            computed = cut_lineage(computed.select("request_key", "kafka_partition", "kafka_offset", "kafka_ts",
                                                   answer_json(computed).alias("answer")))
            new_results = computed.select(
                "request_key", F.col("kafka_ts").alias("computed_at"),
                (F.col("kafka_ts") + F.make_dt_interval(secs=F.lit(self.ttl_s))).alias("expires_at"), "answer",
            )
            merged = self._prune(R.upsert_results(stored, new_results), d)
            # A hit takes its key's answer from a miss of this batch or, failing
            # that, from the stored results as read before this batch.
            batch_answer = computed.groupBy("request_key").agg(F.max("answer").alias("_batch"))
            prior = stored.select("request_key", F.col("answer").alias("_stored"))
            cached = (marked.join(computed.select("kafka_partition", "kafka_offset", "answer"), ["kafka_partition", "kafka_offset"], "left")
                      .join(batch_answer, "request_key", "left")
                      .join(prior, "request_key", "left")
                      .withColumn("answer", F.coalesce("answer", "_batch", "_stored")))
            outputs.append(cached.select("origin_partition", "origin_offset", "request_id", "request_key", "cache_status",
                                         F.lit("answered").alias("outcome"), (count + 1).alias("attempts"), "answer"))
            attempts.append(cached.select("request_id", "query_type", "retry_count", "attempt_ts",
                                          (F.col("cache_status") == "hit").alias("cache_hit"), F.lit(True).alias("backend_ok")))

        if sizes["d"]:
            direct = d.filter(is_direct)
            answered = answer_requests(direct, None, self.zones, profile=self.profile)
            answered = answered.select("kafka_partition", "kafka_offset", answer_json(answered).alias("answer")).join(
                direct, ["kafka_partition", "kafka_offset"])
            outputs.append(answered.select("origin_partition", "origin_offset", "request_id", "request_key",
                                           F.lit("miss").alias("cache_status"), F.lit("answered").alias("outcome"),
                                           (count + 1).alias("attempts"), "answer"))
            attempts.append(direct.select("request_id", "query_type", "retry_count", "attempt_ts",
                                          F.lit(False).alias("cache_hit"), F.lit(True).alias("backend_ok")))

        if routed:
            self._publish(_union(routed), "msg_value", self.topics_root, batch_id, [AT.RETRY_TOPIC, AT.DLQ_TOPIC])
        if outputs:
            out = _union(outputs).select(
                F.col("origin_partition").alias("kafka_partition"), F.col("origin_offset").alias("kafka_offset"),
                "request_id", "request_key", "cache_status", "outcome", F.col("attempts").cast("int"), "answer",
                F.lit("answers").alias("topic"))
            topics.publish(out, self.answers_root, batch_id, ["answers"])
        if attempts:
            # The attempts of a batch are done together, once their answers are written.
            # Both topics are written from them.
            att = (_union(attempts).withColumn("retry_count", F.coalesce("retry_count", F.lit(0)))
                   .withColumn("latency_s", F.lit(time.monotonic() - picked_up))).persist()
            metric_rows = AT.metric_events(att).select(F.lit(METRICS_TOPIC).alias("topic"), AT.metric_json().alias("value"))
            counter_rows = AT.counter_events(att).select(
                F.lit(COUNTERS_TOPIC).alias("topic"),
                F.to_json(F.struct(F.col("event").alias("evento"), F.col("latency_s").alias("latencia"))).alias("value"),
            )
            try:
                self._publish(metric_rows.unionByName(counter_rows), "value", self.events_root, batch_id, [METRICS_TOPIC, COUNTERS_TOPIC])
            finally:
                att.unpersist()
        # Last, as a replayed batch must find the results as they were.
        if merged is not None:
            self._store(merged, batch_id)

    def _publish(self, rows: DataFrame, value: str, root: str, batch_id: int, names: list[str]) -> None:
        topics.publish(rows, root, batch_id, names)
        if self.kafka:
            topics.send_published(self.spark, root, batch_id, names, value, self.kafka)

    def _prune(self, results: DataFrame, batch: DataFrame) -> DataFrame:
        """Drops results expired well before the broker time of the batch's
        first new request; they can no longer serve a request arriving in time
        order, so the table stays as large as the set of recently requested
        keys.  Envelope times decide nothing, as clients set them, nor do
        retries, whose broker time is that of their return."""
        is_new = F.coalesce("retry_count", F.lit(0)) == 0
        newest = batch.agg(F.min(F.when(is_new, F.col("kafka_ts"))).alias("_newest"))
        slack = F.make_dt_interval(secs=F.lit(self.retention_s))
        return results.join(F.broadcast(newest), how="inner").filter(
            F.col("_newest").isNull() | (F.col("expires_at") > F.col("_newest") - slack)).drop("_newest")

    def _marks(self, cacheable: DataFrame, stored: DataFrame) -> DataFrame:
        """Hit or miss per cacheable row, seeded with the stored results'
        latest write per key so reuse continues across batches."""
        keys = cacheable.select("request_key").distinct()
        seeds = stored.join(keys, "request_key").select(
            "request_key", F.lit(-1).alias("kafka_partition"), F.lit(-1).cast("bigint").alias("kafka_offset"), F.col("computed_at").alias("ts"),
        )
        timeline = cacheable.select("request_key", "kafka_partition", "kafka_offset", F.col("kafka_ts").alias("ts")).unionByName(seeds)
        # Ids would come before partitions in the order.
        timeline = timeline.withColumn("request_id", F.lit(None).cast("string"))
        marks = R.reuse_marks(timeline, [self.ttl_s]).filter(F.col("kafka_offset") >= 0)
        return cacheable.join(marks.select("kafka_partition", "kafka_offset", "cache_status", "reused_from"),
                              ["kafka_partition", "kafka_offset"])

    @staticmethod
    def _envelope(new_count, problem):
        params = F.struct(*[F.col(p).alias(p) for p in ("tipo", "zona", "conf", "zona_b", "bins")])
        origin = F.struct(F.col("origin_partition").alias("partition"), F.col("origin_offset").alias("offset"),
                          F.unix_micros("attempt_ts").alias("micros"))
        seconds = F.unix_micros("ts").cast("double") / F.lit(1_000_000.0)
        return F.to_json(F.struct(
            F.col("request_id").alias("id"), seconds.alias("timestamp"), new_count.alias("retry_count"),
            params.alias("params"), origin.alias("origin"), problem.alias("error"),
        ))

    # -- reading back ---------------------------------------------------
    def answers(self) -> DataFrame:
        return topics.read_published(self.spark, self.answers_root, "answers").select(*OUTPUT_COLUMNS)


def _is_named() -> Column:
    """Whether a record is an envelope that names a type and a zone."""
    return F.col("decoded") & F.col("tipo").isNotNull() & F.col("zona").isNotNull()


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def start_consumer(spark: SparkSession, consumer: RequestConsumer, requests: tuple[str, str | None], checkpoint: str,
                   fmt: str = "parquet", files_per_batch: int | None = None, kafka_options: dict | None = None,
                   **trigger) -> StreamingQuery:
    """Starts the consumer; ``trigger`` as for a stream writer, without it batch
    follows batch until the query is stopped.

    ``files_per_batch``, or ``maxOffsetsPerTrigger`` in ``kafka_options``, bounds
    a micro-batch, so a first start does not take the whole topic at once.
    """
    stream = request_stream(spark, requests, retry_root=consumer.topics_root, fmt=fmt, files_per_batch=files_per_batch,
                            kafka_options=kafka_options)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(consumer.process)
    return (writer.trigger(**trigger) if trigger else writer).start()


def run_consumer(spark: SparkSession, consumer: RequestConsumer, requests: tuple[str, str | None], checkpoint: str,
                 fmt: str = "parquet", files_per_batch: int | None = None) -> None:
    """Runs the consumer until the request and retry topics are drained.

    Requeued requests land in the retry topic after a run has fixed its end
    offsets, so the job is started again from its checkpoint until a run
    reads nothing new.
    """
    while True:
        query = start_consumer(spark, consumer, requests, checkpoint, fmt, files_per_batch, availableNow=True)
        query.awaitTermination()
        if sum(p["numInputRows"] for p in query.recentProgress) == 0:
            return
