"""Processing attempts of the request consumer.

An attempt either finds a stored answer (hit), computes one (miss, or
recovery when the request was retried before), or fails.  A failure raises
the request's count; below the limit it goes back to the retry topic, at the
limit to the dead-letter topic.  Every attempt emits one metric event and
one or two counter events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonalytics.functions.requests import normalize_requests
from zonalytics.operators.quantiles import exact_percentiles

# At most this many attempts per request; the count is raised before the test.
MAX_ATTEMPTS = 3
RETRY_TOPIC = "reintentos_topic"
DLQ_TOPIC = "dlq_topic"
SUCCESS_OUTCOMES = ("hit", "miss", "recovery")
PARAM_COLUMNS = ("query_type", "zone_id", "conf", "zone_b", "bins")


def failed(cache_hit: Column | None = None, backend_ok: Column | None = None) -> Column:
    """A miss whose computation did not succeed (backend false or unknown)."""
    cache_hit = F.col("cache_hit") if cache_hit is None else cache_hit
    backend_ok = F.col("backend_ok") if backend_ok is None else backend_ok
    return ~F.coalesce(cache_hit, F.lit(False)) & ~F.coalesce(backend_ok, F.lit(False))


def outcome(cache_hit: Column | None = None, backend_ok: Column | None = None, retry_count: Column | None = None) -> Column:
    """hit, miss, recovery, retry or dlq; a retried request found stored is a plain hit."""
    cache_hit = F.col("cache_hit") if cache_hit is None else cache_hit
    backend_ok = F.col("backend_ok") if backend_ok is None else backend_ok
    retry_count = F.col("retry_count") if retry_count is None else retry_count
    hit = F.coalesce(cache_hit, F.lit(False))
    ok = F.coalesce(backend_ok, F.lit(False))
    return (
        F.when(hit, F.lit("hit"))
        .when(ok & (retry_count == 0), F.lit("miss"))
        .when(ok & (retry_count > 0), F.lit("recovery"))
        .when(retry_count + 1 < MAX_ATTEMPTS, F.lit("retry"))
        .otherwise(F.lit("dlq"))
    )


def attempt_outcomes(attempts: DataFrame) -> DataFrame:
    return attempts.select("request_id", "attempt_ts", "retry_count", outcome().alias("outcome"))


def retry_dlq_route(attempts: DataFrame) -> DataFrame:
    """Failed attempts with the raised count and the topic they go to."""
    raised = F.col("retry_count") + 1
    return attempts.filter(failed()).select(
        "request_id",
        raised.alias("retry_count"),
        F.when(raised < MAX_ATTEMPTS, F.lit(RETRY_TOPIC)).otherwise(F.lit(DLQ_TOPIC)).alias("topic"),
        *PARAM_COLUMNS,
    )


def metric_events(attempts: DataFrame) -> DataFrame:
    """One metric event per attempt; latency in milliseconds.  A failure
    reports the raised count, so even a first failure has retries 1."""
    bad = failed()
    hit = F.coalesce(F.col("cache_hit"), F.lit(False))
    return attempts.select(
        F.col("attempt_ts").alias("timestamp"),
        F.col("query_type"),
        (F.col("latency_s") * F.lit(1000.0)).alias("latency"),
        F.when(hit & ~bad, F.lit("hit")).otherwise(F.lit("miss")).alias("cache_status"),
        F.when(bad, F.col("retry_count") + 1).otherwise(F.col("retry_count")).cast("int").alias("retries"),
        F.when(bad, F.lit("error")).otherwise(F.lit("success")).alias("status"),
    )


def counter_events(attempts: DataFrame) -> DataFrame:
    """Counter events per attempt: the outcome's name for a success, or
    ``falla_temporal`` then ``retry``/``dlq`` for a failure (no latency)."""
    o = outcome()
    success = o.isin(*SUCCESS_OUTCOMES)
    events = F.when(success, F.array(F.struct(o.alias("event"), F.col("latency_s").alias("latency_s")))).otherwise(
        F.array(
            F.struct(F.lit("falla_temporal").alias("event"), F.lit(None).cast("double").alias("latency_s")),
            F.struct(o.alias("event"), F.lit(None).cast("double").alias("latency_s")),
        )
    )
    return attempts.select("request_id", "attempt_ts", F.explode(events).alias("e")).select(
        "request_id", "attempt_ts", "e.event", "e.latency_s"
    )


def distinct_lines(attempts: DataFrame, by: str = "request_id") -> DataFrame:
    """Attempt log with exact repeated lines once.  Partitioning by ``by`` lets
    a following aggregate on the same key reuse this single shuffle."""
    return attempts.repartition(by).dropDuplicates()


def retry_chains(attempts: DataFrame) -> DataFrame:
    """Per request id: attempts, first and last time, highest count, whether it
    was answered or dead-lettered, and the outcome of its latest attempt."""
    lines = distinct_lines(attempts.filter(F.col("request_id").isNotNull())).withColumn("outcome", outcome())
    return lines.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min("attempt_ts").alias("first_ts"),
        F.max("attempt_ts").alias("last_ts"),
        F.max("retry_count").alias("max_retry"),
        F.max(F.col("outcome").isin(*SUCCESS_OUTCOMES)).alias("answered"),
        F.max(F.col("outcome") == "dlq").alias("dead_lettered"),
        F.max(F.struct("attempt_ts", "retry_count", "outcome")).alias("_last"),
    ).select("request_id", "attempts", "first_ts", "last_ts", "max_retry", "answered", "dead_lettered",
             F.col("_last.outcome").alias("final"))


def dead_letters(attempts: DataFrame) -> DataFrame:
    """Attempts that exhausted the request's tries, with its parameters."""
    return (
        attempts.dropDuplicates()
        .filter(outcome() == "dlq")
        .select("request_id", F.col("attempt_ts").alias("dlq_ts"), (F.col("retry_count") + 1).alias("retry_count"),
                *PARAM_COLUMNS)
    )


def queue_delay(decoded: DataFrame, attempts: DataFrame) -> DataFrame:
    """Seconds from a request's envelope time to its first pick-up."""
    sent = decoded.filter(F.col("request_id").isNotNull() & F.col("ts").isNotNull()).groupBy("request_id").agg(
        F.min("ts").alias("sent_ts")
    )
    first = attempts.filter((F.col("retry_count") == 0) & F.col("request_id").isNotNull()).groupBy("request_id").agg(
        F.min("attempt_ts").alias("first_attempt_ts")
    )
    delay = (F.unix_micros("first_attempt_ts") - F.unix_micros("sent_ts")).cast("double") / F.lit(1_000_000.0)
    return sent.join(first, "request_id").select("request_id", "sent_ts", "first_attempt_ts", delay.alias("queue_delay_s"))


def unanswered(decoded: DataFrame, attempts: DataFrame) -> DataFrame:
    """Sent requests with no answered or dead-lettered attempt yet."""
    sent = decoded.filter(F.col("request_id").isNotNull()).groupBy("request_id").agg(
        F.min("kafka_ts").alias("first_kafka_ts")
    )
    tried = (
        distinct_lines(attempts.filter(F.col("request_id").isNotNull()))
        .withColumn("_done", outcome().isin(*SUCCESS_OUTCOMES, "dlq"))
        .groupBy("request_id")
        .agg(F.count(F.lit(1)).alias("attempts"), F.max("_done").alias("_done"))
    )
    return (
        sent.join(tried, "request_id", "left")
        .filter(~F.coalesce(F.col("_done"), F.lit(False)))
        .select("request_id", "first_kafka_ts", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"))
    )


def retry_union(new: DataFrame, retried: DataFrame) -> DataFrame:
    """New and retried requests as one input; nothing is removed."""
    return new.select("request_id", "retry_count", F.lit("new").alias("source")).unionByName(
        retried.select("request_id", "retry_count", F.lit("retry").alias("source"))
    )


def metric_json() -> Column:
    """A metric event row as JSON text: non-null fields only, the timestamp as
    ISO-8601 UTC text, latency a number and retries an integer."""
    fields = ("timestamp", "query_type", "latency", "cache_status", "retries", "status")
    return F.to_json(
        F.struct(*[F.col(c) for c in fields]),
        {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC", "ignoreNullFields": "true"},
    )


def routed_envelopes(routed: DataFrame) -> DataFrame:
    """Routed rows as topic records: the envelope {id, retry_count, params}
    with absent params left out."""
    params = F.struct(
        F.col("query_type").alias("tipo"), F.col("zone_id").alias("zona"), F.col("conf").alias("conf"),
        F.col("zone_b").alias("zona_b"), F.col("bins").alias("bins"),
    )
    envelope = F.struct(F.col("request_id").alias("id"), F.col("retry_count").alias("retry_count"), params.alias("params"))
    return routed.select("topic", F.to_json(envelope, {"ignoreNullFields": "true"}).alias("value"))


def as_requests(attempts: DataFrame) -> DataFrame:
    """Attempts with their parameters checked and defaults applied as for a new
    request; the raw texts keep their wire names."""
    return normalize_requests(attempts.withColumnsRenamed({"query_type": "tipo", "zone_id": "zona", "zone_b": "zona_b"}))


def recovery_rate(attempts: DataFrame) -> DataFrame:
    """Per raw query type, what became of requests whose first attempt failed."""
    lines = distinct_lines(attempts.filter(F.col("request_id").isNotNull())).withColumn("outcome", outcome())
    ok = F.col("outcome").isin(*SUCCESS_OUTCOMES)
    requests = lines.groupBy("request_id").agg(
        F.min(F.struct("attempt_ts", "retry_count", ok.alias("ok"), "query_type")).alias("first"),
        F.max(ok).alias("answered"), F.max(F.col("outcome") == "dlq").alias("dead"))
    counts = requests.filter(~F.col("first.ok")).groupBy(F.col("first.query_type").alias("query_type")).agg(
        F.count(F.lit(1)).alias("first_failed"), F.count_if("answered").alias("recovered"),
        F.count_if(~F.col("answered") & F.col("dead")).alias("dead_lettered"))
    return counts.withColumn("recovery_rate", F.col("recovered") / F.col("first_failed"))


def outages(attempts: DataFrame) -> DataFrame:
    """Runs of minutes in which most calls of the answer service failed, and what
    became of the requests that failed in them.

    Calls with invalid parameters fail on a healthy service too and do not count.
    """
    lines = attempts.dropDuplicates()
    minute = F.date_trunc("minute", "attempt_ts").alias("minute")
    calls = as_requests(lines.filter(~F.coalesce("cache_hit", F.lit(False)))).filter("valid").select(
        minute, "attempt_ts", "request_id", (~F.coalesce("backend_ok", F.lit(False))).alias("failed"))
    minutes = calls.groupBy("minute").agg(F.count(F.lit(1)).alias("calls"), F.count_if("failed").alias("failed"))
    # One row per minute from here on.
    down = minutes.filter("2 * failed > calls")
    place = F.unix_seconds("minute") / 60 - F.row_number().over(Window.orderBy("minute"))
    runs = down.withColumn("start_ts", F.min("minute").over(Window.partitionBy(place)))
    totals = runs.groupBy("start_ts").agg((F.max("minute") + F.make_dt_interval(mins=F.lit(1))).alias("end_ts"),
                                          F.sum("calls").alias("calls"), F.sum("failed").alias("failed"))
    hit = calls.filter(F.col("failed") & F.col("request_id").isNotNull()).join(runs.select("minute", "start_ts"), "minute")
    hit = hit.groupBy("start_ts", "request_id").agg(F.min("attempt_ts").alias("failed_ts"))
    later = lines.filter(F.col("request_id").isNotNull()).groupBy("request_id").agg(
        F.max(F.when(outcome().isin(*SUCCESS_OUTCOMES), F.col("attempt_ts"))).alias("answered_ts"),
        F.max(F.when(outcome() == "dlq", F.col("attempt_ts"))).alias("dead_ts"))
    recovered = F.coalesce(F.col("answered_ts") > F.col("failed_ts"), F.lit(False))
    ends = hit.join(later, "request_id").groupBy("start_ts").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(recovered).alias("recovered"),
        F.count_if(~recovered & (F.col("dead_ts") >= F.col("failed_ts"))).alias("dead_lettered"))
    return totals.join(ends, "start_ts", "left").fillna(0, ["requests", "recovered", "dead_lettered"])


def load_profile(attempts: DataFrame) -> DataFrame:
    """Per minute, the calls of the answer service running in it, the most at one
    instant, and the seconds they kept it busy.

    The number of running calls rises at each start and falls at each end.  It is
    summed up over minutes first and then inside each minute, by instants.
    """
    us = 60_000_000
    start = F.unix_micros("attempt_ts")
    took = F.round(F.col("latency_s") * 1e6)
    timed = attempts.dropDuplicates().filter(~F.coalesce("cache_hit", F.lit(False)) & (took > 0) & (took < 9e18))
    calls = timed.select(start.alias("start"), (start + took.cast("long")).alias("end"))
    minute = lambda c: F.floor(F.col(c) / us)
    touched = calls.withColumn("minute", F.explode(F.sequence(minute("start"), F.floor((F.col("end") - 1) / us))))
    inside = F.least("end", (F.col("minute") + 1) * us) - F.greatest("start", F.col("minute") * us)
    minutes = touched.groupBy("minute").agg(F.count(F.lit(1)).alias("calls"), (F.sum(inside) / 1e6).alias("busy_s"))
    change = lambda at, by: F.struct(F.col(at).alias("at"), F.lit(by).alias("by"))
    changes = calls.select(F.inline(F.array(change("start", 1), change("end", -1))))
    changes = changes.unionByName(minutes.select((F.col("minute") * us).alias("at"), F.lit(0).alias("by")))
    instants = changes.groupBy("at").agg(F.sum("by").alias("by")).withColumn("minute", minute("at"))
    before = F.sum("by").over(Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1))
    entering = instants.groupBy("minute").agg(F.sum("by").alias("by")).select("minute", F.coalesce(before, F.lit(0)).alias("entering"))
    running = F.sum("by").over(Window.partitionBy("minute").orderBy("at"))
    highest = instants.withColumn("running", running).groupBy("minute").agg(F.max("running").alias("running"))
    peaks = highest.join(entering, "minute").select("minute", (F.col("running") + F.col("entering")).alias("peak"))
    return minutes.join(peaks, "minute").select(F.timestamp_micros(F.col("minute") * us).alias("minute_start"), "calls", "peak", "busy_s")


def service_levels(decoded: DataFrame, attempts: DataFrame, timeout_s: float = 5.0) -> DataFrame:
    """Per minute of sending, how many requests were answered, how many within
    ``timeout_s``, and exact percentiles of their wait, queue and retries included."""
    sent = decoded.filter(F.col("request_id").isNotNull()).groupBy("request_id").agg(F.min("kafka_ts").alias("sent"))
    took = F.coalesce(F.nanvl("latency_s", F.lit(0.0)), F.lit(0.0))
    done = attempts.filter(outcome().isin(*SUCCESS_OUTCOMES)).select("request_id", "attempt_ts", took.alias("took")).distinct()
    wait = (F.unix_micros("attempt_ts") - F.unix_micros("sent")) / 1e6 + F.col("took")
    waits = sent.join(done, "request_id", "left").groupBy("request_id", F.date_trunc("minute", "sent").alias("minute_start")).agg(F.min(wait).alias("wait"))
    counts = waits.groupBy("minute_start").agg(F.count(F.lit(1)).alias("requests"), F.count("wait").alias("answered"),
                                               F.count_if(F.col("wait") <= timeout_s).alias("within_5s"))
    percentiles = exact_percentiles(waits, ["minute_start"], "wait", [0.5, 0.95], names=["p50_wait_s", "p95_wait_s"]).drop("n")
    return counts.join(percentiles, "minute_start", "left")
