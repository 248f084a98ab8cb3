"""Request traffic reports: exactly-once views, mix, working set and hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonalytics.session import cut_lineage


def first_copies(decoded: DataFrame) -> DataFrame:
    """One row per non-null request id: its first record by
    (kafka_ts, kafka_partition, kafka_offset) and how many records carry it."""
    order = F.struct("kafka_ts", "kafka_partition", "kafka_offset")
    return (
        decoded.filter(F.col("request_id").isNotNull())
        .groupBy("request_id")
        .agg(F.min(order).alias("_first"), F.count(F.lit(1)).alias("copies"))
        .select("request_id", "_first.kafka_partition", "_first.kafka_offset", "copies")
    )


def _with_total_share(grouped: DataFrame, count_col: str) -> DataFrame:
    """Adds ``share`` = count / sum of counts, attaching the one-row total by broadcast."""
    total = grouped.agg(F.sum(count_col).alias("_total"))
    return grouped.join(F.broadcast(total), how="inner").withColumn(
        "share", F.col(count_col) / F.col("_total")
    ).drop("_total")


def traffic_mix(decoded: DataFrame) -> DataFrame:
    """Records, distinct ids and share of traffic per raw (type, zone) text."""
    grouped = decoded.groupBy(F.col("tipo").alias("query_type"), F.col("zona").alias("zone_id")).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("request_id").alias("requests")
    )
    return _with_total_share(grouped, "records")


def key_working_set(keyed: DataFrame) -> DataFrame:
    """Distinct keys and records per raw type, plus an all-types row (type null)."""
    return (
        keyed.filter(F.col("request_key").isNotNull())
        .rollup(F.col("tipo").alias("query_type"))
        .agg(F.count_distinct("request_key").alias("keys"), F.count(F.lit(1)).alias("records"))
    )


def distinct_keys_per_minute(keyed: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct keys per one-minute window of envelope time.

    An HLL sketch per window keeps memory fixed however busy the minute is;
    small windows stay exact in the sketch's list mode.
    """
    return (
        keyed.filter(F.col("request_key").isNotNull() & F.col("ts").isNotNull())
        .groupBy(F.window("ts", "1 minute").start.alias("window_start"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("request_key", lg_config_k)).alias("approx_keys"))
    )


def hot_keys(keyed: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most requested keys (ties by key), with rank and share."""
    counts = keyed.filter(F.col("request_key").isNotNull()).groupBy("request_key").agg(F.count(F.lit(1)).alias("records"))
    total = counts.agg(F.sum("records").alias("_total"))
    leaders = counts.orderBy(F.col("records").desc(), F.col("request_key")).limit(top)
    w = Window.orderBy(F.col("records").desc(), F.col("request_key"))
    return leaders.join(F.broadcast(total), how="inner").select(
        F.row_number().over(w).cast("int").alias("rank"), "request_key", "records",
        (F.col("records") / F.col("_total")).alias("share"),
    )


def heavy_hitters(keyed: DataFrame, counters: int = 1000, support: float = 0.01) -> DataFrame:
    """Keys whose estimated share of records reaches ``support``, in one pass.

    Each input partition holds at most ``counters`` keys between batches: when
    there are more, the count of the first one too many is taken off all, and
    those left without any go.  What was taken off sums up to ``floor``, at most
    rows / counters.  A key's estimate is what is left of its count plus every
    partition's floor, so it lies in [true, true + N / counters], and every key
    with share >= support is found.
    """
    import pandas as pd

    def summarize(batches):
        counts, floor, n = pd.Series(dtype="int64"), 0, 0
        for batch in batches:
            n += len(batch)
            counts = counts.add(batch["request_key"].value_counts(), fill_value=0).astype("int64")
            if len(counts) > counters:
                taken = int(counts.nlargest(counters + 1).iloc[-1])
                counts, floor = counts[counts > taken] - taken, floor + taken
        yield pd.DataFrame({"request_key": [*counts.index, None], "cnt": [*counts, 0], "floor": [0] * len(counts) + [floor], "n": [0] * len(counts) + [n]})

    keys = keyed.filter(F.col("request_key").isNotNull()).select("request_key")
    # Stored, as totals and keys both read it.
    summaries = cut_lineage(keys.mapInPandas(summarize, "request_key string, cnt long, floor long, n long"), "key_counters")
    totals = summaries.filter(F.col("request_key").isNull()).agg(F.sum("floor").alias("_floors"), F.sum("n").alias("_n"))
    per_key = summaries.filter(F.col("request_key").isNotNull()).groupBy("request_key").agg(F.sum("cnt").alias("_excess"))
    est = per_key.join(F.broadcast(totals), how="inner").select(
        "request_key", (F.col("_excess") + F.col("_floors")).alias("est_records"), "_n"
    )
    return est.filter(F.col("est_records") >= F.lit(support) * F.col("_n")).select("request_key", "est_records")
