"""Request jobs over a tables folder holding ``request_log`` (and, for answers,
``buildings`` and ``zones``; for retries, ``attempt_log``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonalytics.functions.requests import (
    ANSWERED_TYPES,
    DEFAULT_ZONE_B,
    dead_letter_reason,
    decode_requests,
    normalize_requests,
    prepared_requests,
    with_request_key,
)
from zonalytics.operators import answers as A
from zonalytics.operators import attempts as AT
from zonalytics.operators import reuse as R
from zonalytics.operators import traffic as T
from zonalytics.operators import zone_queries as Z
from zonalytics.plans.zones import REPORT_CONF, catalog, materialize_zoned_job, members
from zonalytics.session import cut_lineage, output_dir
from zonalytics.sources.storage import write_snapshot
from zonalytics.sources.tables import read_log, read_table
from zonalytics.sources.zones import UNKNOWN_ZONE_AREA

ANSWER_OUTPUT = (
    "kafka_partition", "kafka_offset", "request_id", "request_key", "failed", "count", "avg_area", "total_area", "n",
    "density", "density_a", "density_b", "winner", "distribution", "error",
)
# The instant the stored-results snapshot is taken at.
SNAPSHOT_INSTANT = dt.datetime(2026, 3, 2, 9, 30, tzinfo=dt.timezone.utc)
# What a stored answer takes, in MB.
ANSWER_MB = 2
# Window lengths compared by the reuse what-if study, in seconds.
SWEEP_TTLS = (10, 30, 60, 120, 300)


def request_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log(spark, tables_dir, "request_log")


def decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_requests(request_log(spark, tables_dir))


def prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepared_requests(request_log(spark, tables_dir))


def decode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decoded(spark, tables_dir).select(
        "kafka_partition", "kafka_offset", "decoded", "request_id", "ts", "retry_count", "tipo", "zona", "conf", "zona_b", "bins"
    )


def normalize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_requests(decoded(spark, tables_dir).filter("decoded")).select(
        "kafka_partition", "kafka_offset", "request_id", "query_type", "zone_id", "conf_text", "zone_b_text", "bins_text",
        F.col("conf_value").alias("conf"), F.col("bins_value").alias("bins"), "valid", F.col("problem").alias("error"),
    )


def key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepared(spark, tables_dir).select("kafka_partition", "kafka_offset", "request_id", "request_key")


def answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.answer_requests(prepared(spark, tables_dir), members(spark, tables_dir), catalog(spark, tables_dir))


def answer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answers(spark, tables_dir).select(*ANSWER_OUTPUT)


def dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that cannot be answered, with partition, offset, raw text and reason."""
    d = dead_letter_reason(decode_requests(request_log(spark, tables_dir), keep_raw=True))
    return d.filter(F.col("reason").isNotNull()).select("kafka_partition", "kafka_offset", "msg_value", "reason")


def batch_answer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers the whole request log, storing the answers (keyed by partition
    and offset) and a dead-letter table; returns the stored answers.

    Each run writes new snapshots, so a rerun replaces both outputs."""
    path = write_snapshot(answers(spark, tables_dir).select(*ANSWER_OUTPUT), output_dir(spark, "request_answers"))
    write_snapshot(dead_letters(spark, tables_dir), output_dir(spark, "request_dead_letters"))
    return spark.read.parquet(path)


def q4_pairs(prep: DataFrame) -> DataFrame:
    return prep.filter((F.col("query_type") == "Q4") & F.col("zone_id").isNotNull() & F.col("conf_value").isNotNull()).select(
        F.col("zone_id").alias("zone_a"), F.col("zone_b_text").alias("zone_b"), F.col("conf_value").alias("conf")
    )


def q4_compare_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Q4 for every distinct (zone, second zone, conf) that requests ask about.

    The distinct pairs are few and feed three branches, so they are stored
    once instead of decoding the request log three times."""
    pairs = cut_lineage(q4_pairs(prepared(spark, tables_dir)).distinct(), "q4_pairs")
    return Z.q4_density_compare(members(spark, tables_dir), catalog(spark, tables_dir), pairs)


def zone_area_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared area of every zone name requests use (1.0 when unknown)."""
    d = decoded(spark, tables_dir).filter("decoded")
    names = (
        d.select(F.col("zona").alias("zone_name"))
        .unionByName(d.select(F.col("zona_b").alias("zone_name")))
        .unionByName(spark.range(1).select(F.lit(DEFAULT_ZONE_B).alias("zone_name")))
        .filter(F.col("zone_name").isNotNull())
        .distinct()
    )
    z = catalog(spark, tables_dir).select(F.col("zone_id").alias("zone_name"), "area_km2")
    return names.join(z, "zone_name", "left").select(
        "zone_name", F.coalesce("area_km2", F.lit(UNKNOWN_ZONE_AREA)).alias("area_km2"), F.col("area_km2").isNotNull().alias("known")
    )


def single_answer_job(spark: SparkSession, tables_dir: str, params: dict | None = None) -> DataFrame:
    """One synchronous zone question; invalid parameters are rejected."""
    params = params or {"tipo": "Q4", "zona": "Z7", "zona_b": "Z8", "conf": "0.5"}
    schema = "tipo string, zona string, conf string, zona_b string, bins string"
    one = spark.createDataFrame([tuple(params.get(k) for k in ("tipo", "zona", "conf", "zona_b", "bins"))], schema)
    req = with_request_key(normalize_requests(one.select(
        F.lit(0).alias("kafka_partition"), F.lit(0).cast("bigint").alias("kafka_offset"),
        F.lit(None).cast("string").alias("request_id"), "*")))
    check = req.select("valid", "problem").first()
    if not check["valid"]:
        raise ValueError(f"invalid request parameters: {check['problem']}")
    ans = A.answer_requests(req, members(spark, tables_dir), catalog(spark, tables_dir))
    cols = {"Q1": ["count"], "Q2": ["avg_area", "total_area", "n"], "Q3": ["density"],
            "Q4": ["density_a", "density_b", "winner"], "Q5": ["distribution"]}.get(params.get("tipo"), ["error"])
    return ans.select("request_key", *cols)


def traffic_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.traffic_mix(decoded(spark, tables_dir).filter("decoded"))


def working_set_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.key_working_set(prepared(spark, tables_dir))


def distinct_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.distinct_keys_per_minute(prepared(spark, tables_dir))


def hot_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.hot_keys(prepared(spark, tables_dir))


def heavy_hitters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.heavy_hitters(prepared(spark, tables_dir))


def dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.first_copies(decoded(spark, tables_dir).filter("decoded"))


def retry_union_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New requests plus those sent back for retry, repeated ids kept."""
    new = decoded(spark, tables_dir).filter("decoded")
    routed = AT.retry_dlq_route(read_table(spark, tables_dir, "attempt_log")).filter(F.col("topic") == AT.RETRY_TOPIC)
    return AT.retry_union(new, routed)


def cacheable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.cacheable(prepared(spark, tables_dir))


def ttl_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.ttl_dedup(cacheable(spark, tables_dir))


def reuse_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.reuse_join(cacheable(spark, tables_dir))


def valid_results_job(spark: SparkSession, tables_dir: str, instant: dt.datetime = SNAPSHOT_INSTANT) -> DataFrame:
    return R.valid_at(R.reuse_marks(cacheable(spark, tables_dir)), instant)


def hit_rate_by_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.hit_rate_by_key(R.reuse_marks(cacheable(spark, tables_dir)))


def ttl_sweep_job(spark: SparkSession, tables_dir: str, ttls=SWEEP_TTLS) -> DataFrame:
    return R.hit_rate_by_ttl(R.reuse_marks(cacheable(spark, tables_dir), list(ttls)))


def computed_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One result per computed (missed) request: key, times and the answer as JSON."""
    marks = R.reuse_marks(cacheable(spark, tables_dir))
    results = R.stored_results(marks)
    answered = answers(spark, tables_dir)
    answered = answered.select("kafka_partition", "kafka_offset", A.answer_json(answered).alias("answer"))
    return results.join(answered, ["kafka_partition", "kafka_offset"]).select("request_key", "computed_at", "expires_at", "answer")


def upsert_results_job(table: R.ResultTable, new: DataFrame) -> DataFrame:
    """Merges ``new`` into the stored results and returns them read back."""
    table.upsert(new)
    return table.read()


def answerable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests with valid parameters and a type that has an answer."""
    return prepared(spark, tables_dir).filter(F.col("valid") & F.col("query_type").isin(*ANSWERED_TYPES))


def capacity_job(spark: SparkSession, tables_dir: str, store_mb: tuple[int, ...] = (50, 200, 500)) -> DataFrame:
    """Hit rate that stores of these sizes would reach, at 2 MB an answer."""
    return R.hit_rate_by_capacity(answerable(spark, tables_dir), [mb // ANSWER_MB for mb in store_mb])


def warmup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fills the result table before a run: one answer for every known key, taken
    from the stored zone table alone.  Returns the written table."""
    zoned = materialize_zoned_job(spark, tables_dir)
    known = answerable(spark, tables_dir).dropDuplicates(["request_key"])
    results = A.answer_requests(known, zoned, catalog(spark, tables_dir))
    columns = [c for c in A.ANSWER_COLUMNS if c != "error"]
    path = write_snapshot(results.select("request_key", "query_type", *columns), output_dir(spark, "warm_results"))
    return spark.read.parquet(path)


def demand_job(spark: SparkSession, tables_dir: str, conf: float = REPORT_CONF) -> DataFrame:
    """Requests for each catalog zone against its density; zones that are asked
    about often but sparsely built have the largest gap."""
    asked = F.array_distinct(F.array_compact(F.array("zona", F.when(F.col("tipo") == "Q4", F.coalesce("zona_b", F.lit(DEFAULT_ZONE_B))))))
    d = decoded(spark, tables_dir).filter(F.col("decoded") & F.col("request_id").isNotNull())
    pairs = d.select("request_id", F.explode(asked).alias("zone_id")).distinct()
    demand = pairs.groupBy("zone_id").agg(F.count(F.lit(1)).alias("requests"))
    density = Z.q3_density(members(spark, tables_dir), catalog(spark, tables_dir), conf).select("zone_id", "density")
    # One row per catalog zone.
    zones = density.join(demand, "zone_id", "left").fillna(0, ["requests"])
    rank = lambda c: F.rank().over(Window.orderBy(F.desc(c)))
    ranked = zones.withColumns({"demand_rank": rank("requests"), "density_rank": rank("density")})
    return ranked.select("zone_id", "requests", "density", "demand_rank", "density_rank", (F.col("density_rank") - F.col("demand_rank")).alias("gap"))
