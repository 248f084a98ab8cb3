"""Decoding of posted counter events and of metric records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalytics.functions import json as J


def decode_counters(log: DataFrame, body_col: str = "body") -> DataFrame:
    """Counter posts ``{"evento": name, "latencia": seconds}`` as columns.

    ``decoded`` when the body is a JSON object; ``event`` is the name as text
    (case kept); ``latency_s`` is a JSON number or null.
    """
    keep = [c for c in log.columns if c != body_col]
    parsed = log.select(*keep, J.parse(F.col(body_col)).alias("_v"))
    v = F.col("_v")
    ok = J.is_object(v)
    return J.materialized(
        parsed,
        *keep,
        ok.alias("decoded"),
        F.when(ok, J.any_text(v, "$.evento")).alias("event"),
        F.when(ok, J.number(v, "$.latencia")).alias("latency_s"),
    )


def decode_metrics(log: DataFrame, value_col: str = "msg_value", keep_raw: bool = False) -> DataFrame:
    """Metric records as typed columns, tolerating broken records and fields.

    The ISO timestamp carries no offset and means UTC; it is read as such
    whatever the session time zone.  A record that does not parse gives six
    nulls; a bad field alone is null.
    """
    keep = [c for c in log.columns if keep_raw or c != value_col]
    parsed = log.select(*keep, J.parse(F.col(value_col)).alias("_v"))
    v = F.col("_v")
    ts_text = J.text(v, "$.timestamp")
    has_zone = ts_text.rlike("(Z|[+-][0-9]{2}:?[0-9]{2})$")
    ts = F.when(has_zone, F.try_to_timestamp(ts_text)).otherwise(F.try_to_timestamp(F.concat(ts_text, F.lit("Z"))))
    return J.materialized(
        parsed,
        *keep,
        ts.alias("timestamp"),
        J.text(v, "$.query_type").alias("query_type"),
        J.number(v, "$.latency").alias("latency"),
        J.text(v, "$.cache_status").alias("cache_status"),
        J.integer(v, "$.retries").alias("retries"),
        J.text(v, "$.status").alias("status"),
    )
