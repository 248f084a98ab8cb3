"""Request envelopes: decoding, parameter defaults, validity and keys.

A request names a query type (``tipo`` Q1..Q5), a zone (``zona``) and, as
text, a minimum confidence (``conf``), a second zone for Q4 (``zona_b``) and a
bucket count for Q5 (``bins``).  Wire names stay as they are in the JSON;
columns use English names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonalytics.functions import json as J

# Parameter defaults applied to absent params: conf, zona_b, bins.
DEFAULT_CONF = "0.0"
DEFAULT_ZONE_B = "Z2"
DEFAULT_BINS = "5"

# Query types that have an answer; any other type is answered with this error.
ANSWERED_TYPES = ("Q1", "Q2", "Q3", "Q4", "Q5")
UNKNOWN_TYPE_ERROR = "tipo desconocido"

PARAM_NAMES = ("tipo", "zona", "conf", "zona_b", "bins")

_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_WHOLE = r"^[+-]?[0-9]+$"


def strip_blanks(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_decimal(c: Column) -> Column:
    """Text read as a decimal number after trimming blanks, else null."""
    t = strip_blanks(c)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def parse_whole(c: Column) -> Column:
    """Text read as a whole number after trimming blanks, else null."""
    t = strip_blanks(c)
    return F.when(t.rlike(_WHOLE), t.try_cast("int"))


def decode_requests(log: DataFrame, value_col: str = "msg_value", keep_raw: bool = False) -> DataFrame:
    """Envelope fields of each record; ``decoded`` when the text is a JSON
    object whose ``params`` is an object, all other fields null otherwise.

    ``ts`` is the envelope's epoch-seconds timestamp as an instant.
    """
    keep = [c for c in log.columns if keep_raw or c != value_col]
    # Parse once into its own column; every field below reads that column.
    parsed = log.select(*keep, J.parse(F.col(value_col)).alias("_v"))
    v = F.col("_v")
    parsed = parsed.select(*keep, "_v", J.is_object(v, "$.params").alias("decoded"))
    ok = F.col("decoded")

    def field(c: Column) -> Column:
        return F.when(ok, c)

    seconds = field(J.number(v, "$.timestamp"))
    micros = (seconds * F.lit(1_000_000.0)).try_cast("bigint")
    cols = [
        field(J.text(v, "$.id")).alias("request_id"),
        F.timestamp_micros(micros).alias("ts"),
        field(J.integer(v, "$.retry_count")).alias("retry_count"),
    ] + [field(J.text(v, f"$.params.{p}")).alias(p) for p in PARAM_NAMES]
    return J.materialized(parsed, *keep, "decoded", *cols)


def normalize_requests(decoded: DataFrame) -> DataFrame:
    """Defaults, parsed numbers and validity; raw texts kept.

    Invalid: no type or zone, a conf that is not a number, or a Q5 whose bins
    is not a whole number of at least 1.  Unknown types stay valid: they are
    answered with an error, not failed.  ``problem`` says why a row is invalid.
    """
    tipo, zona = F.col("tipo"), F.col("zona")
    conf_text = F.coalesce(F.col("conf"), F.lit(DEFAULT_CONF))
    zone_b_text = F.coalesce(F.col("zona_b"), F.lit(DEFAULT_ZONE_B))
    bins_text = F.coalesce(F.col("bins"), F.lit(DEFAULT_BINS))
    conf = parse_decimal(conf_text)
    bins = parse_whole(bins_text)
    bad_bins = (tipo == "Q5") & (bins.isNull() | (bins < 1))
    error = (
        F.when(tipo.isNull(), F.lit("missing tipo"))
        .when(zona.isNull(), F.lit("missing zona"))
        .when(conf.isNull(), F.lit("conf is not a number"))
        .when(bad_bins, F.lit("bins is not a whole number of at least 1"))
    )
    return decoded.select(
        "*",
        tipo.alias("query_type"),
        zona.alias("zone_id"),
        conf_text.alias("conf_text"),
        zone_b_text.alias("zone_b_text"),
        bins_text.alias("bins_text"),
        conf.alias("conf_value"),
        bins.alias("bins_value"),
        error.isNull().alias("valid"),
        error.alias("problem"),
    )


def request_key(query_type: Column, zone: Column, conf_text: Column, zone_b_text: Column, bins_text: Column) -> Column:
    """The key shared by equivalent requests; texts are inserted verbatim, so
    '0.5' and '0.50' differ and Q4's zone order matters.  Null without type or zone."""
    return (
        F.when(query_type.isNull() | zone.isNull(), F.lit(None).cast("string"))
        .when(query_type == "Q4", F.concat(F.lit("compare:density:"), zone, F.lit(":"), zone_b_text, F.lit(":conf="), conf_text))
        .when(query_type == "Q5", F.concat(F.lit("confidence_dist:"), zone, F.lit(":bins="), bins_text))
        .otherwise(F.concat(F.lower(query_type), F.lit(":"), zone, F.lit(":conf="), conf_text))
    )


def with_request_key(normalized: DataFrame) -> DataFrame:
    return normalized.withColumn(
        "request_key",
        request_key(F.col("query_type"), F.col("zone_id"), F.col("conf_text"), F.col("zone_b_text"), F.col("bins_text")),
    )


def prepared_requests(log: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Decodable records, normalised and keyed."""
    return with_request_key(normalize_requests(decode_requests(log, keep_raw=keep_raw).filter("decoded")))


def dead_letter_reason(decoded: DataFrame) -> DataFrame:
    """Adds ``reason`` for records that cannot be answered: not an envelope,
    no type or zone, or invalid parameters; null for answerable records."""
    normalized = normalize_requests(decoded)
    reason = (
        F.when(~F.col("decoded"), F.lit("not a JSON envelope with a params object"))
        .when(F.col("problem").isNotNull(), F.col("problem"))
    )
    return normalized.withColumn("reason", reason)


def request_envelope(requests: DataFrame, id_col: str | None = None, time_col: str | None = None) -> DataFrame:
    """Wrap user requests (columns tipo, zona, conf, zona_b, bins) in the wire
    envelope: an id, epoch seconds and ``retry_count`` 0.

    Without an id column a random UUID is drawn; without a time column the
    current time is used.
    """
    rid = F.col(id_col).cast("string") if id_col else F.expr("uuid()")
    when_ = F.col(time_col) if time_col else F.current_timestamp()
    seconds = F.unix_micros(when_.cast("timestamp")).cast("double") / F.lit(1_000_000.0)
    params = F.struct(*[F.col(p).cast("string").alias(p) for p in PARAM_NAMES])
    return requests.select(rid.alias("id"), seconds.alias("timestamp"), F.lit(0).alias("retry_count"), params.alias("params"))


def envelope_json(envelopes: DataFrame) -> Column:
    """JSON text of an envelope row; null params are left out."""
    return F.to_json(F.struct(*[F.col(c) for c in envelopes.columns]))
