"""Request decoding, defaults, validity, keys and answers on built records."""

import json

import pytest
from pyspark.sql import functions as F

from zonalytics.functions.requests import decode_requests, normalize_requests, prepared_requests
from zonalytics.operators.answers import answer_requests
from zonalytics.operators.membership import zone_memberships
from zonalytics.sources.buildings import typed_measures
from zonalytics.sources.zones import read_zones

from .test_zone_cases import ROWS, SCHEMA


def envelope(i, params, **extra):
    body = {"id": f"r{i}", "timestamp": 1704067200.0 + i, "retry_count": 0, "params": params}
    body.update(extra)
    return json.dumps(body)


# Made-up request records: ordinary, equivalent with different conf spelling,
# defaults, Q4 and Q5 defaults, an unknown type, a non-numeric conf, a bad
# bins, a blank-padded conf, a lower-case type, and records that are not
# envelopes at all.
RECORDS = [
    envelope(0, {"tipo": "Q1", "zona": "Z1", "conf": "0.5"}),
    envelope(1, {"tipo": "Q1", "zona": "Z1", "conf": "0.50"}),
    envelope(2, {"tipo": "Q2", "zona": "Z3"}),
    envelope(3, {"tipo": "Q4", "zona": "Z1", "conf": "0.5"}),
    envelope(4, {"tipo": "Q5", "zona": "Z1", "conf": "0.9"}),
    envelope(5, {"tipo": "Q9", "zona": "Z1", "conf": "0.5"}),
    envelope(6, {"tipo": "Q1", "zona": "Z1", "conf": "abc"}),
    envelope(7, {"tipo": "Q5", "zona": "Z1", "bins": "0"}),
    envelope(8, {"tipo": "Q3", "zona": "Z4", "conf": " 0.5"}),
    envelope(9, {"tipo": "q1", "zona": "Z1", "conf": "0.5"}),
    envelope(10, {"tipo": "Q1", "zona": 7}),
    '{"id": "r11", "timestamp": 17',
    "ping",
    envelope(13, "params as text"),
]


@pytest.fixture(scope="module")
def log(spark):
    rows = [(0, i, None, v) for i, v in enumerate(RECORDS)]
    return spark.createDataFrame(rows, "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, msg_value string")


def by_offset(df, *cols):
    return {r["kafka_offset"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_decoding_marks_and_types(log):
    d = by_offset(decode_requests(log), "decoded", "request_id", "zona", "ts")
    assert [k for k, v in d.items() if not v[0]] == [11, 12, 13]
    assert d[10][2] is None and d[10][1] == "r10"
    assert d[0][3].timestamp() == pytest.approx(1704067200.0)


def test_defaults_validity_and_keys(log):
    p = by_offset(prepared_requests(log), "request_key", "valid", "conf_value", "bins_value")
    assert p[0] == ("q1:Z1:conf=0.5", True, 0.5, 5)
    assert p[1][0] == "q1:Z1:conf=0.50" and p[1][2] == 0.5
    assert p[2][0] == "q2:Z3:conf=0.0"
    assert p[3][0] == "compare:density:Z1:Z2:conf=0.5"
    assert p[4][0] == "confidence_dist:Z1:bins=5"
    assert p[5][1] is True and p[9][1] is True and p[9][0] == "q1:Z1:conf=0.5"
    assert p[6][1] is False and p[7][1] is False
    assert p[8][0] == "q3:Z4:conf= 0.5" and p[8][2] == 0.5
    assert p[10][0] is None and p[10][1] is False


def test_answers_by_type(spark, log):
    zones = read_zones(spark)
    members = zone_memberships(typed_measures(spark.createDataFrame(ROWS, SCHEMA)), zones)
    a = by_offset(answer_requests(prepared_requests(log), members, zones),
                  "failed", "count", "n", "density", "winner", "distribution", "error")
    assert a[0][:2] == (False, 4) and a[1][1] == 4
    assert a[2][2] == 1  # default conf 0.0 lets the 0.0-confidence building pass
    assert a[3][4] == "Z1"
    assert [b["count"] for b in a[4][5]] == [0, 0, 3, 0, 2]
    assert a[5][6] == "tipo desconocido" and a[9][6] == "tipo desconocido"
    assert a[6][0] is True and all(v is None for v in a[6][1:])
    assert a[8][3] == pytest.approx(1 / 22.4)
    assert 10 not in a and 11 not in a
