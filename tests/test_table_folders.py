"""Stream jobs on tables that are folders of several files."""

import datetime as dt

import pytest

from zonalytics.plans import streams

from .test_streams import SCHEMA, T0, request
from .test_zone_cases import ROWS
from .test_zone_cases import SCHEMA as BUILDINGS


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Requests made up for the test: one a minute for the same answer, in two files."""
    path = str(tmp_path_factory.mktemp("tables"))
    ask = {"tipo": "Q1", "zona": "Z1", "conf": "0.5"}
    log = [(0, i, T0 + dt.timedelta(minutes=i), request(i, ask, 60 * i)) for i in range(6)]
    for part in (log[:3], log[3:]):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/request_log.parquet")
    return path


def test_request_source_reads_every_file(spark, folder):
    assert sorted(r.kafka_offset for r in streams.request_source_job(spark, folder).collect()) == [0, 1, 2, 3, 4, 5]


def test_consumer_answers_requests_of_every_file(spark, folder):
    from zonalytics.sources.zones import read_zones

    spark.createDataFrame(ROWS, BUILDINGS).write.mode("overwrite").parquet(f"{folder}/buildings.parquet")
    read_zones(spark).write.mode("overwrite").parquet(f"{folder}/zones.parquet")
    assert {(r.kafka_offset, r.outcome) for r in streams.answer_stream_job(spark, folder).collect()} == {(i, "answered") for i in range(6)}


def test_dedup_reads_every_file(spark, folder):
    assert sorted(r.request_id for r in streams.request_dedup_job(spark, folder).collect()) == [f"r{i}" for i in range(6)]


def test_service_counts_requests_of_every_file(spark, folder):
    from zonalytics.sources.zones import read_zones

    spark.createDataFrame(ROWS, BUILDINGS).write.mode("overwrite").parquet(f"{folder}/buildings.parquet")
    read_zones(spark).write.mode("overwrite").parquet(f"{folder}/zones.parquet")
    # The last two minutes are still open.
    assert {r.window_start.minute: r.throughput for r in streams.live_metrics_job(spark, folder).collect()} == {0: 1, 1: 1, 2: 1, 3: 1}


def test_totals_count_posts_of_every_file(spark, folder):
    posts = [(T0, "consumer", '{"evento": "hit", "latencia": 0.5}')]
    for _ in range(2):
        spark.createDataFrame(posts, "received_at timestamp, sender string, body string").write.mode("append").parquet(f"{folder}/counter_log.parquet")
    assert streams.running_totals_job(spark, folder).first()["hits"] == 2


def test_reuse_stream_reads_every_file(spark, folder):
    assert {(r.kafka_offset, r.cache_status) for r in streams.reuse_stream_job(spark, folder).collect()} == {(i, "miss") for i in range(6)}
