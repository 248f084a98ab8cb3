"""Jobs that store tables: reruns replace, dead letters carry reasons."""

import pytest
from pyspark.sql import functions as F

from zonalytics.plans import requests, zones
from zonalytics.session import output_dir
from zonalytics.sources.storage import read_latest

from .conftest import tables


def test_zoned_table_rerun_replaces(spark):
    d = tables("sf0.001")
    first = zones.materialize_zoned_job(spark, d).count()
    second = zones.materialize_zoned_job(spark, d)
    assert second.count() == first
    assert read_latest(spark, output_dir(spark, "zoned_buildings")).count() == first
    assert second.filter(F.col("zone_id") == "Z10").count() > 0


def test_zone_report_is_stored(spark):
    d = tables("sf0.001")
    report = zones.zone_report_job(spark, d)
    assert report.count() == 36
    stored = read_latest(spark, output_dir(spark, "zone_report"))
    assert sorted(map(tuple, stored.select("zone_id", "count").collect())) == sorted(map(tuple, report.select("zone_id", "count").collect()))


def test_batch_answers_and_dead_letters(spark):
    d = tables("sf0.01")
    answers = requests.batch_answer_job(spark, d)
    dead = read_latest(spark, output_dir(spark, "request_dead_letters"))
    failed = answers.filter("failed").count()
    reasons = dead.groupBy(F.col("reason").startswith("not a JSON").alias("broken")).count().collect()
    assert dead.filter(F.col("reason").isNull()).count() == 0
    assert dead.count() >= failed > 0
    assert any(r["broken"] for r in reasons)


def test_single_request(spark):
    d = tables("sf0.001")
    row = requests.single_answer_job(spark, d).first()
    assert row["request_key"] == "compare:density:Z7:Z8:conf=0.5"
    assert row["winner"] == ("Z7" if row["density_a"] > row["density_b"] else "Z8")
    with pytest.raises(ValueError):
        requests.single_answer_job(spark, d, {"tipo": "Q4", "zona": "Z7", "conf": "abc"})
