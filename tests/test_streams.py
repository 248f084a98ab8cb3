"""Stream jobs on small topics written in a chosen micro-batch order."""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F
from zonalytics.streaming import metrics as SM

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, msg_value string"


def metric(seconds, status="success", latency=10.0):
    ts = (T0 + dt.timedelta(seconds=seconds)).replace(tzinfo=None).isoformat()
    return json.dumps({"timestamp": ts, "query_type": "Q1", "latency": latency, "cache_status": "hit",
                       "retries": 0, "status": status})


def write_batches(spark, folder, batches, value, prefix="b", first=0, offset=0):
    """One file per micro-batch, modification times in batch order."""
    jvm = spark.sparkContext._jvm
    for i, batch in enumerate(batches):
        rows = []
        for item in batch:
            rows.append((0, offset, T0 + dt.timedelta(seconds=offset), value(item)))
            offset += 1
        path = f"{folder}/{prefix}{i:04d}"
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        for f in fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path}/*.parquet")):
            fs.setTimes(f.getPath(), 1_700_000_000_000 + 10_000 * (first + i), -1)


def test_index_replay_overwrites(spark):
    index = SM.MetricsIndex(tempfile.mkdtemp())
    w = lambda v: spark.createDataFrame([(T0, v)], "window_start timestamp, throughput long")
    index.write(w(1), 0)
    index.write(w(2), 1)
    index.write(w(1), 0)
    assert [r["throughput"] for r in index.read(spark).collect()] == [2]


def request(i, params, seconds):
    return json.dumps({"id": f"r{i}", "timestamp": (T0 + dt.timedelta(seconds=seconds)).timestamp(), "retry_count": 0,
                       "params": params})


def test_service_counts_every_attempt_and_resumes(spark):
    from zonalytics.operators.membership import zone_memberships
    from zonalytics.sources.buildings import typed_measures
    from zonalytics.sources.zones import read_zones
    from zonalytics.streaming.consumer import RequestConsumer
    from zonalytics.streaming.service import ServiceMetrics, start_service, stop_when_drained

    from .test_zone_cases import ROWS, SCHEMA as BSCHEMA

    run = tempfile.mkdtemp()
    good, bad = {"tipo": "Q1", "zona": "Z1", "conf": "0.5"}, {"tipo": "Q1", "zona": "Z1", "conf": "abc"}
    value = lambda i: request(i, bad if i % 50 == 7 else good, 0)  # the broker's time is i seconds
    zones = read_zones(spark)
    members = zone_memberships(typed_measures(spark.createDataFrame(ROWS, BSCHEMA)), zones)

    def serve():
        consumer = RequestConsumer(spark, members, zones, f"{run}/out")
        metrics = ServiceMetrics(spark, f"{run}/metrics")
        stop_when_drained(start_service(spark, consumer, metrics, (f"{run}/topic/*/*.parquet", None), f"{run}/ck", files_per_batch=1))
        return {r["window_start"].minute: r for r in metrics.index.read(spark).collect()}

    write_batches(spark, f"{run}/topic", [range(0, 100), range(100, 150)], value)
    assert sorted(serve()) == [0]
    write_batches(spark, f"{run}/topic", [range(150, 290)], value, prefix="c", first=2, offset=150)
    found = serve()
    # Minutes 0 to 2 have closed; 2, 1 and 1 of their 60 requests fail three times.
    assert {m: r["throughput"] for m, r in found.items()} == {0: 58, 1: 59, 2: 59}
    assert found[0]["retry_rate"] == 6 / 64 and found[0]["hit_rate"] == 57 / 64 and found[1]["hit_rate"] == 58 / 62
    assert all(0 < r["p50_latency"] <= r["p95_latency"] for r in found.values())


def test_reuse_over_several_batches_keeps_only_live_keys(spark):
    from zonalytics.streaming.reuse import reuse_stream

    run = tempfile.mkdtemp()
    times = {"a": [0, 59, 60, 61, 130, 300, 301], "b": [5, 64, 65, 500]}
    rows = sorted((t, k) for k, all_times in times.items() for t in all_times)
    for i, low in enumerate(range(0, len(rows), 3)):
        batch = [(k, 0, T0 + dt.timedelta(seconds=t), low + n) for n, (t, k) in enumerate(rows[low : low + 3])]
        spark.createDataFrame(batch, "request_key string, kafka_partition int, kafka_ts timestamp, kafka_offset long").coalesce(1).write.parquet(f"{run}/topic/b{i}")
    stream = (spark.readStream.schema("request_key string, kafka_partition int, kafka_ts timestamp, kafka_offset long")
              .option("maxFilesPerTrigger", "1").parquet(f"{run}/topic/*/*.parquet"))
    query = SM.run_to_files(reuse_stream(stream), f"{run}/out", f"{run}/ck")
    got = {(r.request_key, int((r.kafka_ts.replace(tzinfo=dt.timezone.utc) - T0).total_seconds())): r.cache_status for r in spark.read.parquet(f"{run}/out").collect()}
    misses = {("a", 0), ("a", 60), ("a", 130), ("a", 300), ("b", 5), ("b", 65), ("b", 500)}
    assert got == {(k, t): "miss" if (k, t) in misses else "hit" for t, k in rows}
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
