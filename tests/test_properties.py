"""Properties: histogram buckets equal NumPy's for every four-decimal value and
1-50 buckets; reuse marks do not depend on input order."""

import random

import numpy as np
from pyspark.sql import functions as F

from zonalytics.functions.numeric import histogram_bucket
from zonalytics.operators.reuse import reuse_marks


def test_buckets_equal_numpy_histogram(spark):
    values = spark.range(0, 10001).select((F.col("id") / F.lit(10000.0)).alias("x"))
    bins = spark.range(1, 51).select(F.col("id").cast("int").alias("bins"))
    counted = (values.join(F.broadcast(bins))
               .groupBy("bins", histogram_bucket(F.col("x"), F.col("bins")).alias("bucket")).count().collect())
    got = {}
    for r in counted:
        got.setdefault(r["bins"], {})[r["bucket"]] = r["count"]
    xs = np.arange(10001) / 10000.0
    for b in range(1, 51):
        expected, _ = np.histogram(xs, bins=b, range=(0, 1))
        assert [got[b].get(i, 0) for i in range(b)] == expected.tolist(), b


def test_reuse_does_not_depend_on_order(spark):
    random.seed(9)
    base = 1_700_000_000_000_000
    rows = [(f"k{random.randint(0, 6)}", f"id{i}", i % 3, i, base + random.randint(0, 900) * 1_000_000) for i in range(600)]
    shuffled = rows[:]
    random.shuffle(shuffled)
    schema = "request_key string, request_id string, kafka_partition int, kafka_offset long, t long"

    def marks(data, parts):
        df = spark.createDataFrame(data, schema).repartition(parts).withColumn("ts", F.timestamp_micros("t")).drop("t")
        return sorted((r["kafka_offset"], r["cache_status"]) for r in reuse_marks(df, [60], 120).collect())

    assert marks(rows, 1) == marks(shuffled, 5)
