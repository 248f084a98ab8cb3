"""TTL reuse against a direct replay of the rule, across chunk sizes."""

import datetime as dt
import random
import weakref

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from zonalytics.operators import reuse as R
from zonalytics.operators.reuse import reuse_marks, upsert_results, valid_at

BASE = 1_700_000_000_000_000


def replay(rows, ttl_us):
    out, by_key = {}, {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for rs in by_key.values():
        rs.sort(key=lambda r: (r[4], r[1], r[2], r[3]))
        miss = None
        for r in rs:
            if miss is not None and r[4] < miss + ttl_us:
                out[(r[2], r[3])] = ("hit", miss)
            else:
                miss = r[4]
                out[(r[2], r[3])] = ("miss", None)
    return out


@pytest.fixture(scope="module")
def requests(spark):
    random.seed(11)
    rows, off = [], 0
    for k in range(25):
        n = random.choice([1, 3, 40, 300])
        for i in range(n):
            dense = k % 2 == 0
            t = BASE + (i * random.choice([1, 7, 61]) * 1_000_000 if dense else random.randint(0, 7200 * 1_000_000))
            rows.append((f"k{k}", f"id{off:05d}", off % 3, off, t))
            off += 1
    # The same envelope delivered twice with the same time, and one key's
    # documented example: requests at 0, 30, 59, 61, 100 and 122 seconds.
    rows.append(("k0", "id00000", 7, 10_000, BASE))
    for i, s in enumerate([0, 30, 59, 61, 100, 122]):
        rows.append(("ex", f"e{i}", 9, i, BASE + s * 1_000_000))
    df = spark.createDataFrame(rows, "request_key string, request_id string, kafka_partition int, kafka_offset long, t long")
    return rows, df.withColumn("ts", F.timestamp_micros("t")).drop("t")


@pytest.mark.parametrize("chunk_s", [45, 300, 3600])
def test_matches_replay(requests, chunk_s):
    rows, df = requests
    got = {(r["kafka_partition"], r["kafka_offset"], r["ttl_s"]): (r["cache_status"], r["reused_from"])
           for r in reuse_marks(df, [10, 60], chunk_s).collect()}
    for ttl in (10, 60):
        for key, (status, miss) in replay(rows, ttl * 1_000_000).items():
            g = got[(key[0], key[1], ttl)]
            assert g[0] == status
            if status == "hit":
                assert round(g[1].timestamp() * 1_000_000) == miss


def test_documented_example(requests):
    _, df = requests
    marks = reuse_marks(df.filter("request_key = 'ex'"), [60], 60).orderBy("ts").collect()
    assert [r["cache_status"] for r in marks] == ["miss", "hit", "hit", "miss", "hit", "miss"]


def test_valid_results_and_upsert(spark, requests):
    import datetime as dt

    _, df = requests
    marks = reuse_marks(df.filter("request_key = 'ex'"), [60], 60)
    at = dt.datetime.fromtimestamp((BASE + 110 * 1_000_000) / 1e6, dt.timezone.utc)
    valid = valid_at(marks, at).collect()
    assert len(valid) == 1 and round(valid[0]["computed_at"].timestamp()) == round(BASE / 1e6) + 61
    schema = "request_key string, computed_at timestamp, expires_at timestamp, answer string"
    t = lambda s: dt.datetime.fromtimestamp(s, dt.timezone.utc)
    stored = spark.createDataFrame([("a", t(0), t(60), "x"), ("b", t(5), t(65), "y")], schema)
    new = spark.createDataFrame([("a", t(70), t(130), "z")], schema)
    merged = {r["request_key"]: r["answer"] for r in upsert_results(stored, new).collect()}
    assert merged == {"a": "z", "b": "y"}


def test_one_key_rewrites_one_bucket(spark, tmp_path):
    at = lambda s: dt.datetime(2024, 1, 1, 0, 0, s, tzinfo=dt.timezone.utc)
    results = lambda *rows: spark.createDataFrame([(k, at(s), at(s + 1), a) for k, s, a in rows], "request_key string, computed_at timestamp, expires_at timestamp, answer string")
    table = R.ResultTable(spark, str(tmp_path / "results"), buckets=8)
    assert table.read() is None
    table.upsert(results(*[(f"k{i}", 5, "old") for i in range(40)]))
    before = table.table.folders()
    table.upsert(results(("k1", 9, "new"), ("k1", 7, "between")))
    table.upsert(results(("k1", 3, "late")))
    changed = {p for p, f in table.table.folders().items() if before[p] != f}
    assert len(changed) == 1 and {r.request_key: r.answer for r in table.read().collect()} == {f"k{i}": "new" if i == 1 else "old" for i in range(40)}


def test_a_task_keeps_no_rows_of_a_large_group():
    alive, most = [], 0

    def batches():
        nonlocal most
        for i in range(40):
            at = BASE + np.arange(i * 1000, i * 1000 + 1000) * 20_000
            pdf = pd.DataFrame({"request_key": "k", "_chunk": BASE // 900_000_000, "_t": at, "request_id": "r", "kafka_partition": 0,
                                "kafka_offset": at, "_entry60000000": np.nan})
            alive.append(weakref.ref(pdf))
            most = max(most, sum(ref() is not None for ref in alive))
            yield pdf
            del pdf

    for step in (R._candidates_fn, R._mark_fn):
        alive.clear()
        for _ in step([60_000_000], 900_000_000)(batches()):
            pass
    assert most <= 3


@pytest.mark.parametrize("rows", [50, 10_000])
def test_groups_go_on_in_the_next_batch(spark, requests, rows):
    from zonalytics.session import session_conf

    made, df = requests
    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(rows)}):
        marks = reuse_marks(df, [10, 300], 900).collect()
    got = {(r["kafka_partition"], r["kafka_offset"], r["ttl_s"]): r["cache_status"] for r in marks}
    assert got == {(*at, ttl): status for ttl in (10, 300) for at, (status, _) in replay(made, ttl * 1_000_000).items()}
