"""Session and storage helpers shared by every job.

Jobs never pick a machine-local folder on a cluster: durable outputs, stream
checkpoints and lineage cuts go under the shared folder the session names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting gets
a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def build_session(app_name: str = "zonalytics", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings these jobs are written for.

    AQE re-plans joins and coalesces partitions at run time and splits skewed
    join partitions; timestamps are interpreted in UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for outputs and checkpoints, from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    key = id(sc)
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="zonalytics-")
        sc.setCheckpointDir(_LOCAL_FALLBACK[key])
    return _LOCAL_FALLBACK[key]


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder for this library's tables."""
    return "/".join([shared_dir(spark), "zonalytics", *parts])


def new_run_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh, never reused path, for a stream checkpoint or a one-off run."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return output_dir(spark, *parts, f"run-{stamp}-{uuid.uuid4().hex[:8]}")


def cut_lineage(df: DataFrame, name: str = "stage", partition_by: str | None = None) -> DataFrame:
    """Materialise ``df`` as a Parquet table under the shared folder and read
    it back, so later stages (and a lost executor) start from there instead
    of replaying the whole plan.  Unlike ``checkpoint()`` on an unpersisted
    plan, the plan is computed once.

    With ``partition_by``, a column of few values, a filter on it reads only the
    rows that it keeps."""
    spark = df.sparkSession
    path = new_run_dir(spark, "stages", name)
    if partition_by:
        df.write.partitionBy(partition_by).parquet(path)
        # Without rows there are no files to take the columns from.
        return spark.read.schema(df.schema).parquet(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]):
    """Applies ``settings`` for the duration of the block, then restores them.

    Used where a setting must be fixed when something starts (such as the
    state partitions of a streaming query, kept in its checkpoint).
    """
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
