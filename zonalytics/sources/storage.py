"""Stored tables as versioned snapshots.

A write never touches an existing snapshot: each run writes a new version
folder under the table folder, and readers take the newest complete one.  A
rerun therefore replaces the table for every reader, a reader is never
disturbed by a concurrent write, and nothing is deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PREFIX = "v"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def new_version_name() -> str:
    return f"{_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_snapshot(df: DataFrame, table_dir: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> str:
    """Writes ``df`` as a new version of the table and returns its path."""
    path = f"{table_dir.rstrip('/')}/{new_version_name()}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def latest_snapshot(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest complete version, or None when there is none."""
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return None
    names = sorted(
        (s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory() and s.getPath().getName().startswith(_PREFIX)),
        reverse=True,
    )
    for name in names:
        if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table_dir.rstrip('/')}/{name}/_SUCCESS")):
            return f"{table_dir.rstrip('/')}/{name}"
    return None


def read_latest(spark: SparkSession, table_dir: str, fmt: str = "parquet") -> DataFrame:
    path = latest_snapshot(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no stored version under {table_dir}")
    return spark.read.format(fmt).load(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def write_batch_snapshot(df: DataFrame, table_dir: str, batch_id: int) -> bool:
    """Writes ``df`` as the table's version for micro-batch ``batch_id``.

    A batch whose version is already complete is skipped (a replayed batch
    changes nothing); a failed earlier attempt is left alone and a new attempt
    folder is written beside it.  Returns whether anything was written.
    """
    spark = df.sparkSession
    prefix = f"{table_dir.rstrip('/')}/{_PREFIX}{batch_id:020d}"
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{prefix}-*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    if found is not None and len(found) > 0:
        return False
    df.write.mode("errorifexists").parquet(f"{prefix}-{uuid.uuid4().hex[:8]}")
    return True


class PartedTable:
    """A stored table in parts, of which a write replaces only those it names.

    The rows of each value of the column ``part`` lie in a folder of their own.  A
    version is a list of folders, one row per part, so a new version shares the
    folders of all parts it does not replace.  It counts once its list is written:
    until then, and if a write fails, readers see the version before.
    """

    def __init__(self, spark: SparkSession, path: str, part: str):
        self.spark, self.part = spark, part
        self.data, self.versions = f"{path.rstrip('/')}/data", f"{path.rstrip('/')}/versions"

    def folders(self) -> dict[str, str]:
        """The folder of every part in the current version."""
        latest = latest_snapshot(self.spark, self.versions)
        return {r["part"]: r["folder"] for r in self.spark.read.parquet(latest).collect()} if latest else {}

    def read(self, parts: list[str] | None = None) -> DataFrame | None:
        """The current rows, of some parts only if given; None without any."""
        return self.read_folders(self.folders(), parts)

    def read_folders(self, folders: dict[str, str], parts: list[str] | None = None) -> DataFrame | None:
        """As ``read``, of the version that ``folders`` lists."""
        paths = [f for p, f in folders.items() if parts is None or p in parts]
        if not paths:
            return None
        return self.spark.read.option("basePath", self.data).parquet(*paths).drop("version").withColumn(self.part, F.col(self.part).cast("string"))

    def replace(self, rows: DataFrame, parts: list[str] | None = None) -> None:
        """Makes ``rows`` the whole content of ``parts``, or of the table without
        these; parts without rows go."""
        root = f"{self.data}/version={new_version_name()}"
        rows.repartition(self.part).write.partitionBy(self.part).parquet(root)
        fs, path = _fs(self.spark, root)
        value = self.spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
        written = [f.getPath() for f in fs.listStatus(path) if f.isDirectory()]
        kept = {p: f for p, f in self.folders().items() if parts is not None and p not in parts}
        new = kept | {value(f.getName().split("=", 1)[1]): f.toString() for f in written}
        write_snapshot(self.spark.createDataFrame(list(new.items()), "part string, folder string").coalesce(1), self.versions)
