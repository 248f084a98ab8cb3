"""Read the input tables of a tables folder, one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of ``tables_dir`` by name; Parquet keeps scans pruned and pushed down."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over the session's parallelism when its scan arrived in
    fewer splits (a small or unsplittable file), so CPU-heavy decoding uses
    every core.  A large input already has many splits and is left as it is,
    without a shuffle."""
    sc = df.sparkSession.sparkContext
    if df.rdd.getNumPartitions() < sc.defaultParallelism:
        return df.repartition(sc.defaultParallelism)
    return df


def read_log(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A logged topic table, spread for decoding."""
    return spread(read_table(spark, tables_dir, name))
