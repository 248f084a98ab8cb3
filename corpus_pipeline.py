"""Prepares the documents table for language-model training.

Junk goes first, then lines that repeat across documents, near copies and
documents that hold benchmark items; the rest is packed into sequences.  Every
stage is written as Parquet and read again as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.llm.decontamination import remove_contaminated
from zonalytics.llm.line_dedup import remove_repeated_lines
from zonalytics.llm.packing import pack
from zonalytics.llm.quality_rules import judge
from zonalytics.llm.shingle_join import keep_one
from zonalytics.session import cut_lineage
from zonalytics.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return judge(docs).filter("kept").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that an earlier document holds; n_chars follows."""
    cleaned = remove_repeated_lines(docs).select(*docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of similar ones."""
    return keep_one(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in which no benchmark item was found."""
    return remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each token of the remaining documents goes."""
    return pack(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
