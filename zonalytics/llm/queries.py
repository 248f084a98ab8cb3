"""The operators applied to the tables of a folder, one query each.

Every query takes the session and the tables folder and covers the whole
table; results carry the document's id instead of its text.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..sources.tables import read_table
from . import alignment, decontamination, line_dedup, merkle, packing, pii, quality_model, quality_rules, repeats, secrets, shingle_join, spans, token_files


def quality_rules_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts behind the quality rules and the verdict on every document."""
    judged = quality_rules.judge(read_table(spark, tables_dir, "documents"))
    return judged.select("doc_id", "statistics.*", "base_failed", "kept", "rejected_by")


def line_dedup_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dropped from every document and the digest of what is left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    cleaned = line_dedup.remove_repeated_lines(docs)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def quality_model_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A learnt quality score for every document, and whether it is good enough."""
    scored = quality_model.score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def secrets_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts by pattern, digest and spans."""
    return spans.summary(secrets.find_secrets(read_table(spark, tables_dir, "documents")), secrets.KINDS)


def personal_data_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by pattern, digest and spans."""
    return spans.summary(pii.find_personal_data(read_table(spark, tables_dir, "documents")), pii.KINDS)


def decontamination_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents, one row per document and item."""
    return decontamination.find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def packing_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    return packing.pack(read_table(spark, tables_dir, "documents"))


def similar_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that near copies link, by their smallest doc_id."""
    return shingle_join.link_similar(read_table(spark, tables_dir, "documents"))


def repeated_strings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes removed from every document because they occur elsewhere too."""
    cleaned = repeats.remove_repeats(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def manifest_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Merkle manifest of all documents by language, and every document checked
    against its root as if received over a channel that puts a third of the texts
    into lower case."""
    docs = read_table(spark, tables_dir, "documents")
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    hit = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    received = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    leaves = docs.select("doc_id", "lang", merkle.leaf(*columns, F.col("text")).alias("leaf"), F.when(hit, merkle.leaf(*columns, received)).alias("received"))
    found = merkle.Manifest("lang").append(leaves).witnesses()
    root = merkle.folded(F.col("row.leaf"), F.col("steps"))
    proofs = found.select("row.*", "subroot", root.alias("root"), F.sha2(merkle.siblings(F.col("steps")), 256).alias("proof_sha256"),
                          merkle.folded(F.coalesce("row.received", "row.leaf"), F.col("steps")).alias("folded_root"))
    return proofs.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def token_files_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as token ids and read back: where each begins, its
    length and the checksum of its ids."""
    path = new_run_dir(spark, "tokens")
    token_files.write_tokens(read_table(spark, tables_dir, "documents"), path)
    return token_files.checksums(token_files.read_tokens(spark, path))


def alignment_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    return alignment.align(read_table(spark, tables_dir, "documents"), digest=True).withColumnRenamed("groups", "groups_sha256")
