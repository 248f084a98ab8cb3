"""Token ids of a corpus as Parquet files that can be read in part.

A row holds a document's ids as a list, next to a few numbers about it.  Ids
repeat, so their column is dictionary-encoded, at 16 bits an id; numbers grow
with the row and are stored as deltas.  Row groups and pages are small and
pages are indexed: a reader that asks for some documents by id, or for the
numbers only, skips the rest of the file.

Files are written in parallel, each over a range of documents.  A row states
where it begins in its file's part only; the reader adds what the parts before
hold, so nothing is written twice.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .packing import END, word_tokens
from .text import map_texts

ROW = "doc_id long, part int, first long, n_tokens long, ids array<int>"
FORMAT = {
    "parquet.writer.version": "v2",  # deltas need it
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#first": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
}


def _encoded(tokenizer_path: str):
    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end, part, first = word_tokens(tokenizer_path), np.array([END], "<u4").tobytes(), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = batch.slice(at, 200)
                ids = [tokens.encode(text or "") + end for text in rows.column(1).to_pylist()]
                size = np.array([len(i) // 4 for i in ids])
                ends = np.cumsum(size)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                columns = [rows.column(0), pa.array(np.full(len(ids), part, np.int32)), pa.array(first + ends - size), pa.array(size), lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "first", "n_tokens", "ids"])
                first += int(ends[-1])

    return mapped


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str | None = None) -> None:
    """Writes the ids of ``docs`` (doc_id, text) to the new folder ``path``, in
    ascending order of doc_id, nulls first.

    ``tokenizer_path`` defaults to word_bpe_49k.json in the folder that
    TOKENIZER_DIR names.  A document ends with token 1, so a null or empty text
    has one token.  Repeated rows are written each; other columns are not.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    map_texts(ordered, _encoded(tokenizer_path), ROW).write.options(**FORMAT).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (the ids of all documents before it), n_tokens and ids of
    every document.  Filters on doc_id and the choice of columns reach the
    files; ``start`` is right for a part of the documents too."""
    rows = spark.read.schema(ROW).parquet(path)
    # One row per file written.
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return rows.join(F.broadcast(starts), "part").select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(3)
        ids, offsets = lists.values.to_numpy().astype("<u4", copy=False), lists.offsets.to_numpy()
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def checksums(tokens: DataFrame) -> DataFrame:
    """``tokens`` as read, with the CRC-32 of the ids (32 bits each, little-endian)
    in place of the ids: what two copies of a corpus can be compared by."""
    return map_texts(tokens, _checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
