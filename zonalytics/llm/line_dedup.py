"""Reversible removal of lines that repeat across documents.

A line's key is the line without surrounding white space and with A-Z in lower
case; keys of at least ten characters count.  ``LineIndex`` keeps an exact
table of which document holds which key, and cuckoo filters, one per shard,
of the keys that two or more documents hold.  Documents can be inserted and
deleted again; only lines that the filters pass are looked up in the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage, new_run_dir
from .cuckoo import CuckooFilter
from .text import U64, Block, Hashes, blocks, doc_key, map_texts, words

MIN_CHARACTERS = 10
SHARD_KEYS = 200_000
#: Copies of each filter, so that lines of one hot key spread over as many tasks.
FILTER_COPIES = 8
KEY = ["h1", "h2"]


def line_keys(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per line: its row, start and end, and the two halves of its key (both
    zero where the key is too short to count)."""
    data, offsets = block.data, block.offsets
    breaks = np.flatnonzero(data == 10)
    row = np.concatenate([np.arange(len(block)), np.searchsorted(offsets, breaks, side="right") - 1])
    start, end = np.concatenate([offsets[:-1], breaks + 1]), np.concatenate([offsets[1:], breaks])
    start, end, row = start[np.lexsort((start, row))], end[np.lexsort((end, row))], np.sort(row)
    word_start, word_end, _ = words(block)
    low, high = np.searchsorted(word_start, start), np.searchsorted(word_end, end, side="right")
    filled = np.flatnonzero(low < high)
    a, b = word_start[low[filled]], word_end[high[filled] - 1]
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    long_enough = characters[b] - characters[a] >= MIN_CHARACTERS
    filled, a, b = filled[long_enough], a[long_enough], b[long_enough]
    h1, h2 = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
    h1[filled] = Hashes(data, lower=True).spans(a, b).view(np.int64)
    h2[filled] = Hashes(data, lower=True, seed=1).spans(a, b).view(np.int64)
    return row, start, end, h1, h2


def _held_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        row, _, _, h1, h2 = line_keys(block)
        docs = block.rows.column(0).to_numpy()
        keep = (h1 != 0) | (h2 != 0)
        held = np.unique(np.stack([docs[row[keep]], h1[keep], h2[keep]]), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in held], ["doc", *KEY])


def _without_dropped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the lines whose key is in the row's list ``dropped``."""
    for block in blocks(batches):
        row, start, end, h1, h2 = line_keys(block)
        dropped = block.rows.column(block.rows.schema.get_field_index("dropped"))
        lists = dropped.combine_chunks() if isinstance(dropped, pa.ChunkedArray) else dropped
        flat = lists.flatten()
        owner = np.repeat(np.arange(len(block)), np.asarray(lists.value_lengths().fill_null(0)))
        mark = lambda rows, a, b: np.rec.fromarrays([rows.astype(np.int64), a, b], names="r,a,b")
        gone = np.isin(mark(row, h1, h2), mark(owner, flat.field(0).to_numpy(zero_copy_only=False), flat.field(1).to_numpy(zero_copy_only=False)))
        n_lines = np.bincount(row, minlength=len(block))
        n_dropped = np.bincount(row[gone], minlength=len(block))
        body, texts = block.data.tobytes(), []
        first = np.concatenate([[0], np.cumsum(n_lines)])
        for i in range(len(block)):
            if not n_dropped[i]:
                texts.append(body[block.offsets[i] : block.offsets[i + 1]])
                continue
            kept = first[i] + np.flatnonzero(~gone[first[i] : first[i + 1]])
            texts.append(b"\n".join([body[start[k] : end[k]] for k in kept]))
        columns = {n: c for n, c in zip(block.rows.schema.names, block.rows.columns, strict=True) if n != "dropped"}
        columns["text"] = pa.array(texts, pa.binary()).cast(pa.string())
        columns |= {"n_lines": pa.array(n_lines), "n_dropped": pa.array(n_dropped)}
        yield pa.RecordBatch.from_pydict(columns)


class LineIndex:
    """Lines held by a changing set of documents, under a folder of the shared
    storage.  A document is one doc_id; inserting the same row twice is the
    same as once, and rows without a doc_id count as one document after all
    others."""

    def __init__(self, spark: SparkSession, shards: int | None = None):
        self.spark = spark
        self.shards = shards
        self.held: DataFrame | None = None
        self.filters: DataFrame | None = None

    def _store(self, held: DataFrame) -> None:
        """Keeps ``held`` as the exact table and brings the filters up to date
        with the keys that became repeated or stopped being so."""
        path = new_run_dir(self.spark, "line_index")
        held.write.parquet(path)
        before, self.held = self.held, self.spark.read.parquet(path)
        if self.shards is None:
            self.shards = max(1, -(-self.held.count() // SHARD_KEYS))
        now = self.repeated().select(*KEY, F.lit(1).alias("change"))
        if before is not None:
            was = self._repeated(before).select(*KEY, F.lit(-1).alias("change"))
            now = now.unionByName(was).groupBy(*KEY).agg(F.sum("change").alias("change")).filter("change != 0")
        changes = now.select(self._shard().alias("shard"), "h1", "change")
        none = self.spark.createDataFrame([], "shard int, filter binary")
        grouped = changes.groupBy("shard").cogroup((self.filters or none).groupBy("shard"))
        self.filters = cut_lineage(grouped.applyInPandas(_updated_filter, "shard int, filter binary"), "line_filters")

    def _shard(self):
        return F.pmod("h2", F.lit(self.shards)).cast("int")

    @staticmethod
    def _repeated(held: DataFrame) -> DataFrame:
        counts = held.groupBy(*KEY).agg(F.count(F.lit(1)).alias("documents"), F.min("doc").alias("first"))
        return counts.filter("documents > 1")

    def repeated(self) -> DataFrame:
        """Exact reference counts: h1, h2, documents and the first holder of
        every key that at least two documents hold."""
        return self._repeated(self.held)

    def insert(self, docs: DataFrame) -> None:
        """Adds the lines of ``docs`` (doc_id, text)."""
        new = map_texts(docs.select(doc_key().alias("doc"), "text"), _held_keys, "doc long, h1 long, h2 long")
        # Rows of one doc_id may repeat a line.
        self._store((new if self.held is None else self.held.unionByName(new)).distinct())

    def delete(self, docs: DataFrame) -> None:
        """Takes the documents with the doc_id values of ``docs`` out again."""
        gone = docs.select(doc_key().alias("doc")).distinct()
        self._store(self.held.join(gone, "doc", "left_anti"))

    def redundant(self) -> DataFrame:
        """doc, h1, h2 of every held line that an earlier document also holds."""
        place = [F.pmod(F.xxhash64("doc"), F.lit(FILTER_COPIES)).cast("int").alias("copy"), self._shard().alias("shard")]
        lines = self.held.select("doc", *KEY, *place)
        copies = self.filters.select("filter", "shard", F.explode(F.sequence(F.lit(0), F.lit(FILTER_COPIES - 1))).alias("copy"))
        # Each filter comes first in its group, so a task holds one filter at a time.
        mixed = lines.unionByName(copies, allowMissingColumns=True).repartition("shard", "copy")
        ordered = mixed.sortWithinPartitions("shard", "copy", F.col("filter").isNull())
        passed = map_texts(ordered, _passed, "doc long, h1 long, h2 long")
        return passed.join(self.repeated(), KEY).filter("doc > first").select("doc", *KEY)

    def clean(self, docs: DataFrame) -> DataFrame:
        """``docs``, all inserted before, without the lines that an earlier
        document holds, and with n_lines (before) and n_dropped.  Columns of
        these names are replaced; a null text becomes an empty one."""
        dropped = self.redundant().groupBy("doc").agg(F.collect_list(F.struct(*KEY)).alias("dropped"))
        kept = docs.drop("n_lines", "n_dropped", "dropped")
        row = F.struct(*[F.col(f"`{c}`") for c in kept.columns if c != "text"])
        joined = kept.select(doc_key().alias("doc"), row.alias("row"), "text").join(dropped, "doc", "left").drop("doc")
        fields = kept.select(row.alias("row")).schema["row"].dataType.simpleString()
        cleaned = map_texts(joined, _without_dropped, f"row {fields}, text string, n_lines long, n_dropped long")
        order = [F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in kept.columns]
        return cleaned.select(*order, "n_lines", "n_dropped")


def _updated_filter(changes: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
    shard = int((changes if len(changes) else stored)["shard"].iloc[0])
    table = CuckooFilter(state=stored["filter"].iloc[0]) if len(stored) else CuckooFilter(SHARD_KEYS // 2)
    hashes = changes["h1"].to_numpy(np.int64).view(U64)
    table.insert(hashes[changes["change"].to_numpy() > 0])
    table.delete(hashes[changes["change"].to_numpy() < 0])
    return pd.DataFrame({"shard": [shard], "filter": [table.to_bytes()]})


def _passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines that the filter of their shard passes; a shard without a filter
    has no repeated key."""
    current, place = None, (-1, -1)
    for batch in batches:
        doc, h1, h2, copy, shard, states = batch.columns
        copy, shard = copy.to_numpy(), shard.to_numpy()
        cuts = np.flatnonzero(np.asarray(states.is_valid()))
        out = []
        for start, stop in zip([0, *(cuts + 1)], [*cuts, batch.num_rows], strict=True):
            if start:
                current = CuckooFilter(state=states[start - 1].as_py())
                place = (copy[start - 1], shard[start - 1])
            at = start + np.flatnonzero((copy[start:stop] == place[0]) & (shard[start:stop] == place[1]))
            if len(at):
                hashes = h1.take(pa.array(at)).to_numpy().view(U64)
                out.append(at[current.contains(hashes)])
        if out:
            rows = pa.array(np.concatenate(out))
            yield pa.RecordBatch.from_arrays([c.take(rows) for c in (doc, h1, h2)], ["doc", *KEY])


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that a document with a smaller doc_id holds."""
    index = LineIndex(docs.sparkSession)
    index.insert(docs)
    return index.clean(docs)
