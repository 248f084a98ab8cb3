"""Removes long byte strings that occur more than once in a corpus.

A string of 200 bytes is repeated when it starts anywhere else, in the same
text or another.  The index is sparse: of every 200 bytes only the suffix that
begins with the smallest-hashed 32 bytes is kept, so two equal strings keep the
same suffix.  Each batch of documents gets a suffix array of its own, sorted by
the hashes of these beginnings; arrays of equal size merge, which leaves a
logarithmic number of levels.  One merge-scan over all levels puts equal
suffixes side by side.

An entry stands for all strings that keep its suffix.  When their whole text
has an equal, all are repeated; when only the beginning has one, they are
compared in groups of eight and then one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage, new_run_dir
from .text import U64, Hashes, blocks, map_texts, ranges

LENGTH = 200
GRAM = 32
GROUP = 8
#: head: hash of what all strings of an entry share; body: of all their text;
#: the strings start at ``start`` .. ``start + width - 1``; ``anchor`` is where
#: the kept suffix begins, counted from ``start``.
ENTRY = "head long, body long, key long, start int, width int, anchor int"


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` values in a row."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[: len(values) - step], values[step:])
        span += step
    return values


def kept_suffixes(grams: np.ndarray, low: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
    """First and last string of every entry and where its suffix begins: the
    leftmost gram with the smallest hash.  ``first`` .. ``last`` are strings in
    a row with the same smallest hash; a gram that recurs there makes several
    entries."""
    steps, place = np.arange(LENGTH - GRAM + 1), np.zeros(len(first), np.int64)
    for part in np.array_split(np.arange(len(first)), len(first) // 4096 + 1):
        begin = first[part]
        place[part] = (grams[begin[:, None] + steps] == low[begin][:, None]).argmax(axis=1) + begin
    extra = []
    again = place < last
    for a, b in zip(first[again], last[again], strict=True):
        places = a + np.flatnonzero(grams[a : b + len(steps)] == low[a])
        starts = np.concatenate([[a], places[:-1] + 1])
        used = starts <= b
        extra.append(np.stack([starts[used], np.minimum(places[used], b), places[used]]))
    entries = np.concatenate([np.stack([first, last, place])[:, ~again], *extra], axis=1)
    return tuple(entries)


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        size = np.maximum(np.diff(block.offsets) - LENGTH + 1, 0)
        if not size.any():
            continue
        hashes = Hashes(block.data)
        grams = hashes.windows(GRAM)
        low = smallest(grams, LENGTH - GRAM + 1)
        string, row = np.repeat(block.offsets[:-1], size) + ranges(size), np.repeat(np.arange(len(block)), size)
        change = np.flatnonzero((low[string[1:]] != low[string[:-1]]) | (row[1:] != row[:-1]))
        first, last, place = kept_suffixes(grams, low, string[np.concatenate([[0], change + 1])], string[np.append(change, len(string) - 1)])
        row = np.searchsorted(block.offsets, first, side="right") - 1
        body = hashes.spans(first, last + LENGTH)
        columns = [low[first].view(np.int64), body.view(np.int64), block.rows.column(0).take(pa.array(row)), *(c.astype(np.int32) for c in (first - block.offsets[row], last - first + 1, place - first))]
        yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], ["head", "body", "key", "start", "width", "anchor"])


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key for every different pair of doc_id and text."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.xxhash64("doc_id", text).alias("key"), "doc_id", text.alias("text"))


def merge_scan(entries: DataFrame) -> DataFrame:
    """Entries whose head occurs at least twice.  Sorted by head and body,
    equals are neighbours.  ``whole``: the body occurs twice, too.  ``compare``:
    the entry takes part in a closer comparison, because its body is alone or
    is the first of several, and another one under the same head is alone."""
    order = Window.partitionBy("head").orderBy("body")
    sides = {"before": F.lag("body").over(order), "after": F.lead("body").over(order)}
    seen = entries.withColumns(sides).filter("before IS NOT NULL OR after IS NOT NULL")
    follows = F.coalesce(F.col("before") == F.col("body"), F.lit(False))
    marked = seen.withColumn("whole", follows | F.coalesce(F.col("after") == F.col("body"), F.lit(False)))
    alone = F.max(~F.col("whole")).over(Window.partitionBy("head"))
    return marked.withColumn("compare", alone & ~follows).drop("before", "after")


class SuffixLevels:
    """Suffix arrays of all documents added so far, in levels of growing size."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.levels: list[tuple[int, DataFrame]] = []

    def _store(self, entries: DataFrame) -> tuple[int, DataFrame]:
        path = new_run_dir(self.spark, "suffix_levels")
        entries.sortWithinPartitions("head", "body").write.parquet(path)
        stored = self.spark.read.parquet(path)
        return stored.count(), stored

    def add(self, docs: DataFrame) -> None:
        """Indexes a batch; it merges with every level up to twice its size."""
        level = self._store(map_texts(keyed(docs).select("key", "text"), _entries, ENTRY))
        while self.levels and self.levels[-1][0] <= 2 * level[0]:
            level = self._store(self.levels.pop()[1].unionByName(level[1]).repartition("head"))
        self.levels.append(level)

    def matches(self) -> DataFrame:
        """Entries of any level that begin like another one, of any level."""
        entries = self.levels[0][1]
        for _, more in self.levels[1:]:
            entries = entries.unionByName(more)
        return merge_scan(entries)


def _entry_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of every entry in the row's list ``entries``; ``origin`` is
    where the row's own text begins in its document."""
    for block in blocks(batches):
        key, origin, lists = (block.rows.column(block.rows.schema.get_field_index(c)) for c in ("key", "origin", "entries"))
        row = np.repeat(np.arange(len(block)), lists.value_lengths().to_numpy())
        start, width, anchor = (lists.flatten().field(i).to_numpy().astype(np.int64) for i in range(3))
        begin, size = block.offsets[row] + start - origin.to_numpy()[row], width - 1 + LENGTH
        data = block.data[np.repeat(begin, size) + ranges(size)]
        ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
        texts = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(ends), pa.py_buffer(data)])
        yield pa.RecordBatch.from_arrays([key.take(pa.array(row)), *(pa.array(c.astype(np.int32)) for c in (start, width, anchor)), texts], ["key", "origin", "width", "anchor", "text"])


def _split(most: int):
    """Cuts entries, given with their text, into entries of up to ``most``
    strings, counted from the kept suffix so that equal texts are cut alike."""

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            key, origin = (block.rows.column(block.rows.schema.get_field_index(c)) for c in ("key", "origin"))
            width, anchor = (block.rows.column(block.rows.schema.get_field_index(c)).to_numpy().astype(np.int64) for c in ("width", "anchor"))
            row, at = np.repeat(np.arange(len(block)), width), ranges(width)
            group = (anchor[row] - at) // most
            first = np.flatnonzero(np.concatenate([[True], (group[1:] != group[:-1]) | (row[1:] != row[:-1])]))
            n = np.diff(np.append(first, len(row)))
            row, at, group = row[first], at[first], group[first]
            begin, hashes = block.offsets[row], Hashes(block.data)
            # What every string of a full group shares, also where this one is cut short.
            shared = begin + anchor[row] - group * most
            head = hashes.spans(shared, shared - most + 1 + LENGTH)
            body = hashes.spans(begin + at, begin + at + n - 1 + LENGTH) + (anchor[row] - at).astype(U64)
            rows = pa.array(row)
            numbers = [pa.array(c.astype(np.int32)) for c in (origin.to_numpy()[row] + at, n, anchor[row] - at)]
            yield pa.RecordBatch.from_arrays([pa.array(head.view(np.int64)), pa.array(body.view(np.int64)), key.take(rows), *numbers, origin.take(rows)], ["head", "body", "key", "start", "width", "anchor", "origin"])

    return mapped


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the strings in the row's list ``repeated``."""
    for block in blocks(batches):
        lists = block.rows.column(block.rows.schema.get_field_index("repeated"))
        row = np.repeat(np.arange(len(block)), lists.value_lengths().fill_null(0).to_numpy())
        start, width = (lists.flatten().field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(2))
        begin = block.offsets[row] + start
        edge = np.zeros(len(block.data) + 1, np.int64)
        np.add.at(edge, begin, 1)
        np.add.at(edge, begin + width - 1 + LENGTH, -1)
        gone = np.cumsum(edge)[:-1] > 0
        total = np.concatenate([[0], np.cumsum(gone)])
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        inside = block.offsets[:-1][np.diff(block.offsets) > 0]
        opens[inside] = gone[inside]
        spans = np.concatenate([[0], np.cumsum(opens)])
        removed = np.diff(total[block.offsets])
        kept = np.concatenate([[0], np.cumsum(np.diff(block.offsets) - removed)]).astype(np.int32)
        left = pa.Array.from_buffers(pa.binary(), len(block), [None, pa.py_buffer(kept), pa.py_buffer(block.data[~gone])])
        yield pa.RecordBatch.from_arrays([block.rows.column(0), left, *map(pa.array, (np.diff(block.offsets), removed, np.diff(spans[block.offsets])))], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])


def _texts_of(entries: DataFrame, texts: DataFrame) -> DataFrame:
    """Entries to compare closer, with their text, which lies in the row of
    ``texts`` with their key and origin."""
    still_open = entries.filter("compare").groupBy("key", "origin").agg(F.collect_set(F.struct("start", "width", "anchor")).alias("entries"))
    return map_texts(texts.select("key", "origin", "text").join(still_open, ["key", "origin"]), _entry_texts, "key long, origin int, width int, anchor int, text binary")


def remove_repeats(docs: DataFrame, levels: SuffixLevels | None = None) -> DataFrame:
    """doc_id, kept (the remaining bytes), n_bytes, n_removed and n_spans (the
    removed runs) for every row of ``docs`` (doc_id, text).

    ``levels`` is an index that holds ``docs`` already; without one a new index
    is made.  A null text counts as empty; texts under 200 bytes stay whole.
    """
    if levels is None:
        levels = SuffixLevels(docs.sparkSession)
        levels.add(docs)
    columns, schema = ["key", "origin", "start", "width", "anchor", "whole", "compare"], ENTRY + ", origin int"
    texts = keyed(docs)
    matches = cut_lineage(levels.matches().withColumn("origin", F.lit(0)).select(*columns), "repeat_matches")
    entry_texts = cut_lineage(_texts_of(matches, texts.withColumn("origin", F.lit(0))), "repeat_texts")
    groups = cut_lineage(merge_scan(map_texts(entry_texts, _split(GROUP), schema)).select(*columns), "repeat_groups")
    single = merge_scan(map_texts(_texts_of(groups, entry_texts), _split(1), schema)).select(*columns)
    repeated = matches.unionByName(groups).unionByName(single).filter("whole")
    spans = repeated.groupBy("key").agg(F.collect_set(F.struct("start", "width")).alias("repeated"))
    joined = texts.join(spans, "key", "left").select("doc_id", "text", "repeated")
    return map_texts(joined, _cut_out, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
