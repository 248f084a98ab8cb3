"""Aligns the tokens that two tokenizers make of the same texts.

Both sides cut a text's bytes into tokens.  An as-of join finds the other side's
token that covers each token's start; both directions together give every pair
of tokens that overlap.  Where tokens of both sides end at the same byte, a
group ends: it spells the same bytes in both vocabularies.

Pairs of ids are counted over the corpus.  A task numbers the pairs of each
stretch of documents, so documents refer to them by short numbers, and only one
row per stretch and pair is shuffled to be counted; the counts then return to
their stretch.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .text import Block, blocks, key_groups, map_texts

#: How the byte-level vocabulary splits text before it looks for tokens.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: More than any id of the second tokenizer: a pair of ids is one number.
SECOND = 1 << 20
#: Text bytes of a stretch whose pairs are numbered together.
STRETCH = 16 << 20

NUMBERS = ("n_a", "n_b", "n_groups", "n_links")
_SCHEMA = "stretch long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, refs array<int>, times array<int>, pairs array<long>, totals array<long>"
_TYPES = {"long": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32()), "array<long>": pa.list_(pa.int64())}
_ALIGNED = pa.schema([(name, _TYPES[kind]) for name, kind in map(str.split, _SCHEMA.split(", "))])
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long"


class BytePairs:
    """The byte-level tokenizer.  Its fast form gives up on very long runs of
    white space, which the other one then takes; their ids are the same."""

    def __init__(self, folder: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.bytes = sorted(ranks, key=ranks.get)
        self.fast = tiktoken.Encoding("byte pairs", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.slow = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        self.slow.encode_special_tokens = True

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self._one(" " + text) for text in texts]

    def _one(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.uint32)


class Pieces:
    """The sentence-piece tokenizer, which puts a space before a text itself."""

    def __init__(self, folder: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.uint32) for ids in self.model.encode(texts, num_threads=1)]


@lru_cache(maxsize=1)
def tokenizers_of(folder: str) -> tuple[BytePairs, Pieces, np.ndarray, np.ndarray, np.ndarray]:
    """Both tokenizers, the length of each of their tokens, and every id as text
    with each of the marks that may follow it."""
    a, b = BytePairs(folder), Pieces(folder)
    lengths = [np.array([len(t) for t in side.bytes]) for side in (a, b)]
    marked = np.array([f"{i}{mark}" for mark in ",|;" for i in range(max(map(len, lengths)))], object)
    return a, b, *lengths, marked


class Aligned:
    """Alignment of a block of texts.  Tokens are placed by their bytes in the
    block, so a place stands for a document and an offset in it."""

    def __init__(self, texts: list[str], folder: str):
        a, b, length_a, length_b, self.marked = tokenizers_of(folder)
        ids_a, ids_b = a.encode(texts), b.encode(texts)
        for i, text in enumerate(texts):
            whole = b" " + text.encode()
            if not text or any(b"".join([side.bytes[t] for t in ids[i].tolist()]) != whole for side, ids in ((a, ids_a), (b, ids_b))):
                ids_a[i] = ids_b[i] = np.zeros(0, np.uint32)
        #: First token of each text on both sides, and the end.
        self.first_a, self.first_b = (np.cumsum([0, *map(len, ids)]) for ids in (ids_a, ids_b))
        self.a, self.b = (np.concatenate(ids).astype(np.int64) for ids in (ids_a, ids_b))
        self.end_a, self.end_b = np.cumsum(length_a[self.a]), np.cumsum(length_b[self.b])
        self.start_a, self.start_b = self.end_a - length_a[self.a], self.end_b - length_b[self.b]

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the tokens on both sides of every overlap."""
        if not len(self.a):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        side_a = pd.DataFrame({"start": self.start_a, "a": np.arange(len(self.a))})
        side_b = pd.DataFrame({"start": self.start_b, "b": np.arange(len(self.b))})
        covering_b = pd.merge_asof(side_a, side_b, on="start")
        covering_a = pd.merge_asof(side_b, side_a, on="start")
        # Tokens that start together were found from the first side already.
        covering_a = covering_a[self.start_a[covering_a["a"]] != covering_a["start"]]
        return tuple(np.concatenate([covering_b[c].to_numpy(), covering_a[c].to_numpy()]).astype(np.int64) for c in "ab")

    def groups(self) -> tuple[np.ndarray, list[str]]:
        """How many groups each text has, and the groups as text: ids of the first
        side, a bar, ids of the second, groups apart by semicolons."""
        ends = np.intersect1d(self.end_a, self.end_b, assume_unique=True)
        group_a, group_b = np.searchsorted(ends, self.end_a), np.searchsorted(ends, self.end_b)
        of_a, of_b = np.arange(len(self.a)), np.arange(len(self.b))
        marks = np.zeros(len(self.a) + len(self.b), np.int64)
        size = len(self.marked) // 3
        marks[of_a + np.searchsorted(group_b, group_a)] = self.a + size * np.isin(self.end_a, ends, assume_unique=True)
        marks[of_b + np.searchsorted(group_a, group_b, side="right")] = self.b + 2 * size * np.isin(self.end_b, ends, assume_unique=True)
        bounds = self.first_a + self.first_b
        texts = ["".join(self.marked[marks[i:j]].tolist())[:-1] for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
        last = np.concatenate([[0], self.end_a])[self.first_a]
        return np.diff(np.searchsorted(ends, last, side="right")), texts


def _lists(values: np.ndarray, row: np.ndarray, rows: int) -> pa.ListArray:
    """``values`` by their ``row``, which ascends."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(rows + 1)), pa.int32()), pa.array(values.astype(np.int32)))


def _stretch(parts: list[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]], number: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``parts`` with their pairs as numbers, and a row with the pair
    behind each number and how often it is linked in all of them."""
    pairs, index = np.unique(np.concatenate([pair for _, _, pair, _ in parts]), return_inverse=True)
    totals = np.bincount(index, np.concatenate([times for *_, times in parts]), len(pairs)).astype(np.int64)
    names = _ALIGNED.names
    whole = [pa.array([x], _ALIGNED.field(n).type) for n, x in zip(names, [number, *[None] * 8, pairs, totals], strict=True)]
    yield pa.RecordBatch.from_arrays(whole, names)
    at = 0
    for batch, row, pair, times in parts:
        lists = _lists(index[at : at + len(pair)], row, len(batch)), _lists(times, row, len(batch))
        none = pa.nulls(len(batch), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(batch), number)), *batch.columns, *lists, none, none], names)
        at += len(pair)


def _aligned(folder: str, digest: bool):
    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, held = TaskContext.get().partitionId() << 32, [], 0
        for block in blocks(batches):
            aligned = Aligned([t or "" for t in block.rows.column(1).to_pylist()], folder)
            a, b = aligned.links()
            row = np.searchsorted(aligned.first_a, a, side="right") - 1
            found, times = np.unique(row << 40 | aligned.a[a] << 20 | aligned.b[b], return_counts=True)
            n_groups, groups = aligned.groups()
            if digest:
                groups = [sha256(g.encode()).hexdigest() if g else "" for g in groups]
            numbers = np.diff(aligned.first_a), np.diff(aligned.first_b), n_groups, np.bincount(row, minlength=len(block))
            batch = pa.RecordBatch.from_arrays([block.rows.column(0), *map(pa.array, numbers), pa.array(groups, pa.string())], ["doc_id", *NUMBERS, "groups"])
            parts.append((batch, found >> 40, found & (1 << 40) - 1, times))
            held += len(block.data)
            if held >= STRETCH:
                yield from _stretch(parts, number)
                number, parts, held = number + 1, [], 0
        if parts:
            yield from _stretch(parts, number)

    return mapped


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over every document's links; a stretch's counts come before its rows."""
    for rows in key_groups(batches, ["stretch"]):
        rows = rows.combine_chunks()
        counts = rows.column("counts")[0].values
        count, best = (counts.field(n).to_numpy(zero_copy_only=False) for n in ("count", "best"))
        docs = rows.slice(1)
        refs, times = (docs.column(n).combine_chunks() for n in ("refs", "times"))
        refs, times, row = refs.flatten().to_numpy(), times.flatten().to_numpy(), np.repeat(np.arange(len(docs)), refs.value_lengths().to_numpy())
        sums = [np.bincount(row, times * of[refs], len(docs)).astype(np.int64) for of in (best, count)]
        kept = docs.select(["doc_id", *NUMBERS, "groups"])
        yield from kept.append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1])).to_batches()


def align(docs: DataFrame, folder: str | None = None, digest: bool = False) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): the tokens of both tokenizers,
    the groups that both end together, and the links, which are the pairs of
    tokens that share a byte.

    A pair of ids counts as often as it is linked in all ``docs``; ``count_sum``
    adds this up over a document's links, and ``n_best`` are those whose pair is
    the most frequent of its second id.  ``groups`` spells the groups out as
    `a1,a2|b1;a3|b2,b3`, or is the SHA-256 of that with ``digest``.

    ``folder`` holds the tokenizer files and defaults to TOKENIZER_DIR.  Texts
    that are null or empty, or whose tokens do not spell them byte by byte, have
    no tokens: zeros and an empty text.  Repeated rows count each.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    stretches = cut_lineage(map_texts(texts, _aligned(folder or os.environ["TOKENIZER_DIR"], digest), _SCHEMA), "aligned_texts")
    pairs = stretches.filter("pairs is not null").select("stretch", F.posexplode(F.arrays_zip("pairs", "totals")).alias("at", "of"))
    pairs = pairs.select("stretch", "at", F.col("of.pairs").alias("pair"), F.col("of.totals").alias("total"))
    counts = pairs.groupBy("pair").agg(F.sum("total").alias("count")).withColumn("second", F.col("pair") % SECOND)
    # At most one row per id of the second tokenizer.
    highest = counts.groupBy("second").agg(F.max("count").alias("highest"))
    counts = counts.join(F.broadcast(highest), "second").select("pair", "count", (F.col("count") == F.col("highest")).cast("long").alias("best"))
    known = pairs.join(counts, "pair").groupBy("stretch").agg(F.sort_array(F.collect_list(F.struct("at", "count", "best"))).alias("counts"))
    rows = stretches.filter("pairs is null").drop("pairs", "totals").unionByName(known, allowMissingColumns=True)
    ordered = rows.repartition("stretch").sortWithinPartitions("stretch", F.col("counts").isNull())
    return map_texts(ordered, _scored, RESULT).select("doc_id", *NUMBERS, "n_best", "count_sum", "groups")
