"""Finds benchmark items inside training documents.

The test items, cut into pieces of at most 32 words, form an inverted index
whose BM25 impacts are scaled so that a piece scores 1 against itself.  Every
passage of every document (64 words, every 32) is a query.  Three bounds are
tried in turn, each from the largest impacts: of a word anywhere, of a word in a
block of pieces, and the true score; whatever stays above the threshold is
retrieved, without a top-k.  A retrieved item counts when the text around the
passage holds enough of both its question and its answer.  One edited word spoils
most word groups of a short part, so once enough of the whole item is found, its
parts are compared word by word.  Words are runs of letters and digits in any
case.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import MARKS, Hashes, blocks, map_texts, ranges, words

PIECE_WORDS = 32
BLOCK_PIECES = 16
#: Items indexed at once; more items are searched in as many passes.
SHARD_ITEMS = 500
MIN_SCORE = 0.5
MIN_OVERLAP = 0.6
GRAM = 3
K1, B = 1.2, 0.75
MATCH = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


def answer_of(text: str) -> str:
    """The last sentence of an item is its answer, what comes before it the
    question; an item of one sentence is both."""
    return [p for p in re.split(r"(?<=[.!?])\s+|\n+", text.strip()) if p.strip()][-1]


def word_hashes(text: str) -> np.ndarray:
    block = next(blocks([pa.RecordBatch.from_pydict({"text": [text]})]))
    start, end, _ = words(block, MARKS)
    return Hashes(block.data, lower=True).spans(start, end)


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` words in a row."""
    n = max(len(hashes) - size + 1, 0)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    return total


def in_place(item: np.ndarray, text: np.ndarray, size: int) -> np.ndarray:
    """Which words of ``item`` stand in ``text`` as far from a shared gram as in
    the item, give or take one word."""
    own, other = grams(item, size), grams(text, size)
    order = np.argsort(other, kind="stable")
    low, high = (np.searchsorted(other[order], own, side) for side in ("left", "right"))
    shifts = order[np.repeat(low, high - low) + ranges(high - low)] - np.repeat(np.arange(len(own)), high - low)
    found = np.zeros(len(item), bool)
    for shift in np.unique(np.add.outer(shifts, (-1, 0, 1))):
        start, stop = max(0, -shift), min(len(item), len(text) - shift)
        if start < stop:
            found[start:stop] |= item[start:stop] == text[start + shift : stop + shift]
    return found


class ItemParts:
    """The words of an item and the grams of its question and its answer.  A part
    shorter than a gram takes words of the other one along."""

    def __init__(self, text: str, hashes: np.ndarray):
        self.hashes, self.size = hashes, min(GRAM, len(hashes))
        answer = len(word_hashes(answer_of(text)))
        question = len(hashes) - answer or answer
        self.words = slice(0, question), slice(len(hashes) - answer, None)
        self.grams = [np.unique(grams(h, self.size)) for h in (hashes[: max(question, self.size)], hashes[-max(answer, self.size) :])]
        self.all_grams = np.unique(grams(hashes, self.size))

    def overlaps(self, text: np.ndarray, least: float) -> tuple[float, float]:
        """Shares of question and answer found in ``text``.  Where enough of the
        whole item is found, words in place count too, and a part that would
        fall below ``least`` by one edited word is as good as the whole."""
        around = grams(text, self.size)
        question, answer = (float(np.isin(part, around).mean()) for part in self.grams)
        whole = float(np.isin(self.all_grams, around).mean())
        if min(question, answer) >= least or whole < least:
            return question, answer
        found = in_place(self.hashes, text, self.size)
        shares = [float(found[part].mean()) if len(found[part]) - 1 >= least * len(found[part]) else whole for part in self.words]
        return max(question, shares[0]), max(answer, shares[1])


def pieces_of(hashes: np.ndarray) -> list[np.ndarray]:
    """An item's words in pieces.  A short rest would match by a few words: it
    takes words of the piece before along."""
    cut = [hashes[at : at + PIECE_WORDS] for at in range(0, len(hashes), PIECE_WORDS)]
    return [h if len(h) >= PIECE_WORDS // 2 else hashes[-PIECE_WORDS:] for h in cut]


class Statistics(NamedTuple):
    """Of the pieces of all items: their number, their mean length and how many
    hold each word of an index's vocabulary."""

    pieces: int
    mean_words: float
    holding: tuple[int, ...]


def _count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many pieces hold each word; without a word, how many there are and
    their words."""
    for batch in batches:
        pieces = [p for text in batch.column(0).to_pylist() for p in pieces_of(word_hashes(text))]
        if pieces:
            word, count = np.unique(np.concatenate([np.unique(p) for p in pieces]), return_counts=True)
            columns = [*word.view(np.int64).tolist(), None], [*count.tolist(), len(pieces)], [*[0] * len(word), sum(map(len, pieces))]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["word", "pieces", "words"])


class ItemIndex:
    """Inverted index of test items: for each word its impact on every piece,
    and the largest impact in each block of pieces and overall."""

    def __init__(self, items: tuple[tuple[int, str], ...], statistics: Statistics):
        hashed = [word_hashes(text) for _, text in items]
        pieces = [(i, piece) for i, h in enumerate(hashed) for piece in pieces_of(h)]
        self.item = np.array([i for i, _ in pieces], np.int64)
        self.length = np.array([len(h) for h in hashed], np.int64)
        self.ids = [item_id for item_id, _ in items]
        self.parts = [ItemParts(text, h) for (_, text), h in zip(items, hashed, strict=True)]
        flat = np.concatenate([h for _, h in pieces]) if pieces else np.zeros(0, np.uint64)
        self.vocabulary, term = np.unique(flat, return_inverse=True)
        size = np.array([len(h) for _, h in pieces], np.int64)
        blocks_needed = -(-max(len(pieces), 1) // BLOCK_PIECES)
        tf = np.zeros((len(self.vocabulary), blocks_needed * BLOCK_PIECES), np.float32)
        np.add.at(tf, (term, np.repeat(np.arange(len(pieces)), size)), 1)
        df = np.array(statistics.holding, np.int64)
        idf = np.log1p((statistics.pieces - df + 0.5) / (df + 0.5))
        norm = np.ones(tf.shape[1])
        norm[: len(pieces)] = 1 - B + B * size / max(statistics.mean_words, 1)
        impact = idf[:, None] * tf * (K1 + 1) / (tf + K1 * norm)
        self.impact = (impact / np.maximum(impact.sum(axis=0), 1e-9)).astype(np.float32)
        self.in_block = self.impact.reshape(len(self.vocabulary), blocks_needed, BLOCK_PIECES).max(axis=2)
        self.anywhere = np.append(self.in_block.max(axis=1, initial=0), np.float32(0))

    def terms(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word in the vocabulary; its size for unknown words."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        at = np.searchsorted(self.vocabulary, hashes)
        known = self.vocabulary[np.minimum(at, len(self.vocabulary) - 1)] == hashes
        return np.where(known, at, len(self.vocabulary))

    def retrieve(self, term: np.ndarray, passage: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Passage, item and score wherever a passage's distinct words reach
        ``least`` on a piece.  ``passage`` numbers the passage of each word."""
        bound = np.bincount(passage, self.anywhere[term])
        hopeful = (bound[passage] >= least) & (term < len(self.vocabulary))
        pairs = np.unique(passage[hopeful] * np.int64(len(self.vocabulary) + 1) + term[hopeful])
        passage, term = np.divmod(pairs, len(self.vocabulary) + 1)
        found = []
        starts = np.flatnonzero(np.diff(passage, prepend=-1))
        for chunk in np.array_split(np.arange(len(starts)), max(1, len(pairs) // 20_000)):
            if not len(chunk):
                continue
            low, high = starts[chunk[0]], starts[chunk[-1] + 1] if chunk[-1] + 1 < len(starts) else len(pairs)
            own, begin = term[low:high], starts[chunk] - low
            promising = np.add.reduceat(self.in_block[own], begin, axis=0) >= least - 1e-4
            for block in np.flatnonzero(promising.any(axis=0)):
                columns = slice(block * BLOCK_PIECES, (block + 1) * BLOCK_PIECES)
                score = np.add.reduceat(self.impact[own, columns], begin, axis=0)
                row, column = np.nonzero((score >= least) & promising[:, block, None])
                found.append((passage[starts[chunk[row]]], self.item[block * BLOCK_PIECES + column], score[row, column]))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


@lru_cache(maxsize=2)
def index_of(items: tuple[tuple[int, str], ...], statistics: Statistics) -> ItemIndex:
    return ItemIndex(items, statistics)


def _matches(items: tuple[tuple[int, str], ...], statistics: Statistics, least: float, overlap: float):
    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = index_of(items, statistics)
        for block in blocks(batches):
            start, end, first = words(block, MARKS)
            hashes = Hashes(block.data, lower=True).spans(start, end)
            term = index.terms(hashes)
            # Half passages are numbered so that no passage spans two documents.
            n = np.diff(first)
            halves = -(-n // PIECE_WORDS) + 1
            begin = np.cumsum(halves) - halves
            half = np.repeat(begin, n) + ranges(n) // PIECE_WORDS + 1
            passage, item, score = index.retrieve(np.concatenate([term, term]), np.concatenate([half, half - 1]), least)
            doc = np.searchsorted(begin, passage, side="right") - 1
            rows: dict[tuple[int, int], tuple[float, float, float]] = {}
            for p, i, d, s in zip(passage, item, doc, score, strict=True):
                at = first[d] + (p - begin[d] - 1) * PIECE_WORDS
                low, high = max(at - index.length[i], first[d]), min(at + 2 * PIECE_WORDS + index.length[i], first[d + 1])
                question, answer = index.parts[i].overlaps(hashes[low:high], overlap)
                if question >= overlap and answer >= overlap:
                    rows[d, i] = max(rows.get((d, i), (0.0, 0.0, 0.0)), (float(s), question, answer))
            if rows:
                ids = block.rows.column(0).to_pylist()
                found = [(ids[d], index.ids[i], *values) for (d, i), values in rows.items()]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

    return mapped


def find_contamination(docs: DataFrame, benchmark: DataFrame, least: float = MIN_SCORE, overlap: float = MIN_OVERLAP) -> DataFrame:
    """doc_id, item_id, score and overlaps of every item of ``benchmark``
    (item_id, text) found in a document of ``docs``, once per row of ``docs``.

    Null and empty texts match nothing, nor do items without an item_id or a
    word.  The items are taken to the driver SHARD_ITEMS at a time; words weigh the
    same in every such part, so scores do not depend on how the items are dealt.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").dropna().dropDuplicates().persist()
    shards = max(1, -(-items.count() // SHARD_ITEMS))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    # One row per distinct word of the items.
    counted = map_texts(items.select("text"), _count_pieces, "word long, pieces long, words long").groupBy("word").agg(F.sum("pieces"), F.sum("words"))
    counts = {word: rest for word, *rest in counted.collect()}
    pieces, length = counts.pop(None, (0, 0))
    found = None
    for shard in range(shards):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == shard).collect()
        held = tuple(sorted((r["item_id"], r["text"]) for r in rows if r["text"].strip()))
        if held:
            vocabulary = np.unique(np.concatenate([word_hashes(text) for _, text in held])).view(np.int64).tolist()
            statistics = Statistics(pieces, length / max(pieces, 1), tuple(counts[word][0] for word in vocabulary))
            part = map_texts(texts, _matches(held, statistics, least, overlap), MATCH)
            found = part if found is None else found.unionByName(part)
    items.unpersist()
    return found if found is not None else docs.sparkSession.createDataFrame([], MATCH)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no item of ``benchmark`` was found.  Rows
    without a doc_id go only if such a row holds an item."""
    name = "found_id"
    while name in docs.columns:
        name += "_"
    found = find_contamination(docs, benchmark).select(F.col("doc_id").alias(name)).distinct()
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col(name)), "left_anti")
