"""Quality scores from gradient-boosted trees over document statistics.

Spark computes the statistics of every text.  The trees are fitted on
histograms of a bounded sample of labelled rows and stored as flat arrays, so
scoring a batch walks all its documents through a tree with a few array steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .text import U64, Hashes, blocks, map_texts, mix, words

#: Most labelled rows used for fitting; all rows are scored.
TRAINING_ROWS = 40_000
BINS = 64

_CLASSES = {
    "upper": range(65, 91),
    "lower": range(97, 123),
    "digit": range(48, 58),
    "space": [32, 9, 11, 12, 13],
    "newline": [10],
    "stop": [46, 44, 59, 58],
    "exclaim": [33, 63],
    "symbol": list(b"#*$%&|<>"),
    "other": list(b"\"'()+-/=@[\\]^_`{}~"),
    "beyond_ascii": range(128, 256),
}
STATISTICS = [*_CLASSES, "bytes", "words", "word_bytes", "word_spread", "distinct_words", "distinct_pairs", "top_word", "line_words"]


def statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The other columns and a list of STATISTICS for every text."""
    weights = np.stack([np.isin(np.arange(256), list(c)) for c in _CLASSES.values()], axis=1).astype(np.float64)
    for block in blocks(batches):
        n, size = len(block), np.diff(block.offsets)
        row = np.repeat(np.arange(n), size)
        counts = np.bincount(row * 256 + block.data, minlength=n * 256).reshape(n, 256)
        shares = counts @ weights / np.maximum(size, 1)[:, None]
        start, end, first = words(block)
        length, n_words = (end - start).astype(np.float64), np.diff(first)
        of = np.repeat(np.arange(n), n_words)
        some = np.maximum(n_words, 1)
        mean = np.bincount(of, length, minlength=n) / some
        spread = np.sqrt(np.maximum(np.bincount(of, length**2, minlength=n) / some - mean**2, 0))
        hashes = Hashes(block.data, lower=True).spans(start, end) + mix(of)
        distinct, top = _distinct(hashes, of, n)
        pairs = (hashes[:-1] * U64(3) + hashes[1:])[of[:-1] == of[1:]] if len(of) else hashes
        distinct_pairs, _ = _distinct(pairs, of[:-1][of[:-1] == of[1:]] if len(of) else of, n)
        columns = [np.log1p(size), np.log1p(n_words), mean, spread, distinct / some, distinct_pairs / some, top / some, n_words / (counts[:, 10] + 1)]
        table = np.column_stack([shares, *columns])
        values = pa.array(table.ravel())
        lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * table.shape[1]), values)
        others = {k: c for k, c in zip(block.rows.schema.names, block.rows.columns, strict=True) if k != "text"}
        yield pa.RecordBatch.from_pydict(others | {"statistics": lists})


def _distinct(hashes: np.ndarray, of: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row: different hashes, and how often the most frequent one occurs."""
    _, at, times = np.unique(hashes, return_index=True, return_counts=True)
    top = np.zeros(n)
    np.maximum.at(top, of[at], times)
    return np.bincount(of[at], minlength=n), top


@dataclass
class BoostedTrees:
    """Complete binary trees, one row per tree: node i has children 2i + 1 and
    2i + 2; a value beyond its threshold goes to the second."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    prior: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of ``x``."""
        total, rows = np.full(len(x), self.prior), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(x) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, ridge: float = 5.0) -> BoostedTrees:
    """Trees for the log loss; each split is the best over feature histograms."""
    inner, share = 2**depth - 1, (y.sum() + 1) / (len(y) + 2)
    prior = float(np.log(share / (1 - share)))
    model = BoostedTrees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), prior)
    if not len(y) or y.min() == y.max():
        return model
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], x[:, f]) for f in range(x.shape[1])], axis=1)
    score, n_features = np.full(len(y), prior), x.shape[1]
    columns = np.arange(n_features) * BINS
    made = []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, curve = y - p, p * (1 - p)
        feature, threshold, node = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(len(y), np.int64)
        for level in range(depth):
            first, n = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * n_features * BINS + columns + binned).ravel()
            sums = lambda v: np.bincount(cell, np.repeat(v, n_features), n * n_features * BINS).reshape(n, n_features, BINS).cumsum(axis=2)
            g, h = sums(gradient), sums(curve)
            worth = lambda a, b: a**2 / (b + ridge)
            gain = worth(g, h) + worth(g[..., -1:] - g, h[..., -1:] - h) - worth(g[..., -1:], h[..., -1:])
            best = gain[..., :-1].reshape(n, -1).argmax(axis=1)
            f, cut = best // (BINS - 1), best % (BINS - 1)
            useful = gain[np.arange(n), f, cut] > 1e-6
            feature[first : first + n], threshold[first : first + n] = f, np.where(useful, edges[cut, f], np.inf)
            right = useful[node - first] & (binned[np.arange(len(y)), f[node - first]] > cut[node - first])
            node = 2 * node + 1 + right
        side = node - inner
        leaf = rate * np.bincount(side, gradient, inner + 1) / (np.bincount(side, curve, inner + 1) + ridge)
        score += leaf[side]
        made.append((feature, threshold, leaf))
    return BoostedTrees(*(np.stack(part) for part in zip(*made, strict=True)), prior)


def held_out() -> Column:
    """A fixed quarter of the documents, never learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """doc_id, held_out and score for every row of ``docs``.

    ``labels`` (doc_id, quality) teaches from documents that are not held out;
    a doc_id with contradictory labels or none teaches nothing.  Null texts
    count as empty and are scored too.  Without both labels among the training
    rows every score is the share of label 1.
    """
    measured = cut_lineage(map_texts(docs.select("doc_id", "text"), statistics, "doc_id long, statistics array<double>"), "text_statistics")
    known = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("other")).filter("quality = other").drop("other")
    chosen = known.filter(~held_out()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    training = measured.join(F.broadcast(chosen), "doc_id").select("statistics", "quality").toPandas()
    x = np.array(training["statistics"].tolist(), np.float64).reshape(-1, len(STATISTICS))
    model = fit(x, training["quality"].to_numpy(np.float64))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_id, lists, out = batch.columns
            x = lists.flatten().to_numpy().reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([doc_id, out, pa.array(model.predict(x))], ["doc_id", "held_out", "score"])

    return measured.withColumn("held_out", held_out()).mapInArrow(scored, "doc_id long, held_out boolean, score double")
