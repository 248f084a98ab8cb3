"""Packs tokenised documents into training sequences with related text.

Each document is cut into full windows and a rest.  Rests are dealt to shards
by a signature of their tokens, so that similar texts meet.  A shard keeps a
BM25 inverted index of its rests; a seed's window is filled greedily with its
best-scoring unused neighbours, the last of which is cut where the window ends
and stays available with what is left of it.  Only the last sequence of a shard
needs padding.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .text import U64, map_texts, mix, ranges

WINDOW = 2048
END = 1
SHARD_DOCUMENTS = 4_000
#: Words whose tokens a worker remembers.
CACHE_WORDS = 700_000
#: Lower-case letters that Unicode normalisation leaves alone.
LETTERS = re.compile("[a-zß-öø-ÿ]+")
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^`{|}~"
K1, B = 1.2, 0.75

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
_CUT = PIECE + ", ids binary, signature long"


class WordTokens(dict):
    """Token ids of words, as little-endian 32-bit bytes.  The tokenizer never
    joins text across a space, so a text's ids are those of its words.  The words
    used since the table last filled up stay."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses every core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.in_model = {i: as_bytes.pre_tokenize_str(chr(i))[0][0] for i in range(ord("ß"), 256)}
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.tokenizer.encode_special_tokens = True  # a word in lower case is none
        self.before: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        """Ids of a new word; letters and the marks behind them are encoded
        apart, as the tokenizer does, since they recur in other words.  The
        tokenizer has nothing to change or split in plain letters, so these go
        straight to its model."""
        letters = word.rstrip(MARKS)
        if letters != word and letters.isalpha():
            ids = self[letters] + self[word[len(letters) :]]
        elif word in self.before:
            ids = self.before[word]
        else:
            if LETTERS.fullmatch(word):
                found = [t.id for t in self.model.tokenize(word if word.isascii() else word.translate(self.in_model))]
            else:
                found = self.tokenizer.encode(word, add_special_tokens=False).ids
            ids = struct.pack(f"<{len(found)}I", *found)
        if len(self) >= CACHE_WORDS:
            self.before = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.special):
            self.tokenizer.encode_special_tokens = False
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            self.tokenizer.encode_special_tokens = True
            return np.array(ids, "<u4").tobytes()
        # The tokenizer ignores case; bytes.lower changes A-Z only.
        words = text.encode().lower().decode().replace("\n", " ").split(" ")
        return b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    return WordTokens(path)


def signature(ids: np.ndarray) -> int:
    """The smallest hash of a token pair: equal for texts with equal chance to
    the share of pairs they have in common."""
    pairs = ids[:-1].astype(U64) << U64(32) | ids[1:].astype(U64) if len(ids) > 1 else ids.astype(U64)
    return int(mix(pairs).min() >> U64(1))


def _cut(tokenizer_path: str, window: int):
    """Full windows as sequences of their own, and the rest with its ids."""

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, sequence = word_tokens(tokenizer_path), TaskContext.get().partitionId() << 32
        names = [f.split()[0] for f in _CUT.split(", ")]
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = []
                for doc_id, text in zip(*(c.to_pylist() for c in batch.slice(at, 200).columns), strict=True):
                    ids = tokens.encode(text or "") + np.array([END], "<u4").tobytes()
                    total = len(ids) // 4
                    full = total - total % window
                    for start in range(0, full, window):
                        rows.append((doc_id, start, window, zlib.crc32(ids[4 * start : 4 * (start + window)]), total, 2 * sequence, 0, None, None))
                        sequence += 1
                    if full < total:
                        rest = ids[4 * full :]
                        rows.append((doc_id, full, total - full, None, total, None, None, rest, signature(np.frombuffer(rest, "<u4"))))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64()] * 7 + [pa.binary(), pa.int64()], strict=True)], names)

    return mapped


class ShardIndex:
    """BM25 inverted index over the token ids of a shard's texts.  Tokens that
    more than an eighth of the texts hold have a row with a value for each."""

    def __init__(self, texts: list[np.ndarray], rarity: np.ndarray):
        sizes = np.array([len(t) for t in texts], np.int64)
        width = len(rarity)
        keys = np.concatenate(texts).astype(np.int64) * len(texts) + np.repeat(np.arange(len(texts)), sizes)
        keys, tf = np.unique(keys, return_counts=True)
        term, self.text = np.divmod(keys, len(texts))
        norm = K1 * (1 - B + B * sizes / sizes.mean())
        self.impact = rarity[term] * tf * (K1 + 1) / (tf + norm[self.text])
        self.first = np.searchsorted(term, np.arange(width + 1))
        self.count = len(texts)
        size = np.diff(self.first)
        often = np.flatnonzero(size > len(texts) // 8)
        self.row = np.full(width, -1)
        self.row[often] = np.arange(len(often))
        self.rows = np.zeros((len(often), len(texts)), np.float32)
        at = np.repeat(self.first[often], size[often]) + ranges(size[often])
        self.rows[np.repeat(np.arange(len(often)), size[often]), self.text[at]] = self.impact[at]

    def scores(self, text: np.ndarray) -> np.ndarray:
        """Of all texts against the distinct tokens of ``text``."""
        terms = np.unique(text)
        row = self.row[terms]
        terms = terms[row < 0]
        size = self.first[terms + 1] - self.first[terms]
        at = np.repeat(self.first[terms], size) + ranges(size)
        return np.bincount(self.text[at], self.impact[at], self.count) + self.rows[row[row >= 0]].sum(axis=0)


def ranked(scores: np.ndarray, first: int = 32) -> Iterator[int]:
    """Texts by falling score, equal ones in order.  Few are looked at as a rule,
    so the rest is sorted only when asked for."""
    least = np.partition(scores, -first)[-first] if len(scores) > first else -np.inf
    for part in (np.flatnonzero(scores >= least), np.flatnonzero(scores < least)):
        yield from part[np.argsort(-scores[part], kind="stable")].tolist()


def fill_windows(texts: list[np.ndarray], rarity: np.ndarray, window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences as lists of (text, start, end) that use every token once; all
    but the last are full."""
    index = ShardIndex(texts, rarity)
    start, size = np.zeros(len(texts), np.int64), np.array([len(t) for t in texts])
    for seed in range(len(texts)):
        while start[seed] < size[seed]:
            room, sequence, order = window, [], None
            text = seed
            while text is not None and room:
                end = min(size[text], start[text] + room)
                sequence.append((text, int(start[text]), int(end)))
                room -= int(end - start[text])
                start[text] = end
                if room and order is None:
                    order = ranked(index.scores(texts[seed]))
                text = next((t for t in order if start[t] < size[t]), None) if room else None
            yield sequence


def _fill(rarity: np.ndarray, window: int):
    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        shard = pa.Table.from_batches(held)
        doc, begin, total, ids = (shard.column(c).to_pylist() for c in ("doc_id", "start", "doc_tokens", "ids"))
        texts = [np.frombuffer(x, "<u4") for x in ids]
        rows, number = [], TaskContext.get().partitionId() << 32
        for sequence in fill_windows(texts, rarity, window):
            offset = 0
            for text, low, high in sequence:
                rows.append((doc[text], begin[text] + low, high - low, zlib.crc32(ids[text][4 * low : 4 * high]), total[text], 2 * number + 1, offset))
                offset += high - low
            number += 1
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], [f.split()[0] for f in PIECE.split(", ")])

    return mapped


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of the partition's texts each token occurs."""
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for ids in batch.column(0):
            seen = np.unique(np.frombuffer(ids.as_py(), "<u4"))
            if seen[-1] >= len(counts):
                counts = np.concatenate([counts, np.zeros(int(seen[-1]) + 1 - len(counts), np.int64)])
            counts[seen] += 1
    token = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(token), pa.array(counts[token])], ["token", "documents"])


def pack(docs: DataFrame, tokenizer_path: str | None = None, window: int = WINDOW) -> DataFrame:
    """Where every token of every document goes: one row per piece with its
    document, first token and length there, the CRC-32 of its ids (32-bit
    little-endian), the document's tokens, its sequence and offset in it.

    ``tokenizer_path`` defaults to word_bpe_49k.json in the folder that
    TOKENIZER_DIR names.  A document ends with token 1, so a null or empty text
    makes a piece of one token.  Rows with the same doc_id are packed one by one.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    cut = cut_lineage(map_texts(texts, _cut(path, window), _CUT), "token_windows")
    rests = cut.filter(F.col("ids").isNotNull())
    # One row per token of the vocabulary at most.
    seen = map_texts(rests.select("ids"), _document_counts, "token long, documents long").groupBy("token").agg(F.sum("documents").alias("documents")).toPandas()
    n = rests.count()
    rarity = np.zeros(int(seen["token"].max()) + 1 if len(seen) else 1)
    rarity[seen["token"]] = np.log1p((n - seen["documents"] + 0.5) / (seen["documents"] + 0.5))
    shards = rests.repartitionByRange(max(1, -(-n // SHARD_DOCUMENTS)), "signature", "doc_id", "start")
    filled = map_texts(shards.select("doc_id", "start", "doc_tokens", "ids"), _fill(rarity, window), PIECE)
    whole = cut.filter(F.col("ids").isNull()).select(*filled.columns)
    return whole.unionByName(filled)
