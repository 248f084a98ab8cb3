"""Vectorised helpers over the UTF-8 bytes of many texts at once.

A worker takes the texts of an Arrow batch in blocks of a few megabytes, so
its memory does not depend on the batch; one text longer than a block makes a
block of its own.  Hashes of short substrings come from one prefix array: a
polynomial hash modulo 2^64 over random byte values.  Some longer strings would
share such a hash whatever the values, so these are hashed on their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BLOCK_BYTES = 2 << 20
#: Strings of up to 1,023 bytes are safe from the polynomial's known collisions.
LONG = 512
U64 = np.uint64
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass
class Block:
    """Consecutive rows: their text bytes end to end and where each begins.
    A null text counts as empty."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The rows of ``batches`` in blocks of about ``limit`` text bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary())
        if texts.null_count:
            texts = texts.fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        body = texts.buffers()[2]
        data = np.frombuffer(body, dtype=np.uint8) if body is not None else np.zeros(0, np.uint8)
        start = 0
        while start < len(texts):
            stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
            stop = min(max(stop, start + 1), len(texts))
            yield Block(batch.slice(start, stop - start), data[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[start])
            start = stop


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = values.astype(U64, copy=True)
    x ^= x >> U64(30)
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


@lru_cache(maxsize=8)
def byte_values(lower: bool, seed: int = 0) -> np.ndarray:
    """A random 64-bit value per byte; with ``lower``, A-Z take those of a-z."""
    values = mix(np.arange(1, 257, dtype=U64) * U64(0xD1342543DE82EF95) + U64(seed))
    if lower:
        values[65:91] = values[97:123]
    return values


_POWERS = {_BASE: np.ones(1, U64), _INVERSE: np.ones(1, U64)}


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64; the table is kept and grown."""
    if len(_POWERS[base]) < n:
        size = max(n, 1 << 16)
        table = np.full(size, base, U64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _POWERS[base] = table
    return _POWERS[base][:n]


class Hashes:
    """Hashes of any substring of ``data`` in constant time each."""

    def __init__(self, data: np.ndarray, lower: bool = False, seed: int = 0):
        self.data, self.lower, self.key = data, lower, seed.to_bytes(8)
        self.prefix = np.zeros(len(data) + 1, U64)
        np.multiply(byte_values(lower, seed)[data], powers(len(data)), out=self.prefix[1:])
        np.add.accumulate(self.prefix, out=self.prefix)

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        raw = (self.prefix[end] - self.prefix[start]) * powers(len(self.prefix), _INVERSE)[start]
        found = mix(raw + (end - start).astype(U64))
        for i in np.flatnonzero(end - start > LONG):
            text = self.data[start[i] : end[i]].tobytes()
            found[i] = int.from_bytes(blake2b(text.lower() if self.lower else text, digest_size=8, key=self.key).digest())
        return found

    def windows(self, length: int) -> np.ndarray:
        """The hash of every substring of ``length`` bytes, by its start."""
        n = len(self.prefix) - length
        if n <= 0:
            return np.zeros(0, U64)
        return mix((self.prefix[length:] - self.prefix[:n]) * powers(n, _INVERSE))


#: Space and the control characters from tab to carriage return.
SPACES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


#: Everything in ASCII but letters and digits.
MARKS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def words(block: Block, apart: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of bytes that are not in ``apart``, and the
    index of the first word of each row (one more entry than rows)."""
    inside = np.zeros(len(block.data) + 1, np.int8)
    inside[:-1] = ~apart[block.data]
    change = np.diff(inside, prepend=np.int8(0))
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    # A word that runs over the end of a row belongs to two rows: cut it there.
    cuts = block.offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(block.data))])
    if len(cuts):
        cuts = cuts[(inside[cuts] == 1) & (inside[cuts - 1] == 1)]
        starts = np.sort(np.concatenate([starts, cuts]))
        ends = np.sort(np.concatenate([ends, cuts]))
    return starts, ends, np.searchsorted(starts, block.offsets)


#: Stands in for a missing doc_id: such rows count as one document after all others.
NO_ID = (1 << 63) - 1


def doc_key(column: str = "doc_id") -> Column:
    return F.coalesce(F.col(column).cast("long"), F.lit(NO_ID))


def map_texts(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """``df.mapInArrow`` with batches of at most 1,000 rows, as texts are long."""
    conf = df.sparkSession.conf
    if not 0 < int(conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) <= 1000:
        conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return df.mapInArrow(function, schema)


def ranges(lengths: np.ndarray) -> np.ndarray:
    """0, 1, .. length - 1 for each of ``lengths``, end to end."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths, lengths)


def key_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each group with equal ``keys``; the rows come sorted by these."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        change = np.zeros(batch.num_rows - 1, bool)
        for column in (batch.column(batch.schema.get_field_index(k)) for k in keys):
            values = column.dictionary_encode(null_encoding="encode").indices.to_numpy()
            change |= values[1:] != values[:-1]
        cuts = np.flatnonzero(change) + 1
        for start, stop in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            part = batch.slice(start, stop - start)
            key = tuple(part.column(part.schema.get_field_index(k))[0].as_py() for k in keys)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            last = key
            held.append(part)
    if held:
        yield pa.Table.from_batches(held)
