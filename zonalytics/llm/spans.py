"""Character spans found in texts, as one list per document."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import map_texts

#: kind, start, end (code points, end exclusive), and whether a model added it.
Span = tuple[str, int, int, bool]
FIELDS = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("added", pa.bool_())])


def find_spans(docs: DataFrame, finder: Callable[[list[str]], list[list[Span]]]) -> DataFrame:
    """doc_id and the spans that ``finder`` returns for the texts of a batch;
    a null text counts as empty."""

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                found = finder([t or "" for t in part.column(1).to_pylist()])
                rows = [[dict(zip(("kind", "start", "end", "added"), s, strict=True)) for s in spans] for spans in found]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(rows, pa.list_(FIELDS))], ["doc_id", "spans"])

    schema = "doc_id long, spans array<struct<kind string, start long, end long, added boolean>>"
    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), mapped, schema)


def count_kind(kind: str) -> Column:
    """How many spans of ``kind`` a pattern found."""
    return F.size(F.filter("spans", lambda s: (s["kind"] == kind) & ~s["added"])).cast("long")


def listed(spans: Column) -> Column:
    """kind:start:end of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def summary(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts by kind, the digest of the patterns' spans and the list of all."""
    base = F.filter("spans", lambda s: ~s["added"])
    counts = [count_kind(k).alias(f"n_{k}") for k in kinds]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


class Taken:
    """Tells in logarithmic time whether a range overlaps any of some spans."""

    def __init__(self, spans: list[tuple[int, int]]):
        self.starts, self.ends = sorted(s for s, _ in spans), sorted(e for _, e in spans)

    def overlaps(self, start: int, end: int) -> bool:
        return bisect_left(self.starts, end) > bisect_right(self.ends, start)
