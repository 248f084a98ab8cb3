"""Merkle manifest of a growing dataset, with a witness for every row.

Rows are leaves, ordered within their group.  Every eight consecutive nodes
become one of the next level until one remains, the group's subroot; the
subroots form a tree of their own in the same way.  A row's witness holds the
siblings on its way up: whoever has it can check the row against the root
without the dataset.

Leaves are appended in blocks of 512 in a row, one block to a task.  A block's
subtrees stay open while their last run of eight is incomplete.  Each node below
carries its witness so far, which grows by one step when a sibling completes
the run.  Closed blocks are never read again to append: their roots are nodes
appended to the layer above, in blocks likewise.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .text import key_groups, map_texts

FANOUT = 8
#: Levels that a block closes.
LEVELS = 3
BLOCK = FANOUT**LEVELS

NODE = "grp string, position long, digest string"
STEPS = "array<struct<before:string,after:string>>"


def leaf(*values: Column) -> Column:
    """SHA-256 of ``values`` as lowercase hex text.  Each goes in as its length
    in UTF-8 bytes, a colon and its text, or as `-` where it is null, so no two
    different rows give the same input."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class OpenSubtrees:
    """Takes a block's nodes in order and keeps their witnesses: the digests
    before and after their own branch in every run closed so far."""

    def __init__(self):
        self.witnesses: list[list[tuple[str, str]]] = []
        self.runs: list[list[tuple[str, int]]] = [[] for _ in range(LEVELS + 1)]

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        self._add(0, digest, len(self.witnesses) - 1)

    def _add(self, level: int, digest: str, first: int) -> None:
        self.runs[level].append((digest, first))
        if level < LEVELS and len(self.runs[level]) == FANOUT:
            self._close(level)

    def _close(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        digests = [digest for digest, _ in run]
        ends = [first for _, first in run[1:]] + [len(self.witnesses)]
        for i, ((_, first), end) in enumerate(zip(run, ends, strict=True)):
            step = "".join(digests[:i]), "".join(digests[i + 1 :])
            for witness in self.witnesses[first:end]:
                witness.append(step)
        self._add(level + 1, sha256("".join(digests).encode()).hexdigest(), run[0][1])

    def finish(self, alone: bool) -> str:
        """Closes what is open and returns the block's root: a whole block's
        levels up, or where nothing else is in the group, its only node left."""
        level, nodes = 0, len(self.witnesses)
        while level < LEVELS and (nodes > 1 or not alone):
            if self.runs[level]:
                self._close(level)
            level, nodes = level + 1, -(-nodes // FANOUT)
        return self.runs[level][0][0]


def _closed(block: pa.Table) -> tuple[OpenSubtrees, str]:
    subtrees = OpenSubtrees()
    for digest in block.column("digest").to_pylist():
        subtrees.append(digest)
    return subtrees, subtrees.finish(alone=block.column("block")[0].as_py() == 0)


def _block_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in key_groups(batches, ["grp", "block"]):
        values = [block.column("grp")[0].as_py()], [block.column("block")[0].as_py()], [_closed(block)[1]]
        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, (pa.string(), pa.int64(), pa.string()), strict=True)], ["grp", "position", "digest"])


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Witnesses of each block's nodes up to the root; the first row of a block
    brings those of the block itself."""
    for rows in key_groups(batches, ["grp", "block"]):
        above = rows.column("steps")[0].as_py()
        nodes = rows.slice(1)
        subtrees, _ = _closed(nodes)
        steps = [[*({"before": b, "after": a} for b, a in witness), *above] for witness in subtrees.witnesses]
        subroot = pa.repeat(rows.column("subroot")[0], len(nodes))
        kept = nodes.select(["grp", "position", "row"]).append_column("subroot", subroot)
        yield from kept.append_column("steps", pa.array(steps, rows.schema.field("steps").type)).to_batches()


def _in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("position") / BLOCK))


def _together(blocks: DataFrame) -> DataFrame:
    return blocks.repartition("grp", "block").sortWithinPartitions("grp", "block", "position")


def _roots(nodes: DataFrame) -> DataFrame:
    ordered = _together(_in_blocks(nodes)).select("grp", "block", "digest")
    return cut_lineage(map_texts(ordered, _block_roots, NODE), "block_roots")


class Manifest:
    """Digests of all rows appended so far, by ``group`` (one tree without it).

    Each append adds rows behind those there, in the order of ``order`` and then
    of their digests, so repeated rows are leaves of their own; nulls come first,
    among groups too.  ``layers`` holds the rows and then the roots of all closed
    blocks, ``open`` each layer's last, incomplete blocks.
    """

    def __init__(self, group: str | None = None, order: tuple[str, ...] = ("doc_id",)):
        self.group, self.order = group, order
        self.layers: list[DataFrame] = []
        self.open: list[DataFrame] = []

    def _placed(self, rows: DataFrame, digest: str) -> DataFrame:
        """Rows with their place in their group, from 0; no group is sorted in
        one task."""
        group = F.col(self.group).cast("string") if self.group else F.lit(None).cast("string")
        leaves = cut_lineage(rows.select(group.alias("grp"), F.col(digest).alias("digest"), F.struct(*rows.columns).alias("row")), "leaves")
        order = ["grp", *(F.col("row")[c] for c in self.order), "digest"]
        ordered = cut_lineage(leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "ordered_leaves")
        part = F.shiftright("at", 33)
        runs = ordered.groupBy("grp", part.alias("part")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
        before = F.sum("n").over(Window.partitionBy("grp").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
        runs = runs.select(F.col("grp").alias("run_grp"), "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"))
        met = ordered.join(runs, F.col("grp").eqNullSafe(F.col("run_grp")) & (part == F.col("part")))
        return met.select("grp", (F.col("at") + F.col("shift")).alias("position"), "digest", "row")

    def append(self, rows: DataFrame, digest: str = "leaf") -> Manifest:
        """Adds ``rows``, whose column ``digest`` holds their leaves."""
        new = self._placed(rows, digest)
        if self.layers:
            sizes = self.layers[0].groupBy("grp").agg(F.count(F.lit(1)).alias("size"))
            new = new.join(sizes.withColumnRenamed("grp", "old"), F.col("grp").eqNullSafe(F.col("old")), "left")
            new = cut_lineage(new.select("grp", (F.col("position") + F.coalesce("size", F.lit(0))).alias("position"), "digest", "row"), "leaves")
        for level in range(64):
            known = level < len(self.layers)
            layer = self.layers[level].unionByName(new) if known else new
            tail = new.select("grp", "position", "digest")
            tail = self.open[level].unionByName(tail) if known else tail
            ends = tail.groupBy(F.col("grp").alias("of")).agg((F.max("position") + 1).alias("size"))
            tail = tail.join(ends, F.col("grp").eqNullSafe(F.col("of")))
            whole = F.col("position") < F.col("size") - F.col("size") % BLOCK
            rest = cut_lineage(tail.filter(~whole).select("grp", "position", "digest"), "open_blocks")
            self.layers[level : level + 1], self.open[level : level + 1] = [layer], [rest]
            new = _roots(tail.filter(whole))
            if new.isEmpty():
                return self
        raise AssertionError("unreachable: a layer has 512 times fewer nodes than the one below")

    def witnesses(self) -> DataFrame:
        """One row per row appended: ``row`` with all its columns, its group's
        ``subroot`` and ``steps``, the siblings before and after its branch from
        the leaf up to the root."""
        roots: list[DataFrame] = []  # of the open blocks, as if nothing followed
        for tail in self.open:
            roots.append(_roots(tail.unionByName(roots[-1]) if roots else tail))
        tops = roots[-1].select("grp", F.col("digest").alias("subroot"))
        if self.group:
            tree = Manifest(order=("grp",)).append(tops, "subroot").witnesses()
            above = tree.select("row.grp", F.lit(0).cast("long").alias("block"), "row.subroot", "steps")
        else:
            above = tops.select("grp", F.lit(0).cast("long").alias("block"), "subroot", F.array().cast(STEPS).alias("steps"))
        for level in reversed(range(len(self.layers))):
            nodes = self.layers[level]
            if level:
                nodes = nodes.unionByName(roots[level - 1]).withColumn("row", F.lit(None).cast("string"))
            both = _in_blocks(nodes).unionByName(above.withColumn("position", F.lit(-1).cast("long")), allowMissingColumns=True)
            schema = both.select("grp", "position", "row", "subroot", "steps").schema
            found = map_texts(_together(both), _extended, schema)
            above = found.select("grp", F.col("position").alias("block"), "subroot", "steps")
        return found.select("row", "subroot", "steps")


def folded(digest: Column, steps: Column) -> Column:
    """The root that follows from a leaf and its witness."""
    return F.aggregate(steps, digest, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def siblings(steps: Column) -> Column:
    """All siblings of a witness as one text, level by level."""
    return F.array_join(F.transform(steps, lambda step: F.concat(step["before"], step["after"])), "")
