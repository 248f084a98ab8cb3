"""Exact similarity join of documents on five-word shingles.

Two documents link when they share at least three quarters of all shingles
they have together.  Each set is summed up by a sketch, 32 bits of each of its 64
smallest hashes.  Linked sets share at least 26 of them but for one pair in a
billion, so both hold a common hash among the sketch's rarest 39; documents meet
in blocks by these.  A hash frequent because of a shared passage thus makes no block unless
the passage fills much of the document.

Equal sets are one from the start.  Each other one is first compared with the
most typical member of its blocks, as a rule the text that the others were made
from, which joins most near copies by as many pairs as members.  What is apart is
searched with signature trees, whose nodes hold the OR of their members' token
bitmaps and the range of their sizes: pairs of nodes are followed down only while
their members may overlap enough.

Pairs of members are then tested on parities, one bit for each class of hashes:
whether the set has an odd number of them.  Two sets differ in at least as many
hashes as parities, so a link never fails the test, and few others pass.  The
first two searches give each member's closest partner only, the second between
the groups found by then; the last takes every pair between groups, which leaves
few.  What comes out is checked on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import cut_lineage
from .text import NO_ID, U64, Block, Hashes, blocks, doc_key, key_groups, map_texts, mix, words

SHINGLE = 5
SKETCH = 64
#: Hashes of a full sketch that linked sets share at least.
SHARED = 26
PERCENT = 75
#: Members compared at once; a larger block is searched in pairs of such parts.
PART = 8192
#: Pairs of nodes tested at once.
TESTS = 20_000
FANOUT = 8
WORDS = 32  # 64-bit words of a bitmap


def shingle_sets(block: Block) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every row: of five words in a row,
    or of the whole text where it has fewer."""
    start, end, first = words(block)
    hashes = Hashes(block.data, lower=True).spans(start, end)
    long = max(len(hashes) - SHINGLE + 1, 0)
    total = np.zeros(long, U64)
    for i in range(SHINGLE):
        total = mix(total + hashes[i : i + long])
    out = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= SHINGLE:
            out.append(np.unique(total[a : b - SHINGLE + 1]))
        else:
            whole = np.zeros(min(b - a, 1), U64)
            for h in hashes[a:b]:
                whole = mix(whole + h)
            out.append(whole + U64(b - a))
    return out


def parities(shingles: np.ndarray) -> np.ndarray:
    """For each class of hashes that are equal modulo a power of two, at least
    twice as many as shingles, whether ``shingles`` has an odd number of it."""
    classes = 64 << max(2 * len(shingles) - 1, 63).bit_length() - 6
    odd = np.bincount((shingles % U64(classes)).astype(np.int64), minlength=classes) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(U64)


def differences(sets: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many parities differ between ``sets`` a and b, pair by pair; the finer
    ones are put together to fit the others."""
    width = np.array([len(s) for s in sets])
    common, found = np.minimum(width[a], width[b]), np.zeros(len(a), np.int64)
    for size in np.unique(common):
        rows = np.zeros((len(sets), size), U64)
        for i in np.flatnonzero(width >= size):
            rows[i] = np.bitwise_xor.reduce(sets[i].reshape(-1, size), axis=0)
        at = np.flatnonzero(common == size)
        for some in np.array_split(at, len(at) * size // 2_000_000 + 1):
            found[some] = np.bitwise_count(rows[a[some]] ^ rows[b[some]]).sum(axis=1)
    return found


def may_link(differing: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Sets that link differ in at most this share of their shingles."""
    return (100 + PERCENT) * differing <= (100 - PERCENT) * (size_a + size_b)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        sets = shingle_sets(block)
        size = np.array([len(s) for s in sets], np.int64)
        total = [[int(mix(s + U64(seed)).sum(dtype=U64).astype(np.int64)) for s in sets] for seed in (1, 2)]
        odd = pa.array([parities(s).tobytes() for s in sets], pa.binary())
        columns = [*block.rows.columns[:2], pa.array(size), *map(pa.array, total), _lists([s[:SKETCH] for s in sets], np.int32), odd]
        yield pa.RecordBatch.from_arrays(columns, ["doc", "row", "n", "h1", "h2", "sketch", "parities"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        yield pa.RecordBatch.from_arrays([block.rows.column(0), _lists(shingle_sets(block))], ["row", "shingles"])


def _lists(parts: list[np.ndarray], kind: type = np.int64) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, parts)]), pa.int32()), pa.array(np.concatenate(parts).astype(kind)))


def least_shared(length):
    """How many hashes sketches of this length share at least when they link."""
    return length * SHARED // SKETCH


class SignatureTree:
    """Levels of nodes over members sorted by group and size, the members first.
    Each node has a bitmap, the ranges of sizes and groups, and by how many tokens
    a member may exceed the bits it set.  Members of one group need no pairs."""

    def __init__(self, sketches: list[np.ndarray], sizes: np.ndarray, groups: np.ndarray):
        _, group, members = np.unique(groups, return_inverse=True, return_counts=True)
        large = np.where(members[group] > FANOUT, group, -1)
        self.order = np.lexsort(([s[0] for s in sketches], sizes, large))
        length = np.array([len(sketches[i]) for i in self.order])
        bit = np.concatenate([sketches[i] for i in self.order]).view(U64) % U64(64 * WORDS)
        bits = np.zeros((len(sketches), WORDS), U64)
        np.bitwise_or.at(bits, (np.repeat(np.arange(len(sketches)), length), (bit // U64(64)).astype(np.int64)), U64(1) << (bit % U64(64)))
        size, group = sizes[self.order], groups[self.order]
        self.groups = [(group, group)]
        self.levels = [(bits, size, size, length - np.bitwise_count(bits).sum(axis=1), length)]
        while len(self.levels[-1][0]) > 1:
            bits, low, high, spare, least = self.levels[-1]
            at = np.arange(0, len(bits), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(spare, at), np.minimum.reduceat(least, at)))
            self.groups.append((np.minimum.reduceat(self.groups[-1][0], at), np.maximum.reduceat(self.groups[-1][1], at)))

    def possible(self, other: SignatureTree, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether members of nodes ``a`` and of ``other``'s nodes ``b`` may
        have close enough sizes and share enough of their sketches."""
        bits, low, high, spare, least = (x[a] for x in self.levels[level])
        bits2, low2, high2, spare2, least2 = (x[b] for x in other.levels[level])
        sizes = (100 * high >= PERCENT * low2) & (100 * high2 >= PERCENT * low)
        first, last = (x[a] for x in self.groups[level])
        first2, last2 = (x[b] for x in other.groups[level])
        apart = (first != last) | (first2 != last2) | (first != first2)
        overlap = np.bitwise_count(bits & bits2).sum(axis=1) + np.minimum(spare, spare2)
        return apart & sizes & (overlap >= np.maximum(least_shared(np.minimum(least, least2)), 1))

    def pairs(self, other: SignatureTree) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of members that no bound rules out, by walking both trees down
        together, some node pairs at a time."""
        level = min(len(self.levels), len(other.levels)) - 1
        a, b = (x.ravel() for x in np.meshgrid(np.arange(len(self.levels[level][0])), np.arange(len(other.levels[level][0]))))
        waiting, step = [(level, a, b)], np.arange(FANOUT)
        while waiting:
            level, a, b = waiting.pop()
            if len(a) > TESTS:
                waiting += [(level, a[i : i + TESTS], b[i : i + TESTS]) for i in range(0, len(a), TESTS)]
                continue
            keep = self.possible(other, level, a, b)
            if self is other:
                keep &= a <= b
            a, b = a[keep], b[keep]
            if not level:
                yield self.order[a], other.order[b]
                continue
            level -= 1
            a, b = (np.repeat(FANOUT * a, FANOUT**2) + np.tile(np.repeat(step, FANOUT), len(a))), (np.repeat(FANOUT * b, FANOUT**2) + np.tile(step, FANOUT * len(b)))
            inside = (a < len(self.levels[level][0])) & (b < len(other.levels[level][0]))
            waiting.append((level, a[inside], b[inside]))


def _read_parities(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(x, U64) for x in column.to_pylist()]


def closest(a: np.ndarray, b: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """The numbers of the pairs that are the closest of either member; of equally
    close ones the same is taken wherever they meet."""
    order = np.lexsort((np.maximum(a, b), np.minimum(a, b), distance))
    return np.unique(np.concatenate([order[np.unique(side[order], return_index=True)[1]] for side in (a, b)]))


def _search(closest_only: bool):
    """Candidate pairs of each group of rows with the same token and parts; the
    rows come sorted by these.  Near copies meet under most of their tokens, but
    a pair comes from the smallest only."""

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_groups(batches, ["token", "low", "high"]):
            part, row, component, n = (table.column(c).to_numpy() for c in ("part", "row", "component", "n"))
            sketches = [np.array(s, np.int64) for s in table.column("sketch").to_pylist()]
            sides = [np.flatnonzero(part == p) for p in np.unique(part)]
            trees = [SignatureTree([sketches[i] for i in side], n[side], component[side]) for side in sides]
            odd = _read_parities(table.column("parities"))
            found = []
            for left, right in trees[0].pairs(trees[-1]):
                left, right = sides[0][left], sides[-1][right]
                apart = component[left] != component[right]
                left, right = left[apart], right[apart]
                distance = differences(odd, left, right)
                likely = may_link(distance, n[left], n[right])
                found.append((left[likely], right[likely], distance[likely] / (n[left] + n[right])[likely]))
                if closest_only:
                    left, right, distance = (np.concatenate(x) for x in zip(*found[-2:], strict=True))
                    best = closest(row[left], row[right], distance)
                    found = [(left[best], right[best], distance[best])]
            left, right, _ = (np.concatenate(x) for x in zip(*found, strict=True))
            token, tokens = table.column("token")[0].as_py(), [set(t) for t in table.column("tokens").to_pylist()]
            first = np.array([min(tokens[i] & tokens[j]) == token for i, j in zip(left, right, strict=True)], bool)
            left, right = left[first], right[first]
            a, b = np.minimum(row[left], row[right]), np.maximum(row[left], row[right])
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return mapped


def _likely_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        odd = _read_parities(batch.column(4)) + _read_parities(batch.column(5))
        distance = differences(odd, np.arange(len(batch)), np.arange(len(batch), 2 * len(batch)))
        yield batch.select(["a", "b"]).filter(pa.array(may_link(distance, batch.column(2).to_numpy(), batch.column(3).to_numpy())))


def _only(table: DataFrame, rows: DataFrame) -> DataFrame:
    """``table`` without the rows that ``rows`` lacks.  These are stored first:
    Spark then knows when they are few, and spares ``table`` a shuffle."""
    return table.join(cut_lineage(rows.distinct(), "wanted_rows"), "row", "left_semi")


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("row"))


def _likely(pairs: DataFrame, distinct: DataFrame) -> DataFrame:
    """The pairs (a, b) that may link by their parities."""
    distinct = _only(distinct, _ends(pairs))
    side = lambda name: distinct.select(F.col("row").alias(name), F.col("n").alias(f"n_{name}"), F.col("parities").alias(f"of_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return map_texts(both.select("a", "b", "n_a", "n_b", "of_a", "of_b"), _likely_pairs, "a long, b long")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) that link by their full sets."""
    side = lambda name: sets.select(F.col("row").alias(name), F.col("shingles").alias(f"of_{name}"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - shared
    return pairs.join(side("a"), "a").join(side("b"), "b").filter(100 * shared >= PERCENT * union).select("a", "b")


def _blocks(distinct: DataFrame) -> DataFrame:
    """token and row: each set under the rarest hashes of its sketch, without
    those that no other set has; ``typical`` is high for sets with hashes that
    many others have."""
    tokens = distinct.select("row", F.size("sketch").alias("length"), F.explode("sketch").alias("token"))
    common = tokens.withColumn("times", F.count(F.lit(1)).over(Window.partitionBy("token"))).filter("times > 1")
    ranked = common.groupBy("row", "length").agg(F.sort_array(F.collect_list(F.struct("times", "token"))).alias("common"), F.sum(F.log("times")).alias("typical"))
    alone = F.col("length") - F.size("common")
    kept = F.greatest(F.col("length") - F.floor(F.col("length") * SHARED / SKETCH).cast("int") + 1 - alone, F.lit(0))
    rarest = ranked.select("row", (F.col("typical") / F.col("length")).alias("typical"), F.slice("common", 1, kept)["token"].alias("tokens"))
    return rarest.select("row", "typical", F.size("tokens").alias("blocks"), F.explode("tokens").alias("token"))


def _candidates(block: DataFrame, groups: DataFrame, distinct: DataFrame, closest_only: bool) -> DataFrame:
    """Pairs that signature trees find between different ``groups`` (row,
    component) in each block; a row without a group is one of its own."""
    grouped = block.join(groups, "row", "left").withColumn("component", F.coalesce("component", "row"))
    same = F.sum(F.xxhash64("row").cast("decimal(38,0)")).alias("same")
    open_blocks = grouped.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("size"), same).filter("low != high")
    # Blocks with the same members need one search.
    once = open_blocks.groupBy("size", "same").agg(F.min("token").alias("token"))
    placed = grouped.join(once, "token").withColumn("parts", F.ceil(F.col("size") / PART).cast("int")).withColumn("part", F.pmod(F.xxhash64("row"), F.col("parts")).cast("int"))
    spread = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    searched = spread.select("token", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "row", "component")
    searched = cut_lineage(searched, "searched_blocks")
    place = ["token", "low", "high"]
    tokens = cut_lineage(searched.groupBy("row").agg(F.collect_set("token").alias("tokens")), "searched_rows")
    ordered = searched.join(distinct.join(tokens, "row"), "row").repartition(*place).sortWithinPartitions(*place)
    return cut_lineage(map_texts(ordered, _search(closest_only), "a long, b long").distinct(), "candidates")


def link_similar(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles and
    component_id, the smallest doc_id that links lead to, its own included.

    A null text or one without words has no shingles and no links.  Rows
    without a doc_id are linked like others and give a component its id only
    as null, when it has no other.
    """
    texts = docs.select(doc_key().alias("doc"), F.xxhash64("doc_id", "text").alias("row"), "text")
    sketches = cut_lineage(map_texts(texts, _sketches, "doc long, row long, n long, h1 long, h2 long, sketch array<int>, parities binary"), "sketches")
    filled = sketches.filter("n > 0").drop("doc").dropDuplicates(["row"])
    first = filled.groupBy("n", "h1", "h2").agg(F.min("row").alias("first"))
    members = cut_lineage(filled.select("row", "n", "h1", "h2").join(first, ["n", "h1", "h2"]).select("row", "first"), "equal_sets")
    distinct = cut_lineage(filled.join(members.filter("row = first").select("row"), "row", "left_semi").select("row", "n", "sketch", "parities"), "distinct_sets")
    block = cut_lineage(_blocks(distinct), "similar_blocks")

    pivots = block.groupBy("token").agg(F.max_by("row", F.struct("typical", "row")).alias("pivot"))
    met = block.join(pivots, "token").filter("row != pivot").groupBy("row", "pivot", "blocks").count()
    # Near copies meet in most of their blocks; the searches find the others.
    best = met.filter("2 * count >= blocks").groupBy("row").agg(F.max(F.struct("count", "pivot")).alias("best"))
    best = cut_lineage(best.select(F.col("row").alias("a"), F.col("best.pivot").alias("b")), "first_pairs")
    near = cut_lineage(_likely(best, distinct), "near_pivots")
    pairs = near.unionByName(_candidates(block, near.select(F.col("a").alias("row"), F.col("b").alias("component")), distinct, closest_only=True))

    # A set in no pair by now has no partner that its parities allow, so the later
    # searches can find none either: only the others go on, and are needed in full.
    paired = cut_lineage(_ends(pairs).distinct(), "paired_rows")
    needed = texts.select("row", "text").join(paired, "row", "left_semi").dropDuplicates(["row"])
    sets = cut_lineage(map_texts(needed, _full_sets, "row long, shingles array<long>"), "shingle_sets")
    links = cut_lineage(_linked(pairs, sets), "links")
    groups = connected_components(links)
    block = cut_lineage(block.join(paired, "row", "left_semi"), "paired_blocks")
    distinct = cut_lineage(distinct.join(paired, "row", "left_semi"), "paired_sets")
    # Once more by closest partners, as groups that link do so by many pairs.
    for closest_only in (True, False):
        found = _candidates(block, groups.withColumnRenamed("id", "row"), distinct, closest_only)
        more = cut_lineage(_linked(found, _only(sets, _ends(found))), "links")
        groups = connected_components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(more))
    whole_groups = groups.withColumnRenamed("id", "first")
    found = members.join(whole_groups, "first", "left").select("row", F.coalesce("component", "first").alias("component"))

    whole = sketches.select("doc", "row", "n").join(found, "row", "left").withColumn("component", F.coalesce("component", "row"))
    smallest = whole.groupBy("component").agg(F.min("doc").alias("smallest"))
    named = lambda c: F.nullif(F.col(c), F.lit(NO_ID))
    return whole.join(smallest, "component").select(named("doc").alias("doc_id"), F.col("n").alias("n_shingles"), named("smallest").alias("component_id"))


def keep_one(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of similar documents: that with the
    smallest doc_id, or any with none where none has one.  Rows without words
    are similar to nothing; but of equal rows one stays in any case."""
    key = next(n for n in ("row_key", "row_key_", "row_key__") if n not in docs.columns)
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    found = link_similar(keyed.select(F.col(key).alias("doc_id"), "text")).select(F.col("doc_id").alias(key), "component_id").distinct()
    first = keyed.select(key, doc_key().alias("doc")).join(found, key).groupBy("component_id").agg(F.min(F.struct("doc", key)).alias("first"))
    return keyed.join(first.select(F.col("first")[key].alias(key)), key, "left_semi").dropDuplicates([key]).drop(key)
