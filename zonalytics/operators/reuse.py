"""Result reuse: which requests a stored answer serves, under a TTL.

Rule, per request key, requests ordered by (ts, request_id, kafka_partition,
kafka_offset): the first is a miss; a later request is a hit when its ts is
before m + ttl, m being the ts of the key's latest earlier miss; otherwise it
is a miss.  A hit does not extend the window.

Each miss depends on the previous one, so the rule is a recurrence along a
key's timeline.  To keep a hot key (a large share of all requests) from
running in one task, each key's timeline is cut into fixed time chunks:

1. per (key, chunk): the first miss inside the chunk can only be one of the
   requests in its first ``ttl`` (earlier misses expire by then), so for each
   such candidate the chain of misses is followed to the chunk's last miss;
2. per key: a fold over that compact table, chunk after chunk, finds the
   expiry each chunk starts with;
3. per (key, chunk): the misses are marked from that expiry.

Steps 1 and 3 group the same shuffled rows (the exchange is reused through a
cogroup); step 2 sees only the candidate rows that differ in where they lead.
A task holds one batch of rows and what its last group needs to go on in the
next, however large a group is.  Chains inside a chunk are walked vectorised; a chain has at most chunk / ttl + 1 misses.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonalytics.functions.requests import ANSWERED_TYPES
from zonalytics.session import cut_lineage
from zonalytics.sources.storage import PartedTable

DEFAULT_TTL_S = 60
# Length of the time chunks a key's timeline is cut into.
DEFAULT_CHUNK_S = 900

_ORDER = ["_t", "request_id", "kafka_partition", "kafka_offset"]
# Rows of one group are laid out on one axis as group * _SPAN + (t - chunk start);
# a chunk plus the longest ttl must stay below _SPAN microseconds (about 12 days).
_SPAN = 1 << 40
_NONE = np.iinfo(np.int64).min
# Candidates a task folds at once, but for a chunk with more; this also keeps group
# numbers far below 2^23, where group * _SPAN would leave 64 bits.
_ROWS = 20_000


def cacheable(prepared: DataFrame) -> DataFrame:
    """Requests whose answers can be stored and reused: a known type, valid
    parameters and an envelope time."""
    return prepared.filter(
        F.col("valid") & F.col("query_type").isin(*ANSWERED_TYPES) & F.col("ts").isNotNull()
    )


def _segments(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of each run of equal consecutive codes."""
    n = len(codes)
    if n == 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    starts = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
    return starts, np.r_[starts[1:], n]


def _group_codes(pdf: pd.DataFrame, cols: list[str]) -> np.ndarray:
    """Consecutive group numbers for rows sorted by ``cols``."""
    change = np.zeros(len(pdf), dtype=bool)
    if len(pdf):
        change[0] = True
        for c in cols:
            v = pdf[c].to_numpy()
            change[1:] |= v[1:] != v[:-1]
    return np.cumsum(change) - 1


def _ranges(lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """Concatenation of arange(lo[i], hi[i]) for all i."""
    counts = hi - lo
    total = int(counts.sum())
    if total == 0:
        return np.zeros(0, dtype=np.int64)
    offsets = np.repeat(lo - np.r_[0, np.cumsum(counts)[:-1]], counts)
    return np.arange(total) + offsets


def _whole_groups(batches: Iterator[pd.DataFrame], cols: list[str], rows: int | None = None) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``cols`` in frames of about ``rows`` that split no group."""
    rows = rows or _ROWS
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        if sum(map(len, held)) >= rows:
            same = np.logical_and.reduce([(batch[c] == held[-1][c].iloc[-1]).to_numpy() for c in cols])
            cut = len(batch) if same.all() else int(np.argmin(same))
            if cut < len(batch):
                yield pd.concat([*held, batch.iloc[:cut]], ignore_index=True)
                held, batch = [], batch.iloc[cut:]
        held.append(batch)
    if held:
        yield pd.concat(held, ignore_index=True)


class _Timeline:
    """Requests of many (key, chunk) groups of one partition, sorted, on one axis."""

    def __init__(self, pdf: pd.DataFrame, chunk: int):
        self.pdf = pdf
        self.t = pdf["_t"].to_numpy(dtype=np.int64)
        self.gid = _group_codes(pdf, ["request_key", "_chunk"])
        self.starts, self.ends = _segments(self.gid)
        self.base = pdf["_chunk"].to_numpy(dtype=np.int64)[self.starts] * chunk
        self.axis = self.gid * _SPAN + (self.t - self.base[self.gid])
        self.end_of = self.ends[self.gid]

    def next_miss(self, ttl: int) -> np.ndarray:
        """For each row, the first row of its group at or after t + ttl (group end: none)."""
        return np.minimum(np.searchsorted(self.axis, self.axis + ttl, side="left"), self.end_of)

    def first_at_or_after(self, rel: np.ndarray) -> np.ndarray:
        """Per group, the first row with t - chunk start >= rel (group end: none)."""
        g = np.arange(len(self.starts))
        return np.minimum(np.searchsorted(self.axis, g * _SPAN + rel, side="left"), self.ends)


def _walk_to_end(nxt: np.ndarray, cur: np.ndarray, end: np.ndarray) -> np.ndarray:
    while True:
        step = nxt[cur]
        move = step < end
        if not move.any():
            return cur
        cur = np.where(move, step, cur)


def _candidates_fn(ttls: list[int], chunk: int):
    """Step 1: per group, each possible first miss and the chunk's last miss
    after it.  Of neighbours that lead to the same last miss the latest stays,
    which is enough to look the last miss up from any expiry.  A group may go on
    in the next batch; its chains then go on from their last misses so far."""
    cols = ["request_key", "_chunk", "_ttl", "_cand", "_exit"]

    def fn(batches):
        none = np.zeros(0, dtype=np.int64)
        group, latest, chains = None, 0, dict.fromkeys(ttls, (none, none))
        for pdf in batches:
            if not len(pdf):
                continue
            tl = _Timeline(pdf, chunk)
            keys = tl.pdf["request_key"].to_numpy()[tl.starts]
            chunks = tl.pdf["_chunk"].to_numpy(dtype=np.int64)[tl.starts]
            goes_on = group == (keys[0], chunks[0])
            for ttl in ttls:
                cand, ends = chains[ttl]
                if group and not goes_on:
                    yield pd.DataFrame({"request_key": group[0], "_chunk": group[1], "_ttl": ttl, "_cand": cand, "_exit": ends}, columns=cols)
                    cand, ends = none, none
                nxt = tl.next_miss(ttl)
                step = np.searchsorted(tl.axis, ends + ttl - tl.base[0], side="left")
                move = step < tl.ends[0]
                ends[move] = tl.t[_walk_to_end(nxt, step[move], tl.ends[0])]
                # Earlier misses expire before chunk start + ttl, so the first miss
                # of the chunk is at most the first row at or after that point.
                last_cand = np.minimum(tl.first_at_or_after(np.full(len(tl.starts), ttl)), tl.ends - 1)
                if goes_on and latest >= tl.base[0] + ttl:
                    last_cand[0] = -1
                new = _ranges(tl.starts, last_cand + 1)
                g = np.r_[np.zeros(len(cand), dtype=np.int64), tl.gid[new]]
                cand = np.r_[cand, tl.t[new]]
                ends = np.r_[ends, tl.t[_walk_to_end(nxt, new, tl.ends[tl.gid[new]])]]
                last = np.r_[(ends[1:] != ends[:-1]) | (g[1:] != g[:-1]), True]
                g, cand, ends = g[last], cand[last], ends[last]
                done = int(np.searchsorted(g, len(keys) - 1))
                chains[ttl] = cand[done:].copy(), ends[done:].copy()
                yield pd.DataFrame({"request_key": keys[g[:done]], "_chunk": chunks[g[:done]], "_ttl": ttl,
                                    "_cand": cand[:done], "_exit": ends[:done]}, columns=cols)
            group, latest = (keys[-1], chunks[-1]), tl.t[-1]
        if group:
            for ttl, (cand, ends) in chains.items():
                yield pd.DataFrame({"request_key": group[0], "_chunk": group[1], "_ttl": ttl, "_cand": cand, "_exit": ends}, columns=cols)
    return fn


def _fold_fn(chunk: int):
    """Step 2: per (key, ttl), chunk after chunk, the expiry each chunk starts with."""
    cols = ["request_key", "_ttl", "_chunk", "_entry"]

    def fn(batches):
        group, expiry = None, -np.inf
        for pdf in _whole_groups(batches, ["request_key", "_ttl", "_chunk"]):
            keys = pdf["request_key"].to_numpy()
            grp = _group_codes(pdf, ["request_key", "_ttl"])
            seg = _group_codes(pdf, ["request_key", "_ttl", "_chunk"])
            s_start, s_end = _segments(seg)
            s_grp = grp[s_start]
            g_start, _ = _segments(s_grp)
            s_rank = np.arange(len(s_start)) - g_start[s_grp]
            chunk_no = pdf["_chunk"].to_numpy(dtype=np.int64)[s_start]
            ttl = pdf["_ttl"].to_numpy(dtype=np.int64)[s_start]
            cand = pdf["_cand"].to_numpy(dtype=np.int64)
            exit_ = pdf["_exit"].to_numpy(dtype=np.int64)
            axis = seg * _SPAN + (cand - chunk_no[seg] * chunk)
            entry = np.full(len(g_start), -np.inf)
            if group == (keys[0], ttl[0]):
                entry[0] = expiry
            entry_in = np.full(len(s_start), -np.inf)
            for r in range(int(s_rank.max()) + 1 if len(s_rank) else 0):
                s = np.flatnonzero(s_rank == r)
                g = s_grp[s]
                entry_in[s] = entry[g]
                rel = np.where(np.isfinite(entry[g]), entry[g] - chunk_no[s] * chunk, 0.0)
                rel = np.clip(rel, 0, _SPAN - 1).astype(np.int64)
                pos = np.searchsorted(axis, s * _SPAN + rel, side="left")
                found = pos < s_end[s]
                entry[g[found]] = (exit_[pos[found]] + ttl[s[found]]).astype(float)
            group, expiry = (keys[-1], ttl[-1]), entry[-1]
            yield pd.DataFrame({"request_key": keys[s_start], "_ttl": ttl, "_chunk": chunk_no, "_entry": entry_in}, columns=cols)
    return fn


def _mark_fn(ttls: list[int], chunk: int):
    """Step 3: mark the misses of each group from the expiry it starts with, or
    from where the batch before left it."""
    cols = ["request_key", "request_id", "kafka_partition", "kafka_offset", "_t", "_ttl", "_miss", "_last"]

    def fn(batches):
        group, expiry = None, {}
        for pdf in batches:
            if not len(pdf):
                continue
            tl = _Timeline(pdf, chunk)
            n = len(tl.t)
            names = tl.pdf["request_key"].to_numpy()
            goes_on = group == (names[0], tl.base[0])
            for ttl in ttls:
                entry = tl.pdf[f"_entry{ttl}"].to_numpy(dtype=float)[tl.starts]
                if goes_on:
                    entry[0] = expiry[ttl]
                finite = np.isfinite(entry)
                rel = np.clip(np.where(finite, entry - tl.base, 0.0), 0, _SPAN - 1).astype(np.int64)
                nxt = tl.next_miss(ttl)
                miss = np.zeros(n, dtype=bool)
                cur = tl.first_at_or_after(rel)
                live = cur < tl.ends
                cur, end = cur[live], tl.ends[live]
                while len(cur):
                    miss[cur] = True
                    cur = nxt[cur]
                    keep = cur < end
                    cur, end = cur[keep], end[keep]
                run = np.maximum.accumulate(np.where(miss, np.arange(n), -1))
                inside = run >= tl.starts[tl.gid]
                carried = np.where(finite, np.where(finite, entry, 0) - ttl, _NONE).astype(np.int64)[tl.gid]
                last = np.where(inside, tl.t[np.maximum(run, 0)], carried)
                expiry[ttl] = last[-1] + ttl
                yield pd.DataFrame({
                    "request_key": tl.pdf["request_key"], "request_id": tl.pdf["request_id"],
                    "kafka_partition": tl.pdf["kafka_partition"], "kafka_offset": tl.pdf["kafka_offset"],
                    "_t": tl.t, "_ttl": ttl, "_miss": miss, "_last": last,
                }, columns=cols)
            group = names[-1], tl.base[-1]
    return fn


def reuse_marks(requests: DataFrame, ttls: list[int] = (DEFAULT_TTL_S,), chunk_s: int = DEFAULT_CHUNK_S) -> DataFrame:
    """Hit or miss of every cacheable request for each ttl in ``ttls`` (seconds).

    ``requests`` has request_key, ts, request_id, kafka_partition, kafka_offset.
    Returns those columns plus ``ttl_s``, ``cache_status`` and ``reused_from``
    (for a hit, the time of the miss whose stored answer served it).
    """
    ttls_us = [int(s) * 1_000_000 for s in ttls]
    chunk = int(chunk_s) * 1_000_000
    if chunk + max(ttls_us) >= _SPAN:
        raise ValueError("chunk plus ttl must stay below about 12 days")
    keyed = requests.select(
        "request_key", "request_id", "kafka_partition", "kafka_offset", F.unix_micros("ts").alias("_t"),
    ).withColumn("_chunk", F.floor(F.col("_t") / F.lit(chunk)).cast("bigint"))
    grouped = keyed.repartition("request_key", "_chunk").sortWithinPartitions("request_key", "_chunk", *_ORDER)
    cands = grouped.mapInPandas(
        _candidates_fn(ttls_us, chunk), "request_key string, _chunk bigint, _ttl bigint, _cand bigint, _exit bigint"
    )
    entries = (
        cands.repartition("request_key", "_ttl")
        .sortWithinPartitions("request_key", "_ttl", "_chunk", "_cand")
        .mapInPandas(_fold_fn(chunk), "request_key string, _ttl bigint, _chunk bigint, _entry double")
    )
    wide = entries.groupBy("request_key", "_chunk").agg(
        *[F.max(F.when(F.col("_ttl") == t, F.col("_entry"))).alias(f"_entry{t}") for t in ttls_us]
    )
    # Joining the already partitioned requests keeps their partitioning, so
    # marking reuses the shuffle of step 1.
    joined = grouped.join(wide, ["request_key", "_chunk"], "left")
    marks = (
        joined.sortWithinPartitions("request_key", "_chunk", *_ORDER)
        .mapInPandas(
            _mark_fn(ttls_us, chunk),
            "request_key string, request_id string, kafka_partition int, kafka_offset bigint, _t bigint, _ttl bigint, "
            "_miss boolean, _last bigint",
        )
    )
    return marks.select(
        "kafka_partition", "kafka_offset", "request_id", "request_key", F.timestamp_micros("_t").alias("ts"),
        (F.col("_ttl") / F.lit(1_000_000)).cast("int").alias("ttl_s"),
        F.when(F.col("_miss"), F.lit("miss")).otherwise(F.lit("hit")).alias("cache_status"),
        F.when(~F.col("_miss") & (F.col("_last") != F.lit(int(_NONE))), F.timestamp_micros("_last")).alias("reused_from"),
    )


def ttl_dedup(requests: DataFrame, ttl_s: int = DEFAULT_TTL_S, chunk_s: int = DEFAULT_CHUNK_S) -> DataFrame:
    """hit or miss per cacheable request under one TTL."""
    return reuse_marks(requests, [ttl_s], chunk_s).select(
        "kafka_partition", "kafka_offset", "request_id", "request_key", "ts", "cache_status"
    )


def reuse_join(requests: DataFrame, ttl_s: int = DEFAULT_TTL_S, chunk_s: int = DEFAULT_CHUNK_S) -> DataFrame:
    """Each cacheable request with the stored result that served it, if any."""
    return reuse_marks(requests, [ttl_s], chunk_s).select(
        "kafka_partition", "kafka_offset", "request_key", "reused_from", F.col("reused_from").isNotNull().alias("hit")
    )


def stored_results(marks: DataFrame, ttl_s: int = DEFAULT_TTL_S) -> DataFrame:
    """One stored result per miss: computed at its ts, valid for ``ttl_s``."""
    return marks.filter(F.col("cache_status") == "miss").select(
        "request_key", "kafka_partition", "kafka_offset",
        F.col("ts").alias("computed_at"),
        (F.col("ts") + F.make_dt_interval(secs=F.lit(ttl_s))).alias("expires_at"),
    )


def valid_at(marks: DataFrame, instant, ttl_s: int = DEFAULT_TTL_S) -> DataFrame:
    """Per key, the stored result still valid at ``instant``: its latest miss
    at or before the instant, when the instant is before that miss + ttl."""
    t = F.lit(instant).cast("timestamp")
    latest = stored_results(marks, ttl_s).filter(F.col("computed_at") <= t).groupBy("request_key").agg(
        F.max("computed_at").alias("computed_at")
    )
    expires = F.col("computed_at") + F.make_dt_interval(secs=F.lit(ttl_s))
    return latest.select("request_key", "computed_at", expires.alias("expires_at")).filter(t < F.col("expires_at"))


def hit_rate_by_key(marks: DataFrame) -> DataFrame:
    hit = F.col("cache_status") == "hit"
    return marks.groupBy("request_key").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(hit).alias("hits"), F.count_if(~hit).alias("misses")
    ).withColumn("hit_rate", F.col("hits") / F.col("requests"))


def hit_rate_by_ttl(marks: DataFrame) -> DataFrame:
    hit = F.col("cache_status") == "hit"
    return marks.groupBy("ttl_s").agg(F.count(F.lit(1)).alias("requests"), F.count_if(hit).alias("hits")).withColumn(
        "hit_rate", F.col("hits") / F.col("requests")
    )


def upsert_results(stored: DataFrame, new: DataFrame) -> DataFrame:
    """The stored result table after merging ``new``: per key the result with
    the latest computed_at (either of two with equal times)."""
    both = stored.select("request_key", "computed_at", "expires_at", "answer").unionByName(
        new.select("request_key", "computed_at", "expires_at", "answer")
    )
    return both.groupBy("request_key").agg(
        F.max_by(F.struct("computed_at", "expires_at", "answer"), "computed_at").alias("_r")
    ).select("request_key", "_r.computed_at", "_r.expires_at", "_r.answer")


def _recent(keys: DataFrame, capacity: int) -> DataFrame:
    """The ``capacity`` keys used last, per part."""
    latest = keys.groupBy("part", "request_key").agg(F.max("at").alias("at"))
    rank = F.row_number().over(Window.partitionBy("part").orderBy(F.desc("at")))
    return latest.withColumn("rank", rank).filter(F.col("rank") <= capacity).drop("rank")


def _recency_hits(capacities: list[int]):
    """Counts hits per capacity.  Each part begins with the keys used last before
    it, oldest first; the keys since a key's latest use are those before it in
    the list of recent ones."""
    def fn(batches):
        part, recent = None, []
        for pdf in batches:
            hits = dict.fromkeys(capacities, 0)
            for here, key, counted in zip(pdf["part"], pdf["request_key"], pdf["counted"]):
                if here != part:
                    part, recent = here, []
                place = recent.index(key) if key in recent else capacities[-1]
                if place < len(recent):
                    del recent[place]
                recent.insert(0, key)
                del recent[capacities[-1]:]
                if counted:
                    for c in capacities:
                        hits[c] += place < c
            yield pd.DataFrame({"capacity": list(hits), "hits": list(hits.values())})
    return fn


def hit_rate_by_capacity(requests: DataFrame, capacities: list[int]) -> DataFrame:
    """Hit rate of stores that hold so many answers and evict the least recently
    used one.

    ``requests`` (request_key, kafka_ts, kafka_partition, kafka_offset) are cut
    into parts of their order, which are replayed at the same time.  A part needs
    to know only as many keys used last before it as the largest store holds.
    These come from doubling: after each round a part knows the keys of twice as
    many parts before it.
    """
    capacities = sorted(capacities)
    order = ["kafka_ts", "kafka_partition", "kafka_offset"]
    spread = requests.select("request_key", *order).repartitionByRange(*order).sortWithinPartitions(*order)
    rows = cut_lineage(spread.select("request_key", F.monotonically_increasing_id().alias("at")), "ordered_requests")
    rows = rows.withColumn("part", F.shiftright("at", 33))
    last = rows.agg(F.max("part")).first()[0] or 0
    recent, step = cut_lineage(_recent(rows, capacities[-1]), "recent_keys"), 1
    while step <= last:
        before = recent.withColumn("part", F.col("part") + step).filter(F.col("part") <= last)
        recent, step = cut_lineage(_recent(recent.unionByName(before), capacities[-1]), "recent_keys"), 2 * step
    entering = recent.withColumn("part", F.col("part") + 1).withColumn("counted", F.lit(False))
    timeline = rows.withColumn("counted", F.lit(True)).unionByName(entering).repartition("part").sortWithinPartitions("part", "at")
    found = timeline.select("part", "request_key", "counted").mapInPandas(_recency_hits(capacities), "capacity int, hits long")
    sizes = rows.sparkSession.createDataFrame([(c,) for c in capacities], "capacity int")
    total = rows.agg(F.count(F.lit(1)).alias("requests"))
    counts = sizes.join(found.groupBy("capacity").agg(F.sum("hits").alias("hits")), "capacity", "left").crossJoin(F.broadcast(total))
    hits = F.coalesce("hits", F.lit(0))
    return counts.select("capacity", "requests", hits.alias("hits"), F.when(F.col("requests") > 0, hits / F.col("requests")).alias("hit_rate"))


class ResultTable:
    """Stored results in buckets of keys; a batch rewrites only the buckets that
    its keys fall into."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.table, self.buckets = PartedTable(spark, path, "bucket"), buckets

    def upsert(self, new: DataFrame) -> None:
        """Merges ``new`` (request_key, computed_at, expires_at, answer), keeping
        the latest result of each key."""
        bucket = F.pmod(F.xxhash64("request_key"), F.lit(self.buckets)).cast("string").alias("bucket")
        new = cut_lineage(new.select("*", bucket), "new_results")
        touched = [r["bucket"] for r in new.select("bucket").distinct().collect()]
        stored = self.table.read(touched)
        merged = upsert_results(stored if stored is not None else new.limit(0), new)
        if touched:
            self.table.replace(merged.select("*", bucket), touched)

    def read(self) -> DataFrame | None:
        rows = self.table.read()
        return None if rows is None else rows.drop("bucket")
