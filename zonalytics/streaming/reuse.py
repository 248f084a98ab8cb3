"""Answer reuse as a stream: hit or miss of each request as it arrives.

Spark's state store keeps one number per request key, the time of its last
computed answer.  It is dropped by a timer once the answer has expired, so the
state is as large as the set of keys requested lately.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from zonalytics.operators.reuse import DEFAULT_TTL_S

_OUTPUT = "request_key string, kafka_partition int, kafka_offset long, kafka_ts timestamp, cache_status string"


def _marks(ttl_us: int):
    def fn(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        rows = pd.concat(list(frames)).sort_values(["at", "kafka_partition", "kafka_offset"])
        at, miss = rows["at"].to_numpy(), np.zeros(len(rows), bool)
        expiry = state.get[0] if state.exists else at[0]
        while (i := int(np.searchsorted(at, expiry))) < len(at):
            miss[i], expiry = True, at[i] + ttl_us
        state.update((int(expiry),))
        state.setTimeoutTimestamp(max(int(expiry) // 1000 + 1, state.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame({"request_key": key[0], "kafka_partition": rows["kafka_partition"], "kafka_offset": rows["kafka_offset"],
                            "kafka_ts": rows["kafka_ts"], "cache_status": np.where(miss, "miss", "hit")})
    return fn


def reuse_stream(requests: DataFrame, ttl_s: int = DEFAULT_TTL_S, delay: str = "1 minute") -> DataFrame:
    """hit or miss for every record of the stream ``requests`` (request_key,
    kafka_ts, kafka_partition, kafka_offset), by broker time.

    A request is a hit less than ``ttl_s`` after its key's latest miss.  Records may
    reach the stream up to ``delay`` after later ones; their key must come in order.
    """
    keyed = requests.select("request_key", "kafka_partition", "kafka_offset", "kafka_ts", F.unix_micros("kafka_ts").alias("at"))
    return keyed.withWatermark("kafka_ts", delay).groupBy("request_key").applyInPandasWithState(
        _marks(ttl_s * 1_000_000), _OUTPUT, "expiry long", "append", GroupStateTimeout.EventTimeTimeout)
