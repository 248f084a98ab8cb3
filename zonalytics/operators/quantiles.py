"""Exact percentiles without gathering a group into one task.

Equal values are first counted, so a value that many rows share costs one row.
A group's distinct values fall into buckets that keep their order and depend on
the value alone; a running sum over the bucket totals tells which buckets hold
the wanted ranks, and a running sum inside those finds the values.

Two definitions are offered:

* ``linear``: position p * (n - 1) in the ascending values x0..x(n-1),
  interpolated between the two nearest values (NumPy's default);
* ``nearest``: the observed value at 1-based rank ceil(p * n).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Buckets per unit of log(1 + value): values in one differ by 0.1% at most, or by 0.001 near 0.
BUCKETS = 1000


def _bucket(value: Column) -> Column:
    """A number that never falls as the value rises; NaN counts as the largest."""
    v = value.cast("double")
    size = F.least(F.log1p(F.abs(v)), F.lit(1e6))
    return F.floor(F.when(v < 0, -size).otherwise(size) * BUCKETS)


def select_ranks(values: DataFrame, keys: list[str], value: str, wanted: DataFrame) -> DataFrame:
    """Values at 1-based ranks (ascending) per group.

    ``values`` holds ``keys`` and a non-null ``value``; ``wanted`` holds
    ``keys`` and ``_rank``.  Returns ``keys, _rank, _value``.
    """
    weighted = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c")).withColumn("_bucket", _bucket(F.col(value)))
    totals = weighted.groupBy(*keys, "_bucket").agg(F.sum("_c").alias("_total"))
    below = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    ends = totals.withColumn("_end", F.sum("_total").over(below))
    start = F.col("_end") - F.col("_total")
    hits = wanted.join(ends, keys).filter((F.col("_rank") > start) & (F.col("_rank") <= F.col("_end"))).select(
        *keys, "_bucket", "_rank", (F.col("_rank") - start).alias("_local")
    )
    inside = Window.partitionBy(*keys, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = weighted.withColumn("_upto", F.sum("_c").over(inside))
    local = F.col("_local")
    return ranked.join(hits, [*keys, "_bucket"]).filter((local > F.col("_upto") - F.col("_c")) & (local <= F.col("_upto"))).select(
        *keys, "_rank", F.col(value).alias("_value")
    )


def exact_percentiles(values: DataFrame, keys: list[str], value: str, probs: list[float], method: str = "linear",
                      names: list[str] | None = None) -> DataFrame:
    """One row per group with a non-null value: ``n`` and one column per p.

    Groups with no non-null value are absent; callers left-join and treat
    them as they need (null or 0).
    """
    names = names or [f"p{int(round(p * 100))}" for p in probs]
    data = values.filter(F.col(value).isNotNull()).select(*keys, value)
    sizes = data.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    specs = []
    for i, p in enumerate(probs):
        n = F.col("n")
        if method == "linear":
            pos = F.lit(float(p)) * (n - 1).cast("double")
            lo = F.floor(pos).cast("bigint")
            hi = F.ceil(pos).cast("bigint")
            specs.append((i, lo + 1, hi + 1, pos - lo.cast("double")))
        elif method == "nearest":
            r = F.greatest(F.ceil(F.lit(float(p)) * n.cast("double")).cast("bigint"), F.lit(1).cast("bigint"))
            specs.append((i, r, r, F.lit(0.0)))
        else:
            raise ValueError(f"unknown percentile method {method!r}")
    plan = sizes.select(
        *keys, "n",
        F.explode(F.array(*[F.struct(F.lit(i).alias("_i"), lo.alias("_lo"), hi.alias("_hi"), frac.alias("_frac"))
                            for i, lo, hi, frac in specs])).alias("_s"),
    ).select(*keys, "n", "_s.*")
    wanted = plan.select(*keys, F.col("_lo").alias("_rank")).unionByName(plan.select(*keys, F.col("_hi").alias("_rank"))).distinct()
    picked = select_ranks(data, keys, value, wanted)
    lo_v = picked.select(*keys, F.col("_rank").alias("_lo"), F.col("_value").alias("_a"))
    hi_v = picked.select(*keys, F.col("_rank").alias("_hi"), F.col("_value").alias("_b"))
    a, b, t = F.col("_a"), F.col("_b"), F.col("_frac")
    # NumPy's lerp: a + (b - a) * t, computed from the upper end when t >= 0.5.
    lerp = F.when(t >= 0.5, b - (b - a) * (F.lit(1.0) - t)).otherwise(a + (b - a) * t)
    joined = plan.join(lo_v, [*keys, "_lo"]).join(hi_v, [*keys, "_hi"]).withColumn(
        "_v", F.when(F.col("_lo") == F.col("_hi"), a).otherwise(lerp)
    )
    return joined.groupBy(*keys, "n").agg(
        *[F.max(F.when(F.col("_i") == i, F.col("_v"))).alias(name) for i, name in enumerate(names)]
    )


def global_percentiles(values: DataFrame, value: str, probs: list[float], method: str = "linear",
                       names: list[str] | None = None) -> DataFrame:
    """Percentiles over all rows, as one row; a single group is still spread
    over its buckets."""
    return exact_percentiles(values.withColumn("_all", F.lit(0)), ["_all"], value, probs, method, names).drop("_all")
