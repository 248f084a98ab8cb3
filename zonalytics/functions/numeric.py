"""Numeric column helpers: half-even rounding and equal-width histogram buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, places: int) -> Column:
    """Multiply by 10^places, round to the nearest integer with ties to even, divide back.

    ``rint`` works on the binary double, as the reports' reference arithmetic does;
    decimal rounding (``round``/``bround``) would differ on values like 0.285.
    """
    scale = float(10 ** places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def histogram_edge(i: Column, bins: Column) -> Column:
    """Edge ``i`` of ``bins`` equal-width buckets on [0, 1]: ``i * (1.0 / bins)``,
    with the last edge exactly 1.0."""
    return F.when(i == bins, F.lit(1.0)).otherwise(i.cast("double") * (F.lit(1.0) / bins.cast("double")))


def histogram_bucket(x: Column, bins: Column) -> Column:
    """0-based bucket of ``x`` among ``bins`` buckets on [0, 1], or null.

    Buckets are half-open except the last, which includes 1.0.  The guess
    ``floor(x * bins)`` is corrected against the actual double edges, so a
    value equal to an edge such as 0.6 (edge 3 of 5 is 0.6000000000000001)
    lands in the bucket the edges say.  Null, NaN and values outside [0, 1]
    are in no bucket.
    """
    b = bins.cast("int")
    g0 = F.least(F.floor(x * b.cast("double")).cast("int"), b - 1)
    g1 = F.when(x < histogram_edge(g0, b), g0 - 1).otherwise(g0)
    g2 = F.when((g1 < b - 1) & (x >= histogram_edge(g1 + 1, b)), g1 + 1).otherwise(g1)
    usable = x.isNotNull() & ~F.isnan(x) & (x >= 0.0) & (x <= 1.0) & b.isNotNull() & (b >= 1)
    return F.when(usable, g2)
