"""Time and count windows on integer epoch columns.

Windows are aligned to 1970-01-01 and half-open ``[start, start + size)``.
Sliding windows of additive aggregates are computed from per-slice partial
aggregates: rows are first reduced to one row per (key, slice), and only
those partials are fanned out to the ``size / slide`` windows that contain
the slice.  This keeps the fan-out off the raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions import floor_div


def tumbling_start(time_col: Column | str, size: int) -> Column:
    """Start of the tumbling window of length ``size`` holding each time."""
    return floor_div(time_col, size) * F.lit(size)


def sliding_starts(time_col: Column | str, size: int, slide: int) -> Column:
    """Array of starts of every sliding window that holds each time."""
    last = floor_div(time_col, slide)
    n = -(-size // slide)
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    starts = F.sequence(last - F.lit(n - 1), last)
    return F.filter(F.transform(starts, lambda k: k * F.lit(slide)), lambda s: s + F.lit(size) > t)


def sliding_sums(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    size: int,
    slide: int,
    sums: dict[str, Column],
) -> DataFrame:
    """Additive aggregates per (keys, sliding window), via per-slice partials.

    ``sums`` maps output names to per-row values that are summed (use
    ``F.lit(1)`` for a count).  Returns ``keys``, ``window_start`` (in the
    unit of ``time_col``) and the sums, one row per non-empty window.
    Requires ``size`` to be a multiple of ``slide``.
    """
    if size % slide:
        raise ValueError("size must be a multiple of slide")
    per_slice = df.groupBy(*keys, floor_div(time_col, slide).alias("_slice")).agg(
        *[F.sum(v).alias(k) for k, v in sums.items()]
    )
    span = size // slide
    fanned = per_slice.select(
        *keys,
        F.explode(F.sequence(F.col("_slice") - F.lit(span - 1), F.col("_slice"))).alias("_first"),
        *sums.keys(),
    )
    return fanned.groupBy(*keys, (F.col("_first") * F.lit(slide)).alias("window_start")).agg(
        *[F.sum(k).alias(k) for k in sums]
    )
