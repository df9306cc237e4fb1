"""Keyed running aggregates that stay parallel for hot keys.

``Window.partitionBy(key).orderBy(seq)`` sends all rows of a key to one
task; a sensor or user holding a third of the log would then be one task.
``keyed_running`` cuts every key's order into buckets of the leading order
column, computes each bucket's totals (a small summary table), takes the
exclusive prefix of those totals per key, and combines it with a window
inside each (key, bucket).  Only associative aggregates are allowed:
``sum``, ``count``, ``max`` and ``min`` (``max``/``min`` also of structs,
which gives "row with the greatest ..." and "previous row" lookups).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions import floor_div

_B = "_run_bucket"

_SUMMARY = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
_PREFIX = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``name = how(value)`` over the rows so far.

    With ``inclusive=False`` the current row is left out (rows strictly
    before it), which turns ``max`` of a ``struct(seq, x)`` into "the
    previous row's x".
    """

    name: str
    how: str
    value: Column
    inclusive: bool = True


def bucket_width(df: DataFrame, order_col: str, rows_per_bucket: int = 1_000_000, max_buckets: int = 100_000):
    """Bucket origin and width so that a bucket holds about ``rows_per_bucket`` rows.

    The width follows the middle half of the rows.  A few stray values, such
    as times from a clock that was reset, get buckets of their own instead
    of stretching everyone else's.
    """
    quartiles, n = df.agg(F.percentile_approx(order_col, [0.25, 0.75]), F.count(order_col)).first()
    if not n:
        return 0, 1
    lo, hi = quartiles[0], quartiles[0] + 2 * (quartiles[1] - quartiles[0])
    n_buckets = max(1, min(max_buckets, -(-n // rows_per_bucket)))
    return lo, min((hi - lo) // n_buckets + 1, 1 << 62)


def _combine(how: str, before: Column, local: Column) -> Column:
    if how == "count":
        return F.coalesce(before, F.lit(0)) + F.coalesce(local, F.lit(0))
    if how == "sum":
        return F.when(before.isNull() & local.isNull(), F.lit(None)).otherwise(
            F.coalesce(before, F.lit(0)) + F.coalesce(local, F.lit(0))
        )
    if how == "max":
        return F.greatest(before, local)
    return F.least(before, local)


def keyed_running(
    df: DataFrame,
    keys: list[str],
    order_cols: list[str],
    specs: list[Running],
    rows_per_bucket: int = 1_000_000,
    max_buckets: int = 100_000,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Add one column per spec: the running aggregate within each key in ``order_cols`` order.

    ``order_cols`` must order the rows of a key totally; its first column
    must be an integer and is the one cut into buckets.  ``bounds``
    (origin, width) from ``bucket_width`` lets chained scans over the same
    rows skip the sizing pass.
    """
    lo, width = bounds or bucket_width(df, order_cols[0], rows_per_bucket, max_buckets)
    vals = {f"_run_v{i}": s.value for i, s in enumerate(specs)}
    # Dividing before subtracting never overflows 64 bits.
    tagged = df.withColumns({**vals, _B: floor_div(order_cols[0], width) - F.lit(lo // width)})
    summary = tagged.groupBy(*keys, _B).agg(
        *[_SUMMARY[s.how](f"_run_v{i}").alias(f"_run_t{i}") for i, s in enumerate(specs)]
    )
    earlier = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(
        *keys, _B, *[_PREFIX[s.how](f"_run_t{i}").over(earlier).alias(f"_run_o{i}") for i, s in enumerate(specs)]
    )
    joined = tagged.join(offsets, [*keys, _B])
    inside = Window.partitionBy(*keys, _B).orderBy(*order_cols)
    out = {}
    for i, s in enumerate(specs):
        frame = inside.rowsBetween(Window.unboundedPreceding, 0 if s.inclusive else -1)
        local = _SUMMARY[s.how](f"_run_v{i}").over(frame)
        out[s.name] = _combine(s.how, F.col(f"_run_o{i}"), local)
    drop = [_B, *vals, *[f"_run_o{i}" for i in range(len(specs))]]
    return joined.withColumns(out).drop(*drop)


def keyed_range_window(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    span: int,
    aggs: dict[str, tuple[str, Column]],
    bucket: int,
) -> DataFrame:
    """Aggregates over each row's trailing time range ``[t - span, t]`` within its key.

    Rows are grouped by (key, time bucket of width ``bucket``); each bucket
    also receives a copy of the rows of the preceding ``span`` time units
    (its halo), so the range frame is exact at bucket edges while every
    (key, bucket) is processed by its own task.  ``aggs`` maps output
    names to (``sum``/``count``/``max``/``min``, value).
    """
    if bucket <= span:
        raise ValueError("bucket must be wider than span")
    vals = {f"_rw_v{i}": v for i, (_, v) in enumerate(aggs.values())}
    base = df.withColumns({**vals, "_rw_b": floor_div(time_col, bucket), "_rw_own": F.lit(True)})
    halo = base.where(F.pmod(F.col(time_col), F.lit(bucket)) >= F.lit(bucket - span)).withColumns(
        {"_rw_b": F.col("_rw_b") + 1, "_rw_own": F.lit(False)}
    )
    frame = Window.partitionBy(*keys, "_rw_b").orderBy(F.col(time_col)).rangeBetween(-span, 0)
    both = base.unionByName(halo).withColumns(
        {name: _SUMMARY[how](f"_rw_v{i}").over(frame) for i, (name, (how, _)) in enumerate(aggs.items())}
    )
    return both.where("_rw_own").drop("_rw_b", "_rw_own", *vals)
