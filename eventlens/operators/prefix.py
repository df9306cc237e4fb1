"""Running totals over one global order (arrival order of a whole log).

A window function with ``ORDER BY`` and no ``PARTITION BY`` moves every row
into a single task.  ``global_running`` instead cuts the order into short
stretches, aggregates each, takes the prefix over the small table of their
totals, and combines that offset with a window inside each stretch.
Neighbouring stretches share a task until it has its number of rows, so
there are as many tasks as the log needs, busy hours take more of them, and
no task grows with the log.  The only broadcast is the table of stretches,
whose size is capped by ``max_buckets``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions import floor_div

_BUCKET = "_prefix_bucket"
_OFFSET = "_prefix_offset"
_TASK = "_prefix_task"

#: Stretches of the order for each task, so that uneven arrivals can be shared out evenly.
_BUCKETS_PER_TASK = 16


def _bucketed(df: DataFrame, order_col: str, rows_per_task: int, max_buckets: int) -> tuple[DataFrame, int] | None:
    """Rows with the number of their stretch, and the number of tasks for them; None without rows."""
    stats = df.agg(F.min(order_col), F.max(order_col), F.count(F.lit(1))).first()
    lo, hi, n = stats[0], stats[1], stats[2]
    if not n:
        return None
    tasks = max(1, min(max_buckets, -(-n // rows_per_task)))
    width = min((hi - lo) // min(max_buckets, tasks * _BUCKETS_PER_TASK) + 1, 1 << 62)
    # Dividing before subtracting never overflows 64 bits.
    return df.withColumn(_BUCKET, floor_div(order_col, width) - F.lit(lo // width)), tasks


def global_running(
    df: DataFrame,
    order_cols: list[str],
    value: Column,
    out_col: str,
    how: str = "sum",
    inclusive: bool = True,
    rows_per_bucket: int = 2_000_000,
    max_buckets: int = 1_000_000,
) -> DataFrame:
    """Add ``out_col``: the running ``sum`` or ``max`` of ``value`` in ``order_cols`` order.

    ``order_cols`` must give a total order and its first column must be an
    integer (an arrival position).  With ``inclusive=False`` a row sees only
    the rows strictly before it; the first row then gets null.  A task takes
    about ``rows_per_bucket`` rows.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    bucketed = _bucketed(df.withColumn("_prefix_value", value), order_cols[0], rows_per_bucket, max_buckets)
    if bucketed is None:
        empty = F.lit(None).cast("long") if how == "sum" else F.when(F.lit(False), value)
        return df.withColumn(out_col, empty)
    tagged, tasks = bucketed
    totals = tagged.groupBy(_BUCKET).agg(agg("_prefix_value").alias("_bucket_total"), F.count(F.lit(1)).alias("_bucket_rows"))
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    rows_before = F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0))
    task = F.call_function("div", rows_before, F.lit(rows_per_bucket).cast("long")) % tasks
    offsets = totals.select(_BUCKET, agg("_bucket_total").over(before).alias(_OFFSET), task.cast("int").alias(_TASK))
    upper = 0 if inclusive else -1
    inside = Window.partitionBy(_TASK, _BUCKET).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, upper)
    local = agg("_prefix_value").over(inside)
    if how == "sum":
        combined = F.coalesce(F.col(_OFFSET), F.lit(0)) + F.coalesce(local, F.lit(0))
    else:
        combined = F.greatest(F.col(_OFFSET), local)
    return (
        tagged.join(F.broadcast(offsets), _BUCKET)
        .repartitionById(tasks, _TASK)
        .withColumn(out_col, combined)
        .drop(_BUCKET, _OFFSET, _TASK, "_prefix_value")
    )
