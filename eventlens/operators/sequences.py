"""Building blocks for sequence patterns over keyed, ordered events.

Patterns are stated over each key's rows in (time, seq) order.  Instead of
windows partitioned by key (one task per key), rows are put in order per
(key, time bucket), where ``with_previous`` gives each row the ones before
it.  "The first later B row" is an equi-join on keyed running counts.  Pairs of rows at most a
time gap apart come from a self-join on (key, time bucket), so a key with
many events is spread over its buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions import floor_div
from eventlens.operators.running import Running, bucket_width, keyed_running


def number_rows(df: DataFrame, keys: list[str], order_cols: list[str], counters: dict[str, Column]) -> DataFrame:
    """Add running counts per key in order: ``name`` counts rows where its condition holds.

    Each count includes the current row, so on a row meeting the condition
    it is that row's 1-based rank among such rows.
    """
    specs = [Running(name, "count", F.when(cond, F.lit(1))) for name, cond in counters.items()]
    return keyed_running(df, keys, order_cols, specs)


def lookup(df: DataFrame, keys: list[str], number_col: str, target: DataFrame, target_number: str, prefix: str) -> DataFrame:
    """Left-join the row of ``target`` whose ``target_number`` equals ``number_col`` (same keys).

    Target columns other than the keys are added with ``prefix``.
    """
    cols = [c for c in target.columns if c not in keys]
    renamed = target.select(*[F.col(k).alias(f"{prefix}key_{k}") for k in keys], *[F.col(c).alias(prefix + c) for c in cols])
    cond = [df[k] == renamed[f"{prefix}key_{k}"] for k in keys] + [df[number_col] == renamed[prefix + target_number]]
    return df.join(renamed, cond, "left").drop(*[f"{prefix}key_{k}" for k in keys])


def with_previous(df: DataFrame, keys: list[str], order_cols: list[str], row: Column, n: int = 1, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Add ``previous``: ``row`` as it was on up to ``n`` rows before each row of a key, the nearest first.

    Every (key, time bucket) is one window.  It also receives copies of the
    ``n`` rows before its first one, which come from a small table of each
    bucket's last rows, so a key with very many rows is never ordered in
    one task.  ``order_cols`` must order the rows of a key totally; the
    first one must be an integer.
    """
    lo, width = bucket_width(df, order_cols[0], rows_per_bucket)
    bucket = (floor_div(order_cols[0], width) - F.lit(lo // width)).alias("_wp_bucket")
    rows = df.select("*", bucket, row.alias("_wp_row"), F.lit(True).alias("_wp_own"))
    newest_first = Window.partitionBy(*keys, "_wp_bucket").orderBy(*[F.desc(c) for c in order_cols])
    ends = rows.select(*keys, "_wp_bucket", *order_cols, "_wp_row", F.row_number().over(newest_first).alias("_wp_nth")).where(F.col("_wp_nth") <= n)
    last_rows = ends.groupBy(*keys, "_wp_bucket").agg(F.array_sort(F.collect_list(F.struct(*order_cols, "_wp_row"))).alias("_wp_last"))
    # None of the buckets in this table is empty, so n of them hold n rows.
    earlier = Window.partitionBy(*keys).orderBy("_wp_bucket").rowsBetween(-n, -1)
    before = F.slice(F.reverse(F.flatten(F.collect_list("_wp_last").over(earlier))), 1, n)
    copies = last_rows.select(*keys, "_wp_bucket", before.alias("_wp_before")).select(*keys, "_wp_bucket", F.inline("_wp_before"), F.lit(False).alias("_wp_own"))
    inside = Window.partitionBy(*keys, "_wp_bucket").orderBy(*order_cols)
    previous = F.array_compact(F.array(*[F.lag("_wp_row", i).over(inside) for i in range(1, n + 1)]))
    out = rows.unionByName(copies, allowMissingColumns=True).withColumn("previous", previous)
    return out.where("_wp_own").select(*df.columns, "previous")


def pairs_within(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    time_col: str,
    seq_col: str,
    gap: int,
    left_prefix: str = "a_",
    right_prefix: str = "b_",
) -> DataFrame:
    """Pairs (a, b) of one key with b after a in (time, seq) order and ``b.time - a.time < gap``.

    ``a`` is offered to its own time bucket and the next one (bucket width
    = gap), so every qualifying ``b`` shares a bucket with it; the join is
    an equi-join on (key, bucket) followed by the exact order check.
    """
    a = left.select(
        *[F.col(c).alias(left_prefix + c) for c in left.columns],
        F.explode(F.array(floor_div(time_col, gap), floor_div(time_col, gap) + 1)).alias("_pw_b"),
    )
    b = right.select(*[F.col(c).alias(right_prefix + c) for c in right.columns], floor_div(time_col, gap).alias("_pw_b"))
    cond = [a["_pw_b"] == b["_pw_b"], *[a[left_prefix + k] == b[right_prefix + k] for k in keys]]
    at, bt = F.col(left_prefix + time_col), F.col(right_prefix + time_col)
    after = (bt > at) | ((bt == at) & (F.col(right_prefix + seq_col) > F.col(left_prefix + seq_col)))
    return a.join(b, cond).where(after & (bt - at < gap)).drop("_pw_b")


def runs_from_pairs(pairs: DataFrame, start_seq: str, end_time: str, end_seq: str, stop: Column | None = None) -> DataFrame:
    """Turn pairs (start, later row) into runs start..row.

    Partners of a start are ordered by (time, seq).  With ``stop`` given,
    the run ends before the first partner where ``stop`` holds, and stop
    partners are dropped.  Adds ``k`` (rows in the run, start included) and
    ``run_seqs`` (their seqs in order).  Partners of one start lie within
    one gap, so each start's group stays small.
    """
    by_start = Window.partitionBy(start_seq)
    ordered = by_start.orderBy(end_time, end_seq)
    if stop is not None:
        cut = F.min(F.when(stop, F.struct(F.col(end_time), F.col(end_seq)))).over(by_start)
        pairs = pairs.withColumn("_cut", cut).where(
            ~stop & (F.col("_cut").isNull() | (F.struct(F.col(end_time), F.col(end_seq)) < F.col("_cut")))
        ).drop("_cut")
    return pairs.withColumns(
        {
            "k": (F.row_number().over(ordered) + 1).cast("int"),
            "run_seqs": F.concat(
                F.array(F.col(start_seq)),
                F.collect_list(end_seq).over(ordered.rowsBetween(Window.unboundedPreceding, 0)),
            ),
        }
    )
