"""Core operators against brute-force Python on small inputs built here (odd rows included)."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from eventlens.operators.asof import asof_join
from eventlens.operators.prefix import global_running
from eventlens.operators.running import Running, bucket_width, keyed_range_window, keyed_running
from eventlens.operators.sequences import pairs_within
from eventlens.operators.windows import sliding_sums


def _rows(n=300, keys=("a", "b", "B ", "hot"), seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else rnd.choice(keys)
        vc = None if rnd.random() < 0.1 else rnd.randint(-5, 50)
        out.append((i * 1000 + rnd.randint(0, 999), key, rnd.randint(0, 40), vc))
    return out


def test_global_running_sum_and_prior_max(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "seq long, k string, t long, vc int")
    got = global_running(df, ["seq"], F.col("t"), "m", how="max", inclusive=False, rows_per_bucket=17)
    got = {r.seq: r.m for r in got.collect()}
    ordered = sorted(rows)
    best = None
    for seq, _, t, _ in ordered:
        assert got[seq] == best
        best = t if best is None else max(best, t)
    cnt = global_running(df, ["seq"], F.lit(1).cast("long"), "n", rows_per_bucket=13)
    assert sorted(r.n for r in cnt.collect()) == list(range(1, len(rows) + 1))


def test_global_running_bounds_the_rows_of_each_task(spark):
    """Half of the rows arrive in a tenth of the time, and there are more blocks than shuffle partitions."""
    at = F.when(F.col("id") < 500, F.col("id")).otherwise(F.col("id") * 9 - 4000)
    out = global_running(spark.range(1000).select(at.alias("seq")), ["seq"], F.lit(1).cast("long"), "n", rows_per_bucket=50)
    got = out.withColumn("task", F.spark_partition_id()).collect()
    assert [r.n for r in sorted(got)] == list(range(1, 1001))
    assert max(Counter(r.task for r in got).values()) <= 75


def test_keyed_running_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "seq long, k string, t long, vc int")
    out = keyed_running(
        df, ["k"], ["seq"],
        [
            Running("s", "sum", F.col("vc").cast("long")),
            Running("c", "count", F.col("vc")),
            Running("mx", "max", F.col("vc")),
            Running("prev", "max", F.struct("seq", "vc"), inclusive=False),
        ],
        rows_per_bucket=11,
    ).collect()
    got = {r.seq: (r.s, r.c, r.mx, None if r.prev is None else r.prev.vc) for r in out}
    state = {}
    for seq, k, _, vc in sorted(rows):
        s, c, mx, prev_row = state.get(k, (None, 0, None, None))
        s2 = s if vc is None else (vc if s is None else s + vc)
        c2 = c + (vc is not None)
        mx2 = mx if vc is None else (vc if mx is None else max(mx, vc))
        assert got[seq] == (s2, c2, mx2, prev_row), seq
        state[k] = (s2, c2, mx2, vc)


def test_keyed_range_window_includes_ties_and_bucket_edges(spark):
    rows = [(i, "k", t, 1) for i, t in enumerate([0, 3, 3, 6, 9, 10, 13, 19, 20, 21])]
    df = spark.createDataFrame(rows, "seq long, k string, t long, vc int")
    out = keyed_range_window(df, ["k"], "t", 3, {"s": ("sum", F.col("vc").cast("long"))}, bucket=10).collect()
    got = {r.seq: r.s for r in out}
    for seq, _, t, _ in rows:
        assert got[seq] == sum(1 for _, _, u, _ in rows if t - 3 <= u <= t)


def test_sliding_sums_fan_out(spark):
    df = spark.createDataFrame([("x", 0), ("x", 5), ("x", 6), ("y", -1)], "k string, t long")
    out = sliding_sums(df, ["k"], "t", 6, 3, {"n": F.lit(1).cast("long")}).collect()
    got = {(r.k, r.window_start): r.n for r in out}
    assert got == {("x", -3): 1, ("x", 0): 2, ("x", 3): 2, ("x", 6): 1, ("y", -6): 1, ("y", -3): 1}


def test_pairs_within_strict_gap_and_order(spark):
    rows = [(1, "u", 0), (2, "u", 0), (3, "u", 1), (4, "u", 2), (5, "v", 1)]
    df = spark.createDataFrame(rows, "seq long, user_id string, event_time long")
    got = sorted((r.a_seq, r.b_seq) for r in pairs_within(df, df, ["user_id"], "event_time", "seq", 2).collect())
    assert got == [(1, 2), (1, 3), (2, 3), (3, 4)]


def test_asof_join_ties_and_before_first(spark):
    rows = spark.createDataFrame([(1, 5), (2, 10), (3, 11), (4, 25), (5, 7200000)], "seq long, t long")
    controls = spark.createDataFrame([(1, 10, "1"), (2, 10, "2"), (3, 20, None)], "id long, at long, sw string")
    for size in (1, 3, 100):
        got = {r.seq: r.id for r in asof_join(rows, controls, "t", "at", "id", rows_per_bucket=size).collect()}
        assert got == {1: None, 2: 2, 3: 2, 4: 3, 5: 3}
    assert {r.id for r in asof_join(rows, controls.limit(0), "t", "at", "id").collect()} == {None}
    empty = asof_join(rows.limit(0), controls.limit(0), "t", "at", "id")
    assert (empty.columns, empty.collect()) == (["seq", "t", "id", "at", "sw"], [])


def test_stray_times_do_not_stretch_the_buckets(spark):
    # Made-up times: one in a hundred readings comes from a clock that was reset to 1970.
    times = spark.range(10_000).selectExpr("if(id % 100 = 0, id, 1700000000000 + id * 1000) AS ts")
    origin, width = bucket_width(times, "ts", rows_per_bucket=500)
    largest = times.groupBy(F.floor((F.col("ts") - origin) / width)).count().agg(F.max("count")).first()[0]
    assert largest <= 1500
