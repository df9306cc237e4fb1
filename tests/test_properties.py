"""Running operators do not depend on bucket sizes or partitioning (property tests)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlens.operators.prefix import global_running
from eventlens.operators.running import Running, keyed_running

ROWS = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "B ", ""]), st.one_of(st.none(), st.integers(-50, 50))),
    min_size=1, max_size=60,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, per_bucket=st.integers(1, 20), parts=st.integers(1, 7))
def test_keyed_running_matches_sequential_scan(spark, rows, per_bucket, parts):
    data = [(i * 3 + 1, k, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, k string, v int").repartition(parts)
    out = keyed_running(
        df, ["k"], ["seq"],
        [Running("s", "sum", F.col("v").cast("long")), Running("n", "count", F.lit(1)),
         Running("lo", "min", F.col("v")), Running("prev", "max", F.struct("seq", "v"), inclusive=False)],
        rows_per_bucket=per_bucket,
    ).collect()
    got = {r.seq: (r.s, r.n, r.lo, None if r.prev is None else r.prev.seq) for r in out}
    state: dict[str, tuple] = {}
    for seq, k, v in data:
        s, n, lo, prev = state.get(k, (None, 0, None, None))
        s = s if v is None else (v if s is None else s + v)
        lo = lo if v is None else (v if lo is None else min(lo, v))
        assert got[seq] == (s, n + 1, lo, prev)
        state[k] = (s, n + 1, lo, seq)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.integers(-10**12, 10**12), min_size=1, max_size=80), per_bucket=st.integers(1, 30))
def test_global_running_max_matches_sequential_scan(spark, values, per_bucket):
    data = [(i * 7 - 100, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(data, "pos long, t long").repartition(3)
    got = {r.pos: r.m for r in global_running(df, ["pos"], F.col("t"), "m", how="max", rows_per_bucket=per_bucket).collect()}
    best = None
    for pos, t in data:
        best = t if best is None else max(best, t)
        assert got[pos] == best
