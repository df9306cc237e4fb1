"""Rows before each row, with a key that spans many time buckets, and patterns of other lengths than the registered ones."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from eventlens.operators.sequences import with_previous
from eventlens.plans.logins import pattern_times_range_from
from eventlens.sources.schemas import LOGIN_EVENTS


@pytest.mark.parametrize("n,size", [(1, 3), (3, 2), (4, 1000)])
def test_previous_rows_across_buckets(spark, n, size):
    rng = random.Random(n)
    rows = [(rng.choice([1, 1, 1, 2, None]), rng.choice([-1, 1]) * rng.randrange(40) ** 2, i) for i in range(120)]
    got = with_previous(spark.createDataFrame(rows, "key int, at long, seq int"), ["key"], ["at", "seq"], F.struct("seq"), n, rows_per_bucket=size)
    want = []
    for key, at, seq in rows:
        before = sorted((t, s) for k, t, s in rows if k == key and (t, s) < (at, seq))
        want.append((key, at, seq, [s for _, s in before[::-1][:n]]))
    assert sorted(((r.key, r.at, r.seq, [p.seq for p in r.previous]) for r in got.collect()), key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("low,high", [(1, 1), (3, 3), (2, 5)])
def test_runs_of_any_length(spark, low, high):
    rows = [(i, 1, None, "fail" if i % 3 else None, i // 2) for i in range(10)]
    got = pattern_times_range_from(spark.createDataFrame(rows, LOGIN_EVENTS), low, high).collect()
    failures = [r[0] for r in rows if r[3]]
    want = [failures[i:i + k] for k in range(low, high + 1) for i in range(len(failures) - k + 1)]
    assert sorted((r.seqs, r.first_time, r.last_time) for r in got) == sorted((w, w[0] // 2, w[-1] // 2) for w in want)
