"""Billing, takeovers, sensor histories and daily item tables against plain Python, with keys that span many blocks."""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter

from eventlens.plans.logins import account_takeovers_from
from eventlens.plans.marketing import billable_ad_clicks_from
from eventlens.plans.sensor_history import write_hourly_history
from eventlens.sources.schemas import AD_CLICKS, LOGIN_EVENTS, SENSOR_READINGS, USER_BEHAVIOR
from eventlens.streaming.daily_stats import load_batch, read_daily_stats


def test_a_pause_that_crosses_blocks(spark):
    rng = random.Random(3)
    # The first user clicks nearly every second, the others now and then; times before 1970 are valid too.
    clicks = [(1, 1, "", "", t) for t in range(-150, 400) if rng.random() < 0.9]
    clicks += [(rng.randrange(2, 5), rng.randrange(2), None, "", rng.randrange(-150, 400)) for _ in range(80)]
    clicks += clicks[:20]
    got = billable_ad_clicks_from(spark.createDataFrame(clicks, AD_CLICKS), wait=7, block=20).collect()
    billed, free = Counter(), {}
    for user, ad, *_, ts in sorted(clicks, key=lambda c: c[4]):
        if ts >= free.get((user, ad), ts):
            billed[ad, ts // 86400] += 1
            free[user, ad] = ts + 7
    total = Counter((ad, ts // 86400) for _, ad, *_, ts in clicks)
    days = {(r.ad_id, (r.day.toordinal() - 719163)): (r.clicks, r.billable) for r in got}
    assert days == {key: (n, billed[key]) for key, n in total.items()}


def test_accounts_tried_from_a_shared_address(spark):
    rng = random.Random(4)
    rows = [
        (i, rng.randrange(6), rng.choice(["a", "a", "a", "b", "", None]), rng.choice(["fail", "fail", "success", "FAIL", None]), rng.randrange(60))
        for i in range(250)
    ]
    got = account_takeovers_from(spark.createDataFrame(rows, LOGIN_EVENTS), window=5, least_accounts=2, rows_per_bucket=10).collect()
    want = []
    for seq, user, ip, kind, at in rows:
        if kind == "success" and ip:
            tried = {u for _, u, i, k, t in rows if k == "fail" and i == ip and u != user and at - 5 <= t <= at}
            if len(tried) >= 2:
                want.append((seq, user, ip, at, len(tried)))
    assert want and sorted(map(tuple, got)) == sorted(want)


def test_history_has_no_gaps_and_faulty_readings_are_kept_as_received(spark):
    hour, far = 3_600_000, 1 << 62
    rows = [
        (1, " A", 5, 10, 5), (2, "a ", 5, 10, 9), (3, "a", 5, 12, 5), (4, "A", 3 * hour, 1, 3 * hour),
        (5, "a", 4, 1000, 4), (6, "a", 4, None, 4), (7, "b", far, 1, -far - 5), (8, "b", 0, 1, 86_400_001),
        (9, None, -1, 0, -1),
    ]
    out = write_hourly_history(spark.createDataFrame(rows, SENSOR_READINGS), tempfile.mkdtemp(prefix="history-"))
    got = [(r.sensor, int(r.at), *r[2:5]) for r in out["history"].selectExpr("sensor", "unix_seconds(hour) / 3600 AS at", "readings", "mean_vc", "last_vc").collect()]
    assert sorted(got, key=repr) == sorted(
        [("a", 0, 2, 11.0, 12), ("a", 1, 0, None, 12), ("a", 2, 0, None, 12), ("a", 3, 1, 1.0, 1), (None, -1, 1, 0.0, 0)], key=repr
    )
    assert sorted(map(tuple, out["faulty"].collect())) == rows[4:8]


def test_daily_table_does_not_depend_on_the_batches(spark):
    day = 86_400
    rows = [
        (1, 1, 7, None, "pv", 5), (2, 1, 7, None, "pv", 5), (3, 2, 7, 1, "buy", 6), (4, 1, 7, 1, "pv", day),
        (5, 1, 7, None, "pv", 5), (6, 3, 7, 1, "pv", 9), (7, 3, 8, 1, "PV", 9), (8, 1, 7, 1, "pv", day),
    ]
    want = [(0, 7, 2, 2, 1, 1), (1, 7, 1, 1, 0, 0)]

    def table(root):
        return sorted((r.day.toordinal() - 719163, *r[1:]) for r in read_daily_stats(spark, root).collect())

    for cuts in ([0, 8], [0, 2, 4, 6, 8]):
        root = tempfile.mkdtemp(prefix="daily-")
        assert table(root) == []
        batches = [spark.createDataFrame(rows[a:b], USER_BEHAVIOR) for a, b in zip(cuts, cuts[1:])]
        for number, batch in enumerate(batches):
            load_batch(batch, number, root)
        assert table(root) == want
        load_batch(batches[0], 0, root)
        load_batch(batches[0], len(batches), root)
        assert table(root) == want
    # Batch 2 changed the first day only, and the repeated batch none.
    changed = [sorted(n for n in os.listdir(f"{root}/stats/version={v}") if n.startswith("day=")) for v in (2, 4)]
    assert changed == [["day=1970-01-01"], []]
    # A version that was not finished is not read, and loading its batch again completes it.
    os.remove(f"{root}/stats/version=2/_SUCCESS")
    assert table(root) == [(0, 7, 1, 1, 1, 1), (1, 7, 1, 1, 0, 0)]
    load_batch(batches[2], 2, root)
    assert table(root) == want
