"""Orders, purchases and funnels against plain Python, with one key that spans many time buckets."""

from __future__ import annotations

import random

from eventlens.plans.marketing import purchase_attribution_from
from eventlens.plans.orders import order_settlement_from
from eventlens.plans.shop import purchase_funnel_from
from eventlens.sources.schemas import MARKETING_EVENTS, ORDER_EVENTS, RECEIPTS, USER_BEHAVIOR


def _hot(rng, n):
    """Keys of which the first takes half of the rows."""
    return [1 if rng.random() < 0.5 else rng.randrange(2, 6) for _ in range(n)]


def test_purchases_meet_their_latest_touch(spark):
    rng = random.Random(1)
    buys = [(i, u, 7, 1, rng.choice(["buy", "buy", "BUY", "pv"]), rng.randrange(30)) for i, u in enumerate(_hot(rng, 60))]
    touches = [(i, u, "install", rng.choice(["a", " B", None]), rng.randrange(30) * 1000 + rng.choice([0, 1])) for i, u in enumerate(_hot(rng, 40))]
    got = purchase_attribution_from(
        spark.createDataFrame(buys, USER_BEHAVIOR), spark.createDataFrame(touches, MARKETING_EVENTS), rows_per_bucket=5
    ).collect()
    want = []
    for pos, user, item, _, behavior, ts in buys:
        if behavior == "buy":
            before = [(t, seq, channel) for seq, u, _, channel, t in touches if u == user and t <= ts * 1000]
            last = max(before, key=lambda x: x[:2], default=(None, None, None))
            want.append((pos, user, item, last[1], last[2]))
    assert sorted(map(tuple, got)) == sorted(want)


def test_funnel_steps_come_in_order(spark):
    rng = random.Random(2)
    rows = [(i, u, rng.randrange(3), 1, rng.choice(["pv", "cart", "buy", "fav", None]), rng.randrange(20)) for i, u in enumerate(_hot(rng, 120))]
    got = purchase_funnel_from(spark.createDataFrame(rows, USER_BEHAVIOR), rows_per_bucket=4).collect()
    users = {}
    for pos, user, item, _, behavior, ts in sorted(rows, key=lambda r: (r[5], r[0])):
        step = users.get((user, item), 0)
        if behavior == ("pv", "cart", "buy", "")[step]:
            users[user, item] = step + 1
    want = {}
    for (_, item), reached in users.items():
        want[item] = [n + (reached > i) for i, n in enumerate(want.get(item, [0, 0, 0]))]
    assert {r.item_id: [r.viewers, r.carters, r.buyers] for r in got} == want


def test_order_statuses(spark):
    events = [
        (1, 1, "create", "", 0), (2, 1, "pay", "a", 899),
        (3, 2, "create", "", 0), (4, 2, "pay", "b", 900),
        (5, 3, "pay", "c", 5), (6, 3, "pay", "d", 4),
        (7, 4, "create", None, 10), (8, 4, "pay", "e", 10), (9, 4, "pay", "f", 9),
        (10, 5, "create", "", 10), (11, 5, "pay", "", 11), (12, 6, "Create", "", 1),
        (13, 7, "pay", "g", 10), (14, 7, "create", "", 10),
    ]
    receipts = [(1, "a", "card", 905), (2, "a", "card", 903), (3, "b", None, 1), (4, "", "card", 1), (5, "f", "card", 1)]
    got = order_settlement_from(
        spark.createDataFrame(events, ORDER_EVENTS), spark.createDataFrame(receipts, RECEIPTS), rows_per_bucket=2
    ).collect()
    assert sorted(map(tuple, got)) == [
        (1, 0, 899, "a", 903, "settled"),
        (2, 0, 900, "b", 1, "timeout"),
        (3, None, 4, "d", None, "no_create"),
        (4, 10, 10, "e", None, "unconfirmed"),
        (5, 10, 11, "", None, "unconfirmed"),
        (7, 10, None, None, None, "timeout"),
    ]
