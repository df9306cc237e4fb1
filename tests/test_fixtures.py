"""Edge semantics on tiny inputs built here (the readings and logins are made up for the tests)."""

from __future__ import annotations


from eventlens.plans import lateness, logins, orders, sensors, sensor_windows, words
from eventlens.sources.schemas import LOGIN_EVENTS, ORDER_EVENTS, SENSOR_READINGS, WORD_LINES


def readings(spark, rows):
    """rows: (seq, sensor_id, ts, vc, arrival_ms)."""
    return spark.createDataFrame(rows, SENSOR_READINGS)


def test_running_top3_keeps_repeats(spark):
    df = readings(spark, [(i, "s", i, v, i) for i, v in enumerate([5, 7, None, 7, 1, 9])])
    got = {r.seq: r.top3 for r in sensors.running_top3_from(df).collect()}
    assert got == {0: [5], 1: [7, 5], 3: [7, 7, 5], 4: [7, 7, 5], 5: [9, 7, 7]}


def test_jump_alert_first_reading_compares_with_zero(spark):
    df = readings(spark, [(1, "s", 0, 10, 0), (2, "s", 1, 15, 0), (3, "s", 2, None, 0), (4, "s", 3, 5, 0), (5, "t", 0, 9, 0)])
    got = sorted((r.seq, r.prev_vc) for r in sensors.jump_alert_from(df).collect())
    assert got == [(1, 0), (4, 15)]


def test_rising_alert_rearms_and_cancels(spark):
    # (arrival second, level): alerts at 5 and 14; the timer for 11 is cancelled at 8.
    pts = [(0, 1), (2, 2), (6, 3), (8, 3), (9, 4)]
    df = readings(spark, [(i, "s", 0, v, t * 1000) for i, (t, v) in enumerate(pts)])
    got = sorted((r.armed_seq, r.alert_ms) for r in sensors.rising_alert_from(df).collect())
    assert got == [(0, 5000), (4, 14000)]


def test_count_windows(spark):
    df = readings(spark, [(i, "s", i, 1, 0) for i in range(1, 13)])
    tumbling = sorted((r.window_no, r.ts_sum) for r in sensors.count_tumbling_from(df).collect())
    assert tumbling == [(1, 15), (2, 40)]
    ones = readings(spark, [(i, "s", i, 1, 0) for i in range(1, 9)])
    sliding = [r.vc_sum for r in sensors.count_sliding_from(ones).orderBy("fire_seq").collect()]
    assert sliding == [2, 4, 5, 5]


def test_allowed_lateness_classes(spark):
    # Seconds 1, 8, 2, 11, 3 in arrival order; 5 s windows, 3 s delay, 3 s lateness.
    df = readings(spark, [(i, "s", t * 1000, 0, 0) for i, t in enumerate([1, 8, 2, 11, 3])])
    main = {r.window_start.timestamp(): (r.cnt, r.firings) for r in lateness.allowed_lateness_from(df).collect()}
    assert main[0.0] == (2, 2)
    side = [r.seq for r in lateness.late_side_output_from(df).collect()]
    assert side == [4]


def test_sessions_merge_rows_exactly_one_gap_apart(spark):
    df = readings(spark, [(1, "s", 1000, 1, 0), (2, "s", 3000, 1, 0), (3, "s", 6000, 1, 0)])
    got = sorted((r.session_start.timestamp(), r.session_end.timestamp(), r.cnt) for r in sensor_windows.sessions(df, "ts", 2000).collect())
    assert got == [(1.0, 5.0, 2), (6.0, 8.0, 1)]


def _logins(spark, seq_time_type):
    return spark.createDataFrame([(s, 1, "10.0.0.1", ty, t) for s, t, ty in seq_time_type], LOGIN_EVENTS)


def test_bursts_overlap_and_strict_gap(spark):
    df = _logins(spark, [(1, 0, "fail"), (2, 0, "fail"), (3, 1, "fail"), (4, 3, "fail"), (5, 0, "success")])
    got = sorted((r.start_seq, r.end_seq, r.fail_count) for r in logins.login_failure_bursts_from(df).collect())
    assert got == [(1, 2, 2), (1, 3, 3), (2, 3, 2)]
    strict = sorted((r.start_seq, r.end_seq) for r in logins.login_failure_bursts_from(df, consecutive=True).collect())
    assert strict == [(1, 2)]


def test_pattern_group_needs_next_failure(spark):
    df = _logins(spark, [(1, 1, "fail"), (2, 2, "success"), (3, 3, "fail"), (4, 4, "success"), (5, 5, "fail"), (6, 6, "FAIL")])
    got = [list(r.seqs) for r in logins.pattern_group_from(df).collect()]
    assert got == [[1, 2, 3, 4]]


def test_order_timeouts_tie_and_shared_payment(spark):
    rows = [(1, 7, "create", "", 100), (2, 7, "pay", "t1", 100), (3, 8, "create", None, 0), (4, 8, "create", None, 10),
            (5, 8, "pay", "t2", 905), (6, 9, "pay", "t3", 5), (7, 10, "create", "", 0), (8, 10, "Pay", "t4", 1)]
    df = spark.createDataFrame(rows, ORDER_EVENTS)
    got = {r.create_seq: (r.status, r.pay_seq) for r in orders.order_timeouts_from(df).collect()}
    assert got == {1: ("paid", 2), 3: ("timeout", None), 4: ("paid", 5), 7: ("timeout", None)}


def test_reconcile_consumes_each_row_once(spark):
    ev = spark.createDataFrame(
        [(1, 1, "pay", "a", 10), (2, 2, "pay", "a", 11), (3, 3, "pay", "", 12), (4, 4, "create", "", 1)], ORDER_EVENTS
    )
    rec = spark.createDataFrame([(5, "a", "card", 12), (6, "b", None, 13)], "seq long, tx_id string, pay_channel string, event_time long")
    matched, lone_pays, lone_recs = orders.reconcile_payments_outputs(ev, rec)
    assert [(r.pay_seq, r.receipt_seq) for r in matched.collect()] == [(1, 5)]
    assert [r.pay_seq for r in lone_pays.collect()] == [2]
    assert [r.receipt_seq for r in lone_recs.collect()] == [6]


def test_word_split_rules(spark):
    lines = spark.createDataFrame(
        [("f", 1, "a  b "), ("f", 2, "   "), ("f", 3, ""), ("f", 4, " x\ty"), ("f", 5, "\u00e9 e\u0301")], WORD_LINES
    )
    got = sorted((r.line_no, r.pos, r.word) for r in words.flat_map_words_from(lines).collect())
    assert got == [(1, 1, "a"), (1, 2, ""), (1, 3, "b"), (4, 1, ""), (4, 2, "x\ty"), (5, 1, "\u00e9"), (5, 2, "e\u0301")]
    counts = {r.word: r.cnt for r in words.word_count_from(lines).collect()}
    assert counts == {"a": 1, "": 2, "b": 1, "x\ty": 1, "\u00e9": 1, "e\u0301": 1}


def test_running_top3_across_many_buckets(spark):
    import random

    rnd = random.Random(3)
    rows = [(i, rnd.choice(["s", "s", "t"]), i, rnd.choice([None, rnd.randint(-3, 9)]), 0) for i in range(120)]
    got = {r.seq: list(r.top3) for r in sensors.running_top3_from(readings(spark, rows), rows_per_bucket=7).collect()}
    seen: dict[str, list[int]] = {}
    for seq, sensor, _, vc, _ in rows:
        if vc is None:
            continue
        seen.setdefault(sensor, []).append(vc)
        assert got[seq] == sorted(seen[sensor], reverse=True)[:3], seq


def test_named_window_across_hour_edges(spark):
    pts = [(2, 3_599_999, 5), (1, 3_599_999, 7), (3, 3_600_000, None), (4, 7_300_000, 4), (5, 7_300_000, 1), (6, 10, 9)]
    df = readings(spark, [(seq, "s", ts, vc, 0) for seq, ts, vc in pts] + [(7, "t", 3_600_001, 2, 0)])
    got = {r.seq: (r.vc_sum, r.vc_count) for r in sensors.over_named_window_from(df).collect()}
    ordered = sorted(pts, key=lambda p: (p[1], p[0]))
    want = {}
    for i, (seq, _, vc) in enumerate(ordered):
        frame = [v for _, _, v in ordered[max(0, i - 1): i + 1] if v is not None]
        want[seq] = (sum(frame) if frame else None, len(frame))
    want[7] = (2, 1)
    assert got == want
