"""Streaming jobs on tiny inputs written here as arriving files (all rows are made up for the tests)."""

from __future__ import annotations

import os
import tempfile
import time

from eventlens.sources.schemas import LOGIN_EVENTS, ORDER_EVENTS, SENSOR_READINGS
from eventlens.streaming import jobs, keyed, stateful, watermarked


def _arrive(spark, folder, rows, schema, name):
    """Write one arriving file (later files get later modification times)."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))
    time.sleep(1.1)


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(folder, "*"))


def test_order_watch_drops_rows_late_across_micro_batches(spark):
    src, work = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="job-")
    job = jobs.order_timeouts_job()
    _arrive(spark, src, [(1, 1, "create", "", 100), (2, 2, "create", "", 110)], ORDER_EVENTS, "a")
    watermarked.run_watermarked(_stream(spark, src, ORDER_EVENTS), work, job)
    # The payment of order 1 is 10 s behind the frontier (110): dropped as late.
    # The payment of order 2 is after its create and not behind the frontier: kept, paid.
    _arrive(spark, src, [(3, 1, "pay", "t1", 100), (4, 2, "pay", "t2", 111), (5, 3, "create", "", 2000)], ORDER_EVENTS, "b")
    watermarked.run_watermarked(_stream(spark, src, ORDER_EVENTS), work, job)
    watermarked.finish(spark, work, job)
    got = {r.create_seq: (r.status, r.pay_seq) for r in watermarked.results(spark, work, job).collect()}
    assert got == {1: ("timeout", None), 2: ("paid", 4), 5: ("timeout", None)}


def test_bursts_stream_emits_each_burst_once(spark):
    src, work = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="job-")
    job = jobs.login_failure_bursts_job()
    _arrive(spark, src, [(1, 9, "a", "fail", 0), (2, 9, "a", "fail", 1)], LOGIN_EVENTS, "a")
    watermarked.run_watermarked(_stream(spark, src, LOGIN_EVENTS), work, job)
    _arrive(spark, src, [(3, 9, "a", "fail", 1), (4, 9, "a", "success", 100)], LOGIN_EVENTS, "b")
    watermarked.run_watermarked(_stream(spark, src, LOGIN_EVENTS), work, job)
    watermarked.finish(spark, work, job)
    got = sorted((r.start_seq, r.end_seq, r.fail_count) for r in watermarked.results(spark, work, job).collect())
    assert got == [(1, 2, 2), (1, 3, 3), (2, 3, 2)]


def test_keyed_state_survives_a_restart(spark):
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    ckpt = os.path.join(out, "checkpoint")
    _arrive(spark, src, [(1, "s", 0, 5, 0), (2, "s", 1, 20, 0)], SENSOR_READINGS, "a")
    stateful.run_to_files(stateful.jump_alerts_stream(_stream(spark, src, SENSOR_READINGS)), os.path.join(out, "alerts"), ckpt)
    _arrive(spark, src, [(3, "s", 2, 25, 0), (4, "s", 3, 2, 0)], SENSOR_READINGS, "b")
    stateful.run_to_files(stateful.jump_alerts_stream(_stream(spark, src, SENSOR_READINGS)), os.path.join(out, "alerts"), ckpt)
    got = sorted((r.seq, r.prev_vc) for r in spark.read.parquet(os.path.join(out, "alerts")).collect())
    assert got == [(2, 5), (4, 25)]


def test_keyed_scan_count_windows_wait_across_batches(spark):
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    step = keyed.count_tumbling_step(3)
    schema = "sensor_id string, window_no long, first_seq long, last_seq long, ts_sum long"
    for name, rows in (("a", [(1, "s", 1, 0, 0), (2, "s", 2, 0, 0)]), ("b", [(3, "s", 3, 0, 0), (4, "s", 4, 0, 0)])):
        _arrive(spark, src, rows, SENSOR_READINGS, name)
        stream = _stream(spark, src, SENSOR_READINGS).select("seq", "sensor_id", "ts")
        stateful.run_to_files(keyed.keyed_scan_stream(stream, "sensor_id", "seq", step, schema),
                              os.path.join(out, "w"), os.path.join(out, "ck"))
    got = [(r.window_no, r.first_seq, r.last_seq, r.ts_sum) for r in spark.read.parquet(os.path.join(out, "w")).collect()]
    assert got == [(1, 1, 3, 6)]


def test_stream_whose_first_batches_keep_nothing(spark):
    from eventlens.sources.schemas import USER_BEHAVIOR

    src, work = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="job-")
    job = jobs.hot_items_job()
    _arrive(spark, src, [(1, 1, 10, 1, "cart", 0)], USER_BEHAVIOR, "a")
    watermarked.run_watermarked(_stream(spark, src, USER_BEHAVIOR), work, job)
    _arrive(spark, src, [(2, 1, 10, 1, "pv", 5), (3, 2, 11, 1, "pv", 7)], USER_BEHAVIOR, "b")
    watermarked.run_watermarked(_stream(spark, src, USER_BEHAVIOR), work, job)
    watermarked.finish(spark, work, job)
    rows = watermarked.results(spark, work, job).collect()
    assert {(r.item_id, r.cnt, r.rnk) for r in rows} == {(10, 1, 1), (11, 1, 2)}
    assert len(rows) == 24


def test_changelog_step_is_fast_for_a_busy_sensor():
    """A busy sensor's readings are handled as whole columns, also across batches and gaps."""
    import pandas as pd

    rows = pd.DataFrame({"seq": range(1_000_000), "vc": [1.0, None] * 500_000})
    began = time.process_time()
    out, state = keyed.changelog_step(("s",), rows, None)
    again, state = keyed.changelog_step(("s",), rows[:3], state)
    assert time.process_time() - began < 0.5
    assert out.head(3).values.tolist() == [[0, "s", True, 1], [2, "s", False, 1], [2, "s", True, 2]] and len(out) == 999_999
    assert again.values.tolist() == [[0, "s", False, 500_000], [0, "s", True, 500_001], [2, "s", False, 500_001], [2, "s", True, 500_002]]
    assert state == {"total": 500_002}
