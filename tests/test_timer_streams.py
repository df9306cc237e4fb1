"""Timer streams on tiny inputs, stopped and started again while timers wait (all rows are made up for the tests)."""

from __future__ import annotations

import os
import tempfile
import time

from eventlens.plans.sensors import rising_alert_from
from eventlens.sources.schemas import SENSOR_READINGS
from eventlens.streaming import timers


def _arrive(df, folder, name):
    df.coalesce(1).write.parquet(os.path.join(folder, name))
    time.sleep(1.1)


def _stream(spark, folder):
    return spark.readStream.schema(SENSOR_READINGS).option("maxFilesPerTrigger", 1).parquet(os.path.join(folder, "*"))


def test_rising_alerts_equal_the_batch_job_across_a_restart(spark):
    src, work = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="job-")
    waves = [
        [(1, "a", 0, 5, 1000), (2, "b", 0, 1, 1000), (3, "c", 0, 9, 1000), (4, "b", 0, 1, 1500)],
        [(5, "a", 0, 7, 6000), (6, "c", 0, 9, 6000), (7, "c", 0, 10, 6000), (8, "d", 0, None, 7000)],
        [(9, "b", 0, 2, 30_000), (10, "a", 0, 1, 30_000), (11, "e", 0, 4, 30_000)],
    ]
    for i, rows in enumerate(waves):
        _arrive(spark.createDataFrame(rows, SENSOR_READINGS), src, f"w{i}")
        timers.run_tagged(timers.rising_alerts_stream(_stream(spark, src)), work, availableNow=True).awaitTermination()
    early = timers.read_tagged(spark, work, timers.RISING_OUTPUT, "alerts").select("armed_seq").collect()
    assert {r.armed_seq for r in early} == {1, 3, 5, 7}
    _arrive(timers.closing_reading(spark), src, "end")
    timers.run_tagged(timers.rising_alerts_stream(_stream(spark, src)), work, availableNow=True).awaitTermination()
    got = timers.read_tagged(spark, work, timers.RISING_OUTPUT, "alerts").select("sensor_id", "armed_seq", "alert_ms").collect()
    everything = spark.createDataFrame(sum(waves, []), SENSOR_READINGS)
    assert sorted(map(tuple, got)) == sorted(map(tuple, rising_alert_from(everything).collect()))
    passed = timers.read_tagged(spark, work, timers.RISING_OUTPUT, "readings").select(*everything.columns)
    assert sorted(map(str, passed.collect())) == sorted(map(str, everything.collect()))


def test_notices_of_idle_sensors_survive_a_restart(spark):
    src, work = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="job-")
    _arrive(spark.createDataFrame([(1, "a", 0, 5, 0), (2, "b", 0, 5, 0), (3, "a", 0, 5, 0)], SENSOR_READINGS), src, "w0")
    # This run ends before any notice is due.
    timers.wait_for_timers(timers.run_tagged(timers.delayed_notices_stream(_stream(spark, src), 12_000), work, processingTime="1 second"), 0)
    assert timers.echoes_with_notices(spark, work).count() == 0
    query = timers.run_tagged(timers.delayed_notices_stream(_stream(spark, src), 12_000), work, processingTime="1 second")
    timers.wait_for_timers(query, 12_000, limit_s=60)
    rows = timers.echoes_with_notices(spark, work).collect()
    assert sorted((r.seq, r.sensor_id) for r in rows) == [(1, "a"), (2, "b"), (3, "a")]
    assert all(r.fired_ms >= r.timer_ms == r.handled_ms + 12_000 for r in rows)
