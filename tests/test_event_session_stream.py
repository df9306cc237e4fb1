"""Event sessions against plain Python, for different splits into micro-batches."""

from __future__ import annotations

import os
import random
import tempfile
import time

import pytest

from eventlens.sources.schemas import SENSOR_READINGS
from eventlens.streaming import sessions


def plain_sessions(rows, gap=5000, delay=3000):
    live, done, highest = [], [], None
    for _, sensor, ts, *_ in rows:
        if highest is not None:
            done += [s for s in live if highest >= s[2] + delay]
            live = [s for s in live if highest < s[2] + delay]
        near = [s for s in live if s[0] == sensor and s[1] <= ts + gap and ts <= s[2]]
        if near or highest is None or highest < ts + gap + delay:
            live = [s for s in live if s not in near] + [(sensor, min([ts, *[s[1] for s in near]]), max([ts + gap, *[s[2] for s in near]]), 1 + sum(s[3] for s in near))]
        highest = ts if highest is None else max(highest, ts)
    return sorted(done + live)


@pytest.mark.parametrize("splits", [1, 4])
def test_sessions_do_not_depend_on_micro_batches(spark, splits):
    rng = random.Random(4)
    times = [max(0, i * 900 - rng.choice([0, 0, 500, 4000, 9000, 15_000])) for i in range(120)]
    rows = [(i, rng.choice("aab"), t, None, 0) for i, t in enumerate(times)]
    src, work = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="job-")
    for k in range(splits):
        part = rows[k * len(rows) // splits : (k + 1) * len(rows) // splits]
        spark.createDataFrame(part, SENSOR_READINGS).coalesce(1).write.parquet(os.path.join(src, f"w{k}"))
        time.sleep(1.1)
        if k % 2 or k == splits - 1:
            stream = spark.readStream.schema(SENSOR_READINGS).option("maxFilesPerTrigger", 1).parquet(os.path.join(src, "*"))
            sessions.run_event_sessions(stream, work)
    got = sessions.finished_sessions(spark, work).selectExpr("sensor_id", "unix_millis(session_start)", "unix_millis(session_end)", "cnt").collect()
    assert sorted(map(tuple, got)) == plain_sessions(rows)
