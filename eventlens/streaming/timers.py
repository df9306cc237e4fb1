"""Streams with timers: alerts and notices that don't wait for a sensor's next reading.

Both jobs keep their state and timers in Spark's state store, so they go on
after a restart, and a silent sensor costs nothing until its timer is due.
Each stream has one output with a tag column; the file sink puts every tag in
a folder of its own, exactly once.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

RISING_OUTPUT = "output string, sensor_id string, seq long, ts long, vc int, arrival_ms long, armed_seq long, alert_ms long"
NOTICE_OUTPUT = "output string, sensor_id string, seq long, handled_ms long, timer_ms long, fired_ms long"
#: Arrival time of the row that ends an input: later than any real one.
END_MS = 4_102_444_800_000


@contextmanager
def keyed_state_store(spark: SparkSession):
    """Timers need the store that keeps state on disk; the setting is put back afterwards."""
    key = "spark.sql.streaming.stateStore.providerClass"
    old = spark.conf.get(key, None)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(key, old) if old else spark.conf.unset(key)


class RisingLevels(StatefulProcessor):
    """Per sensor: the last level, and the rise that waits for its alert."""

    def __init__(self, delay_ms: int) -> None:
        self.delay_ms = delay_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.level = handle.getValueState("level", "vc int")
        self.armed = handle.getValueState("armed", "seq long, due long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows)).sort_values("seq")
        batch = batch[batch["arrival_ms"] < END_MS]
        last = self.level.get()[0] if self.level.exists() else None
        armed = before = tuple(self.armed.get()) if self.armed.exists() else None
        alerts = []
        levels = batch[batch["vc"].notna()]
        for seq, vc, at in zip(levels["seq"].tolist(), levels["vc"].astype("int64").tolist(), levels["arrival_ms"].tolist()):
            if armed and at >= armed[1]:
                alerts.append(armed)
                armed = None
            if last is None or vc > last:
                armed = armed or (seq, at + self.delay_ms)
            else:
                armed = None
            last = vc
        if len(levels):
            self.level.update((last,))
        if armed != before:
            if before:
                self.handle.deleteTimer(before[1])
                self.armed.clear()
            if armed:
                self.handle.registerTimer(armed[1])
                self.armed.update(armed)
        passed = batch[["seq", "ts", "vc", "arrival_ms"]].assign(output="readings", sensor_id=key[0], armed_seq=None, alert_ms=None)
        yield passed[["output", "sensor_id", "seq", "ts", "vc", "arrival_ms", "armed_seq", "alert_ms"]]
        yield self._alerts(key, alerts)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        armed = tuple(self.armed.get()) if self.armed.exists() else None
        if armed and armed[1] == expiredTimerInfo.getExpiryTimeInMs():
            self.armed.clear()
            yield self._alerts(key, [armed])

    def _alerts(self, key, alerts: list[tuple[int, int]]) -> pd.DataFrame:
        rows = [("alerts", key[0], None, None, None, None, seq, due) for seq, due in alerts]
        return pd.DataFrame(rows, columns=["output", "sensor_id", "seq", "ts", "vc", "arrival_ms", "armed_seq", "alert_ms"])

    def close(self) -> None:
        pass


def rising_alerts_stream(readings: DataFrame, delay_ms: int = 5000) -> DataFrame:
    """Readings passed through, and alerts for rises not followed by an equal or lower level in time.

    Time is ``arrival_ms``, which never falls.  The watermark stays one
    millisecond behind it, so readings that arrive in the same millisecond are never late.
    """
    timed = readings.select("seq", "sensor_id", "ts", "vc", "arrival_ms", F.timestamp_millis("arrival_ms").alias("at"))
    return timed.withWatermark("at", "1 millisecond").groupBy("sensor_id").transformWithStateInPandas(
        RisingLevels(delay_ms), RISING_OUTPUT, "Append", "EventTime"
    )


def closing_reading(spark: SparkSession) -> DataFrame:
    """The row that ends an input: it moves time past all timers and appears in no output."""
    return spark.range(1).select(
        F.lit(1 << 62).cast("long").alias("seq"), F.lit("").alias("sensor_id"), F.lit(0).cast("long").alias("ts"),
        F.lit(None).cast("int").alias("vc"), F.lit(END_MS).cast("long").alias("arrival_ms"),
    )


class DelayedNotices(StatefulProcessor):
    """Per sensor: echo readings at once, and give one notice for each time at which some were handled."""

    def __init__(self, delay_ms: int) -> None:
        self.delay_ms = delay_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        now = timerValues.getCurrentProcessingTimeInMs()
        self.handle.registerTimer(now + self.delay_ms)
        for batch in rows:
            yield pd.DataFrame(
                {"output": "echoes", "sensor_id": key[0], "seq": batch["seq"], "handled_ms": now, "timer_ms": now + self.delay_ms, "fired_ms": None}
            )

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        row = ("notices", key[0], None, None, expiredTimerInfo.getExpiryTimeInMs(), timerValues.getCurrentProcessingTimeInMs())
        yield pd.DataFrame([row], columns=["output", "sensor_id", "seq", "handled_ms", "timer_ms", "fired_ms"])

    def close(self) -> None:
        pass


def delayed_notices_stream(readings: DataFrame, delay_ms: int = 5000) -> DataFrame:
    """An echo of each reading, and a notice ``delay_ms`` of wall-clock time later.

    Spark looks at timers in every micro-batch but starts none without input.
    A clock beside the readings gives it one each second, also right after a
    restart; its ticks end here.
    """
    clock = readings.sparkSession.readStream.format("rate").load()
    ticks = clock.where("value < 0").select("value", F.lit(None).cast("string"))
    return readings.select("seq", "sensor_id").union(ticks).groupBy("sensor_id").transformWithStateInPandas(
        DelayedNotices(delay_ms), NOTICE_OUTPUT, "Append", "ProcessingTime"
    )


def run_tagged(stream: DataFrame, work_dir: str, **trigger) -> object:
    """Start a tagged stream into ``<work>/out/output=<tag>``, with its progress and state in ``<work>/checkpoint``."""
    writer = stream.writeStream.format("parquet").option("path", f"{work_dir}/out").option("checkpointLocation", f"{work_dir}/checkpoint")
    with keyed_state_store(stream.sparkSession):
        return writer.partitionBy("output").outputMode("append").trigger(**trigger).start()


def read_tagged(spark: SparkSession, work_dir: str, schema: str, output: str) -> DataFrame:
    """One output of a tagged stream."""
    return spark.read.schema(schema).parquet(f"{work_dir}/out").where(F.col("output") == output).drop("output")


def wait_for_timers(query, delay_ms: int = 5000, limit_s: float = 600) -> None:
    """Let a live query run until its input is read and timers of ``delay_ms`` have fired, then stop it."""

    def n_readings(progress) -> int:
        return sum(source.numInputRows for source in progress.sources if not source.description.startswith("Rate"))

    last_input, limit = time.time(), time.time() + limit_s
    while time.time() < limit and query.isActive:
        seen = query.recentProgress
        for progress in seen:
            if n_readings(progress):
                last_input = max(last_input, pd.Timestamp(progress.timestamp).timestamp() + progress.batchDuration / 1000)
        if seen and not n_readings(seen[-1]) and pd.Timestamp(seen[-1].timestamp).timestamp() > last_input + delay_ms / 1000:
            break
        time.sleep(0.2)
    query.stop()
    if query.exception():
        raise query.exception()


def echoes_with_notices(spark: SparkSession, work_dir: str) -> DataFrame:
    """Each echoed reading with the time at which its notice was given."""
    echoes = read_tagged(spark, work_dir, NOTICE_OUTPUT, "echoes").drop("fired_ms")
    notices = read_tagged(spark, work_dir, NOTICE_OUTPUT, "notices").select("sensor_id", "timer_ms", "fired_ms")
    return echoes.join(notices, ["sensor_id", "timer_ms"]).select("seq", "sensor_id", "handled_ms", "timer_ms", "fired_ms")
