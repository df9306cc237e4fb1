"""Event-time sessions on a stream whose watermark moves with every row.

Whether a reading is late depends on the sessions still open when it arrives,
so open sessions are carried from micro-batch to micro-batch.  They are few:
only those that the watermark has not passed.  Each micro-batch hands a
sensor's new readings and open sessions to one function, and writes the
sessions that closed and those still open as two folders of its epoch; a replayed
epoch rewrites both.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions import millis_to_timestamp
from eventlens.plans.lateness import with_prior_max
from eventlens.streaming.epochs import EpochState

SESSION = "sensor_id string, start_ms long, end_ms long, cnt long"
NO_TIME = -(1 << 62)


def merge_readings(gap_ms: int, delay_ms: int, frontier: int) -> Callable[[tuple, pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Function that adds a sensor's readings, in arrival order, to its open sessions.

    ``frontier`` is the highest event time at the end of the micro-batch.
    """

    def merge(key: tuple, readings: pd.DataFrame, sessions: pd.DataFrame) -> pd.DataFrame:
        live = list(sessions[["start_ms", "end_ms", "cnt"]].itertuples(index=False, name=None))
        closed = []
        rows = readings.sort_values("seq")
        for ts, seen in zip(rows["ts"].tolist(), rows["prior_max"].tolist()):
            closed += [s for s in live if seen >= s[1] + delay_ms]
            live = [s for s in live if seen < s[1] + delay_ms]
            near = [s for s in live if s[0] <= ts + gap_ms and ts <= s[1]]
            if near or seen < ts + gap_ms + delay_ms:
                live = [s for s in live if s not in near]
                live.append((min([ts, *[s[0] for s in near]]), max([ts + gap_ms, *[s[1] for s in near]]), 1 + sum(s[2] for s in near)))
        closed += [s for s in live if frontier >= s[1] + delay_ms]
        live = [s for s in live if frontier < s[1] + delay_ms]
        rows = [(*key, *s, is_open) for is_open, group in ((False, closed), (True, live)) for s in group]
        return pd.DataFrame(rows, columns=["sensor_id", "start_ms", "end_ms", "cnt", "open"])

    return merge


def run_event_sessions(readings: DataFrame, work_dir: str, gap_ms: int = 5000, delay_ms: int = 3000) -> None:
    """Read the available readings (``seq, sensor_id, ts``) into sessions; a later call goes on from there."""

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        state = EpochState(spark, work_dir)
        carried = state.frontier_before(epoch)
        rows = with_prior_max(batch.select("seq", "sensor_id", "ts"), "seq", "ts").persist()
        top = rows.agg(F.max("ts")).first()[0]
        frontier = max(x for x in (carried, top, NO_TIME) if x is not None)
        seen = F.greatest(F.coalesce("prior_max", F.lit(NO_TIME)), F.lit(NO_TIME if carried is None else carried))
        merged = (
            rows.withColumn("prior_max", seen).groupBy("sensor_id")
            .cogroup(open_sessions(spark, work_dir, epoch).groupBy("sensor_id"))
            .applyInPandas(merge_readings(gap_ms, delay_ms, frontier), f"{SESSION}, open boolean")
        )
        state.write(merged, "sessions", epoch, partition_by="open")
        rows.unpersist()
        state.save_frontier(epoch, None if frontier == NO_TIME else frontier)

    query = readings.writeStream.foreachBatch(handle).option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()


def _sessions(spark: SparkSession, work_dir: str) -> DataFrame:
    """All sessions written so far, with the ``epoch`` that wrote them and whether they were still ``open``."""
    return spark.read.schema(f"{SESSION}, open boolean, epoch long").parquet(f"{work_dir}/sessions")


def open_sessions(spark: SparkSession, work_dir: str, epoch: int) -> DataFrame:
    """Sessions that were open before an epoch."""
    if epoch == 0:
        return spark.createDataFrame([], SESSION)
    return _sessions(spark, work_dir).where((F.col("epoch") == epoch - 1) & F.col("open")).drop("open", "epoch")


def finished_sessions(spark: SparkSession, work_dir: str) -> DataFrame:
    """Every session once its input has ended: those closed on the way and those open at the last epoch."""
    written = _sessions(spark, work_dir)
    last = written.agg(F.max("epoch")).first()[0]
    return written.where(~F.col("open") | (F.col("epoch") == last)).select(
        "sensor_id", millis_to_timestamp("start_ms").alias("session_start"), millis_to_timestamp("end_ms").alias("session_end"), "cnt"
    )
