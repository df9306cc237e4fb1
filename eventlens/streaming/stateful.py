"""Streams with per-key state: jump alerts, running totals and first-seen levels.

All use ``applyInPandasWithState``: Spark keeps each key's state in the
checkpointed state store, a key's rows of one micro-batch arrive together,
and the output goes to a file sink, which records every committed batch so
a restart neither loses nor repeats rows.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

JUMP_OUTPUT = "seq long, sensor_id string, vc int, prev_vc int"


def _jump_step(threshold: int):
    def step(key, batches, state):
        pdf = pd.concat(list(batches)).sort_values("seq")
        last = state.get[0] if state.exists else 0
        vc = pdf["vc"].astype("int64").to_numpy()
        prev = pd.Series(vc).shift(1, fill_value=last).to_numpy()
        hit = abs(vc - prev) >= threshold
        state.update((int(vc[-1]),))
        yield pd.DataFrame(
            {"seq": pdf["seq"].to_numpy()[hit], "sensor_id": key[0], "vc": vc[hit].astype("int32"),
             "prev_vc": prev[hit].astype("int32")}
        )

    return step


def jump_alerts_stream(readings: DataFrame, threshold: int = 10) -> DataFrame:
    """Streaming jump alerts: the sensor's last level is the state (0 before the first)."""
    levels = readings.where(F.col("vc").isNotNull()).select("seq", "sensor_id", "vc")
    return levels.groupBy("sensor_id").applyInPandasWithState(
        _jump_step(threshold), JUMP_OUTPUT, "last_vc int", "append", GroupStateTimeout.NoTimeout
    )


def run_to_files(stream: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Run a streaming DataFrame over the available input into a Parquet file sink (exactly once)."""
    query = (stream.writeStream.format("parquet").option("path", out_dir)
             .option("checkpointLocation", checkpoint_dir).outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()


def running_sum_stream(readings: DataFrame) -> DataFrame:
    """Streaming running total per sensor: the total so far is the sensor's state (64-bit)."""
    from eventlens.streaming.keyed import keyed_scan_stream, running_total_step

    rows = readings.select("seq", "sensor_id", "vc")
    return keyed_scan_stream(rows, "sensor_id", "seq", running_total_step, "seq long, sensor_id string, vc_sum long")


def _first_seen_step(key, batches, state):
    seen = set(json.loads(state.get[0])) if state.exists else set()
    pdf = pd.concat(list(batches)).sort_values("seq")
    fresh = pdf[~pdf["vc"].isin(seen)].drop_duplicates("vc", keep="first")
    seen.update(int(v) for v in fresh["vc"])
    state.update((json.dumps(sorted(seen)),))
    yield pd.DataFrame(
        {"seq": fresh["seq"].to_numpy(), "sensor_id": key[0], "vc": fresh["vc"].astype("int32").to_numpy(),
         "ts": fresh["ts"].to_numpy()}
    )


def first_seen_stream(readings: DataFrame) -> DataFrame:
    """Streaming first occurrence of every level per sensor; the levels seen are the state and never expire."""
    levels = readings.where(F.col("vc").isNotNull()).select("seq", "sensor_id", "vc", "ts")
    return levels.groupBy("sensor_id").applyInPandasWithState(
        _first_seen_step, "seq long, sensor_id string, vc int, ts long", "levels string", "append",
        GroupStateTimeout.NoTimeout,
    )
