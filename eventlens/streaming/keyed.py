"""Keyed scans as streams: a step function carries each key's state across micro-batches.

``keyed_scan_stream`` groups a stream with ``applyInPandasWithState``;
each micro-batch hands a key's new rows (sorted by the order column) and
its saved state (a JSON text) to a step function, which returns the output
rows and the new state.  Spark checkpoints the state, so a restarted query
continues where it stopped; a key's rows of one micro-batch are processed
together, never a key's whole history.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

Step = Callable[[tuple, pd.DataFrame, dict | None], tuple[pd.DataFrame, dict | None]]


def keyed_scan_stream(stream: DataFrame, key: str, order_col: str, step: Step, output_schema: str, key_groups: int = 1024) -> DataFrame:
    """Run ``step(key_values, rows, state) -> (output, new_state)`` per key and micro-batch.

    Spark calls Python once per group of keys, since a call costs more than
    the few rows that most keys have; a group's states are saved together.
    A checkpoint fixes ``key_groups``.
    """

    def apply(_group, batches, state):
        rows = pd.concat(list(batches)).sort_values(order_col, kind="stable", ignore_index=True)
        saved = json.loads(state.get[0]) if state.exists else {}
        outputs = []
        for value, part in rows.groupby(key, sort=False, dropna=False):
            value = None if pd.isna(value) else value
            name = json.dumps(value, default=str)
            out, new_state = step((value,), part.reset_index(drop=True), saved.pop(name, None))
            outputs.append(out)
            if new_state is not None:
                saved[name] = new_state
        if saved:
            state.update((json.dumps(saved),))
        elif state.exists:
            state.remove()
        yield pd.concat([out for out in outputs if len(out)] or outputs[:1])

    grouped = stream.withColumn("_key_group", F.pmod(F.hash(key), F.lit(key_groups))).groupBy("_key_group")
    return grouped.applyInPandasWithState(apply, output_schema, "state string", "append", GroupStateTimeout.NoTimeout)


# --- step functions ------------------------------------------------------------

def running_total_step(key, rows, state):
    """Running 64-bit total of ``vc`` (rows with null ``vc`` are skipped)."""
    rows = rows[rows["vc"].notna()]
    base = state["total"] if state else 0
    totals = base + rows["vc"].astype("int64").cumsum()
    new = {"total": int(totals.iloc[-1])} if len(rows) else state
    return pd.DataFrame({"seq": rows["seq"].to_numpy(), "sensor_id": key[0], "vc_sum": totals.to_numpy()}), new


def running_mean_step(key, rows, state):
    """Running mean of ``vc`` as a double (sum over count)."""
    rows = rows[rows["vc"].notna()]
    total, count = (state["total"], state["count"]) if state else (0, 0)
    sums = total + rows["vc"].astype("int64").cumsum()
    counts = count + pd.Series(range(1, len(rows) + 1), index=rows.index)
    new = {"total": int(sums.iloc[-1]), "count": int(counts.iloc[-1])} if len(rows) else state
    mean = sums.astype("float64") / counts.astype("float64")
    return pd.DataFrame({"seq": rows["seq"].to_numpy(), "sensor_id": key[0], "vc_avg": mean.to_numpy()}), new


def changelog_step(key, rows, state):
    """Retract the previous total and add the new one for every reading."""
    known = rows["vc"].notna().to_numpy()
    levels = rows["vc"].to_numpy()[known].astype("int64")
    if not len(levels):
        return pd.DataFrame({"seq": [], "sensor_id": [], "is_add": [], "vc_sum": []}), state
    totals = np.cumsum(np.concatenate([[state["total"] if state else 0], levels]))
    # The totals before and after each reading take turns; a key's first reading has none to retract.
    first = 0 if state else 1
    out = {
        "seq": np.repeat(rows["seq"].to_numpy()[known], 2)[first:],
        "sensor_id": key[0],
        "is_add": np.tile([False, True], len(levels))[first:],
        "vc_sum": np.column_stack([totals[:-1], totals[1:]]).ravel()[first:],
    }
    return pd.DataFrame(out), {"total": int(totals[-1])}


def count_tumbling_step(n: int = 5):
    """Every ``n`` rows of a key: window number, first and last seq, sum of ``ts``; a short tail waits."""

    def step(key, rows, state):
        pending = state["pending"] if state else []
        window_no = state["window_no"] if state else 0
        out = []
        for seq, ts in zip(rows["seq"].tolist(), rows["ts"].tolist()):
            pending.append([seq, ts])
            if len(pending) == n:
                window_no += 1
                out.append((key[0], window_no, pending[0][0], pending[-1][0], sum(t for _, t in pending)))
                pending = []
        cols = ["sensor_id", "window_no", "first_seq", "last_seq", "ts_sum"]
        return pd.DataFrame(out, columns=cols), {"pending": pending, "window_no": window_no}

    return step


def top_levels_step(k: int = 3):
    """After every reading, the key's ``k`` highest levels so far (repeats kept)."""
    import heapq

    def step(key, rows, state):
        heap = state["heap"] if state else []
        out_seq, out_top = [], []
        for seq, vc in zip(rows["seq"].tolist(), rows["vc"].tolist()):
            if vc is None or pd.isna(vc):
                continue
            vc = int(vc)
            if len(heap) < k:
                heapq.heappush(heap, vc)
            elif vc > heap[0]:
                heapq.heapreplace(heap, vc)
            out_seq.append(seq)
            out_top.append(sorted(heap, reverse=True))
        return pd.DataFrame({"seq": out_seq, "sensor_id": key[0], "top3": out_top}), {"heap": heap}

    return step
