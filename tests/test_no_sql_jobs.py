"""Jobs whose result SQL cannot state, checked by their laws over the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter


from eventlens.plans import readings, sensor_windows, shop
from eventlens.sources import read_table


def test_approx_visitors_within_error_bounds(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    approx = {r.window_start: r.uv_estimate for r in shop.approx_hourly_unique_visitors(spark, data).collect()}
    exact = {r.window_start: r.uv_count for r in shop.hourly_unique_visitors(spark, data).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[w] - u) for w, u in exact.items()]
    assert all(e <= 0.10 * u + 1 for e, u in zip(errors, exact.values()))
    close = sum(e <= 0.05 * u for e, u in zip(errors, exact.values()))
    assert close >= 0.95 * len(exact)


def test_processing_time_is_one_wall_clock_value(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - dt.timedelta(seconds=1)
    rows = sensor_windows.processing_time_column(spark, data).collect()
    end = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) + dt.timedelta(seconds=1)
    stamps = {r.proc_time for r in rows}
    assert len(stamps) == 1 and start <= stamps.pop() <= end
    src = read_table(spark, data, "sensor_readings")
    assert sorted((r.seq, r.vc) for r in rows) == sorted((r.seq, r.vc) for r in src.collect())


def test_partition_by_key_keeps_each_sensor_in_one_part(spark, data_root):
    data = os.path.join(data_root, "odd")
    out = readings.partition_by_key(spark, data).collect()
    parts: dict[str, set[int]] = {}
    for r in out:
        parts.setdefault(r.sensor_id, set()).add(r.part)
    assert all(len(p) == 1 for p in parts.values())
    assert {r.part for r in out} <= set(range(8))
    assert Counter(r.seq for r in out) == Counter(r.seq for r in read_table(spark, data, "sensor_readings").collect())


def test_rebalance_is_even_and_repeatable(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    first = {r.seq: r.part for r in readings.rebalance_rows(spark, data).collect()}
    again = {r.seq: r.part for r in readings.rebalance_rows(spark, data).collect()}
    assert first == again
    sizes = Counter(first.values())
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert len(first) == read_table(spark, data, "sensor_readings").count()
