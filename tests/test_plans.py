"""Physical plans stay distributed: no Cartesian or nested-loop joins, no row-at-a-time Python,
and Python operators only in jobs whose point is user code."""

from __future__ import annotations

import importlib
import inspect
import os
import pkgutil

import pytest

import eventlens.plans
from eventlens.plans import lateness, orders, readings, sensors, shop, words
from eventlens.sources import read_table
# Jobs whose purpose is user Python code (UDFs, per-task set-up, heap scans).
PYTHON_JOBS = {"scalar_udf", "table_udf_lateral", "aggregate_udf", "map_with_lifecycle", "running_top3"}


def _table(spark, data_root, name):
    return read_table(spark, os.path.join(data_root, "sf0.001"), name)


@pytest.mark.parametrize("build,table", [
    (shop.hot_items_from, "user_behavior"),
    (words.word_count_from, "word_lines"),
    (readings.split_outputs_from, "sensor_readings"),
    (readings.parse_sensor_lines, "sensor_lines"),
    (lateness.late_side_output_from, "sensor_readings"),
    (sensors.rising_alert_from, "sensor_readings"),
])
def test_plans_behind_written_outputs_are_distributed(spark, data_root, build, table):
    plan = build(_table(spark, data_root, table))._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython", "InPandas", "PythonUDTF"):
        assert bad not in plan, bad


def test_orders_and_payments_are_shuffled_once(spark, data_root):
    events, receipts = _table(spark, data_root, "order_events"), _table(spark, data_root, "receipts")
    for df in (orders.order_timeouts_from(events), orders.reconcile_payments_outputs(events, receipts)[0]):
        assert df._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def test_reconciliation_outputs_add_up_to_their_inputs(spark, data_root):
    events, receipts = _table(spark, data_root, "order_events"), _table(spark, data_root, "receipts")
    matched, lone_payments, lone_receipts = (df.count() for df in orders.reconcile_payments_outputs(events, receipts))
    assert matched + lone_payments == orders.payments_of(events).count()
    assert matched + lone_receipts == receipts.count()
