"""Laws that tie jobs together, checked over the sf0.01 tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from eventlens.plans import lateness, logins, marketing, sensors, shop, words
from eventlens.sources import read_table


def _data(root):
    return os.path.join(root, "sf0.01")


def test_periodic_watermark_never_ahead_of_per_event(spark, data_root):
    out = lateness.watermark_audit(spark, _data(data_root))
    bad = out.where(F.col("wm_periodic").isNotNull() & F.col("wm_event").isNotNull() & (F.col("wm_periodic") > F.col("wm_event")))
    assert bad.count() == 0


def test_counted_and_too_late_rows_are_all_rows(spark, data_root):
    counted = lateness.allowed_lateness(spark, _data(data_root)).agg(F.sum("cnt")).first()[0]
    late = lateness.late_side_output(spark, _data(data_root)).count()
    assert counted + late == read_table(spark, _data(data_root), "sensor_readings").count()


def test_changelog_folds_to_group_totals(spark, data_root):
    changes = sensors.aggregate_changelog(spark, _data(data_root))
    folded = changes.groupBy("sensor_id").agg(
        F.sum(F.when(F.col("is_add"), F.col("vc_sum")).otherwise(-F.col("vc_sum"))).alias("net")
    )
    totals = sensors.group_aggregate(spark, _data(data_root)).where(F.col("vc_sum").isNotNull())
    assert sorted(map(tuple, folded.collect())) == sorted(map(tuple, totals.select("sensor_id", "vc_sum").collect()))


def test_running_totals_end_at_group_totals(spark, data_root):
    last_pv = shop.page_views_running(spark, _data(data_root)).agg(F.max("pv_total")).first()[0]
    assert last_pv == shop.page_views(spark, _data(data_root)).first()["pv_count"]
    last_uv = shop.unique_visitors_running(spark, _data(data_root)).agg(F.max("uv_total")).first()[0]
    assert last_uv == shop.unique_visitors(spark, _data(data_root)).first()["uv_count"]
    hourly = shop.hourly_page_views(spark, _data(data_root)).agg(F.sum("pv_count")).first()[0]
    assert hourly == last_pv


def test_counts_add_up(spark, data_root):
    by_pair = marketing.channel_behavior_counts(spark, _data(data_root))
    by_behavior = marketing.behavior_counts(spark, _data(data_root))
    folded = by_pair.groupBy("behavior").agg(F.sum("cnt").alias("cnt"))
    assert sorted(map(tuple, folded.collect()), key=repr) == sorted(map(tuple, by_behavior.collect()), key=repr)
    running = words.word_count_running(spark, _data(data_root)).groupBy("word").agg(F.max("cnt").alias("cnt"))
    assert sorted(map(tuple, running.collect())) == sorted(map(tuple, words.word_count(spark, _data(data_root)).collect()))


def test_strict_patterns_are_subsets(spark, data_root):
    within = {tuple(r.seqs) for r in logins.pattern_within(spark, _data(data_root)).collect()}
    nxt = {tuple(r.seqs) for r in logins.pattern_next(spark, _data(data_root)).collect()}
    assert within <= nxt
    strict = {(r.start_seq, r.end_seq) for r in logins.login_failure_bursts_consecutive(spark, _data(data_root)).collect()}
    loose = {(r.start_seq, r.end_seq) for r in logins.login_failure_bursts(spark, _data(data_root)).collect()}
    assert strict <= loose
