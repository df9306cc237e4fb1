"""Watermarks and late data, decided row by row in arrival order.

The watermark a row meets is the highest event time among rows that
arrived before it (all keys share it), minus the delay.  That is a
global running maximum over arrival order, computed with
``global_running`` so it never collapses into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions import floor_div, millis_to_timestamp
from eventlens.operators.prefix import global_running
from eventlens.operators.windows import tumbling_start
from eventlens.session import ensure_utc
from eventlens.session import scratch_dir
from eventlens.sinks.outputs import write_outputs
from eventlens.sources import read_table


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, "sensor_readings")


def with_prior_max(df: DataFrame, order_col: str, time_col: str, out_col: str = "prior_max") -> DataFrame:
    """Add the highest ``time_col`` among rows strictly earlier in ``order_col`` (null for the first)."""
    return global_running(df, [order_col], F.col(time_col), out_col, how="max", inclusive=False)


def watermark_audit_from(readings: DataFrame, delay_ms: int = 2000, period_ms: int = 1000) -> DataFrame:
    """Each reading with the watermark it met, per event and periodic, and whether it was behind.

    Per event: the watermark moves after every row.  Periodic: it moves once
    per ``period_ms`` of arrival time, so a row sees only rows from earlier
    periods; the per-period maxima form a small table whose running maximum
    is joined back by period.
    """
    rows = readings.select("seq", "sensor_id", "ts", floor_div("arrival_ms", period_ms).alias("period"))
    per_event = with_prior_max(rows, "seq", "ts", "m_event")
    periods = rows.groupBy("period").agg(F.max("ts").alias("p_max"))
    periodic = global_running(periods, ["period"], F.col("p_max"), "m_periodic", how="max", inclusive=False)
    out = per_event.join(periodic.select("period", "m_periodic"), "period")
    wm_event = F.col("m_event") - F.lit(delay_ms + 1)
    wm_periodic = F.col("m_periodic") - F.lit(delay_ms + 1)
    return out.select(
        "seq", "sensor_id", "ts",
        wm_event.alias("wm_event"), F.coalesce(F.col("ts") <= wm_event, F.lit(False)).alias("late_event"),
        wm_periodic.alias("wm_periodic"), F.coalesce(F.col("ts") <= wm_periodic, F.lit(False)).alias("late_periodic"),
    )


def watermark_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-event and periodic watermarks met by every reading."""
    return watermark_audit_from(_readings(spark, data_dir))


WATERMARK_AUDIT_SQL = """
WITH e AS (SELECT seq, sensor_id, ts, CAST(floor(arrival_ms / 1000.0) AS BIGINT) AS period,
                  max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS wm_event
           FROM sensor_readings),
p AS (SELECT period, max(ts) AS p_max FROM e GROUP BY period),
q AS (SELECT period, max(p_max) OVER (ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS wm_periodic FROM p)
SELECT seq, sensor_id, ts, wm_event, coalesce(ts <= wm_event, false) AS late_event,
       wm_periodic, coalesce(ts <= wm_periodic, false) AS late_periodic
FROM e JOIN q USING (period)
"""


def classify_lateness(
    readings: DataFrame, size: int = 5000, delay_ms: int = 3000, lateness_ms: int = 3000
) -> DataFrame:
    """Tag every reading ``on_time``, ``accepted`` (late but within lateness) or ``too_late``.

    With ``e`` the end of the reading's window and ``M`` the highest event
    time that arrived before it: on time when ``M < e + delay``; accepted
    when ``M < e + delay + lateness``; too late otherwise.
    """
    rows = with_prior_max(readings.select("seq", "sensor_id", "ts"), "seq", "ts", "m")
    start = tumbling_start("ts", size)
    end = start + F.lit(size)
    cls = (
        F.when(F.col("m").isNull() | (F.col("m") < end + F.lit(delay_ms)), F.lit("on_time"))
        .when(F.col("m") < end + F.lit(delay_ms + lateness_ms), F.lit("accepted"))
        .otherwise(F.lit("too_late"))
    )
    return rows.withColumns({"window_start": start, "lateness": cls})


def allowed_lateness_from(readings: DataFrame, size: int = 5000, delay_ms: int = 3000, lateness_ms: int = 3000) -> DataFrame:
    """Counts per sensor and window, with the number of firings, under allowed lateness.

    A window fires once when its watermark passes (if it holds an on-time
    row) and once more for every accepted late row.
    """
    return _window_counts(classify_lateness(readings, size, delay_ms, lateness_ms), size)


def _window_counts(classified: DataFrame, size: int) -> DataFrame:
    per = classified.where(F.col("lateness") != "too_late").groupBy("sensor_id", "window_start").agg(
        F.count(F.lit(1)).alias("cnt"),
        (
            F.max(F.when(F.col("lateness") == "on_time", 1).otherwise(0))
            + F.sum(F.when(F.col("lateness") == "accepted", 1).otherwise(0))
        ).cast("long").alias("firings"),
    )
    return per.select(
        "sensor_id", millis_to_timestamp("window_start").alias("window_start"),
        millis_to_timestamp(F.col("window_start") + F.lit(size)).alias("window_end"), "cnt", "firings",
    )


def allowed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-second window counts with a 3-second watermark and 3 seconds of allowed lateness."""
    return allowed_lateness_from(_readings(spark, data_dir))


def late_side_output_from(readings: DataFrame, size: int = 5000, delay_ms: int = 3000, lateness_ms: int = 3000) -> DataFrame:
    """The readings too late even for the allowed lateness, kept apart instead of lost."""
    return _too_late(classify_lateness(readings, size, delay_ms, lateness_ms))


def _too_late(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("lateness") == "too_late").select("seq", "sensor_id", "ts", millis_to_timestamp("window_start").alias("window_start"))


def late_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side output of too-late readings of the allowed-lateness count."""
    return write_lateness(_readings(spark, data_dir), scratch_dir(spark, "late_side_output"))["too_late"]


def write_lateness(readings: DataFrame, root: str, size: int = 5000) -> dict[str, DataFrame]:
    """Window counts to ``<root>/counts``, too-late readings (side output) to ``<root>/too_late``.

    What each reading's lateness is gets worked out once, in ``<root>/classified``.
    """
    classified = write_outputs({"classified": classify_lateness(readings, size)}, root)["classified"]
    return write_outputs({"counts": _window_counts(classified, size), "too_late": _too_late(classified)}, root)


_CLASSIFIED = """
WITH c AS (SELECT seq, sensor_id, ts, CAST(floor(ts / 5000.0) AS BIGINT) * 5000 AS ws,
                  max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
           FROM sensor_readings),
k AS (SELECT *, CASE WHEN m IS NULL OR m < ws + 5000 + 3000 THEN 'on_time'
                     WHEN m < ws + 5000 + 6000 THEN 'accepted' ELSE 'too_late' END AS lateness FROM c)
"""

ALLOWED_LATENESS_SQL = _CLASSIFIED + """
SELECT sensor_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       count(*) AS cnt,
       CAST(max(CASE WHEN lateness = 'on_time' THEN 1 ELSE 0 END) + sum(CASE WHEN lateness = 'accepted' THEN 1 ELSE 0 END) AS BIGINT) AS firings
FROM k WHERE lateness <> 'too_late' GROUP BY sensor_id, ws
"""

LATE_SIDE_OUTPUT_SQL = _CLASSIFIED + """
SELECT seq, sensor_id, ts, make_timestamp(ws * 1000) AS window_start FROM k WHERE lateness = 'too_late'
"""
