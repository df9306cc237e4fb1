"""Time windows and sessions over sensor readings.

Event time is ``ts`` (ms); processing time is the recorded arrival clock
``arrival_ms``, so processing-time results are reproducible.  Windows are
aligned to 1970-01-01 and half-open; sessions close after a gap and rows
exactly one gap apart share a session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions import floor_div, millis_to_timestamp, seconds_to_timestamp
from eventlens.operators.running import Running, bucket_width, keyed_running
from eventlens.operators.windows import sliding_sums, tumbling_start
from eventlens.session import ensure_utc
from eventlens.sources import read_table

KEY = ["sensor_id"]


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, "sensor_readings")


def _bounds(size: int) -> list:
    return [
        millis_to_timestamp("window_start").alias("window_start"),
        millis_to_timestamp(F.col("window_start") + F.lit(size)).alias("window_end"),
    ]


def tumbling_counts(readings: DataFrame, time_col: str, size: int) -> DataFrame:
    """Readings per sensor and tumbling window of ``size`` ms on ``time_col``."""
    per = readings.groupBy("sensor_id", tumbling_start(time_col, size).alias("window_start")).agg(
        F.count(F.lit(1)).alias("cnt")
    )
    return per.select("sensor_id", *_bounds(size), "cnt")


def sliding_counts(readings: DataFrame, time_col: str, size: int, slide: int) -> DataFrame:
    """Readings per sensor and sliding window (``size``, ``slide`` in ms) on ``time_col``."""
    per = sliding_sums(readings, KEY, time_col, size, slide, {"cnt": F.lit(1).cast("long")})
    return per.select("sensor_id", *_bounds(size), F.col("cnt").cast("long").alias("cnt"))


def _window_sql(time_col: str, size: int, slide: int | None = None) -> str:
    slide = slide or size
    n = size // slide
    return f"""
WITH s AS (SELECT sensor_id, CAST(floor({time_col} / {slide}.0) AS BIGINT) AS k FROM sensor_readings),
w AS (SELECT sensor_id, (k - i) * {slide} AS ws FROM s, range(0, {n}) t(i))
SELECT sensor_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + {size}) * 1000) AS window_end,
       count(*) AS cnt
FROM w GROUP BY sensor_id, ws
"""


def event_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor and 5-second event-time window."""
    return tumbling_counts(_readings(spark, data_dir), "ts", 5000)


EVENT_TUMBLING_SQL = _window_sql("ts", 5000)


def event_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor in 6-second event-time windows sliding every 3 seconds."""
    return sliding_counts(_readings(spark, data_dir), "ts", 6000, 3000)


EVENT_SLIDING_SQL = _window_sql("ts", 6000, 3000)


def arrival_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor and 5-second arrival-time window."""
    return tumbling_counts(_readings(spark, data_dir), "arrival_ms", 5000)


ARRIVAL_TUMBLING_SQL = _window_sql("arrival_ms", 5000)


def arrival_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor in 6-second arrival-time windows sliding every 2 seconds."""
    return sliding_counts(_readings(spark, data_dir), "arrival_ms", 6000, 2000)


ARRIVAL_SLIDING_SQL = _window_sql("arrival_ms", 6000, 2000)


# --- arrival-time window functions -----------------------------------------

def _arrival_windows(readings: DataFrame, size: int) -> DataFrame:
    return readings.withColumn("window_start", tumbling_start("arrival_ms", size))


def window_reduce_from(readings: DataFrame, size: int = 5000) -> DataFrame:
    """Sum of levels per sensor and arrival window (a pairwise reduction, 64-bit)."""
    w = _arrival_windows(readings.where(F.col("vc").isNotNull()), size)
    per = w.groupBy("sensor_id", "window_start").agg(F.sum(F.col("vc").cast("long")).alias("vc_sum"))
    return per.select("sensor_id", *_bounds(size), "vc_sum")


def window_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window reduce: level sums per sensor and 5-second arrival window."""
    return window_reduce_from(_readings(spark, data_dir))


WINDOW_REDUCE_SQL = """
SELECT sensor_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       CAST(sum(vc) AS BIGINT) AS vc_sum
FROM (SELECT sensor_id, vc, CAST(floor(arrival_ms / 5000.0) AS BIGINT) * 5000 AS ws FROM sensor_readings WHERE vc IS NOT NULL)
GROUP BY sensor_id, ws
"""


def window_aggregate_from(readings: DataFrame, size: int = 5000) -> DataFrame:
    """Mean level per sensor and arrival window, with key and bounds attached.

    The accumulator is (sum, count), built-in and partially aggregated; the
    finishing step divides.
    """
    w = _arrival_windows(readings.where(F.col("vc").isNotNull()), size)
    per = w.groupBy("sensor_id", "window_start").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("vc").cast("long")).alias("s")
    )
    return per.select(
        "sensor_id", *_bounds(size), "n", (F.col("s").cast("double") / F.col("n").cast("double")).alias("vc_avg")
    )


def window_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window aggregate: mean level per sensor and 5-second arrival window."""
    return window_aggregate_from(_readings(spark, data_dir))


WINDOW_AGGREGATE_SQL = """
SELECT sensor_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       count(*) AS n, CAST(sum(vc) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS vc_avg
FROM (SELECT sensor_id, vc, CAST(floor(arrival_ms / 5000.0) AS BIGINT) * 5000 AS ws FROM sensor_readings WHERE vc IS NOT NULL)
GROUP BY sensor_id, ws
"""


def window_process_from(readings: DataFrame, size: int = 5000) -> DataFrame:
    """A function of all of a window's readings at once: count and levels in seq order."""
    w = _arrival_windows(readings, size)
    per = w.groupBy("sensor_id", "window_start").agg(
        F.count(F.lit(1)).alias("cnt"), F.array_sort(F.collect_list(F.struct("seq", "vc"))).alias("rows")
    )
    return per.select("sensor_id", *_bounds(size), "cnt", F.transform("rows", lambda r: r["vc"]).alias("vcs"))


def window_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window process: count and ordered levels per sensor and 5-second arrival window."""
    return window_process_from(_readings(spark, data_dir))


WINDOW_PROCESS_SQL = """
SELECT sensor_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       count(*) AS cnt, list(vc ORDER BY seq) AS vcs
FROM (SELECT sensor_id, seq, vc, CAST(floor(arrival_ms / 5000.0) AS BIGINT) * 5000 AS ws FROM sensor_readings)
GROUP BY sensor_id, ws
"""


# --- SQL group windows -----------------------------------------------------

SQL_TUMBLE_QUERY = """
SELECT sensor_id, window.start AS window_start, window.end AS window_end, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM (SELECT sensor_id, vc, timestamp_millis(ts) AS t FROM {readings})
GROUP BY sensor_id, window(t, '2 seconds')
"""

SQL_HOP_QUERY = """
SELECT sensor_id, window.start AS window_start, window.end AS window_end, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM (SELECT sensor_id, vc, timestamp_millis(ts) AS t FROM {readings})
GROUP BY sensor_id, window(t, '4 seconds', '2 seconds')
"""

SQL_SESSION_QUERY = """
SELECT sensor_id, session_window.start AS session_start, session_window.end AS session_end,
       CAST(sum(vc) AS BIGINT) AS vc_sum
FROM (SELECT sensor_id, vc, timestamp_millis(ts) AS t FROM {readings})
GROUP BY sensor_id, session_window(t, '2 seconds')
"""


def sql_tumble(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL: level sums per sensor in 2-second tumbling event-time windows."""
    return spark.sql(SQL_TUMBLE_QUERY, readings=_readings(spark, data_dir))


def sql_hop(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL: level sums per sensor in 4-second windows hopping by 2 seconds."""
    return spark.sql(SQL_HOP_QUERY, readings=_readings(spark, data_dir))


def sql_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL: level sums per sensor in event-time sessions with a 2-second gap."""
    return spark.sql(SQL_SESSION_QUERY, readings=_readings(spark, data_dir))


def _sum_window_sql(size: int, slide: int) -> str:
    n = size // slide
    return f"""
WITH s AS (SELECT sensor_id, vc, CAST(floor(ts / {slide}.0) AS BIGINT) AS k FROM sensor_readings),
w AS (SELECT sensor_id, vc, (k - i) * {slide} AS ws FROM s, range(0, {n}) t(i))
SELECT sensor_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + {size}) * 1000) AS window_end,
       CAST(sum(vc) AS BIGINT) AS vc_sum
FROM w GROUP BY sensor_id, ws
"""


SQL_TUMBLE_SQL = _sum_window_sql(2000, 2000)
SQL_HOP_SQL = _sum_window_sql(4000, 2000)


def _session_sql(time_col: str, gap: int, value: str) -> str:
    return f"""
WITH o AS (SELECT sensor_id, {time_col} AS x, vc,
             CASE WHEN {time_col} - lag({time_col}) OVER (PARTITION BY sensor_id ORDER BY {time_col}, seq) <= {gap}
                  THEN 0 ELSE 1 END AS new_session FROM sensor_readings),
g AS (SELECT *, sum(new_session) OVER (PARTITION BY sensor_id ORDER BY x, new_session DESC ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT sensor_id, make_timestamp(min(x) * 1000) AS session_start, make_timestamp((max(x) + {gap}) * 1000) AS session_end,
       {value}
FROM g GROUP BY sensor_id, sid
"""


SQL_SESSION_SQL = _session_sql("ts", 2000, "CAST(sum(vc) AS BIGINT) AS vc_sum")


def sessions(readings: DataFrame, time_col: str, gap_ms: int) -> DataFrame:
    """Sessions per sensor on ``time_col`` closed by more than ``gap_ms`` of silence, with row counts.

    A reading opens a session when it comes more than ``gap_ms`` after the
    sensor's previous reading; the session number is a running count of
    openings.  Both are keyed running aggregates, so a sensor with a huge
    share of readings is still spread over many tasks (a per-sensor
    ``session_window`` would sort each sensor in one task).
    """
    rows = readings.select("seq", "sensor_id", F.col(time_col).alias("_t"))
    bounds = bucket_width(rows, "_t")
    step = keyed_running(
        rows, KEY, ["_t", "seq"], [Running("prev", "max", F.struct("_t", "seq"), inclusive=False)], bounds=bounds
    )
    opens = F.col("prev").isNull() | (F.col("_t") - F.col("prev._t") > gap_ms)
    numbered = keyed_running(step.withColumn("opens", opens), KEY, ["_t", "seq"],
                             [Running("sid", "count", F.when(F.col("opens"), F.lit(1)))], bounds=bounds)
    per = numbered.groupBy("sensor_id", "sid").agg(
        F.min("_t").alias("s0"), F.max("_t").alias("s1"), F.count(F.lit(1)).alias("cnt")
    )
    return per.select(
        "sensor_id", millis_to_timestamp("s0").alias("session_start"),
        millis_to_timestamp(F.col("s1") + F.lit(gap_ms)).alias("session_end"), "cnt",
    )


def event_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time sessions per sensor with a 5-second gap."""
    return sessions(_readings(spark, data_dir), "ts", 5000)


EVENT_SESSION_SQL = _session_sql("ts", 5000, "count(*) AS cnt")


def arrival_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival-time sessions per sensor with a 5-second gap."""
    return sessions(_readings(spark, data_dir), "arrival_ms", 5000)


ARRIVAL_SESSION_SQL = _session_sql("arrival_ms", 5000, "count(*) AS cnt")


def dynamic_gap_session_from(readings: DataFrame) -> DataFrame:
    """Arrival-time sessions where each reading sets its own gap of 1 + (vc mod 10) seconds.

    A reading starts a session when it arrives after the latest end of all
    earlier readings of its sensor; every member reading is listed with
    its session's bounds.  The running maximum of ends and the running
    session number are keyed running aggregates, so a busy sensor stays
    spread over many tasks.
    """
    rows = readings.where(F.col("vc").isNotNull()).select(
        "seq", "sensor_id", "arrival_ms",
        (F.col("arrival_ms") + (F.pmod(F.col("vc"), F.lit(10)) + 1).cast("long") * 1000).alias("end_ms"),
    )
    bounds = bucket_width(rows, "arrival_ms")
    step = keyed_running(
        rows, KEY, ["arrival_ms", "seq"], [Running("reach", "max", F.col("end_ms"), inclusive=False)], bounds=bounds
    )
    step = step.withColumn("starts", F.col("reach").isNull() | (F.col("arrival_ms") > F.col("reach")))
    numbered = keyed_running(
        step, KEY, ["arrival_ms", "seq"], [Running("sid", "count", F.when(F.col("starts"), F.lit(1)))], bounds=bounds
    )
    bounds = numbered.groupBy("sensor_id", "sid").agg(
        F.min("arrival_ms").alias("s0"), F.max("end_ms").alias("s1")
    )
    return numbered.join(bounds, ["sensor_id", "sid"]).select(
        "seq", "sensor_id", millis_to_timestamp("s0").alias("session_start"), millis_to_timestamp("s1").alias("session_end")
    )


def dynamic_gap_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dynamic-gap arrival sessions with every member reading and its bounds."""
    return dynamic_gap_session_from(_readings(spark, data_dir))


DYNAMIC_GAP_SESSION_SQL = """
WITH r AS (SELECT seq, sensor_id, arrival_ms, arrival_ms + (((vc % 10) + 10) % 10 + 1) * 1000 AS end_ms
           FROM sensor_readings WHERE vc IS NOT NULL),
m AS (SELECT *, max(end_ms) OVER (PARTITION BY sensor_id ORDER BY arrival_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM r),
n AS (SELECT *, sum(CASE WHEN reach IS NULL OR arrival_ms > reach THEN 1 ELSE 0 END)
                 OVER (PARTITION BY sensor_id ORDER BY arrival_ms, seq ROWS UNBOUNDED PRECEDING) AS sid FROM m)
SELECT seq, sensor_id, make_timestamp(min(arrival_ms) OVER g * 1000) AS session_start,
       make_timestamp(max(end_ms) OVER g * 1000) AS session_end
FROM n WINDOW g AS (PARTITION BY sensor_id, sid)
"""


# --- event-time columns ----------------------------------------------------

def event_time_watermark_from(readings: DataFrame, delay_ms: int = 3000, size: int = 5000) -> DataFrame:
    """Event-time column and whether the final watermark has closed each reading's window.

    The final watermark is ``max(ts) - delay - 1`` over all sensors; one
    aggregate computes it and the comparison runs per row.
    """
    max_ts = readings.agg(F.max("ts")).first()[0]
    end = tumbling_start("ts", size) + F.lit(size)
    closed = F.lit(False) if max_ts is None else end <= F.lit(max_ts - delay_ms)
    return readings.select("seq", "sensor_id", millis_to_timestamp("ts").alias("t"), closed.alias("closed"))


def event_time_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time in ms and the windows the final three-second watermark has closed."""
    return event_time_watermark_from(_readings(spark, data_dir))


EVENT_TIME_WATERMARK_SQL = """
SELECT seq, sensor_id, make_timestamp(ts * 1000) AS t,
       CAST(floor(ts / 5000.0) AS BIGINT) * 5000 + 5000 <= (SELECT max(ts) FROM sensor_readings) - 3000 AS closed
FROM sensor_readings
"""


def computed_event_time_from(readings: DataFrame, watermark: str = "5 seconds") -> DataFrame:
    """Declare the readings with ``t`` = whole seconds of ``ts`` (rounded down) and a watermark.

    The watermark only matters when the same declaration reads a stream;
    on a bounded table it leaves rows unchanged.
    """
    t = seconds_to_timestamp(floor_div("ts", 1000))
    return readings.select("seq", "sensor_id", "ts", "vc", t.alias("t")).withWatermark("t", watermark)


def computed_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with a computed event-time column cut to whole seconds."""
    return computed_event_time_from(_readings(spark, data_dir))


COMPUTED_EVENT_TIME_SQL = """
SELECT seq, sensor_id, ts, vc, make_timestamp(CAST(floor(ts / 1000.0) AS BIGINT) * 1000000) AS t FROM sensor_readings
"""


def processing_time_column_from(readings: DataFrame) -> DataFrame:
    """Add the wall-clock processing time, one value per query (or micro-batch)."""
    return readings.select("seq", "sensor_id", "vc", F.current_timestamp().alias("proc_time"))


def processing_time_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with a processing-time column."""
    return processing_time_column_from(_readings(spark, data_dir))
