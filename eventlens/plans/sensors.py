"""Per-sensor running aggregates, frames, count windows and alerts.

Input is ``sensor_readings`` (``seq`` arrival position, ``sensor_id``,
``ts`` event time in ms, ``vc`` water level, ``arrival_ms``).  Sensors are
compared as exact text.  Running values use ``keyed_running``, which keeps
a dominant sensor spread over many tasks; 64-bit sums never wrap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions import floor_div
from eventlens.operators.running import Running, bucket_width, keyed_range_window, keyed_running
from eventlens.operators.topk import top_k
from eventlens.session import scratch_dir
from eventlens.sinks.outputs import write_outputs
from eventlens.sources import read_table

KEY = ["sensor_id"]


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def _levels(readings: DataFrame) -> DataFrame:
    """Readings that carry a level; the others take no part in level state."""
    return readings.where(F.col("vc").isNotNull())


def _vc64():
    return F.col("vc").cast("long")


# --- running values in arrival order ---------------------------------------

def running_sum_from(readings: DataFrame) -> DataFrame:
    out = keyed_running(_levels(readings), KEY, ["seq"], [Running("vc_sum", "sum", _vc64())])
    return out.select("seq", "sensor_id", F.col("vc_sum").cast("long").alias("vc_sum"))


def running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's running total of levels after every reading."""
    return running_sum_from(_readings(spark, data_dir))


RUNNING_SUM_SQL = """
SELECT seq, sensor_id, CAST(sum(vc) OVER (PARTITION BY sensor_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS vc_sum
FROM sensor_readings WHERE vc IS NOT NULL
"""


def running_average_from(readings: DataFrame) -> DataFrame:
    out = keyed_running(
        _levels(readings), KEY, ["seq"],
        [Running("s", "sum", _vc64()), Running("n", "count", F.col("vc"))],
    )
    return out.select("seq", "sensor_id", (F.col("s").cast("double") / F.col("n").cast("double")).alias("vc_avg"))


def running_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's running mean level after every reading."""
    return running_average_from(_readings(spark, data_dir))


RUNNING_AVERAGE_SQL = """
SELECT seq, sensor_id,
  CAST(sum(vc) OVER w AS DOUBLE) / CAST(count(vc) OVER w AS DOUBLE) AS vc_avg
FROM sensor_readings WHERE vc IS NOT NULL
WINDOW w AS (PARTITION BY sensor_id ORDER BY seq ROWS UNBOUNDED PRECEDING)
"""


def rolling_aggregate_from(readings: DataFrame) -> DataFrame:
    out = keyed_running(
        _levels(readings), KEY, ["seq"],
        [
            Running("first", "min", F.struct("seq", "ts")),
            Running("vc_max", "max", F.col("vc")),
            Running("vc_min", "min", F.col("vc")),
            Running("vc_sum", "sum", _vc64()),
        ],
    )
    return out.select(
        "seq", "sensor_id", F.col("first.ts").alias("first_ts"),
        F.col("vc_max").cast("int").alias("vc_max"), F.col("vc_min").cast("int").alias("vc_min"),
        F.col("vc_sum").cast("long").alias("vc_sum"),
    )


def rolling_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running max, min and sum per sensor; other fields from the sensor's first reading."""
    return rolling_aggregate_from(_readings(spark, data_dir))


ROLLING_AGGREGATE_SQL = """
SELECT seq, sensor_id, first_value(ts) OVER w AS first_ts, max(vc) OVER w AS vc_max, min(vc) OVER w AS vc_min,
  CAST(sum(vc) OVER w AS BIGINT) AS vc_sum
FROM sensor_readings WHERE vc IS NOT NULL
WINDOW w AS (PARTITION BY sensor_id ORDER BY seq ROWS UNBOUNDED PRECEDING)
"""


def rolling_max_by_from(readings: DataFrame) -> DataFrame:
    out = keyed_running(_levels(readings), KEY, ["seq"], [Running("best", "max", F.struct("vc", "seq", "ts"))])
    return out.select(
        "seq", "sensor_id", F.col("best.seq").alias("max_seq"), F.col("best.ts").alias("max_ts"),
        F.col("best.vc").alias("max_vc"),
    )


def rolling_max_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every reading, the whole reading with the highest level so far (latest wins ties)."""
    return rolling_max_by_from(_readings(spark, data_dir))


ROLLING_MAX_BY_SQL = """
WITH b AS (
  SELECT seq, sensor_id, max({'vc': vc, 'seq': seq, 'ts': ts}) OVER (PARTITION BY sensor_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS best
  FROM sensor_readings WHERE vc IS NOT NULL)
SELECT seq, sensor_id, best.seq AS max_seq, best.ts AS max_ts, best.vc AS max_vc FROM b
"""


def rolling_reduce_from(readings: DataFrame) -> DataFrame:
    out = keyed_running(_levels(readings), KEY, ["seq"], [Running("vc_sum", "sum", _vc64())])
    return out.select("seq", "sensor_id", "ts", F.col("vc_sum").cast("long").alias("vc_sum"))


def rolling_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise reduction per sensor: the new reading's time with the running sum."""
    return rolling_reduce_from(_readings(spark, data_dir))


ROLLING_REDUCE_SQL = """
SELECT seq, sensor_id, ts, CAST(sum(vc) OVER (PARTITION BY sensor_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS vc_sum
FROM sensor_readings WHERE vc IS NOT NULL
"""


def aggregate_changelog_from(readings: DataFrame) -> DataFrame:
    """Running total as a changelog: retract the old total, add the new one."""
    out = keyed_running(
        _levels(readings), KEY, ["seq"],
        [Running("total", "sum", _vc64()), Running("before", "sum", _vc64(), inclusive=False)],
    )
    changes = F.filter(
        F.array(
            F.struct(F.lit(False).alias("is_add"), F.col("before").alias("vc_sum")),
            F.struct(F.lit(True).alias("is_add"), F.col("total").alias("vc_sum")),
        ),
        lambda c: c["vc_sum"].isNotNull(),
    )
    return out.select("seq", "sensor_id", F.inline(changes)).select(
        "seq", "sensor_id", "is_add", F.col("vc_sum").cast("long").alias("vc_sum")
    )


def aggregate_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor running total as retract/add changes."""
    return aggregate_changelog_from(_readings(spark, data_dir))


AGGREGATE_CHANGELOG_SQL = """
WITH t AS (
  SELECT seq, sensor_id,
    CAST(sum(vc) OVER (PARTITION BY sensor_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total,
    CAST(sum(vc) OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS BIGINT) AS before
  FROM sensor_readings WHERE vc IS NOT NULL)
SELECT seq, sensor_id, false AS is_add, before AS vc_sum FROM t WHERE before IS NOT NULL
UNION ALL
SELECT seq, sensor_id, true AS is_add, total AS vc_sum FROM t
"""


def group_aggregate_from(readings: DataFrame) -> DataFrame:
    return readings.groupBy("sensor_id").agg(F.sum(_vc64()).alias("vc_sum"), F.count(F.lit(1)).alias("cnt"))


def group_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total level and number of readings per sensor."""
    return group_aggregate_from(_readings(spark, data_dir))


GROUP_AGGREGATE_SQL = "SELECT sensor_id, CAST(sum(vc) AS BIGINT) AS vc_sum, count(*) AS cnt FROM sensor_readings GROUP BY ALL"


# --- alerts and first occurrences ------------------------------------------

def jump_alert_from(readings: DataFrame, threshold: int = 10) -> DataFrame:
    """Alert when a level differs from the sensor's previous level by ``threshold`` or more.

    The previous level of a sensor's first reading is 0.
    """
    out = keyed_running(
        _levels(readings), KEY, ["seq"], [Running("prev", "max", F.struct("seq", "vc"), inclusive=False)]
    )
    prev_vc = F.coalesce(F.col("prev.vc"), F.lit(0))
    return out.where(F.abs(_vc64() - prev_vc.cast("long")) >= threshold).select(
        "seq", "sensor_id", "vc", prev_vc.cast("int").alias("prev_vc")
    )


def jump_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level jumps of ten or more between a sensor's consecutive readings."""
    return jump_alert_from(_readings(spark, data_dir))


JUMP_ALERT_SQL = """
WITH p AS (SELECT seq, sensor_id, vc, coalesce(lag(vc) OVER (PARTITION BY sensor_id ORDER BY seq), 0) AS prev_vc
           FROM sensor_readings WHERE vc IS NOT NULL)
SELECT seq, sensor_id, vc, CAST(prev_vc AS INTEGER) AS prev_vc FROM p WHERE abs(CAST(vc AS BIGINT) - prev_vc) >= 10
"""


def first_seen_from(readings: DataFrame) -> DataFrame:
    """The first reading of every (sensor, level); later repeats are never emitted."""
    firsts = _levels(readings).groupBy("sensor_id", "vc").agg(F.min(F.struct("seq", "ts")).alias("f"))
    return firsts.select(F.col("f.seq").alias("seq"), "sensor_id", "vc", F.col("f.ts").alias("ts"))


def first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the first reading of each level per sensor."""
    return first_seen_from(_readings(spark, data_dir))


FIRST_SEEN_SQL = """
SELECT min(seq) AS seq, sensor_id, vc, arg_min(ts, seq) AS ts FROM sensor_readings WHERE vc IS NOT NULL GROUP BY sensor_id, vc
"""


def rising_alert_from(readings: DataFrame, delay_ms: int = 5000) -> DataFrame:
    """Alerts for levels that rise and are not followed by an equal or lower one in time.

    Per sensor, in arrival order: a reading above the previous level (or the
    sensor's first) arms a timer at ``arrival_ms + delay_ms`` unless one is
    armed; an equal or lower reading disarms it; a reading arriving at or
    after the due time fires it first.  A timer still armed after the last
    reading fires too.

    Between two non-rising readings the rising readings form a run; within
    a run each armed timer fires when the first reading at or after its due
    time re-arms, so the armed readings form a greedy chain computed with
    ``aggregate`` over the run's arrival times.  Runs are strictly
    increasing levels, so they stay short.
    """
    levels = _levels(readings).select("seq", "sensor_id", "vc", "arrival_ms")
    bounds = bucket_width(levels, "seq")
    step = keyed_running(
        levels, KEY, ["seq"], [Running("prev", "max", F.struct("seq", "vc"), inclusive=False)], bounds=bounds
    )
    step = step.withColumn("rise", F.col("prev").isNull() | (F.col("vc") > F.col("prev.vc")))
    seg = keyed_running(
        step, KEY, ["seq"], [Running("segment", "count", F.when(~F.col("rise"), F.lit(1)))], bounds=bounds
    )
    # For every segment: its rising readings, and the arrival of the first
    # reading of the next segment (the non-rising reading that ends the run).
    runs = seg.groupBy("sensor_id", "segment").agg(
        F.array_sort(F.collect_list(F.when(F.col("rise"), F.struct("seq", "arrival_ms")))).alias("rows")
    )
    ends = seg.where(~F.col("rise")).select(
        "sensor_id", (F.col("segment") - 1).alias("segment"), F.col("arrival_ms").alias("end_ms")
    )
    runs = runs.join(ends, ["sensor_id", "segment"], "left")
    init = F.array().cast("array<struct<seq:bigint,arrival_ms:bigint>>")
    armed = runs.select(
        "sensor_id", "end_ms",
        F.aggregate(
            "rows", init,
            lambda acc, x: F.when(
                (F.size(acc) == 0) | (x["arrival_ms"] >= F.element_at(acc, -1)["arrival_ms"] + F.lit(delay_ms)),
                F.concat(acc, F.array(x)),
            ).otherwise(acc),
        ).alias("arms"),
    )
    fired = armed.select(
        "sensor_id", "end_ms", F.size("arms").alias("n"), F.posexplode("arms").alias("i", "arm")
    ).where(
        (F.col("i") < F.col("n") - 1)
        | F.col("end_ms").isNull()
        | (F.col("end_ms") >= F.col("arm.arrival_ms") + F.lit(delay_ms))
    )
    return fired.select(
        "sensor_id", F.col("arm.seq").alias("armed_seq"), (F.col("arm.arrival_ms") + F.lit(delay_ms)).alias("alert_ms")
    )


def rising_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for rises not followed by an equal or lower level within five seconds of arrival."""
    return write_rising_alert(_readings(spark, data_dir), scratch_dir(spark, "rising_alert"))["alerts"]


def rising_alert_outputs(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Main output (readings passed through) and side output (alerts)."""
    return readings, rising_alert_from(readings)


def write_rising_alert(readings: DataFrame, root: str) -> dict[str, DataFrame]:
    """Readings to ``<root>/readings``, alerts (side output) to ``<root>/alerts``."""
    main, alerts = rising_alert_outputs(readings)
    return write_outputs({"readings": main, "alerts": alerts}, root)


RISING_ALERT_SQL = """
WITH RECURSIVE r AS (
  SELECT sensor_id, seq, vc, arrival_ms, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS rn
  FROM sensor_readings WHERE vc IS NOT NULL),
s(sensor_id, rn, last_vc, due, armed_seq, alert_ms, alert_seq) AS (
  SELECT sensor_id, rn, vc, arrival_ms + 5000, seq, NULL::BIGINT, NULL::BIGINT FROM r WHERE rn = 1
  UNION ALL
  SELECT r.sensor_id, r.rn, r.vc,
    CASE WHEN r.vc > s.last_vc THEN
           CASE WHEN s.due IS NOT NULL AND r.arrival_ms < s.due THEN s.due ELSE r.arrival_ms + 5000 END
         ELSE NULL END,
    CASE WHEN r.vc > s.last_vc THEN
           CASE WHEN s.due IS NOT NULL AND r.arrival_ms < s.due THEN s.armed_seq ELSE r.seq END
         ELSE NULL END,
    CASE WHEN s.due IS NOT NULL AND r.arrival_ms >= s.due THEN s.due END,
    CASE WHEN s.due IS NOT NULL AND r.arrival_ms >= s.due THEN s.armed_seq END
  FROM s JOIN r ON r.sensor_id = s.sensor_id AND r.rn = s.rn + 1),
last AS (SELECT sensor_id, max(rn) AS rn FROM r GROUP BY sensor_id)
SELECT sensor_id, alert_seq AS armed_seq, alert_ms FROM s WHERE alert_ms IS NOT NULL
UNION ALL
SELECT s.sensor_id, s.armed_seq, s.due FROM s JOIN last USING (sensor_id, rn) WHERE s.due IS NOT NULL
"""


# --- count windows ---------------------------------------------------------

def count_tumbling_from(readings: DataFrame, n: int = 5) -> DataFrame:
    """Sum of ``ts`` over every full group of ``n`` consecutive readings of a sensor."""
    numbered = keyed_running(readings.select("seq", "sensor_id", "ts"), KEY, ["seq"], [Running("rn", "count", F.lit(1))])
    win = numbered.withColumn("window_no", F.call_function("div", F.col("rn") - 1, F.lit(n).cast("long")) + 1)
    groups = win.groupBy("sensor_id", "window_no").agg(
        F.count(F.lit(1)).alias("k"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.sum("ts").alias("ts_sum"),
    )
    return groups.where(F.col("k") == n).select(
        "sensor_id", F.col("window_no").cast("long").alias("window_no"), "first_seq", "last_seq",
        F.col("ts_sum").cast("long").alias("ts_sum"),
    )


def count_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tumbling count windows of five readings per sensor; a short tail never fires."""
    return count_tumbling_from(_readings(spark, data_dir))


COUNT_TUMBLING_SQL = """
WITH n AS (SELECT sensor_id, seq, ts, (row_number() OVER (PARTITION BY sensor_id ORDER BY seq) - 1) // 5 + 1 AS window_no
           FROM sensor_readings)
SELECT sensor_id, CAST(window_no AS BIGINT) AS window_no, min(seq) AS first_seq, max(seq) AS last_seq,
       CAST(sum(ts) AS BIGINT) AS ts_sum
FROM n GROUP BY sensor_id, window_no HAVING count(*) = 5
"""


def _numbered_sums(df: DataFrame, order_cols: list[str]) -> DataFrame:
    """Row number, running sum of levels and running count of levels per sensor."""
    return keyed_running(
        df, KEY, order_cols,
        [
            Running("rn", "count", F.lit(1)),
            Running("s", "sum", F.coalesce(_vc64(), F.lit(0).cast("long"))),
            Running("c", "count", F.col("vc")),
        ],
    )


def _rows_back(numbered: DataFrame, back: int) -> DataFrame:
    """Attach the running sum and count as of ``back`` rows earlier in the same sensor.

    An equi-join on (sensor, row number) replaces a ROWS frame, so the
    lookup is spread by row number rather than bound to one sensor's task.
    """
    earlier = numbered.select(
        "sensor_id", (F.col("rn") + back).alias("rn"), F.col("s").alias("s_back"), F.col("c").alias("c_back")
    )
    return numbered.join(earlier, ["sensor_id", "rn"], "left").withColumns(
        {
            "frame_sum": F.col("s") - F.coalesce(F.col("s_back"), F.lit(0)),
            "frame_count": F.col("c") - F.coalesce(F.col("c_back"), F.lit(0)),
        }
    )


def count_sliding_from(readings: DataFrame, size: int = 5, slide: int = 2) -> DataFrame:
    """Every ``slide``-th reading of a sensor, the sum of its last ``size`` levels."""
    numbered = _numbered_sums(_levels(readings).select("seq", "sensor_id", "vc"), ["seq"])
    framed = _rows_back(numbered, size).where(F.pmod(F.col("rn"), F.lit(slide)) == 0)
    return framed.select(
        "sensor_id", F.col("seq").alias("fire_seq"), F.least(F.col("rn"), F.lit(size)).cast("int").alias("n_rows"),
        F.col("frame_sum").cast("long").alias("vc_sum"),
    )


def count_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding count windows: every second reading, the sum of the last five."""
    return count_sliding_from(_readings(spark, data_dir))


COUNT_SLIDING_SQL = """
WITH n AS (SELECT sensor_id, seq, row_number() OVER w AS rn,
             CAST(sum(vc) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS BIGINT) AS vc_sum,
             count(*) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS n_rows
           FROM sensor_readings WHERE vc IS NOT NULL WINDOW w AS (PARTITION BY sensor_id ORDER BY seq))
SELECT sensor_id, seq AS fire_seq, CAST(n_rows AS INTEGER) AS n_rows, vc_sum FROM n WHERE rn % 2 = 0
"""


# --- OVER frames in event-time order ---------------------------------------

def over_unbounded_rows_from(readings: DataFrame) -> DataFrame:
    out = keyed_running(readings.select("seq", "sensor_id", "ts", "vc"), KEY, ["ts", "seq"], [Running("vc_sum", "sum", _vc64())])
    return out.select("seq", "sensor_id", "ts", F.col("vc_sum").cast("long").alias("vc_sum"))


def over_unbounded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of levels from a sensor's first reading to the current one, by (ts, seq)."""
    return over_unbounded_rows_from(_readings(spark, data_dir))


OVER_UNBOUNDED_ROWS_SQL = """
SELECT seq, sensor_id, ts, CAST(sum(vc) OVER (PARTITION BY sensor_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS vc_sum
FROM sensor_readings
"""


def over_unbounded_range_from(readings: DataFrame) -> DataFrame:
    """Readings with equal time share one result: sum over all readings at or before it."""
    per_time = readings.groupBy("sensor_id", "ts").agg(F.sum(_vc64()).alias("t_sum"))
    upto = keyed_running(per_time, KEY, ["ts"], [Running("vc_sum", "sum", F.col("t_sum"))])
    return readings.select("seq", "sensor_id", "ts").join(upto.select("sensor_id", "ts", "vc_sum"), ["sensor_id", "ts"]).select(
        "seq", "sensor_id", "ts", F.col("vc_sum").cast("long").alias("vc_sum")
    )


def over_unbounded_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """RANGE UNBOUNDED PRECEDING sum of levels per sensor."""
    return over_unbounded_range_from(_readings(spark, data_dir))


OVER_UNBOUNDED_RANGE_SQL = """
SELECT seq, sensor_id, ts,
  CAST(sum(vc) OVER (PARTITION BY sensor_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS vc_sum
FROM sensor_readings
"""


def over_time_range_from(readings: DataFrame, span_ms: int = 3000) -> DataFrame:
    out = keyed_range_window(
        readings.select("seq", "sensor_id", "ts", "vc"), KEY, "ts", span_ms,
        {"vc_sum": ("sum", _vc64())}, bucket=3_600_000,
    )
    return out.select("seq", "sensor_id", "ts", F.col("vc_sum").cast("long").alias("vc_sum"))


def over_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of levels over the preceding three seconds of event time, both ends included."""
    return over_time_range_from(_readings(spark, data_dir))


OVER_TIME_RANGE_SQL = """
SELECT seq, sensor_id, ts,
  CAST(sum(vc) OVER (PARTITION BY sensor_id ORDER BY ts RANGE BETWEEN 3000 PRECEDING AND CURRENT ROW) AS BIGINT) AS vc_sum
FROM sensor_readings
"""


def over_row_frame_from(readings: DataFrame, rows: int = 2) -> DataFrame:
    numbered = _numbered_sums(readings.select("seq", "sensor_id", "ts", "vc"), ["ts", "seq"])
    framed = _rows_back(numbered, rows + 1)
    return framed.select(
        "seq", "sensor_id", "ts",
        F.when(F.col("frame_count") > 0, F.col("frame_sum")).cast("long").alias("vc_sum"),
    )


def over_row_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of levels over the current reading and the two before it, by (ts, seq)."""
    return over_row_frame_from(_readings(spark, data_dir))


OVER_ROW_FRAME_SQL = """
SELECT seq, sensor_id, ts,
  CAST(sum(vc) OVER (PARTITION BY sensor_id ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS vc_sum
FROM sensor_readings
"""


# The named window partitions by (sensor, hour of event time).  Each hour
# also gets a copy of the sensor's last reading of its previous non-empty
# hour (from a small per-hour summary), so the one-row frame is exact at
# hour edges; the copies are dropped at the end.  A busy sensor is spread
# over its hours instead of one task.
OVER_NAMED_WINDOW_QUERY = """
WITH r AS (
  SELECT seq, sensor_id, ts, vc, floor(ts / 3600000) AS b FROM {readings}),
last_rows AS (
  SELECT sensor_id, b, max_by(named_struct('seq', seq, 'ts', ts, 'vc', vc), named_struct('ts', ts, 'seq', seq)) AS last
  FROM r GROUP BY sensor_id, b),
carried AS (
  SELECT sensor_id, lead(b) OVER (PARTITION BY sensor_id ORDER BY b) AS b, last FROM last_rows),
framed AS (
  SELECT seq, sensor_id, ts, vc, b, false AS carried FROM r
  UNION ALL
  SELECT last.seq, sensor_id, last.ts, last.vc, b, true AS carried FROM carried WHERE b IS NOT NULL)
SELECT seq, sensor_id, ts, vc_sum, vc_count FROM (
  SELECT seq, sensor_id, ts, carried,
         CAST(sum(vc) OVER w AS BIGINT) AS vc_sum,
         count(vc) OVER w AS vc_count
  FROM framed
  WINDOW w AS (PARTITION BY sensor_id, b ORDER BY ts, seq ROWS BETWEEN 1 PRECEDING AND CURRENT ROW))
WHERE NOT carried
"""


def over_named_window_from(readings: DataFrame) -> DataFrame:
    """SQL ``sum`` and ``count`` sharing one named window (this row and the one before)."""
    return readings.sparkSession.sql(OVER_NAMED_WINDOW_QUERY, readings=readings)


def over_named_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named-window SQL over the readings."""
    return over_named_window_from(_readings(spark, data_dir))


OVER_NAMED_WINDOW_SQL = """
SELECT seq, sensor_id, ts, CAST(sum(vc) OVER w AS BIGINT) AS vc_sum, count(vc) OVER w AS vc_count
FROM sensor_readings
WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, seq ROWS BETWEEN 1 PRECEDING AND CURRENT ROW)
"""


# --- top values ------------------------------------------------------------

def table_aggregate_top2_from(readings: DataFrame) -> DataFrame:
    """Up to two rows per sensor with its two highest levels; a repeated maximum fills both."""
    best = top_k(_levels(readings), KEY, [F.col("vc").desc(), F.col("seq").asc()], 2)
    return best.select("sensor_id", "vc", "rnk")


def table_aggregate_top2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table aggregate: the two highest levels per sensor with their ranks."""
    return table_aggregate_top2_from(_readings(spark, data_dir))


TABLE_AGGREGATE_TOP2_SQL = """
SELECT sensor_id, vc, CAST(rnk AS INTEGER) AS rnk FROM (
  SELECT sensor_id, vc, row_number() OVER (PARTITION BY sensor_id ORDER BY vc DESC) AS rnk
  FROM sensor_readings WHERE vc IS NOT NULL) WHERE rnk <= 2
"""


def _top_scan(k: int):
    """Carry the ``k`` highest levels through rows sorted by (sensor, bucket, seq).

    Each (sensor, bucket) starts from ``before``: the highest levels of the
    sensor's earlier buckets.
    """

    def scan(batches):
        import heapq

        import pandas as pd

        current, heap = None, []
        for pdf in batches:
            tops = []
            for sensor, bucket, before, vc in zip(
                pdf["sensor_id"].tolist(), pdf["_b"].tolist(), pdf["before"].tolist(), pdf["vc"].tolist()
            ):
                if (sensor, bucket) != current:
                    current = (sensor, bucket)
                    heap = [int(x) for x in before]
                    heapq.heapify(heap)
                if len(heap) < k:
                    heapq.heappush(heap, vc)
                elif vc > heap[0]:
                    heapq.heapreplace(heap, vc)
                tops.append(sorted(heap, reverse=True))
            yield pd.DataFrame({"seq": pdf["seq"], "sensor_id": pdf["sensor_id"], "top3": tops})

    return scan


def running_top3_from(readings: DataFrame, k: int = 3, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """After every reading, the sensor's ``k`` highest levels so far, repeats kept.

    Two levels, as for the other running values: each (sensor, bucket of
    seq) gets its own top k from built-ins (a group limit before the
    exchange), the top k of all earlier buckets of the sensor is merged
    from those small lists, and one pass per (sensor, bucket) carries a
    k-element heap seeded with it.  A busy sensor is spread over its
    buckets instead of one task.
    """
    levels = _levels(readings).select("seq", "sensor_id", "vc")
    lo, width = bucket_width(levels, "seq", rows_per_bucket)
    tagged = levels.withColumn("_b", floor_div("seq", width) - F.lit(lo // width))
    best = top_k(tagged, ["sensor_id", "_b"], [F.col("vc").desc(), F.col("seq").asc()], k)
    per_bucket = best.groupBy("sensor_id", "_b").agg(F.collect_list("vc").alias("top"))
    earlier = Window.partitionBy("sensor_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    merged = F.slice(F.sort_array(F.flatten(F.collect_list("top").over(earlier)), asc=False), 1, k)
    seeds = per_bucket.select("sensor_id", "_b", merged.alias("before"))
    n = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (tagged.join(seeds, ["sensor_id", "_b"]).repartition(n, "sensor_id", "_b")
               .sortWithinPartitions("sensor_id", "_b", "seq"))
    return ordered.mapInPandas(_top_scan(k), "seq long, sensor_id string, top3 array<int>")


def running_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's three highest levels after every reading."""
    return running_top3_from(_readings(spark, data_dir))


RUNNING_TOP3_SQL = """
SELECT seq, sensor_id,
  list_slice(list_sort(list(vc) OVER (PARTITION BY sensor_id ORDER BY seq ROWS UNBOUNDED PRECEDING), 'DESC'), 1, 3) AS top3
FROM sensor_readings WHERE vc IS NOT NULL
"""


# --- timers ----------------------------------------------------------------

def _timer_rows(readings: DataFrame, time_col: str, delay_ms: int) -> DataFrame:
    rows = readings.select(F.lit("row").alias("kind"), "sensor_id", "seq", F.col(time_col).alias("at_ms"))
    timers = readings.select("sensor_id", (F.col(time_col) + F.lit(delay_ms)).alias("at_ms")).distinct()
    return rows.unionByName(
        timers.select(F.lit("timer").alias("kind"), "sensor_id", F.lit(None).cast("long").alias("seq"), "at_ms")
    )


def processing_timer_from(readings: DataFrame, delay_ms: int = 5000) -> DataFrame:
    """Echo every reading; one timer notice per sensor and distinct arrival + delay."""
    return _timer_rows(readings, "arrival_ms", delay_ms)


def processing_timer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processing-time timers five seconds after each arrival."""
    return processing_timer_from(_readings(spark, data_dir))


PROCESSING_TIMER_SQL = """
SELECT 'row' AS kind, sensor_id, seq, arrival_ms AS at_ms FROM sensor_readings
UNION ALL
SELECT DISTINCT 'timer' AS kind, sensor_id, NULL::BIGINT AS seq, arrival_ms + 5000 AS at_ms FROM sensor_readings
"""


def event_timer_from(readings: DataFrame, delay_ms: int = 5000) -> DataFrame:
    """Echo every reading; one timer notice per sensor and distinct event time + delay."""
    return _timer_rows(readings, "ts", delay_ms)


def event_timer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time timers five seconds after each reading's time."""
    return event_timer_from(_readings(spark, data_dir))


EVENT_TIMER_SQL = """
SELECT 'row' AS kind, sensor_id, seq, ts AS at_ms FROM sensor_readings
UNION ALL
SELECT DISTINCT 'timer' AS kind, sensor_id, NULL::BIGINT AS seq, ts + 5000 AS at_ms FROM sensor_readings
"""
