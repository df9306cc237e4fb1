"""An hourly history per sensor, made from raw readings.

Sensor ids are compared without blanks around them and in lower case.  A
reading is faulty if its level is missing or outside 0 to 999, or if its
event time and its arrival lie more than a day apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions import floor_div, seconds_to_timestamp
from eventlens.session import ensure_utc, scratch_dir
from eventlens.sinks.outputs import write_outputs
from eventlens.sources import read_table

HOUR_MS = 3_600_000
MAX_DELAY_MS = 86_400_000


def is_sound() -> Column:
    # Times too far apart for a 64-bit difference give null, which is faulty too.
    delay = F.try_subtract("ts", "arrival_ms")
    return F.coalesce(F.col("vc").between(0, 999) & delay.between(-MAX_DELAY_MS, MAX_DELAY_MS), F.lit(False))


def hourly_history_from(readings: DataFrame) -> DataFrame:
    """Count, mean and last level of every hour from a sensor's first sound reading to its last.

    Readings that agree in sensor, time and level count once.  Readings
    shrink to one row per hour first; each of these then fills the hours up
    to the next one, which have no readings and keep the last level.
    """
    sound = readings.where(is_sound()).select(F.lower(F.trim("sensor_id")).alias("sensor"), "ts", "vc").distinct()
    hours = sound.groupBy("sensor", floor_div("ts", HOUR_MS).alias("first")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("vc").alias("mean_vc"), F.max(F.struct("ts", "vc")).alias("last")
    )
    following = F.lead("first").over(Window.partitionBy("sensor").orderBy("first"))
    spans = hours.withColumn("until", F.coalesce(following - 1, F.col("first")))
    filled = spans.select("*", F.explode(F.sequence("first", "until")).alias("at"))
    measured = F.col("at") == F.col("first")
    return filled.select(
        "sensor", seconds_to_timestamp(F.col("at") * 3600).alias("hour"),
        F.when(measured, F.col("readings")).otherwise(0).alias("readings"), F.when(measured, F.col("mean_vc")).alias("mean_vc"),
        F.col("last.vc").alias("last_vc"),
    )


def write_hourly_history(readings: DataFrame, root: str) -> dict[str, DataFrame]:
    """Write the history to ``<root>/history`` and faulty readings, as received, to ``<root>/faulty``."""
    return write_outputs({"history": hourly_history_from(readings), "faulty": readings.where(~is_sound())}, root)


def sensor_hourly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly history per sensor without gaps; faulty readings go to a separate output."""
    ensure_utc(spark)
    return write_hourly_history(read_table(spark, data_dir, "sensor_readings"), scratch_dir(spark, "sensor_hourly_history"))["history"]


SENSOR_HOURLY_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT lower(trim(sensor_id)) AS sensor, ts, vc FROM sensor_readings
           WHERE vc BETWEEN 0 AND 999 AND ts - arrival_ms BETWEEN -86400000 AND 86400000),
h AS (SELECT sensor, CAST(floor(ts / 3600000.0) AS BIGINT) AS h, count(*) AS readings, avg(vc) AS mean_vc, arg_max(vc, (ts, vc)) AS last_vc
      FROM s GROUP BY ALL),
g AS (SELECT sensor, unnest(range(min(h), max(h) + 1)) AS h FROM h GROUP BY sensor)
SELECT g.sensor, make_timestamp(g.h * 3600000000) AS hour, coalesce(readings, 0) AS readings, mean_vc,
       last_value(last_vc IGNORE NULLS) OVER (PARTITION BY g.sensor ORDER BY g.h) AS last_vc
FROM g LEFT JOIN h ON h.sensor IS NOT DISTINCT FROM g.sensor AND h.h = g.h
"""
