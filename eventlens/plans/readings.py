"""Stateless routing, projection and parsing jobs over sensor readings.

These are the building blocks of sensor pipelines: filters, projections,
side outputs, SQL over named views, repartitioning, unions, text-line
ingestion with a reject output, and branch selection from a control stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions import strict_int, strict_long
from eventlens.operators.asof import asof_join
from eventlens.operators.prefix import global_running
from eventlens.session import scratch_dir
from eventlens.sinks.outputs import write_split, write_tagged
from eventlens.sources import read_table

WATCHED_SENSOR = "ws-900-00001"


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def filter_even_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose level is even (negative and zero included)."""
    r = _readings(spark, data_dir)
    return r.where(F.pmod(F.col("vc"), F.lit(2)) == 0)


FILTER_EVEN_LEVEL_SQL = "SELECT seq, sensor_id, ts, vc, arrival_ms FROM sensor_readings WHERE vc % 2 = 0"


def select_where_from(readings: DataFrame, sensor_id: str = WATCHED_SENSOR) -> DataFrame:
    """Append-only select-where: one sensor's readings, exact id match."""
    return readings.where(F.col("sensor_id") == F.lit(sensor_id)).select("seq", "sensor_id", "ts", "vc")


def select_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of sensor ws-900-00001."""
    return select_where_from(_readings(spark, data_dir))


SELECT_WHERE_SQL = "SELECT seq, sensor_id, ts, vc FROM sensor_readings WHERE sensor_id = 'ws-900-00001'"


def keyed_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """A label made from the key, and the level, for every reading."""
    r = _readings(spark, data_dir)
    return r.select("seq", F.concat(F.lit("key_"), F.col("sensor_id")).alias("label"), "vc")


KEYED_PROJECTION_SQL = "SELECT seq, 'key_' || sensor_id AS label, vc FROM sensor_readings"


def split_outputs_from(readings: DataFrame, threshold: int = 5) -> DataFrame:
    """Tag every reading with its output: ``side`` when vc > threshold, else ``main``."""
    out = F.when(F.col("vc") > threshold, F.lit("side")).otherwise(F.lit("main"))
    return readings.select("seq", "sensor_id", "vc", out.alias("output"))


def write_split_outputs(tagged: DataFrame, root: str) -> DataFrame:
    """Write both outputs in one pass, one folder per output (``output=main``, ``output=side``)."""
    return write_tagged(tagged, "output", root)


def split_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings above level 5 to the side output, the rest to the main one."""
    return write_split_outputs(split_outputs_from(_readings(spark, data_dir)), scratch_dir(spark, "split_outputs"))


SPLIT_OUTPUTS_SQL = """
SELECT seq, sensor_id, vc, CASE WHEN vc > 5 THEN 'side' ELSE 'main' END AS output FROM sensor_readings
"""

SQL_OVER_VIEW_QUERY = "SELECT seq, sensor_id, ts, vc FROM {view} WHERE sensor_id = :sensor"


def sql_over_view_from(readings: DataFrame, view: str = "readings", sensor_id: str = "ws-900-00002") -> DataFrame:
    """Register the readings as a temporary view and query it by name with SQL text."""
    readings.createOrReplaceTempView(view)
    return readings.sparkSession.sql(SQL_OVER_VIEW_QUERY.format(view=view), args={"sensor": sensor_id})


def sql_over_frame(readings: DataFrame, sensor_id: str = "ws-900-00002") -> DataFrame:
    """The same SQL over the DataFrame object itself, without a registered name."""
    return readings.sparkSession.sql(
        "SELECT seq, sensor_id, ts, vc FROM {r} WHERE sensor_id = {sensor}", r=readings, sensor=sensor_id
    )


def sql_over_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL over the readings registered as a view: sensor ws-900-00002."""
    return sql_over_view_from(_readings(spark, data_dir))


SQL_OVER_VIEW_SQL = "SELECT seq, sensor_id, ts, vc FROM sensor_readings WHERE sensor_id = 'ws-900-00002'"


def partition_by_key_from(readings: DataFrame, partitions: int = 8) -> DataFrame:
    """Hash-partition by sensor so all readings of a sensor share one partition."""
    moved = readings.select("seq", "sensor_id", "vc").repartition(partitions, "sensor_id")
    return moved.withColumn("part", F.spark_partition_id())


def partition_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings redistributed by sensor over 8 partitions, with the partition of each."""
    return partition_by_key_from(_readings(spark, data_dir))


def rebalance_rows_from(readings: DataFrame, partitions: int = 8) -> DataFrame:
    """Deterministic round-robin: the n-th reading in seq order goes to part n mod ``partitions``.

    The position comes from a global running count, so part sizes differ by
    at most one whatever the key skew, and a retried task computes the same
    part for every row.  Each part is one partition of the result.
    """
    ranked = global_running(readings.select("seq", "sensor_id", "vc"), ["seq"], F.lit(1).cast("long"), "pos")
    parted = ranked.select("seq", "sensor_id", "vc", F.pmod(F.col("pos") - 1, F.lit(partitions)).cast("int").alias("part"))
    return parted.repartitionById(partitions, "part")


def rebalance_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings spread evenly over 8 parts, regardless of key."""
    return rebalance_rows_from(_readings(spark, data_dir))


# --- text lines --------------------------------------------------------------

def parse_sensor_lines(lines: DataFrame) -> DataFrame:
    """Parse ``sensor_id,ts,vc`` lines; adds ``sensor_id``, ``ts``, ``vc`` and ``valid``.

    A line is valid when it has exactly three comma-separated fields, a
    non-empty id, and integer ``ts`` (64-bit) and ``vc`` (32-bit) written
    with ASCII digits and an optional minus, untrimmed.
    """
    parts = F.split(F.col("line"), ",", -1)
    ts = strict_long(F.get(parts, 1))
    vc = strict_int(F.get(parts, 2))
    valid = (F.size(parts) == 3) & (F.get(parts, 0) != "") & ts.isNotNull() & vc.isNotNull()
    return lines.select(
        "seq", "line", F.get(parts, 0).alias("sensor_id"), ts.alias("ts"), vc.alias("vc"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def sensor_line_ingest_outputs(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed readings from valid lines, and rejected lines (seq, raw line)."""
    parsed = parse_sensor_lines(lines)
    good = parsed.where("valid").select("seq", "sensor_id", "ts", "vc")
    bad = parsed.where(~F.col("valid")).select("seq", "line")
    return good, bad


def write_sensor_line_ingest(lines: DataFrame, root: str) -> dict[str, DataFrame]:
    """Write typed readings to ``<root>/output=readings`` and rejected lines to ``<root>/output=rejects``, parsed once."""
    tagged = parse_sensor_lines(lines).withColumn("output", F.when(F.col("valid"), "readings").otherwise("rejects"))
    return write_split(tagged, "output", {"readings": ["seq", "sensor_id", "ts", "vc"], "rejects": ["seq", "line"]}, root)


def sensor_line_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings parsed from raw sensor lines; malformed lines go to a reject output."""
    lines = read_table(spark, data_dir, "sensor_lines")
    return write_sensor_line_ingest(lines, scratch_dir(spark, "sensor_line_ingest"))["readings"]


PARSED_LINES_SQL = """
WITH p AS (SELECT seq, string_split(line, ',') AS f FROM sensor_lines)
SELECT seq, f[1] AS sensor_id, CAST(f[2] AS BIGINT) AS ts, CAST(f[3] AS INTEGER) AS vc FROM p
WHERE len(f) = 3 AND f[1] <> ''
  AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
"""

SENSOR_LINE_INGEST_SQL = PARSED_LINES_SQL


def topic_etl_filter_from(messages: DataFrame, sensor_id: str = WATCHED_SENSOR) -> DataFrame:
    """Keep one sensor's valid CSV messages and re-encode them as plain ``id,ts,vc`` text."""
    parsed = parse_sensor_lines(messages).where(F.col("valid") & (F.col("sensor_id") == F.lit(sensor_id)))
    return parsed.select(
        "seq", F.concat_ws(",", "sensor_id", F.col("ts").cast("string"), F.col("vc").cast("string")).alias("value")
    )


def topic_etl_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic-to-topic ETL over the sensor lines: one sensor's messages, re-published as CSV."""
    return topic_etl_filter_from(read_table(spark, data_dir, "sensor_lines"))


TOPIC_ETL_FILTER_SQL = (
    "SELECT seq, sensor_id || ',' || CAST(ts AS VARCHAR) || ',' || CAST(vc AS VARCHAR) AS value FROM ("
    + PARSED_LINES_SQL
    + ") WHERE sensor_id = 'ws-900-00001'"
)


# --- combining feeds -------------------------------------------------------

def union_all_from(readings: DataFrame, lines: DataFrame, high_level: int = 900) -> DataFrame:
    """Three feeds of one type in one stream, duplicates kept."""
    cols = ["seq", "sensor_id", "ts", "vc"]
    feeds = [
        readings.select(*cols),
        sensor_line_ingest_outputs(lines)[0].select(*cols),
        readings.where(F.col("vc") > high_level).select(*cols),
    ]
    out = feeds[0]
    for f in feeds[1:]:
        out = out.unionByName(f)
    return out


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union of all readings, parsed sensor lines and high readings again."""
    return union_all_from(_readings(spark, data_dir), read_table(spark, data_dir, "sensor_lines"))


UNION_ALL_SQL = (
    "SELECT seq, sensor_id, ts, vc FROM sensor_readings UNION ALL ("
    + PARSED_LINES_SQL
    + ") UNION ALL SELECT seq, sensor_id, ts, vc FROM sensor_readings WHERE vc > 900"
)


def connect_co_map_from(readings: DataFrame, logins: DataFrame) -> DataFrame:
    """Two differently typed streams mapped to one stream of tagged text values."""
    a = readings.select(F.lit("reading").alias("side"), "seq", F.col("vc").cast("string").alias("value"))
    b = logins.select(F.lit("login").alias("side"), "seq", F.col("event_type").alias("value"))
    return a.unionByName(b)


def connect_co_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and logins combined into one stream of tagged text values."""
    return connect_co_map_from(_readings(spark, data_dir), read_table(spark, data_dir, "login_events"))


CONNECT_CO_MAP_SQL = """
SELECT 'reading' AS side, seq, CAST(vc AS VARCHAR) AS value FROM sensor_readings
UNION ALL SELECT 'login' AS side, seq, event_type AS value FROM login_events
"""


# --- control stream ----------------------------------------------------------

def broadcast_switch_from(readings: DataFrame, controls: DataFrame) -> DataFrame:
    """Route each reading by the latest control issued at or before its arrival.

    Branch ``'1'`` or ``'2'`` when the control's switch is exactly that
    text, ``'other'`` for any other value and before the first control.
    """
    joined = asof_join(
        readings.select("seq", "sensor_id", "arrival_ms"),
        controls.select("control_id", "issued_ms", "switch"),
        "arrival_ms", "issued_ms", "control_id",
    )
    branch = F.when(F.col("switch").isin("1", "2"), F.col("switch")).otherwise(F.lit("other"))
    return joined.select("seq", "sensor_id", branch.alias("branch"), "control_id")


def broadcast_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch of every reading chosen by the control stream."""
    return broadcast_switch_from(_readings(spark, data_dir), read_table(spark, data_dir, "switch_controls"))


BROADCAST_SWITCH_SQL = """
WITH c AS (SELECT control_id, issued_ms, switch, lead(issued_ms) OVER (ORDER BY issued_ms, control_id) AS to_ms
           FROM switch_controls)
SELECT r.seq, r.sensor_id, CASE WHEN c.switch IN ('1', '2') THEN c.switch ELSE 'other' END AS branch, c.control_id
FROM sensor_readings r LEFT JOIN c
  ON r.arrival_ms >= c.issued_ms AND (c.to_ms IS NULL OR r.arrival_ms < c.to_ms)
"""


# --- per-task lifecycle ------------------------------------------------------

class _TaskResource:
    """A per-task resource opened once before the first row and closed after the last."""

    def __init__(self) -> None:
        self.open = True
        self.rows = 0

    def close(self) -> None:
        self.open = False


def _square_batches(batches):
    import pandas as pd

    resource = _TaskResource()
    try:
        for pdf in batches:
            vc = pdf["vc"].astype("Int64")
            resource.rows += len(pdf)
            yield pd.DataFrame({"seq": pdf["seq"], "vc_sq": vc * vc})
    finally:
        resource.close()


def map_with_lifecycle_from(readings: DataFrame) -> DataFrame:
    """Square of the level per reading, from a map that sets up and tears down once per task."""
    return readings.select("seq", "vc").mapInPandas(_square_batches, "seq long, vc_sq long")


def map_with_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row map with per-task set-up and tear-down: the level squared (64-bit)."""
    return map_with_lifecycle_from(_readings(spark, data_dir))


MAP_WITH_LIFECYCLE_SQL = "SELECT seq, CAST(vc AS BIGINT) * vc AS vc_sq FROM sensor_readings"
