"""User-defined scalar, table and aggregate functions, registered by name for SQL.

Each is also callable directly from the DataFrame API.  Built-in twins
(``char_length``, ``explode(split(...))``, ``avg``) are faster; these
show how user code plugs into both APIs.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udtf, pandas_udf, udtf
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from eventlens.sources import read_table


@pandas_udf(IntegerType())
def id_length(ids: pd.Series) -> pd.Series:
    """Number of Unicode code points of each text (blanks included)."""
    return ids.str.len().astype("Int32")


def register_id_length(spark: SparkSession, name: str = "id_len") -> None:
    spark.udf.register(name, id_length)


SCALAR_UDF_QUERY = "SELECT seq, sensor_id, id_len(sensor_id) AS id_len FROM {readings}"


def scalar_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of the sensor id by a registered scalar function called from SQL."""
    register_id_length(spark)
    return spark.sql(SCALAR_UDF_QUERY, readings=read_table(spark, data_dir, "sensor_readings"))


def scalar_udf_direct(readings: DataFrame) -> DataFrame:
    """The same function called directly on a column."""
    return readings.select("seq", "sensor_id", id_length("sensor_id").alias("id_len"))


SCALAR_UDF_SQL = "SELECT seq, sensor_id, CAST(length(sensor_id) AS INTEGER) AS id_len FROM sensor_readings"


# Row-at-a-time UDTFs exchange pickled rows; Arrow conversion per call
# costs more than it saves for a handful of short output rows.
@udtf(returnType=StructType([StructField("pos", IntegerType()), StructField("piece", StringType())]), useArrow=False)
class IdPieces:
    """Cut a sensor id at every '-': trailing empty pieces dropped, inner ones kept.

    ``SELECT r.seq, p.pos, p.piece FROM readings r, LATERAL id_pieces(r.sensor_id) p``
    """

    def eval(self, sensor_id: str):
        if sensor_id is None:
            return
        text = sensor_id.rstrip("-")
        if not text:
            return
        for i, piece in enumerate(text.split("-"), start=1):
            yield i, piece


def register_id_pieces(spark: SparkSession, name: str = "id_pieces") -> None:
    spark.udtf.register(name, IdPieces)


@arrow_udtf(
    returnType=StructType(
        [StructField("seq", LongType()), StructField("pos", IntegerType()), StructField("piece", StringType())]
    )
)
class IdPiecesBatch:
    """Vectorized form over a table argument: whole Arrow batches of (seq, sensor_id) in, pieces out.

    ``SELECT * FROM id_pieces_batch(TABLE(SELECT seq, sensor_id FROM readings))``
    """

    def eval(self, batch):
        import pyarrow as pa

        seqs, ids = batch.column("seq").to_pylist(), batch.column("sensor_id").to_pylist()
        out_seq, out_pos, out_piece = [], [], []
        for seq, sensor_id in zip(seqs, ids):
            text = (sensor_id or "").rstrip("-")
            if text:
                for i, piece in enumerate(text.split("-"), start=1):
                    out_seq.append(seq)
                    out_pos.append(i)
                    out_piece.append(piece)
        yield pa.table(
            {"seq": pa.array(out_seq, pa.int64()), "pos": pa.array(out_pos, pa.int32()), "piece": pa.array(out_piece, pa.string())}
        )


def register_id_pieces_batch(spark: SparkSession, name: str = "id_pieces_batch") -> None:
    spark.udtf.register(name, IdPiecesBatch)


TABLE_UDF_BATCH_QUERY = "SELECT seq, pos, piece FROM id_pieces_batch(TABLE(SELECT seq, sensor_id FROM {readings}))"


def table_udf_lateral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with the pieces of its sensor id, cut by a registered table function that takes whole batches."""
    register_id_pieces_batch(spark)
    return spark.sql(TABLE_UDF_BATCH_QUERY, readings=read_table(spark, data_dir, "sensor_readings"))


def id_pieces_builtin(readings: DataFrame) -> DataFrame:
    """Built-in twin of the table function: JVM-side split and explode."""
    from eventlens.functions import split_keep_inner

    return readings.select("seq", F.posexplode(split_keep_inner("sensor_id", "-")).alias("p", "piece")).select(
        "seq", (F.col("p") + 1).cast("int").alias("pos"), "piece"
    )


TABLE_UDF_LATERAL_SQL = """
WITH p AS (SELECT seq, string_split(rtrim(sensor_id, '-'), '-') AS parts FROM sensor_readings WHERE rtrim(sensor_id, '-') <> '')
SELECT seq, CAST(i AS INTEGER) AS pos, parts[i] AS piece FROM (SELECT seq, parts, unnest(range(1, len(parts) + 1)) AS i FROM p)
"""


@pandas_udf(DoubleType())
def mean_of_partials(sums: pd.Series, counts: pd.Series) -> float:
    """Merge (sum, count) accumulators and finish with sum / count; null when the count is 0."""
    total = int(sums.dropna().astype("int64").sum())
    n = int(counts.fillna(0).astype("int64").sum())
    return total / n if n else None


def register_mean(spark: SparkSession, name: str = "vc_mean") -> None:
    spark.udf.register(name, mean_of_partials)


AGGREGATE_UDF_QUERY = """
WITH partial AS (
  SELECT sensor_id, sum(CAST(vc AS BIGINT)) AS s, count(vc) AS n
  FROM {readings} GROUP BY sensor_id, pmod(xxhash64(seq), 64))
SELECT sensor_id, vc_mean(s, n) AS vc_avg FROM partial GROUP BY sensor_id
"""


def aggregate_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean level per sensor from a registered aggregate with a (sum, count) accumulator.

    The accumulate step runs as built-in partial sums per (sensor, slice of
    rows); the registered aggregate merges those accumulators and finishes,
    so no Python worker ever holds all readings of a sensor.
    """
    register_mean(spark)
    return spark.sql(AGGREGATE_UDF_QUERY, readings=read_table(spark, data_dir, "sensor_readings"))


AGGREGATE_UDF_SQL = """
SELECT sensor_id, CAST(sum(vc) AS DOUBLE) / NULLIF(count(vc), 0) AS vc_avg FROM sensor_readings GROUP BY sensor_id
"""
