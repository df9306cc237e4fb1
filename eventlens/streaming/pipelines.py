"""Stateless and whole-stream streaming jobs: topic ETL, side outputs, distinct visitors.

Each micro-batch writes into folders named by its epoch, replacing a
failed earlier attempt, so a replayed batch leaves the same output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.plans.readings import parse_sensor_lines, split_outputs_from
from eventlens.streaming.epochs import EpochState, path_exists


def _run(stream: DataFrame, checkpoint: str, handle, output_mode: str = "append") -> None:
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def run_topic_etl(messages: DataFrame, work_dir: str, sensor_id: str) -> None:
    """Keep one sensor's valid CSV messages, re-encode them, publish per epoch; count skipped ones.

    ``messages`` carries the arrival position as ``key`` and the CSV line
    as ``value``.  Kept messages go to ``<work>/out``, per-epoch counts of
    skipped (invalid or other-sensor) messages to ``<work>/skipped``.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        state = EpochState(batch.sparkSession, work_dir)
        lines = batch.select(F.col("key").cast("long").alias("seq"), F.col("value").alias("line"))
        parsed = parse_sensor_lines(lines).persist()
        kept = parsed.where(F.col("valid") & (F.col("sensor_id") == F.lit(sensor_id)))
        out = kept.select(
            "seq",
            F.concat_ws(",", "sensor_id", F.col("ts").cast("string"), F.col("vc").cast("string")).alias("value"),
        )
        state.write(out, "out", epoch)
        skipped = parsed.agg(
            F.sum(F.when(~F.col("valid"), 1).otherwise(0)).cast("long").alias("invalid"),
            F.sum(F.when(F.col("valid") & (F.col("sensor_id") != F.lit(sensor_id)), 1).otherwise(0)).cast("long").alias("other"),
        )
        state.write(skipped.coalesce(1), "skipped", epoch)
        parsed.unpersist()

    _run(messages, f"{work_dir}/checkpoint", handle)


def run_split_outputs(readings: DataFrame, work_dir: str, threshold: int = 5) -> None:
    """Route each micro-batch's readings to the main and side destinations, one write per batch."""

    def handle(batch: DataFrame, epoch: int) -> None:
        tagged = split_outputs_from(batch, threshold)
        tagged.write.mode("overwrite").partitionBy("output").parquet(f"{work_dir}/outputs/epoch={epoch}")

    _run(readings, f"{work_dir}/checkpoint", handle)


def run_unique_visitors(behavior: DataFrame, work_dir: str) -> None:
    """Distinct page-viewing users over the whole stream; every user seen stays in the state."""
    users = behavior.where(F.col("behavior") == "pv").select("user_id").dropDuplicates(["user_id"])
    counts = users.groupBy().agg(F.count(F.lit(1)).alias("uv_count"))

    def handle(batch: DataFrame, epoch: int) -> None:
        EpochState(batch.sparkSession, work_dir).write(batch.coalesce(1), "counts", epoch)

    _run(counts, f"{work_dir}/checkpoint", handle, output_mode="complete")


def latest_unique_visitors(spark: SparkSession, work_dir: str) -> DataFrame:
    """The count written by the latest micro-batch (0 when no page view was seen)."""
    path = f"{work_dir}/counts"
    if not path_exists(spark, path):
        return spark.createDataFrame([(0,)], "uv_count long")
    latest = spark.read.parquet(path).orderBy(F.col("epoch").desc()).limit(1)
    return latest.select(F.col("uv_count").cast("long"))


def run_broadcast_switch(readings: DataFrame, load_controls, work_dir: str) -> None:
    """Route streaming readings by the control in force at their arrival.

    ``load_controls()`` returns the control table as it stands; it is read
    again for every micro-batch, so controls issued meanwhile take effect
    without restarting the stream.
    """
    from eventlens.plans.readings import broadcast_switch_from

    def handle(batch: DataFrame, epoch: int) -> None:
        routed = broadcast_switch_from(batch, load_controls())
        EpochState(batch.sparkSession, work_dir).write(routed, "out", epoch)

    _run(readings, f"{work_dir}/checkpoint", handle)
