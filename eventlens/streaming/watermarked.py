"""Streams with per-event watermarks, each result emitted once when final.

A row meets the watermark of all rows that arrived before it: ``M``, the
highest event time among earlier arrivals (any key).  Within a
micro-batch ``M`` is a global running maximum in arrival order; across
micro-batches the frontier (highest event time so far) is carried in a
small file per epoch.  Rows the job keeps are stored per epoch; after every
epoch the job recomputes its results over the recent kept rows (a bounded
time horizon) with the batch operators and emits those that became final
in this epoch -- no later row can change them any more.  When the input
ends, ``finish`` emits every result still pending.

Outputs of epoch ``n`` go to ``<work>/out/epoch=n`` (``epoch=final`` for
the end), replaced as a whole if the epoch is replayed, so a restart
neither loses nor repeats results.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eventlens.functions import floor_div
from eventlens.operators.prefix import global_running
from eventlens.streaming.epochs import EpochState


@dataclass
class WatermarkedJob:
    """What a per-event-watermark stream keeps and computes.

    * ``advances``: rows that move event time (others neither count nor move it);
    * ``keep(rows)``: rows (with ``prior_max``) stored for the results;
    * ``results(kept)``: batch results, with a ``_final`` column giving the
      frontier at which each result row can no longer change;
    * ``horizon``: how far before the old frontier the results need rows;
    * ``folder_span``: kept rows are stored in folders of this much event
      time (in the time column's unit), so reads skip old folders;
    * ``output_tag``: a result column whose values name separate output
      destinations (for example a main and a side output);
    * ``rejects(rows)``: rows (with ``prior_max``) set apart as they arrive;
    * ``on_arrival``: kept rows carry the epoch they came in as ``_epoch``, and
      result rows have one too: null to be emitted when final, or the epoch
      of the row that caused them, to be emitted in that epoch.
    """

    order_col: str
    time_col: str
    keep: Callable[[DataFrame], DataFrame]
    kept_schema: StructType
    results: Callable[[DataFrame], DataFrame]
    result_schema: StructType
    horizon: int
    advances: Column | None = None
    folder_span: int = 86_400
    output_tag: str | None = None
    rejects: Callable[[DataFrame], DataFrame] | None = None
    on_arrival: bool = False

    @property
    def folder_width(self) -> int:
        """Time span of one kept-rows folder: coarse, and never narrower than the horizon."""
        return max(self.folder_span, self.horizon)


def _with_prior_max(batch: DataFrame, job: WatermarkedJob, carried: int | None) -> DataFrame:
    inner = global_running(batch, [job.order_col], F.col(job.time_col), "_m_in", how="max", inclusive=False)
    prior = F.greatest(F.lit(carried).cast("long"), F.col("_m_in")) if carried is not None else F.col("_m_in")
    return inner.withColumn("prior_max", prior).drop("_m_in")


def _out_schema(job: WatermarkedJob) -> StructType:
    return StructType([*job.result_schema.fields, StructField("_final", LongType())])


def _emit(state: EpochState, job: WatermarkedJob, old: int | None, new: int | None, epoch) -> None:
    arrived = [StructField("_epoch", LongType())] if job.on_arrival else []
    kept = state.read("kept", StructType([*job.kept_schema.fields, *arrived, StructField("_tb", LongType())]))
    if old is not None:
        lo = old - job.horizon
        # The time-bucket folder filter skips old kept rows without opening them.
        kept = kept.where((F.col("_tb") >= F.lit(lo // job.folder_width)) & (F.col(job.time_col) >= F.lit(lo)))
    res = job.results(kept.drop("_tb"))
    ready = F.lit(True) if new is None else (F.col("_final") <= F.lit(new))
    fresh = F.lit(True) if old is None else (F.col("_final") > F.lit(old))
    due = ready & fresh
    if job.on_arrival:
        due = F.when(F.col("_epoch").isNull(), due).otherwise(F.col("_epoch").cast("string") == str(epoch))
    state.write(res.where(due).drop("_epoch"), "out", epoch, partition_by=job.output_tag)


def process_epoch(batch: DataFrame, epoch: int, work_dir: str, job: WatermarkedJob) -> None:
    """Handle one micro-batch: annotate, keep, advance the frontier, emit what became final."""
    spark = batch.sparkSession
    state = EpochState(spark, work_dir)
    carried = state.frontier_before(epoch)
    # The micro-batch is read for its bounds, its running maximum and its
    # kept rows; cache it once instead of reading the source three times.
    moving = (batch if job.advances is None else batch.where(job.advances)).persist()
    try:
        annotated = _with_prior_max(moving, job, carried)
        kept = job.keep(annotated).withColumn("_tb", floor_div(job.time_col, job.folder_width))
        if job.on_arrival:
            kept = kept.withColumn("_epoch", F.lit(epoch).cast("long"))
        if job.rejects:
            state.write(job.rejects(annotated), "rejects", epoch)
        state.write(kept, "kept", epoch, partition_by="_tb")
        top = moving.agg(F.max(job.time_col)).first()[0]
    finally:
        moving.unpersist()
    frontier = top if carried is None else (carried if top is None else max(carried, top))
    if frontier is not None:
        _emit(state, job, carried, frontier, epoch)
    state.save_frontier(epoch, frontier)


def run_watermarked(stream: DataFrame, work_dir: str, job: WatermarkedJob, available_now: bool = True):
    """Run ``job`` over a streaming DataFrame until the available input is consumed.

    Progress (source offsets) is checkpointed under ``work_dir``; calling
    again after a stop resumes where the last run ended.
    """
    writer = stream.writeStream.foreachBatch(lambda df, epoch: process_epoch(df, epoch, work_dir, job)).option(
        "checkpointLocation", f"{work_dir}/checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def finish(spark: SparkSession, work_dir: str, job: WatermarkedJob) -> None:
    """End of input: every result still pending becomes final and is emitted once."""
    state = EpochState(spark, work_dir)
    last = state.frontier_before(1 << 62)
    _emit(state, job, last, None, "final")


def results(spark: SparkSession, work_dir: str, job: WatermarkedJob) -> DataFrame:
    """Everything the job emitted, over all epochs and output destinations."""
    out = EpochState(spark, work_dir).read("out", _out_schema(job))
    return out.select(*[f.name for f in job.result_schema.fields])
