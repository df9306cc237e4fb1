"""Per-event-watermark streaming jobs: hot items, hourly views and visitors, sensor windows, login bursts, order watch.

Each factory returns a ``WatermarkedJob`` for ``run_watermarked``.  Their
results equal the batch jobs over the rows that were not dropped as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from eventlens.functions import floor_div, millis_to_timestamp, seconds_to_timestamp
from eventlens.operators.running import Running, keyed_running
from eventlens.operators.topk import top_k
from eventlens.plans.logins import login_failure_bursts_from
from eventlens.plans.orders import order_timeouts_from
from eventlens.plans.sensors import over_time_range_from
from eventlens.sources.schemas import LOGIN_EVENTS, ORDER_EVENTS
from eventlens.streaming.watermarked import WatermarkedJob


def _fields(*pairs) -> StructType:
    return StructType([StructField(n, t) for n, t in pairs])


def hot_items_job(size: int = 3600, slide: int = 300, k: int = 3, delay: int = 5) -> WatermarkedJob:
    """Top ``k`` viewed items per sliding window; every row moves event time (watermark before the filter).

    A page view counts in a window ending at ``e`` unless an earlier
    arrival had event time ``>= e + delay``.  Views are reduced per (slice,
    item, first window still open to them) before the fan-out to windows.
    """
    span = size // slide

    def keep(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("behavior") == "pv").select("log_pos", "item_id", "ts", "prior_max")

    def results(kept: DataFrame) -> DataFrame:
        s = floor_div("ts", slide)
        first_open = F.when(F.col("prior_max").isNull(), s + 1).otherwise(
            F.greatest(s + 1, floor_div(F.col("prior_max") - F.lit(delay), slide) + 1)
        )
        parts = kept.groupBy(s.alias("s"), "item_id", first_open.alias("j0")).agg(F.count(F.lit(1)).alias("n"))
        fanned = parts.where(F.col("j0") <= F.col("s") + span).select(
            "item_id", "n", F.explode(F.sequence(F.col("j0"), F.col("s") + span)).alias("j")
        )
        counts = fanned.groupBy("j", "item_id").agg(F.sum("n").cast("long").alias("cnt"))
        ranked = top_k(counts, ["j"], [F.col("cnt").desc(), F.col("item_id").asc()], k)
        end = F.col("j") * F.lit(slide)
        return ranked.select(
            seconds_to_timestamp(end).alias("window_end"), "item_id", "cnt", "rnk", (end + F.lit(delay)).alias("_final")
        )

    return WatermarkedJob(
        order_col="log_pos", time_col="ts", keep=keep,
        kept_schema=_fields(("log_pos", LongType()), ("item_id", LongType()), ("ts", LongType()), ("prior_max", LongType())),
        results=results,
        result_schema=_fields(("window_end", TimestampType()), ("item_id", LongType()), ("cnt", LongType()), ("rnk", IntegerType())),
        horizon=size + delay,
    )


def hourly_unique_visitors_job(delay: int = 5, hour: int = 3600) -> WatermarkedJob:
    """Exact distinct visitors per hour; only page views move event time (watermark after the filter)."""

    def keep(rows: DataFrame) -> DataFrame:
        end = (floor_div("ts", hour) + 1) * F.lit(hour)
        ok = F.col("prior_max").isNull() | (F.col("prior_max") < end + F.lit(delay))
        return rows.where(ok).select("log_pos", "user_id", "ts")

    def results(kept: DataFrame) -> DataFrame:
        per = kept.groupBy(floor_div("ts", hour).alias("h")).agg(F.count_distinct("user_id").alias("uv_count"))
        return per.select(
            seconds_to_timestamp(F.col("h") * F.lit(hour)).alias("window_start"),
            seconds_to_timestamp((F.col("h") + 1) * F.lit(hour)).alias("window_end"),
            "uv_count", ((F.col("h") + 1) * F.lit(hour) + F.lit(delay)).alias("_final"),
        )

    return WatermarkedJob(
        order_col="log_pos", time_col="ts", keep=keep,
        kept_schema=_fields(("log_pos", LongType()), ("user_id", LongType()), ("ts", LongType())),
        results=results,
        result_schema=_fields(("window_start", TimestampType()), ("window_end", TimestampType()), ("uv_count", LongType())),
        horizon=hour + delay,
        advances=F.col("behavior") == "pv",
    )


def _not_late(delay: int):
    def keep(rows: DataFrame) -> DataFrame:
        ok = F.col("prior_max").isNull() | (F.col("prior_max") - F.col("event_time") <= delay)
        return rows.where(ok).drop("prior_max")

    return keep


def login_failure_bursts_job(gap: int = 2, delay: int = 20) -> WatermarkedJob:
    """Failure bursts over logins; rows more than ``delay`` behind the frontier are dropped."""

    def results(kept: DataFrame) -> DataFrame:
        out = login_failure_bursts_from(kept, gap)
        return out.withColumn("_final", F.col("start_time") + F.lit(gap + delay))

    return WatermarkedJob(
        order_col="seq", time_col="event_time", keep=_not_late(delay), kept_schema=LOGIN_EVENTS,
        results=results,
        result_schema=_fields(
            ("user_id", LongType()), ("start_seq", LongType()), ("end_seq", LongType()), ("fail_count", IntegerType()),
            ("start_time", LongType()), ("end_time", LongType()),
        ),
        horizon=gap + delay,
    )


def order_timeouts_job(limit: int = 900, delay: int = 2) -> WatermarkedJob:
    """Order payment watch; rows more than ``delay`` behind the frontier are dropped.

    A row exactly ``delay`` behind the frontier still counts, so a paid create
    is final once its payment is further behind than that, and any create once
    its whole payment window is.  Paid orders and
    timed-out creates go to separate destinations (``status=paid`` and the
    side output ``status=timeout``).
    """

    def results(kept: DataFrame) -> DataFrame:
        out = order_timeouts_from(kept, limit)
        final = F.when(F.col("status") == "paid", F.col("pay_time") + F.lit(delay + 1)).otherwise(
            F.col("create_time") + F.lit(limit + delay + 1)
        )
        return out.withColumn("_final", final)

    return WatermarkedJob(
        order_col="seq", time_col="event_time", keep=_not_late(delay), kept_schema=ORDER_EVENTS,
        results=results,
        result_schema=_fields(
            ("order_id", LongType()), ("create_seq", LongType()), ("create_time", LongType()), ("status", StringType()),
            ("pay_seq", LongType()), ("pay_time", LongType()),
        ),
        horizon=limit + delay + 1,
        output_tag="status",
    )


def hourly_page_views_job(delay: int = 5, hour: int = 3600) -> WatermarkedJob:
    """Page views per hour; only page views move event time (watermark after the filter)."""

    def keep(rows: DataFrame) -> DataFrame:
        end = (floor_div("ts", hour) + 1) * F.lit(hour)
        ok = F.col("prior_max").isNull() | (F.col("prior_max") < end + F.lit(delay))
        return rows.where(ok).select("log_pos", "ts")

    def results(kept: DataFrame) -> DataFrame:
        per = kept.groupBy(floor_div("ts", hour).alias("h")).agg(F.count(F.lit(1)).alias("pv_count"))
        return per.select(
            seconds_to_timestamp(F.col("h") * F.lit(hour)).alias("window_start"),
            seconds_to_timestamp((F.col("h") + 1) * F.lit(hour)).alias("window_end"),
            "pv_count", ((F.col("h") + 1) * F.lit(hour) + F.lit(delay)).alias("_final"),
        )

    return WatermarkedJob(
        order_col="log_pos", time_col="ts", keep=keep,
        kept_schema=_fields(("log_pos", LongType()), ("ts", LongType())),
        results=results,
        result_schema=_fields(("window_start", TimestampType()), ("window_end", TimestampType()), ("pv_count", LongType())),
        horizon=hour + delay,
        advances=F.col("behavior") == "pv",
    )


def event_tumbling_job(size: int = 5000, delay: int = 3000) -> WatermarkedJob:
    """Readings per sensor and event-time window of ``size`` ms with a ``delay`` ms watermark.

    A reading counts in its window (end ``e``) unless an earlier arrival of
    any sensor had event time ``>= e + delay``.
    """

    def keep(rows: DataFrame) -> DataFrame:
        end = floor_div("ts", size) * F.lit(size) + F.lit(size)
        ok = F.col("prior_max").isNull() | (F.col("prior_max") < end + F.lit(delay))
        return rows.where(ok).select("seq", "sensor_id", "ts")

    def results(kept: DataFrame) -> DataFrame:
        per = kept.groupBy("sensor_id", (floor_div("ts", size) * F.lit(size)).alias("ws")).agg(
            F.count(F.lit(1)).alias("cnt")
        )
        return per.select(
            "sensor_id", millis_to_timestamp("ws").alias("window_start"),
            millis_to_timestamp(F.col("ws") + F.lit(size)).alias("window_end"), "cnt",
            (F.col("ws") + F.lit(size + delay)).alias("_final"),
        )

    return WatermarkedJob(
        order_col="seq", time_col="ts", keep=keep,
        kept_schema=_fields(("seq", LongType()), ("sensor_id", StringType()), ("ts", LongType())),
        results=results,
        result_schema=_fields(
            ("sensor_id", StringType()), ("window_start", TimestampType()), ("window_end", TimestampType()),
            ("cnt", LongType()),
        ),
        horizon=size + delay,
        folder_span=86_400_000,
    )


def allowed_lateness_job(size: int = 5000, delay: int = 3000, lateness: int = 3000) -> WatermarkedJob:
    """Window counts that fire on time, and once more for each late reading that is still accepted.

    The on-time count is emitted when the watermark passes the window.  A late
    reading's firing is settled by the readings before it, so it is emitted in
    the micro-batch that brings the reading.  Readings that come later than
    that are set apart.
    """
    start = floor_div("ts", size) * F.lit(size)
    lag = F.coalesce(F.col("prior_max") - start - F.lit(size), F.lit(-1))

    def keep(rows: DataFrame) -> DataFrame:
        return rows.where(lag < delay + lateness).select("seq", "sensor_id", "ts", (lag >= delay).alias("late"))

    def too_late(rows: DataFrame) -> DataFrame:
        return rows.where(lag >= delay + lateness).select("seq", "sensor_id", "ts", millis_to_timestamp(start).alias("window_start"))

    def results(kept: DataFrame) -> DataFrame:
        rows = kept.withColumn("ws", start)
        on_time = rows.where(~F.col("late")).groupBy("sensor_id", "ws").agg(F.count(F.lit(1)).alias("cnt"))
        late = keyed_running(rows.where("late"), ["sensor_id", "ws"], ["seq"], [Running("n_late", "count", F.lit(1))])
        again = late.join(on_time, ["sensor_id", "ws"], "left").select(
            "sensor_id", "ws", (F.col("n_late") + F.when(F.col("cnt").isNull(), 0).otherwise(1)).alias("firing"),
            (F.col("n_late") + F.coalesce("cnt", F.lit(0))).alias("cnt"), F.col("seq").alias("late_seq"), "_epoch",
        )
        first = on_time.withColumns({"firing": F.lit(1).cast("long"), "late_seq": F.lit(None).cast("long"), "_epoch": F.lit(None).cast("long")})
        return first.unionByName(again).select(
            "sensor_id", millis_to_timestamp("ws").alias("window_start"), millis_to_timestamp(F.col("ws") + F.lit(size)).alias("window_end"),
            "firing", "cnt", "late_seq", (F.col("ws") + F.lit(size + delay)).alias("_final"), "_epoch",
        )

    return WatermarkedJob(
        order_col="seq", time_col="ts", keep=keep, rejects=too_late, on_arrival=True,
        kept_schema=_fields(("seq", LongType()), ("sensor_id", StringType()), ("ts", LongType()), ("late", BooleanType())),
        results=results,
        result_schema=_fields(
            ("sensor_id", StringType()), ("window_start", TimestampType()), ("window_end", TimestampType()),
            ("firing", LongType()), ("cnt", LongType()), ("late_seq", LongType()),
        ),
        horizon=size + delay + lateness,
        folder_span=86_400_000,
    )


def over_time_range_job(span: int = 3000, delay: int = 3000) -> WatermarkedJob:
    """Each reading's sum of levels over the ``span`` ms before it, emitted once no earlier reading can come.

    Readings more than ``delay`` ms behind the highest event time are late: they count in no sum.
    """

    def keep(rows: DataFrame) -> DataFrame:
        on_time = F.col("prior_max").isNull() | (F.col("prior_max") - F.col("ts") <= delay)
        return rows.where(on_time).select("seq", "sensor_id", "ts", "vc")

    def results(kept: DataFrame) -> DataFrame:
        return over_time_range_from(kept, span).withColumn("_final", F.col("ts") + F.lit(delay + 1))

    return WatermarkedJob(
        order_col="seq", time_col="ts", keep=keep,
        kept_schema=_fields(("seq", LongType()), ("sensor_id", StringType()), ("ts", LongType()), ("vc", IntegerType())),
        results=results,
        result_schema=_fields(("seq", LongType()), ("sensor_id", StringType()), ("ts", LongType()), ("vc_sum", LongType())),
        horizon=span + delay + 1,
        folder_span=86_400_000,
    )
