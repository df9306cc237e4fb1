"""Shop click-stream analyses over ``user_behavior``.

A page view is a row whose ``behavior`` is exactly ``'pv'``; spelling
variants (``'PV'``, ``' pv'``) and nulls are other behaviours.  Event time
is ``ts`` in epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions import floor_div, seconds_to_timestamp
from eventlens.operators.prefix import global_running
from eventlens.operators.running import Running, keyed_running
from eventlens.operators.topk import top_k
from eventlens.operators.windows import sliding_sums
from eventlens.session import ensure_utc, scratch_dir
from eventlens.sinks.outputs import write_outputs
from eventlens.sources import read_table

PAGE_VIEW = "pv"
HOUR = 3600


def page_views_of(behavior: DataFrame) -> DataFrame:
    return behavior.where(F.col("behavior") == F.lit(PAGE_VIEW))


# --- hot items -------------------------------------------------------------

def hot_items_from(behavior: DataFrame, size: int = HOUR, slide: int = 300, k: int = 3) -> DataFrame:
    """Top ``k`` items by page views in every sliding window of ``size`` seconds.

    Views are first counted per (item, slide-long slice); each partial count
    then goes to the ``size / slide`` windows holding its slice, so the
    fan-out works on partial counts, never on raw rows.  Ranking keeps the
    local top k per window before the final exchange.
    """
    views = page_views_of(behavior).select("item_id", "ts")
    counts = sliding_sums(views, ["item_id"], "ts", size, slide, {"cnt": F.lit(1).cast("long")})
    ranked = top_k(counts, ["window_start"], [F.col("cnt").desc(), F.col("item_id").asc()], k)
    return ranked.select(
        seconds_to_timestamp(F.col("window_start") + F.lit(size)).alias("window_end"),
        "item_id",
        F.col("cnt").cast("long").alias("cnt"),
        "rnk",
    )


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three viewed items per one-hour window sliding by five minutes."""
    ensure_utc(spark)
    ranking = hot_items_from(read_table(spark, data_dir, "user_behavior"))
    return write_outputs({"ranking": ranking}, scratch_dir(spark, "hot_items"))["ranking"]


HOT_ITEMS_SQL = """
WITH pv AS (SELECT item_id, ts FROM user_behavior WHERE behavior = 'pv'),
w AS (SELECT CAST(floor(ts / 300.0) AS BIGINT) + k AS end_slice, item_id FROM pv, range(1, 13) t(k)),
c AS (SELECT end_slice, item_id, count(*) AS cnt FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY end_slice ORDER BY cnt DESC, item_id) AS rnk FROM c)
SELECT make_timestamp(end_slice * 300 * 1000000) AS window_end, item_id, cnt, CAST(rnk AS INTEGER) AS rnk
FROM r WHERE rnk <= 3
"""


# --- totals ----------------------------------------------------------------

def page_views_from(behavior: DataFrame) -> DataFrame:
    """One row: the number of page views (0 for none)."""
    return page_views_of(behavior).agg(F.count(F.lit(1)).alias("pv_count"))


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total number of page views."""
    return page_views_from(read_table(spark, data_dir, "user_behavior"))


PAGE_VIEWS_SQL = "SELECT count(*) AS pv_count FROM user_behavior WHERE behavior = 'pv'"


def page_views_running_from(behavior: DataFrame) -> DataFrame:
    """After every page view, in arrival order, the page views so far."""
    views = page_views_of(behavior).select("log_pos")
    out = global_running(views, ["log_pos"], F.lit(1).cast("long"), "pv_total")
    return out.select("log_pos", F.col("pv_total").cast("long").alias("pv_total"))


def page_views_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running page-view total after every page view."""
    return page_views_running_from(read_table(spark, data_dir, "user_behavior"))


PAGE_VIEWS_RUNNING_SQL = """
SELECT log_pos, count(*) OVER (ORDER BY log_pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_total
FROM user_behavior WHERE behavior = 'pv'
"""


def unique_visitors_from(behavior: DataFrame) -> DataFrame:
    """One row: the exact number of distinct page-viewing users."""
    return page_views_of(behavior).agg(F.count_distinct("user_id").alias("uv_count"))


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct page-viewing users."""
    return unique_visitors_from(read_table(spark, data_dir, "user_behavior"))


UNIQUE_VISITORS_SQL = "SELECT count(DISTINCT user_id) AS uv_count FROM user_behavior WHERE behavior = 'pv'"


def unique_visitors_running_from(behavior: DataFrame) -> DataFrame:
    """After every page view, in arrival order, the distinct visitors so far.

    The count at position p is the number of users whose first page view is
    at or before p.  First views come from a grouped ``min`` (partial
    aggregation, so a crawler with a huge share of rows costs nothing
    extra); they are merged into the page-view order with weight 1, and a
    global running sum of the weights gives the count at every view.
    """
    views = page_views_of(behavior).select("log_pos", "user_id")
    firsts = views.groupBy("user_id").agg(F.min("log_pos").alias("log_pos"))
    # At equal log_pos the mark (o=0) sorts before the view row (o=1), so a
    # user's first view already counts that user.
    marks = firsts.select("log_pos", F.lit(0).alias("o"), F.lit(1).alias("w")).unionByName(
        views.select("log_pos", F.lit(1).alias("o"), F.lit(0).alias("w"))
    )
    out = global_running(marks, ["log_pos", "o"], F.col("w").cast("long"), "uv_total")
    return out.where(F.col("o") == 1).select("log_pos", F.col("uv_total").cast("long").alias("uv_total"))


def unique_visitors_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running distinct-visitor count after every page view."""
    return unique_visitors_running_from(read_table(spark, data_dir, "user_behavior"))


UNIQUE_VISITORS_RUNNING_SQL = """
WITH pv AS (SELECT log_pos, user_id FROM user_behavior WHERE behavior = 'pv'),
f AS (SELECT log_pos, CASE WHEN log_pos = min(log_pos) OVER (PARTITION BY user_id) THEN 1 ELSE 0 END AS first_view FROM pv)
SELECT log_pos, sum(first_view) OVER (ORDER BY log_pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS uv_total FROM f
"""


# --- hourly ----------------------------------------------------------------

def _hour_bounds(hour: str = "hour") -> list:
    return [
        seconds_to_timestamp(F.col(hour) * F.lit(HOUR)).alias("window_start"),
        seconds_to_timestamp((F.col(hour) + 1) * F.lit(HOUR)).alias("window_end"),
    ]


def hourly_page_views_from(behavior: DataFrame) -> DataFrame:
    """Page views per whole UTC hour."""
    views = page_views_of(behavior)
    per = views.groupBy(floor_div("ts", HOUR).alias("hour")).agg(F.count(F.lit(1)).alias("pv_count"))
    return per.select(*_hour_bounds(), "pv_count")


def hourly_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per one-hour tumbling window."""
    ensure_utc(spark)
    return hourly_page_views_from(read_table(spark, data_dir, "user_behavior"))


HOURLY_PAGE_VIEWS_SQL = """
SELECT make_timestamp(h * 3600 * 1000000) AS window_start, make_timestamp((h + 1) * 3600 * 1000000) AS window_end,
       count(*) AS pv_count
FROM (SELECT CAST(floor(ts / 3600.0) AS BIGINT) AS h FROM user_behavior WHERE behavior = 'pv') GROUP BY h
"""


def hourly_unique_visitors_from(behavior: DataFrame) -> DataFrame:
    """Exact distinct page-viewing users per whole UTC hour.

    ``count(DISTINCT)`` is planned as a grouping on (hour, user) followed by
    a count per hour, so the distinct set is never held by one task.
    """
    views = page_views_of(behavior)
    per = views.groupBy(floor_div("ts", HOUR).alias("hour")).agg(F.count_distinct("user_id").alias("uv_count"))
    return per.select(*_hour_bounds(), "uv_count")


def hourly_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct visitors per one-hour tumbling window."""
    ensure_utc(spark)
    return hourly_unique_visitors_from(read_table(spark, data_dir, "user_behavior"))


HOURLY_UNIQUE_VISITORS_SQL = """
SELECT make_timestamp(h * 3600 * 1000000) AS window_start, make_timestamp((h + 1) * 3600 * 1000000) AS window_end,
       count(DISTINCT user_id) AS uv_count
FROM (SELECT CAST(floor(ts / 3600.0) AS BIGINT) AS h, user_id FROM user_behavior WHERE behavior = 'pv') GROUP BY h
"""


def approx_hourly_unique_visitors_from(behavior: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct visitors per hour with HyperLogLog++ sketches.

    Each task keeps one fixed-size sketch per hour and only sketches are
    shuffled, so memory does not grow with the number of users.  ``rsd``
    0.01 gives a typical relative error near 1 %.
    """
    views = page_views_of(behavior)
    per = views.groupBy(floor_div("ts", HOUR).alias("hour")).agg(
        F.approx_count_distinct("user_id", rsd).alias("uv_estimate")
    )
    return per.select(*_hour_bounds(), F.col("uv_estimate").cast("long").alias("uv_estimate"))


def approx_hourly_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct visitors per UTC hour."""
    ensure_utc(spark)
    return approx_hourly_unique_visitors_from(read_table(spark, data_dir, "user_behavior"))


def purchase_funnel_from(behavior: DataFrame, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Per item, the users who viewed it, then put it in the cart, then bought it.

    Of a user's views of an item only the first matters and of the purchases
    only the last, so the log shrinks to those and the cart rows before
    anything is put in order.  A running count of views tells which cart
    rows come after the first view; a purchase counts if it comes after the
    earliest of these.
    """
    at = F.struct("ts", "log_pos")
    edges = behavior.where(F.col("behavior").isin("pv", "buy")).groupBy("user_id", "item_id", "behavior").agg(
        F.when(F.col("behavior") == "pv", F.min(at)).otherwise(F.max(at)).alias("at")
    )
    carts = behavior.where(F.col("behavior") == "cart").select("user_id", "item_id", "behavior", at.alias("at"))
    steps = edges.unionByName(carts).select("user_id", "item_id", "behavior", "at.*")
    viewed = Running("views", "count", F.when(F.col("behavior") == "pv", 1))
    ordered = keyed_running(steps, ["user_id", "item_id"], ["ts", "log_pos"], [viewed], rows_per_bucket)
    cart = F.min(F.when((F.col("behavior") == "cart") & (F.col("views") > 0), at))
    users = ordered.groupBy("user_id", "item_id").agg(
        F.max(F.col("behavior") == "pv").alias("viewer"), cart.alias("cart"), F.max(F.when(F.col("behavior") == "buy", at)).alias("bought")
    )
    return users.where("viewer").groupBy("item_id").agg(
        F.count(F.lit(1)).alias("viewers"), F.count("cart").alias("carters"), F.count_if(F.col("bought") > F.col("cart")).alias("buyers")
    )


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewers, carters and buyers of every item, each step after the one before."""
    return purchase_funnel_from(read_table(spark, data_dir, "user_behavior"))


PURCHASE_FUNNEL_SQL = """
WITH v AS (SELECT user_id, item_id, min((ts, log_pos)) AS at FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL),
c AS (SELECT b.user_id, b.item_id, min((b.ts, b.log_pos)) AS at FROM user_behavior b JOIN v USING (user_id, item_id)
      WHERE behavior = 'cart' AND (b.ts, b.log_pos) > v.at GROUP BY ALL),
p AS (SELECT DISTINCT b.user_id, b.item_id FROM user_behavior b JOIN c USING (user_id, item_id)
      WHERE behavior = 'buy' AND (b.ts, b.log_pos) > c.at)
SELECT v.item_id, count(*) AS viewers, count(c.user_id) AS carters, count(p.user_id) AS buyers
FROM v LEFT JOIN c USING (user_id, item_id) LEFT JOIN p USING (user_id, item_id) GROUP BY v.item_id
"""
