"""App-marketing and ad-click counts, billing, and purchases and visits credited to channels.

The plain counts group values exactly as written: case and blanks make
different groups and null is a group of its own.  Grouped counts aggregate
partially inside every task before the exchange, so a dominant channel,
province or ad costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions import floor_div
from eventlens.operators.running import Running, keyed_running
from eventlens.sources import read_table

DAY = 86_400
DAY_MS = 86_400_000
BILLING_WAIT = 3_600


def channel_behavior_counts_from(events: DataFrame) -> DataFrame:
    return events.groupBy("channel", "behavior").agg(F.count(F.lit(1)).alias("cnt"))


def channel_behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketing events per (channel, behaviour)."""
    return channel_behavior_counts_from(read_table(spark, data_dir, "marketing_events"))


CHANNEL_BEHAVIOR_COUNTS_SQL = "SELECT channel, behavior, count(*) AS cnt FROM marketing_events GROUP BY ALL"


def behavior_counts_from(events: DataFrame) -> DataFrame:
    return events.groupBy("behavior").agg(F.count(F.lit(1)).alias("cnt"))


def behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketing events per behaviour over all channels."""
    return behavior_counts_from(read_table(spark, data_dir, "marketing_events"))


BEHAVIOR_COUNTS_SQL = "SELECT behavior, count(*) AS cnt FROM marketing_events GROUP BY ALL"


def ad_clicks_by_province_from(clicks: DataFrame) -> DataFrame:
    return clicks.groupBy("province", "ad_id").agg(F.count(F.lit(1)).alias("cnt"))


def ad_clicks_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad clicks per (province, ad); duplicate clicks count each time."""
    return ad_clicks_by_province_from(read_table(spark, data_dir, "ad_clicks"))


AD_CLICKS_BY_PROVINCE_SQL = "SELECT province, ad_id, count(*) AS cnt FROM ad_clicks GROUP BY ALL"


def purchase_attribution_from(behavior: DataFrame, touches: DataFrame, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Every purchase with the latest marketing event of its buyer at or before it.

    Purchases and marketing events are put on one time line per user (a
    marketing event comes first at equal times) and each purchase takes the
    running maximum of the events before it.  A user with very many rows is
    spread over time buckets, and no purchase ever meets all of its
    user's events.  Purchases that nothing precedes keep nulls.
    """
    purchases = behavior.where(F.col("behavior") == "buy").select(
        "user_id", (F.col("ts") * 1000).alias("at"), F.lit(1).alias("side"), F.col("log_pos").alias("pos"), "item_id"
    )
    events = touches.select(
        "user_id", F.col("ts").alias("at"), F.lit(0).alias("side"), F.col("seq").alias("pos"), F.struct("ts", "seq", "channel").alias("touch")
    )
    line = purchases.unionByName(events, allowMissingColumns=True)
    latest = keyed_running(line, ["user_id"], ["at", "side", "pos"], [Running("last_touch", "max", F.col("touch"))], rows_per_bucket)
    return latest.where(F.col("side") == 1).select(
        F.col("pos").alias("log_pos"), "user_id", "item_id", F.col("last_touch.seq").alias("touch_seq"), F.col("last_touch.channel").alias("channel")
    )


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases credited to the marketing channel that last reached their buyer."""
    return purchase_attribution_from(read_table(spark, data_dir, "user_behavior"), read_table(spark, data_dir, "marketing_events"))


PURCHASE_ATTRIBUTION_SQL = """
WITH t AS (SELECT user_id, ts, seq, channel FROM marketing_events
           QUALIFY row_number() OVER (PARTITION BY user_id, ts ORDER BY seq DESC) = 1),
b AS (SELECT log_pos, user_id, item_id, ts * 1000 AS at FROM user_behavior WHERE behavior = 'buy')
SELECT b.log_pos, b.user_id, b.item_id, t.seq AS touch_seq, t.channel
FROM b ASOF LEFT JOIN t ON b.user_id = t.user_id AND b.at >= t.ts
"""


# --- billing ---------------------------------------------------------------

def _billing_outcomes(times: Column, begin: Column, wait: int) -> Column:
    """The last click billed in a block, for each click that could be the first one billed there."""
    could_be_first = F.slice(times, F.lit(1), F.size(F.filter(times, lambda t: t < begin + wait)) + 1)

    def last_billed(first: Column) -> Column:
        return F.aggregate(times, first, lambda last, t: F.when(t >= last + wait, t).otherwise(last))

    return F.transform(could_be_first, lambda first: F.struct(first.alias("first"), last_billed(first).alias("last")))


def _billed(times: Column, free_from: Column, wait: int) -> Column:
    """The clicks billed in a block if none may be billed before ``free_from``."""
    start = F.struct(free_from.alias("free"), F.array().cast("array<bigint>").alias("billed"))

    def step(state: Column, t: Column) -> Column:
        taken = F.struct((t + wait).alias("free"), F.concat(state["billed"], F.array(t)).alias("billed"))
        return F.when(t >= state["free"], taken).otherwise(state)

    return F.aggregate(times, start, step, lambda state: state["billed"])


def _free_from_per_block(blocks: Column, wait: int) -> Column:
    """Go through a pair's blocks in order and note from when on each may bill a click."""
    start = F.struct(F.lit(-(1 << 62)).alias("free"), F.array().cast("array<struct<block: bigint, free: bigint>>").alias("starts"))

    def step(state: Column, block: Column) -> Column:
        taken = F.get(F.filter(block["outcomes"], lambda o: o["first"] >= state["free"]), F.lit(0))
        return F.struct(
            F.coalesce(taken["last"] + wait, state["free"]).alias("free"),
            F.concat(state["starts"], F.array(F.struct(block["block"].alias("block"), state["free"].alias("free")))).alias("starts"),
        )

    return F.aggregate(blocks, start, step, lambda state: state["starts"])


def billable_ad_clicks_from(clicks: DataFrame, wait: int = BILLING_WAIT, block: int = DAY) -> DataFrame:
    """Clicks per ad and UTC day, and how many of them are billed.

    After a billed click, a user's clicks on the same ad are free for
    ``wait`` seconds.  Whether a click is billed thus depends on all earlier
    ones, but a user who clicks without pause must not end up in one task.
    So time is cut into blocks: each block first states where it would end
    for every click it could begin with (those of its first ``wait`` seconds
    and the next one), these short lists are followed in order, and then all
    blocks bill their clicks at once.  A block holds each second once.
    """
    pair = ["user_id", "ad_id"]
    blocks = clicks.groupBy(*pair, floor_div("ts", block).alias("block")).agg(F.sort_array(F.collect_set("ts")).alias("times"))
    ends = blocks.select(*pair, "block", _billing_outcomes(F.col("times"), F.col("block") * block, wait).alias("outcomes"))
    in_order = ends.groupBy(*pair).agg(F.sort_array(F.collect_list(F.struct("block", "outcomes"))).alias("blocks"))
    starts = in_order.select(*pair, F.inline(_free_from_per_block(F.col("blocks"), wait)))
    billed = blocks.join(starts, [*pair, "block"]).select("ad_id", F.explode(_billed(F.col("times"), F.col("free"), wait)).alias("ts"), F.lit(1).alias("billed"))
    day = F.date_from_unix_date(floor_div("ts", DAY).cast("int")).alias("day")
    rows = clicks.select("ad_id", "ts", F.lit(0).alias("billed")).unionByName(billed)
    return rows.groupBy("ad_id", day).agg(F.count_if(F.col("billed") == 0).alias("clicks"), F.sum("billed").alias("billable"))


def billable_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks to bill per ad and day, at most one an hour for each user."""
    return billable_ad_clicks_from(read_table(spark, data_dir, "ad_clicks"))


BILLABLE_AD_CLICKS_SQL = """
WITH RECURSIVE b AS (
  SELECT user_id, ad_id, min(ts) AS ts FROM ad_clicks GROUP BY ALL
  UNION ALL
  SELECT b.user_id, b.ad_id, min(c.ts) FROM b JOIN ad_clicks c ON c.user_id = b.user_id AND c.ad_id = b.ad_id AND c.ts >= b.ts + 3600
  GROUP BY b.user_id, b.ad_id),
r AS (SELECT ad_id, ts, 0 AS billed FROM ad_clicks UNION ALL SELECT ad_id, ts, 1 FROM b)
SELECT ad_id, DATE '1970-01-01' + CAST(floor(ts / 86400.0) AS INTEGER) AS day,
       count(*) FILTER (billed = 0) AS clicks, CAST(sum(billed) AS BIGINT) AS billable
FROM r GROUP BY ALL
"""


# --- retention -------------------------------------------------------------

def channel_retention_from(touches: DataFrame, behavior: DataFrame) -> DataFrame:
    """Per channel and day after the install, the users observed that long and those back in the shop.

    A user counts for the channel of the first install.  Visits shrink to
    one row per user and day before they meet the installs, and the numbers
    observed are running sums over each channel's install days, so neither a
    busy user nor a large channel is handled whole by one task.
    """
    first = touches.where(F.col("behavior") == "install").groupBy("user_id").agg(F.min(F.struct("ts", "seq", "channel")).alias("first"))
    installs = first.select("user_id", F.lower(F.trim("first.channel")).alias("channel"), floor_div("first.ts", DAY_MS).alias("installed"))
    newest = behavior.agg(F.max("ts")).first()[0]
    last_day = F.lit(None if newest is None else newest // DAY).cast("long")

    cohorts = installs.where(F.col("installed") < last_day).groupBy("channel", (last_day - F.col("installed")).alias("days")).agg(F.count(F.lit(1)).alias("users"))
    longest_first = Window.partitionBy("channel").orderBy(F.desc("days"))
    spans = cohorts.select(
        "channel", "days", F.lead("days", 1, 0).over(longest_first).alias("shorter"), F.sum("users").over(longest_first).alias("observed")
    )
    observed = spans.select("channel", F.explode(F.sequence(F.col("shorter") + 1, "days")).alias("day_no"), "observed", F.lit(0).alias("returned"))

    visits = behavior.select("user_id", floor_div("ts", DAY).alias("day")).distinct()
    back = visits.join(installs, "user_id").where(F.col("day") > F.col("installed"))
    returned = back.groupBy("channel", (F.col("day") - F.col("installed")).alias("day_no")).agg(F.count(F.lit(1)).alias("returned"))
    both = observed.unionByName(returned.withColumn("observed", F.lit(0)))
    return both.groupBy("channel", F.col("day_no").cast("int").alias("day_no")).agg(F.sum("observed").alias("observed"), F.sum("returned").alias("returned"))


def channel_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of each install channel who are back in the shop on each later day."""
    return channel_retention_from(read_table(spark, data_dir, "marketing_events"), read_table(spark, data_dir, "user_behavior"))


CHANNEL_RETENTION_SQL = """
WITH i AS (SELECT user_id, lower(trim(channel)) AS channel, CAST(floor(ts / 86400000.0) AS BIGINT) AS d FROM marketing_events
           WHERE behavior = 'install' QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) = 1),
v AS (SELECT DISTINCT user_id, CAST(floor(ts / 86400.0) AS BIGINT) AS d FROM user_behavior),
n AS (SELECT user_id, channel, d, unnest(range(1, (SELECT max(d) FROM v) - d + 1)) AS day_no FROM i)
SELECT n.channel, CAST(n.day_no AS INTEGER) AS day_no, count(*) AS observed, count(v.user_id) AS returned
FROM n LEFT JOIN v ON v.user_id = n.user_id AND v.d = n.d + n.day_no GROUP BY ALL
"""
