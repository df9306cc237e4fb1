"""A daily table of views, purchases and users per item, kept up to date batch by batch.

``<root>/events/batch=N/day=D`` holds the events that batch N brought for
the first time, and ``<root>/stats/version=N/day=D`` the statistics of the
days that it changed.  Readers take each day from its newest complete
version, so they see a batch wholly or not at all, and days without new
events are never written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions import floor_div
from eventlens.streaming.epochs import complete_versions, folder_names, path_exists

DAY = 86_400
FACTS = "user_id bigint, item_id bigint, category_id int, behavior string, ts bigint"
STATS = "day date, item_id bigint, views bigint, viewers bigint, purchases bigint, buyers bigint"


def daily_stats_of(events: DataFrame) -> DataFrame:
    """Statistics per day and item of distinct events; users are counted after one grouping per user, so a popular item is spread."""
    views, purchases = F.count_if(F.col("behavior") == "pv"), F.count_if(F.col("behavior") == "buy")
    users = events.groupBy("day", "item_id", "user_id").agg(views.alias("views"), purchases.alias("purchases"))
    return users.groupBy("day", "item_id").agg(
        F.sum("views").alias("views"), F.count_if(F.col("views") > 0).alias("viewers"),
        F.sum("purchases").alias("purchases"), F.count_if(F.col("purchases") > 0).alias("buyers"),
    )


def _known_events(spark: SparkSession, root: str) -> DataFrame:
    schema = f"{FACTS}, batch bigint, day date"
    if not path_exists(spark, f"{root}/events"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/events")


def load_batch(log: DataFrame, batch: int, root: str) -> None:
    """Bring the table up to date with one batch of the behaviour log.

    Batches are numbered upwards and loaded one after the other.  A number
    that is already in the table is left alone, one that was interrupted is
    loaded anew, and rows that an earlier batch delivered (equal in all but
    their position in the log) change nothing, whatever number they come with.
    """
    spark = log.sparkSession
    if batch in complete_versions(spark, f"{root}/stats"):
        return
    facts = ["user_id", "item_id", "category_id", "behavior", "ts", "day"]
    day = F.date_from_unix_date(floor_div("ts", DAY).cast("int"))
    rows = log.where(F.col("behavior").isin("pv", "buy")).withColumn("day", day).select(*facts)
    days = [r.day for r in rows.select("day").distinct().collect()]
    earlier = _known_events(spark, root).where((F.col("batch") < batch) & F.col("day").isin(days))
    new_events = f"{root}/events/batch={batch}"
    rows.subtract(earlier.select(*facts)).write.mode("overwrite").partitionBy("day").parquet(new_events)

    changed = [name.removeprefix("day=") for name in folder_names(spark, new_events) if name.startswith("day=")]
    events = _known_events(spark, root).where((F.col("batch") <= batch) & F.col("day").isin([F.lit(d).cast("date") for d in changed]))
    daily_stats_of(events).write.mode("overwrite").partitionBy("day").parquet(f"{root}/stats/version={batch}")


def run_daily_stats(stream: DataFrame, root: str) -> None:
    """Load what has arrived since the last run, one micro-batch at a time, then stop."""
    query = stream.writeStream.foreachBatch(lambda log, batch: load_batch(log, batch, root))
    query.option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination()


def read_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """The table as of the last batch that was loaded completely."""
    newest = {}
    for version in complete_versions(spark, f"{root}/stats"):
        folder = f"{root}/stats/version={version}"
        newest |= {name: f"{folder}/{name}" for name in folder_names(spark, folder) if name.startswith("day=")}
    if not newest:
        return spark.createDataFrame([], STATS)
    table = spark.read.schema(STATS).option("basePath", f"{root}/stats").parquet(*newest.values())
    return table.select("day", "item_id", "views", "viewers", "purchases", "buyers")
