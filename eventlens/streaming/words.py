"""Restartable word count over text files arriving in a folder.

Counts are kept in Spark's checkpointed state; after every micro-batch the
full count table is written as a new version folder.  Readers take the
latest version that is complete, so they always see a consistent table.
Stopping and restarting resumes from the checkpoint: no line is lost or
counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions import split_keep_inner
from eventlens.streaming.epochs import complete_versions


def word_counts_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 1000) -> DataFrame:
    lines = (spark.readStream.option("lineSep", "\n").option("maxFilesPerTrigger", max_files_per_trigger)
             .text(source_dir))
    words = lines.select(F.explode(split_keep_inner("value", " ")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def _publish(table_dir: str):
    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir}/version={epoch}")

    return write


def run_word_count(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                   max_files_per_trigger: int = 1000) -> None:
    """Process the files available now, then stop; call again later to resume."""
    # Spark looks up new files in one task per file, each reporting to the driver, unless told otherwise.
    listing = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    old = spark.conf.get(listing)
    spark.conf.set(listing, str(min(int(old), 2 * spark.sparkContext.defaultParallelism)))
    try:
        counts = word_counts_stream(spark, source_dir, max_files_per_trigger)
        query = (counts.writeStream.outputMode("complete").foreachBatch(_publish(table_dir))
                 .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        spark.conf.set(listing, old)


def read_word_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest complete version of the count table."""
    version = max(complete_versions(spark, table_dir), default=None)
    if version is None:
        return spark.createDataFrame([], "word string, cnt long")
    return spark.read.parquet(f"{table_dir}/version={version}").select("word", F.col("cnt").cast("long"))
