"""Message topics: Kafka when a broker is given, otherwise a folder of message files.

Both kinds expose the same calls, so jobs are written once:

* ``read(spark)`` / ``read_stream(spark)`` give ``key``, ``value`` (text),
  ``partition`` and ``offset`` columns;
* ``publish(df)`` writes a ``value`` column (and ``key`` when present).

The folder form stores messages as Parquet files (one file per publishing
task, partitions spread by the writer); the offset is the file position.
It serves offline runs and tests; live Kafka needs the
``spark-sql-kafka`` package on the classpath.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from eventlens.streaming.epochs import EpochState, folder_names

MESSAGE_SCHEMA = StructType(
    [
        StructField("key", StringType()),
        StructField("value", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
    ]
)


@dataclass
class KafkaTopic:
    """A Kafka topic read as text under a consumer group, from the latest offset by default."""

    bootstrap_servers: str
    topic: str
    group_id: str | None = None
    starting_offsets: str = "latest"
    options: dict = field(default_factory=dict)

    def _reader_options(self) -> dict:
        opts = {"kafka.bootstrap.servers": self.bootstrap_servers, "subscribe": self.topic,
                "startingOffsets": self.starting_offsets, **self.options}
        if self.group_id:
            opts["kafka.group.id"] = self.group_id
        return opts

    def read_stream(self, spark: SparkSession) -> DataFrame:
        raw = spark.readStream.format("kafka").options(**self._reader_options()).load()
        return raw.select(F.col("key").cast("string"), F.col("value").cast("string"), "partition", "offset")

    def read(self, spark: SparkSession) -> DataFrame:
        if self.starting_offsets == "latest":
            raise ValueError("a batch read can't start at the latest offset; name another or read the topic as a stream")
        opts = self._reader_options()
        raw = spark.read.format("kafka").options(**opts).load()
        return raw.select(F.col("key").cast("string"), F.col("value").cast("string"), "partition", "offset")

    def publish(self, df: DataFrame) -> None:
        cols = [F.col("value").cast("string")] + ([F.col("key").cast("string")] if "key" in df.columns else [])
        (df.select(*cols).write.format("kafka")
         .option("kafka.bootstrap.servers", self.bootstrap_servers).option("topic", self.topic).save())


@dataclass
class FileTopic:
    """A topic kept as a folder of Parquet message files."""

    path: str
    partitions: int = 8

    def publish(self, df: DataFrame, mode: str = "append") -> None:
        """Append messages, spread round-robin over ``partitions`` files; message order is free."""
        key = F.col("key").cast("string") if "key" in df.columns else F.lit(None).cast("string")
        msgs = df.select(key.alias("key"), F.col("value").cast("string").alias("value"))
        msgs = msgs.repartition(self.partitions).withColumn("partition", F.spark_partition_id())
        msgs.write.mode(mode).parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        raw = spark.read.schema("key string, value string, partition int").parquet(self.path)
        return raw.withColumn("offset", F.col("_metadata.row_index"))

    def read_stream(self, spark: SparkSession, max_files_per_trigger: int | None = None) -> DataFrame:
        reader = spark.readStream.schema("key string, value string, partition int")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(self.path).withColumn("offset", F.lit(None).cast("long"))


@dataclass
class PublishedTopic:
    """A topic kept as one folder of messages per publication, numbered from 0.

    Messages keep the number of their publication, so a reader can tell what
    was there before it came.  An empty publication 0 makes the topic.
    """

    path: str

    def create(self, spark: SparkSession) -> None:
        self.publish(spark.createDataFrame([], "key string, value string"))

    def next_number(self, spark: SparkSession) -> int:
        """Number of the next publication: messages from it on are still to come."""
        numbers = [int(name.removeprefix("publication-")) for name in folder_names(spark, self.path) if name.startswith("publication-")]
        return 1 + max(numbers, default=-1)

    def publish(self, df: DataFrame) -> None:
        number = self.next_number(df.sparkSession)
        messages = df.select(F.col("key").cast("string"), F.col("value").cast("string"), F.lit(number).cast("long").alias("publication"))
        messages.write.parquet(f"{self.path}/publication-{number}")

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return spark.readStream.schema("key string, value string, publication long").parquet(f"{self.path}/publication-*")


@dataclass
class ConsumerGroup:
    """Reads a ``PublishedTopic`` from where the group stopped, or from its latest message at the first start.

    ``work_dir`` holds the group's first position, its progress and the
    messages it has got; each one arrives there exactly once.
    """

    topic: PublishedTopic
    group_id: str
    work_dir: str

    def first_position(self, spark: SparkSession) -> int:
        """Publications from this one on are the group's; fixed when it first starts."""
        state = EpochState(spark, self.work_dir)
        saved = state.frontier_before(1)
        if saved is None:
            saved = self.topic.next_number(spark)
            state.save_frontier(0, saved)
        return saved

    def consume(self, spark: SparkSession) -> None:
        """Deliver all messages available now, then stop."""
        messages = self.topic.read_stream(spark).where(F.col("publication") >= self.first_position(spark))
        query = (messages.select(F.lit(self.group_id).alias("group_id"), "key", "value").writeStream.format("parquet")
                 .option("path", f"{self.work_dir}/delivered").option("checkpointLocation", f"{self.work_dir}/checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def delivered(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema("group_id string, key string, value string").parquet(f"{self.work_dir}/delivered")
