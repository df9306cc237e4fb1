"""Epoch-keyed state for ``foreachBatch`` jobs.

Every micro-batch (epoch) writes its outputs into folders named by the
epoch id, replacing whatever a failed earlier attempt of the same epoch
left.  A replayed epoch therefore rewrites the same content, and readers
take the union of all epoch folders.  The carried frontier (the highest
event time seen so far) is a one-line file per epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` (local, HDFS, object store), and the path."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def first_bytes(spark: SparkSession, path: str, n: int) -> bytes:
    """The first ``n`` bytes of a file, or all if it has fewer."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return bytes(b for b in (stream.read() for _ in range(n)) if b >= 0)
    finally:
        stream.close()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder; none if there is no such folder."""
    fs, p = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []


def complete_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Numbers of the ``version=N`` folders that are written to the end, in order."""
    versions = sorted(int(name.removeprefix("version=")) for name in folder_names(spark, table_dir) if name.startswith("version="))
    # Spark puts this mark into a folder after all of its files.
    return [v for v in versions if path_exists(spark, f"{table_dir}/version={v}/_SUCCESS")]


class EpochState:
    """Folders ``<root>/<name>/epoch=<id>`` written once per epoch, idempotently."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str, epoch: int | str | None = None) -> str:
        base = f"{self.root}/{name}"
        return base if epoch is None else f"{base}/epoch={epoch}"

    def write(self, df: DataFrame, name: str, epoch: int | str, partition_by: str | None = None) -> None:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(self.path(name, epoch))

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Union of all epochs of ``name`` (empty with ``schema`` when nothing was written).

        ``schema`` includes any column written with ``partition_by`` (filter
        on it to skip whole folders); the epoch column is dropped.  Reading
        with the schema also works when every epoch so far wrote no rows.
        """
        path = self.path(name)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path).drop("epoch")

    def frontier_before(self, epoch: int) -> int | None:
        """The frontier carried into ``epoch``: the one saved by the latest earlier epoch.

        Frontiers are one small text file per epoch, read and written through
        the Hadoop file system API (no Spark job for a single number).
        """
        fs, folder = _fs(self.spark, self.path("frontier"))
        if not fs.exists(folder):
            return None
        epochs = [int(st.getPath().getName()) for st in fs.listStatus(folder) if st.getPath().getName().isdigit()]
        earlier = [e for e in epochs if e < epoch]
        if not earlier:
            return None
        _, p = _fs(self.spark, f"{self.path('frontier')}/{max(earlier)}")
        stream = fs.open(p)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").strip()
        finally:
            stream.close()
        return None if text in ("", "null") else int(text)

    def save_frontier(self, epoch: int, frontier: int | None) -> None:
        fs, p = _fs(self.spark, f"{self.path('frontier')}/{epoch}")
        out = fs.create(p, True)
        try:
            out.write(bytearray(("null" if frontier is None else str(frontier)).encode("utf-8")))
        finally:
            out.close()
