"""Shuffle a corpus uniformly and cut it into shards of equal row counts, in two passes.

The first pass scatters the records over buckets by a seeded hash, so many
buckets that each fits in a task's memory.  The second takes one bucket at a
time, shuffles it in memory (Fisher-Yates) and writes its records to their
shards.  A record's place in the whole is its place in the bucket plus the size
of the buckets before it; the shards cut this order into stretches whose
lengths differ by at most one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.tables import keyed, packed, read_corpus
from eventlens.session import scratch_dir

#: Text in a bucket.  A task holds a few times as much while it shuffles one.
BUCKET_BYTES = 16 << 20


def write_shuffled_shards(documents: DataFrame, path: str, shards: int = 16, seed: int = 7, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write all records below ``path``, one folder per shard, and return them as read back.

    Columns: ``document`` (a struct of the input columns but the text),
    ``text``, ``shard``, and ``slot``, the record's place in its shard.  Any
    rows may repeat or hold nulls; a null text is written as an empty one.  Equal
    rows fall into one bucket, so a bucket is as large as its largest row's copies.
    """
    bucket = lambda n: F.expr(f"cast(pmod(xxhash64({seed}, id, text_key), {n}) AS INT)")
    total = keyed(documents).agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    buckets = max(1, -(-total // bucket_bytes))
    sizes = keyed(documents).groupBy(bucket(buckets).alias("bucket")).agg(F.count("*").alias("size"))
    starts = np.zeros(buckets + 1, np.int64)
    for r in sizes.collect():
        starts[r["bucket"] + 1] = r["size"]
    starts = np.cumsum(starts)
    edges = np.arange(shards + 1) * starts[-1] // shards

    def shuffle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            table = pa.Table.from_batches(held).combine_chunks()
            number = table.column("bucket")[0].as_py()
            order = np.random.default_rng([seed, number]).permutation(table.num_rows)
            place = starts[number] + np.arange(table.num_rows)
            shard = np.searchsorted(edges, place, side="right") - 1
            table = table.select(["document", "text"]).take(pa.array(order))
            table = table.append_column("shard", pa.array(shard, pa.int32())).append_column("slot", pa.array(place - edges[shard]))
            yield from table.to_batches(max_chunksize=1000)

    scattered = packed(documents).withColumn("bucket", bucket(buckets)).select("document", "text", "bucket").repartitionById(buckets, "bucket")
    kind = scattered.schema["document"].dataType.simpleString()
    shuffled = scattered.sortWithinPartitions(F.xxhash64("text", "document")).mapInArrow(shuffle, f"document {kind}, text string, shard int, slot bigint")
    shuffled.write.partitionBy("shard").parquet(path)
    return documents.sparkSession.read.schema(shuffled.schema).parquet(path)


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written in random order to 16 shards of equal row counts: where each one went."""
    documents = read_corpus(spark, data_dir, "documents")
    return write_shuffled_shards(documents, scratch_dir(spark, "shards")).select(
        F.col("document.doc_id").alias("doc_id"),
        (F.octet_length("text") + 1).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
