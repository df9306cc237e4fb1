"""Pack documents into batches of similar length, with as little padding as possible.

Texts longer than a model's context are cut into pieces.  Pieces are padded to
the upper bound of their length bucket; the bounds come from a dynamic program
over the histogram of all lengths, which finds the least padding that the given
number of buckets allows.  Inside a bucket, pieces in random order fill batches
up to a token budget.

A token is a word here, a run of non-blank characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.tables import keyed, original_id, read_corpus, written
from eventlens.llm.text_words import NOT_BLANK, find_words, slices, text_bytes

#: Pieces that one task puts in order.
CHUNK_PIECES = 100_000


def bucket_bounds(counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of the buckets that need the least padding; ``counts[n]`` pieces have length ``n``."""
    longest = len(counts) - 1
    pieces = np.cumsum(counts, dtype=np.float64)
    tokens = np.cumsum(counts * np.arange(len(counts)), dtype=np.float64)
    best = np.full(len(counts), np.inf)
    best[0] = 0
    cuts = []
    for _ in range(min(buckets, longest)):
        cut = np.zeros(len(counts), np.int64)
        padding = best.copy()
        for bound in range(1, len(counts)):
            cost = best[:bound] + bound * (pieces[bound] - pieces[:bound]) - (tokens[bound] - tokens[:bound])
            cut[bound] = np.argmin(cost)
            padding[bound] = cost[cut[bound]]
        cuts.append(cut)
        best = padding
    bounds = [longest]
    for cut in reversed(cuts):
        bounds.append(int(cut[bounds[-1]]))
    return sorted({b for b in bounds if b > 0})


def cut_pieces(documents: DataFrame, context: int) -> DataFrame:
    """Pieces of at most ``context`` tokens: their number in the document, character span, tokens and text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column("text"), NOT_BLANK)
                counts = words.counts()
                pieces = np.maximum(1, -(-counts // context))
                row = np.repeat(np.arange(len(counts)), pieces)
                number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                tokens = np.minimum(context, counts[row] - number * context)
                characters = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
                begin, end = np.zeros(len(row), np.int64), np.zeros(len(row), np.int64)
                full = tokens > 0
                first = (words.first[row] + number * context)[full]
                text_start = characters[text_bytes(part.column("text"))[1]]
                opens, closes = words.start[first], words.end[first + tokens[full] - 1]
                begin[full] = characters[opens] - text_start[row[full]]
                end[full] = characters[closes] - text_start[row[full]]
                texts = np.full(len(row), "", object)
                texts[full] = [words.data[a:b].tobytes().decode() for a, b in zip(opens, closes)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(row)), part.column("text_key").take(pa.array(row)), *map(pa.array, (number, begin, end, tokens)), pa.array(texts, pa.string())],
                    ["id", "text_key", "piece", "begin", "end", "n_tokens", "text"],
                )

    return documents.mapInArrow(cut, "id bigint, text_key bigint, piece bigint, begin bigint, end bigint, n_tokens bigint, text string")


def pack(documents: DataFrame, context: int = 2048, buckets: int = 8, batch_tokens: int = 65_536, with_text: bool = False) -> DataFrame:
    """One row for each piece of text: where it lies and in which batch it goes.

    ``doc_id, piece, begin, end`` (characters, end exclusive), ``n_tokens``,
    ``padded_tokens`` (the bucket's bound), ``batch`` and ``slot``.  Batches
    are numbered within their bucket and hold ``batch_tokens // padded_tokens``
    pieces; only the last of a bucket may hold fewer.  A null or empty text is
    one piece without tokens.  Repeated rows are packed as often as they occur.
    ``with_text`` adds the piece itself as ``text``.
    """
    cut = cut_pieces(keyed(documents), context).withColumn("row", F.monotonically_increasing_id())
    pieces = written(cut if with_text else cut.drop("text"), "pieces")
    texts = pieces.select("row", "text") if with_text else None
    length = F.greatest("n_tokens", F.lit(1))
    lengths = pieces.groupBy(length.alias("length")).count().collect()
    counts = np.zeros(1 + max([r["length"] for r in lengths], default=1), np.int64)
    for r in lengths:
        counts[r["length"]] = r["count"]
    bounds = bucket_bounds(counts, buckets)
    padded = F.coalesce(*[F.when(length <= b, b) for b in bounds]).cast("long")
    chunks = int(1 + counts.sum() // CHUNK_PIECES)
    order = F.xxhash64("id", "text_key", "piece")
    dealt = pieces.drop("text").withColumns({"padded_tokens": padded, "order": order, "chunk": F.pmod(order, F.lit(chunks))})
    sizes = dealt.groupBy("padded_tokens", "chunk").agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.partitionBy("padded_tokens").orderBy("chunk")) - F.col("size")
    place = F.row_number().over(Window.partitionBy("padded_tokens", "chunk").orderBy("order")) - 1 + F.col("before")
    per_batch = F.expr(f"greatest(1, {batch_tokens} div padded_tokens)")
    placed = (
        dealt.join(sizes.select("padded_tokens", "chunk", before.alias("before")), ["padded_tokens", "chunk"])
        .withColumn("place", place)
        .select(
            original_id().alias("doc_id"), "piece", "begin", "end", "n_tokens", "padded_tokens",
            F.floor(F.col("place") / per_batch).alias("batch"), (F.col("place") % per_batch).cast("int").alias("slot"), "row",
        )
    )
    return (placed.join(texts, "row") if with_text else placed).drop("row")


def packed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document placed in padded batches of at most 65,536 tokens."""
    return pack(read_corpus(spark, data_dir, "documents"))
