"""Find benchmark items inside documents with a prefix-filtered set join.

An item is cut into windows of ten consecutive words, and a window into
three-word shingles.  A document holds a window only if it holds all of its
shingles, so it is enough to look each window up by one of them: the rarest in
the corpus.  Documents are read once; what is kept of them are runs of
consecutive benchmark shingles that are long enough for a window.  The rarest
shingles join these runs, the window's place in the run is checked against the
run's bounds, and its shingles are compared with the run's one by one.

Words are runs of digits, letters a-z (after lower-casing A-Z) and characters
beyond ASCII.  An item of fewer than ten words is one window; an item without
words never occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.hash_filter import hash_filter, may_hold
from eventlens.llm.tables import keyed, original_id, read_corpus, without_rows, written
from eventlens.llm.text_words import ALPHANUMERIC, find_words, hash_spans, slices, window_hashes


def benchmark_windows(benchmark: DataFrame, window_words: int = 10, shingle_words: int = 3) -> DataFrame:
    """``size`` (words in a shingle), ``shingles`` and ``items`` of each distinct window.

    Items with a null id count as occurrences but are not listed in ``items``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = find_words(batch.column("text"), ALPHANUMERIC, lower=True)
            hashes = hash_spans(words.data, words.start, words.end)
            rows = []
            for item, a, b in zip(batch.column("item").to_pylist(), words.first[:-1], words.first[1:]):
                length = min(window_words, int(b - a))
                size = min(shingle_words, length)
                if length:
                    _, shingles = window_hashes(hashes[a:b], np.array([0, b - a]), size)
                    wide = length - size + 1
                    rows += [(item, size, shingles[i : i + wide].view(np.int64).tolist()) for i in range(len(shingles) - wide + 1)]
            columns = list(zip(*rows)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.list_(pa.int64()))],
                ["item", "size", "shingles"],
            )

    return (
        benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
        .mapInArrow(cut, "item string, size int, shingles array<bigint>")
        .groupBy("size", "shingles")
        .agg(F.collect_set("item").alias("items"))
    )


def shingle_runs(documents: DataFrame, table: np.ndarray, shortest: dict[int, int]) -> DataFrame:
    """Each document with its word count and its runs of consecutive shingles that pass the filter.

    ``shortest`` gives, for each shingle size in use, the fewest shingles of a
    window: a shorter run can't hold one.
    """
    shared = documents.sparkSession.sparkContext.broadcast(table)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run_type = pa.list_(pa.struct([("size", pa.int32()), ("at", pa.int32()), ("shingles", pa.list_(pa.int64()))]))
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column("text"), ALPHANUMERIC, lower=True)
                hashes = hash_spans(words.data, words.start, words.end)
                runs: list[list[dict]] = [[] for _ in range(part.num_rows)]
                for size, least in shortest.items():
                    starts, shingles = window_hashes(hashes, words.first, size)
                    passed = np.flatnonzero(may_hold(shared.value, shingles))
                    rows = np.searchsorted(words.first, starts[passed], side="right") - 1
                    breaks = np.flatnonzero((np.diff(starts[passed]) != 1) | (np.diff(rows) != 0)) + 1
                    edges = np.concatenate(([0], breaks, [len(passed)]))
                    for i in np.flatnonzero(np.diff(edges) >= least):
                        own = passed[edges[i] : edges[i + 1]]
                        row = rows[edges[i]]
                        runs[row].append({"size": size, "at": int(starts[own[0]] - words.first[row]), "shingles": shingles[own].view(np.int64)})
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("text_key"), pa.array(words.counts(), pa.int64()), pa.array(runs, run_type)],
                    ["id", "text_key", "n_words", "runs"],
                )

    return documents.mapInArrow(scan, "id bigint, text_key bigint, n_words bigint, runs array<struct<size:int, at:int, shingles:array<bigint>>>")


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, window_words: int = 10, shingle_words: int = 3) -> DataFrame:
    """Per document the words, the words inside benchmark windows, and the items found.

    One row for each row of ``documents``: ``doc_id, text_key, n_words, n_hit,
    items`` (ids as strings, sorted).  Null or empty texts have no words; repeated rows
    each get the same result; other columns of the inputs are ignored.
    """
    windows = written(benchmark_windows(benchmark, window_words, shingle_words), "benchmark-windows")
    shortest = {r["size"]: r["least"] for r in windows.groupBy("size").agg(F.min(F.size("shingles")).alias("least")).collect()}
    table = hash_filter(windows.select(F.explode("shingles").alias("shingle")), F.col("shingle"))
    scanned = written(shingle_runs(keyed(documents), table, shortest), "benchmark-runs")

    runs = scanned.filter(F.size("runs") > 0).select("id", "text_key", F.inline("runs")).distinct()
    tokens = runs.select("*", F.posexplode("shingles").alias("place", "token"))
    frequency = tokens.groupBy("size", "token").agg(F.count("*").alias("n"))
    prefixes = (
        windows.select("size", "shingles", "items", F.posexplode("shingles").alias("offset", "token"))
        .join(frequency, ["size", "token"], "left")
        .groupBy("size", "shingles")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "token")).alias("rarest"), F.first("items").alias("items"))
        .filter("rarest.n > 0")
        .select("size", F.col("rarest.token").alias("token"), F.col("rarest.offset").alias("offset"), F.col("shingles").alias("wanted"), "items")
    )
    found = (
        tokens.join(prefixes, ["size", "token"])
        .withColumn("begin", F.col("place") - F.col("offset"))
        .filter((F.col("begin") >= 0) & (F.col("begin") + F.size("wanted") <= F.size("shingles")))
        .filter(F.slice("shingles", F.col("begin") + 1, F.size("wanted")) == F.col("wanted"))
        .select(
            "id", "text_key", "items",
            F.struct((F.col("at") + F.col("begin")).alias("start"), (F.col("at") + F.col("begin") + F.size("wanted") + F.col("size") - 1).alias("end")).alias("span"),
        )
    )
    hits = found.groupBy("id", "text_key").agg(
        F.array_sort(F.collect_set("span")).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("reach")),
        lambda done, span: F.struct(
            (done["words"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], done["reach"]))).alias("words"),
            F.greatest(done["reach"], span["end"]).alias("reach"),
        ),
        lambda done: done["words"].cast("long"),
    )
    return scanned.select("id", "text_key", "n_words").join(hits.select("id", "text_key", covered.alias("n_hit"), "items"), ["id", "text_key"], "left").select(
        original_id().alias("doc_id"), "text_key", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def without_benchmark_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns, that hold no passage of the benchmark.

    Each row is judged by its own text, whatever other rows share its id or have none.
    """
    found = find_benchmark_items(documents, benchmark).filter("n_hit > 0")
    return without_rows(documents, found)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents checked for passages of the benchmark: how many words, from how many items."""
    found = find_benchmark_items(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
