"""Remove passages that an earlier document holds, with super-k-mers.

A window is 50 consecutive words.  Its minimiser is the smallest hash of the
eight-word sequences inside it, so equal windows have equal minimisers.
Neighbouring windows mostly share theirs: such a run travels as one string to
the bucket of the minimiser, where its windows are sorted and counted.  Most
minimisers occur in one document only; their runs stay where they are.

Copies within a task are found before anything is sent, so a passage that a
large part of the corpus holds reaches its buckets once per slice of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.hash_filter import hash_filter, may_hold
from eventlens.llm.tables import keyed, packed, read_corpus
from eventlens.llm.text_words import NOT_BLANK, SLICE_BYTES, Words, find_words, hash_spans, slices, window_hashes

RUNS = "bucket bigint, id bigint, text_key bigint, at int, windows int, words string"


def minimisers(word: np.ndarray, first: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and minimiser of every window of ``window`` words within one row."""
    at, grams = window_hashes(word, first, gram)
    least = np.full(len(word), np.iinfo(np.uint64).max, np.uint64)
    least[at] = grams
    span, width = 1, window - gram + 1
    while 2 * span <= width:
        least[:-span] = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least[: span - width] = np.minimum(least[: span - width], least[width - span :])
    starts = np.arange(max(0, len(word) - window + 1))
    starts = starts[starts + window <= np.repeat(first[1:], np.diff(first))[: len(starts)]]
    return starts, least[starts]


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the runs in which the first column counts up by one and the others stay equal."""
    if not len(columns[0]):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cuts = np.diff(columns[0]) != 1
    for column in columns[1:]:
        cuts |= column[1:] != column[:-1]
    edges = np.concatenate(([0], np.flatnonzero(cuts) + 1, [len(columns[0])]))
    return edges[:-1], edges[1:]


def window_keys(words: Words, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of the windows at ``starts``."""
    keys = []
    for seed in (0, 1):
        at, hashes = window_hashes(hash_spans(words.data, words.start, words.end, seed), words.first, window)
        keys.append(hashes[np.searchsorted(at, starts)])
    return keys[0], keys[1]


def held_before(keys: tuple[np.ndarray, np.ndarray], ids: np.ndarray) -> np.ndarray:
    """Which windows also occur under a smaller id."""
    order = np.lexsort((ids, keys[1], keys[0]))
    new = np.ones(len(ids), bool)
    new[1:] = (keys[0][order[1:]] != keys[0][order[:-1]]) | (keys[1][order[1:]] != keys[1][order[:-1]])
    smallest = ids[order][np.maximum.accumulate(np.where(new, np.arange(len(ids)), 0))]
    found = np.zeros(len(ids), bool)
    found[order] = ids[order] > smallest
    return found


def removed_ranges(documents: DataFrame, window: int = 50, gram: int = 8) -> DataFrame:
    """``id, text_key`` and the word ranges covered by windows that a smaller id holds too."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column("text"), NOT_BLANK)
                starts, least = minimisers(hash_spans(words.data, words.start, words.end), words.first, window, gram)
                ids = part.column("id").to_numpy()[np.searchsorted(words.first, starts, side="right") - 1]
                a, _ = runs(starts, least, ids)
                yield pa.RecordBatch.from_arrays([pa.array(least[a].view(np.int64)), pa.array(ids[a])], ["bucket", "id"])

    sketched = documents.select("id", "text").mapInArrow(sketch, "bucket bigint, id bigint")
    shared = sketched.groupBy("bucket").agg(F.min("id").alias("least"), F.max("id").alias("most")).filter("least < most")
    table = documents.sparkSession.sparkContext.broadcast(hash_filter(shared, F.col("bucket")))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 2 * SLICE_BYTES):
                words = find_words(part.column("text"), NOT_BLANK)
                starts, least = minimisers(hash_spans(words.data, words.start, words.end), words.first, window, gram)
                passed = may_hold(table.value, least)
                starts, least = starts[passed], least[passed]
                row = np.searchsorted(words.first, starts, side="right") - 1
                ids, texts = part.column("id").to_numpy()[row], part.column("text_key").to_numpy()[row]
                known = held_before(window_keys(words, starts, window), ids) if len(starts) else np.zeros(0, bool)
                a, b = runs(starts, least, row, known)
                begin, end = words.start[starts[a]], words.end[starts[b - 1] + window - 1] if len(a) else a
                strings = [None if known[i] else words.data[x:y].tobytes() for i, x, y in zip(a, begin, end)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(least[a].view(np.int64)), pa.array(ids[a]), pa.array(texts[a]), pa.array((starts - words.first[row])[a], pa.int32()), pa.array(b - a, pa.int32()), pa.array(strings, pa.binary()).cast(pa.string())],
                    ["bucket", "id", "text_key", "at", "windows", "words"],
                )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Windows of the bucket that the last batch broke off in: each once, with its smallest id.
        seen = [np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64)]
        last = None
        for batch in batches:
            for part in slices(batch, "words", 2 * SLICE_BYTES):
                bucket, ids, at = (part.column(c).to_numpy() for c in ("bucket", "id", "at"))
                if bucket[0] != last:
                    seen = [x[:0] for x in seen]
                words = find_words(part.column("words"), NOT_BLANK)
                starts, first_key = window_hashes(hash_spans(words.data, words.start, words.end), words.first, window)
                _, second_key = window_hashes(hash_spans(words.data, words.start, words.end, seed=1), words.first, window)
                row = np.searchsorted(words.first, starts, side="right") - 1
                keys = np.concatenate((seen[0], first_key)), np.concatenate((seen[1], second_key))
                owners = np.concatenate((seen[2], ids[row]))
                known = held_before(keys, owners)
                found = known[len(seen[2]) :]
                a, b = runs(starts[found], row[found])
                place = (starts - words.first[row])[found]
                sent = pc.is_null(part.column("words")).to_numpy(zero_copy_only=False)
                of = np.concatenate((row[found][a], np.flatnonzero(sent)))
                begin = np.concatenate((at[row[found][a]] + place[a], at[sent]))
                length = np.concatenate((b - a, part.column("windows").to_numpy()[sent])) + window - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[of]), part.column("text_key").take(pa.array(of)), pa.array(begin, pa.int32()), pa.array(begin + length, pa.int32())],
                    ["id", "text_key", "begin", "end"],
                )
                last = bucket[-1]
                stay = ~known & np.concatenate((np.full(len(seen[2]), bucket[0] == last), bucket[row] == last))
                seen = [keys[0][stay], keys[1][stay], owners[stay]]

    super_kmers = documents.mapInArrow(send, RUNS).repartition("bucket").sortWithinPartitions("bucket", "id")
    ranges = super_kmers.mapInArrow(count, "id bigint, text_key bigint, begin int, end int")
    return ranges.groupBy("id", "text_key").agg(F.collect_set(F.struct("begin", "end")).alias("ranges"))


def remove_repeated_passages(documents: DataFrame, window: int = 50, gram: int = 8) -> DataFrame:
    """Each document with the words it keeps.

    Returns ``document`` (a struct of the input columns but the text), ``kept``
    (the words left, joined by one blank), ``n_words`` and ``n_removed``; one
    row for each input row.  Null and empty texts have no words.  Rows that
    share an id never take words from each other, and neither do rows whose id
    is null, which come after all others.
    """
    ranges = removed_ranges(keyed(documents), window, gram)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                kept, total, removed = [], [], []
                for text, gone in zip(part.column("text").cast(pa.binary()).to_pylist(), part.column("ranges").to_pylist()):
                    words = text.split()
                    total.append(len(words))
                    if gone:
                        keep = np.ones(len(words), bool)
                        for cut in gone:
                            keep[cut["begin"] : cut["end"]] = False
                        words = [words[i] for i in np.flatnonzero(keep)]
                    removed.append(total[-1] - len(words))
                    kept.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [part.column("document"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
                    ["document", "kept", "n_words", "n_removed"],
                )

    joined = packed(documents).join(ranges, ["id", "text_key"], "left").select("document", "text", "ranges")
    kind = joined.schema["document"].dataType.simpleString()
    return joined.mapInArrow(rewrite, f"document {kind}, kept string, n_words bigint, n_removed bigint")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without passages of 50 or more words that an earlier document holds."""
    return remove_repeated_passages(read_corpus(spark, data_dir, "documents")).select(
        F.col("document.doc_id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
