"""Drop lines that repeat across documents, with a sharded minimal perfect hash.

A line is known by its key: stripped of blanks at both ends, A-Z lower-cased.
Keys of at least ten characters that occur in two or more documents lose their
lines everywhere but in the document with the smallest id.

The keys found in several documents are dealt to shards by hash.  A shard is a
minimal perfect hash over its keys and three arrays in its order: fingerprint,
number of documents and the id of the document that keeps the line.  Lines
that may repeat travel to their shard and probe its arrays one batch after the
other, so a shard needs the same memory however often its lines occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.hash_filter import hash_filter, may_hold
from eventlens.llm.tables import keyed, packed, read_corpus, unpacked, written
from eventlens.llm.text_words import LOWERED, NOT_BLANK, hash_spans, mixed, slices, text_bytes

#: Most keys in a shard, as its arrays have to fit a task: about 25 MB.
SHARD_KEYS = 1_000_000
#: Copies of each shard.  Documents are dealt over them, so a line that many hold is looked up in as many places.
COPIES = 8


class Lines(NamedTuple):
    """Lines of several texts: first line of each row, key hashes and key lengths in characters, and where the keys lie."""

    first: np.ndarray
    key: np.ndarray
    length: np.ndarray
    data: np.ndarray
    left: np.ndarray
    right: np.ndarray

    def fingerprints(self, chosen: np.ndarray) -> np.ndarray:
        """A second hash of the chosen lines' keys."""
        return hash_spans(self.data, self.left[chosen], self.right[chosen], seed=1)


def find_lines(texts: pa.Array) -> Lines:
    """Split texts at line feeds; an empty text has one empty line."""
    data, begin = text_bytes(texts)
    data = LOWERED[data]
    feeds = np.flatnonzero(data == 0x0A)
    start = np.sort(np.concatenate((begin[:-1], feeds + 1)), kind="stable")
    end = np.sort(np.concatenate((begin[1:], feeds)), kind="stable")
    first = np.concatenate(([0], np.cumsum(1 + np.diff(np.searchsorted(feeds, begin)))))
    ink = np.flatnonzero(NOT_BLANK[data])
    a, b = np.searchsorted(ink, start), np.searchsorted(ink, end)
    full = b > a
    left, right = start.copy(), start.copy()
    left[full], right[full] = ink[a[full]], ink[b[full] - 1] + 1
    characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    return Lines(first, hash_spans(data, left, right), characters[right] - characters[left], data, left, right)


def perfect_hash(keys: np.ndarray) -> list[np.ndarray]:
    """Levels of a minimal perfect hash over distinct keys.

    Each level is a table of bits.  A key that has a bit of its own stays
    there, the others go on to the next level; the key's number is the count
    of set bits before its own.
    """
    levels = []
    while len(keys):
        slot = _slots(keys, len(levels), 2 * len(keys))
        alone = np.bincount(slot, minlength=2 * len(keys)) == 1
        levels.append(alone)
        keys = keys[~alone[slot]]
    return levels


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mixed(keys + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)


def numbers(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Number of each key; a key outside the set gets any number, or -1."""
    found, before = np.full(len(keys), -1), 0
    for level, bits in enumerate(levels):
        open_ = np.flatnonzero(found < 0)
        slot = _slots(keys[open_], level, len(bits))
        rank = before + np.cumsum(bits) - 1
        found[open_] = np.where(bits[slot], rank[slot], -1)
        before += int(bits.sum())
    return found


def repeated_lines(documents: DataFrame, least_characters: int) -> DataFrame:
    """``key, fingerprint, keeper, n_documents`` of the lines found in two or more documents."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                lines = find_lines(part.column("text"))
                row = np.repeat(np.arange(part.num_rows), np.diff(lines.first))
                long_ = lines.length >= least_characters
                ids = part.column("id").to_numpy()[row[long_]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (lines.key[long_].view(np.int64), lines.fingerprints(long_).view(np.int64), ids)], ["key", "fingerprint", "id"]
                )

    held = documents.select("id", "text").mapInArrow(keys, "key bigint, fingerprint bigint, id bigint")
    return (
        held.groupBy("key", "fingerprint")
        .agg(F.min("id").alias("keeper"), F.max("id").alias("last"), F.count("*").alias("n_lines"))
        .filter("keeper < last")
        .drop("last")
    )


def build_shards(repeated: DataFrame, shards: int) -> DataFrame:
    """One row per shard: its levels and arrays as bytes."""

    def build(table: pa.Table) -> pa.Table:
        keys = table.column("key").to_numpy().view(np.uint64)
        # Two different lines with one key hash are told apart by their fingerprints: the second goes into another layer.
        order = np.argsort(keys, kind="stable")
        layer = np.zeros(len(keys), np.int64)
        same = np.flatnonzero(np.diff(keys[order]) == 0) + 1
        for i in same:
            layer[order[i]] = layer[order[i - 1]] + 1
        rows = []
        for n in range(int(layer.max()) + 1):
            own = np.flatnonzero(layer == n)
            levels = perfect_hash(keys[own])
            place = np.argsort(numbers(levels, keys[own]))
            arrays = [table.column(c).to_numpy()[own][place] for c in ("fingerprint", "keeper", "n_lines")]
            rows.append((table.column("shard")[0].as_py(), [np.packbits(x).tobytes() for x in levels], [len(x) for x in levels], *[x.astype(np.int64).tobytes() for x in arrays]))
        names = ["shard", "levels", "sizes", "fingerprints", "keepers", "counts"]
        types = [pa.int32(), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()]
        return pa.table([pa.array(list(c), t) for c, t in zip(zip(*rows), types)], names)

    return (
        repeated.withColumn("shard", F.expr(f"cast(pmod(key, {shards}) AS INT)"))
        .groupBy("shard")
        .applyInArrow(build, "shard int, levels array<binary>, sizes array<bigint>, fingerprints binary, keepers binary, counts binary")
    )


def lines_to_drop(documents: DataFrame, repeated: DataFrame, least_characters: int) -> DataFrame:
    """``id`` and the key hashes of the lines that each document loses."""
    shards = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-repeated.count() // SHARD_KEYS))
    table = documents.sparkSession.sparkContext.broadcast(hash_filter(repeated, F.col("key")))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                lines = find_lines(part.column("text"))
                asked = np.flatnonzero((lines.length >= least_characters) & may_hold(table.value, lines.key))
                row = np.searchsorted(lines.first, asked, side="right") - 1
                columns = (part.column("id").to_numpy()[row], lines.key[asked].view(np.int64), lines.fingerprints(asked).view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["id", "key", "fingerprint"])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, layers = None, []
        for batch in batches:
            of = batch.column("shard").to_numpy() * COPIES + batch.column("copy").to_numpy()
            for a, b in zip(*(lambda cut: (cut[:-1], cut[1:]))(np.concatenate(([0], np.flatnonzero(np.diff(of)) + 1, [len(of)])))):
                if a == b:
                    continue
                run = batch.slice(a, b - a)
                if of[a] != shard:
                    shard, layers = of[a], []
                arrays = run.filter(pc.is_valid(run.column("fingerprints"))).to_pylist()
                for x in arrays:
                    levels = [np.unpackbits(np.frombuffer(bits, np.uint8), count=n).astype(bool) for bits, n in zip(x["levels"], x["sizes"])]
                    layers.append((levels, np.frombuffer(x["fingerprints"], np.int64), np.frombuffer(x["keepers"], np.int64)))
                asked = run.slice(len(arrays))
                ids, keys, prints = (asked.column(c).to_numpy(zero_copy_only=False) for c in ("id", "key", "fingerprint"))
                lost = np.zeros(len(ids), bool)
                for levels, fingerprints, keepers in layers if len(ids) else []:
                    n = numbers(levels, keys.astype(np.int64).view(np.uint64))
                    lost |= (n >= 0) & (fingerprints[n] == prints) & (keepers[n] != ids)
                yield pa.RecordBatch.from_arrays([pa.array(ids[lost].astype(np.int64)), pa.array(keys[lost].astype(np.int64))], ["id", "key"])

    asked = documents.select("id", "text").mapInArrow(ask, "id bigint, key bigint, fingerprint bigint").distinct()
    index = build_shards(repeated, shards).withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))
    dealt = asked.withColumns({"shard": F.expr(f"cast(pmod(key, {shards}) AS INT)"), "copy": F.expr(f"cast(pmod(xxhash64(id), {COPIES}) AS INT)")})
    both = index.unionByName(dealt, allowMissingColumns=True)
    lost = both.repartition("shard", "copy").sortWithinPartitions("shard", "copy", F.col("fingerprints").isNull()).mapInArrow(probe, "id bigint, key bigint")
    return lost.groupBy("id").agg(F.collect_set("key").alias("lost"))


def drop_repeated_lines(documents: DataFrame, least_characters: int = 10) -> DataFrame:
    """Each document with the lines it keeps.

    Returns ``document`` (a struct of the input columns but the text), ``kept``
    (the text that is left), ``n_lines`` and ``n_dropped``; one row for each
    input row.  A null or empty text is one empty line.  Rows that share a
    ``doc_id`` count as one document, and so do all rows whose id is null,
    which come after the others.
    """
    rows = keyed(documents)
    repeated = written(repeated_lines(rows, least_characters), "repeated-lines")
    lost = lines_to_drop(rows, repeated, least_characters)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text")
                lines = find_lines(texts)
                total = np.diff(lines.first)
                dropped = np.zeros(part.num_rows, np.int64)
                kept = texts.to_pylist()
                for i in np.flatnonzero(pc.is_valid(part.column("lost")).to_numpy(zero_copy_only=False)):
                    a, b = lines.first[i], lines.first[i + 1]
                    gone = np.isin(lines.key[a:b].view(np.int64), part.column("lost")[i].values.to_numpy()) & (lines.length[a:b] >= least_characters)
                    dropped[i] = gone.sum()
                    kept[i] = "\n".join(line for line, out in zip(kept[i].split("\n"), gone) if not out)
                yield pa.RecordBatch.from_arrays(
                    [part.column("document"), pa.array(kept, pa.string()), pa.array(total), pa.array(dropped)], ["document", "kept", "n_lines", "n_dropped"]
                )

    joined = packed(documents).join(lost, "id", "left").select("document", "text", "lost")
    kind = joined.schema["document"].dataType.simpleString()
    return joined.mapInArrow(rewrite, f"document {kind}, kept string, n_lines bigint, n_dropped bigint")


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents, all columns, without the lines that repeat across them."""
    return unpacked(drop_repeated_lines(documents), documents.columns, "kept")


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier document holds: what each lost and a digest of the rest."""
    return drop_repeated_lines(read_corpus(spark, data_dir, "documents")).select(
        F.col("document.doc_id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256")
    )
