"""Align the tokens of two tokenizers and count which of them go together.

Both tokenizers cut the same bytes, so places where a token of each ends cut a
text into groups: the least spans that both cover with whole tokens.  Every
token of one side in a group is linked to every token of the other.  Over a corpus,
the number of documents that link two tokens tells which token of one
vocabulary stands for one of the other, for example to carry embeddings over.

Tasks work on Arrow arrays throughout: token lists are flattened beside the
index of their document, segmented cumulative sums give the byte where each
token ends, and hash joins on (document, end) find the shared ends.  Links are grouped
per document, counted per batch, and Spark adds up these partial counts.

Each document then needs the counts of its own links.  Pairs that more than a
set share of the documents hold are few, whatever the size of the corpus, and
go to all tasks; only the rest is joined through a shuffle.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.tables import keyed, original_id, read_corpus, written
from eventlens.llm.text_words import ranges, slices

#: How byte-level vocabularies of this family cut a text into words before they merge bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pairs in this share of the documents or more are sent to all tasks: at most (links of a mean document) / share of them.
FREQUENT_SHARE = 1 / 2000
#: Groups with more links than this are counted per token first, so that long runs of one character can't fill the memory.
WIDE_GROUP = 64
#: Tokens, groups and links of each document; a pair is one number, the first id times 2**32 plus the second.
LINKS = "row bigint, id bigint, n_first bigint, n_second bigint, n_groups bigint, n_links bigint, groups_sha256 string, pairs array<bigint>, times array<bigint>"


@dataclass
class Encoder:
    """Turns texts into token ids; ``pieces`` holds the bytes of each id."""

    encode: Callable[[list[str]], list[list[int]]]
    pieces: pa.Array


def byte_level_tokens(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The bytes of each entry: printable characters stand for themselves, the 256th and later ones for the other bytes in turn."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    return {bytes(byte[c] for c in entry): i for entry, i in vocabulary.items()}


def byte_level_encoder(definition: bytes) -> Encoder:
    """Encoder for a byte-level BPE given as tokenizer JSON; it sees a blank before each text.

    Ids of such a vocabulary follow the order of its merges.  Special tokens are ordinary text.
    """
    content = json.loads(definition)
    special = {entry["content"] for entry in content["added_tokens"]}
    ranks = byte_level_tokens({entry: i for entry, i in content["model"]["vocab"].items() if entry not in special})
    bpe = tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return Encoder(lambda texts: [bpe.encode_ordinary(" " + text) for text in texts], _by_id(ranks))


def piece_encoder(model: bytes) -> Encoder:
    """Encoder for a SentencePiece model, which puts a blank before each text by itself."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    tokens = {}
    for i in range(pieces.get_piece_size()):
        piece = pieces.id_to_piece(i)
        tokens[i] = bytes([int(piece[1:-1], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()
    return Encoder(lambda texts: pieces.encode(texts, num_threads=1), pa.array([tokens[i] for i in range(len(tokens))], pa.binary()))


def _by_id(tokens: dict[bytes, int]) -> pa.Array:
    pieces = [b""] * (max(tokens.values()) + 1)
    for token, i in tokens.items():
        pieces[i] = token
    return pa.array(pieces, pa.binary())


def same_bytes(ids: pa.ListArray, encoder: Encoder, wanted: pa.Array) -> pa.Array:
    """Whether the tokens of each document add up to its bytes."""
    pieces = encoder.pieces.take(pc.list_flatten(ids))
    return pc.equal(pc.binary_join(pa.ListArray.from_arrays(ids.offsets, pieces), b""), wanted)


def token_ends(ids: pa.ListArray, encoder: Encoder, before: pa.Array) -> pa.Table:
    """``document, end, at`` of all tokens: the document's index, the byte in it where the token ends, the token's place."""
    document = pc.list_parent_indices(ids)
    reached = pc.cumulative_sum(pc.binary_length(encoder.pieces).cast(pa.int64()).take(pc.list_flatten(ids)))
    return pa.table({"document": document, "end": pc.subtract(reached, before.take(document)), "at": pa.array(np.arange(len(document)))})


def joined_ids(ids: pa.ListArray, encoder: Encoder, edges: np.ndarray) -> pa.Array:
    """The ids of each group as decimal numbers between commas."""
    numbers = pc.cast(pa.array(np.arange(len(encoder.pieces))), pa.string()).take(pc.list_flatten(ids))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), numbers), ",")


def group_links(ids: list[np.ndarray], edges: list[np.ndarray]) -> pa.Table:
    """``group, pair, times``: the links of each group, where equal links may take several rows.

    ``edges`` holds the first token of each group, and the number of tokens at the end, for both sides.
    """
    size = [np.diff(e) for e in edges]
    wide = size[0] * size[1] > WIDE_GROUP
    group = np.repeat(np.arange(len(wide)), size[0])
    near = ~wide[group]
    own, group = ids[0][near].astype(np.int64), group[near]
    other = ids[1][ranges(edges[1][group], edges[1][group + 1])]
    times = size[1][group]
    parts = [pa.table({"group": np.repeat(group, times), "pair": (np.repeat(own, times) << 32) + other, "times": np.ones(len(other), np.int64)})]
    if wide.any():
        counted = []
        for side in (0, 1):
            of = np.repeat(np.arange(len(wide)), size[side])
            tokens = pa.table({"group": of[wide[of]], "token": ids[side][wide[of]].astype(np.int64)})
            counted.append(tokens.group_by(["group", "token"], use_threads=False).aggregate([([], "count_all")]))
        both = counted[0].join(counted[1], "group", join_type="inner", right_suffix="_second", use_threads=False)
        pair = (both["token"].to_numpy() << 32) + both["token_second"].to_numpy()
        parts.append(pa.table({"group": both["group"], "pair": pair, "times": pc.multiply(both["count_all"], both["count_all_second"])}))
    return pa.concat_tables(parts)


def align(texts: pa.Array, first: Encoder, second: Encoder) -> dict[str, pa.Array]:
    """The columns of ``LINKS`` but the ids, for the texts of a batch."""
    encoders = (first, second)
    rows = np.flatnonzero(pc.fill_null(pc.greater(pc.binary_length(texts), 0), False).to_numpy(zero_copy_only=False))
    spoken = texts.take(pa.array(rows))
    wanted = pc.binary_join_element_wise("", spoken, " ").cast(pa.binary())
    ids = [pa.array(e.encode(spoken.to_pylist()), pa.list_(pa.int32())) for e in encoders]
    exact = pc.and_(*[same_bytes(i, e, wanted) for i, e in zip(ids, encoders)])
    rows, wanted, ids = rows[exact.to_numpy(zero_copy_only=False)], wanted.filter(exact), [i.filter(exact) for i in ids]

    before = pa.array(np.concatenate(([0], np.cumsum(pc.binary_length(wanted).to_numpy(), dtype=np.int64)))[:-1])
    ends = [token_ends(i, e, before) for i, e in zip(ids, encoders)]
    shared = ends[0].join(ends[1], ["document", "end"], join_type="inner", right_suffix="_second", use_threads=False)
    closing = [np.sort(shared[at].to_numpy()) for at in ("at", "at_second")]
    edges = [np.concatenate(([0], last + 1)) for last in closing]
    document = ends[0]["document"].to_numpy()[closing[0]]
    groups = np.searchsorted(document, np.arange(len(rows) + 1))

    sides = pc.binary_join_element_wise(*[joined_ids(i, e, g) for i, e, g in zip(ids, encoders, edges)], "|")
    described = pc.binary_join(pa.ListArray.from_arrays(pa.array(groups, pa.int32()), sides), ";")
    links = group_links([pc.list_flatten(i).to_numpy() for i in ids], edges)
    links = links.set_column(0, "document", pa.array(document[links["group"].to_numpy()]))
    links = links.group_by(["document", "pair"], use_threads=False).aggregate([("times", "sum")])
    links = links.take(pa.array(np.argsort(links["document"].to_numpy(), kind="stable"))).combine_chunks()

    def everywhere(values: np.ndarray) -> pa.Array:
        out = np.zeros(len(texts), np.int64)
        out[rows] = values
        return pa.array(out)

    total = np.concatenate(([0], np.cumsum(links["times_sum"].to_numpy())))
    held = np.searchsorted(links["document"].to_numpy(), np.arange(len(rows) + 1))
    digests = np.full(len(texts), "", object)
    digests[rows] = [hashlib.sha256(x).hexdigest() for x in described.cast(pa.binary()).to_pylist()]
    offsets = pa.array(np.concatenate(([0], np.cumsum(everywhere(np.diff(held)).to_numpy()))), pa.int32())
    return {
        "n_first": everywhere(pc.list_value_length(ids[0]).to_numpy()),
        "n_second": everywhere(pc.list_value_length(ids[1]).to_numpy()),
        "n_groups": everywhere(np.diff(groups)),
        "n_links": everywhere(np.diff(total[held])),
        "groups_sha256": pa.array(digests, pa.string()),
        "pairs": pa.ListArray.from_arrays(offsets, one_chunk(links["pair"])),
        "times": pa.ListArray.from_arrays(offsets, one_chunk(links["times_sum"])),
    }


def one_chunk(column: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)


def token_links(documents: DataFrame, first: bytes, second: bytes) -> DataFrame:
    """The columns of ``LINKS`` for each document, ``row`` being a number of its own."""
    shared = documents.sparkSession.sparkContext.broadcast((first, second))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = byte_level_encoder(shared.value[0]), piece_encoder(shared.value[1])
        for batch in batches:
            for part in slices(batch, "text"):
                columns = {"row": part.column("row"), "id": part.column("id"), **align(part.column("text"), *encoders)}
                yield pa.RecordBatch.from_pydict(columns)

    return documents.select(F.monotonically_increasing_id().alias("row"), "id", "text").mapInArrow(run, LINKS)


def pair_counts(links: DataFrame) -> DataFrame:
    """``pair``, the number of documents that link it, and whether no other pair of its first token has more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = pa.table({"pair": batch.column("pairs").flatten()})
            yield from pairs.group_by("pair", use_threads=False).aggregate([([], "count_all")]).rename_columns(["pair", "n"]).to_batches()

    counts = links.select("pairs").mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n_holders"))
    counts = written(counts.withColumn("first", F.shiftright("pair", 32)), "token-pair-counts")
    # One row for each id of the first vocabulary at most.
    highest = counts.groupBy("first").agg(F.max("n_holders").alias("highest"))
    return counts.join(F.broadcast(highest), "first").select("pair", "n_holders", (F.col("n_holders") == F.col("highest")).alias("best"))


def sum_frequent(links: DataFrame, frequent: pa.Table) -> DataFrame:
    """Each row of ``links`` with ``n_best`` and ``count_sum`` over its frequent pairs, and only the other pairs left."""
    frequent = frequent.sort_by("pair")
    shared = links.sparkSession.sparkContext.broadcast([frequent[c].to_numpy() for c in ("pair", "n_holders", "best")])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, holders, best = shared.value
        for batch in batches:
            pairs, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
            edges = np.concatenate(([0], np.cumsum(batch.column("pairs").value_lengths().to_numpy())))
            place = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            hit = known[place] == pairs if len(known) else np.zeros(len(pairs), bool)
            place = place[hit]

            def per_row(values: np.ndarray) -> np.ndarray:
                return np.diff(np.concatenate(([0], np.cumsum(values)))[edges])

            counts, tops = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
            if len(place):
                counts[hit], tops[hit] = times[hit] * holders[place], times[hit] * best[place]
            rest = pa.array(np.concatenate(([0], np.cumsum(per_row((~hit).astype(np.int64))))), pa.int32())
            columns = {c: batch.column(c) for c in batch.schema.names} | {
                "pairs": pa.ListArray.from_arrays(rest, pa.array(pairs[~hit])), "times": pa.ListArray.from_arrays(rest, pa.array(times[~hit])),
                "n_best": pa.array(per_row(tops)), "count_sum": pa.array(per_row(counts)),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return links.mapInArrow(add, f"{LINKS}, n_best bigint, count_sum bigint")


def align_tokens(documents: DataFrame, first: bytes, second: bytes) -> DataFrame:
    """How the tokens of each document fall together under two tokenizers.

    ``first`` is the JSON definition of a byte-level BPE, ``second`` a
    SentencePiece model.  Returns, for each input row, ``doc_id``, ``n_first`` and
    ``n_second`` (tokens), ``n_groups``, ``n_links``, ``groups_sha256``, ``n_best`` (links that as many documents
    hold as any link of the first token) and ``count_sum`` (the number of
    documents that hold a link, added up over the links).  Null and empty texts, and texts that a
    tokenizer can't give back byte for byte, have no tokens: all numbers are
    0 and the digest is empty.  Repeated rows are documents of their own; other columns are ignored.
    """
    links = written(token_links(keyed(documents), first, second), "token-links")
    counts = written(pair_counts(links), "token-pairs")
    least = links.filter("n_links > 0").count() * FREQUENT_SHARE
    summed = written(sum_frequent(links, counts.filter(F.col("n_holders") >= least).toArrow()), "token-sums")
    rest = (
        summed.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
        .select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
        .join(counts.filter(F.col("n_holders") < least), "pair")
        .groupBy("row")
        .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("n_holders")).alias("more_count"))
    )
    return summed.join(rest, "row", "left").select(
        original_id().alias("doc_id"), "n_first", "n_second", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_count", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )


def token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The documents under two public tokenizers, found in ``tokenizer_dir`` or else the folder TOKENIZER_DIR names."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    models = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(folder, name), "rb") as file:
            models.append(file.read())
    return align_tokens(read_corpus(spark, data_dir, "documents"), *models).withColumnsRenamed({"n_first": "n_a", "n_second": "n_b"})
