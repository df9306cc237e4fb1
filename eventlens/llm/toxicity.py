"""Score texts for toxicity and find the sentences at fault: multiple-instance learning.

Labels say whether a whole document is toxic, not where.  Each sentence gets a
probability of its own from its words, and a document is toxic if any sentence
is: the sentences are combined by noisy-or.  Training fits the word weights
through that combination, so they end up telling offending sentences from the
others around them.

Words count whole and by their first four and five bytes, which covers the
endings that a stem takes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.tables import read_corpus
from eventlens.llm.text_words import ALPHANUMERIC, byte_class, find_words, hash_spans, slices, text_bytes

#: Weights in the model; a fixed size, as words are hashed.
WEIGHTS = 1 << 20
#: Most labelled documents that the model is fitted on: harmless and toxic ones.
SAMPLE = (5000, 2000)
SENTENCE_ENDS = byte_class(*b".!?\n")


class Sentences(NamedTuple):
    """Word features of a slice of texts, and the words where sentences begin."""

    features: np.ndarray
    first: np.ndarray
    row: np.ndarray
    begin: np.ndarray
    end: np.ndarray


def find_sentences(texts: pa.Array) -> Sentences:
    words = find_words(texts, ALPHANUMERIC, lower=True)
    spans = [words.end, np.minimum(words.start + 4, words.end), np.minimum(words.start + 5, words.end)]
    features = np.stack([hash_spans(words.data, words.start, end, seed) & np.uint64(WEIGHTS - 1) for seed, end in enumerate(spans, 2)]).astype(np.int32)
    row = words.row()
    number = np.searchsorted(np.flatnonzero(SENTENCE_ENDS[words.data]), words.start)
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (number[1:] != number[:-1])
    first = np.flatnonzero(new)
    return Sentences(features, first, row[first], words.start[first], words.end[np.append(first[1:], len(row)) - 1] if len(row) else first)


def sentence_logits(sentences: Sentences, weights: np.ndarray) -> np.ndarray:
    """Log-odds of each sentence; the last weight is the bias."""
    if not len(sentences.first):
        return np.zeros(0)
    return weights[-1] + np.add.reduceat(weights[sentences.features].sum(axis=0, dtype=np.float64), sentences.first)


def noisy_or(logits: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Minus the log-probability that no sentence of a row is toxic."""
    return np.bincount(row, np.logaddexp(0, logits), rows)


def fit(texts: pa.Array, toxic: np.ndarray, steps: int = 80, rate: float = 0.5, least_documents: int = 4) -> np.ndarray:
    """Weights that make the noisy-or of the sentences agree with the documents' labels."""
    weights = np.zeros(WEIGHTS + 1, np.float32)
    weights[-1] = -7
    if not len(toxic) or not toxic.any():
        return weights
    parts, rows, lengths, done = [], [], [], 0
    holders = np.zeros((2, WEIGHTS), np.int32)
    for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
        found = find_sentences(part.column("text"))
        sizes = np.diff(np.append(found.first, found.features.shape[1]))
        word_row = np.repeat(found.row, sizes)
        pairs = np.unique(np.concatenate([word_row * WEIGHTS + kind for kind in found.features]))
        for label in (0, 1):
            holders[label] += np.bincount(pairs[toxic[done + pairs // WEIGHTS] == label] % WEIGHTS, minlength=WEIGHTS).astype(np.int32)
        parts.append(found.features)
        rows.append(done + found.row)
        lengths.append(sizes)
        done += part.num_rows
    # Features of several toxic documents that are twice as common there as elsewhere; the rest say nothing about a sentence.
    telling = (holders[1] >= least_documents) & (holders[1] * int((~toxic).sum()) > 2 * holders[0] * int(toxic.sum()))
    row, begin = np.concatenate(rows), 0
    kept: list[tuple[np.ndarray, np.ndarray]] = []
    for features, sizes in zip(parts, lengths):
        of = np.repeat(np.arange(begin, begin + len(sizes)), sizes)
        kept += [(of[telling[kind]], kind[telling[kind]]) for kind in features]
        begin += len(sizes)
    sentence, feature = (np.concatenate(x) for x in zip(*kept))
    names, feature = np.unique(feature, return_inverse=True)
    own, past = np.zeros(len(names)), np.full(len(names), 1e-8)
    for _ in range(steps):
        logits = -7 + np.bincount(sentence, own[feature], len(row))
        total = noisy_or(logits, row, len(toxic))
        pull = np.where(toxic, -1 / np.expm1(np.clip(total, 1e-6, 50)), 1.0)
        slope = pull[row] / (1 + np.exp(-logits))
        gradient = np.bincount(feature, slope[sentence], len(names)) + 1e-3 * own
        past += gradient**2
        own -= rate * gradient / np.sqrt(past)
    weights[names] = own
    return weights


def train(documents: DataFrame, labels: DataFrame, sample: tuple[int, int] = SAMPLE) -> np.ndarray:
    """Fit the model on at most ``sample`` labelled documents, harmless and toxic, chosen by a hash of the id.

    Every fifth id by checksum is left out and can serve to measure the model.
    Labels other than 0 and 1, or without an id, are not used.
    """
    usable = labels.filter(~held_out()).select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("toxic")).distinct()
    chosen = [usable.filter(F.col("toxic") == c).orderBy(F.xxhash64("labelled"), "labelled").limit(sample[c]) for c in (0, 1)]
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), F.col("doc_id") == F.col("labelled"))
    table = rows.groupBy("doc_id", "toxic").agg(F.first("text").alias("text")).orderBy("doc_id", "toxic").select("text", "toxic").toArrow().combine_chunks()
    texts = table.column("text").combine_chunks() if table.num_rows else pa.array([], pa.string())
    return fit(texts, table.column("toxic").to_numpy() == 1)


def held_out() -> Column:
    """Whether a ``doc_id`` is kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def toxicity(text: Column, weights: np.ndarray, spark: SparkSession) -> Column:
    """Struct of ``score``, the probability that a text is toxic, and ``sentences``.

    ``sentences`` are the character spans (end exclusive) of the sentences that
    are toxic by themselves.  A null or empty text scores 0.
    """
    model = spark.sparkContext.broadcast(weights)
    spans_type = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf("score double, sentences array<struct<begin:int, end:int>>")
    def score(texts: pa.Array) -> pa.Array:
        scores, spans = [], []
        for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            found = find_sentences(part.column("text"))
            logits = sentence_logits(found, model.value)
            scores.append(-np.expm1(-noisy_or(logits, found.row, part.num_rows)))
            own: list[list[tuple]] = [[] for _ in range(part.num_rows)]
            if (logits > 0).any():
                data, offsets = text_bytes(part.column("text"))
                characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                for i in np.flatnonzero(logits > 0):
                    start = characters[offsets[found.row[i]]]
                    own[found.row[i]].append((int(characters[found.begin[i]] - start), int(characters[found.end[i]] - start)))
            spans += own
        return pa.StructArray.from_arrays([pa.array(np.concatenate(scores or [np.zeros(0)])), pa.array(spans, spans_type)], ["score", "sentences"])

    return score(F.coalesce(text, F.lit("")))


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, all columns, that score below one half."""
    weights = train(documents, labels)
    return documents.filter(toxicity(F.col("text"), weights, documents.sparkSession)["score"] < 0.5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a model fitted on the labels, and its number of toxic sentences."""
    documents = read_corpus(spark, data_dir, "documents")
    weights = train(documents, read_corpus(spark, data_dir, "labels"))
    scored = documents.select("doc_id", toxicity(F.col("text"), weights, spark).alias("found"))
    return scored.select(
        "doc_id", held_out().alias("held_out"), F.col("found.score").alias("score"),
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"), F.size("found.sentences").alias("n_toxic_sentences"),
    )
