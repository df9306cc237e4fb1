"""Ranked lexical search with the Best Position Algorithm.

A document's score for a query is the sum of its impacts: one per query term
that it holds, larger for rare terms, for more occurrences and for shorter
documents.  Documents are read once and leave only their counts of query
terms.  Tasks then take these in shards that fit memory and sort each term's
documents by impact.

A search reads the lists of its terms from the top, all in step.  Each new
document is scored at once by direct access to its other terms, which also
tells its positions in those lists.  A list's best position is the last one up
to which every entry has been seen, in either way.  No unseen document can
score more than the sum of the impacts at the best positions, so the search
stops as soon as the k-th best score is strictly above that sum; documents
that tie with the k-th are always found.

Each task keeps its k best documents per query, and Spark ranks those of all
tasks.  All scores are integers, so results don't depend on how documents are
dealt over tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.hash_filter import hash_filter, may_hold
from eventlens.llm.tables import keyed, original_id, read_corpus, written
from eventlens.llm.text_words import ALPHANUMERIC, find_words, hash_spans, ranges, slices

#: Entries in the impact lists of a shard, about 50 bytes each; a task works on one shard at a time.
SHARD_ENTRIES = 2_000_000
#: Query terms in one pass over the documents' counts; more queries take more passes.
BLOCK_TERMS = 500_000
#: Entries read from each list before the first look at the stopping threshold; doubled from look to look.
FIRST_STEP = 32


class ImpactLists(NamedTuple):
    """Entries of a shard, document by document, and the order that sorts them into one list per term."""

    ids: np.ndarray
    first: np.ndarray
    term: np.ndarray
    impact: np.ndarray
    order: np.ndarray
    place: np.ndarray
    start: np.ndarray


def impact_lists(ids: np.ndarray, first: np.ndarray, term: np.ndarray, impact: np.ndarray, n_terms: int) -> ImpactLists:
    order = np.lexsort((-impact, term))
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    return ImpactLists(ids, first, term, impact, order, place, np.searchsorted(term[order], np.arange(n_terms + 1)))


def best_matches(lists: ImpactLists, terms: np.ndarray, k: int, known: np.ndarray, step: int = FIRST_STEP) -> tuple[np.ndarray, np.ndarray]:
    """Rows and scores of the documents seen until no other one can be among the ``k`` best.

    ``known`` holds scores that documents of other shards have reached.
    """
    begin, end = lists.start[terms], lists.start[terms + 1]
    terms, begin, end = terms[end > begin], begin[end > begin], end[end > begin]
    wanted = np.zeros(len(lists.start) - 1, bool)
    wanted[terms] = True
    owner = np.repeat(np.arange(len(lists.ids)), np.diff(lists.first))
    seen = np.zeros(len(lists.order), bool)
    met = np.zeros(len(lists.ids), bool)
    best, read = begin.copy(), begin.copy()
    rows, scores, top = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], known
    while (best < end).any():
        upto = np.minimum(read + step, end)
        new = np.unique(owner[lists.order[ranges(read, upto)]])
        new = new[~met[new]]
        met[new] = True
        entries = ranges(lists.first[new], lists.first[new + 1])
        hit = wanted[lists.term[entries]]
        seen[lists.place[entries[hit]]] = True
        total = np.concatenate(([0], np.cumsum(np.where(hit, lists.impact[entries], 0))))
        edges = np.concatenate(([0], np.cumsum(lists.first[new + 1] - lists.first[new])))
        rows.append(new)
        scores.append(total[edges[1:]] - total[edges[:-1]])
        top = np.concatenate((top, scores[-1]))
        top = np.partition(top, len(top) - k)[-k:] if len(top) > k else top
        for i in np.flatnonzero(best < end):
            unseen = np.argmin(seen[best[i] : end[i]])
            best[i] = end[i] if seen[best[i] + unseen] else best[i] + unseen
        threshold = lists.impact[lists.order[best[best < end] - 1]].sum()
        if len(top) == k and top.min() > threshold:
            break
        read, step = upto, 2 * step
    return np.concatenate(rows), np.concatenate(scores)


def query_terms(queries: DataFrame, id_column: str) -> DataFrame:
    """``query`` (a number of its own for each row), ``query_id`` and the distinct ``terms`` as hashes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = find_words(batch.column("text"), ALPHANUMERIC, lower=True)
            hashes = hash_spans(words.data, words.start, words.end).view(np.int64)
            terms = [np.unique(hashes[a:b]) for a, b in zip(words.first[:-1], words.first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("query"), batch.column("query_id"), pa.array(terms, pa.list_(pa.int64()))], ["query", "query_id", "terms"])

    rows = queries.select(F.monotonically_increasing_id().alias("query"), F.col(id_column).alias("query_id"), "text")
    return rows.mapInArrow(cut, f"query bigint, query_id {rows.schema['query_id'].dataType.simpleString()}, terms array<bigint>")


def term_counts(documents: DataFrame, table: np.ndarray) -> DataFrame:
    """``id``, number of words, and the terms that pass the filter with their occurrences, of every document with a word."""
    shared = documents.sparkSession.sparkContext.broadcast(table)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column("text"), ALPHANUMERIC, lower=True)
                hashes, row = hash_spans(words.data, words.start, words.end), words.row()
                passed = may_hold(shared.value, hashes)
                hashes, row = hashes[passed], row[passed]
                order = np.lexsort((hashes, row))
                hashes, row = hashes[order], row[order]
                change = np.flatnonzero(np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])))) if len(row) else np.zeros(0, np.int64)
                offsets = pa.array(np.searchsorted(row[change], np.arange(part.num_rows + 1)), pa.int32())
                times = np.diff(np.append(change, len(row)))
                found = pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(words.counts(), pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(hashes[change].view(np.int64))),
                     pa.ListArray.from_arrays(offsets, pa.array(times, pa.int64()))],
                    ["id", "n_words", "terms", "times"],
                )
                yield found.filter(pa.array(words.counts() > 0))

    return documents.select("id", "text").mapInArrow(count, "id bigint, n_words bigint, terms array<bigint>, times array<bigint>")


def search_block(counts: DataFrame, block: pa.Table, n_documents: int, n_all_words: int, k: int, shard_entries: int) -> DataFrame:
    """``query``, ``id`` and ``score`` of each task's ``k`` best documents for each query of a block."""
    terms, first = np.unique(block.column("term").to_numpy(), return_index=True)
    frequency = block.column("n_holders").to_numpy()[first]
    weight = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in frequency.tolist()], np.int64)
    order = np.argsort(block.column("query").to_numpy(), kind="stable")
    numbers, begin = np.unique(block.column("query").to_numpy()[order], return_index=True)
    members = np.split(np.searchsorted(terms, block.column("term").to_numpy()[order]), begin[1:])
    shared = counts.sparkSession.sparkContext.broadcast((terms, weight, numbers, members))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[ImpactLists]:
        terms, weight, _, _ = shared.value
        held, size = [], 0
        for batch in batches:
            asked, times = (batch.column(c).flatten().to_numpy() for c in ("terms", "times"))
            code = np.minimum(np.searchsorted(terms, asked), len(terms) - 1)
            known = (terms[code] == asked) & (weight[code] > 0)
            row = np.repeat(np.arange(batch.num_rows), batch.column("terms").value_lengths().to_numpy())[known]
            code, times = code[known], times[known]
            length = 50 + 50 * batch.column("n_words").to_numpy() * n_documents // n_all_words
            held.append((batch.column("id").to_numpy(), np.bincount(row, minlength=batch.num_rows), code, weight[code] * (1_000_000_000 * times // (1000 * times + 20 * length[row]))))
            size += len(code)
            if size >= shard_entries:
                yield joined(held)
                held, size = [], 0
        if size:
            yield joined(held)

    def joined(held: list[tuple[np.ndarray, ...]]) -> ImpactLists:
        ids, entries, code, impact = (np.concatenate(x) for x in zip(*held))
        return impact_lists(ids, np.concatenate(([0], np.cumsum(entries))), code, impact, len(shared.value[0]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, _, numbers, members = shared.value
        nothing = (np.zeros(0, np.int64), np.zeros(0, np.int64))
        leaders = [nothing] * len(numbers)
        for lists in shards(batches):
            for i, own in enumerate(members):
                ids, scores = leaders[i]
                rows, new = best_matches(lists, own, k, scores)
                ids, scores = np.concatenate((ids, lists.ids[rows])), np.concatenate((scores, new))
                kept = np.lexsort((ids, -scores))[:k]
                leaders[i] = ids[kept], scores[kept]
        query = np.repeat(numbers, [len(ids) for ids, _ in leaders])
        ids, scores = (np.concatenate(x) for x in zip(nothing, *leaders))
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (query, ids, scores)], ["query", "id", "score"])

    return counts.mapInArrow(search, "query bigint, id bigint, score bigint")


def search_documents(documents: DataFrame, queries: DataFrame, id_column: str, k: int = 50, shard_entries: int = SHARD_ENTRIES) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each row of ``queries``.

    Returns ``query_id, rank, doc_id, score``; equal scores come by ascending
    ``doc_id``, null ids last.  Terms are runs of digits, letters (A-Z lower-cased)
    and characters beyond ASCII, in whole texts.  Null and empty texts match nothing,
    repeated rows are documents or queries of their own, an empty table on
    either side gives no rows, and other columns are ignored.
    """
    asked = written(query_terms(queries, id_column), "search-queries")
    by_term = asked.select("query", F.explode("terms").alias("term"))
    counts = written(term_counts(keyed(documents), hash_filter(by_term, F.col("term"))), "search-counts")
    n_documents, n_all_words = counts.agg(F.count("*"), F.sum("n_words")).first()
    holders = counts.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n_holders"))
    known = written(by_term.join(holders, "term"), "search-terms")
    blocks = max(1, -(-known.count() // BLOCK_TERMS))
    found = []
    for i in range(blocks):
        block = known.filter(F.pmod(F.xxhash64("query"), F.lit(blocks)) == i).toArrow()
        if block.num_rows:
            found.append(search_block(counts, block, n_documents, n_all_words, k, shard_entries))
    if not found:
        found = [counts.sparkSession.createDataFrame([], "query bigint, id bigint, score bigint")]
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)
    return ranked.join(asked.select("query", "query_id"), "query").select("query_id", "rank", original_id().alias("doc_id"), "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents nearest to each benchmark item by shared terms."""
    found = search_documents(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"), "item_id")
    return found.withColumnRenamed("query_id", "item_id")
