"""Ranked search against scoring every document, on whole tables and small odd rows."""

from __future__ import annotations

import os

import brute
import numpy as np
import pytest

from eventlens.llm import ranked_search


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_benchmark_search_matches_scoring_all_documents(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    texts = [tuple(r) for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{path}/benchmark.parquet").select("item_id", "text").collect()]
    assert rows(ranked_search.benchmark_search(spark, path)) == sorted(brute.ranked_search(texts, items), key=repr)


def test_ties_small_shards_and_blocks(spark, documents, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 3)
    texts = [(i, f"common word{i % 7} {'rare ' * (i % 3)}É{i % 5}") for i in range(200)]
    texts += [(None, "common rare"), (None, None), (300, ""), (301, "..."), (302, "COMMON " * 50_000), (303, "common rare"), (303, "common rare")]
    queries = [("a", "Common rare é3"), ("a", "word1, word2 word1"), (None, "rare"), ("b", None), ("c", "unheard"), ("d", "common common")]
    table = documents(texts)
    asked = spark.createDataFrame([(*q, 1) for q in queries], "name string, text string, score int")
    for k in (1, 10, 500):
        assert rows(ranked_search.search_documents(table, asked, "name", k, shard_entries=40)) == sorted(brute.ranked_search(texts, queries, k), key=repr)


def test_search_stops_early_without_losing_a_document():
    rng = np.random.default_rng(5)
    met = 0
    for _ in range(200):
        held = rng.random((300, 6)) < rng.random(6)
        row, term = np.nonzero(held)
        impact = rng.integers(1, rng.choice([5, 1000]), len(row))
        first = np.concatenate(([0], np.cumsum(held.sum(1))))
        lists = ranked_search.impact_lists(np.arange(300), first, term, impact, 6)
        asked, k = np.flatnonzero(rng.random(6) < 0.5), int(rng.integers(1, 20))
        total = np.bincount(row, np.where(np.isin(term, asked), impact, 0), 300).astype(int)
        found, scores = ranked_search.best_matches(lists, asked, k, np.zeros(0, np.int64), step=1)
        assert (total[found] == scores).all() and len(set(found)) == len(found)
        met += len(found)
        missed = np.setdiff1d(np.flatnonzero(total), found)
        assert len(missed) == 0 or np.sort(scores)[-k] > total[missed].max()
    assert met < 200 * 150


def test_empty_tables_give_no_rows(spark, documents):
    queries = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert ranked_search.search_documents(documents([]), queries, "item_id").collect() == []
    assert ranked_search.search_documents(documents([(1, "a")]), queries.limit(0), "item_id").collect() == []
