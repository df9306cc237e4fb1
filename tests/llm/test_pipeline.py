"""The whole pipeline over a small folder of made-up documents."""

from __future__ import annotations

import os
import sys
import tempfile
from collections import defaultdict

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
corpus_pipeline = pytest.importorskip("corpus_pipeline", exc_type=ModuleNotFoundError)

ITEM = "which of these eleven little words is the longest one here"


def prose(seed: int, n: int = 60) -> str:
    return " ".join(f"w{seed * 1000 + i}" for i in range(n))


def test_batches_hold_the_cleaned_texts(spark, documents):
    line = "This line stands in several documents."
    texts = {
        1: f"{line}\n{prose(1)}", 2: f"{prose(2)}\n{line}", 3: f"{prose(3)} changed", 4: f"{prose(3)}", 5: f"{prose(5)} {ITEM}",
        6: "", 7: None, 8: f"été {prose(8, 5000)}", 9: "short", 10: f"Hello. You are an awful fool. {prose(10)}", 11: f"\n\n{line}",
    }
    toxic = [(i, f"The river {i} is near. You are an awful fool number {i}. {prose(i)}") for i in range(100, 200)]
    kind = [(i, f"The river {i} is near. You are a lovely friend number {i}. {prose(i)}") for i in range(200, 300)]
    folder = tempfile.mkdtemp(prefix="corpus-")
    documents([*texts.items(), (None, "no id, first"), (None, "no id, second"), *toxic, *kind]).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200)) for i, _ in toxic + kind], "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, folder).collect()

    found, batches = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: r.piece):
        found[r.doc_id].append(r.text)
        batches[r.padded_tokens, r.batch].append(r)
    want = {1: [texts[1]], 2: [prose(2)], 3: [texts[3]], 6: [""], 7: [""], 9: ["short"], 11: [""], None: ["no id, first", "no id, second"]}
    assert {i: sorted(found[i]) for i in want} == want
    assert {4, 5, 10, *range(100, 200)} & set(found) == set()
    assert " ".join(found[8]) == texts[8] and len(found[8]) == 3
    assert set(range(200, 300)) <= set(found)
    for (padded, _), members in batches.items():
        assert sorted(r.slot for r in members) == list(range(len(members)))
        assert all(len(r.text.split()) == r.n_tokens <= padded for r in members)


def test_empty_folder(spark, documents):
    folder = tempfile.mkdtemp(prefix="corpus-")
    documents([]).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
