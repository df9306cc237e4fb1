"""Fingerprints: equal for equal texts, alike after an edit, unlike for other texts; and odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from eventlens.llm.fingerprints import build_lexicon, fingerprint, likeness, with_fingerprints


def test_an_edit_leaves_part_of_the_hashes(spark, documents):
    rng = random.Random(3)
    texts = [" ".join(f"w{int(rng.paretovariate(0.4)) % 5000}" for _ in range(rng.choice([30, 300, 2000]))) for _ in range(150)]
    lexicon = build_lexicon(documents(list(enumerate(texts))))
    rows = [(t, t[: len(t) * 2 // 3] + o[: len(t) // 3], o) for t, o in zip(texts, texts[1:])]
    pairs = spark.createDataFrame(rows, "a string, b string, c string")
    prints = pairs.select(*[fingerprint(F.col(c), lexicon).alias(c) for c in "abc"])
    got = prints.select(likeness(F.col("a"), F.col("b")).alias("edited"), likeness(F.col("a"), F.col("c")).alias("other"), likeness(F.col("a"), F.col("a")).alias("own")).collect()
    assert all(r.own == 1 for r in got)
    assert sum(r.edited > 2 * r.other for r in got) > 0.95 * len(got)


def test_only_words_of_the_band_count(spark, documents):
    table = documents([(i, f"always word{i // 4} once{i}") for i in range(400)])
    # ln(400 / 4) = 4.6: the words that four documents share.
    lexicon = build_lexicon(table, (3.0, 5.0))
    got = {r.doc_id: r.fingerprint for r in with_fingerprints(table, lexicon).collect()}
    assert sum(got[i] == got[i // 4 * 4] for i in range(400)) > 390
    assert len(set(got.values())) > 95


def test_odd_rows(spark, documents):
    table = documents([(1, None), (2, ""), (3, "..."), (4, "!!!"), (5, "One, two"), (5, "one TWO two"), (None, "x " * 50_000), (6, "x")]).withColumn("fingerprint", F.lit(1))
    out = with_fingerprints(table)
    assert out.columns == table.columns
    got = [(r.doc_id, r.fingerprint) for r in out.collect()]
    prints = dict(got)
    assert prints[1] == prints[2] and len({prints[i] for i in (1, 3, 4, 6)}) == 4
    assert len({p for i, p in got if i == 5}) == 1 and prints[None] == prints[6]
    assert with_fingerprints(documents([])).collect() == []
