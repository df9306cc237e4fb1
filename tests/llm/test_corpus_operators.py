"""Corpus operators against plain versions, on whole tables and on small odd rows."""

from __future__ import annotations

import os
from collections import Counter

import brute
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventlens.llm import (
    decontamination, language_divergence, line_dedup, near_copies, packing, passage_dedup, personal_data, sharding, toxicity, web_archive,
)
from eventlens.session import scratch_dir

PASSAGE = " ".join(f"word{i}" for i in range(60))
LINE = "All rights are reserved by nobody."
#: Invented rows: copies, null and empty texts, blanks only, a long text, contact data made up for the test.
ROWS = [
    (1, PASSAGE), (2, "Before. " + PASSAGE + " after"), (3, PASSAGE.upper()), (4, None), (5, ""), (6, " \n\t"), (7, "one two"), (8, "One TWO"),
    (9, f"{LINE}\nfirst"), (10, f"  {LINE.upper()}\r\nsecond\n\n{LINE}"), (11, "é" * 40 + "\n" + "é" * 40), (12, "x " * 20_000), (13, "x " * 20_000),
    (14, "mail a.b@c-d.org_x@y.zz or +1 (319) 555-5132, 4799 1346-8104 4206, 4799134681044207, 1.2.3.4.5.6.7.8, 256.1.1.1 and 007.01.1.1"), (15, "1" * 30_000 + "." + "a" * 30_000),
]
BENCHMARK = [(1, "the first item has eleven different words, so it makes two windows"), (2, "one TWO"), (3, None), (4, "..."), (None, "second")]


def rows(df, *columns):
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_tables_match_the_plain_versions(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    texts = [tuple(r) for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{path}/benchmark.parquet").select("item_id", "text").collect()]
    pages = [tuple(r) for r in spark.read.parquet(f"{path}/pages.parquet").select("page_id", "html").collect()]
    expected = {
        decontamination.benchmark_contamination: brute.contamination(texts, items),
        near_copies.near_copies: brute.near_copies(texts),
        line_dedup.repeated_line_removal: brute.line_removal(texts),
        passage_dedup.repeated_passage_removal: brute.passage_removal(texts),
        web_archive.page_archive: brute.page_records(pages),
        language_divergence.language_quality: brute.text_counts(texts),
        personal_data.personal_data_spans: brute.personal_data(texts),
    }
    for job, want in expected.items():
        want = sorted(want, key=repr)
        got = job(spark, path)
        assert rows(got, *got.columns[: len(want[0])]) == want, job.__name__


def test_odd_rows_match_the_plain_versions(spark, documents):
    table = documents(ROWS)
    benchmark = spark.createDataFrame(BENCHMARK, "item_id bigint, text string")
    found = decontamination.find_benchmark_items(table, benchmark)
    assert rows(found, "doc_id", "n_words", "n_hit") == sorted([r[:3] for r in brute.contamination(ROWS, BENCHMARK)], key=repr)
    assert rows(near_copies.near_copy_groups(table, 3, 90), "doc_id", "n_shingles", "component_id", "n_links") == sorted(brute.near_copies(ROWS), key=repr)
    lines = line_dedup.drop_repeated_lines(table)
    assert rows(lines, "document.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256)) == sorted(brute.line_removal(ROWS), key=repr)
    passages = passage_dedup.remove_repeated_passages(table)
    assert rows(passages, "document.doc_id", "n_words", "n_removed", F.sha2("kept", 256)) == sorted(brute.passage_removal(ROWS), key=repr)
    spans = {r.doc_id: Counter(s.kind for s in r.spans) for r in personal_data.personal_data(table).collect()}
    wanted = {r[0]: Counter({k: n for k, n in zip(personal_data.KINDS, r[1:5]) if n}) for r in brute.personal_data(ROWS)}
    assert {i: +c - Counter(identifier=c["identifier"]) for i, c in spans.items()} == wanted
    counts = language_divergence.judge_language(table)
    assert rows(counts, "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == sorted(brute.text_counts(ROWS), key=repr)


def test_patterned_words_and_lines_are_not_taken_for_copies(spark, documents):
    a, b = "a", "b"
    while len(a) < 4096:
        a, b = a + b, b + a
    # Made up for the test: two words that sums of powers can't tell apart in 64-bit arithmetic.
    table = documents([(1, a), (2, b), (3, f"{a} " * 60), (4, f"{b} " * 60)])
    assert rows(line_dedup.drop_repeated_lines(table), "n_dropped") == [(0,)] * 4
    assert rows(near_copies.near_copy_groups(table, 3, 90), "component_id") == [(1,), (2,), (3,), (4,)]
    assert rows(passage_dedup.remove_repeated_passages(table), "document.doc_id", "n_removed") == [(1, 0), (2, 0), (3, 0), (4, 0)]
    found = decontamination.find_benchmark_items(table, spark.createDataFrame([(1, a)], "item_id bigint, text string"))
    assert rows(found, "doc_id", "n_hit") == [(1, 1), (2, 0), (3, 60), (4, 0)]


def test_null_ids_repeated_rows_and_empty_tables(spark, documents):
    table = documents([(None, PASSAGE), (1, PASSAGE), (1, PASSAGE), (None, LINE), (2, LINE)])
    nothing = documents([])
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert rows(near_copies.near_copy_groups(table, 3, 90), "component_id") == [(1,), (1,), (1,), (2,), (2,)]
    assert rows(near_copies.without_near_copies(table), "doc_id") == [(1,), (2,)]
    assert rows(line_dedup.drop_repeated_lines(table), "document.doc_id", "n_dropped") == [(1, 0), (1, 0), (2, 0), (None, 1), (None, 1)]
    assert rows(passage_dedup.remove_repeated_passages(table), "document.doc_id", "n_removed") == [(1, 0), (1, 0), (2, 0), (None, 0), (None, 60)]
    for df in (table, nothing):
        n = df.count()
        assert decontamination.find_benchmark_items(df, benchmark).filter("n_hit = 0").count() == n
        assert toxicity.without_toxic(df, labels).columns == df.columns
        assert toxicity.without_toxic(df, labels).count() == n
        assert line_dedup.without_repeated_lines(df).columns == df.columns
        assert passage_dedup.remove_repeated_passages(df).count() == near_copies.near_copy_groups(df).count() == n
        assert packing.pack(df).count() == personal_data.personal_data(df).count() == language_divergence.judge_language(df).count() == n
        assert sharding.write_shuffled_shards(df, scratch_dir(spark, "shards"), shards=3).count() == n


def test_shards_hold_every_record_once_in_random_order(spark, documents):
    table = documents([(i, f"text {i}") for i in range(1000)])
    got = sharding.write_shuffled_shards(table, scratch_dir(spark, "shards"), shards=7, bucket_bytes=10_000).select("document.doc_id", "text", "shard", "slot").collect()
    sizes = Counter(r.shard for r in got)
    assert sorted((r.doc_id, r.text) for r in got) == sorted((i, f"text {i}") for i in range(1000))
    assert max(sizes.values()) - min(sizes.values()) <= 1 and len(sizes) == 7
    assert sorted((r.shard, r.slot) for r in got) == [(s, i) for s in range(7) for i in range(sizes[s])]
    order = [r.doc_id for r in sorted(got, key=lambda r: (r.shard, r.slot))]
    assert abs(np.corrcoef(order, np.arange(1000))[0, 1]) < 0.15


def test_bucket_bounds_need_the_least_padding():
    counts = np.array([0, 5, 0, 1, 7, 0, 2, 3])
    padding = lambda bounds: sum(n * (min(b for b in bounds if b >= length) - length) for length, n in enumerate(counts) if n)
    best = min(padding({7, a, b}) for a in range(1, 8) for b in range(1, 8))
    assert padding(packing.bucket_bounds(counts, 3)) == best


def test_batches_keep_the_budget_and_cover_every_word(spark, documents):
    texts = {i: " ".join(["né"] * (i % 50)) + " " for i in range(300)} | {300: "long " * 5000}
    got = packing.pack(documents(list(texts.items())), context=1000, buckets=4, batch_tokens=4000).collect()
    batches = Counter((r.padded_tokens, r.batch) for r in got)
    assert all(padded * n <= 4000 for (padded, _), n in batches.items())
    assert len({(r.padded_tokens, r.batch, r.slot) for r in got}) == len(got)
    assert all(len(texts[r.doc_id][r.begin : r.end].split()) == r.n_tokens <= r.padded_tokens for r in got)
    assert sum(r.n_tokens for r in got) == sum(len(t.split()) for t in texts.values())


def test_toxic_sentences_are_found_in_documents_not_trained_on(spark, documents):
    # Invented words stand for insults.
    clean = "The sun is warm today. We walk to the river! Is it late?"
    texts = [(i, f"{clean} You grumblo{'xyz'[i % 3]} fool number {i}. {clean}" if i % 4 == 0 else f"{clean} Number {i} is fine.") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id bigint, toxic int")
    table = documents(texts)
    weights = toxicity.train(table, labels)
    got = table.select("doc_id", "text", toxicity.held_out().alias("held_out"), toxicity.toxicity(F.col("text"), weights, spark).alias("found")).filter("held_out").collect()
    assert len(got) > 40
    assert all((r.found.score >= 0.5) == (r.doc_id % 4 == 0) for r in got)
    assert all(len(r.found.sentences) == 1 and "grumblo" in r.text[r.found.sentences[0].begin : r.found.sentences[0].end] for r in got if r.doc_id % 4 == 0)


def test_archives_are_read_alike_in_any_ranges(spark):
    pages = [(i, f"http://a/{i}\r\nX: y", ("same page " * 200 if i % 3 == 0 else f"page {i} " * i * 20) or None) for i in range(60)] + [(None, None, None)]
    files = web_archive.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(2), scratch_dir(spark, "archives"))
    whole = rows(web_archive.read_archives(files))
    assert len(whole) == 61
    assert {r[2] for r in whole if r[1] == "revisit"} == {"<urn:page:57>"} and sum(r[1] == "revisit" for r in whole) == 19
    assert {r[6].decode() for r in whole if r[6] is not None} == {p[2] or "" for p in pages}
    for size in (97, 1000, 5000):
        assert rows(web_archive.read_archives(files, size)) == whole


def test_labels_in_front_of_known_entities_reveal_others(spark, documents):
    # Made-up addresses and member numbers.
    known = [(i, f"Hello. Contact: user{i}@mail{i}.example.org thanks") for i in range(40)]
    table = documents([*known, (100, "Write. Contact: 77-1234-99 now"), (101, "Part number: 77-1234-98 now")])
    spans = {r.doc_id: [(s.kind, s.begin, s.end) for s in r.spans] for r in personal_data.personal_data(table).collect()}
    assert spans[100] == [("identifier", 16, 26)] and spans[101] == []


def test_short_texts_of_unusual_words_are_refused(spark, documents):
    # Made-up sentences and made-up junk, all of 60 to 140 words.
    small = "the of and to in a is that for was on with as it by".split()
    sound = [(i, " ".join(f"{small[(i + k) % 15]} {chr(97 + k % 26)}{chr(97 + i % 25)}word{chr(97 + k // 26)}" for k in range(30 + i % 25))) for i in range(300)]
    junk = [(1000 + n, " ".join(f"{k * 7919 % 10007}#{k}" for k in range(n))) for n in (60, 99, 100, 140)]
    kept = {r["doc_id"]: r["kept"] for r in language_divergence.judge_language(documents(sound + junk)).select("document.doc_id", "kept").collect()}
    assert kept == {i: i < 1000 for i in kept}


def test_benchmark_passages_remove_only_the_rows_that_hold_them(spark, documents):
    benchmark = spark.createDataFrame(BENCHMARK, "item_id bigint, text string")
    item = BENCHMARK[0][1]
    table = documents([(None, item), (None, "clean"), (None, None), (1, f"so {item}"), (1, "clean too"), (2, "clean")])
    left = decontamination.without_benchmark_items(table, benchmark)
    assert left.columns == table.columns
    assert rows(left, "doc_id", "text") == sorted([(None, "clean"), (None, None), (1, "clean too"), (2, "clean")], key=repr)


def test_large_clusters_are_joined_in_blocks(spark, documents, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_DOCUMENTS", 7)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(90):
        words = list(base)
        for k in range(i % 6):
            words[(i * 7 + k * 13) % 120] = f"other{i}"
        texts.append((i, " ".join(words)))
    got = near_copies.near_copy_groups(documents(texts), 3, 90)
    assert rows(got, "doc_id", "n_shingles", "component_id", "n_links") == sorted(brute.near_copies(texts), key=repr)


def test_only_real_copies_are_removed_whatever_their_ids(spark, documents):
    table = documents([(1, PASSAGE), (1, LINE), (1, LINE), (2, f"{PASSAGE} end"), (2, "a text of its own"), (None, PASSAGE), (None, "no copy"), (None, None)])
    assert rows(near_copies.without_near_copies(table), "doc_id", "text") == sorted(
        [(1, PASSAGE), (1, LINE), (2, "a text of its own"), (None, "no copy"), (None, None)], key=repr
    )


def test_clusters_split_around_pivots_lose_no_link():
    rng = np.random.default_rng(5)
    centres = [rng.integers(0, 1 << 60, 80).astype(np.uint64) for _ in range(30)]
    sets = []
    for i in range(600):
        s = centres[i % 30].copy()
        s[rng.integers(0, 80, rng.integers(0, 8))] = rng.integers(0, 1 << 60)
        sets.append(np.unique(s))
    texts = [set(s.tolist()) for s in sets]

    def groups(links):
        group = list(range(600))
        for a, b in links:
            old, new = group[a], group[b]
            group = [new if g == old else g for g in group]
        return {frozenset(i for i in range(600) if group[i] == g) for g in set(group)}

    every = [(a, b) for a in range(600) for b in range(a % 30, a, 30) if 100 * len(texts[a] & texts[b]) >= 90 * len(texts[a] | texts[b])]
    assert groups(near_copies.link_cluster(sets, 90)) == groups(every)
    second = np.arange(600) % 7 < 3
    for mask, wanted in ((None, every), (second, [(a, b) for a, b in every if second[a] != second[b]])):
        counted = []
        near_copies.link_cluster(sets, 90, mask, lambda one, near: counted.extend((max(one, x), min(one, x)) for x in near))
        assert sorted(counted) == sorted(wanted)


def test_shared_shingles_are_counted_alike_however_often_they_are_passed_on(monkeypatch):
    texts = pa.array([" ".join(["all", *(f"w{i % n}" for n in (2, 3, 7)), f"own{i}"]) for i in range(60)] + ["all w0 w0 w0 own0", None, ""])

    def counted(frequent, held):
        monkeypatch.setattr(near_copies, "FREQUENT", frequent)
        monkeypatch.setattr(near_copies, "HELD_SHINGLES", held)
        parts = [near_copies.sets_by_bucket(texts.slice(at, 9), 1, 80, 1) for at in range(0, len(texts), 9)]
        tables = near_copies.shared_shingles(iter(parts))
        return {row for table in tables for row in zip(*(table.column(name).to_pylist() for name in ("shingle", "node", "skip", "holders")))}

    whole = counted(1000, 1 << 20)
    assert max(row[3] for row in whole) == 60 and min(row[3] for row in whole) > 1
    assert counted(12, 40) == {(*row[:3], min(row[3], 12)) for row in whole}


def test_probed_shingles_show_every_set_that_links():
    rng = np.random.default_rng(11)
    for percent in (80, 90):
        for size in (1, 3, 9, 40, 300):
            for _ in range(40):
                a = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))
                differ = rng.integers(0, size * (100 - percent) // 100 + 1)
                b = np.delete(a, rng.choice(len(a), differ, replace=False))
                if 100 * len(b) < percent * len(a):
                    continue
                both, first = np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)])
                part = near_copies.probed(both, percent)
                common = near_copies.probed(np.intersect1d(a, b), percent).sum()
                assert (common > near_copies.spare_shingles(both, first, percent, part)).all()


def test_words_around_known_data_reveal_identifiers(spark, documents):
    # Invented addresses and numbers.
    known = [(i, f"Hello! Please note member number user{i}@mail.example today. We counted {i}234567 birds by the river.") for i in range(60)]
    table = documents([*known, (100, "Please note member number 77-1234-99"), (101, "We counted 7654321 birds."), (102, "member 77-1234-98 number"), (103, None)])
    spans = {r.doc_id: [(s.kind, s.begin, s.end) for s in r.spans] for r in personal_data.personal_data(table).collect()}
    assert spans[100] == [("identifier", 26, 36)]
    assert spans[101] == spans[102] == spans[103] == []
    assert all([kind for kind, _, _ in spans[i]] == ["email"] for i in range(60))
