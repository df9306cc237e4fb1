"""Each message, row and line arrives exactly once: consumer groups, table appends, count versions, numbered lines."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from eventlens.sources.text import read_numbered_lines
from eventlens.sources.topics import ConsumerGroup, PublishedTopic
from eventlens.streaming.words import read_word_counts, run_word_count


def test_groups_begin_at_the_latest_message_and_resume(spark):
    work = tempfile.mkdtemp(prefix="topic-")
    topic = PublishedTopic(f"{work}/topic")
    topic.create(spark)
    groups = [ConsumerGroup(topic, name, f"{work}/{name}") for name in "ab"]
    groups[0].consume(spark)
    for i, starts in enumerate([(), (1,), (0, 1), ()]):
        topic.publish(spark.createDataFrame([(f"{i}", ""), (f"{i}", "bad, line")], "key string, value string"))
        time.sleep(1.1)
        for g in starts:
            groups[g].consume(spark)
    for g in groups:
        g.consume(spark)
        g.consume(spark)
    got = [sorted((r.group_id, r.key) for r in g.delivered(spark).collect()) for g in groups]
    assert got == [[("a", str(i)) for i in range(4) for _ in range(2)], [("b", str(i)) for i in (2, 3) for _ in range(2)]]


def test_readers_skip_an_unfinished_version(spark):
    table = tempfile.mkdtemp(prefix="counts-")
    assert read_word_counts(spark, table).count() == 0
    for version in (9, 10):
        spark.createDataFrame([("w", version)], "word string, cnt long").write.parquet(f"{table}/version={version}")
    os.remove(f"{table}/version=10/_SUCCESS")
    assert [r.cnt for r in read_word_counts(spark, table).collect()] == [9]


@pytest.mark.parametrize("text", ["﻿a\r\n\n b\nc", "", "\n", "x\n" * 5000 + "é" * 3000 + "\n\n"])
def test_line_numbers_do_not_depend_on_byte_ranges(spark, text):
    path = os.path.join(tempfile.mkdtemp(prefix="text-"), "file.txt")
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)
    want = list(enumerate(text.removesuffix("\n").split("\n") if text else [], 1))
    sizes = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    old = [spark.conf.get(key) for key in sizes]
    try:
        for size in ("700", "134217728"):
            for key in sizes:
                spark.conf.set(key, size)
            assert sorted(map(tuple, read_numbered_lines(spark, path).collect())) == want
    finally:
        for key, value in zip(sizes, old):
            spark.conf.set(key, value)


def test_new_text_files_are_looked_up_in_few_tasks(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for i in range(40):
        (tmp_path / "in" / f"{i}.txt").write_text(f"all w{i}\n")
    tracker = spark.sparkContext.statusTracker()
    seen = {i for i in range(5000) if tracker.getStageInfo(i)}
    run_word_count(spark, str(tmp_path / "in"), str(tmp_path / "table"), str(tmp_path / "progress"))
    stages = [tracker.getStageInfo(i) for i in range(5000) if i not in seen]
    assert max(s.numTasks for s in stages if s) <= 2 * spark.sparkContext.defaultParallelism
    assert read_word_counts(spark, str(tmp_path / "table")).where("word = 'all'").first().cnt == 40
