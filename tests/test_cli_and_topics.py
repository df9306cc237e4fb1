"""The command-line runner and the folder-backed message topic."""

from __future__ import annotations

import os
import tempfile

from eventlens.__main__ import jobs, main
from eventlens.sources.topics import FileTopic


def test_cli_lists_and_runs_a_job(spark, data_root, capsys):
    registry = jobs()
    assert {"hot_items", "word_count", "order_timeouts"} <= set(registry)
    main(["--list"])
    assert "hot_items" in capsys.readouterr().out
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "counts")
    main(["behavior_counts", os.path.join(data_root, "sf0.001"), out])
    assert spark.read.parquet(out).count() > 0


def test_file_topic_batch_and_stream_reads(spark):
    topic = FileTopic(os.path.join(tempfile.mkdtemp(prefix="topic-"), "t"), partitions=3)
    topic.publish(spark.createDataFrame([(str(i), f"m{i}") for i in range(10)], "key string, value string"))
    got = topic.read(spark).collect()
    assert sorted(r.value for r in got) == [f"m{i}" for i in range(10)]
    assert {r.partition for r in got} <= {0, 1, 2}
    q = (topic.read_stream(spark).writeStream.format("memory").queryName("topic_probe")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    assert spark.table("topic_probe").count() == 10
