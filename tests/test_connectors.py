"""Sinks and readers round-trip odd values (ids with separators, blanks, negatives, nulls)."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from eventlens.plans import readings, udfs
from eventlens.sinks.task_file import TaskFile
from eventlens.sources.schemas import SENSOR_LINES, SENSOR_READINGS
from eventlens.sources.text import read_text_files

ODD = [
    (1, "ws-001-00001", -5, -3, 10),
    (2, "WS-001-00001 ", 7, None, 11),
    (3, " a\"b-c", 1, 2_000_000_000, 12),
    (4, "ws-001-00001", 8, 4, 13),
]


def _odd(spark):
    return spark.createDataFrame(ODD, SENSOR_READINGS)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_a_failed_attempt_leaves_no_file():
    root = tempfile.mkdtemp(prefix="task-")
    for text, keep in (("first", True), ("second", True), ("broken", False)):
        file = TaskFile(root, "part")
        file.write({"text": text})
        file.close(keep)
    assert os.listdir(root) == ["part"]
    with open(f"{root}/part") as written:
        assert written.read() == '{"text": "second"}\n'


def test_line_ingest_rejects(spark):
    # Made-up raw lines, malformed on purpose.
    lines = ["ws-1,5,7", "ws-1, 5,7", "ws-1,5,7.5", ",5,7", "ws-1,5", "ws-1,5,7,", "﻿ws-2,-0,-12", "ws-1,99999999999,1",
             "ws-1,1,99999999999", "", "ws-1,５,1"]
    df = spark.createDataFrame(list(enumerate(lines)), SENSOR_LINES)
    good, bad = readings.sensor_line_ingest_outputs(df)
    assert _rows(good, ["seq", "sensor_id", "ts", "vc"]) == [(0, "ws-1", 5, 7), (6, "﻿ws-2", 0, -12), (7, "ws-1", 99999999999, 1)]
    assert good.count() + bad.count() == len(lines)


def test_text_reader_exact_lines(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="txt-"), "files")
    os.makedirs(os.path.join(root, "d"))
    with open(os.path.join(root, "d", "a+b c.txt"), "w", newline="") as fh:
        fh.write(" x\t\r\n\ny ")
    out = {(r.file_name, r.line_no): r.line for r in read_text_files(spark, root).collect()}
    assert out == {("d/a+b c.txt", 1): " x\t\r", ("d/a+b c.txt", 2): "", ("d/a+b c.txt", 3): "y "}


def test_udfs_equal_builtins(spark):
    df = _odd(spark)
    udfs.register_id_length(spark)
    via_sql = spark.sql("SELECT seq, id_len(sensor_id) AS n FROM {r}", r=df)
    direct = udfs.scalar_udf_direct(df)
    assert _rows(via_sql, ["seq", "n"]) == _rows(direct.withColumnRenamed("id_len", "n"), ["seq", "n"])
    assert _rows(via_sql, ["seq", "n"]) == _rows(df.select("seq", F.char_length("sensor_id").alias("n")), ["seq", "n"])
    udfs.register_id_pieces(spark)
    lateral = spark.sql("SELECT r.seq, p.pos, p.piece FROM {r} r, LATERAL id_pieces(r.sensor_id) p", r=df)
    assert _rows(lateral, ["seq", "pos", "piece"]) == _rows(udfs.id_pieces_builtin(df), ["seq", "pos", "piece"])


def test_batch_table_function_equals_lateral(spark):
    df = _odd(spark)
    udfs.register_id_pieces_batch(spark)
    batch = spark.sql("SELECT * FROM id_pieces_batch(TABLE(SELECT seq, sensor_id FROM {r}))", r=df)
    assert _rows(batch, ["seq", "pos", "piece"]) == _rows(udfs.id_pieces_builtin(df), ["seq", "pos", "piece"])


def test_word_count_reads_files_line_by_line(spark):
    from eventlens.plans import words

    root = os.path.join(tempfile.mkdtemp(prefix="wc-"), "files")
    os.makedirs(os.path.join(root, "a"))
    with open(os.path.join(root, "a", "one.txt"), "w", newline="") as fh:
        fh.write("x  y\n\ny x\r\n")
    with open(os.path.join(root, "two.txt"), "w", newline="") as fh:
        fh.write("x")
    got = {r.word: r.cnt for r in words.word_count_files(spark, root).collect()}
    assert got == {"x": 2, "": 1, "y": 2, "x\r": 1}


def test_side_output_writers(spark):
    from eventlens.plans import orders
    from eventlens.sources.schemas import ORDER_EVENTS

    ev = spark.createDataFrame([(1, 7, "create", "", 0), (2, 7, "pay", "t", 10), (3, 8, "create", "", 0)], ORDER_EVENTS)
    root = tempfile.mkdtemp(prefix="out-")
    orders.write_order_timeouts(ev, root)
    assert [r.create_seq for r in spark.read.parquet(f"{root}/output=paid").collect()] == [1]
    assert [r.create_seq for r in spark.read.parquet(f"{root}/output=timeout").collect()] == [3]
