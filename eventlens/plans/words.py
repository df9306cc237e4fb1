"""Word counts over lines of text files.

A line is cut at every single blank (U+0020): trailing empty pieces are
dropped, inner and leading ones are the word ``''``, and an empty or
blank-only line gives nothing.  Words are compared exactly (no case
folding, no Unicode normalisation).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions import split_keep_inner
from eventlens.operators.prefix import global_running
from eventlens.operators.running import Running, keyed_running
from eventlens.session import scratch_dir
from eventlens.sinks.outputs import write_outputs
from eventlens.sources import read_table

ORDER = ["file_name", "line_no", "pos"]


def flat_map_words_from(lines: DataFrame) -> DataFrame:
    """One row per word occurrence with its 1-based position in the line."""
    return lines.select(
        "file_name", "line_no", F.posexplode(split_keep_inner("line", " ")).alias("p", "word")
    ).select("file_name", "line_no", (F.col("p") + 1).cast("int").alias("pos"), "word")


def flat_map_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lines split into one row per word occurrence."""
    return flat_map_words_from(read_table(spark, data_dir, "word_lines"))


_WORDS = """
WITH l AS (SELECT file_name, line_no, rtrim(line, ' ') AS t FROM word_lines),
s AS (SELECT file_name, line_no, string_split(t, ' ') AS parts FROM l WHERE t <> ''),
w AS (SELECT file_name, line_no, CAST(i AS INTEGER) AS pos, parts[i] AS word
      FROM (SELECT file_name, line_no, parts, unnest(range(1, len(parts) + 1)) AS i FROM s))
"""

FLAT_MAP_WORDS_SQL = _WORDS + "SELECT file_name, line_no, pos, word FROM w"


def word_count_from(lines: DataFrame) -> DataFrame:
    """Occurrences of every distinct word.

    Counting aggregates partially in every task, so a word making up a
    tenth of the text is reduced before the exchange.
    """
    words = lines.select(F.explode(split_keep_inner("line", " ")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count_files(spark: SparkSession, root: str) -> DataFrame:
    """Word count over the text files below ``root``, read line by line (lines end at ``\n`` only)."""
    lines = spark.read.option("recursiveFileLookup", True).text(root, lineSep="\n")
    return word_count_from(lines.select(F.col("value").alias("line")))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of every word over all lines."""
    counts = word_count_from(read_table(spark, data_dir, "word_lines"))
    return write_outputs({"counts": counts}, scratch_dir(spark, "word_count"))["counts"]


WORD_COUNT_SQL = _WORDS + "SELECT word, count(*) AS cnt FROM w GROUP BY word"


def word_count_running_from(lines: DataFrame) -> DataFrame:
    """After every occurrence, in (file, line, position) order, the word's count so far.

    Occurrences are numbered per word with a keyed running count whose
    buckets follow a global position, so a very frequent word is spread
    over many tasks instead of one.
    """
    occ = flat_map_words_from(lines)
    # Files are numbered in name order without a single-task window: a
    # distributed sort gives increasing ids, a reliable checkpoint pins them
    # (ids depend on partitioning, so they must not be recomputed), and the
    # bucketed running count turns them into ranks 1, 2, 3, ...
    files = lines.select("file_name").distinct().orderBy("file_name")
    ids = files.withColumn("_file_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    numbered_files = global_running(ids, ["_file_id"], F.lit(1).cast("long"), "_file_no").select("file_name", "_file_no")
    # One 64-bit position per line (file number, then line number), so the
    # buckets of a frequent word can split inside a large file too.
    ordered = occ.join(numbered_files, "file_name").withColumn(
        "_line_pos", F.col("_file_no") * F.lit(1 << 31) + F.col("line_no").cast("long")
    )
    counted = keyed_running(ordered, ["word"], ["_line_pos", "pos"], [Running("cnt", "count", F.lit(1))])
    return counted.select("file_name", "line_no", "pos", "word", F.col("cnt").cast("long").alias("cnt"))


def word_count_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of each word after every occurrence."""
    return word_count_running_from(read_table(spark, data_dir, "word_lines"))


WORD_COUNT_RUNNING_SQL = _WORDS + """
SELECT file_name, line_no, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY file_name, line_no, pos ROWS UNBOUNDED PRECEDING) AS cnt FROM w
"""
