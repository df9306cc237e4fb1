"""Read text files into one row per line, exactly as stored."""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.streaming.epochs import first_bytes


def read_text_files(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file below ``root``: ``file_name`` (path relative to root), ``line_no``, ``line``.

    Files are read whole, so line numbers are exact whatever the file size
    split rules; a file is cut at ``\\n`` only (a ``\\r`` stays in its line)
    and the newline ending the last line does not add an empty line.
    """
    raw = spark.read.option("recursiveFileLookup", True).text(root, wholetext=True)
    # The metadata path is a URI: percent-decode it, keeping a literal '+'.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    files = raw.select(path.alias("path"), F.col("value"))
    body = F.regexp_replace("value", "\n\\z", "")
    lines = F.when(F.col("value") == "", F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1))
    exploded = files.select("path", F.posexplode(lines).alias("i", "line"))
    # File names are what follows the root's full path, without its scheme and host.
    marker = urlsplit(root).path.rstrip("/") + "/"
    rel = F.expr(f"substr(path, instr(path, '{marker}') + {len(marker)})")
    return exploded.select(rel.alias("file_name"), (F.col("i") + 1).cast("int").alias("line_no"), "line")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of one text file with its number: ``line_no`` (from 1) and ``line``, exactly as stored.

    Spark cuts a large file into byte ranges and gives each to a task.  Lines are
    first counted per range; a line's number is its place in the range
    plus the lines of all ranges before it.  Only ``\\n`` ends a line.
    """
    rows = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("id")
    )
    # One row per byte range of the file.
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("block").agg(F.min("id").alias("first"), F.count("*").alias("n")).select(
        "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift")
    )
    number = F.col("id") + F.col("shift")
    # The reader takes a byte-order mark off the start of a file.
    mark = "\ufeff" if first_bytes(spark, path, 3) == b"\xef\xbb\xbf" else ""
    return rows.join(F.broadcast(blocks), "block").select(
        number.alias("line_no"), F.when(number == 1, F.concat(F.lit(mark), "value")).otherwise(F.col("value")).alias("line")
    )
