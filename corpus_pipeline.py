"""Turn raw documents into training batches.

The stages drop toxic documents, lines that repeat across documents, near
copies and documents with benchmark passages, then plan padded batches of what
is left.  Each stage is written as a table and the next one reads it, so a
stopped run loses one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.decontamination import without_benchmark_items
from eventlens.llm.line_dedup import without_repeated_lines
from eventlens.llm.near_copies import without_near_copies
from eventlens.llm.packing import pack
from eventlens.llm.tables import read_corpus, written
from eventlens.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model fitted on the folder's labels finds harmless."""
    return without_toxic(docs, read_corpus(spark, sf_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each without the lines that an earlier one holds."""
    return without_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles agree by four fifths."""
    return without_near_copies(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without ten consecutive words of a benchmark item."""
    return without_benchmark_items(docs, read_corpus(spark, sf_dir, "benchmark"))


def plan_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of text with its place in padded batches."""
    return pack(docs, with_text=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("decontamination", drop_benchmark_items),
    ("packing", plan_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder.

    Each row of the result is a piece of cleaned text and its place: all pieces of
    equal ``padded_tokens`` and ``batch``, by ``slot``, make one training batch.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
