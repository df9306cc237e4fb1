"""Corpus tables and written intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import scratch_dir

#: Stands for a null id: such documents come after all others and count as one document.
LAST_ID = (1 << 63) - 1


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table once in the shared checkpoint folder and go on from there.

    Later steps read it instead of computing it again, also after executors
    are lost.  The folder is new for each call.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _keys(id_column: str, text_column: str) -> list[Column]:
    text = F.coalesce(F.col(text_column), F.lit(""))
    return [F.coalesce(F.col(id_column).cast("long"), F.lit(LAST_ID)).alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text")]


def keyed(documents: DataFrame) -> DataFrame:
    """``id``, ``text_key`` and ``text`` of each row.

    ``text_key`` tells apart rows that share an id but not the text.
    """
    return documents.select(*_keys("doc_id", "text"))


def original_id(column: str = "id") -> Column:
    """The id as it was given: null again where ``keyed`` had put a stand-in."""
    return F.when(F.col(column) != LAST_ID, F.col(column))


def without_rows(documents: DataFrame, found: DataFrame) -> DataFrame:
    """The documents, all columns, but those whose id and text are among ``doc_id`` and ``text_key`` of ``found``."""
    found = found.select(F.coalesce(F.col("doc_id"), F.lit(LAST_ID)).alias("found_id"), F.col("text_key").alias("found_key")).distinct()
    row_id, text_key, _ = _keys("doc_id", "text")
    return documents.join(found, (row_id == F.col("found_id")) & (text_key == F.col("found_key")), "left_anti")


def packed(documents: DataFrame) -> DataFrame:
    """The ``keyed`` columns beside a struct ``document`` of all input columns but the text.

    Kept in a struct, input columns can't clash with those of an operator.
    """
    others = [F.col(f"`{name}`") for name in documents.columns if name != "text"]
    return documents.select(F.struct(*others).alias("document"), *_keys("doc_id", "text"))


def unpacked(df: DataFrame, columns: list[str], text: str) -> DataFrame:
    """The columns given to ``packed``, in their order, with another text."""
    return df.select(*[F.col(text).alias("text") if name == "text" else F.col("document")[name].alias(name) for name in columns])
