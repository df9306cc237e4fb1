"""Typed tables declared over headerless delimited files with SQL DDL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def declare_csv_table(spark: SparkSession, name: str, path: str, columns: str, sep: str = ",") -> DataFrame:
    """``CREATE TABLE name (columns) USING csv`` over ``path`` and return it by name.

    The schema comes from the DDL, never from the data; fields are taken
    as written (no trimming) and an empty field is null.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING csv OPTIONS (path '{path}', sep '{sep}', header 'false', "
        "ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false')"
    )
    return spark.table(name)
