"""Write a job's main output and side outputs to separate destinations.

Jobs that split their result (valid and rejected lines, paid and timed-out
orders, counted and too-late readings, readings and alerts) return one
DataFrame per output; these writers put each one in its own folder and
return the tables as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_outputs(outputs: dict[str, DataFrame], root: str, mode: str = "overwrite") -> dict[str, DataFrame]:
    """Write every named output as a Parquet table at ``<root>/<name>``."""
    tables = {}
    for name, df in outputs.items():
        path = f"{root.rstrip('/')}/{name}"
        df.write.mode(mode).parquet(path)
        tables[name] = df.sparkSession.read.schema(df.schema).parquet(path)
    return tables


def write_tagged(df: DataFrame, tag_col: str, root: str, mode: str = "overwrite") -> DataFrame:
    """Write one tagged result in a single pass, one folder per tag value (``<root>/<tag>=<value>``)."""
    df.write.mode(mode).partitionBy(tag_col).parquet(root)
    return df.sparkSession.read.schema(df.schema).parquet(root).select(*df.columns)


def write_split(df: DataFrame, tag_col: str, outputs: dict[str, list[str]], root: str) -> dict[str, DataFrame]:
    """Write a result once and give one table per tag value, each with its own columns.

    Unlike with ``write_outputs``, the work behind ``df`` is done once however many outputs it has.
    """
    written = write_tagged(df, tag_col, root)
    return {tag: written.where(F.col(tag_col) == tag).select(*columns) for tag, columns in outputs.items()}
