"""Top-k rows per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group_cols: list[str], order: list[Column], k: int, rank_col: str = "rnk") -> DataFrame:
    """Keep the first ``k`` rows of every group in ``order``, numbered 1..k.

    ``row_number() <= k`` is planned as a ``WindowGroupLimit``: each task
    keeps only its local top k per group before the exchange, so a group
    with many candidates ships at most k rows per task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )
