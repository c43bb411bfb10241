"""Ranking helpers.

``top_k_per_group`` is a ``row_number`` window filtered to ``<= k``; Catalyst turns
it into a partial ``WindowGroupLimit`` before the shuffle, so each task sends at
most ``k`` rows per group, however large the group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, by: list[str], order: list[Column], k: int, rank_col: str = "rnk") -> DataFrame:
    """Keep the first ``k`` rows of each ``by`` group under ``order``, numbered from 1."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rnk") -> DataFrame:
    """Global top ``k`` under ``order``, numbered from 1.

    The limit runs before ranking, so Spark plans a ``TakeOrderedAndProject`` that
    keeps ``k`` rows per task instead of sorting everything.
    """
    limited = df.orderBy(*order).limit(k)
    # Only the k kept rows are numbered, so one window partition is enough.
    w = Window.partitionBy(F.lit(0)).orderBy(*order)
    return limited.withColumn(rank_col, F.row_number().over(w))
