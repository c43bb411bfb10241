"""Small aggregate helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def entropy_bits(count: Column) -> Column:
    """Shannon entropy in bits of the shares count / sum(count), as an aggregate expression."""
    c = count.cast("double")
    return F.log2(F.sum(c)) - F.sum(c * F.log2(c)) / F.sum(c)


def entropy(df: DataFrame, key: list[str], by: list[str]) -> DataFrame:
    """Entropy of the frequencies of ``key`` values within each ``by`` group."""
    counts = df.groupBy(*by, *key).agg(F.count(F.lit(1)).alias("_c"))
    return counts.groupBy(*by).agg(entropy_bits(F.col("_c")).alias("entropy"))
