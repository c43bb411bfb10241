"""Reproducible per-row uniform numbers.

``uniform(seed, salt, key)`` hashes the text 'seed:salt:key' with MD5 and maps its
first 32 bits into (0, 1).  It depends only on the key, never on partitioning or
row order, so samples and splits are identical however the data is laid out.
Different salts give independent numbers for the same key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def uniform(seed: int, salt: str, key: Column) -> Column:
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(salt), key.cast("string"))
    top = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double")
    return (top + F.lit(0.5)) / F.lit(TWO_POW_32)


def uniform_sql(seed: int, salt: str, key_sql: str) -> str:
    """The same number as a DuckDB SQL expression over ``key_sql``."""
    return (
        f"((('0x' || substr(md5('{seed}:{salt}:' || CAST({key_sql} AS VARCHAR)), 1, 8))::UBIGINT::DOUBLE + 0.5)"
        f" / {TWO_POW_32})"
    )
