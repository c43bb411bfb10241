"""Declared schemas of the input tables and a reader that enforces them.

Each table is one Parquet dataset named ``<root>/<name>.parquet``.  Reading with a
declared schema skips schema inference and lets Catalyst prune columns and push
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SERIES_ITEM = T.StructType(
    [
        T.StructField("measurement", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("values", T.ArrayType(T.DoubleType())),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "post_lines": T.StructType(
        [
            T.StructField("line_id", T.LongType()),
            T.StructField("source_file", T.StringType()),
            T.StructField("received_at", T.TimestampNTZType()),
            T.StructField("value", T.StringType()),
        ]
    ),
    "post_manifests": T.StructType(
        [T.StructField("manifest", T.StringType()), T.StructField("path", T.StringType())]
    ),
    "user_groups": T.StructType(
        [T.StructField("user_id", T.StringType()), T.StructField("group_id", T.IntegerType())]
    ),
    "book_lines": T.StructType(
        [
            T.StructField("line_id", T.LongType()),
            T.StructField("book_id", T.LongType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("text", T.StringType()),
        ]
    ),
    "stations": T.StructType(
        [
            T.StructField("station", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("latitude", T.DoubleType()),
            T.StructField("longitude", T.DoubleType()),
            T.StructField("elevation", T.DoubleType()),
            T.StructField("dist_coast", T.DoubleType()),
        ]
    ),
    "station_history": T.StructType(
        [T.StructField("station", T.StringType()), T.StructField("obs", T.ArrayType(SERIES_ITEM))]
    ),
    "new_station_history": T.StructType(
        [T.StructField("station", T.StringType()), T.StructField("obs", T.ArrayType(SERIES_ITEM))]
    ),
    "forest_cells": T.StructType([T.StructField("row_id", T.LongType()), T.StructField("line", T.StringType())]),
    "collisions": T.StructType([T.StructField("row_id", T.LongType()), T.StructField("line", T.StringType())]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_pattern(root: str, name: str) -> str:
    """A path pattern matching exactly the file of table ``name``.

    The file stream source lists a folder or a pattern, not a single file; a
    one-character class turns the table's path into a pattern that matches only it.
    """
    return f"{root.rstrip('/')}/{name}.[p]arquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet, replacing what a previous run wrote at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
