"""Prepare the ``documents`` table for language-model training.

Each stage takes (spark, docs, data_dir) and works on the rows that the stage before it
kept.  ``run`` applies them in order, writing every stage's result to the shared folder and
reading it back, so that a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, decontamination, line_dedup, quality, simhash
from tessera.session import run_dir
from tessera.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.drop_low_quality(docs)


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share."""
    return line_dedup.drop_common_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that aren't contaminated with benchmark text, without the short passages of it that they hold."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All columns, with each document's token ids (binary little-endian unsigned 32-bit integers) and their number.

    ``n_chars`` is counted anew, as earlier stages cut parts of the texts.
    """
    ids = docs.withColumn("n_chars", F.length("text").cast("long")).withColumn("token_ids", bpe.encode("text", bpe.read_vocabulary()))
    return ids.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_common_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("token encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``."""
    docs, out = read_table(spark, data_dir, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{out}/{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
