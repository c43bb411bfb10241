"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Two fingerprints within the radius meet in the middle: some value lies within half
the radius (rounded up) of one and within half (rounded down) of the other.  Every
fingerprint therefore emits the values around it, equal values are brought together
by a shuffle, and a value reached by several fingerprints links them.

Two facts keep this linear.  Fingerprints without any neighbour are set aside first:
with three differing bits, one half of the 64 has at most one, so a fingerprint whose
halves, and their one-bit variants, nobody shares has no link.  And all fingerprints
around one value are within the radius of any that is close to it, so tying them
to that one replaces the pairs among them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tessera.llm.components import connected_components
from tessera.llm.text_udf import apply_to_texts
from tessera.session import run_dir
from tessera.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
_CHUNK = 1 << 16


def _fingerprint(text: str | None, size: int) -> int:
    words = (text or "").encode().lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(size, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - size + 1].tolist()
    shingles = map(joined.__getitem__, map(slice, starts, ends[size - 1 :].tolist()))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _CHUNK):
        ones += np.unpackbits(hashes[at : at + _CHUNK].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """64-bit SimHash of a text's word shingles, as a signed long.

    A bit is set if it is set in over half the shingles' XXH64 hashes.  A text of fewer
    words is one shingle; a null text or one without words gives zero.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array((_fingerprint(t.as_py(), shingle_words) for t in texts), pa.int64(), size=len(texts))

    return apply_to_texts(run, "bigint", text)


def _masks(bits: range, flips: int) -> list[int]:
    """Every way to flip so many of the bits, as signed longs to combine by exclusive or."""
    return [m - (1 << 64) if m >> 63 else m for m in (sum(1 << b for b in c) for c in combinations(bits, flips))]


def _flipped(rows: DataFrame, column: str, masks: list[int]) -> DataFrame:
    """Each row once for every mask, with the mask's bits of ``column`` flipped."""
    all_ = F.explode(F.array(*(F.lit(m).cast("long") for m in masks))).alias("_mask")
    return rows.select("*", all_).withColumn(column, F.col(column).bitwiseXOR(F.col("_mask"))).drop("_mask")


def _spread(prints: DataFrame) -> DataFrame:
    """Fingerprints dealt out to all tasks: they take little room, but each is about to
    become many rows, so their partitions mustn't be joined by size.  Spark leaves out a
    shuffle on a column that the rows are already dealt by; a hash of it is another."""
    return prints.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), F.xxhash64("fp"))


def _with_neighbours(prints: DataFrame) -> DataFrame:
    """The fingerprints of which some other shares a half, up to one bit."""
    masks = [0, *_masks(range(32), 1)]
    halves = F.col("fp").bitwiseAND((1 << 32) - 1), F.shiftrightunsigned("fp", 32)
    own = _spread(prints).select("fp", F.explode(F.array(*(F.struct(F.lit(at).alias("at"), half.alias("half")) for at, half in enumerate(halves)))).alias("o")).select("fp", "o.*")
    # A half met by a fingerprint that owns it and by any other one; few are.
    met = _flipped(own.withColumn("own", F.col("half")), "half", masks).groupBy("at", "half").agg(
        F.min("fp").alias("a"), F.max("fp").alias("b"), F.max((F.col("own") == F.col("half")).cast("int")).alias("owned")
    )
    met = _flipped(met.filter("a <> b and owned = 1").select("at", "half"), "half", masks)
    return own.join(met, ["at", "half"], "left_semi").select("fp").distinct()


def links(prints: DataFrame) -> DataFrame:
    """Edges (a, b) between distinct fingerprints (column ``fp``) of at most three differing
    bits that join exactly those linked directly or through others."""
    # An even number of set bits differs from an odd one in 1 or 3 bits, from an even one
    # in 2: so only even ones need to go two steps, and two of three bits lie in one half.
    one, two = _masks(range(64), 1), _masks(range(32), 2) + _masks(range(32, 64), 2)
    even, prints = F.bit_count("fp") % 2 == 0, _spread(prints)
    prints = prints.withColumn("at", F.col("fp"))
    around = _flipped(prints, "at", one).withColumn("close", F.lit(True)).union(_flipped(prints.filter(even), "at", two).withColumn("close", F.lit(False)))
    # At most 64 + 992 fingerprints surround a value, however many documents there are.
    centre = F.min(F.when(F.col("close"), F.col("fp"))).over(Window.partitionBy("at"))
    tied = around.withColumn("centre", centre).filter("centre <> fp")
    return tied.select(F.col("fp").alias("a"), F.col("centre").alias("b")).distinct().filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)


def _components(prints: DataFrame) -> DataFrame:
    """(fp, component): the smallest linked fingerprint of every distinct one."""
    own = prints.select("fp").distinct()
    roots = connected_components(links(_with_neighbours(own))).checkpoint()
    return own.join(roots.select(F.col("node").alias("fp"), "root"), "fp", "left").select("fp", F.coalesce("root", "fp").alias("component"))


def group_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` (a long) and
    ``component_id``, the smallest id that can be reached over near-duplicate links.

    Texts without words share fingerprint zero and link like any others.  Rows with a
    null id stay; a component of only null ids has a null ``component_id``.
    """
    path = run_dir(docs.sparkSession, "simhash")
    # One pass over the texts serves both the links and the result.
    docs.select(F.col(doc_id).alias("doc_id"), fingerprint(text, shingle_words).alias("fp")).write.parquet(path)
    prints = docs.sparkSession.read.parquet(path)
    least = prints.groupBy("fp").agg(F.min("doc_id").alias("least"))
    found = least.join(_components(prints), "fp")
    ids = found.groupBy("component").agg(F.min("least").alias("component_id"))
    return prints.join(found.join(ids, "component").select("fp", "component_id"), "fp", "left").withColumnRenamed("fp", "fingerprint")


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row of each group of near duplicates, that of the smallest id, with its columns unchanged.

    A null id comes after all others; of rows with equal ids any one stays.
    """
    path, fp, row = run_dir(docs.sparkSession, "simhash-rows"), "_fp", "_row"
    while {fp, row} & set(docs.columns):
        fp, row = fp + "_", row + "_"
    docs.withColumns({fp: fingerprint(text, shingle_words), row: F.monotonically_increasing_id()}).write.parquet(path)
    stored = docs.sparkSession.read.parquet(path)
    prints = stored.select(F.col(fp).alias("fp"), F.struct(F.col(doc_id).isNull(), doc_id, row).alias("who"))
    first = prints.groupBy("fp").agg(F.min("who").alias("who"))
    first = first.join(_components(prints), "fp").groupBy("component").agg(F.min("who").alias("who"))
    return stored.join(first.select(F.col(f"who.{row}").alias(row)), row, "left_semi").select(*docs.columns)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
