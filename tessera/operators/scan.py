"""Running counts within very large ordered groups.

A plain ``Window.partitionBy(group).orderBy(pos)`` puts each group in one task, and
one book or one stream can hold a third of all rows.  ``running_count`` splits each
group into fixed blocks of positions, counts inside each block with a bounded
window, and adds the totals of the earlier blocks, which form a table far smaller
than the input.  It is the classic two-level prefix sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import shared_dir

DEFAULT_BLOCK = 1 << 14


def running_count(
    df: DataFrame,
    by: list[str],
    order: str,
    flag: Column,
    out: str,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``out``: the number of rows of the same ``by`` group with a smaller
    ``order`` value for which ``flag`` is true.

    ``order`` must be an integral column whose values are unique within a group.
    """
    blk = "_blk"
    flagged = "_flag"
    d = df.withColumn(blk, F.floor(F.col(order) / F.lit(block))).withColumn(
        flagged, F.when(flag, F.lit(1)).otherwise(F.lit(0))
    )
    inside = Window.partitionBy(*by, blk).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_local", F.coalesce(F.sum(flagged).over(inside), F.lit(0)))
    totals = d.groupBy(*by, blk).agg(F.sum(flagged).alias("_total"))
    earlier = Window.partitionBy(*by).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_total").over(earlier), F.lit(0))).drop("_total")
    return (
        d.join(offsets, [*by, blk])
        .withColumn(out, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop(blk, flagged, "_local", "_offset")
    )


def global_positions(df: DataFrame, order: str, positions: list[int]) -> list:
    """The rows at the given 0-based positions of ``df`` sorted by ``order`` (unique values).

    The data is range-partitioned by ``order``; each partition numbers its own rows,
    and the offsets come from per-partition counts, one row per partition.  Only
    the requested rows reach the driver.
    """
    spark = df.sparkSession
    shared_dir(spark)
    # A reliable checkpoint pins the partition of every row, so the counts and the
    # numbering below agree even if executors are lost and tasks rerun.
    ranged = df.repartitionByRange(order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    counts = sorted((r["_pid"], r["_c"]) for r in ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c")).collect())
    offsets, total = [], 0
    for pid, c in counts:
        offsets.append((pid, total))
        total += c
    off = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _off long")
    local = Window.partitionBy("_pid").orderBy(order)
    indexed = ranged.withColumn("_local", F.row_number().over(local) - 1).join(F.broadcast(off), "_pid")
    wanted = sorted(set(positions))
    picked = indexed.withColumn("_pos", F.col("_off") + F.col("_local")).filter(F.col("_pos").isin(wanted)).collect()
    by_pos = {r["_pos"]: r for r in picked}
    return [by_pos[p] for p in positions]


def ordered_cumsum(df: DataFrame, by: str, order: str, weight: str, out: str = "cum", total: str = "total") -> DataFrame:
    """Add ``out``, the running sum of ``weight`` up to each row within its ``by`` group in
    ``order``, and ``total``, the group's sum.

    Rows are range-partitioned by (by, order), so a group may span partitions but no
    partition is larger than the range partitioner makes it.  Each partition sums its
    own rows with a bounded window; the offsets of earlier partitions come from one
    small row per (partition, group).  A reliable checkpoint pins the partition of
    every row, so the two uses of it agree even if tasks rerun.
    """
    spark = df.sparkSession
    shared_dir(spark)
    ranged = df.repartitionByRange(by, order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    parts = ranged.groupBy(by, "_pid").agg(F.sum(weight).alias("_part"))
    earlier = Window.partitionBy(by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_off", F.coalesce(F.sum("_part").over(earlier), F.lit(0))).withColumn(
        total, F.sum("_part").over(Window.partitionBy(by))
    )
    inside = Window.partitionBy("_pid", by).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ranged.withColumn("_local", F.sum(weight).over(inside))
        .join(F.broadcast(parts.select(by, "_pid", "_off", total)), [by, "_pid"])
        .withColumn(out, F.col("_off") + F.col("_local"))
        .drop("_pid", "_local", "_off")
    )
