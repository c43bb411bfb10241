"""Pairwise cross-moments of fixed-length vectors with missing items, and their eigenvectors.

For each key (a measurement) and items i, j of the vectors, the job needs the sum of
x_i * x_j over the rows where both are present, and that number of rows.  Exploding
pairs would make d * d rows per input row, so each task folds its Arrow batches into
two d x d matrices per key with NumPy (``mapInArrow``).  Tasks then emit the matrices
in blocks of rows.  Blocks are added up in levels, a bounded number at a time, so no
group grows with the number of tasks.
"""

from __future__ import annotations

import sys
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MOMENT_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("i", T.IntegerType()),
        T.StructField("s", T.ArrayType(T.DoubleType())),
        T.StructField("n", T.ArrayType(T.LongType())),
    ]
)


BLOCK_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("block", T.IntegerType()),
        T.StructField("task", T.IntegerType()),
        T.StructField("s", T.ArrayType(T.DoubleType())),
        T.StructField("n", T.ArrayType(T.LongType())),
    ]
)
# Matrix rows per partial row: bounds the size of each partial row and of each group
# that adds them up.
ROWS_PER_BLOCK = 32
# Partial blocks that one group adds up.
FAN_IN = 32
# Vectors that a task works on at a time.  Arrow batches hold up to 10,000, of which the
# products would need several copies.
ROWS_AT_ONCE = 512
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def small_batches(spark: SparkSession):
    """Jobs run inside send Python workers no more vectors at once than they work on."""
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, ROWS_AT_ONCE)
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)


def _slices(batches, rows: int = ROWS_AT_ONCE):
    """The rows of all batches, in parts of at most ``rows``."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _partial_moments(batches, dim: int, rows_per_block: int):
    sums: dict[str, np.ndarray] = {}
    counts: dict[str, np.ndarray] = {}
    for batch in _slices(batches):
        keys = batch.column("key").to_pylist()
        flat = pc.list_flatten(batch.column("vec")).to_numpy(zero_copy_only=False).astype(np.float64)
        x = flat.reshape(-1, dim)
        present = ~np.isnan(x)
        x0 = np.where(present, x, 0.0)
        m = present.astype(np.float64)
        for key, idx in pd.Series(np.arange(len(keys))).groupby(keys).groups.items():
            rows = np.asarray(idx)
            xs, ms = x0[rows], m[rows]
            if key not in sums:
                sums[key] = np.zeros((dim, dim))
                counts[key] = np.zeros((dim, dim))
            sums[key] += xs.T @ xs
            counts[key] += len(rows) if ms.all() else ms.T @ ms
    task = TaskContext.get().partitionId()
    for key in list(sums):
        s, n = sums.pop(key), counts.pop(key)
        for start in range(0, dim, rows_per_block):
            block = slice(start, start + rows_per_block)
            yield pa.RecordBatch.from_arrays(
                [pa.array([key], pa.string()), pa.array([start // rows_per_block], pa.int32()), pa.array([task], pa.int32()), _one_list(s[block]), _one_list(n[block].round().astype(np.int64))],
                names=["key", "block", "task", "s", "n"],
            )


def _one_list(numbers: np.ndarray) -> pa.ListArray:
    """All ``numbers`` as the list of a single row, without a Python object for each."""
    return pa.ListArray.from_arrays(np.array([0, numbers.size], np.int32), numbers.ravel())


def _add_blocks(pdf: pd.DataFrame) -> pd.DataFrame:
    first = pdf.iloc[:1].copy()
    for c in ("s", "n"):
        first[c] = [np.sum(np.stack(pdf[c].to_numpy()), axis=0)]
    return first


def _sum_block(pdf: pd.DataFrame, dim: int, rows_per_block: int) -> pd.DataFrame:
    s = np.sum(np.stack(pdf["s"].to_numpy()), axis=0).reshape(-1, dim)
    n = np.sum(np.stack(pdf["n"].to_numpy()), axis=0).reshape(-1, dim)
    first = int(pdf["block"].iloc[0]) * rows_per_block
    return pd.DataFrame(
        {
            "key": [pdf["key"].iloc[0]] * len(s),
            "i": list(range(first + 1, first + len(s) + 1)),
            "s": [row.tolist() for row in s],
            "n": [row.tolist() for row in n],
        }
    )


def cross_moments(df: DataFrame, key_col: str, vec_col: str, dim: int, rows_per_block: int = ROWS_PER_BLOCK, fan_in: int = FAN_IN) -> DataFrame:
    """(key, i, s, n): s[j-1] sums x_i * x_j and n[j-1] counts rows with both present.

    ``vec_col`` holds arrays of exactly ``dim`` items; nulls mark missing items.
    Each task emits one partial row per key and block of matrix rows.  The blocks of
    ``fan_in`` neighbouring tasks are added first, level by level; there is always one such
    level, as tables read from files may have more tasks than a shuffle.
    """
    slim = df.select(F.col(key_col).cast("string").alias("key"), F.col(vec_col).alias("vec"))
    partial = slim.mapInArrow(lambda it: _partial_moments(it, dim, rows_per_block), BLOCK_SCHEMA)
    tasks = max(fan_in + 1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    while tasks > fan_in:
        tasks = -(-tasks // fan_in)
        partial = partial.withColumn("task", F.floor(F.col("task") / fan_in).cast("int")).groupBy("key", "block", "task").applyInPandas(_add_blocks, BLOCK_SCHEMA)
    return partial.groupBy("key", "block").applyInPandas(lambda p: _sum_block(p, dim, rows_per_block), MOMENT_SCHEMA)


EIGEN_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("component", T.IntegerType()),
        T.StructField("eigval", T.DoubleType()),
        T.StructField("share", T.DoubleType()),
        T.StructField("vector", T.ArrayType(T.DoubleType())),
    ]
)


def _leading_components(pdf: pd.DataFrame, k: int) -> pd.DataFrame:
    pdf = pdf.sort_values("i")
    c = np.stack(pdf["c"].to_numpy()).astype(np.float64)
    c = (c + c.T) / 2.0
    values, vectors = np.linalg.eigh(c)
    order = np.argsort(-values, kind="stable")[:k]
    trace = float(np.trace(c))
    out_vectors = []
    for j in order:
        v = vectors[:, j]
        pivot = int(np.argmax(np.abs(v)))
        out_vectors.append((v if v[pivot] >= 0 else -v).tolist())
    vals = values[order]
    return pd.DataFrame(
        {
            "key": [pdf["key"].iloc[0]] * len(order),
            "component": list(range(1, len(order) + 1)),
            "eigval": vals.tolist(),
            "share": (vals / trace if trace != 0 else np.full(len(order), np.nan)).tolist(),
            "vector": out_vectors,
        }
    )


def leading_components(matrix_rows: DataFrame, k: int) -> DataFrame:
    """Top ``k`` eigenpairs of each key's symmetric matrix, given as rows (key, i, c).

    Each group is one d x d matrix, so its size depends on d, not on the data.
    Eigenvalues descend; each vector has unit length with its largest-magnitude
    item positive; share divides by the trace.
    """
    return matrix_rows.select("key", "i", "c").groupBy("key").applyInPandas(lambda p: _leading_components(p, k), EIGEN_SCHEMA)


# Ship the batch kernels by value, so Python workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
