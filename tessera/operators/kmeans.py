"""Many k-means runs in shared passes over the points.

Each pass over the points serves all runs: a task assigns every point of an Arrow
batch to the nearest centre of each run with NumPy and emits only per-(run,
cluster, dimension) partial sums, which Spark adds up.  The driver holds only
centres (runs x k x d numbers), never points.

k-means++ seeding is distributed too: in each step, each run draws the point with
the smallest -ln(u) / w, where w is the squared distance to the run's nearest
chosen centre and u a per-(run, step, point) hash uniform.  That is a weighted
draw in proportion to w (Efraimidis and Spirakis, 2006), computed as one
``min_by`` aggregation per step for all runs together.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.random import uniform


def _matrix(column: pa.Array, dim: int) -> np.ndarray:
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)


def nearest(x: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest centre (lowest index on ties) and its squared distance."""
    d2 = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    idx = np.argmin(d2, axis=1)
    return idx, d2[np.arange(len(x)), idx]


def _partial_sums(batches, centers: np.ndarray):
    runs, k, dim = centers.shape
    sums = np.zeros((runs, k, dim))
    counts = np.zeros((runs, k), dtype=np.int64)
    for batch in batches:
        if batch.num_rows == 0:
            continue
        x = _matrix(batch.column("features"), dim)
        for r in range(runs):
            idx, _ = nearest(x, centers[r])
            np.add.at(sums[r], idx, x)
            counts[r] += np.bincount(idx, minlength=k)
    run, cluster, d = np.meshgrid(np.arange(runs), np.arange(k), np.arange(dim), indexing="ij")
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(run.ravel(), pa.int32()),
            pa.array(cluster.ravel(), pa.int32()),
            pa.array(d.ravel(), pa.int32()),
            pa.array(sums.ravel(), pa.float64()),
            pa.array(np.repeat(counts.ravel(), dim), pa.int64()),
        ],
        names=["run", "cluster", "dim", "s", "n"],
    )


SUMS_SCHEMA = "run int, cluster int, dim int, s double, n bigint"


def lloyd_step(points: DataFrame, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One update of all runs: (new centres, points per cluster, shift per cluster).

    An empty cluster keeps its centre.
    """
    runs, k, dim = centers.shape
    c = centers.copy()
    partial = points.select("features").mapInArrow(lambda it: _partial_sums(it, c), SUMS_SCHEMA)
    totals = partial.groupBy("run", "cluster", "dim").agg(F.sum("s").alias("s"), F.sum("n").alias("n")).collect()
    sums = np.zeros((runs, k, dim))
    counts = np.zeros((runs, k), dtype=np.int64)
    for row in totals:
        sums[row.run, row.cluster, row.dim] = row.s
        counts[row.run, row.cluster] = row.n
    new = np.where(counts[:, :, None] > 0, sums / np.maximum(counts, 1)[:, :, None], centers)
    shift = np.sqrt(((new - centers) ** 2).sum(axis=2))
    return new, counts, shift


def fit(points: DataFrame, centers: np.ndarray, tol: float, max_iter: int) -> tuple[np.ndarray, int, list[float]]:
    """Lloyd steps for all runs until the largest per-run sum of shifts is at most ``tol``
    (at least one step, at most ``max_iter``).  Returns centres, steps and shift history."""
    history: list[float] = []
    steps = 0
    while True:
        centers, _, shift = lloyd_step(points, centers)
        steps += 1
        worst = float(shift.sum(axis=1).max())
        history.append(worst)
        if worst <= tol or steps >= max_iter:
            return centers, steps, history


def _assign(batches, centers: np.ndarray, key: str):
    runs, _, dim = centers.shape
    for batch in batches:
        if batch.num_rows == 0:
            continue
        x = _matrix(batch.column("features"), dim)
        labels = np.empty((len(x), runs), dtype=np.int32)
        dist2 = np.empty((len(x), runs))
        for r in range(runs):
            labels[:, r], dist2[:, r] = nearest(x, centers[r])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(key),
                pa.array(list(labels), pa.list_(pa.int32())),
                pa.array(list(dist2), pa.list_(pa.float64())),
            ],
            names=[key, "clusters", "dist2"],
        )


def assignments(points: DataFrame, centers: np.ndarray, key: str = "station") -> DataFrame:
    """(key, clusters, dist2): per point, arrays over runs of nearest cluster and squared distance."""
    schema = T.StructType(
        [
            points.schema[key],
            T.StructField("clusters", T.ArrayType(T.IntegerType())),
            T.StructField("dist2", T.ArrayType(T.DoubleType())),
        ]
    )
    c = centers.copy()
    return points.select(key, "features").mapInArrow(lambda it: _assign(it, c, key), schema)


def _seed_keys(batches, chosen: list[np.ndarray], dim: int):
    for batch in batches:
        if batch.num_rows == 0:
            continue
        x = _matrix(batch.column("features"), dim)
        u = _matrix(batch.column("u"), len(chosen))
        keys = np.full((len(x), len(chosen)), np.nan)
        for r, centers in enumerate(chosen):
            _, w = nearest(x, centers)
            positive = w > 0
            keys[positive, r] = -np.log(u[positive, r]) / w[positive]
        yield pa.RecordBatch.from_arrays(
            [batch.column("features"), pa.array(list(keys), pa.list_(pa.float64()), from_pandas=True)],
            names=["features", "keys"],
        )


def seed_plus_plus(points: DataFrame, k: int, runs: int, seed: int, key: str = "station") -> np.ndarray:
    """k-means++ starting centres for ``runs`` runs at once: (runs, k, d).

    With fewer than k distinct points a run can run out of points at positive
    distance; it then takes a uniform point, so it has a repeated centre whose
    cluster stays empty.
    """
    first = points.agg(*[F.min_by("features", uniform(seed, f"kmeans++:{r}:0", F.col(key))).alias(f"r{r}") for r in range(runs)]).collect()[0]
    if first["r0"] is None:
        raise ValueError("there are no points to cluster")
    chosen = [np.array([first[f"r{r}"]], dtype=float) for r in range(runs)]
    dim = chosen[0].shape[1]
    schema = T.StructType([T.StructField("features", T.ArrayType(T.DoubleType())), T.StructField("keys", T.ArrayType(T.DoubleType()))])
    for step in range(1, k):
        u = F.array(*[uniform(seed, f"kmeans++:{r}:{step}", F.col(key)) for r in range(runs)])
        snapshot = [c.copy() for c in chosen]
        keyed = points.select("features", u.alias("u")).mapInArrow(lambda it, s=snapshot: _seed_keys(it, s, dim), schema)
        picked = keyed.agg(*[F.min_by("features", F.col("keys")[r]).alias(f"r{r}") for r in range(runs)]).collect()[0]
        fallback = None
        for r in range(runs):
            point = picked[f"r{r}"]
            if point is None:
                # Every point already coincides with a chosen centre: draw uniformly.
                if fallback is None:
                    fallback = points.agg(
                        *[F.min_by("features", uniform(seed, f"kmeans++:{q}:{step}:uniform", F.col(key))).alias(f"r{q}") for q in range(runs)]
                    ).collect()[0]
                point = fallback[f"r{r}"]
            if point is None:
                raise ValueError("no points to seed from")
            chosen[r] = np.vstack([chosen[r], np.array(point, dtype=float)])
    return np.stack(chosen)


# Ship the batch kernels by value, so Python workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
