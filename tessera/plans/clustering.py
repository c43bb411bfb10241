"""Clustering of stations by their coefficient vectors: many k-means runs in shared passes.

Points are each station's TAVG, TRANGE and SNWD coefficients joined into one
vector.  The points table is written once to the shared folder and read back, so
every Lloyd pass starts from stored files rather than from the PCA lineage.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import kmeans
from tessera.operators.scan import global_positions
from tessera.operators.stats import entropy_bits
from tessera.plans.pca import STATION_MEASUREMENTS, projections
from tessera.session import run_dir
from tessera.sources.tables import read_table, write_table

K = 5
RUNS = 25
TOL = 0.1
MAX_ITER = 100
SEED = 255


def feature_table(proj: DataFrame, measurements=STATION_MEASUREMENTS) -> DataFrame:
    """(station, features): the coefficient vectors of ``measurements`` concatenated in order."""
    cols = [f"{m}_coeff" for m in measurements]
    keep = F.lit(True)
    for c in cols:
        keep = keep & F.col(c).isNotNull()
    return proj.filter(keep).select("station", F.concat(*[F.col(c) for c in cols]).alias("features"))


def stored_points(spark: SparkSession, points: DataFrame, job: str) -> DataFrame:
    """Write the points to a fresh folder of the shared folder and read them back."""
    path = f"{run_dir(spark, job)}/points"
    write_table(points, path)
    return spark.read.parquet(path)


def start_sets(points: DataFrame, k: int = K, runs: int = RUNS, order: str = "station") -> np.ndarray:
    """Deterministic starts: run r, cluster c starts at the point at position (k r + c)
    modulo the point count, with points sorted by ``order``."""
    n = points.count()
    if n == 0:
        raise ValueError("no points to cluster")
    positions = [(k * r + c) % n for r in range(runs) for c in range(k)]
    rows = global_positions(points, order, positions)
    return np.array([row["features"] for row in rows], dtype=float).reshape(runs, k, -1)


def centers_frame(spark: SparkSession, centers: np.ndarray, counts: np.ndarray | None = None, shift: np.ndarray | None = None, iterations: int | None = None) -> DataFrame:
    """Centres (and optional per-cluster counts, shifts and the step count) as a table."""
    runs, k, _ = centers.shape
    rows = []
    for r in range(runs):
        for c in range(k):
            rows.append(
                (
                    r,
                    c,
                    None if counts is None else int(counts[r, c]),
                    [float(x) for x in centers[r, c]],
                    None if shift is None else float(shift[r, c]),
                    iterations,
                )
            )
    return spark.createDataFrame(rows, "run int, cluster int, n bigint, center array<double>, shift double, iterations int")


def exploded_assignments(assigned: DataFrame) -> DataFrame:
    """(station, run, cluster, dist2) from per-point arrays over runs."""
    return assigned.select(
        "station", F.posexplode(F.arrays_zip("clusters", "dist2")).alias("run", "a")
    ).select("station", F.col("run").cast("int").alias("run"), F.col("a.clusters").alias("cluster"), F.col("a.dist2").alias("dist2"))


def costs(assigned: DataFrame) -> DataFrame:
    return exploded_assignments(assigned).groupBy("run").agg(F.sum("dist2").alias("cost"))


def cost_spread(cost: DataFrame) -> DataFrame:
    return cost.agg(
        F.log2(F.max("cost")).alias("log2_max"), F.log2(F.min("cost")).alias("log2_min"), F.log2(F.avg("cost")).alias("log2_mean")
    )


def run_entropies(assigned: DataFrame, runs: int = RUNS) -> DataFrame:
    """Entropy of the joint labels over runs 0..i-1, for i = 1..runs."""
    sigs = assigned.select(F.explode(F.sequence(F.lit(1), F.lit(runs))).alias("i"), "clusters").select(
        F.col("i").cast("int").alias("i"), F.array_join(F.slice("clusters", 1, F.col("i")), ",").alias("sig")
    )
    counts = sigs.groupBy("i", "sig").agg(F.count(F.lit(1)).alias("c"))
    return counts.groupBy("i").agg(entropy_bits(F.col("c")).alias("entropy"))


def size_entropies(assigned: DataFrame) -> DataFrame:
    sizes = exploded_assignments(assigned).groupBy("run", "cluster").agg(F.count(F.lit(1)).alias("c"))
    return sizes.groupBy("run").agg(entropy_bits(F.col("c")).alias("entropy"))


def cheapest(spark: SparkSession, cost: DataFrame, centers: np.ndarray) -> DataFrame:
    best = cost.orderBy(F.col("cost").asc(), F.col("run").asc()).limit(1).collect()[0]
    r = int(best["run"])
    rows = [(r, c, centers[r, c].tolist(), float(best["cost"])) for c in range(centers.shape[1])]
    return spark.createDataFrame(rows, "run int, cluster int, center array<double>, cost double")


@dataclass
class ClusteringResult:
    best: DataFrame
    costs: DataFrame
    summary: DataFrame
    entropy: DataFrame
    centers: np.ndarray
    iterations: int


def cluster(spark: SparkSession, points: DataFrame, k: int = K, runs: int = RUNS, tol: float = TOL, seed: int = SEED, max_iter: int = MAX_ITER) -> ClusteringResult:
    """k-means++ seeding and Lloyd iterations for all runs, then cost, spread and disagreement."""
    points = points.persist()  # read by every seeding and Lloyd pass
    try:
        start = kmeans.seed_plus_plus(points, k, runs, seed)
        centers, steps, _ = kmeans.fit(points, start, tol, max_iter)
        assigned = kmeans.assignments(points, centers)
        cost = spark.createDataFrame([(int(r["run"]), float(r["cost"])) for r in costs(assigned).collect()], "run int, cost double")
        entropy = spark.createDataFrame([(r["i"], r["entropy"]) for r in run_entropies(assigned, runs).collect()], "i int, entropy double")
    finally:
        points.unpersist()
    return ClusteringResult(
        best=cheapest(spark, cost, centers),
        costs=cost,
        summary=cost_spread(cost),
        entropy=entropy,
        centers=centers,
        iterations=steps,
    )


# Queries over a folder of tables ----------------------------------------------------

def _points(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    proj = projections(read_table(spark, data_dir, "station_history"), read_table(spark, data_dir, "stations"))
    return stored_points(spark, feature_table(proj), job)


def _fitted(spark: SparkSession, data_dir: str, job: str) -> tuple[DataFrame, np.ndarray, int]:
    points = _points(spark, data_dir, job)
    centers, steps, _ = kmeans.fit(points, start_sets(points), TOL, MAX_ITER)
    return points, centers, steps


def concat_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _points(spark, data_dir, "concat_features")


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    points = _points(spark, data_dir, "assign_clusters")
    return exploded_assignments(kmeans.assignments(points, start_sets(points)))


def lloyd_step(spark: SparkSession, data_dir: str) -> DataFrame:
    points = _points(spark, data_dir, "lloyd_step")
    new, counts, shift = kmeans.lloyd_step(points, start_sets(points))
    return centers_frame(spark, new, counts=counts, shift=shift).select("run", "cluster", "n", "center", "shift")


def fit_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    _, centers, steps = _fitted(spark, data_dir, "fit_kmeans")
    return centers_frame(spark, centers, iterations=steps).select("run", "cluster", "center", "iterations")


def clustering_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    points, centers, _ = _fitted(spark, data_dir, "clustering_cost")
    return costs(kmeans.assignments(points, centers)).select(F.col("run").cast("int"), "cost")


def cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost_spread(clustering_cost(spark, data_dir))


def run_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    points, centers, _ = _fitted(spark, data_dir, "run_entropy")
    return run_entropies(kmeans.assignments(points, centers), centers.shape[0])


def cluster_size_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    points, centers, _ = _fitted(spark, data_dir, "cluster_size_entropy")
    return size_entropies(kmeans.assignments(points, centers)).select(F.col("run").cast("int"), "entropy")


def best_run(spark: SparkSession, data_dir: str) -> DataFrame:
    points, centers, _ = _fitted(spark, data_dir, "best_run")
    cost = costs(kmeans.assignments(points, centers))
    return cheapest(spark, cost, centers)


def clustering_job(spark: SparkSession, data_dir: str, seed: int = SEED) -> ClusteringResult:
    """Whole job: 25 k-means++ runs of five clusters.  One run gives the cheapest clustering,
    all costs, their spread and the runs' disagreement."""
    return cluster(spark, _points(spark, data_dir, "station_clustering"), seed=seed)


def station_clustering(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """The cheapest run's centres and cost."""
    return clustering_job(spark, data_dir, seed).best


def station_clustering_costs(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Per-run cost of the clustering job."""
    return clustering_job(spark, data_dir, seed).costs


def station_clustering_summary(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """log2 of the largest, smallest and mean cost over the runs."""
    return clustering_job(spark, data_dir, seed).summary


def station_clustering_entropy(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Disagreement of the runs: entropy of joint labels over the first i runs."""
    return clustering_job(spark, data_dir, seed).entropy
