"""Estimate the missing days of yearly series from their present days and the season's components.

A series is taken to be the daily mean plus some of each leading component.  Its coefficients fit
the present days, held back by how rarely the history has coefficients of that size, so a series
with few days stays close to the mean.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import pca
from tessera.plans import series as S
from tessera.session import run_dir
from tessera.sources.tables import read_table


def _estimate(values: np.ndarray, mean: np.ndarray, vectors: np.ndarray, eigvals: np.ndarray, rest: float) -> np.ndarray:
    """All days of each series (a row of ``values``, NaN where missing), as the components give them."""
    scaled = np.sqrt(np.maximum(eigvals, 0))[:, None] * np.nan_to_num(vectors)
    present = ~np.isnan(values) & ~np.isnan(mean)
    k, days = scaled.shape
    products = (scaled[:, None] * scaled[None]).reshape(k * k, days)
    system = (present @ products.T).reshape(-1, k, k) + rest * np.eye(k)
    right = np.where(present, values - mean, 0) @ scaled.T
    weights = (np.linalg.pinv(system, hermitian=True) @ right[:, :, None])[:, :, 0]
    return mean + weights @ scaled


def _fill(batches: Iterator[pa.RecordBatch], model: dict[str, tuple]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = np.array(batch["measurement"].to_pylist(), object)
        values = pc.list_flatten(batch["values"]).to_numpy(zero_copy_only=False).astype(float).reshape(len(names), -1)
        estimates = np.full(values.shape, np.nan)
        for name in set(names.tolist()):
            at = np.flatnonzero(names == name)
            estimates[at] = _estimate(values[at], *model[name])
        arrays = pa.array(list(estimates), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([*batch.columns, arrays], names=[*batch.schema.names, "estimates"])


def estimate_days(series: DataFrame) -> DataFrame:
    """``series`` with ``estimates``, an array with an estimate of every day (NaN where the daily mean is unknown)."""
    fitted = pca.fit_model(series)
    means = {r.measurement: np.array([np.nan if m is None else m for m in r.slot_mean]) for r in fitted.slot_means.collect()}
    model = {}
    for name, mean in means.items():
        found = fitted.components.filter(F.col("measurement") == name).orderBy("component").limit(pca.PROJECTED).collect()
        eigvals, vectors = np.array([r.eigval for r in found]), np.array([r.vector for r in found])
        trace = found[0].eigval / found[0].share if found[0].share else 0.0  # a share is that of all eigenvalues' sum
        model[name] = mean, vectors, eigvals, max((trace - eigvals.sum()) / (S.DAYS - len(found)), 0.0)
    kinds = "station string, measurement string, year int, values array<double>, estimates array<double>"
    return series.select("station", "measurement", "year", "values").mapInArrow(lambda b: _fill(b, model), kinds)


def completed(estimated: DataFrame) -> DataFrame:
    """The series with estimates in place of missing days; present values stay as they are."""
    return estimated.select("station", "measurement", "year", F.zip_with("values", "estimates", lambda v, e: F.coalesce(v, F.nanvl(e, F.lit(None).cast("double")))).alias("values"))


def fill_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the completed series, and return every estimated day."""
    series, out = S.all_series(read_table(spark, data_dir, "station_history")).persist(), run_dir(spark, "filled")
    try:
        estimate_days(series).write.parquet(f"{out}/estimates")
    finally:
        series.unpersist()
    estimated = spark.read.parquet(f"{out}/estimates")
    completed(estimated).write.parquet(f"{out}/series")
    days = estimated.select("station", "measurement", "year", F.posexplode(F.arrays_zip("values", "estimates")).alias("pos", "day")).filter(F.col("day.values").isNull())
    return days.select("station", "measurement", "year", (F.col("pos") + 1).cast("int").alias("slot"), F.nanvl("day.estimates", F.lit(None).cast("double")).alias("estimate"))


# Ship the batch kernels by value, so Python workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
