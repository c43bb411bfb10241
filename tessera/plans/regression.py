"""Which station inputs explain each PCA coefficient: least squares, R2 and drop-one importance.

Inputs are the station's latitude, longitude, elevation and distance to the coast;
targets are the first three TAVG, TRANGE and SNWD coefficients.  All fits come from
one moment aggregation (see ``operators.ols``), grouped by split when there is one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.random import uniform
from tessera.operators import ols
from tessera.plans.pca import PROJECTED, STATION_MEASUREMENTS, SeriesModel, add_component, basis, fit_and_project, locations, projections
from tessera.session import run_dir
from tessera.sources.tables import read_table, write_table

INPUTS = ["latitude", "longitude", "elevation", "dist_coast"]
TARGETS = [f"{m}_coeff{j}" for m in STATION_MEASUREMENTS for j in range(1, PROJECTED + 1)]
TRAIN_FRACTION = 0.5
SEED = 255
SPLIT_SALT = "station-split"


def regression_table(proj: DataFrame) -> DataFrame:
    """Stations with complete inputs and coefficient vectors, one column per coefficient."""
    keep = F.lit(True)
    for c in INPUTS + [f"{m}_coeff" for m in STATION_MEASUREMENTS]:
        keep = keep & F.col(c).isNotNull()
    coeffs = [F.col(f"{m}_coeff")[j - 1].alias(f"{m}_coeff{j}") for m in STATION_MEASUREMENTS for j in range(1, PROJECTED + 1)]
    return proj.filter(keep).select("station", *INPUTS, *coeffs)


def split_rows(df: DataFrame, key: str, train_fraction: float, seed: int, salt: str) -> DataFrame:
    """Add split 'train' or 'test' from a hash of the key: reproducible under any partitioning."""
    return df.withColumn("split", F.when(uniform(seed, salt, F.col(key)) < F.lit(train_fraction), "train").otherwise("test"))


def _fitted(m: ols.Moments | None) -> list[str]:
    """The targets to fit: none without rows to fit them on."""
    return TARGETS if m and m.n else []


def fit_table(spark: SparkSession, m: ols.Moments) -> DataFrame:
    rows = []
    for t in _fitted(m):
        f = ols.fit(m, INPUTS, t)
        rows.append((t, "intercept", float(f.intercept)))
        rows += [(t, a, float(f.weights[a])) for a in INPUTS]
    return spark.createDataFrame(rows, "target string, term string, value double")


def r2_table(spark: SparkSession, m: ols.Moments) -> DataFrame:
    rows = [(t, int(m.n), ols.r2(m, ols.fit(m, INPUTS, t), t)) for t in _fitted(m)]
    return spark.createDataFrame(rows, "target string, n bigint, r2 double")


def importance_table(spark: SparkSession, m: ols.Moments) -> DataFrame:
    rows = []
    for t in _fitted(m):
        full = ols.r2(m, ols.fit(m, INPUTS, t), t)
        for a in INPUTS:
            rest = [x for x in INPUTS if x != a]
            without = ols.r2(m, ols.fit(m, rest, t), t)
            drop = None if full is None or without is None else full - without
            rows.append((t, a, full, without, drop))
    return spark.createDataFrame(rows, "target string, dropped string, r2_full double, r2_without double, decrease double")


def split_scores(spark: SparkSession, by_split: dict) -> tuple[DataFrame, DataFrame]:
    """Fits on the train moments scored on both splits; returns (scores, coefficients)."""
    train, test = by_split.get("train"), by_split.get("test")
    scores, coefs = [], []
    for t in _fitted(train):
        for dropped in ["none", *INPUTS]:
            used = [x for x in INPUTS if x != dropped]
            f = ols.fit(train, used, t)
            tr = ols.r2(train, f, t)
            te = ols.r2(test, f, t) if test is not None else None
            ratio = None if tr in (None, 0.0) or te is None else te / tr
            scores.append((t, dropped, tr, te, ratio))
            if dropped == "none":
                coefs.append((t, "intercept", float(f.intercept)))
                coefs += [(t, a, float(f.weights[a])) for a in used]
    return (
        spark.createDataFrame(scores, "target string, dropped string, train_r2 double, test_r2 double, ratio double"),
        spark.createDataFrame(coefs, "target string, term string, value double"),
    )


def seasonal_curves(stations: DataFrame, m: ols.Moments, model: SeriesModel) -> DataFrame:
    """(station, measurement, values): the yearly curve expected at every fully known location.

    The fits predict the location's coefficients; these weigh the leading components
    around the daily mean.  Without rows to fit on there are no curves.
    """
    if not _fitted(m):
        return stations.sparkSession.createDataFrame([], "station string, measurement string, values array<double>")

    def predicted(target: str):
        f = ols.fit(m, INPUTS, target)
        return sum((F.lit(float(w)) * F.col(a) for a, w in f.weights.items()), F.lit(float(f.intercept)))

    per = [
        F.struct(F.lit(name).alias("measurement"), F.array(*(predicted(f"{name}_coeff{j}") for j in range(1, PROJECTED + 1))).alias("coeff"))
        for name in STATION_MEASUREMENTS
    ]
    at = locations(stations).dropna(subset=INPUTS).select("station", F.inline(F.array(*per)))
    shapes = F.broadcast(model.slot_means.join(basis(model.components), "measurement"))  # one row per measurement
    values = F.col("slot_mean")
    for r in range(PROJECTED):
        values = add_component(values, r)
    return at.join(shapes, "measurement").select("station", "measurement", values.alias("values"))


# Queries over a folder of tables ----------------------------------------------------

def regression_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression_table(projections(read_table(spark, data_dir, "station_history"), read_table(spark, data_dir, "stations")))


def _all_moments(spark: SparkSession, data_dir: str) -> ols.Moments:
    return ols.moments(regression_inputs(spark, data_dir), INPUTS + TARGETS)[None]


def fit_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_table(spark, _all_moments(spark, data_dir))


def r2_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return r2_table(spark, _all_moments(spark, data_dir))


def drop_one_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return importance_table(spark, _all_moments(spark, data_dir))


def estimate_seasonal_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly TAVG, TRANGE and SNWD curves of every station from its location, with or without history."""
    stations = read_table(spark, data_dir, "stations")
    model, proj = fit_and_project(read_table(spark, data_dir, "station_history"), stations)
    return seasonal_curves(stations, ols.moments(regression_table(proj), INPUTS + TARGETS)[None], model)


def station_split(spark: SparkSession, data_dir: str, train_fraction: float = TRAIN_FRACTION, seed: int = SEED) -> DataFrame:
    return split_rows(regression_inputs(spark, data_dir), "station", train_fraction, seed, SPLIT_SALT).select("station", "split")


def coefficient_regression(spark: SparkSession, data_dir: str, train_fraction: float = TRAIN_FRACTION, seed: int = SEED) -> DataFrame:
    """Whole job: write the split, fit every target on train rows, write the coefficients,
    and return train and test R2 of the full fit and of each drop-one refit."""
    out = run_dir(spark, "coefficient_regression")
    table = split_rows(regression_inputs(spark, data_dir), "station", train_fraction, seed, SPLIT_SALT)
    write_table(table, f"{out}/split_rows")
    written = spark.read.parquet(f"{out}/split_rows")
    scores, coefs = split_scores(spark, ols.moments(written, INPUTS + TARGETS, by="split"))
    write_table(written.select("station", "split"), f"{out}/split")
    write_table(coefs, f"{out}/coefficients")
    return scores
