"""Principal components of yearly series, projections and rank-k reconstructions.

The day-by-day covariance of each measurement tolerates missing days: it averages
centred products over the series where both days are present.  Partial d x d
moment matrices come from Arrow batches (see ``operators.moments``); the eigen
decomposition runs once per measurement on its 365 x 365 matrix.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.moments import cross_moments, leading_components, small_batches
from tessera.operators.topk import top_k_per_group
from tessera.plans import series as S
from tessera.session import run_dir, shared_dir
from tessera.sources.tables import read_table, table_path, write_table

COMPONENTS = 10
PROJECTED = 3
EXTREMES = 2
# Measurements whose leading coefficients describe a station.
STATION_MEASUREMENTS = ("TAVG", "TRANGE", "SNWD")
# Elevation value that marks an unknown elevation.
ELEVATION_SENTINEL = -999.9


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def moments(series: DataFrame, days: int = S.DAYS) -> DataFrame:
    """Centred cross-moments per measurement: (measurement, i, s, n)."""
    centered = S.center(series, S.profile_arrays(S.profile(series)))
    return cross_moments(centered, "measurement", "centered", days).withColumnRenamed("key", "measurement")


def covariance(mom: DataFrame) -> DataFrame:
    """Long covariance (measurement, i, j, n_pairs, cov); cov is null without pairs."""
    return mom.select("measurement", "i", F.posexplode(F.arrays_zip("s", "n")).alias("pos", "sn")).select(
        "measurement",
        "i",
        (F.col("pos") + 1).cast("int").alias("j"),
        F.col("sn.n").alias("n_pairs"),
        F.when(F.col("sn.n") > 0, F.col("sn.s") / F.col("sn.n")).alias("cov"),
    )


def components(mom: DataFrame, k: int = COMPONENTS) -> DataFrame:
    """(measurement, component, eigval, share, vector) of the ``k`` leading components."""
    rows = mom.select(
        F.col("measurement").alias("key"),
        "i",
        F.transform(F.arrays_zip("s", "n"), lambda x: F.when(x["n"] > 0, x["s"] / x["n"]).otherwise(F.lit(0.0))).alias("c"),
    )
    return leading_components(rows, k).withColumnRenamed("key", "measurement")


def cumulative_share(comps: DataFrame) -> DataFrame:
    w = Window.partitionBy("measurement").orderBy("component").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return comps.select("measurement", F.col("component").alias("k"), F.sum("share").over(w).alias("cum_share"))


def basis(comps: DataFrame, k: int = PROJECTED) -> DataFrame:
    """(measurement, basis): the first ``k`` vectors of each measurement, in order."""
    return (
        comps.filter(F.col("component") <= k)
        .groupBy("measurement")
        .agg(F.array_sort(F.collect_list(F.struct("component", "vector"))).alias("b"))
        .select("measurement", F.transform("b", lambda x: x["vector"]).alias("basis"))
    )


def project(centered: DataFrame, bases: DataFrame) -> DataFrame:
    """Add coeff: the dot products of each centred series with its measurement's basis."""
    return centered.join(F.broadcast(bases), "measurement").withColumn(
        "coeff", F.transform("basis", lambda v: _dot(F.col("centered"), v))
    )


def reconstruction(projected: DataFrame) -> DataFrame:
    """sse1..sse3: squared residuals after removing the first 1, 2 and 3 components.

    The basis is orthonormal and coeff_k = y . v_k for the centred series y, so the
    residual of the rank-r rebuild has squared length |y|^2 - sum_{k<=r} coeff_k^2.
    That needs one pass over the days instead of one per rank, and keeps the
    coefficients out of per-day lambdas.  Rounding can only push a zero residual a
    hair below zero, which is clamped.  A missing day makes all three null.
    """
    sq = F.aggregate(F.col("centered"), F.lit(0.0), lambda acc, x: acc + x * x)
    out = projected.withColumn("_sq", sq)
    explained = F.lit(0.0)
    for r in range(1, PROJECTED + 1):
        c = F.col("coeff")[r - 1]
        explained = explained + c * c
        rest = F.col("_sq") - explained
        out = out.withColumn(f"sse{r}", F.when(rest.isNotNull(), F.greatest(rest, F.lit(0.0))))
    return out.drop("_sq")


def extremes(errors: DataFrame, k: int = EXTREMES) -> DataFrame:
    """The ``k`` smallest and ``k`` largest non-null sse3 per measurement, ties to the
    smaller (station, year).

    Each ranking is a ``row_number`` filtered to ``<= k``, which Spark plans with a
    partial ``WindowGroupLimit`` before the shuffle: a measurement with millions of
    series sends only ``k`` rows per task.
    """
    scored = errors.filter(F.col("sse3").isNotNull()).select("measurement", "station", "year", "sse3")
    parts = []
    for kind, order in (("low", F.col("sse3").asc()), ("high", F.col("sse3").desc())):
        ranked = top_k_per_group(scored, ["measurement"], [order, F.col("station").asc(), F.col("year").asc()], k)
        parts.append(ranked.select("measurement", F.lit(kind).alias("kind"), F.col("rnk").cast("int").alias("rnk"), "station", "year", "sse3"))
    return parts[0].unionByName(parts[1])


def add_component(curve: Column, r: int) -> Column:
    """``curve`` plus component ``r`` (from 0) times its coefficient, from columns ``coeff`` and ``basis``."""
    weight = F.col("coeff")[r]
    return F.zip_with(curve, F.col("basis")[r], lambda y, v: y + weight * v)


def locations(stations: DataFrame) -> DataFrame:
    """Station locations; the sentinel for an unknown elevation becomes null."""
    known = F.when(F.col("elevation") != F.lit(ELEVATION_SENTINEL), F.col("elevation"))
    return stations.select("station", "latitude", "longitude", known.alias("elevation"), "dist_coast")


def station_coefficients(projected: DataFrame, stations: DataFrame, measurements=STATION_MEASUREMENTS) -> DataFrame:
    """Mean leading coefficients per station and measurement, beside the station's location."""
    per_station = (
        projected.filter(F.col("measurement").isin(*measurements))
        .groupBy("station", "measurement")
        .agg(F.array(*[F.avg(F.col("coeff")[i]) for i in range(PROJECTED)]).alias("mean_coeff"))
    )
    wide = per_station.groupBy("station").pivot("measurement", list(measurements)).agg(F.first("mean_coeff"))
    return wide.join(locations(stations), "station").select(
        "station", *[F.col(m).alias(f"{m}_coeff") for m in measurements], "latitude", "longitude", "elevation", "dist_coast"
    )


@dataclass
class SeriesModel:
    """Fitted daily means and leading components per measurement.

    Both are model-sized (measurements x 365 values, and x k vectors), so they are
    collected once and re-created as small tables that later steps broadcast.
    """

    slot_means: DataFrame
    components: DataFrame


COMPONENT_DDL = "measurement string, component int, eigval double, share double, vector array<double>"


def fit_model(series: DataFrame, days: int = S.DAYS, k: int = COMPONENTS) -> SeriesModel:
    """Two passes over ``series`` (daily means, then centred moments), kept in memory
    between them and released once the model is collected, unless the caller had
    already cached it."""
    spark = series.sparkSession
    owned = not series.is_cached
    cached = series.persist() if owned else series
    try:
        means = [(r["measurement"], list(r["slot_mean"])) for r in S.profile_arrays(S.profile(cached)).select("measurement", "slot_mean").collect()]
        slot_means = spark.createDataFrame(means, "measurement string, slot_mean array<double>")
        centered = S.center(cached, slot_means)
        mom = cross_moments(centered, "measurement", "centered", days).withColumnRenamed("key", "measurement")
        with small_batches(spark):
            comps = [tuple(r) for r in components(mom, k).select("measurement", "component", "eigval", "share", "vector").collect()]
    finally:
        if owned:
            cached.unpersist()
    return SeriesModel(slot_means, spark.createDataFrame(comps, COMPONENT_DDL))


def projected(series: DataFrame, model: SeriesModel, complete_only: bool) -> DataFrame:
    target = S.complete(series) if complete_only else series
    return project(S.center(target, model.slot_means), basis(model.components))


def _stored(df: DataFrame, job: str) -> DataFrame:
    """Write a result to a new folder of the shared folder and read it from there."""
    path = run_dir(df.sparkSession, job)
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def fit_and_project(history: DataFrame, stations: DataFrame) -> tuple[SeriesModel, DataFrame]:
    """The fitted model and the stored table of station coefficients, reading the history once."""
    series = S.all_series(history).persist()
    try:
        model = fit_model(series)
        return model, _stored(station_coefficients(projected(series, model, True), stations), "projections")
    finally:
        series.unpersist()


def projections(history: DataFrame, stations: DataFrame) -> DataFrame:
    return fit_and_project(history, stations)[1]


def component_arrays(comps: DataFrame) -> DataFrame:
    """The components as one row per measurement: arrays of eigenvalues and of vectors, in order."""
    rows = comps.groupBy("measurement").agg(F.array_sort(F.collect_list(F.struct("component", "eigval", "vector"))).alias("c"))
    return rows.select("measurement", F.transform("c", lambda x: x["eigval"]).alias("eigval"), F.transform("c", lambda x: x["vector"]).alias("eigvec"))


def statistics(series: DataFrame, k: int = COMPONENTS) -> DataFrame:
    """One row per measurement: summary, tail bounds, daily profile arrays, leading components."""
    long = S.long_form(series)
    comp_arrays = component_arrays(fit_model(series, k=k).components)
    return (
        S.value_summary(long)
        .join(S.tail_bounds(long), "measurement")
        .join(S.profile_arrays(S.profile(series)), "measurement")
        .join(comp_arrays, "measurement", "left")
        .select(
            "measurement", "n", "mean", "std", "low1000", "low100", "high100", "high1000",
            "slot_mean", "slot_var", "slot_count", "eigval", "eigvec",
        )
    )


def write_statistics(stats: DataFrame, path: str) -> None:
    """Write the statistics table partitioned by measurement; a rerun replaces only the
    measurements it covers."""
    stats.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("measurement").parquet(path)


STATISTICS_DDL = (
    "measurement string, n bigint, mean double, std double, low1000 double, low100 double, high100 double, high1000 double, "
    "slot_mean array<double>, slot_var array<double>, slot_count array<bigint>, eigval array<double>, eigvec array<array<double>>"
)


def read_statistics(spark: SparkSession, path: str) -> DataFrame:
    """The stored statistics; the declared types keep a measurement named 007 from becoming a number."""
    df = spark.read.schema(STATISTICS_DDL).parquet(path)
    return df.select("measurement", *(c for c in df.columns if c != "measurement"))


def center_with_statistics(series: DataFrame, stats: DataFrame) -> DataFrame:
    """(station, measurement, year, centered): each day's value minus its stored mean.

    Series of measurements without stored statistics stay, with all days null.
    """
    unknown = F.array_repeat(F.lit(None).cast("double"), S.DAYS)
    means = F.broadcast(stats.select("measurement", "slot_mean"))  # one row per measurement
    return series.join(means, "measurement", "left").select(
        "station", "measurement", "year", F.zip_with("values", F.coalesce("slot_mean", unknown), lambda x, m: x - m).alias("centered")
    )


def rebuilt_extremes(series: DataFrame, stats: DataFrame, k: int = EXTREMES) -> DataFrame:
    """Daily curves of each measurement's ``k`` best and ``k`` worst rebuilt complete series.

    A series is rebuilt from the stored mean and the first one, two and three stored
    components.  Errors are compared to six decimals, so rounding doesn't decide ties.
    """
    bases = stats.select("measurement", F.slice("eigvec", 1, PROJECTED).alias("basis"))
    errors = reconstruction(project(S.center(S.complete(series), stats), bases)).withColumn("sse3", F.round("sse3", 6))
    chosen = F.broadcast(extremes(errors, k).drop("sse3"))  # at most 2 k rows per measurement
    curves = errors.join(chosen, ["measurement", "station", "year"]).withColumns({"value": F.col("values"), "mean": F.col("slot_mean")})
    before = "mean"
    for r in range(PROJECTED):
        curves = curves.withColumn(f"rebuild_{r + 1}", add_component(F.col(before), r))
        before = f"rebuild_{r + 1}"
    names = ["value", "mean", *(f"rebuild_{r + 1}" for r in range(PROJECTED))]
    days = curves.select("measurement", "kind", "rnk", "station", "year", F.posexplode(F.arrays_zip(*names)).alias("pos", "day"))
    return days.select("measurement", "kind", "rnk", (F.col("pos") + 1).cast("int").alias("slot"), "station", "year", *(F.col(f"day.{c}") for c in names))


# Queries over a folder of tables ----------------------------------------------------

def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.all_series(read_table(spark, data_dir, "station_history"))


def series_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    return covariance(moments(_series(spark, data_dir)))


def series_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_model(_series(spark, data_dir)).components


def explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return cumulative_share(series_components(spark, data_dir))


def series_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of every complete series, from one pass over the history."""
    series = _series(spark, data_dir).persist()
    try:
        return _stored(projected(series, fit_model(series), True).select("station", "measurement", "year", "coeff"), "series_projection")
    finally:
        series.unpersist()


def reconstruction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared residuals of every series at ranks one to three, from one pass over the history."""
    series = _series(spark, data_dir).persist()
    try:
        errors = reconstruction(projected(series, fit_model(series), False))
        return _stored(errors.select("station", "measurement", "year", "sse1", "sse2", "sse3"), "reconstruction_errors")
    finally:
        series.unpersist()


def reconstruction_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return extremes(reconstruction_errors(spark, data_dir))


def station_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the station projections, write them as a table and return the written table."""
    return projections(read_table(spark, data_dir, "station_history"), read_table(spark, data_dir, "stations"))


def statistics_path(spark: SparkSession, data_dir: str) -> str:
    """The statistics table of one input folder, under the shared folder."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/tessera/tables/seasonal_statistics-{tag}"


def seasonal_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store one statistics row per measurement; return the stored rows of these measurements."""
    series = _series(spark, data_dir).persist()
    try:
        path = statistics_path(spark, data_dir)
        write_statistics(statistics(series), path)
        names = [r["measurement"] for r in series.select("measurement").distinct().collect()]  # one per kind of measurement
    finally:
        series.unpersist()
    return read_statistics(spark, path).filter(F.col("measurement").isin(names))


def stored_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics that an earlier job has stored for the history as it is now.

    The store is marked with the size and time of the history's files.  Only if there is
    none for these files are the statistics computed, and stored for later jobs.
    """
    marks = spark.read.parquet(table_path(data_dir, "station_history")).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    mark = hashlib.sha1(repr(sorted(map(str, marks.collect()))).encode()).hexdigest()[:12]  # one row a file
    path = f"{statistics_path(spark, data_dir)}-{mark}"
    try:
        return read_statistics(spark, f"{path}/complete")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    seasonal_statistics(spark, data_dir).coalesce(1).write.mode("overwrite").parquet(f"{path}/complete")
    return read_statistics(spark, f"{path}/complete")


def _new_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.all_series(read_table(spark, data_dir, "new_station_history"))


def seasonal_statistics_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre newly delivered series with the statistics that an earlier job stored."""
    return center_with_statistics(_new_series(spark, data_dir), stored_statistics(spark, data_dir))


def reconstruction_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild newly delivered series from stored statistics; the curves of the best and worst ones."""
    stats = stored_statistics(spark, data_dir)
    series = _new_series(spark, data_dir).persist()
    try:
        return _stored(rebuilt_extremes(series, stats), "reconstruction_curves")
    finally:
        series.unpersist()
