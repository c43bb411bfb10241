"""Whole jobs: stored statistics used by later jobs, curves, clustering, regression and trees."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import ols
from tessera.operators.moments import cross_moments
from tessera.plans import classification, clustering, pca, regression, vocabulary

HISTORY = "station string, obs array<struct<measurement: string, year: int, values: array<double>>>"


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def _level(measurement, year, value):
    return (measurement, year, [float(value)] * 365)


def test_later_job_centres_new_series_with_stored_statistics(spark, scratch):
    old = [("a", [_level("007", 2000, 1), _level("007", 2000, 9)]), ("b", [_level("007", 2000, 3)]), ("b", [_level("007", 2000, 3)])]
    new = [("c", [_level("007", 2020, 5), _level("EVAP", 2020, 5)])]
    spark.createDataFrame(old, HISTORY).write.parquet(f"{scratch}/station_history.parquet")
    spark.createDataFrame(new, HISTORY).write.parquet(f"{scratch}/new_station_history.parquet")
    assert [r.measurement for r in pca.seasonal_statistics(spark, scratch).collect()] == ["007"]
    got = {r.measurement: r.centered for r in pca.seasonal_statistics_reload(spark, scratch).collect()}
    assert got == {"007": [3.0] * 365, "EVAP": [None] * 365}


def test_curves_of_the_best_and_worst_rebuilt_series(spark):
    axes = np.eye(4)[:3].tolist()
    stats = spark.createDataFrame([("M", [10.0, 0.0, 0.0, 0.0], axes)], "measurement string, slot_mean array<double>, eigvec array<array<double>>")
    rows = [(f"s{i}", "M", 2000, [11.0, 2.0, 3.0, float(i)]) for i in range(5)] + [("gap", "M", 2000, [1.0, None, 1.0, 1.0])]
    series = spark.createDataFrame(rows, "station string, measurement string, year int, values array<double>")
    got = pca.rebuilt_extremes(series, stats).orderBy("kind", "rnk", "slot").collect()
    assert [(r.kind, r.rnk, r.station) for r in got[::4]] == [("high", 1, "s4"), ("high", 2, "s3"), ("low", 1, "s0"), ("low", 2, "s1")]
    first = got[:4]
    assert [r.slot for r in first] == [1, 2, 3, 4] and [r.value for r in first] == [11.0, 2.0, 3.0, 4.0]
    assert [r.rebuild_1 for r in first] == [11.0, 0.0, 0.0, 0.0]
    assert [r.rebuild_3 for r in first] == [11.0, 2.0, 3.0, 0.0]


def test_curve_expected_at_a_location(spark):
    rng = np.random.default_rng(3)
    inputs = rng.normal(size=(12, 4)).round(3)
    targets = {t: [0.0] * 12 for t in regression.TARGETS} | {"TAVG_coeff1": (2 * inputs[:, 0] + 1).tolist()}
    table = spark.createDataFrame([(*map(float, x), *(targets[t][i] for t in targets)) for i, x in enumerate(inputs)], [*regression.INPUTS, *targets])
    m = ols.moments(table, regression.INPUTS + regression.TARGETS)[None]
    means = spark.createDataFrame([("TAVG", [10.0, 20.0, 30.0])], "measurement string, slot_mean array<double>")
    comps = spark.createDataFrame([("TAVG", k + 1, 1.0, 0.3, np.eye(3)[k].tolist()) for k in range(3)], pca.COMPONENT_DDL)
    stations = spark.createDataFrame(
        [("new", 3.0, 0.0, 5.0, 1.0), ("unknown height", 3.0, 0.0, -999.9, 1.0)], "station string, latitude double, longitude double, elevation double, dist_coast double"
    )
    got = regression.seasonal_curves(stations, m, pca.SeriesModel(means, comps)).collect()
    assert [(r.station, r.measurement) for r in got] == [("new", "TAVG")]
    assert got[0]["values"] == pytest.approx([17.0, 20.0, 30.0])


def test_moments_are_the_same_however_many_levels_add_them(spark):
    rows = [("M", [float(i), float(i % 3), None if i % 5 == 0 else 1.0]) for i in range(40)]
    df = spark.createDataFrame(rows, "m string, v array<double>").repartition(8)
    once, levels = (cross_moments(df, "m", "v", 3, rows_per_block=2, fan_in=n).orderBy("i").collect() for n in (32, 2))
    assert once == levels


def test_vocabulary_of_every_manifest_equals_its_own_job(spark, mid_dir):
    got = {}
    for r in vocabulary.group_vocabulary_by_manifest(spark, mid_dir).collect():
        got.setdefault(r.manifest, set()).add((r.group_id, r.rnk, r.token, r.popularity))
    for name in vocabulary.MANIFESTS:
        assert got.get(name, set()) == {tuple(r) for r in vocabulary.group_vocabulary(spark, mid_dir, name).collect()}


def test_one_clustering_run_gives_all_results(spark, mid_dir):
    found = clustering.clustering_job(spark, mid_dir)
    costs = [r.cost for r in found.costs.collect()]
    assert len(costs) == clustering.RUNS
    assert {r.cost for r in found.best.collect()} == {min(costs)}
    spread = found.summary.collect()[0]
    assert (spread.log2_max, spread.log2_min, spread.log2_mean) == pytest.approx([math.log2(x) for x in (max(costs), min(costs), np.mean(costs))])
    entropy = [r.entropy for r in found.entropy.orderBy("i").collect()]
    assert all(b >= a - 1e-9 for a, b in zip(entropy, entropy[1:]))


def test_regression_scores_stay_in_range(spark, mid_dir):
    for r in regression.coefficient_regression(spark, mid_dir).collect():
        assert r.train_r2 is None or r.train_r2 <= 1.0
    for r in regression.drop_one_importance(spark, mid_dir).collect():
        assert r.decrease is None or r.decrease >= -1e-9


def test_tree_scores_beat_the_larger_class(spark, mid_dir):
    for scored in (classification.boosted_tree_scores(spark, mid_dir, 3), classification.forest_scores(spark, mid_dir, 8)):
        test = scored.filter(F.col("split") == "test").select(F.avg((F.col("label") != F.col("prediction")).cast("double")), F.avg("label")).first()
        assert test[0] < min(test[1], 1 - test[1])
