import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import ols
from tessera.plans.classification import with_split
from tessera.plans.regression import split_rows


def test_small_fit_and_drop_one(spark):
    df = spark.createDataFrame([(-1.0, -1.0, 2.0), (-1.0, 1.0, 4.0), (1.0, -1.0, 6.0), (1.0, 1.0, 8.0)], "x1 double, x2 double, y double")
    m = ols.moments(df, ["x1", "x2", "y"])[None]
    f = ols.fit(m, ["x1", "x2"], "y")
    assert f.intercept == pytest.approx(5.0)
    assert [f.weights["x1"], f.weights["x2"]] == pytest.approx([2.0, 1.0])
    full = ols.r2(m, f, "y")
    assert full == pytest.approx(1.0)
    assert full - ols.r2(m, ols.fit(m, ["x2"], "y"), "y") == pytest.approx(0.8)
    assert full - ols.r2(m, ols.fit(m, ["x1"], "y"), "y") == pytest.approx(0.2)


def test_matches_numpy_least_squares_on_other_rows(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(200, 3))
    y = 1.5 + x @ np.array([2.0, -1.0, 0.5]) + rng.normal(scale=0.3, size=200)
    split = np.where(np.arange(200) < 120, "train", "test")
    rows = [(float(a), float(b), float(c), float(t), s) for (a, b, c), t, s in zip(x, y, split)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double, split string")
    by = ols.moments(df, ["a", "b", "c", "y"], by="split")
    f = ols.fit(by["train"], ["a", "b", "c"], "y")
    design = np.column_stack([np.ones(120), x[:120]])
    coef = np.linalg.lstsq(design, y[:120], rcond=None)[0]
    assert [f.intercept, f.weights["a"], f.weights["b"], f.weights["c"]] == pytest.approx(coef.tolist())
    pred = np.column_stack([np.ones(80), x[120:]]) @ coef
    test_r2 = 1 - np.sum((y[120:] - pred) ** 2) / np.sum((y[120:] - y[120:].mean()) ** 2)
    assert ols.r2(by["test"], f, "y") == pytest.approx(test_r2)


def test_constant_target_has_no_r2(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 3.0), (3.0, 3.0)], "x double, y double")
    m = ols.moments(df, ["x", "y"])[None]
    assert ols.r2(m, ols.fit(m, ["x"], "y"), "y") is None


def test_splits_do_not_depend_on_partitioning(spark):
    df = spark.range(5000).withColumnRenamed("id", "row_id")
    a = {r.row_id: r.split for r in with_split(df, 0.7, 255).collect()}
    b = {r.row_id: r.split for r in with_split(df.repartition(7), 0.7, 255).collect()}
    assert a == b
    n_train = sum(v == "train" for v in a.values())
    assert abs(n_train - 3500) <= 4 * np.sqrt(5000 * 0.7 * 0.3)
    st = split_rows(spark.createDataFrame([(f"s{i}",) for i in range(400)], "station string"), "station", 0.5, 255, "x")
    assert st.filter(F.col("split") == "train").count() + st.filter(F.col("split") == "test").count() == 400
