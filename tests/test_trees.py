import os

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import functions as F

from tessera.plans import classification
from tessera.plans.classification import as_vectors, errors, forest, gbt, with_split
from tessera.plans.pca import read_statistics, write_statistics


def _planted(spark, n=600):
    rng = np.random.default_rng(2)
    x = rng.uniform(size=(n, 4))
    label = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.7)).astype(float)
    rows = [(i, float(label[i]), x[i].tolist()) for i in range(n)]
    return with_split(spark.createDataFrame(rows, "row_id long, label double, features array<double>"), 0.7, 255)


def test_trees_learn_a_planted_rule(spark):
    data = as_vectors(_planted(spark)).persist()
    train = data.filter(F.col("split") == "train")
    for estimator in (gbt(3, 0.4), forest(6)):
        model = estimator.fit(train)
        err = {r.split: r.error for r in errors(model.transform(data)).collect()}
        assert err["test"] < 0.1
    data.unpersist()


def test_forest_roundtrip(spark, scratch):
    data = as_vectors(_planted(spark))
    model = forest(8).fit(data.filter(F.col("split") == "train"))
    path = os.path.join(scratch, "model")
    model.write().overwrite().save(path)
    reloaded = RandomForestClassificationModel.read().session(spark.newSession()).load(path)
    a = [r.prediction for r in model.transform(data).orderBy("row_id").collect()]
    b = [r.prediction for r in reloaded.transform(data).orderBy("row_id").collect()]
    assert a == b


def test_forest_keeps_the_nodes_of_examples_and_its_trees(spark):
    data = as_vectors(_planted(spark))
    estimator = forest(8)
    assert estimator.getCacheNodeIds()
    assert estimator.fit(data).toDebugString.split("\n")[1:] == estimator.copy().setCacheNodeIds(False).fit(data).toDebugString.split("\n")[1:]


def test_sweep_trains_the_deepest_models_first(spark, monkeypatch):
    started = []

    class Noted:
        def __init__(self, estimator):
            self.estimator = estimator

        def fit(self, data):
            started.append(self.estimator.getMaxDepth())
            return self.estimator.fit(data)

    monkeypatch.setattr(classification, "GBT_DEPTHS", (1, 3))
    monkeypatch.setattr(classification, "FOREST_DEPTHS", (2, 4))
    monkeypatch.setattr(classification, "gbt", lambda *args: Noted(gbt(*args)))
    monkeypatch.setattr(classification, "forest", lambda *args: Noted(forest(*args)))
    rows = classification.sweep(spark, _planted(spark), 0.4, parallelism=1).collect()
    assert started == [4, 3, 2, 1]
    assert list(dict.fromkeys((r.model, r.depth) for r in rows)) == [("gbt", 1), ("gbt", 3), ("forest", 2), ("forest", 4)]


def test_statistics_rerun_replaces_only_its_measurements(spark, scratch):
    cols = "measurement string, n long, mean double"
    path = os.path.join(scratch, "stats")
    write_statistics(spark.createDataFrame([("A", 1, 1.0), ("B", 2, 2.0)], cols), path)
    write_statistics(spark.createDataFrame([("B", 3, 3.0)], cols), path)
    got = sorted(tuple(r) for r in read_statistics(spark, path).select("measurement", "n", "mean").collect())
    assert got == [("A", 1, 1.0), ("B", 3, 3.0)]
