import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.operators import moments
from tessera.plans import pca
from tessera.plans import series as S

ROWS = [(13, 20, 30), (7, 20, 30), (10, 22, 30), (10, 18, 30), (10, 20, 31), (10, 20, 29)]


def _series(spark, rows, measurement="M"):
    data = [(f"s{i}", measurement, 2000, [None if v is None else float(v) for v in r]) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, "station string, measurement string, year int, values array<double>")


def test_components_and_reconstruction_of_a_small_case(spark):
    s = _series(spark, ROWS)
    comps = pca.components(pca.moments(s, days=3), k=3).orderBy("component").collect()
    assert [c.eigval for c in comps] == pytest.approx([3.0, 4 / 3, 1 / 3])
    assert [c.share for c in comps] == pytest.approx([9 / 14, 4 / 14, 1 / 14])
    cum = [r.cum_share for r in pca.cumulative_share(pca.components(pca.moments(s, days=3), k=3)).orderBy("k").collect()]
    assert cum == pytest.approx([9 / 14, 13 / 14, 1.0])
    for c, axis in zip(comps, [0, 1, 2]):
        expected = np.zeros(3)
        expected[axis] = 1.0
        assert c.vector == pytest.approx(expected.tolist(), abs=1e-9)
    centered = S.center(s, S.profile_arrays(S.profile(s)))
    errors = pca.reconstruction(pca.project(centered, pca.basis(pca.components(pca.moments(s, days=3), k=3)))).orderBy("station").collect()
    assert [e.sse1 for e in errors] == pytest.approx([0, 0, 4, 4, 1, 1], abs=1e-9)
    assert [e.sse2 for e in errors] == pytest.approx([0, 0, 0, 0, 1, 1], abs=1e-9)
    assert [e.sse3 for e in errors] == pytest.approx([0] * 6, abs=1e-9)


def test_missing_days_use_pairwise_counts_and_null_errors(spark):
    rows = ROWS + [(10, None, 30)]
    s = _series(spark, rows)
    mom = pca.moments(s, days=3)
    cov = {(r.i, r.j): (r.n_pairs, r.cov) for r in pca.covariance(mom).collect()}
    x = np.array([[np.nan if v is None else v for v in r] for r in rows], dtype=float)
    mu = np.nanmean(x, axis=0)
    for i in range(3):
        for j in range(3):
            both = ~np.isnan(x[:, i]) & ~np.isnan(x[:, j])
            expected = np.mean((x[both, i] - mu[i]) * (x[both, j] - mu[j]))
            assert cov[(i + 1, j + 1)][0] == both.sum()
            assert cov[(i + 1, j + 1)][1] == pytest.approx(expected)
            assert cov[(i + 1, j + 1)][1] == pytest.approx(cov[(j + 1, i + 1)][1])
    centered = S.center(s, S.profile_arrays(S.profile(s)))
    errors = pca.reconstruction(pca.project(centered, pca.basis(pca.components(mom, k=3))))
    row = errors.filter(F.col("station") == "s6").collect()[0]
    assert (row.sse1, row.sse2, row.sse3) == (None, None, None)


def test_components_match_numpy_on_random_series(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(40, 6)) @ rng.normal(size=(6, 6))
    s = _series(spark, x.tolist())
    comps = pca.components(pca.moments(s, days=6), k=6).orderBy("component").collect()
    c = np.cov(x, rowvar=False, bias=True)
    values, vectors = np.linalg.eigh(c)
    order = np.argsort(-values)
    assert [r.eigval for r in comps] == pytest.approx(values[order].tolist())
    for r, j in zip(comps, order):
        v = vectors[:, j]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert r.vector == pytest.approx(v.tolist(), abs=1e-8)


def test_extremes_are_distinct_and_ranked(spark):
    errors = spark.createDataFrame(
        [("M", "a", 1, 5.0), ("M", "b", 1, 1.0), ("M", "c", 1, 1.0), ("M", "d", 1, None), ("M", "e", 1, 9.0), ("N", "a", 1, 2.0)],
        "measurement string, station string, year int, sse3 double",
    )
    got = sorted((r.measurement, r.kind, r.rnk, r.station) for r in pca.extremes(errors).collect())
    assert got == [
        ("M", "high", 1, "e"), ("M", "high", 2, "a"), ("M", "low", 1, "b"), ("M", "low", 2, "c"),
        ("N", "high", 1, "a"), ("N", "low", 1, "a"),
    ]


def test_moments_of_a_full_batch_need_no_copies_of_it(monkeypatch):
    monkeypatch.setattr(moments, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    x = np.random.default_rng(1).normal(size=(10_000, 300))
    vec = pa.ListArray.from_arrays(np.arange(0, x.size + 1, 300, dtype=np.int32), x.ravel())
    batch = pa.RecordBatch.from_arrays([pa.array(["M"] * len(x)), vec], names=["key", "vec"])
    tracemalloc.start()
    try:
        parts = list(moments._partial_moments([batch], 300, 300))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert np.array(parts[0].column("s")[0].as_py()).reshape(300, 300) == pytest.approx(x.T @ x)
    assert peak < x.nbytes


def test_workers_get_no_more_vectors_at_once_than_they_work_on(spark):
    import pyarrow as pa

    from tessera.operators.moments import BATCH_ROWS, ROWS_AT_ONCE, small_batches

    def sizes(batches):
        for b in batches:
            yield pa.RecordBatch.from_pydict({"id": [b.num_rows]})

    before = spark.conf.get(BATCH_ROWS)
    with small_batches(spark):
        got = [r.id for r in spark.range(0, 2000, 1, 1).mapInArrow(sizes, "id long").collect()]
    assert sum(got) == 2000 and max(got) <= ROWS_AT_ONCE and spark.conf.get(BATCH_ROWS) == before


def test_sums_of_products_are_sent_in_blocks(monkeypatch):
    monkeypatch.setattr(moments, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    x = np.arange(700.0)
    batch = pa.RecordBatch.from_pydict({"key": ["M"], "vec": [x]})
    tracemalloc.start()
    try:
        rows = sum(part.num_rows for part in moments._partial_moments([batch], 700, 32))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 22 and peak < 4 * 700 * x.nbytes


def test_blocks_of_many_tasks_are_added_in_levels(spark):
    rows = spark.range(0, 90, 1, 45).select(F.lit("M").alias("key"), F.array(F.col("id").cast("double"), F.lit(1.0)).alias("vec"))
    found = moments.cross_moments(rows, "key", "vec", 2)
    assert found._jdf.queryExecution().sparkPlan().toString().count("FlatMapGroupsInPandas") == 2
    assert sorted((r.i, r.s, r.n) for r in found.collect()) == [(1, [238965.0, 4005.0], [90, 90]), (2, [4005.0, 90.0], [90, 90])]
