import numpy as np
import pytest

from tessera.operators import kmeans
from tessera.operators.scan import global_positions
from tessera.plans.clustering import costs, run_entropies, size_entropies, start_sets


def _points(spark, pts):
    return spark.createDataFrame([(f"p{i}", [float(v) for v in p]) for i, p in enumerate(pts)], "station string, features array<double>")


def test_lloyd_small_case(spark):
    points = _points(spark, [(0, 0), (0, 2), (10, 0), (10, 2)])
    centers, steps, history = kmeans.fit(points, np.array([[[0.0, 0.0], [10.0, 0.0]]]), tol=0.1, max_iter=100)
    assert centers[0].tolist() == [[0.0, 1.0], [10.0, 1.0]]
    assert steps == 2 and history == pytest.approx([2.0, 0.0])
    assert costs(kmeans.assignments(points, centers)).collect()[0].cost == pytest.approx(4.0)


def test_ties_go_to_the_lowest_index_and_empty_clusters_stay(spark):
    points = _points(spark, [(5, 1)])
    assigned = kmeans.assignments(points, np.array([[[0.0, 0.0], [10.0, 0.0], [50.0, 50.0]]])).collect()[0]
    assert list(assigned.clusters) == [0] and list(assigned.dist2) == [26.0]
    new, counts, _ = kmeans.lloyd_step(points, np.array([[[0.0, 0.0], [10.0, 0.0], [50.0, 50.0]]]))
    assert counts[0].tolist() == [1, 0, 0]
    assert new[0][2].tolist() == [50.0, 50.0]


def test_run_entropy_small_case(spark):
    assigned = spark.createDataFrame(
        [("a", [0, 1, 0]), ("b", [0, 1, 1]), ("c", [1, 0, 0]), ("d", [1, 0, 1])], "station string, clusters array<int>"
    )
    got = [r.entropy for r in run_entropies(assigned, 3).orderBy("i").collect()]
    assert got == pytest.approx([1.0, 1.0, 2.0])
    sizes = spark.createDataFrame([("a", [0], [0.0]), ("b", [0], [0.0]), ("c", [1], [0.0]), ("d", [0], [0.0])], "station string, clusters array<int>, dist2 array<double>")
    assert size_entropies(sizes).collect()[0].entropy == pytest.approx(-(0.75 * np.log2(0.75) + 0.25 * np.log2(0.25)))


def test_seeding_draws_distinct_points_and_repeats(spark):
    rng = np.random.default_rng(1)
    points = _points(spark, rng.normal(size=(60, 3)).tolist())
    a = kmeans.seed_plus_plus(points, k=4, runs=6, seed=9)
    b = kmeans.seed_plus_plus(points.repartition(5), k=4, runs=6, seed=9)
    assert a.shape == (6, 4, 3)
    assert np.array_equal(a, b)
    for run in a:
        assert len({tuple(c) for c in run}) == 4
    few = kmeans.seed_plus_plus(_points(spark, [(1, 1), (1, 1), (2, 2)]), k=3, runs=2, seed=1)
    for run in few:
        assert {tuple(c) for c in run} == {(1.0, 1.0), (2.0, 2.0)}


def test_seeding_follows_squared_distance(spark):
    points = _points(spark, [(0.0,), (1.0,), (3.0,)])
    seeds = kmeans.seed_plus_plus(points, k=2, runs=150, seed=4)
    after_zero = [run[1, 0] for run in seeds if run[0, 0] == 0.0]
    assert len(after_zero) > 25 and 0.0 not in after_zero
    share_far = sum(1 for x in after_zero if x == 3.0) / len(after_zero)
    assert share_far == pytest.approx(0.9, abs=0.15)


def test_start_sets_follow_sorted_positions(spark):
    points = _points(spark, [(i, i) for i in range(7)])
    starts = start_sets(points, k=2, runs=5)
    order = sorted(range(7), key=lambda i: f"p{i}")
    for r in range(5):
        for c in range(2):
            assert starts[r, c].tolist() == [float(order[(2 * r + c) % 7])] * 2
    rows = global_positions(points, "station", [6, 0, 3])
    assert [r.station for r in rows] == ["p6", "p0", "p3"]
