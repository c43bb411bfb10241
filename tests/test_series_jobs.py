"""Results of the series, regression and clustering jobs, worked out again from each other with NumPy."""

import os
from collections import Counter, defaultdict
from math import log2

import numpy as np
import pytest

from tessera.plans import classification, clustering, pca, regression
from tessera.plans import series as S
from tessera.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def coefficients(spark, tables):
    return pca.series_projection(spark, tables).collect()


@pytest.fixture(scope="module")
def points(spark, tables):
    return {r.station: np.array(r.features) for r in clustering.concat_features(spark, tables).collect()}


@pytest.fixture(scope="module")
def fitted(spark, tables):
    centers = defaultdict(dict)
    for r in clustering.fit_kmeans(spark, tables).collect():
        centers[r.run][r.cluster] = np.array(r.center)
    return {run: np.array([c[k] for k in sorted(c)]) for run, c in centers.items()}


def entropy(labels):
    n = Counter(labels)
    return -sum(c / len(labels) * log2(c / len(labels)) for c in n.values())


def test_explained_variance_adds_up_shares(spark, tables):
    shares, found = defaultdict(dict), defaultdict(dict)
    for r in pca.series_components(spark, tables).collect():
        shares[r.measurement][r.component] = r.share
    for r in pca.explained_variance(spark, tables).collect():
        found[r.measurement][r.k] = r.cum_share
    for name, own in shares.items():
        assert [found[name][k] for k in sorted(own)] == pytest.approx(np.cumsum([own[k] for k in sorted(own)]))


def test_projection_is_the_product_with_the_components(spark, tables, coefficients):
    history = S.all_series(read_table(spark, tables, "station_history"))
    values = {(r.station, r.measurement, r.year): r["values"] for r in S.complete(history).collect()}
    means = {r.measurement: np.array(r.slot_mean, float) for r in S.profile_arrays(S.profile(history)).collect()}
    vectors = defaultdict(dict)
    for r in pca.series_components(spark, tables).collect():
        vectors[r.measurement][r.component] = np.array(r.vector)
    assert {(r.station, r.measurement, r.year) for r in coefficients} == set(values)
    for r in coefficients[::20]:
        less = np.array(values[r.station, r.measurement, r.year]) - means[r.measurement]
        assert r.coeff == pytest.approx([less @ vectors[r.measurement][k] for k in (1, 2, 3)], abs=1e-6)


def test_stations_have_their_series_mean_coefficients(spark, tables, coefficients, points):
    own = defaultdict(list)
    for r in coefficients:
        own[r.station, r.measurement].append(r.coeff)
    for r in pca.station_projection(spark, tables).collect():
        for name in pca.STATION_MEASUREMENTS:
            want = np.mean(own[r.station, name], axis=0).tolist() if (r.station, name) in own else None
            assert r[f"{name}_coeff"] == (want and pytest.approx(want, abs=1e-6))
    names = [f"{m}_coeff{k}" for m in pca.STATION_MEASUREMENTS for k in (1, 2, 3)]
    rows = {r.station: [r[n] for n in names] for r in regression.regression_inputs(spark, tables).collect()}
    for station, row in rows.items():
        assert points[station] == pytest.approx(row, abs=1e-6)  # one vector of all nine, in this order


def test_extremes_are_the_ends_of_all_errors(spark, tables):
    errors = defaultdict(list)
    for r in pca.reconstruction_errors(spark, tables).collect():
        errors[r.measurement].append(r.sse3)
    for r in pca.reconstruction_extremes(spark, tables).collect():
        own = sorted((e for e in errors[r.measurement] if e is not None), reverse=r.kind == "high")
        assert r.sse3 == pytest.approx(own[r.rnk - 1])


def test_a_split_is_the_same_every_time(spark, tables):
    first, second = (sorted(map(tuple, regression.station_split(spark, tables).collect())) for _ in range(2))
    assert first == second and {s for _, s in first} <= {"train", "test"}
    curves = regression.estimate_seasonal_curves(spark, tables).collect()
    assert curves and all(len(r["values"]) == 365 and np.isfinite(r["values"]).all() for r in curves)


def test_one_step_moves_centres_to_their_points_mean(spark, tables, points):
    members = defaultdict(list)
    for r in clustering.assign_clusters(spark, tables).collect():
        members[r.run, r.cluster].append(points[r.station])
    for r in clustering.lloyd_step(spark, tables).collect():
        own = members.get((r.run, r.cluster), [])
        assert r.n == len(own) and (not own or r.center == pytest.approx(np.mean(own, axis=0), abs=1e-6))


def test_costs_and_entropies_follow_from_the_fitted_centres(spark, tables, points, fitted):
    x = np.array([points[s] for s in sorted(points)])
    distances = {run: ((x[:, None] - c[None]) ** 2).sum(axis=2) for run, c in fitted.items()}
    labels = {run: d.argmin(axis=1).tolist() for run, d in distances.items()}
    cost = {run: d.min(axis=1).sum() for run, d in distances.items()}
    assert {r.run: r.cost for r in clustering.clustering_cost(spark, tables).collect()} == pytest.approx(cost)
    spread = clustering.cost_summary(spark, tables).first()
    assert tuple(spread) == pytest.approx([log2(f(list(cost.values()))) for f in (max, min, np.mean)])
    assert [r.cost for r in clustering.best_run(spark, tables).collect()] == pytest.approx([min(cost.values())] * clustering.K)
    assert {r.run: r.entropy for r in clustering.cluster_size_entropy(spark, tables).collect()} == pytest.approx({run: entropy(own) for run, own in labels.items()})
    runs = sorted(labels)
    joint = {i: entropy(list(zip(*(labels[r] for r in runs[:i])))) for i in range(1, len(runs) + 1)}
    assert {r.i: r.entropy for r in clustering.run_entropy(spark, tables).collect()} == pytest.approx(joint)


def test_every_cell_is_predicted_once(spark, tables):
    counts = classification.cover_type_confusion(spark, tables, depth=8).collect()
    labels = Counter()
    for r in counts:
        labels[r.label] += r.cnt
    assert labels == {r.label: r.cnt for r in classification.cover_class_distribution(spark, tables).collect()}
    test = [r for r in counts if r.split == "test"]
    wrong = sum(r.cnt for r in test if r.label != r.prediction)
    most = max(sum(r.cnt for r in test if r.label == label) for label in labels)
    assert wrong < sum(r.cnt for r in test) - most
