import numpy as np
import pytest
from tessera.plans import gaps, pca
from tessera.plans import series as S

KINDS = "station string, measurement string, year int, values array<double>"


def made_up_series(spark, years, stations="abcdefgh", names=("TMAX", "SNOW")):
    draw = np.random.default_rng(sum(years))
    season = 100 * np.sin(np.arange(365) / 58)
    rows = []
    for station in stations:
        for name in names:
            for year in years:
                values = np.round(season * draw.normal(1, 0.3) + draw.normal(0, 20, 365))
                gap = draw.integers(0, 360)
                rows.append((station, name, year, [None if gap <= k < gap + draw.integers(0, 9) else float(v) for k, v in enumerate(values)]))
    return spark.createDataFrame(rows, KINDS)


def as_numbers(record, column):
    value = record[column]
    return np.array([np.nan if v is None else v for v in (value if isinstance(value, list) else [value])], float)


def assert_same_statistics(found, want):
    found, want = ({r.measurement: r for r in rows.collect()} for rows in (found, want))
    assert found.keys() == want.keys()
    for name, record in want.items():
        for column in set(record.asDict()) - {"measurement", "eigvec"}:
            assert as_numbers(found[name], column) == pytest.approx(as_numbers(record, column), rel=1e-9, abs=1e-6, nan_ok=True), column
        assert abs(np.dot(found[name].eigvec[0], record.eigvec[0])) == pytest.approx(1)


def test_missing_days_follow_the_components(spark):
    series = made_up_series(spark, [2000, 2001, 2002], names=("TMAX",))
    rows = gaps.estimate_days(series).collect()
    model = pca.fit_model(series)
    mean = np.array(model.slot_means.first().slot_mean)
    parts = model.components.orderBy("component").collect()
    v, e = np.array([p.vector for p in parts[:3]]), np.array([p.eigval for p in parts[:3]])
    rest = (parts[0].eigval / parts[0].share - e.sum()) / 362
    for r in rows:
        values = np.array([np.nan if x is None else x for x in r["values"]])
        own = ~np.isnan(values)
        c = np.linalg.solve(v[:, own] @ v[:, own].T + np.diag(rest / e), v[:, own] @ (values - mean)[own])
        assert np.array(r.estimates) == pytest.approx(mean + c @ v)
    filled = {(r.station, r.year): r["values"] for r in gaps.completed(gaps.estimate_days(series)).collect()}
    assert all(f is not None and (x is None or x == f) for r in rows for x, f in zip(r["values"], filled[r.station, r.year]))


def test_trend_of_three_years(spark):
    # Two stations that cancel out, so that the seasonal mean is zero and anomalies are the values.
    rows = [(s, "TMAX", 2000 + k, [sign * v] * 365) for s, sign in (("a", 1.0), ("b", -1.0)) for k, v in enumerate([0.0, 3.0, 3.0])]
    rows += [("c", "TMAX", 2000, [None] * 365), ("d", "SNOW", 2000, [1.0] * 365)]
    found = {(r.station, r.measurement): r for r in S.trends(spark.createDataFrame(rows, KINDS)).collect()}
    assert set(found) == {("a", "TMAX"), ("b", "TMAX"), ("d", "SNOW")}
    assert (found["a", "TMAX"].trend, found["a", "TMAX"].std_error) == pytest.approx((15, 8.660254))
    assert tuple(found["d", "SNOW"])[2:] == (1, None, None)


def test_later_jobs_read_stored_statistics(spark, small_dir, monkeypatch):
    first = sorted(pca.stored_statistics(spark, small_dir).collect())
    monkeypatch.setattr(pca, "fit_model", None)  # any attempt to fit again would fail
    assert sorted(pca.stored_statistics(spark, small_dir).collect()) == first
    assert pca.seasonal_statistics_reload(spark, small_dir).count() > 0
