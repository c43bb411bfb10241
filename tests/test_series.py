import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.plans import series as S

NAN = float("nan")


def _history(spark, rows):
    return spark.createDataFrame(rows, "station string, obs array<struct<measurement string, year int, values array<double>>>")


def test_flatten_dedups_copies_and_first_items(spark):
    a = [1.0, NAN, None]
    rows = [
        ("s1", [("TMAX", 2000, a), ("TMAX", 2000, [9.0, 9.0, 9.0]), ("TMIN", 2000, [0.0, 1.0]), ("TMIN", 2001, [0.0, 0.0, 0.0])]),
        ("s1", [("TMAX", 2000, a), ("TMAX", 2000, [9.0, 9.0, 9.0]), ("TMIN", 2000, [0.0, 1.0]), ("TMIN", 2001, [0.0, 0.0, 0.0])]),
        ("s2", []),
    ]
    got = sorted((r.station, r.measurement, r.year, tuple(r["values"])) for r in S.flatten(_history(spark, rows), days=3).collect())
    assert got == [("s1", "TMAX", 2000, (1.0, None, None)), ("s1", "TMIN", 2001, (0.0, 0.0, 0.0))]


@pytest.mark.parametrize("listed", [S.LISTED_STATIONS, 1])
def test_copies_of_stations_go_without_sorting_series(spark, scratch, monkeypatch, capsys, listed):
    monkeypatch.setattr(S, "LISTED_STATIONS", listed)
    rows = [(f"s{i % 4}", [("TMAX", 2000, [float(i % 4)] * 3)]) for i in range(40)] + [("only", None)]
    _history(spark, rows).repartition(5).write.parquet(f"{scratch}/history")
    stations = S.distinct_stations(spark.read.parquet(f"{scratch}/history"))
    assert sorted((r.station, r.obs and r.obs[0]["values"][0]) for r in stations.collect()) == [("only", None), ("s0", 0.0), ("s1", 1.0), ("s2", 2.0), ("s3", 3.0)]
    stations.explain("formatted")
    steps = capsys.readouterr().out.split("\n\n")
    assert not [s for s in steps if re.match(r"\(\d+\) Sort", s.strip()) and "obs#" in s]


def test_mid_range_is_null_where_a_day_is_missing(spark):
    series = spark.createDataFrame(
        [("s", "TMAX", 2000, [10.0, None, 4.0]), ("s", "TMIN", 2000, [0.0, 1.0, 2.0]), ("s", "TMAX", 2001, [1.0, 1.0, 1.0])],
        "station string, measurement string, year int, values array<double>",
    )
    got = {r.measurement: list(r["values"]) for r in S.derive_mid_range(series).collect()}
    assert got == {"TAVG": [5.0, None, 3.0], "TRANGE": [10.0, None, 2.0]}


def _long(spark, values, measurement="M"):
    return spark.createDataFrame([(measurement, float(v)) for v in values], "measurement string, value double")


def test_histogram_includes_both_bounds(spark):
    long = _long(spark, [0, 4, 5, 10, 11, 12, 20])
    bounds = spark.createDataFrame([("M", 0.0, 12.0)], "measurement string, low100 double, high100 double")
    got = [(r.bin, r.lower, r.cnt) for r in S.histogram(long, bounds, 5).orderBy("bin").collect()]
    assert got == [(0, 0.0, 2), (1, 5.0, 1), (2, 10.0, 3)]


def test_tail_bounds_match_the_definition(spark):
    rng = np.random.default_rng(7)
    values = rng.integers(-50, 50, size=3001).astype(float)
    got = S.tail_bounds(_long(spark, values)).collect()[0]
    ordered = np.sort(values)
    for name, q in S.TAILS:
        rank = math.ceil(round(q * len(values), 9))
        assert got[name] == ordered[rank - 1]


def test_approx_tail_bounds_are_data_values_near_the_rank(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(size=20000).round(3)
    got = S.approx_tail_bounds(_long(spark, values)).collect()[0]
    ordered = np.sort(values)
    for name, q in S.TAILS:
        exact = math.ceil(q * len(values))
        lo, hi = np.searchsorted(ordered, got[name], "left") + 1, np.searchsorted(ordered, got[name], "right")
        assert got[name] in set(values)
        assert lo - math.ceil(0.0001 * len(values)) <= exact <= hi + math.ceil(0.0001 * len(values))


def test_profile_with_missing_slots(spark):
    series = spark.createDataFrame(
        [("a", "M", 1, [1.0, None, 3.0]), ("b", "M", 1, [3.0, None, None])], "station string, measurement string, year int, values array<double>"
    )
    got = {r.slot: (r.n, r.mean, r.var) for r in S.profile(series).collect()}
    assert got == {1: (2, 2.0, 1.0), 2: (0, None, None), 3: (1, 3.0, 0.0)}
    arrays = S.profile_arrays(S.profile(series)).collect()[0]
    assert list(arrays.slot_count) == [2, 0, 1]
    centered = S.center(series, S.profile_arrays(S.profile(series))).filter(F.col("station") == "a").collect()[0]
    assert list(centered.centered) == [-1.0, None, 0.0]
