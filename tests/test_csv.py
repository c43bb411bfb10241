from pyspark.sql import functions as F

from tessera.plans.classification import binarize, class_distribution, errors, sample
from tessera.sources.labeled_csv import COLLISION, COVER, parse


def _cover_line(values):
    return ",".join(values)


def test_cover_validation(spark):
    good = ["1"] * 54 + ["2"]
    rows = [
        (0, _cover_line(good)),
        (1, _cover_line(good) + "\r"),
        (2, _cover_line(["1"] * 53 + ["2"])),
        (3, _cover_line(["1"] * 55 + ["2"])),
        (4, _cover_line(["1"] * 53 + ["", "2"])),
        (5, _cover_line(["1"] * 53 + ["NaN", "2"])),
        (6, _cover_line(["1"] * 53 + ["1x", "2"])),
        (7, _cover_line(["1"] * 53 + [" 7 ", "2"])),
        (8, _cover_line(["1"] * 54 + ["8"])),
        (9, _cover_line(["1"] * 53 + ["-1.5e2", "7"])),
        (10, _cover_line(good) + "\r\r"),
    ]
    examples, quarantine = parse(spark.createDataFrame(rows, "row_id long, line string"), COVER)
    got = {r.row_id: (r.label, r.features[53]) for r in examples.collect()}
    assert got == {0: (2.0, 1.0), 1: (2.0, 1.0), 7: (2.0, 7.0), 9: (7.0, -150.0)}
    assert {r.row_id for r in quarantine.collect()} == {2, 3, 4, 5, 6, 8, 10}


def test_collision_label_first_in_any_number_form(spark):
    rows = [(0, ",".join(["1.000e+00"] + ["0.5"] * 28)), (1, ",".join(["0"] + ["-2"] * 28)), (2, ",".join(["2"] + ["0"] * 28))]
    examples, quarantine = parse(spark.createDataFrame(rows, "row_id long, line string"), COLLISION)
    got = {r.row_id: (r.label, len(r.features)) for r in examples.collect()}
    assert got == {0: (1.0, 28), 1: (0.0, 28)}
    assert [r.row_id for r in quarantine.collect()] == [2]


def test_binary_labels_and_error_rate(spark):
    df = spark.createDataFrame([(1.0, 0.0), (2.0, 1.0), (2.0, 0.0), (7.0, 0.0)], "label double, prediction double")
    labelled = binarize(df, 2.0)
    assert [r.label for r in labelled.collect()] == [0.0, 1.0, 1.0, 0.0]
    assert errors(labelled.withColumn("split", F.lit("all"))).collect()[0].error == 0.25


def test_distribution_percentages_sum_to_100(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (2.0,), (5.0,)], "label double")
    rows = class_distribution(df, {1.0: "one", 2.0: "two"}).collect()
    assert abs(sum(r.pct for r in rows) - 100.0) < 1e-9
    assert {r.label: r.name for r in rows} == {1.0: "one", 2.0: "two", 5.0: None}


def test_sample_is_reproducible(spark):
    df = spark.range(20000).withColumnRenamed("id", "row_id")
    a = sorted(r.row_id for r in sample(df, 0.1, 255).collect())
    b = sorted(r.row_id for r in sample(df.repartition(9), 0.1, 255).collect())
    assert a == b and len(set(a)) == len(a)
    assert abs(len(a) - 2000) <= 4 * (20000 * 0.1 * 0.9) ** 0.5


def test_read_labeled_csv_files(spark, scratch):
    import os

    path = os.path.join(scratch, "cells.csv")
    with open(path, "w") as f:
        f.write(",".join(["1"] * 54 + ["3"]) + "\n")
        f.write("1,2,3\n")
        f.write(",".join(["2.5"] * 54 + ["1"]) + "\r\n")
    from tessera.sources.labeled_csv import read_labeled_csv

    examples, quarantine = read_labeled_csv(spark, path, COVER)
    assert sorted(r.label for r in examples.collect()) == [1.0, 3.0]
    assert quarantine.count() == 1
