import random

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import decontamination as D
from tessera.llm.fm_index import FMIndex


def test_index_finds_every_occurrence():
    draw = random.Random(5)
    pieces = [[draw.randint(1, 4) for _ in range(draw.randint(1, 60))] for _ in range(40)] + [[1] * 50, [2, 1] * 30]
    text = np.array([s for p in pieces for s in (*p, 0)])
    index = FMIndex(text, 4, sample=8)
    patterns = [tuple(draw.randint(1, 4) for _ in range(draw.randint(1, 5))) for _ in range(60)]
    rows = np.array([[0] * (5 - len(p)) + list(p) for p in patterns])
    low, high = index.search(rows, np.array([len(p) for p in patterns]))
    for p, a, b in zip(patterns, low, high):
        want = [i for i in range(len(text) - len(p) + 1) if tuple(text[i : i + len(p)]) == p]
        assert sorted(index.locate(np.arange(a, b)).tolist()) == want


ITEMS = [(7, "BB cc"), (8, "ff"), (None, "gg"), (9, None), (10, "cc DD"), (11, "one two three four"), (11, "one two three four")]


def _docs(spark):
    rows = [(1, "aa bb cc dd, ee ff! gg"), (2, None), (3, ""), (4, "x one two three, FOUR\ny"), (4, "one two three"), (5, "Bb"), (6, "z " * 50_000 + "cc dd")]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("found", F.lit("clash"))


def test_spans_items_and_counts_in_one_or_many_passes(spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    for phrase_bytes in (1000, 1):
        found = D.find_passages(_docs(spark), items, window=3, phrase_bytes=phrase_bytes)
        got = {(r.doc_id, r.found.n_words, r.found.n_hit, tuple(r.found["items"]), r.cut) for r in found.withColumn("cut", D.without_spans(F.col("text"), F.col("found"))).collect()}
        assert got == {
            (1, 7, 5, ("10", "7", "8"), "aa , ee "), (2, 0, 0, (), None), (3, 0, 0, (), ""), (4, 6, 4, ("11",), "x \ny"),
            (4, 3, 3, ("11",), ""), (5, 1, 0, (), "Bb"), (6, 50_002, 2, ("10",), "z " * 50_000),
        }


def test_contaminated_rows_go_and_others_stay_as_they_are(spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    kept = D.drop_contaminated(_docs(spark), items)
    assert kept.columns == ["doc_id", "text", "found"]
    assert sorted((r.doc_id, (r.text or "")[:13]) for r in kept.collect()) == [(2, ""), (3, ""), (4, "one two three"), (5, "Bb"), (6, "z z z z z z z")]
    assert D.drop_contaminated(_docs(spark), items.limit(0)).count() == 7
    assert D.drop_contaminated(_docs(spark).limit(0), items).count() == 0


def test_short_passages_are_cut_from_rows_that_stay(spark):
    passage = "one two three four five six seven eight nine ten eleven twelve thirteen"
    rows = [(1, "z " * 2000 + passage + " end"), (2, "nothing of it"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = D.drop_contaminated(docs, spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert {r.doc_id: r.text for r in kept.collect()} == {1: "z " * 2000 + " end", 2: "nothing of it", 3: None}
