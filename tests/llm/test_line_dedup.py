import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tessera.llm import line_dedup


def _rows():
    rows = [(i, f"own {i}\n  Shared LINE\t\n\nend") for i in range(5)]
    return rows + [(9, None), (9, ""), (10, "shared line"), (10, "shared line"), (None, "End\nÉnd\nénd"), (11, "x\n" * 20_000), (12, "ÉND\nlong " + "word " * 30_000)]


def test_common_lines_go_whatever_the_batches(spark):
    docs = spark.createDataFrame(_rows(), "doc_id long, text string").withColumn("_drop", F.lit("clash"))
    for batches, sent in (1, 9), (5, 9), (1, 0):  # the common lines sent to every task, and joined
        out = line_dedup.drop_common_lines(docs, min_documents=6, batches=batches, n_lines="n", n_dropped="d", sent_lines=sent)
        got = sorted((str(r.doc_id), r.text[:12], r.n, r.d) for r in out.collect())
        own = [(str(i), f"own {i}\n", 4, 2) for i in range(5)]
        assert got == sorted(own + [("9", "", 1, 0)] * 2 + [("10", "", 1, 1)] * 2 + [("None", "Énd\nénd", 3, 1), ("11", "x\n" * 6, 20_001, 0), ("12", "ÉND\nlong wor", 2, 0)])
        assert set(docs.columns) < set(out.columns)
    assert line_dedup.drop_common_lines(docs.limit(0)).count() == 0


def test_texts_equal_brute_force(spark):
    draw = random.Random(8)
    lines = [f"{draw.choice(['', ' ', chr(9)])}{draw.choice('aAbBcCéÉ')}{draw.randrange(60)} " for _ in range(900)] + ["", " "]
    texts = ["\n".join(draw.choices(lines, k=draw.randrange(1, 12))) for _ in range(400)]

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    found = Counter(k for t in texts for k in {key(line) for line in t.split("\n")} if k)
    want = {i: "\n".join(line for line in t.split("\n") if found[key(line)] < 10) for i, t in enumerate(texts)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sum(n >= 10 for n in found.values()) > 20
    assert {r.doc_id: r.text for r in line_dedup.drop_common_lines(docs).collect()} == want
