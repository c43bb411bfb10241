import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import ngram_lm
from tessera.llm.words import word_blocks


def test_probabilities_sum_to_one(spark):
    known = ["the cat sat on the mat", "the cat ran", "A dog ran on the mat", "the dog", None, "", "mat mat mat the the cat"] * 2
    model = ngram_lm.train(spark.createDataFrame([(t,) for t in known], "text string"), bucket_bytes=60)
    words = sorted({w for t in known for w in (t or "").lower().split()})
    assert model.buckets > 1 and model.distinct == len(words) + 1
    hashes = next(word_blocks(pa.array([" ".join([*words, "neverseen"])]), fold_case=True)).hashes
    after = np.append(hashes, ngram_lm._END)
    for before in after[:-1]:  # the word never seen stands for all such words
        chances, _ = ngram_lm.token_chances(after, np.full(len(after), before), model)
        assert chances.sum() == pytest.approx(1) and (chances > 0).all()


def test_scores_of_odd_rows(spark):
    train = spark.createDataFrame([("a b c",), ("a b d",), (None,)], "text string")
    model = ngram_lm.train(train)
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "A b"), (3, "A b"), (4, "zz " * 50_000)], "doc_id long, text string").withColumn("s", F.lit("clash"))
    rows = docs.withColumn("s", ngram_lm.log_probability("text", model)).collect()
    n, v = 9, 5  # tokens a b c a b d and three ends; a b c d and the end
    count = {"a": 2, "b": 2, "c": 1, "d": 1}
    for r in rows:
        words = re.findall(r"\S+", (r.text or "").lower())
        base = sum(math.log10((count.get(w, 0) + 1) / (n + v + 1)) for w in words) + math.log10(4 / (n + v + 1))
        assert (r.s.n_tokens, r.s.n_known) == (len(words) + 1, sum(w in count for w in words) + 1)
        assert r.s.base_score == pytest.approx(base) and r.s.score < 0
    empty = ngram_lm.train(train.limit(0))
    assert spark.createDataFrame([("a",)], "text string").select(ngram_lm.log_probability("text", empty).alias("s")).first().s.score == 0


def _by_hand(texts, order):
    """Function giving a token's probability after the earlier ones, from plain counts."""
    counts = [Counter() for _ in range(order + 1)]
    for t in texts:
        tokens = ["<s>", *(t or "").lower().split(), "</s>"]
        for i in range(1, len(tokens)):
            gram = tuple(tokens[max(0, i - order + 1) : i + 1])
            counts[len(gram)][gram] += 1
    for k in range(order, 1, -1):
        counts[k - 1].update(gram[1:] for gram in list(counts[k]))
    discounts = [ngram_lm._discounts([sum(n == k for n in c.values()) for k in range(1, 5)]) for c in counts]
    words = {gram[-1] for gram in counts[1]}

    def chance(gram):
        if not gram:
            return 1 / (len(words) + 1)
        after = [n for g, n in counts[len(gram)].items() if g[:-1] == gram[:-1]]
        if not after:
            return chance(gram[1:])
        taken = lambda n: discounts[len(gram)][min(n, 3) - 1] if n else 0
        n = counts[len(gram)][gram]
        return (n - taken(n) + sum(map(taken, after)) * chance(gram[1:])) / sum(after)

    return chance


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_equal_plain_counts_of_any_order(spark, order):
    known = ["the cat sat on the mat", "the cat ran", "A dog ran on the mat", "the dog", None, "", "mat mat mat the the cat", "the " * 400] * 2
    model = ngram_lm.train(spark.createDataFrame([(t,) for t in known], "text string"), bucket_bytes=600, order=order)
    chance = _by_hand(known, order)
    texts = ["the cat sat on a mat", "mat", "", "on the dog ran the cat neverseen the mat", "the the the the"]
    found = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("s", ngram_lm.log_probability("text", model)).collect()
    for r in found:
        tokens = ["<s>", *r.text.split(), "</s>"]
        want = sum(math.log10(chance(tuple(tokens[max(0, i - order + 1) : i + 1]))) for i in range(1, len(tokens)))
        assert r.s.score == pytest.approx(want)


def test_the_second_word_before_counts(spark):
    known = ["red big apple", "blue big sky"] * 5
    model = ngram_lm.train(spark.createDataFrame([(t,) for t in known], "text string"))
    rows = spark.createDataFrame([("red big apple",), ("red big sky",)], "text string").select(ngram_lm.log_probability("text", model).alias("s")).collect()
    assert rows[0].s.score > rows[1].s.score + 0.5


def test_a_frequent_words_ngrams_spread_over_all_buckets(spark):
    texts = [(f"the w{i}",) for i in range(4000)]
    model = ngram_lm.train(spark.createDataFrame(texts, "text string"), bucket_bytes=8000)
    sizes = [len(ngram_lm._mapped(model.words.path, "gram2", b)["keys"]) for b in range(model.buckets)]
    assert len(sizes) > 3 and max(sizes) < 1.3 * min(sizes)


def test_open_files_dont_grow_with_the_model(spark):
    texts = spark.createDataFrame([(f"w{i} w{i * 7} the end",) for i in range(3000)], "text string")
    model = ngram_lm.train(texts, bucket_bytes=1000)
    before = len(os.listdir("/proc/self/fd"))
    batch = next(word_blocks(pa.array([f"w{i}" for i in range(3000)]), fold_case=True))
    assert model.buckets > 30 and (ngram_lm._score(batch, model)["n_tokens"] == 2).all()
    assert len(os.listdir("/proc/self/fd")) <= before + 2
