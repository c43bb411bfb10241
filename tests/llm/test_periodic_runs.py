import hashlib
import random

from tessera.llm import periodic_runs


def brute_force(words):
    """All runs, by trying every period at every place."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)  # the smallest period comes first
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def random_texts():
    # Made-up words that repeat at random, in rounds of every length, some with an error in them.
    draw, texts = random.Random(3), []
    for n in range(400):
        words = [draw.choice("ab" if n % 3 else "abcdefgh") for _ in range(draw.randrange(40))]
        for _ in range(draw.randrange(4)):
            part = [draw.choice("abcde" if n % 2 else "ab") for _ in range(draw.randrange(1, 30))]
            words += part * draw.randrange(1, 9) + part[: draw.randrange(len(part) + 1)]
            if draw.random() < 0.3:
                words[draw.randrange(len(words))] = "x"
        texts.append(" ".join(words))
    return texts


ODD = [None, "", " \n\t", "a", "a " * 5, "a " * 6, "a\x0b" * 20_000, "A a " * 6, "é ü " * 4, " ".join(map(str, range(100))) + " ", " ".join([*map(str, range(300))] * 4)]


def test_runs_equal_brute_force(spark):
    texts = ODD + random_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: r.found for r in docs.select("doc_id", periodic_runs.periodic_runs("text").alias("found")).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = brute_force(words) if len(set(words)) > 1 or len(words) < 100 else [(0, len(words), 1)]
        assert [tuple(r) for r in found[i].runs] == runs, text
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert found[i].collapsed.encode() == b" ".join(w for k, w in enumerate(words) if k not in gone)


def test_summary_names_the_longest_run(spark):
    texts = ["x " + "a " * 8 + "b c " * 4, "one two", None]  # two runs of eight words: the first counts
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    rows = sorted(periodic_runs.summarize_runs(docs).collect())
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert rows[0] == (0, 2, 1, 8, 1, 8000, digest("1,8,1\n9,8,2\n"), digest("x a b c"))
    assert [tuple(r)[1:] for r in rows[1:]] == [(0, None, None, None, None, digest(""), digest(t)) for t in ("one two", "")]
    assert periodic_runs.summarize_runs(docs.limit(0)).count() == 0
