import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.llm import quality

LONG = " ".join(f"w{i}" for i in range(60))
TEXTS = [
    None, "", " \n\t", "one", "a b c a b c a b c", LONG, f"{LONG}\n{LONG}", "é" * 30 + " <b>$# | x", "same line here\n same line here\nsame line here\n\n\n",
    "x " * 30_000, "the end\x0bof\x0ca\rline here", "\n".join([LONG, "tail of it"] * 2 + [LONG[::-1]] * 3),
]


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    seen, lines = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            lines += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(repeated)


def test_counts_equal_brute_force(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, quality string")
    for r in quality.judge(docs).collect():
        q = r.quality
        want = brute_force(r.text)
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == want, r.text
        assert q.base_failed == (want[0] < 50 or 2 * want[4] > want[0])
    assert quality.judge(docs.limit(0)).count() == 0


def shares_by_hand(text):
    """Share of a text's word characters in repeated lines, and how far the worst window length is over its limit."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    total, seen, repeated = max(sum(map(len, words)), 1), set(), 0
    for line in (text or "").split("\n"):
        repeated += sum(map(len, re.findall(r"[^\x20\x09-\x0D]+", line))) if line in seen else 0
        seen.add(line)
    excess = -1.0
    for n, most in quality.REPEATED_WINDOW_SHARES.items():
        found, later = set(), set()
        for i in range(len(words) - n + 1):
            window = tuple(words[i : i + n])
            later.update(range(i, i + n) if window in found else ())
            found.add(window)
        excess = max(excess, sum(len(words[i]) for i in later) / total - most)
    return repeated / total, excess


def test_shares_equal_brute_force(spark):
    spaced = "\n".join(["a   b   c   d", *(f"line {i} has   its own words" for i in range(9)), "a   b   c   d"])
    docs = spark.createDataFrame([(t,) for t in [*TEXTS, spaced]], "text string")
    for r in quality.judge(docs).collect():
        assert (r.quality.dup_line_share, r.quality.dup_window_excess) == pytest.approx(shares_by_hand(r.text)), r.text


def test_only_repetitive_or_short_texts_go(spark):
    clean = " ".join(f"word{i % 97} and other{i}" for i in range(200))
    rows = [(1, clean), (1, clean), (2, f"{clean}\n{' '.join(clean.split()[:240])}"), (3, "short"), (None, clean), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("_quality", F.lit(0))
    kept = quality.drop_low_quality(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "1", "None"]
