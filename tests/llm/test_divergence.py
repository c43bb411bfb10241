import random
import re
from collections import Counter, defaultdict

from tessera.llm import divergence


def brute_force(rows, least):
    """All rows of both parts, from plain counts and whole numbers."""
    docs, counts = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for text, lang, source in rows:
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        docs[lang or ""].update(set(terms))
        counts[lang or ""][source or ""].update(terms)
    out = []
    for lang, sources in counts.items():
        kept = [t for t, n in docs[lang].items() if n >= least]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        all_ = shares(sum(sources.values(), Counter()))
        own = {s: shares(c) for s, c in sources.items()}
        for s, c in sources.items():
            pairs = [(o, sum(abs(own[s][t] - own[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, own[s][t] - all_[t]) for t in kept if c[t] and own[s][t] > all_[t]]
            for part, items in ("pair", pairs), ("term", terms):
                items.sort(key=lambda i: (-i[1], i[0].encode()))
                out += [(lang, s, part, item, value, k) for k, (item, value) in enumerate(items, 1) if part == "pair" or k <= 50]
    return sorted(out)


def test_rows_equal_brute_force(spark):
    draw = random.Random(5)
    words = [f"{a}{b}" for a in "aBéßz" for b in ("", "x", "İ", "yy", "Zq", "ö", "k", "ll", "m", "nn", "oo", "p", "qq", "r", "s", "t")]
    rows = [(" ".join(draw.choices(words[k % 7 :], k=draw.randrange(90))) + "-1, it's", draw.choice(["en", "de", None]), draw.choice(["a", "b", "ü", None, ""])) for k in range(300)]
    rows += [(None, "fr", "x"), ("", "fr", "y"), ("12 .", "it", "z"), ("aa " * 20_000, "en", "a")]
    # Extra columns bear the names that the counts use.
    docs = spark.createDataFrame([(*r, 0, "t") for r in rows], "text string, lang string, source string, n int, term string").repartition(5)
    for cells in 1 << 20, 100:  # one shard, and many
        found = divergence.divergences(docs, min_documents=20, shard_cells=cells)
        assert sorted(tuple(r) for r in found.select("lang", "source", "part", "item", "value", "rank").collect()) == brute_force(rows, 20)
    assert divergence.divergences(docs.limit(0)).count() == 0


def test_shares_are_exact_beyond_64_bits():
    import numpy as np

    n, total = np.array([3 * 10**14 + 7]), np.array([9 * 10**14 + 1])
    assert divergence._share(n, total)[0] == 1 + 10**9 * int(n[0]) // int(total[0])
