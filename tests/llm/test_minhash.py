import random

from tessera.llm import minhash


def brute_force(texts):
    """Number of shingles and smallest id of each document's component, from all pairs."""
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for k in range(i):
            if a and 100 * len(a & sets[k]) >= 80 * len(a | sets[k]) and root[i] != root[k]:
                low, high = sorted((root[i], root[k]))
                root = [low if r == high else r for r in root]
    return [(i, len(s), root[i]) for i, s in enumerate(sets)]


def made_up_texts():
    # Families of invented texts, each copy with some words changed, so that many lie near the limit.
    draw = random.Random(2)
    texts = [None, "", " \n", "one two", "One  two", "one two three", "one", "a b c d", "a b c d e", "A b c d", "x " * 30_000, "x " * 300]
    for size, copies in (60, 60), (400, 30), (30, 40), (200, 2), (90, 3):
        first = [f"w{draw.randrange(5000)}" for _ in range(size)]
        for _ in range(copies):
            changed = draw.choice([0.0, 0.01, 0.03, 0.05, 0.1])
            texts.append(" ".join(f"e{draw.randrange(10**6)}" if draw.random() < changed else w for w in first))
    texts += [" ".join(f"u{draw.randrange(10**6)}" for _ in range(50)) for _ in range(100)]
    return texts


def test_components_equal_brute_force(spark, monkeypatch):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, node int").repartition(4)
    want = brute_force(texts)
    assert len({root for _, _, root in want}) < len(texts) - 60  # there is something to find
    for shingles in minhash.BLOCK_SHINGLES, 2000:  # whole clusters at once, and in blocks
        monkeypatch.setattr(minhash, "BLOCK_SHINGLES", shingles)
        assert sorted(tuple(r) for r in minhash.group_similar(docs).collect()) == want


def test_null_ids_repeated_rows_and_empty_table(spark):
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (None, "A b c d e f"), (None, "other words stand here now"), (None, None), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((tuple(r) for r in minhash.group_similar(docs).collect()), key=str)
    assert found == [(5, 3, 5), (5, 3, 5), (7, 0, 7), (None, 0, None), (None, 2, None), (None, 3, 5)]
    assert minhash.group_similar(docs.limit(0)).count() == 0


def test_signatures_within_the_distance_share_a_bucket():
    import numpy as np
    import pyarrow as pa

    draw = np.random.default_rng(4)
    symbols = minhash.CHUNKS * minhash.CHUNK_SYMBOLS
    for _ in range(200):
        a = draw.integers(0, 1 << 16, symbols).astype("<u2")
        b = a.copy()
        b[draw.choice(symbols, 2 * minhash.CHUNKS - 1, replace=False)] += 1
        batch = pa.RecordBatch.from_pydict({"node": [0, 1], "signature": [a.tobytes(), b.tobytes()]})
        keys = [r["bucket"].to_numpy() for r in minhash._chunk_keys(iter([batch]))]
        assert any(k[0] == k[1] for k in keys)
