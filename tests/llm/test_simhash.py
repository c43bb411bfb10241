import random

import xxhash
from pyspark.sql import functions as F

from tessera.llm import simhash
from tessera.llm.components import connected_components


def _signed(x):
    return x - (1 << 64) if x >> 63 else x


def _roots(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        x, y = find(a), find(b)
        root[max(x, y)] = min(x, y)
    return {n: find(n) for n in nodes}


def test_links_join_exactly_the_fingerprints_within_three_bits(spark):
    draw = random.Random(3)
    values = {0, 1, (1 << 64) - 1}
    for _ in range(25):  # around each centre, a chain and a star of 1 to 5 flipped bits
        centre = at = draw.getrandbits(64)
        values.add(centre)
        for flips in (1, 2, 3, 3, 4, 5):
            for bit in draw.sample(range(64), flips):
                at ^= 1 << bit
            values |= {at, centre ^ sum(1 << b for b in draw.sample(range(64), flips))}
    values = sorted(map(_signed, values))
    prints = spark.createDataFrame([(v,) for v in values], "fp long")
    near = simhash._with_neighbours(prints)
    edges = [(r.a, r.b) for r in simhash.links(near).collect()]
    bits = lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count()
    close = [(a, b) for i, a in enumerate(values) for b in values[i + 1 :] if bits(a, b) <= 3]
    assert close and all(bits(a, b) <= 3 for a, b in edges)
    assert _roots(values, edges) == _roots(values, close)
    assert {r.fp for r in near.collect()} >= {x for pair in close for x in pair}


def test_components_of_chains_stars_and_no_edges(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, k) for k in range(101, 120)] + [(7, 7), (50, 49), (49, 50)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = _roots({x for a, b in edges if a != b for x in (a, b)}, edges)
    assert found == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


ROWS = [(5, "One two  THREE\nfour"), (3, "one two three four"), (9, None), (8, ""), (None, "lonely words here now"), (4, "x"), (4, "x"), (7, "a " * 5000 + "b")]


def test_fingerprints_and_groups(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("fp", F.lit("clash"))
    got = {(r.doc_id, r.fingerprint, r.component_id) for r in simhash.group_near_duplicates(docs).collect()}
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"one two three", b"two three four")]
    assert (5, _signed(hashes[0] & hashes[1]), 3) in got
    assert (9, 0, 8) in got and (8, 0, 8) in got
    assert (4, _signed(xxhash.xxh64_intdigest(b"x", 42)), 4) in got
    assert {c for d, _, c in got if d is None} == {None}


def test_one_row_of_each_group_stays(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("_fp", F.lit("clash"))
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect()) == [(False, 3), (False, 4), (False, 7), (False, 8), (True, 0)]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0
