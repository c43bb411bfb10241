import math

import numpy as np
import pytest

from tessera.plans import users


def test_influence_of_three_users(spark):
    pairs = spark.createDataFrame([("A", "C"), ("B", "C")], "user_id string, author string")
    found = {r.user_id: tuple(r)[1:] for r in users.influence(pairs).collect()}
    assert {k: v[:2] for k, v in found.items()} == {"A": (0, 1), "B": (0, 1), "C": (2, 0)}
    assert [found[u][2] for u in "ABC"] == pytest.approx([0.2128, 0.2128, 0.5745], abs=1e-4)
    assert users.influence(pairs.limit(0)).count() == 0


def test_influence_solves_its_equation(spark):
    draw = np.random.default_rng(1)
    edges = {(int(a), int(b)) for a, b in draw.integers(0, 30, (90, 2)) if a != b and a > 3}  # users 0 to 3 endorse nobody
    rows = users.influence(spark.createDataFrame([(str(a), str(b)) for a, b in edges], "user_id string, author string")).collect()
    rank, n = {int(r.user_id): r.rank for r in rows}, len(rows)
    given = {int(r.user_id): r.endorsed for r in rows}
    idle = sum(rank[u] for u in rank if not given[u])
    assert sum(rank.values()) == pytest.approx(1)
    for u in rank:
        assert rank[u] == pytest.approx(0.15 / n + 0.85 * (sum(rank[a] / given[a] for a, b in edges if b == u) + idle / n), rel=1e-3)


def test_unlisted_authors_join_the_group_that_talks_like_them(spark):
    # Made-up authors: group 0 says "snow", group 1 says "sun"; u and v aren't listed, v says nothing known.
    said = {"a": ["snow", "hi"], "b": ["snow"], "c": ["sun", "hi"], "d": ["sun"], "e": ["sun"], "u": ["snow"], "v": ["rare"]}
    ments = spark.createDataFrame([(t, u) for u, ts in said.items() for t in ts], "token string, user_id string")
    authors = spark.createDataFrame([(u,) for u in said], "user_id string")
    groups = spark.createDataFrame([("a", 0), ("b", 0), ("c", 1), ("d", 1), ("e", 1), ("z", 2)], "user_id string, group_id int")
    found = {r.user_id: (r.group_id, r.score) for r in users.fitting_groups(ments, authors, groups, 2).collect()}

    def score(g, words):
        own = [u for u in "abcde" if (u in "ab") == (g == 0)]
        total = math.log(len(own) / 5)
        for t in "snow", "sun", "hi":
            p = (sum(t in said[u] for u in own) + 1) / (len(own) + 2)
            total += math.log(p if t in words else 1 - p)
        return total

    for u in "uv":
        best = max((0, 1), key=lambda g: score(g, said[u]))
        assert found[u] == (best, pytest.approx(score(best, said[u])))
    assert set(found) == {"u", "v"}
    assert users.fitting_groups(ments, authors, groups.limit(0), 2).count() == 0


def test_growing_tables_are_not_sent_whole_to_every_task(spark, capsys):
    ments = spark.createDataFrame([("snow", "a"), ("snow", "u")], "token string, user_id string")  # made-up users
    groups = spark.createDataFrame([("a", 0)], "user_id string, group_id int")
    users.fitting_groups(ments, ments.select("user_id"), groups, 1).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
