from pyspark.sql import functions as F

from tessera.plans.posts import posts_per_group_of, user_counts
from tessera.plans.vocabulary import group_reach, mentions, popularity, rank_vocabulary, reach, tokenized, vocabulary, with_groups


def _posts(spark):
    rows = [(1, "u1", "a a b"), (2, "u1", "a"), (3, "u2", "a"), (4, "u3", "a b"), (5, "u4", "a c"), (6, "u1", "a a b")]
    return spark.createDataFrame(rows, "line_id long, user_id string, text string")


def _groups(spark):
    return spark.createDataFrame([("u1", 0), ("u2", 0), ("u3", 1), ("u9", 3)], "user_id string, group_id int")


def test_small_vocabulary(spark):
    got = [(r.group_id, r.rnk, r.token, r.popularity) for r in vocabulary(_posts(spark), _groups(spark), min_users=2).orderBy("group_id", "rnk").collect()]
    assert got == [(0, 1, "a", -1.0), (0, 2, "b", -1.0), (1, 1, "b", -1.0), (1, 2, "a", -2.0), (7, 1, "a", -2.0)]


def test_reach_laws(spark):
    ments = mentions(tokenized(_posts(spark)))
    r = {x.token: x.users for x in reach(ments).collect()}
    assert r == {"a": 4, "b": 2, "c": 1}
    assert sum(r.values()) == ments.count()
    per_group = group_reach(ments, _groups(spark)).groupBy("token").agg(F.sum("users").alias("s")).collect()
    assert {x.token: x.s for x in per_group} == r


def test_support_threshold_is_inclusive(spark):
    counts = spark.createDataFrame([(0, "t", 1), (7, "t", 1), (0, "u", 1)], "group_id int, token string, users long")
    got = {(r.group_id, r.token) for r in popularity(counts, min_users=2).collect()}
    assert got == {(0, "t"), (7, "t")}
    assert rank_vocabulary(popularity(counts, min_users=3)).count() == 0


def test_posts_per_group_counts_repeats(spark):
    got = {r.group_id: r.posts for r in posts_per_group_of(_posts(spark), _groups(spark)).collect()}
    assert got == {0: 4, 1: 1, 7: 1}
    totals = user_counts(_posts(spark)).collect()[0]
    assert (totals.users, totals.posts) == (4, 6)
    assert sum(got.values()) == totals.posts


def test_the_registry_is_not_broadcast(spark):
    plan = with_groups(_posts(spark), _groups(spark))._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
