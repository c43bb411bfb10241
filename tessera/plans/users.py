"""Jobs about the authors of posts: who is influential, and which group an unlisted author fits."""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import vocabulary as V
from tessera.session import run_dir
from tessera.sources import posts as P
from tessera.sources.tables import read_table

# Share of a user's influence that goes on to those they repost.
DAMPING = 0.85
# Greatest error of a user's influence, as a part of the smallest influence there is.
TOLERANCE = 1e-4
STEPS_PER_ROUND = 6


def endorsements(lines: DataFrame) -> DataFrame:
    """Distinct pairs (user_id, author): the user has reposted the author, someone else."""
    reposts = P.posts(lines, author="retweeted_status.user.id_str")
    return reposts.filter("author is not null and author <> user_id").select("user_id", "author").distinct()


def influence(pairs: DataFrame) -> DataFrame:
    """(user_id, endorsers, endorsed, rank) of all users in ``pairs``; ranks sum to 1.

    A user has a basic influence, the same for all, and part of that of each endorser, who
    shares it among those they endorse.  The influence of users who endorse nobody goes
    to all alike, which only changes the basic influence and so falls out when ranks are
    made to sum to 1.  Influence is passed on step by step until what is left can't matter.
    """
    spark, path = pairs.sparkSession, run_dir(pairs.sparkSession, "influence")

    def stored(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    pairs = stored("pairs", pairs)
    given = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("endorsed"))
    got = pairs.groupBy(F.col("author").alias("user_id")).agg(F.count(F.lit(1)).alias("endorsers"))
    users = stored("users", given.join(got, "user_id", "full").select("user_id", F.coalesce("endorsers", F.lit(0)).alias("endorsers"), F.coalesce("endorsed", F.lit(0)).alias("endorsed")))
    edges = stored("edges", pairs.join(given, "user_id").select("user_id", "author", (DAMPING / F.col("endorsed")).alias("part")))
    passed, rounds = users.select("user_id", F.lit(1.0).alias("gain"), F.lit(0).alias("step")), []
    rounds.append(passed)
    while True:
        steps = []
        for step in range(STEPS_PER_ROUND):
            passed = passed.join(edges, "user_id").groupBy(F.col("author").alias("user_id")).agg(F.sum(F.col("gain") * F.col("part")).alias("gain")).withColumn("step", F.lit(step))
            steps.append(passed)
        done = steps[0]
        for rows in steps[1:]:
            done = done.union(rows)
        done = stored(f"round={len(rounds)}", done)
        rounds.append(done)
        passed = done.filter(F.col("step") == STEPS_PER_ROUND - 1)
        left = passed.agg(F.sum("gain")).first()[0] or 0.0
        if left * DAMPING / (1 - DAMPING) <= TOLERANCE:  # all that could still reach one user
            break
    gains = rounds[0]
    for rows in rounds[1:]:
        gains = gains.union(rows)
    sums = stored("sums", gains.groupBy("user_id").agg(F.sum("gain").alias("gain")))
    total = sums.agg(F.sum("gain")).first()[0]
    return users.join(sums, "user_id").select("user_id", "endorsers", "endorsed", (F.col("gain") / F.lit(total)).alias("rank"))


def fitting_groups(ments: DataFrame, authors: DataFrame, groups: DataFrame, min_users: int = V.MIN_USERS) -> DataFrame:
    """(user_id, group_id, score): the likeliest group of every author missing from ``groups``.

    Naive Bayes over whether an author used each token that at least ``min_users`` authors used.
    ``ments`` has the distinct pairs of token and user_id.  Ties go to the smallest group.

    Authors, the registry and the vocabulary all grow with the posts, and take many times
    their stored size in memory.  So their joins are merge joins, which send none of them
    whole to every task.
    """
    spark, groups = authors.sparkSession, groups.hint("merge")
    listed = authors.join(groups, "user_id").select("user_id", "group_id").hint("merge")
    sizes = {r.group_id: r["count"] for r in listed.groupBy("group_id").count().collect()}  # one row a group
    if not sizes:
        return spark.createDataFrame([], "user_id string, group_id int, score double")
    features = V.reach(ments).filter(F.col("users") >= min_users).select("token")
    each = lambda values: F.inline(F.array(*(F.struct(F.lit(g).cast("int").alias("group_id"), F.lit(v).cast("double").alias("base")) for g, v in sorted(values.items()))))
    used = ments.join(listed, "user_id").groupBy("token", "group_id").agg(F.count(F.lit(1)).alias("users"))
    p = (F.coalesce("users", F.lit(0)) + 1) / (F.col("base") + 2)
    path = run_dir(spark, "token-weights")
    features.select("token", each(sizes)).join(used.hint("merge"), ["token", "group_id"], "left").select("token", "group_id", F.log(p).alias("yes"), F.log(1 - p).alias("no")).write.parquet(path)
    weights = spark.read.parquet(path)
    absent = {r.group_id: r.no for r in weights.groupBy("group_id").agg(F.sum("no").alias("no")).collect()}
    bases = {g: log(n / sum(sizes.values())) + absent.get(g, 0.0) for g, n in sizes.items()}
    unlisted = authors.join(groups, "user_id", "left_anti").hint("merge")
    found = ments.join(unlisted, "user_id").join(weights.hint("merge"), "token").groupBy("user_id", "group_id").agg(F.sum(F.col("yes") - F.col("no")).alias("more"))
    scores = unlisted.select("user_id", each(bases)).join(found.hint("merge"), ["user_id", "group_id"], "left").withColumn("score", F.col("base") + F.coalesce("more", F.lit(0.0)))
    best = scores.groupBy("user_id").agg(F.max(F.struct("score", (-F.col("group_id")).alias("g"))).alias("b"))
    return best.select("user_id", (-F.col("b.g")).cast("int").alias("group_id"), "b.score")


# Queries over a folder of tables ----------------------------------------------------

def repost_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    return influence(endorsements(read_table(spark, data_dir, "post_lines")))


def unlisted_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every author missing from the registry in the group whose vocabulary fits theirs best.

    Who used which token is stored once, since several steps read it; authors without any
    token have a null there.
    """
    tokens = V.tokenized(P.posts(read_table(spark, data_dir, "post_lines")))
    path = run_dir(spark, "author-tokens")
    tokens.select(F.explode_outer(F.array_distinct("tokens")).alias("token"), "user_id").distinct().write.parquet(path)
    used = spark.read.parquet(path)
    return fitting_groups(used.filter("token is not null"), used.select("user_id").distinct(), read_table(spark, data_dir, "user_groups"))
