"""Counts over the post stream: manifests, parsed posts, authors and groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.vocabulary import DEFAULT_GROUP, with_groups
from tessera.sources import posts as P
from tessera.sources.posts import MANIFEST_CTE, POSTS_CTE
from tessera.sources.tables import read_table

USERS_RSD = 0.01


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_lines")


def _manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_manifests")


def file_counts(lines: DataFrame) -> DataFrame:
    """(source_file, lines, posts) for every file, from one scan of the lines."""
    parsed = P.with_parsed(lines.select("source_file", "value"))
    return parsed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.when(P.is_post(), 1).otherwise(0)).alias("posts")
    )


def manifest_files(lines: DataFrame, manifests: DataFrame) -> DataFrame:
    per_file = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_lines"))
    return (
        P.manifest_paths(manifests)
        .join(per_file, F.col("path") == F.col("source_file"), "left")
        .select("manifest", "path", F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"))
    )


def line_counts(lines: DataFrame, manifests: DataFrame) -> DataFrame:
    counts = file_counts(lines)
    joined = P.manifest_paths(manifests).join(counts, F.col("path") == F.col("source_file"), "left")
    return joined.groupBy("manifest").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.when(F.col("lines").isNull(), 1).otherwise(0)).cast("long").alias("missing_files"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("lines"),
        F.coalesce(F.sum("posts"), F.lit(0)).cast("long").alias("posts"),
    ).withColumn("dropped", F.col("lines") - F.col("posts"))


def post_groups_of(posts: DataFrame, groups: DataFrame, default: int = DEFAULT_GROUP) -> DataFrame:
    return with_groups(posts.select("line_id", "user_id"), groups, default).select("line_id", "user_id", "group_id")


def posts_per_group_of(posts: DataFrame, groups: DataFrame) -> DataFrame:
    """Posts per group.  Lines are counted per user first, so the join sees one row per
    author, not one per line of the heaviest account."""
    per_user = posts.groupBy("user_id").agg(F.count(F.lit(1)).alias("posts"))
    return with_groups(per_user, groups).groupBy("group_id").agg(F.sum("posts").cast("long").alias("posts"))


def user_counts(posts: DataFrame) -> DataFrame:
    return posts.agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("posts"))


# Queries over a folder of tables ----------------------------------------------------

def parse_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.posts(_lines(spark, data_dir))


def post_manifest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest_files(_lines(spark, data_dir), _manifests(spark, data_dir))


def post_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_counts(_lines(spark, data_dir), _manifests(spark, data_dir))


def distinct_post_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_counts(parse_posts(spark, data_dir))


def approx_distinct_post_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_posts(spark, data_dir).agg(
        F.approx_count_distinct("user_id", USERS_RSD).cast("long").alias("approx_users")
    )


def post_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return post_groups_of(parse_posts(spark, data_dir), read_table(spark, data_dir, "user_groups"))


def posts_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts_per_group_of(parse_posts(spark, data_dir), read_table(spark, data_dir, "user_groups"))


# The same results as DuckDB SQL over the post tables -------------------------------------------

PARSE_POSTS_SQL = "WITH " + POSTS_CTE + "\nSELECT line_id, post_id, user_id, text FROM posts"
POST_MANIFEST_FILES_SQL = "WITH " + MANIFEST_CTE + """
SELECT m.manifest, m.path, COALESCE(c.n, 0) AS n_lines
FROM manifest_paths m LEFT JOIN (SELECT source_file, COUNT(*) AS n FROM post_lines GROUP BY source_file) c ON c.source_file = m.path"""
POST_LINE_COUNTS_SQL = "WITH " + POSTS_CTE + "," + MANIFEST_CTE + """,
per_file AS (
  SELECT l.source_file, COUNT(*) AS lines, COUNT(p.line_id) AS posts
  FROM post_lines l LEFT JOIN posts p ON p.line_id = l.line_id GROUP BY l.source_file
)
SELECT m.manifest, COUNT(*) AS files, CAST(SUM(CASE WHEN f.lines IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_files,
       CAST(COALESCE(SUM(f.lines), 0) AS BIGINT) AS lines, CAST(COALESCE(SUM(f.posts), 0) AS BIGINT) AS posts,
       CAST(COALESCE(SUM(f.lines), 0) - COALESCE(SUM(f.posts), 0) AS BIGINT) AS dropped
FROM manifest_paths m LEFT JOIN per_file f ON f.source_file = m.path GROUP BY m.manifest"""
DISTINCT_POST_USERS_SQL = "WITH " + POSTS_CTE + "\nSELECT COUNT(DISTINCT user_id) AS users, COUNT(*) AS posts FROM posts"
POST_GROUPS_SQL = "WITH " + POSTS_CTE + """
SELECT p.line_id, p.user_id, CAST(COALESCE(g.group_id, 7) AS INTEGER) AS group_id
FROM posts p LEFT JOIN user_groups g ON g.user_id = p.user_id"""
POSTS_PER_GROUP_SQL = "WITH " + POSTS_CTE + """
SELECT CAST(COALESCE(g.group_id, 7) AS INTEGER) AS group_id, COUNT(*) AS posts
FROM posts p LEFT JOIN user_groups g ON g.user_id = p.user_id GROUP BY 1"""
