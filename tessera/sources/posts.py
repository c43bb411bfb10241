"""Raw post stream lines: manifests of files, JSON parsing and line classification.

Parsing stays in the JVM: each line is read once as a variant, which keeps the type of
every member, and malformed lines come back as nulls instead of errors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import SCHEMAS

# The first character of a JSON object, after white space.
OBJECT_START = r"\A[ \t\r\n]*\{"
# Blanks, tabs, carriage returns and line feeds around a hand-typed path.
PATH_PADDING = r"^[ \t\r\n]+|[ \t\r\n]+$"

# created_at as written in posts, e.g. 'Fri Jun 01 00:11:12 +0000 2029': weekday, month,
# day, hour, minute, second, offset sign, offset hours, offset minutes, year.
CREATED_AT = r"^[A-Za-z]{3} ([A-Za-z]{3}) (\d{2}) (\d{2}):(\d{2}):(\d{2}) ([+-])(\d{2})(\d{2}) (\d{4})$"
# English month abbreviations, January first.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def clean_path(path: Column) -> Column:
    return F.regexp_replace(path, PATH_PADDING, "")


def manifest_paths(manifests: DataFrame, manifest: str | None = None) -> DataFrame:
    """Distinct stripped (manifest, path) pairs, optionally of one manifest."""
    m = manifests if manifest is None else manifests.filter(F.col("manifest") == F.lit(manifest))
    return m.select("manifest", clean_path(F.col("path")).alias("path")).distinct()


def manifest_lines(lines: DataFrame, manifests: DataFrame, manifest: str) -> DataFrame:
    """Lines of the files one manifest names, each file once however often it is listed."""
    paths = manifest_paths(manifests, manifest).select(F.col("path").alias("source_file"))
    return lines.join(paths, "source_file", "left_semi")


def store_lines(lines: DataFrame, path: str) -> None:
    """Add post lines to the store at ``path``, which keeps each ``source_file`` in a folder of its own.

    Jobs that name the files they need then open no others.  The lines of a large file are
    written by several tasks, and those of small files together.  Store each file once.
    """
    lines.hint("rebalance", "source_file").write.mode("append").partitionBy("source_file").parquet(path)


def stored_lines(spark: SparkSession, path: str) -> DataFrame:
    """The post lines that ``store_lines`` has written to ``path``."""
    schema = SCHEMAS["post_lines"]
    return spark.read.schema(schema).parquet(path).select(schema.names)


def hashtags(post: Column) -> Column:
    """The distinct lower-case hashtags that a post (a variant) lists, without those of a post inside it; null without a list."""
    listed = F.try_variant_get(post, "$.entities.hashtags", "array<variant>")

    def text(item: Column) -> Column:
        is_text = F.schema_of_variant(F.try_variant_get(item, "$.text", "variant")) == "STRING"
        return F.when(is_text, F.lower(F.try_variant_get(item, "$.text", "string")))

    return F.array_distinct(F.filter(F.transform(listed, text), lambda t: t != ""))


def with_parsed(lines: DataFrame, **members: str | Callable[[Column], Column]) -> DataFrame:
    """Add ``j``: the members of a line that is exactly one JSON object (all null otherwise).

    ``members`` names further string members by their path in the object, or by a function
    that makes them from the object as a variant.

    Parsers stop after a complete value and ignore what follows.  So the line is parsed
    as the first item of a list that goes on with the line's own hash: the hash is found
    behind it only if the line holds one whole value.  Of a repeated member name the last
    value counts.

    The parse and ``j`` each sit in a one-element generator: filters on ``j`` cannot be
    pushed below it, so the optimizer never copies them into each condition, and every
    line is parsed and taken apart once.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    mark = F.xxhash64("value").cast("string")
    parsed = F.try_parse_json(F.concat(F.lit("["), F.col("value"), F.lit(',"'), mark, F.lit('"]')))
    v = F.col("_v")

    def kind(path: str) -> Column:
        return F.schema_of_variant(F.try_variant_get(v, path, "variant"))

    def text(path: str) -> Column:
        return F.when(kind(path) == "STRING", F.try_variant_get(v, path, "string"))

    whole = F.col("value").rlike(OBJECT_START) & (text("$[1]") == mark)
    found = F.struct(
        text("$[0].id_str").alias("id_str"),
        text("$[0].created_at").alias("created_at"),
        text("$[0].text").alias("text"),
        F.struct(text("$[0].user.id_str").alias("id_str")).alias("user"),
        *((text(f"$[0].{of}") if isinstance(of, str) else of(F.try_variant_get(v, "$[0]", "variant"))).alias(name) for name, of in members.items()),
        (F.try_variant_get(v, "$[0].delete", "variant").isNotNull() | F.try_variant_get(v, "$[0].limit", "variant").isNotNull()).alias("notice"),
    )
    return lines.select("*", F.explode(F.array(parsed)).alias("_v")).select(*lines.columns, F.explode(F.array(F.when(whole, found))).alias("j"))


def is_post() -> Column:
    """A parsed line is a post if it has string id_str, user.id_str and text."""
    j = F.col("j")
    return j["id_str"].isNotNull() & j["user"]["id_str"].isNotNull() & j["text"].isNotNull()


def reject_reason() -> Column:
    """Why a parsed non-post line is rejected: broken, notice or incomplete."""
    return F.when(F.col("j").isNull(), F.lit("broken")).when(F.col("j.notice"), F.lit("notice")).otherwise(F.lit("incomplete"))


def parse_created_at(text: Column) -> Column:
    """created_at text as a UTC timestamp without zone; null if absent or unreadable."""

    def part(i: int) -> Column:
        return F.regexp_extract(text, CREATED_AT, i)

    months = F.create_map(*[x for i, m in enumerate(MONTHS) for x in (F.lit(m), F.lit(i + 1))])
    wall = F.try_make_timestamp_ntz(
        part(9).cast("int"),
        F.try_element_at(months, part(1)),
        part(2).cast("int"),
        part(3).cast("int"),
        part(4).cast("int"),
        part(5).cast("int"),
    )
    sign = F.when(part(6) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_min = sign * (part(7).cast("int") * 60 + part(8).cast("int"))
    return F.when(text.rlike(CREATED_AT), F.timestamp_add("MINUTE", -offset_min, wall))


def posts(lines: DataFrame, *more: str, **members: str | Callable[[Column], Column]) -> DataFrame:
    """Post lines as (line_id, post_id, user_id, text), the columns ``more`` and the further
    ``members``, given as in ``with_parsed``; other lines are dropped."""
    return (
        with_parsed(lines, **members)
        .filter(is_post())
        .select(
            "line_id",
            F.col("j.id_str").alias("post_id"),
            F.col("j.user.id_str").alias("user_id"),
            F.col("j.text").alias("text"),
            *more,
            *(F.col(f"j.{name}").alias(name) for name in members),
        )
    )


# The same results as DuckDB SQL: posts and manifest paths as common table expressions ---------

POSTS_CTE = """
parsed AS (
  SELECT line_id, source_file, received_at, value, CASE WHEN json_valid(value) THEN value END AS js FROM post_lines
),
typed AS (
  SELECT *, json_type(js) AS t, json_type(js, '$.id_str') AS t_id, json_type(js, '$.user.id_str') AS t_user,
         json_type(js, '$.text') AS t_text
  FROM parsed
),
posts AS (
  SELECT line_id, source_file, received_at, js->>'$.id_str' AS post_id, js->>'$.user.id_str' AS user_id,
         js->>'$.text' AS text, js->>'$.created_at' AS created_at
  FROM typed WHERE t = 'OBJECT' AND t_id = 'VARCHAR' AND t_user = 'VARCHAR' AND t_text = 'VARCHAR'
)"""

MANIFEST_CTE = """
manifest_paths AS (
  SELECT DISTINCT manifest, regexp_replace(path, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS path FROM post_manifests
)"""
