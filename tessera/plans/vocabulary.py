"""Group vocabulary: the tokens most characteristic of each user group.

posts -> decoded text -> tokens -> distinct (token, user) mentions -> user group
(users missing from the registry go to group 7) -> distinct users per group and
token -> all users per token -> popularity log2(group users / all users) -> top k
per group among tokens with enough users.

Skew: one account writes a tenth of all lines, and a few tokens reach nearly every
user.  Mentions are deduplicated on (token, user) with map-side partial
aggregation, so no task ever holds all mentions of a hot token; later stages work
on at most eight rows per token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.entities import decode_decimal, decode_named
from tessera.functions.tokens import post_tokens
from tessera.operators.topk import top_k, top_k_per_group
from tessera.sources import posts as P
from tessera.sources.posts import MANIFEST_CTE, POSTS_CTE
from tessera.sources.tables import read_table
from tessera.sources.text import read_manifest

# Group of users missing from the registry.
DEFAULT_GROUP = 7
# Inclusive support threshold on distinct users of a token.
MIN_USERS = 100
TOP_TOKENS = 20
TOP_PER_GROUP = 10
# Sketches of up to 2^14 registers (error about 1%); those of rare tokens stay at a few bytes.
REACH_SKETCH_BITS = 14
DEFAULT_MANIFEST = "large"
MANIFESTS = ("small", "medium", "large")


# DataFrame-level steps ------------------------------------------------------------

def decoded_posts(posts: DataFrame, *more: str) -> DataFrame:
    """Post text with character references decoded; each pass is its own projection, so
    the named pass reads the decimal pass's result instead of recomputing it."""
    first = posts.select("line_id", "user_id", *more, decode_decimal(F.col("text")).alias("text"))
    return first.select("line_id", "user_id", *more, decode_named(F.col("text")).alias("text"))


def tokenized(posts: DataFrame, *more: str) -> DataFrame:
    """(line_id, user_id, tokens) of parsed posts, and the columns ``more``."""
    return decoded_posts(posts, *more).select("line_id", "user_id", *more, post_tokens(F.col("text")).alias("tokens"))


def mentions(tokens: DataFrame) -> DataFrame:
    """Distinct (token, user_id) pairs."""
    return tokens.select(F.explode(F.array_distinct("tokens")).alias("token"), "user_id").distinct()


def with_groups(df: DataFrame, groups: DataFrame, default: int = DEFAULT_GROUP) -> DataFrame:
    """Attach group_id by exact user_id; unknown users get ``default``.

    The registry grows with the posts, so it is merge joined: a broadcast would collect it
    in the driver, in a stream once for every batch.
    """
    g = groups.select("user_id", "group_id").hint("merge")
    return df.join(g, "user_id", "left").withColumn(
        "group_id", F.coalesce(F.col("group_id"), F.lit(default)).cast("int")
    )


def reach(ments: DataFrame) -> DataFrame:
    return ments.groupBy("token").agg(F.count(F.lit(1)).alias("users"))


def group_reach(ments: DataFrame, groups: DataFrame) -> DataFrame:
    return with_groups(ments, groups).groupBy("group_id", "token").agg(F.count(F.lit(1)).alias("users"))


def popularity(group_counts: DataFrame, min_users: int = MIN_USERS, within: tuple[str, ...] = ()) -> DataFrame:
    """Supported (group, token) pairs with group_users, all_users and log2 popularity,
    separately for each value of the columns ``within``."""
    by_token = Window.partitionBy(*within, "token")
    return (
        group_counts.withColumnRenamed("users", "group_users")
        .withColumn("all_users", F.sum("group_users").over(by_token))
        .filter(F.col("all_users") >= min_users)
        .withColumn("popularity", F.log2(F.col("group_users") / F.col("all_users")))
        .select(*within, "group_id", "token", "group_users", "all_users", "popularity")
    )


def rank_vocabulary(pop: DataFrame, k: int = TOP_PER_GROUP, within: tuple[str, ...] = ()) -> DataFrame:
    ranked = top_k_per_group(pop, [*within, "group_id"], [F.col("popularity").desc(), F.col("token").asc()], k)
    return ranked.select(*within, "group_id", F.col("rnk").cast("int").alias("rnk"), "token", "popularity")


def vocabulary(posts: DataFrame, groups: DataFrame, min_users: int = MIN_USERS, k: int = TOP_PER_GROUP) -> DataFrame:
    return rank_vocabulary(popularity(group_reach(mentions(tokenized(posts)), groups), min_users), k)


def manifest_vocabularies(
    lines: DataFrame, manifests: DataFrame, groups: DataFrame, names: tuple[str, ...] = MANIFESTS, min_users: int = MIN_USERS, k: int = TOP_PER_GROUP
) -> DataFrame:
    """The vocabulary of each named manifest, from one pass over the lines.

    Each line carries a bit per manifest that lists its file.  The bits of a token and
    user are combined before the shuffle, so that a post is parsed once and a pair is
    one row, however many manifests hold it.
    """
    bit = F.coalesce(*(F.when(F.col("manifest") == n, F.lit(1 << i)) for i, n in enumerate(names)))
    files = P.manifest_paths(manifests).filter(F.col("manifest").isin(*names)).groupBy(F.col("path").alias("source_file")).agg(F.bit_or(bit).alias("lists"))
    listed = lines.join(files, "source_file")
    tokens = tokenized(P.posts(listed, "lists"), "lists").select(F.explode(F.array_distinct("tokens")).alias("token"), "user_id", "lists")
    pairs = with_groups(tokens.groupBy("token", "user_id").agg(F.bit_or("lists").alias("lists")), groups)
    users = pairs.groupBy("group_id", "token").agg(*(F.count_if(F.col("lists").bitwiseAND(1 << i) != 0).alias(f"n{i}") for i in range(len(names))))
    each = F.array(*(F.struct(F.lit(n).alias("manifest"), F.col(f"n{i}").alias("users")) for i, n in enumerate(names)))
    counts = users.select("group_id", "token", F.inline(each)).filter(F.col("users") > 0)
    return rank_vocabulary(popularity(counts, min_users, ("manifest",)), k, ("manifest",))


def vocabulary_of_files(spark: SparkSession, manifest_path: str, folder: str, groups: DataFrame) -> DataFrame:
    """Each group's most characteristic tokens, from the JSON files under ``folder`` that a manifest file lists."""
    return vocabulary(P.posts(read_manifest(spark, manifest_path, folder)), groups)


# Queries over a folder of tables ----------------------------------------------------

def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.posts(read_table(spark, data_dir, "post_lines"))


def _groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_groups")


def decode_post_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded_posts(_posts(spark, data_dir)).select("line_id", "text")


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokenized(_posts(spark, data_dir)).select("line_id", "tokens")


def post_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return mentions(tokenized(_posts(spark, data_dir)))


def token_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return reach(post_mentions(spark, data_dir))


def approx_token_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reach per token from a HyperLogLog sketch per token that grows with its users, skipping the exact dedup."""
    toks = tokenized(_posts(spark, data_dir))
    return (
        toks.select(F.explode(F.array_distinct("tokens")).alias("token"), "user_id")
        .groupBy("token")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", REACH_SKETCH_BITS)).alias("approx_users"))
    )


def top_tokens_by_reach(spark: SparkSession, data_dir: str, k: int = TOP_TOKENS, min_users: int = MIN_USERS) -> DataFrame:
    supported = token_reach(spark, data_dir).filter(F.col("users") >= min_users)
    ranked = top_k(supported, [F.col("users").desc(), F.col("token").asc()], k)
    return ranked.select(F.col("rnk").cast("int").alias("rnk"), "token", "users")


def supported_token_count(spark: SparkSession, data_dir: str, min_users: int = MIN_USERS) -> DataFrame:
    return token_reach(spark, data_dir).agg(
        F.count(F.lit(1)).alias("tokens"),
        F.coalesce(F.sum(F.when(F.col("users") >= min_users, 1).otherwise(0)), F.lit(0)).cast("long").alias("supported"),
    )


def group_token_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_reach(post_mentions(spark, data_dir), _groups(spark, data_dir)).select("group_id", "token", "users")


def group_token_popularity(spark: SparkSession, data_dir: str, min_users: int = MIN_USERS) -> DataFrame:
    return popularity(group_token_reach(spark, data_dir), min_users)


def group_vocabulary_by_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group's characteristic tokens for the small, medium and large manifests in one run."""
    return manifest_vocabularies(read_table(spark, data_dir, "post_lines"), read_table(spark, data_dir, "post_manifests"), _groups(spark, data_dir))


def group_vocabulary(
    spark: SparkSession, data_dir: str, manifest: str = DEFAULT_MANIFEST, min_users: int = MIN_USERS, k: int = TOP_PER_GROUP
) -> DataFrame:
    """The whole job: only the manifest's files, each once, then the ranked vocabulary."""
    lines = P.manifest_lines(read_table(spark, data_dir, "post_lines"), read_table(spark, data_dir, "post_manifests"), manifest)
    return vocabulary(P.posts(lines), _groups(spark, data_dir), min_users, k)


# The same results as DuckDB SQL over the post tables -------------------------------------------

def _sql_text(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _entity_map_sql() -> str:
    import html.entities

    pairs = sorted(html.entities.name2codepoint.items())
    return "MAP {" + ", ".join(f"{_sql_text(n)}: {_sql_text(chr(cp))}" for n, cp in pairs) + "}"


def _tokens_cte(posts_source: str) -> str:
    from tessera.functions import entities as E
    from tessera.functions.tokens import TOKEN_PATTERN, URL_PATTERN

    code = "(CASE WHEN ltrim(d, '0') = '' THEN 0 WHEN length(ltrim(d, '0')) <= 7 THEN CAST(ltrim(d, '0') AS INTEGER) END)"
    valid = f"({code} IS NOT NULL AND {code} <= 1114111 AND NOT ({code} BETWEEN 55296 AND 57343))"
    decimal_char = f"(CASE WHEN {valid} THEN chr({code}) ELSE '&#' || d || ';' END)"
    return f"""
src AS ({posts_source}),
dec_a AS (
  SELECT line_id, user_id, text,
         regexp_split_to_array(text, {_sql_text(E.DECIMAL_REF)}) AS parts,
         regexp_extract_all(text, {_sql_text(E.DECIMAL_DIGITS)}, 1) AS digits
  FROM src
),
dec_b AS (
  SELECT line_id, user_id,
         CASE WHEN NOT contains(text, '&#') THEN text ELSE array_to_string(list_transform(range(1, len(parts) + 1),
           lambda i: parts[i] || COALESCE(CASE WHEN i <= len(digits) THEN list_transform([digits[i]], lambda d: {decimal_char})[1] END, '')), '')
         END AS text
  FROM dec_a
),
named_a AS (
  SELECT line_id, user_id, text,
         regexp_extract_all(text, {_sql_text(E.NAMED_NAME)}, 1) AS names,
         regexp_split_to_array(text, {_sql_text(E.NAMED_REF)}) AS parts
  FROM dec_b
),
decoded AS (
  SELECT line_id, user_id,
         CASE WHEN contains(text, '&') AND len(list_filter(names, lambda n: n <> 'amp')) > 0 THEN
           array_to_string(list_transform(range(1, len(parts) + 1), lambda i: parts[i] || COALESCE(CASE WHEN i <= len(names) THEN
             (CASE WHEN names[i] = 'amp' THEN {_sql_text(E.AMP_WORD)}
                   ELSE COALESCE(map_extract_value({_entity_map_sql()}, names[i]), '&' || names[i] || ';') END) END, '')), '')
         ELSE text END AS text
  FROM named_a
),
tokenized AS (
  SELECT line_id, user_id,
         list_transform(regexp_extract_all(text, {_sql_text(TOKEN_PATTERN)}),
           lambda t: CASE WHEN regexp_matches(t, {_sql_text(URL_PATTERN)}) THEN t ELSE lower(t) END) AS tokens
  FROM decoded
),
exploded AS (SELECT unnest(tokens) AS token, user_id FROM tokenized),
mentions AS (SELECT DISTINCT token, user_id FROM exploded),
reach AS (SELECT token, COUNT(*) AS users FROM mentions GROUP BY token),
group_reach AS (
  SELECT CAST(COALESCE(g.group_id, 7) AS INTEGER) AS group_id, m.token, COUNT(*) AS users
  FROM mentions m LEFT JOIN user_groups g ON g.user_id = m.user_id GROUP BY 1, 2
),
popularity AS (
  SELECT group_id, token, users AS group_users, SUM(users) OVER (PARTITION BY token) AS all_users,
         log2(users / SUM(users) OVER (PARTITION BY token)) AS popularity
  FROM group_reach
)"""


def _with_tokens(posts_source: str, body: str) -> str:
    return "WITH " + POSTS_CTE + "," + MANIFEST_CTE + "," + _tokens_cte(posts_source) + "\n" + body


_ALL_POSTS = "SELECT line_id, user_id, text FROM posts"
_LARGE_POSTS = "SELECT line_id, user_id, text FROM posts WHERE source_file IN (SELECT path FROM manifest_paths WHERE manifest = 'large')"

DECODE_ENTITIES_SQL = _with_tokens(_ALL_POSTS, "SELECT line_id, text FROM decoded")
TOKENIZE_POSTS_SQL = _with_tokens(_ALL_POSTS, "SELECT line_id, tokens FROM tokenized")
POST_MENTIONS_SQL = _with_tokens(_ALL_POSTS, "SELECT token, user_id FROM mentions")
TOKEN_REACH_SQL = _with_tokens(_ALL_POSTS, "SELECT token, users FROM reach")
TOP_TOKENS_BY_REACH_SQL = _with_tokens(_ALL_POSTS, """SELECT * FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY users DESC, token) AS INTEGER) AS rnk, token, users FROM reach WHERE users >= 100
) WHERE rnk <= 20""")
SUPPORTED_TOKEN_COUNT_SQL = _with_tokens(_ALL_POSTS, "SELECT COUNT(*) AS tokens, CAST(SUM(CASE WHEN users >= 100 THEN 1 ELSE 0 END) AS BIGINT) AS supported FROM reach")
GROUP_TOKEN_REACH_SQL = _with_tokens(_ALL_POSTS, "SELECT group_id, token, users FROM group_reach")
GROUP_TOKEN_POPULARITY_SQL = _with_tokens(_ALL_POSTS, "SELECT group_id, token, group_users, all_users, popularity FROM popularity WHERE all_users >= 100")
_RANKED = """SELECT * FROM (
  SELECT group_id, CAST(ROW_NUMBER() OVER (PARTITION BY group_id ORDER BY popularity DESC, token) AS INTEGER) AS rnk, token, popularity
  FROM popularity WHERE all_users >= 100
) WHERE rnk <= 10"""
GROUP_VOCABULARY_SQL = _with_tokens(_LARGE_POSTS, _RANKED)
ALL_LINES_VOCABULARY_SQL = _with_tokens(_ALL_POSTS, _RANKED)
