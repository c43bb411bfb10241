"""Phrase job: the most frequent 1- to 5-word phrases of a book corpus.

book lines -> sentences (split at a period and a space, and at an empty line) ->
lower-case ASCII words -> every n-gram of n = 1..5 in one pass -> counts with
map-side partial aggregation -> top k per n.

A phrase may run over the end of a line.  So each line is counted together with the last
words of the lines before it, and a paragraph never has to be put together: a book without
a single empty line is still counted by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import ORDERS, SENTENCE_BREAK, ngrams, normalize_words, split_sentences
from tessera.operators.scan import DEFAULT_BLOCK, running_count
from tessera.operators.topk import top_k_per_group
from tessera.sources.tables import read_table
from tessera.sources.text import paragraphs, read_lines

# Rows kept per order in the top-phrase reports.
TOP_K = 5
# Counter budget of the heavy-hitter sketch; its error stays below N / 2,000.
SKETCH_ITEMS = 8192
# Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01


def sentences(paras: DataFrame) -> DataFrame:
    """Sentences of ``paras`` as (book_id, para_no, sent_no, words)."""
    return paras.select(
        "book_id", "para_no", F.posexplode(split_sentences(F.col("text"))).alias("sent_no", "sentence")
    ).select("book_id", "para_no", F.col("sent_no").cast("int").alias("sent_no"), normalize_words(F.col("sentence")).alias("words"))


def ngram_occurrences(sents: DataFrame, orders: tuple[int, ...] = ORDERS) -> DataFrame:
    """One row (n, ngram) per n-gram occurrence, all orders from one pass over the words."""
    return sents.filter(F.size("words") > 0).select(F.inline(ngrams(F.col("words"), orders)))


def line_ngrams(lines: DataFrame, orders: tuple[int, ...] = ORDERS, block: int = DEFAULT_BLOCK) -> DataFrame:
    """One row (n, ngram) per n-gram occurrence in the sentences of ``lines`` (book_id, line_no, text).

    The same n-grams as those of the paragraphs' sentences: an empty line ends a sentence,
    other lines go on with it.  Lines are dealt in blocks of ``block``, each with the few
    lines before it that its first phrases may begin in.
    """
    reach = max(orders) - 1
    parts = F.transform(F.split("text", SENTENCE_BREAK, -1), lambda sentence: normalize_words(sentence))
    ends = (F.col("text") == "") | (F.size("parts") > 1)
    kept = lines.select("book_id", "line_no", "text", parts.alias("parts")).select("book_id", "line_no", "parts", ends.alias("ends"))
    # Every line left ends a sentence or has a word, so phrases reach back over ``reach`` of them at most.
    kept = kept.filter(F.col("ends") | (F.size(F.col("parts")[0]) > 0))
    placed = running_count(kept, ["book_id"], "line_no", F.lit(True), "place", block)
    own, offset = F.floor(F.col("place") / block), F.col("place") % block
    both = F.when(offset >= block - reach, F.array(own, own + 1)).otherwise(F.array(own))
    dealt = placed.select("*", F.explode(both).alias("block")).withColumn("own", F.col("block") == own)
    last = F.element_at("parts", -1)
    dealt = dealt.withColumn("tail", F.slice(last, F.greatest(F.size(last) - reach + 1, F.lit(1)), reach))
    before = Window.partitionBy("book_id", "block").orderBy("place")
    none = F.array().cast("array<string>")
    carried: Column = none
    for back in range(reach, 0, -1):
        tail, ended = (F.lag(c, back).over(before) for c in ("tail", "ends"))
        carried = F.when(tail.isNull(), none).when(ended, tail).otherwise(F.concat(carried, tail))
    rows = dealt.select("own", "parts", carried.alias("carried")).filter("own")
    rows = rows.withColumn("carried", F.slice("carried", F.greatest(F.size("carried") - reach + 1, F.lit(1)), reach))
    first = F.when(F.size(F.col("parts")[0]) > 0, ngrams(F.concat("carried", F.col("parts")[0]), orders, F.size("carried"))).otherwise(F.array())
    others = F.flatten(F.transform(F.slice("parts", 2, F.greatest(F.size("parts") - 1, F.lit(0))), lambda words: ngrams(words, orders)))
    return rows.select(F.inline(F.concat(first, others)))


def count_ngrams(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("n", "ngram").agg(F.count(F.lit(1)).alias("cnt"))


def top_ngrams(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` most frequent n-grams of each order; ties to the n-gram first by code point."""
    ranked = top_k_per_group(counts, ["n"], [F.col("cnt").desc(), F.col("ngram").asc()], k)
    return ranked.select("n", F.col("rnk").cast("int").alias("rnk"), "ngram", "cnt")


def _orders_frame(spark: SparkSession, orders: tuple[int, ...]) -> DataFrame:
    return spark.createDataFrame([(n,) for n in orders], "n int")


# Queries over a folder of tables ------------------------------------------------

def book_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    return paragraphs(read_table(spark, data_dir, "book_lines"))


def book_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentences(book_paragraphs(spark, data_dir))


def ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_ngrams(line_ngrams(read_table(spark, data_dir, "book_lines")))


def top_phrases(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    return top_ngrams(ngram_counts(spark, data_dir), k)


def phrases_of_files(spark: SparkSession, path: str, k: int = TOP_K) -> DataFrame:
    """The most frequent phrases of the text files at ``path``, each of them a book."""
    return top_ngrams(count_ngrams(line_ngrams(read_lines(spark, path))), k)


def distinct_ngrams_per_order(spark: SparkSession, data_dir: str, orders: tuple[int, ...] = ORDERS) -> DataFrame:
    per_order = ngram_counts(spark, data_dir).groupBy("n").agg(
        F.count(F.lit(1)).alias("distinct_ngrams"), F.sum("cnt").alias("total_ngrams")
    )
    return _orders_frame(spark, orders).join(per_order, "n", "left").select(
        "n",
        F.coalesce("distinct_ngrams", F.lit(0)).cast("long").alias("distinct_ngrams"),
        F.coalesce("total_ngrams", F.lit(0)).cast("long").alias("total_ngrams"),
    )


def approx_distinct_ngrams(spark: SparkSession, data_dir: str, orders: tuple[int, ...] = ORDERS) -> DataFrame:
    """Distinct n-grams per order from a HyperLogLog++ sketch: one pass, fixed memory per order."""
    est = ngram_occurrences(book_sentences(spark, data_dir), orders).groupBy("n").agg(
        F.approx_count_distinct("ngram", DISTINCT_RSD).alias("approx_distinct")
    )
    return _orders_frame(spark, orders).join(est, "n", "left").select(
        "n", F.coalesce("approx_distinct", F.lit(0)).cast("long").alias("approx_distinct")
    )


def approx_top_phrases(spark: SparkSession, data_dir: str, k: int = TOP_K, items: int = SKETCH_ITEMS) -> DataFrame:
    """Heavy hitters per order from a mergeable frequent-items sketch of ``items`` counters."""
    sketch = ngram_occurrences(book_sentences(spark, data_dir)).groupBy("n").agg(
        F.expr(f"approx_top_k(ngram, {int(k)}, {int(items)})").alias("top")
    )
    return sketch.select("n", F.inline("top")).select(
        "n", F.col("item").alias("ngram"), F.col("count").cast("long").alias("est_cnt")
    )


# The same results as DuckDB SQL over the book_lines table ------------------------------------

_PARAGRAPHS_CTE = """
lines AS (
  SELECT book_id, line_no, text,
         SUM(CASE WHEN text = '' THEN 1 ELSE 0 END)
           OVER (PARTITION BY book_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS para_key
  FROM book_lines
),
runs AS (
  SELECT book_id, para_key, string_agg(text, chr(13) || chr(10) ORDER BY line_no) AS text
  FROM lines WHERE text <> '' GROUP BY book_id, para_key
),
paragraphs AS (
  SELECT book_id, CAST(ROW_NUMBER() OVER (PARTITION BY book_id ORDER BY para_key) - 1 AS INTEGER) AS para_no, text
  FROM runs
)"""

_SENTENCES_CTE = _PARAGRAPHS_CTE + """,
pieces AS (
  SELECT book_id, para_no, list_filter(string_split(text, '. '), lambda x: x <> '') AS ps FROM paragraphs
),
numbered AS (
  SELECT book_id, para_no, ps, unnest(range(1, len(ps) + 1)) AS i FROM pieces
),
sentences AS (
  SELECT book_id, para_no, CAST(i - 1 AS INTEGER) AS sent_no, regexp_extract_all(lower(ps[i]), '[a-z0-9]+') AS words
  FROM numbered
)"""

_NGRAMS_CTE = _SENTENCES_CTE + """,
orders AS (
  SELECT words, unnest(range(1, 6)) AS n FROM sentences
),
starts AS (
  SELECT words, n, unnest(range(1, len(words) - n + 2)) AS i FROM orders WHERE len(words) >= n
),
ngram_counts AS (
  SELECT CAST(n AS INTEGER) AS n, array_to_string(list_slice(words, i, i + n - 1), ' ') AS ngram, COUNT(*) AS cnt
  FROM starts GROUP BY ALL
)"""

BOOK_PARAGRAPHS_SQL = "WITH " + _PARAGRAPHS_CTE + "\nSELECT book_id, para_no, text FROM paragraphs"
BOOK_SENTENCES_SQL = "WITH " + _SENTENCES_CTE + "\nSELECT book_id, para_no, sent_no, words FROM sentences"
NGRAM_COUNTS_SQL = "WITH " + _NGRAMS_CTE + "\nSELECT n, ngram, cnt FROM ngram_counts"
TOP_PHRASES_SQL = "WITH " + _NGRAMS_CTE + """
SELECT n, rnk, ngram, cnt FROM (
  SELECT n, CAST(ROW_NUMBER() OVER (PARTITION BY n ORDER BY cnt DESC, ngram) AS INTEGER) AS rnk, ngram, cnt FROM ngram_counts
) WHERE rnk <= 5"""
DISTINCT_NGRAMS_PER_ORDER_SQL = "WITH " + _NGRAMS_CTE + """
SELECT CAST(o.n AS INTEGER) AS n, COALESCE(COUNT(c.ngram), 0) AS distinct_ngrams, CAST(COALESCE(SUM(c.cnt), 0) AS BIGINT) AS total_ngrams
FROM range(1, 6) o(n) LEFT JOIN ngram_counts c ON c.n = o.n GROUP BY o.n"""
