"""How far the sources of each language differ in their words.

Arrow kernels count terms inside the tasks that read the texts: texts are lower-cased and
split, terms are numbered, and a hash grouping adds them up by language and source.  Spark
merges these partial counts by term.  The kept terms are then dealt into shards of bounded
size, each a matrix of sources by terms, and the shards' sums add up to the divergences.

All shares are whole billionths, so results don't depend on how rows are dealt.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.text_udf import limit_batches
from tessera.session import run_dir
from tessera.sources.tables import read_table

#: A term is kept if so many documents of its language hold it.
MIN_DOCUMENTS = 30
#: Occurrences added to each term's count.
SMOOTHING = 5
TOP_TERMS = 50
#: Between terms: every ASCII character that isn't a letter.
NO_TERM = "[\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
#: Cells (terms times sources) of a shard's matrix.
SHARD_CELLS = 1 << 20
#: Partial counts that a task adds up before it passes them on.
HELD_ROWS = 400_000
_COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])


def _count_batch(batch: pa.RecordBatch) -> pa.Table:
    """Occurrences and documents of each term by language and source; a source's row with an
    empty term stands for the source itself, so that one without terms isn't forgotten."""
    text, lang, source = (pc.fill_null(batch.column(i), "") for i in range(3))
    parts = pc.split_pattern_regex(pc.ascii_lower(text), NO_TERM)
    docs, terms = pc.list_parent_indices(parts), pc.list_flatten(parts)
    filled = pc.greater(pc.binary_length(terms), 0)
    terms = terms.filter(filled).dictionary_encode()
    groups = pa.table({"lang": lang, "source": source, "doc": np.arange(len(text))})
    names = groups.group_by(["lang", "source"], use_threads=False).aggregate([("doc", "min")])
    group = groups.join(names.append_column("group", pa.array(np.arange(len(names)))), ["lang", "source"], use_threads=False).sort_by("doc")["group"]
    found = pa.table({"doc": docs.filter(filled), "term": terms.indices}).group_by(["doc", "term"], use_threads=False).aggregate([([], "count_all")])
    found = found.append_column("group", group.take(found["doc"]))
    found = found.group_by(["group", "term"], use_threads=False).aggregate([("count_all", "sum"), ("count_all", "count")])
    of, none = found["group"], pa.array(np.zeros(len(names), np.int64))
    rows = [names["lang"].take(of), names["source"].take(of), pa.chunked_array([terms.dictionary]).take(found["term"]), found["count_all_sum"], found["count_all_count"]]
    marks = pa.table([names["lang"], names["source"], pa.array([""] * len(names)), none, none], schema=_COUNTS)
    return pa.concat_tables([pa.table(rows, schema=_COUNTS), marks])


def _add_up(tables: list[pa.Table]) -> pa.Table:
    both = pa.concat_tables(tables).group_by(["lang", "source", "term"], use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
    return both.rename_columns({"n_sum": "n", "docs_sum": "docs"}).select(_COUNTS.names)


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.Table] = []
    for batch in batches:
        held.append(_count_batch(batch))
        if sum(map(len, held)) > HELD_ROWS:
            held = [_add_up(held)]
            if len(held[0]) > HELD_ROWS // 2:  # mostly new terms: no use in waiting
                yield from held.pop().to_batches()
    if held:
        yield from _add_up(held).to_batches()


def term_counts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Occurrences ``n`` of each kept term by language and source (``lang``, ``source``, ``term``).

    A term is kept in a language if at least ``min_documents`` of its rows hold it; ``first`` marks
    one row of each.  Each source has a row with an empty term besides.  Null values count as
    empty ones.
    """
    limit_batches(docs.sparkSession)
    columns = [F.col(c).cast("string").alias(n) for c, n in ((text, "text"), (lang, "lang"), (source, "source"))]
    partial = docs.select(*columns).mapInArrow(_partial_counts, "lang string, source string, term string, n bigint, docs bigint")
    # Dealt by term, so that one shuffle serves both the sums and the number of documents.
    counts = partial.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    of_term = Window.partitionBy("lang", "term")
    counts = counts.withColumn("all_docs", F.sum("docs").over(of_term)).filter((F.col("all_docs") >= min_documents) | (F.col("term") == ""))
    first = (F.col("source") == F.min("source").over(of_term)) & (F.col("term") != "")
    return counts.select("lang", "source", "term", "n", first.alias("first"))


def _share(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * n / total), by long division: the product itself may not fit."""
    share = np.zeros(np.broadcast(n, total).shape, np.int64)
    for _ in range(3):
        n = n * 1000
        share = share * 1000 + n // total
        n = n % total
    return share + 1


def _compare(counts: pa.Table, sources: pa.Table) -> pa.Table:
    """A shard's part of the distances between sources, and its candidates for the sources' top terms."""
    lang = sources["lang"][0].as_py()
    names = sources["source"].combine_chunks()
    terms = counts["term"].combine_chunks().dictionary_encode()
    n = np.zeros((len(names), len(terms.dictionary)), np.int64)
    n[pc.index_in(counts["source"], names).to_numpy(), terms.indices.to_numpy()] = counts["n"].to_numpy()
    share = _share(n + SMOOTHING, sources["total"].to_numpy()[:, None])
    all_ = _share(n.sum(axis=0) + SMOOTHING, sources["all_total"].to_numpy()[:1])
    tables = []

    def add(part: str, at: int, items: pa.Array, values: np.ndarray) -> None:
        same = [pa.repeat(pa.scalar(v, pa.string()), len(items)) for v in (lang, names[at].as_py(), part)]
        tables.append(pa.table([*same, items, pa.array(values, pa.int64())], names=["lang", "source", "part", "item", "value"]))

    for at in range(len(names)):
        others = np.delete(np.arange(len(names)), at)
        add("pair", at, names.take(pa.array(others)), np.abs(share - share[at]).sum(axis=1)[others])
        excess = share[at] - all_
        above = np.flatnonzero((n[at] > 0) & (excess > 0))
        if len(above) > TOP_TERMS:  # ties with the last one stay
            above = above[excess[above] >= np.partition(excess[above], -TOP_TERMS)[-TOP_TERMS]]
        add("term", at, terms.dictionary.take(pa.array(above)), excess[above])
    return pa.concat_tables(tables)


def divergences(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", min_documents: int = MIN_DOCUMENTS, shard_cells: int = SHARD_CELLS) -> DataFrame:
    """How the word use of each source differs from that of its language's other sources.

    A term's share is that of a source's kept terms, in billionths, after adding SMOOTHING to
    every count.  One row per ``lang``, ``source`` and ``rank`` of two parts: ``pair`` lists every
    other source of the language (``item``) by the sum of differences between their shares;
    ``term`` lists the TOP_TERMS terms whose share is furthest above the language's.  Ties go to
    the item first by its bytes.  Null texts, languages and sources count as empty ones; a source
    alone in its language has no pairs; an empty table gives no rows.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "divergence")
    term_counts(docs, text, lang, source, min_documents).write.parquet(path)
    kept, cut = spark.read.parquet(path), spark.read.parquet(path)
    sources = kept.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    langs = kept.groupBy("lang").agg(F.sum("n").alias("all_n"), F.sum(F.col("first").cast("long")).alias("terms"), F.count(F.when(F.col("term") == "", 1)).alias("sources"))
    cells = langs.agg(F.max(F.col("terms") * F.col("sources"))).first()[0] or 0
    shards = -(-cells // shard_cells) or 1
    smooth = SMOOTHING * F.col("terms")
    totals = sources.join(langs, "lang").select("lang", "source", (F.col("n") + smooth).alias("total"), (F.col("all_n") + smooth).alias("all_total"))
    totals = totals.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    cut = cut.filter("term <> ''").select("lang", F.pmod(F.xxhash64("term"), F.lit(shards)).cast("int").alias("shard"), "source", "term", "n")
    keys = ["lang", "shard"]
    found = cut.groupBy(*keys).cogroup(totals.groupBy(*keys)).applyInArrow(_compare, "lang string, source string, part string, item string, value bigint")
    whole = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return whole.withColumn("rank", rank).filter((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of every language, and each source's most typical terms."""
    return divergences(read_table(spark, data_dir, "documents"))
