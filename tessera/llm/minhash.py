"""Near-duplicate documents by the similarity of their word shingles.

Candidates come from a Hamming join of MinHash signatures, each symbol of which keeps 16 bits of
the least shingle hash under one function.  A signature is split into chunks.  By the pigeonhole
principle, two signatures that differ in fewer than twice as many symbols as there are chunks
have a chunk that differs in one symbol at most.  So every chunk is stored once for each symbol
left out, and such pairs meet in a bucket.

Full shingle sets decide which candidates are linked.  Listing all pairs of a bucket would grow
with the square of its size, so members are first compared with the bucket's smallest one.
Most buckets are settled by that: their members are linked, or were two.  The sets of all others
are compared in blocks of bounded size, which pass on one link between two groups instead of
all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.text_udf import apply_to_texts
from tessera.llm.words import SPACES, Words, mix, sequence_hashes, word_blocks
from tessera.session import run_dir
from tessera.sources.tables import read_table

SHINGLE_WORDS = 4
#: Least share of two sets' shingles that both have, in hundredths.
SIMILARITY_PERCENT = 80
CHUNKS, CHUNK_SYMBOLS = 14, 5
#: Shingles whose sets are compared in one task, or two such blocks.
BLOCK_SHINGLES = 1 << 20
_FACTORS = np.random.Generator(np.random.PCG64(11)).integers(0, 1 << 63, CHUNKS * CHUNK_SYMBOLS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ROWS = 2048


def _shingles(words: Words, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for start, end in zip(words.cuts[:-1].tolist(), words.cuts[1:].tolist()):
        n = min(size, end - start)
        yield np.unique(sequence_hashes(words.hashes[start:end], n, np.arange(end - start - n + 1))) if n else np.zeros(0, np.uint64)


def _set_keys(shingles: np.ndarray) -> list[int]:
    """128 bits that tell sets apart."""
    return [int(np.add.reduce(h, dtype=np.uint64).view(np.int64)) for h in (shingles, mix(shingles ^ _FACTORS[0]))]


def _signature(shingles: np.ndarray) -> bytes:
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), _ROWS):
        np.minimum(least, (shingles[at : at + _ROWS, None] * _FACTORS).min(axis=0), out=least)
    return (mix(least) >> np.uint64(48)).astype("<u2").tobytes()


def _described(text: Column | str, size: int, signatures: bool) -> Column:
    """Struct of a text's number of shingles, its set's two keys, and the signature or the set itself."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            n, keys, out = [], [], []
            for words in word_blocks(texts, SPACES, True):
                for shingles in _shingles(words, size):
                    n.append(len(shingles))
                    keys.append(_set_keys(shingles))
                    out.append(_signature(shingles) if signatures else shingles.view(np.int64))
            keys = np.array(keys, np.int64).reshape(-1, 2).T
            kind = pa.binary() if signatures else pa.list_(pa.int64())
            yield pa.StructArray.from_arrays([pa.array(n, pa.int64()), *map(pa.array, keys), pa.array(out, kind)], names=["n", "key1", "key2", "of"])

    return apply_to_texts(run, f"n bigint, key1 bigint, key2 bigint, of {'binary' if signatures else 'array<bigint>'}", text)


def _chunk_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each signature, a key for every chunk with one of its symbols left out."""
    for batch in batches:
        symbols = np.frombuffer(b"".join(batch["signature"].to_pylist()), "<u2").reshape(-1, CHUNKS, CHUNK_SYMBOLS).astype(np.uint64)
        nodes = batch["node"].to_numpy()
        for chunk in range(CHUNKS):
            for left_out in range(CHUNK_SYMBOLS):
                key = np.full(len(nodes), chunk * CHUNK_SYMBOLS + left_out, np.uint64)
                for at in range(CHUNK_SYMBOLS):
                    if at != left_out:
                        key = mix(key * _FACTORS[0] + symbols[:, chunk, at])
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(nodes)], names=["bucket", "node"])


def _compare(block: pa.Table) -> pa.Table:
    """Links (a, b) between sets of different groups: for each set, one to every group that has any.

    Of two blocks, only the sets of one are compared with those of the other.
    """
    nodes, groups, sides = (block[c].to_numpy() for c in ("node", "group", "side"))
    sets = block["shingles"].combine_chunks()
    sizes = np.diff(sets.offsets.to_numpy())
    shingles, owners = sets.flatten().to_numpy(), np.repeat(np.arange(len(nodes)), sizes)
    order = np.argsort(shingles, kind="stable")
    ordered, owners = shingles[order], owners[order]
    names, members = np.unique(groups, return_counts=True)
    links, ends = [], np.cumsum(sizes)
    two = sides.min() != sides.max()
    # Sets of the largest group needn't look for links: those of others find them.
    for at in np.flatnonzero(groups != names[np.argmax(members)]).tolist():
        own = shingles[ends[at] - sizes[at] : ends[at]]
        first, last = np.searchsorted(ordered, own), np.searchsorted(ordered, own, "right")
        n = last - first
        found = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        both = np.bincount(owners[found], minlength=len(nodes))
        near = (100 * both >= SIMILARITY_PERCENT * (sizes + sizes[at] - both)) & (groups != groups[at])
        if two:
            near &= sides != sides[at]
        near = np.flatnonzero(near)
        near = near[np.unique(groups[near], return_index=True)[1]]
        links += [(nodes[at], nodes[other]) for other in near.tolist()]
    return pa.table([pa.array(c) for c in np.array(links, np.int64).reshape(-1, 2).T], names=["a", "b"])


def _grouped(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` with column ``group``: the smallest node that links lead to, or the node itself."""
    roots = connected_components(links).withColumnRenamed("root", "group")
    return nodes.join(roots, "node", "left").withColumn("group", F.coalesce("group", "node"))


def _links(sets: DataFrame, docs: DataFrame, text: str, doc_id: str, size: int, path: str) -> DataFrame:
    """Links (a, b) that join exactly the similar sets, directly or through others.

    ``sets`` has a row for each distinct set: ``node``, its keys and signature, and the id of a document.
    """
    spark = sets.sparkSession

    def stored(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    # Signatures take little room, but each is about to become many rows: deal them to all tasks.
    dealt = sets.select("node", "signature").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "node")
    in_bucket = Window.partitionBy("bucket")
    members = dealt.mapInArrow(_chunk_keys, "bucket bigint, node bigint").select("*", F.min("node").over(in_bucket).alias("first"), F.count("node").over(in_bucket).alias("members"))
    members = stored("buckets", members.filter("members > 1"))
    wanted = sets.join(members.select("node").distinct(), "node", "left_semi").select("node", "key1", "key2", "doc_id")
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(wanted.select("doc_id").distinct(), F.expr("id <=> doc_id"), "left_semi")
    full = texts.select(_described("text", size, False).alias("s")).select("s.*").join(wanted, ["key1", "key2"]).dropDuplicates(["node"])
    full = stored("sets", full.select("node", "n", F.col("of").alias("shingles")))

    # A first set with very many partners makes a skewed join, which Spark splits at run time.
    pairs = members.filter("node <> first").select("first", "node").distinct()
    pairs = pairs.join(full, "node").join(full.select(F.col("node").alias("first"), F.col("n").alias("n2"), F.col("shingles").alias("shingles2")), "first")
    both = F.size(F.array_intersect("shingles", "shingles2"))
    links = stored("links", pairs.filter(100 * both >= SIMILARITY_PERCENT * (F.col("n") + F.col("n2") - both)).select(F.col("node").alias("a"), F.col("first").alias("b")))

    groups = stored("groups", _grouped(full.select("node"), links))
    open_ = members.filter("members > 2").join(groups, "node").groupBy("bucket").agg(F.min("group").alias("g1"), F.max("group").alias("g2")).filter("g1 < g2")
    near = members.join(open_, "bucket", "left_semi").select(F.col("node").alias("a"), F.col("first").alias("b"))
    clusters = connected_components(near).withColumnRenamed("root", "cluster")
    rows = stored("open", clusters.join(groups, "node").join(full, "node"))
    blocks = rows.groupBy("cluster").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    side = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    # Every two blocks of a cluster meet in one task.
    rows = rows.join(blocks, "cluster").withColumn("side", side).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.select("cluster", F.least("side", "other").alias("x"), F.greatest("side", "other").alias("y"), "side", "node", "group", "shingles")
    return links.union(rows.groupBy("cluster", "x", "y").applyInArrow(_compare, "a bigint, b bigint"))


def group_similar(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` (distinct ones) and ``component_id``,
    the smallest id that can be reached over links between similar sets of shingles.

    Words are runs without ASCII white space, A-Z in lower case.  A text of fewer words is one
    shingle.  A text without words, or a null one, has none and is linked with nothing: its
    ``component_id`` is its own id.  Equal sets always belong together.  Rows with a null id
    stay; a component of only null ids has a null ``component_id``.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "minhash")
    prints = docs.select(F.col(doc_id).alias("doc_id"), _described(text, shingle_words, True).alias("s"))
    prints.select("doc_id", "s.*").write.parquet(f"{path}/signatures")
    prints = spark.read.parquet(f"{path}/signatures")
    sets = prints.filter("n > 0").groupBy("key1", "key2").agg(F.min("doc_id").alias("doc_id"), F.first("of").alias("signature"))
    sets.withColumn("node", F.monotonically_increasing_id()).write.parquet(f"{path}/distinct")
    sets = spark.read.parquet(f"{path}/distinct")
    found = _grouped(sets.select("key1", "key2", "doc_id", "node"), _links(sets, docs, text, doc_id, shingle_words, path))
    ids = found.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    found = found.join(ids, "group").select("key1", "key2", F.lit(True).alias("linked"), "component_id")
    component = F.when(F.col("linked"), F.col("component_id")).otherwise(F.col("doc_id"))
    rows = prints.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("key1")).alias("key1"), "key2")
    return rows.join(found, ["key1", "key2"], "left").select("doc_id", "n_shingles", component.alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of similar ones, and whether it is the one to keep."""
    found = group_similar(read_table(spark, data_dir, "documents"))
    return found.withColumn("kept", F.expr("doc_id <=> component_id"))
