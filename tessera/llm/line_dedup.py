"""Drop lines that many documents share.

How many documents hold each line is kept in levelled sorted runs of line hashes:
a batch of documents adds one run, from which a merge anti join leaves out the lines
already known to be common, and full levels are compacted into one run of the next.
Everything is DataFrame work, and only line hashes are shuffled.  The common lines go to every
task as one table of hashes, so the texts stay where they are.  Only if there are too many
common lines for that, a join brings them back to their texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.columns import fresh
from tessera.session import run_dir
from tessera.sources.tables import read_table

MIN_DOCUMENTS = 10
MIN_CHARACTERS = 1
BATCHES = 4
RUNS_PER_LEVEL = 3
#: So many common lines, of 12 bytes each, are sent to every task.
SENT_LINES = 500_000
_SLOT_LINES = 4
SPACES = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_RUN = T.StructType([T.StructField("line_hash", T.LongType()), T.StructField("n_docs", T.LongType())])


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z in lower case."""
    bare = F.btrim(line, F.lit(SPACES))
    plain = F.char_length(bare) == F.octet_length(bare)  # ASCII only, where lower() is the same and faster
    return F.when(plain, F.lower(bare)).otherwise(F.translate(bare, _UPPER, _LOWER))


def _hashes(text: Column, min_characters: int) -> Column:
    """A hash per line; null for lines too short to count."""
    return F.transform(lines_of(text), lambda line: F.when(F.char_length(F.btrim(line, F.lit(SPACES))) >= min_characters, F.xxhash64(line_key(line))))


class LineRuns:
    """Levelled sorted runs of (line hash, number of documents) under ``path``.

    ``path`` must be a new folder that all executors share.  Each run is written once
    and never changed, so a lost executor costs only its running tasks.
    """

    def __init__(self, spark: SparkSession, path: str, min_documents: int = MIN_DOCUMENTS, runs_per_level: int = RUNS_PER_LEVEL):
        self.spark, self.path, self.min_documents, self.runs_per_level = spark, path, min_documents, runs_per_level
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def _write(self, counts: DataFrame) -> str:
        path, self.written = f"{self.path}/run-{self.written:05d}", self.written + 1
        counts.repartition("line_hash").sortWithinPartitions("line_hash").write.parquet(path)
        return path

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(_RUN).parquet(*paths) if paths else self.spark.createDataFrame([], _RUN)

    def _merged(self, paths: list[str]) -> DataFrame:
        return self._read(paths).groupBy("line_hash").agg(F.sum("n_docs").alias("n_docs"))

    def common(self) -> DataFrame:
        """Hashes of the lines held by at least ``min_documents`` documents so far."""
        return self._merged([p for level in self.levels for p in level]).filter(F.col("n_docs") >= self.min_documents).select("line_hash")

    def add(self, line_hashes: DataFrame) -> None:
        """Count a batch with one row per document and line (column ``line_hash``)."""
        counts = line_hashes.groupBy("line_hash").agg(F.count(F.lit(1)).alias("n_docs"))
        known = [p for level in self.levels for p in level]
        self.levels[0].append(self._write(counts.join(self.common(), "line_hash", "left_anti") if known else counts))
        for at, level in enumerate(self.levels):
            if len(level) >= self.runs_per_level:
                if at + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[at + 1].append(self._write(self._merged(level)))
                self.levels[at] = []


def _slots(common: DataFrame, n: int) -> DataFrame:
    """One row with all hashes of ``common``, in an array of small arrays: hash h lies in slot h mod ``size(slots)``."""
    slots = n // _SLOT_LINES + 1
    filled = common.groupBy(F.pmod("line_hash", F.lit(slots)).alias("id")).agg(F.collect_list("line_hash").alias("hashes"))
    every = common.sparkSession.range(slots).join(filled, "id", "left").select(F.struct("id", F.coalesce("hashes", F.array().cast("array<bigint>")).alias("hashes")).alias("slot"))
    return every.agg(F.transform(F.array_sort(F.collect_list("slot")), lambda s: s["hashes"]).alias("slots"))


def drop_common_lines(
    docs: DataFrame, text: str = "text", min_documents: int = MIN_DOCUMENTS, min_characters: int = MIN_CHARACTERS,
    batches: int = BATCHES, n_lines: str | None = None, n_dropped: str | None = None, sent_lines: int = SENT_LINES,
) -> DataFrame:
    """Remove every line whose key at least ``min_documents`` rows of ``docs`` hold.

    Keys ignore white space at both ends and the case of A-Z; keys shorter than
    ``min_characters`` stay.  The other lines are joined by line breaks; a null text
    becomes an empty one, as does a text that loses all its lines.  All rows and
    columns stay.  ``n_lines`` and ``n_dropped`` name columns for the number of
    lines before and dropped.  More common lines than ``sent_lines`` are joined instead of sent.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "line-runs")
    key, key2, drop = fresh(docs, "_text_key"), fresh(docs, "_text_key2"), fresh(docs, "_drop")
    keys = [F.xxhash64(text).alias(key), F.xxhash64(F.lit(1), F.col(text)).alias(key2)]
    # Rows are told apart by their text alone: equal texts lose the same lines.
    hashes = F.array_compact(F.array_distinct(_hashes(F.col(text), min_characters)))
    batch = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(batches)).cast("int")
    docs.select(batch.alias("batch"), *keys, hashes.alias("hashes")).write.partitionBy("batch").parquet(f"{path}/batches")
    staged = spark.read.schema(f"{key} bigint, {key2} bigint, hashes array<bigint>, batch int").parquet(f"{path}/batches")
    runs = LineRuns(spark, f"{path}/runs", min_documents)
    for n in range(batches):
        runs.add(staged.filter(F.col("batch") == n).select(F.explode("hashes").alias("line_hash")))
    runs.common().write.parquet(f"{path}/common")
    common = spark.read.schema("line_hash bigint").parquet(f"{path}/common")
    n_common = common.count()
    if n_common <= sent_lines:
        marked = docs.crossJoin(F.broadcast(_slots(common, n_common).withColumnRenamed("slots", drop)))  # one row of bounded size
        own = lambda h: F.get(F.col(drop), F.pmod(h, F.size(drop)).cast("int"))
    else:
        lines = staged.select(key, key2, F.explode("hashes").alias("line_hash"))
        found = lines.join(common, "line_hash").groupBy(key, key2).agg(F.collect_set("line_hash").alias(drop))
        marked = docs.select("*", *keys).join(found, [key, key2], "left")
        own = lambda h: F.col(drop)
    lines, kept = lines_of(F.col(text)), fresh(marked, "_kept")

    def stays(line: Column) -> Column:
        return F.exists(F.array(F.xxhash64(line_key(line))), lambda h: ~F.coalesce(F.array_contains(own(h), h), F.lit(False)))  # hashes the line once

    new = {text: F.when(F.size(kept) == F.size(lines), F.coalesce(text, F.lit(""))).otherwise(F.array_join(kept, "\n"))}
    new |= {n_lines: F.size(lines).cast("long")} if n_lines else {}
    new |= {n_dropped: (F.size(lines) - F.size(kept)).cast("long")} if n_dropped else {}
    return marked.withColumn(kept, F.filter(lines, stays)).withColumns(new).drop(key, key2, drop, kept)


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of lines, how many of them ten or more documents share, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    out = drop_common_lines(docs, n_lines="n_lines", n_dropped="n_dropped")
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
