"""Text records: paragraphs rebuilt from book lines, and delimited text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.scan import DEFAULT_BLOCK

# Lines of a paragraph are joined by the record separator of the source files.
LINE_BREAK = "\r\n"


def paragraph_keys(lines: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Non-empty lines (book_id, line_no, text) with para_key and para_no.

    para_key counts the empty lines before a line, so the lines of one paragraph
    share it; para_no counts the paragraph starts (non-empty lines after an empty
    line or at the start of the book) up to the line, minus one.  Both are running
    counts within a book, computed in one blocked pass: windows over fixed blocks
    of line numbers, plus the totals of earlier blocks, with each block's first and
    last line carried across block edges.  No book is ever one task.
    """
    blk = F.floor(F.col("line_no") / F.lit(block))
    d = lines.select("book_id", "line_no", "text", blk.alias("blk"), (F.col("text") == F.lit("")).cast("int").alias("e"))
    inside = Window.partitionBy("book_id", "blk").orderBy("line_no")
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    d = (
        d.withColumn("prev_e", F.lag("e").over(inside))
        .withColumn("e_before", F.coalesce(F.sum("e").over(before), F.lit(0)))
        .withColumn("s", F.when(F.col("prev_e").isNotNull() & (F.col("e") == 0) & (F.col("prev_e") == 1), 1).otherwise(0))
        .withColumn("s_before", F.coalesce(F.sum("s").over(before), F.lit(0)))
    )
    totals = d.groupBy("book_id", "blk").agg(
        F.sum("e").alias("t_e"),
        F.sum("s").alias("t_s"),
        F.min_by("e", "line_no").alias("first_e"),
        F.max_by("e", "line_no").alias("last_e"),
    )
    blocks = Window.partitionBy("book_id").orderBy("blk")
    earlier = blocks.rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        totals.withColumn("first_s", ((F.col("first_e") == 0) & F.coalesce(F.lag("last_e").over(blocks) == 1, F.lit(True))).cast("int"))
        .withColumn("all_s", F.col("t_s") + F.col("first_s"))
        .withColumn("off_e", F.coalesce(F.sum("t_e").over(earlier), F.lit(0)))
        .withColumn("off_s", F.coalesce(F.sum("all_s").over(earlier), F.lit(0)))
        .select("book_id", "blk", "first_s", "off_e", "off_s")
    )
    first_row = F.col("prev_e").isNull()
    own_start = F.when(first_row, F.col("first_s")).otherwise(F.col("s"))
    starts_through = F.col("off_s") + F.when(first_row, F.lit(0)).otherwise(F.col("first_s")) + F.col("s_before") + own_start
    return (
        d.join(totals, ["book_id", "blk"])
        .filter(F.col("e") == 0)
        .select(
            "book_id",
            "line_no",
            "text",
            (F.col("off_e") + F.col("e_before")).cast("long").alias("para_key"),
            (starts_through - 1).cast("int").alias("para_no"),
        )
    )


def paragraphs(lines: DataFrame) -> DataFrame:
    """Paragraphs of ``lines`` (book_id, line_no, text): maximal runs of non-empty lines.

    A line of blanks is not empty and stays in its paragraph.  Returns book_id,
    para_no (0, 1, ... within the book) and text (lines joined by CRLF).
    """
    keyed = paragraph_keys(lines)
    return (
        keyed.groupBy("book_id", "para_key", "para_no")
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("_lines"))
        .select(
            "book_id",
            "para_no",
            F.array_join(F.transform("_lines", lambda x: x["text"]), LINE_BREAK).alias("text"),
        )
    )


def read_lines(spark: SparkSession, path: str, line_break: str = LINE_BREAK) -> DataFrame:
    """The lines of the text files at ``path``: book_id (the file's path), line_no and text.

    ``line_no`` grows along the file without being consecutive.  Large files are read by
    several tasks; a line's number is that of the byte its task starts from, plus the
    lines that the task has read before.
    """
    rows = spark.read.option("lineSep", line_break).option("recursiveFileLookup", "true").text(path)
    rows = rows.select(F.col("_metadata.file_path").alias("book_id"), F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("id"), F.col("value").alias("text"))
    firsts = rows.groupBy("book_id", "start").agg(F.min("id").alias("first"))  # one row a task and file
    return rows.join(firsts, ["book_id", "start"]).select("book_id", (F.col("start") + F.col("id") - F.col("first")).alias("line_no"), "text")


def read_records(spark: SparkSession, path: str, delimiter: str = LINE_BREAK + LINE_BREAK) -> DataFrame:
    """One row (value) per record of the text files at ``path``, records ending at ``delimiter``."""
    return spark.read.option("lineSep", delimiter).text(path)


def read_manifest(spark: SparkSession, manifest_path: str, folder: str | None = None) -> DataFrame:
    """The lines (line_id, value) of every file named in a manifest file, one path per line.

    Paths lose surrounding blanks, tabs and line breaks, and are relative to ``folder``
    if given.  A path listed twice is read once, and a file that doesn't exist counts as
    empty.  The list of paths (not their lines) is held by the driver to plan the scan, so
    other files aren't opened.  ``line_id`` is unique, but not the same in every run.
    """
    from tessera.sources.posts import clean_path

    listed = spark.read.text(manifest_path).select(clean_path(F.col("value")).alias("path")).distinct()
    paths = sorted(f"{folder.rstrip('/')}/{r.path}" if folder else r.path for r in listed.collect() if r.path)
    found = [p for p in paths if _exists(spark, p)]
    lines = spark.read.text(found) if found else spark.createDataFrame([], "value string")
    return lines.select(F.monotonically_increasing_id().alias("line_id"), "value")


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file at ``path`` in whatever store it names."""
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    return file.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(file)
