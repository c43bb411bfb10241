"""Arrow functions over columns of texts, and files that they share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

BATCH_BYTES = 8 << 20
_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batches(spark: SparkSession) -> None:
    """Lower the session's limit for an Arrow batch to a few megabytes, as texts can be long."""
    if int(spark.conf.get(_LIMIT).rstrip("bB")) > BATCH_BYTES:
        spark.conf.set(_LIMIT, str(BATCH_BYTES))


def apply_to_texts(run: Callable, kind: str, *columns: Column | str) -> Column:
    """The column that ``run``, an iterator function over Arrow arrays, makes of type ``kind``.

    Spark evaluates the column once a row, even where it is used twice.
    """
    limit_batches(SparkSession.active())
    return arrow_udf(run, kind).asNondeterministic()(*columns)


def mounted(path: str) -> str:
    """The shared folder as a path that files can be mapped from."""
    local = path.removeprefix("file://").removeprefix("file:")
    if "://" in local:
        raise ValueError(f"{path} is not mounted as a folder; its files can't be mapped into memory")
    return local
