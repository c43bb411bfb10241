"""Session defaults and the shared working folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tessera") -> SparkSession:
    """A session with the settings the jobs assume: UTC clock, adaptive execution, no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        value = spark.sparkContext.getCheckpointDir()
    except Exception:
        value = None
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir``.  Only a local-mode session without
    that setting gets a fresh temporary folder of its own, which is then recorded
    as the session's checkpoint folder; a cluster session without it is an error,
    because executors cannot share a machine-local folder.
    """
    value = _configured_checkpoint_dir(spark)
    if value:
        return value.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-"))
    return _configured_checkpoint_dir(spark).rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """The path of a new folder, unique to this run of ``job``, under the shared folder; Spark creates it on writing."""
    return f"{shared_dir(spark)}/tessera/{job}/{uuid.uuid4().hex}"
