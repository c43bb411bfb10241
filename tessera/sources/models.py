"""Storing fitted models and statistics for later jobs."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, RandomForestClassificationModel
from pyspark.sql import SparkSession

MODEL_KINDS = {"gbt": GBTClassificationModel, "forest": RandomForestClassificationModel}


def save_model(model, path: str) -> None:
    """Write a fitted tree-ensemble model, replacing an earlier copy at ``path``."""
    model.write().overwrite().save(path)


def load_model(spark: SparkSession, path: str, kind: str):
    """Load a stored model of ``kind`` ('gbt' or 'forest') without refitting."""
    return MODEL_KINDS[kind].read().session(spark).load(path)
