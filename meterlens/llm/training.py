"""Shared training utilities for the text classifiers."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, xxhash64


def is_held_out() -> Column:
    """Flag a 20% holdout set by `doc_id` hash, whose labels are excluded from training. Null ids are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def clean_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one binary `label` per `doc_id`: the maximum of `label_col`, ignoring null ids and non-binary values."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col(label_col).isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(
        F.max(label_col).cast("int").alias("label")
    )


def deterministic_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows in hash order. The result is reproducible regardless of partitioning."""
    return df.orderBy(xxhash64(*df.columns)).limit(max_rows)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
