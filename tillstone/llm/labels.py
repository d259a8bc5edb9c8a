"""Training labels and the held-out evaluation split for classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

_FOLDS = 5


def is_held_out() -> Column:
    """Flag a deterministic 20% of documents by CRC-32 of `doc_id`. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % _FOLDS).eqNullSafe(0)


def training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one binary `label` per training `doc_id`, dropping ids with conflicting labels."""
    label = col(label_col).cast("int")
    return (
        labels.filter(col("doc_id").isNotNull() & ~is_held_out() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter(col("label") == col("highest"))
        .drop("highest")
    )
