"""Training data sampling and fold assignment for classifiers."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.llm.texts import plain_text
from wardledger.storage.scratch import materialize


def assign_fold(id_col: str, n_folds: int) -> Column:
    """Return the CRC-32 of the id string modulo ``n_folds``, which other tools can reproduce. Null ids give null."""
    return F.crc32(F.col(id_col).cast("string")) % n_folds


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, sample_size: int, id_col: str, text_col: str
) -> DataFrame:
    """Sample at most ``sample_size`` documents by id hash, returning ``draw`` (the hash), ``text`` and ``label``.

    ``labels`` has the id and a ``label`` of 0 or 1. Null ids, other label values and ids with conflicting labels are
    excluded. Duplicate ids count once. Only ids are joined before sampling, so unsampled text is never shuffled.
    """
    valid_labels = labels.select(
        F.col(id_col).alias("id"), F.col("label").cast("int")
    ).filter("label IN (0, 1)")
    label_ranges = valid_labels.groupBy("id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    eligible_df = label_ranges.filter("label = highest").join(
        texts.select("id").distinct(), "id"
    )
    sample_df = materialize(
        eligible_df.select("id", "label", F.xxhash64("id").alias("draw"))
        .orderBy("draw")
        .limit(sample_size)
    )
    return (
        texts.join(F.broadcast(sample_df), "id")
        .groupBy("draw", "label")
        .agg(F.min(plain_text("text")).alias("text"))
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))
