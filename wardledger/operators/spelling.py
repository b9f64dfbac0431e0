"""Typo correction that uses the most frequent spellings in the data instead of a dictionary."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardledger.operators.joins import join_splitting_hot_keys
from wardledger.storage.scratch import materialize

# Minimum frequency ratio for a correction. Similar spellings that are both common are treated as distinct names.
TYPO_FREQUENCY_RATIO = 8


def correct_typos(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each value with its column's most frequent spelling within one typo, if that is far more frequent."""
    corrections = materialize(
        _build_spelling_corrections(
            df.unpivot([], list(columns), "column", "text").dropna()
        )
    )
    corrected = df
    for column in columns:
        column_corrections = corrections.filter(F.col("column") == column).select(
            F.col("text").alias(column), "usual"
        )
        joined = join_splitting_hot_keys(
            corrected, column_corrections, [column], "left"
        )
        corrected = joined.withColumn(column, F.coalesce("usual", column)).select(
            df.columns
        )
    return corrected


def hash_deletion_variants(text: Column) -> Column:
    """Hash a string and each of its single-character deletions. Strings that share a hash are within one typo."""
    positions = F.sequence(F.lit(1), F.length(text) + 1)
    return F.transform(
        positions, lambda pos: F.xxhash64(F.overlay(text, F.lit(""), pos, 1))
    )


def _build_spelling_corrections(texts: DataFrame) -> DataFrame:
    """Map each likely typo to its canonical spelling, ``usual``.

    Only distinct strings are grouped by deletion variant, so alphabet size and string length bound each window.
    """
    # Leave-one-out count: a row is not evidence for its own spelling.
    text = F.col("text")
    other_occurrences = F.col("count") - 1
    most_frequent = F.max(F.struct("count", "text")).over(
        Window.partitionBy("column", "form")
    )
    return (
        texts.groupBy("column", "text")
        .count()
        .withColumn("form", F.explode(hash_deletion_variants(text)))
        .withColumn("commonest", most_frequent)
        .filter(
            (F.col("commonest.text") != text)
            & (F.col("commonest.count") >= TYPO_FREQUENCY_RATIO * other_occurrences)
        )
        .groupBy("column", "text")
        .agg(F.max("commonest")["text"].alias("usual"))
    )
