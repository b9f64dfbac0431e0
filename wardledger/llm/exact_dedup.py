"""Exact deduplication with built-in functions only.

Rows are grouped by a 128-bit hash of their content. Only rows that share a hash have their bytes shuffled and
compared, once per distinct content per task, so a hash collision never merges different texts and even a text with a
billion duplicates causes no task skew.

Null content is treated as empty, and null IDs sort last. Fully identical rows are ordinary duplicates: one is kept.
"""

import string
from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.llm.sieve import split_by_bloom_filter
from wardledger.operators.joins import join_dimension, join_splitting_hot_keys
from wardledger.storage.scratch import materialize, materialize_and_count

KeepStrategy = Literal["smallest", "largest"]
Fingerprint = Callable[[Column], Column]


def md5_fingerprint(content: Column) -> Column:
    """Return the 128-bit MD5 hash used to group rows."""
    return F.unhex(F.md5(content))


def fold_ascii_case(text: Column | str) -> Column:
    """Lowercase A to Z only. Pure ASCII text uses the faster ``lower``, which gives the same result."""
    folded = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        folded
    )


def precedence(doc_id: Column, keep: KeepStrategy = "smallest") -> Column:
    """Return a sort key for integer IDs that orders the ID to keep first."""
    rank = {"smallest": doc_id, "largest": F.bitwise_not(doc_id)}[keep]
    return F.struct(doc_id.isNull().alias("unknown"), rank.alias("rank"))


def find_duplicate_groups(
    docs: DataFrame,
    content: Column | str = "text",
    *,
    id_col: str = "doc_id",
    keep: KeepStrategy = "smallest",
    carry: Sequence[Column | str] = (),
    fingerprint: Fingerprint = md5_fingerprint,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` columns for each input row.

    Exactly one row in each group with identical content is marked ``kept``, and ``keep_id`` is its ID.
    """
    hashed = _hash_content(
        docs, content, id_col, F.struct(F.lit(0).alias("_none"), *carry), fingerprint
    )
    fingerprints = _assign_row_ids(hashed.withColumn("variant", F.lit(b"")))
    collisions, n_collisions = materialize_and_count(
        _find_hash_collisions(hashed, fingerprints)
    )
    if n_collisions:
        flagged = join_dimension(
            hashed, collisions.withColumn("collided", F.lit(True)), ["hash"], "left"
        )
        variant = F.when(F.col("collided"), F.col("content")).otherwise(F.lit(b""))
        fingerprints = _assign_row_ids(flagged.withColumn("variant", variant))
    first_row = F.min(
        F.struct(
            precedence(F.col("doc_id"), keep).alias("precedence"), "number", "doc_id"
        )
    )
    groups = fingerprints.groupBy("hash", "variant").agg(
        first_row.alias("first"), F.count("*").alias("size")
    )
    labelled = join_splitting_hot_keys(
        fingerprints,
        materialize(groups.filter("size > 1")),
        ["hash", "variant"],
        "left",
    )
    return labelled.select(
        "doc_id",
        F.coalesce("first.doc_id", "doc_id").alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (F.coalesce("first.number", "number") == F.col("number")).alias("kept"),
        "row.*",
    ).drop("_none")


def drop_exact_duplicates(
    docs: DataFrame,
    content: Column | str = "text",
    *,
    id_col: str = "doc_id",
    keep: KeepStrategy = "smallest",
    fingerprint: Fingerprint = md5_fingerprint,
) -> DataFrame:
    """Return the full rows that :func:`find_duplicate_groups` keeps. Rows with a unique hash are not shuffled."""
    hashed = _hash_content(docs, content, id_col, F.struct("*"), fingerprint)
    candidates, unique = split_by_bloom_filter(
        hashed, _find_duplicate_hashes(hashed), "hash"
    )
    first_row = F.min_by("row", precedence(F.col("doc_id"), keep))
    deduplicated = candidates.groupBy("hash", "content").agg(first_row.alias("row"))
    return unique.select("row.*").union(deduplicated.select("row.*"))


def _hash_content(
    docs: DataFrame,
    content: Column | str,
    id_col: str,
    payload: Column,
    fingerprint: Fingerprint,
) -> DataFrame:
    content_bytes = F.coalesce(content, F.lit("")).cast("binary")
    df = docs.select(
        F.col(id_col).alias("doc_id"),
        content_bytes.alias("content"),
        payload.alias("row"),
    )
    return df.withColumn("hash", fingerprint(F.col("content")))


def _assign_row_ids(df: DataFrame) -> DataFrame:
    """Drop the content, add a unique row ID to distinguish identical rows, and materialize the result."""
    return materialize(
        df.drop("content").withColumn("number", F.monotonically_increasing_id())
    )


def _find_duplicate_hashes(df: DataFrame) -> DataFrame:
    return df.groupBy("hash").count().filter("count > 1").select("hash")


def _find_hash_collisions(hashed: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Return the hashes shared by rows whose content is not byte-identical."""
    candidates = split_by_bloom_filter(
        hashed, _find_duplicate_hashes(fingerprints), "hash"
    ).suspects
    return _find_duplicate_hashes(candidates.select("hash", "content").distinct())
