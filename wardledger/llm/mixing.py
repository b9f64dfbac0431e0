"""Mix sources to target weights by upsampling or downsampling their documents.

Mixing takes four steps: call :func:`compute_source_sizes`, assign each source a ``weight`` (manually or with
:func:`assign_round_robin_weights`), call :func:`compute_source_targets`, then call :func:`sample_copy_counts` or
:func:`mix_sources`. Sources stay in a DataFrame throughout, so there is no limit on their number.

A null source is treated as a separate source and a null size as 0. Sources with zero size or no positive weight get no
copies. Sampling depends only on the seed and a document's id and size, so reruns and duplicate rows get the same
result.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.operators.joins import join_splitting_hot_keys
from wardledger.operators.numbering import add_group_row_index
from wardledger.storage.scratch import materialize


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "bigint"
    )


def compute_source_sizes(
    docs: DataFrame, size: Column | str, source_col: str = "source"
) -> DataFrame:
    """Sum document sizes per ``source`` as ``source_size``."""
    return docs.groupBy(F.col(source_col).alias("source")).agg(
        F.sum(F.coalesce(size, F.lit(0))).alias("source_size")
    )


def assign_round_robin_weights(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign each source a ``weight`` round-robin from ``weights``, sorting names by code point with nulls last."""
    sort_key = F.struct(F.col("source").isNull().alias("unknown"), "source")
    indexed = add_group_row_index(
        materialize(sources).withColumns({"_all": F.lit(0), "_name": sort_key}),
        "_all",
        "_name",
    )
    weight = F.lit([float(weight) for weight in weights])[
        (F.col("position") % len(weights)).cast("int")
    ]
    return indexed.select(*sources.columns, weight.alias("weight"))


def compute_source_targets(
    sources: DataFrame, total_ratio: float, most_repeats: float
) -> DataFrame:
    """Allocate ``total_ratio`` times the total size by ``weight``, adding a ``target`` size and sampling ``rate``.

    Each target is capped at ``most_repeats`` times the source's size. The excess is iteratively redistributed by
    weight among the other sources until no target exceeds its cap.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    sources = materialize(
        sources.select("source", "source_size", weight.alias("weight"))
    )
    size_cap = F.col("source_size") * float(most_repeats)
    size_per_weight = _size_per_weight(sources, size_cap, total_ratio)
    target = F.when(
        F.col("weight") > 0, F.least(F.col("weight") * size_per_weight, size_cap)
    ).otherwise(0.0)
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return sources.withColumns({"target": target, "rate": rate})


def _size_per_weight(sources: DataFrame, size_cap: Column, total_ratio: float) -> float:
    """Compute the target size per unit of weight for uncapped sources. It never decreases between iterations."""
    size_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * size_per_weight > size_cap
        totals = sources.agg(
            F.count_if(is_capped).alias("n_full"),
            (
                F.sum("source_size") * total_ratio
                - F.sum(F.when(is_capped, size_cap).otherwise(0.0))
            ).alias("left"),
            F.sum(F.when(~is_capped, F.col("weight"))).alias("open_weight"),
        ).first()
        if totals.n_full <= n_capped:
            return size_per_weight
        if not totals.open_weight:
            return math.inf
        size_per_weight = totals.left / totals.open_weight
        n_capped = totals.n_full


def sample_copy_counts(
    docs: DataFrame,
    targets: DataFrame,
    size: Column | str,
    *,
    id_col: str = "doc_id",
    source_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Return each input row as a ``document`` struct with its ``size``, source targets and number of ``copies``.

    The copy count is the stochastically rounded rate: its floor, plus one with probability equal to its fractional
    part.
    """
    keyed_docs = docs.select(
        F.struct("*").alias("document"),
        F.coalesce(size, F.lit(0)).alias("size"),
        F.col(id_col).alias("id"),
        _null_safe_source_key(F.col(source_col)),
    )
    with_rates = join_splitting_hot_keys(
        keyed_docs,
        targets.select("*", _null_safe_source_key(F.col("source"))),
        ["source_key"],
        "left",
    )
    rate = F.coalesce("rate", F.lit(0.0))
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id", "size"), 11) / float(
        1 << 53
    )
    copies = F.floor(rate) + (uniform < rate - F.floor(rate)).cast("bigint")
    return with_rates.select(
        "document", "size", "source_size", "target", "rate", copies.alias("copies")
    )


def mix_sources(
    docs: DataFrame,
    targets: DataFrame,
    size: Column | str,
    *,
    id_col: str = "doc_id",
    source_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Build the mixed corpus by replicating each input row, unchanged, according to :func:`sample_copy_counts`."""
    copy_counts = sample_copy_counts(
        docs, targets, size, id_col=id_col, source_col=source_col, seed=seed
    )
    exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return copy_counts.select("document", exploded_copies).select("document.*")


def _null_safe_source_key(source: Column) -> Column:
    """Build a null-safe join key from the source column."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("")).alias(
        "source_key"
    )
