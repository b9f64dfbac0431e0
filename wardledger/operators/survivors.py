"""Deterministic deduplication that keeps one whole row per key.

Uses aggregations instead of window functions: partial aggregation reduces each task's rows to one per key before the
shuffle, so even a heavily skewed key shuffles one row per task. Unlike ``dropDuplicates``, reruns keep the same row.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AggregateFunction = Callable[..., Column]

# Map and variant types are not orderable, so columns that contain them are compared as JSON strings.
UNORDERABLE_TYPE_PATTERN = re.compile(r"\bmap<|\bvariant\b")


def deduplicate_by_max(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the last row per key, ordered by ``order_by`` and then the remaining columns. Nulls sort first."""
    return _deduplicate(df, keys, order_by, F.max, F.max_by)


def deduplicate_by_min(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per key, ordered by ``order_by`` and then the remaining columns. Nulls sort first."""
    return _deduplicate(df, keys, order_by, F.min, F.min_by)


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: AggregateFunction,
    agg_by_fn: AggregateFunction,
) -> DataFrame:
    key_and_order_cols = {column.lower() for column in (*keys, *order_by)}
    quoted_cols = {
        column: "`" + column.replace("`", "``") + "`" for column in df.columns
    }
    remaining_cols = [
        quoted_cols[column]
        for column in df.columns
        if column.lower() not in key_and_order_cols
    ]
    selected_row = agg_fn(F.struct(*order_by, *remaining_cols))
    if unorderable_cols := {
        quoted_cols[column]
        for column, dtype in df.dtypes
        if UNORDERABLE_TYPE_PATTERN.search(dtype)
    }:
        comparable_cols = (
            F.to_json(column) if column in unorderable_cols else column
            for column in remaining_cols
        )
        selected_row = agg_by_fn(
            F.struct(*order_by, *remaining_cols), F.struct(*order_by, *comparable_cols)
        )
    deduplicated = df.groupBy(*keys).agg(selected_row.alias("_survivor"))
    return deduplicated.select(*keys, "_survivor.*").select(*quoted_cols.values())
