"""Helpers for comparing Spark results with DuckDB results or expected rows."""

import importlib
import importlib.util
import math
from collections import Counter
from collections.abc import Callable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from wardledger.schemas import SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view over each table's Parquet file."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS FROM read_parquet('{data_dir}/{table}.parquet')"
        )
    return connection


def get_expected_sql(query: Callable) -> str | None:
    """Return a query's reference SQL from the sibling ``expected`` module, or None if it has none."""
    module_name = query.__module__.removesuffix("queries") + "expected"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


def to_multiset(rows: DataFrame | pa.Table | list) -> Counter:
    """Convert rows to a multiset for unordered comparison. Floats are rounded to nine decimals and NaN equals NaN."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    elif isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)
    return Counter(tuple(map(_comparable, row)) for row in rows)


def _comparable(value: object) -> object:
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.9f}")
    return value


def assert_same_rows(
    actual: DataFrame | pa.Table | list, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that both inputs have the same rows in any order. On failure, show a few surplus and missing rows."""
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    surplus = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert (
        not surplus and not missing
    ), f"{len(surplus)} surplus {surplus[:4]}; {len(missing)} missing {missing[:4]}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match the result of running ``sql`` in DuckDB."""
    actual = df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_same_rows(actual, expected)
