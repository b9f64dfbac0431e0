"""Helpers for building small DataFrames without starting Python workers."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wardledger.schemas import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
STRING_PARSERS = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}


def make_arrow_table(
    schema: str, rows: Iterable[Sequence], columns: str | None = None
) -> pa.Table:
    """Build an Arrow table from a DDL schema and rows.

    ``columns`` is a space-separated list of the columns present in ``rows`` (default: all); the rest are null.
    Dates and timestamps may be ISO strings.
    """
    column_types: Mapping[str, str] = dict(map(str.split, schema.split(",")))

    def parse_value(column: str, value: object) -> object:
        return (
            STRING_PARSERS.get(column_types[column], str)(value)
            if isinstance(value, str)
            else value
        )

    names = columns.split() if columns else list(column_types)
    records = [
        {name: parse_value(name, value) for name, value in zip(names, row, strict=True)}
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema(
            {column: ARROW_TYPES[dtype] for column, dtype in column_types.items()}
        ),
    )


class DataFrameFactory:
    """Factory for creating test DataFrames from Python rows."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    def frame(
        self, schema: str, rows: Iterable[Sequence], columns: str | None = None
    ) -> DataFrame:
        """Create a DataFrame with the given flat schema."""
        return self.spark.createDataFrame(
            make_arrow_table(schema, rows, columns), schema
        )

    def table(self, name: str, columns: str, rows: Iterable[Sequence]) -> DataFrame:
        """Create a DataFrame with the named table's schema, populating only ``columns``."""
        return self.frame(SCHEMAS[name], rows, columns)

    def values(self, dtype: str, values: Iterable[object]) -> DataFrame:
        """Create a DataFrame with a single ``value`` column."""
        return self.frame(f"value {dtype}", [(value,) for value in values])

    def sites(self, *site_ids: int) -> DataFrame:
        """Create a DataFrame with a single ``site_id`` column."""
        return self.values("bigint", site_ids).toDF("site_id")


def column(df: DataFrame) -> list:
    """Collect the first column into a list, preserving row order."""
    return [row[0] for row in df.collect()]
