"""Expressions that normalize patient IDs, which arrive as integers, floats or strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, FloatType

BIGINT_LIMIT = 2.0**63


def is_float(data_type: DataType) -> bool:
    """Return whether the type is floating-point and can therefore hold NaN."""
    return isinstance(data_type, FloatType | DoubleType)


def has_value(value: Column, data_type: DataType) -> Column:
    """Return whether a value is neither null nor NaN. Unlike ``dropna``, this pushes the null check to the source."""
    return (
        value.isNotNull() & ~F.isnan(value)
        if is_float(data_type)
        else value.isNotNull()
    )


def id_to_bigint(value: Column, data_type: DataType) -> Column:
    """Cast an ID to bigint, returning null if it is fractional, NaN, out of range or non-numeric."""
    if is_float(data_type):
        fits_bigint = (
            (value >= -BIGINT_LIMIT) & (value < BIGINT_LIMIT) & (value == F.rint(value))
        )
        return F.when(fits_bigint, value.try_cast("bigint"))
    if isinstance(data_type, DecimalType):
        return F.when(value == F.floor(value), value.try_cast("bigint"))
    return value.try_cast("bigint")


def id_to_string(value: Column, data_type: DataType) -> Column:
    """Format an ID as a string, avoiding the scientific notation ('1.2345678E7') that casting a float produces.

    A float outside the bigint range keeps its significant digits and is padded with trailing zeros.
    """
    as_string = value.cast("string")
    if is_float(data_type):
        large_integer = F.when(value == F.rint(value), F.format_string("%.0f", value))
        fractional = F.when(
            F.abs(value) > 1,
            F.rtrim(value.try_cast("decimal(38,20)").cast("string"), F.lit("0")),
        )
        return F.coalesce(
            id_to_bigint(value, data_type).cast("string"),
            large_integer,
            fractional,
            as_string,
        )
    if isinstance(data_type, DecimalType):
        return F.when(value == F.floor(value), F.floor(value).cast("string")).otherwise(
            as_string
        )
    return as_string


def trim_to_null(text: Column) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))
