"""Tests for patient id normalization."""

from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType

from tests.support.frames import column
from wardledger.functions.ids import id_to_bigint, id_to_string


def test_floats_are_formatted_without_scientific_notation(make):
    expected = {
        12345678.0: "12345678",
        -0.0: "0",
        4.5: "4.5",
        12345678.25: "12345678.25",
        1e20: "1" + "0" * 20,
    }
    assert column(
        make.values("double", expected).select(
            id_to_string(F.col("value"), DoubleType())
        )
    ) == [*expected.values()]


def test_only_integral_floats_in_range_convert_to_bigint(make):
    floats_df = make.values(
        "double", [5.0, -(2.0**63), 2.0**63, 4.5, float("nan"), float("inf"), None]
    )
    assert column(floats_df.select(id_to_bigint(F.col("value"), DoubleType()))) == [
        5,
        -(2**63),
        *[None] * 5,
    ]


def test_integral_decimals_drop_fractional_zeros(make):
    dtype = DecimalType(12, 2)
    value = F.col("value").cast(dtype)
    normalized_df = make.values("string", ["7", "7.5"]).select(
        id_to_string(value, dtype), id_to_bigint(value, dtype)
    )
    assert normalized_df.collect() == [("7", 7), ("7.50", None)]
