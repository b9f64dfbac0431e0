"""Cleaning steps applied to every table before it is loaded and to reports before they are saved."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from wardledger.errors import SchemaError
from wardledger.functions.ids import has_value, id_to_bigint, id_to_string
from wardledger.operators.frames import all_of
from wardledger.operators.survivors import deduplicate_by_max
from wardledger.schemas import PATIENT_KEY

UNKNOWN_GENDER = "Unknown"

# When a patient has several register records, the most recently updated one is used.
LATEST_RECORD_ORDER = ("updated_at", "record_id")


def require_patient_columns(df: DataFrame) -> None:
    """Raise ``SchemaError`` unless the table has ``patient_id``, ``site_id`` and a string ``gender`` column."""
    column_types = {field.name.lower(): field.dataType for field in df.schema}
    if missing := [
        column for column in (*PATIENT_KEY, "gender") if column not in column_types
    ]:
        raise SchemaError(f"missing columns: {', '.join(missing)}")
    if not isinstance(column_types["gender"], StringType):
        raise SchemaError(
            f"gender must be text, not {column_types['gender'].simpleString()}"
        )


def drop_missing_patient_ids(df: DataFrame) -> DataFrame:
    """Drop rows whose ``patient_id`` is null or NaN."""
    return df.filter(has_value(F.col("patient_id"), _get_patient_id_type(df)))


def drop_incomplete_patient_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a missing ``patient_id`` or ``site_id``."""
    return drop_missing_patient_ids(df).filter(F.col("site_id").isNotNull())


def cast_patient_id_to_string(df: DataFrame) -> DataFrame:
    """Cast ``patient_id`` to the string form that is stored in load targets and compared with payloads."""
    return df.withColumn(
        "patient_id", id_to_string(F.col("patient_id"), _get_patient_id_type(df))
    )


def cast_ids_to_bigint(df: DataFrame) -> DataFrame:
    """Cast ``patient_id`` to bigint. Non-integer ids become null."""
    return df.withColumn(
        "patient_id", id_to_bigint(F.col("patient_id"), _get_patient_id_type(df))
    )


def fill_null_gender(df: DataFrame) -> DataFrame:
    """Replace a null gender with 'Unknown'. Empty strings and nonstandard spellings are left unchanged."""
    return df.withColumn("gender", F.coalesce("gender", F.lit(UNKNOWN_GENDER)))


def standardize(df: DataFrame) -> DataFrame:
    """Apply the row-level cleaning steps: :func:`fill_null_gender` and :func:`cast_patient_id_to_string`."""
    return cast_patient_id_to_string(fill_null_gender(df))


def clean_and_deduplicate(
    df: DataFrame, prefer: Sequence[str] = (), keys: Sequence[str] = PATIENT_KEY
) -> DataFrame:
    """Return one standardized row per key, dropping rows without a patient id. Null sites are grouped as one site.

    For each key, the entire row with the greatest values in the ``prefer`` columns is kept.
    """
    require_patient_columns(df)
    return standardize(deduplicate_by_max(drop_missing_patient_ids(df), keys, prefer))


def drop_rows_with_nulls(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any column. NaN and empty strings are kept, whereas ``dropna`` would also drop NaN."""
    return df.filter(all_of(df[column].isNotNull() for column in df.columns))


def rename_columns_by_position(
    df: DataFrame, names: Sequence[str], after: Sequence[str] = ()
) -> DataFrame:
    """Rename the columns that follow ``after`` by position. Raise ``SchemaError`` if the column count differs."""
    n_columns = len(df.columns) - len(after)
    if n_columns != len(names):
        raise SchemaError(
            f"expected {len(names)} columns ({', '.join(names)}) but got {n_columns}"
        )
    return df.toDF(*after, *names)


def _get_patient_id_type(df: DataFrame) -> DataType:
    return df.select("patient_id").schema[0].dataType
