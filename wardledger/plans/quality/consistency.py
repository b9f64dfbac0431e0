"""Consistency and referential integrity checks for conflicting and orphaned records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.operators.care import union_care_records
from wardledger.operators.cleaning import (
    cast_ids_to_bigint,
    standardize,
    cast_patient_id_to_string,
    drop_missing_patient_ids,
)
from wardledger.operators.joins import join_splitting_hot_keys
from wardledger.schemas import PATIENT_KEY


def find_key_conflicts(patients: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count distinct values, including null, for each column in which a patient's records conflict."""
    records = drop_missing_patient_ids(patients).select(
        F.struct(*PATIENT_KEY).alias("patient"), "record_id", *columns
    )
    # Most patients have a single record. Filter them out first, since the unpivot emits one row per column.
    record_counts = records.groupBy("patient").agg(
        F.count_distinct("record_id").alias("n_records")
    )
    duplicates = join_splitting_hot_keys(
        records, record_counts.filter(F.col("n_records") > 1), ["patient"]
    )
    string_columns = [F.col(column).cast("string").alias(column) for column in columns]
    distinct_values = duplicates.unpivot(
        ["patient", "n_records"], string_columns, "column_name", "value"
    ).distinct()
    return (
        distinct_values.groupBy("patient", "column_name", "n_records")
        .agg(
            F.count("*").alias("n_values"),
            F.bool_or(F.col("value").isNull()).alias("has_null"),
        )
        .filter(F.col("n_values") > 1)
        .select("patient.*", "column_name", "n_values", "n_records", "has_null")
    )


def find_value_differences(
    source: DataFrame, pull: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return one row per record and column whose value differs between the pull and the standardized source."""
    values = F.array(*(F.col(column).cast("string") for column in columns))
    standardized_source = standardize(source).select(
        "record_id", values.alias("source_value")
    )
    combined = standardized_source.unionByName(
        pull.select("record_id", values.alias("target_value")), allowMissingColumns=True
    )
    # A single aggregation deduplicates and pairs source and target rows; a join would shuffle each side twice.
    paired = combined.groupBy("record_id").agg(
        *(F.max(column).alias(column) for column in ("source_value", "target_value"))
    )
    source_value = F.col("source_value")
    target_value = F.col("target_value")
    return (
        paired.filter(source_value != target_value)
        .withColumn("column_name", F.lit(list(columns)))
        .select(
            "record_id",
            F.inline(F.arrays_zip("column_name", source_value, target_value)),
        )
        .filter(~source_value.eqNullSafe(target_value))
    )


def find_orphan_records(
    care_tables: Mapping[str, DataFrame], patients: DataFrame
) -> DataFrame:
    """Find care records with no registered patient. ``reason`` is 'null_patient', 'null_site' or 'not_registered'."""
    records = union_care_records(care_tables, *PATIENT_KEY)
    unmatched = join_splitting_hot_keys(
        records, patients.select(PATIENT_KEY).distinct(), PATIENT_KEY, "left_anti"
    )
    reason = F.when(F.col("patient_id").isNull(), "null_patient").when(
        F.col("site_id").isNull(), "null_site"
    )
    return (
        unmatched.select(records.columns)
        .distinct()
        .withColumn("reason", reason.otherwise("not_registered"))
    )


def match_float_ids(results: DataFrame, id_column: str, pulls: DataFrame) -> DataFrame:
    """Look up float patient IDs, cast to strings, in ``pulls``: 'matched', 'unmatched' or 'bad_id' (non-integer)."""
    normalized_keys = (
        cast_patient_id_to_string(cast_ids_to_bigint(drop_missing_patient_ids(results)))
        .select(id_column, *PATIENT_KEY)
        .distinct()
    )
    loaded_keys = (
        pulls.select(PATIENT_KEY).distinct().withColumn("status", F.lit("matched"))
    )
    status = F.coalesce(
        "status", F.when(F.col("patient_id").isNull(), "bad_id").otherwise("unmatched")
    )
    joined = join_splitting_hot_keys(normalized_keys, loaded_keys, PATIENT_KEY, "left")
    return joined.select(id_column, *PATIENT_KEY, status.alias("status"))
