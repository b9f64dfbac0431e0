"""Scratch targets for trial loads that leave the real target unmodified."""

from pyspark.sql import DataFrame, SparkSession

from wardledger.sources.pull_targets import ParquetTarget
from wardledger.storage.journal import Journal
from wardledger.storage.scratch import create_scratch_folder


def create_trial_target(
    spark: SparkSession, table_name: str, previous_pulls: DataFrame | None = None
) -> tuple[ParquetTarget, Journal]:
    """Create a target and its journal in shared scratch storage, optionally seeded with previous pulls."""
    scratch_folder = create_scratch_folder(spark, "load")
    target = ParquetTarget(scratch_folder / table_name)
    if previous_pulls is not None:
        target.put_pulls(previous_pulls)
    return target, Journal(scratch_folder / "journal")
