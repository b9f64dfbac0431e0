"""Integrity checks for pulls, and deduplication and compaction of pull targets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardledger.errors import SchemaError, UsageError
from wardledger.operators.joins import cross_join_dimensions
from wardledger.plans.history.pulls import deduplicate_pulls
from wardledger.schemas import PATIENT_KEY
from wardledger.sources.pull_targets import PULL_NUMBER_COLUMN, ParquetTarget
from wardledger.storage.scratch import materialize


def compute_pull_counts(pulls: DataFrame) -> DataFrame:
    """Count rows and distinct patients per pull and site."""
    return pulls.groupBy(PULL_NUMBER_COLUMN, "site_id").agg(
        F.count("*").alias("n_rows"), F.count_distinct("patient_id").alias("n_patients")
    )


def audit_pull_integrity(
    pulls: DataFrame, short_threshold_percent: int = 90
) -> DataFrame:
    """Classify each pull at each site as 'missing', 'short' (relative to the previous pull), 'doubled' or 'ok'."""
    pull_counts = materialize(compute_pull_counts(pulls))
    grid = cross_join_dimensions(
        pull_counts.select(PULL_NUMBER_COLUMN).distinct(),
        pull_counts.select("site_id").distinct(),
    )
    grouped = grid.unionByName(pull_counts, allowMissingColumns=True).groupBy(
        PULL_NUMBER_COLUMN, "site_id"
    )
    filled_counts = grouped.agg(
        *(F.zeroifnull(F.max(name)).alias(name) for name in ("n_rows", "n_patients"))
    )
    site_window = Window.partitionBy("site_id").orderBy(PULL_NUMBER_COLUMN)
    with_previous = filled_counts.withColumn(
        "previous_patients", F.lag("n_patients").over(site_window)
    )
    status = (
        F.when(F.col("n_rows") == 0, "missing")
        .when(
            F.col("n_patients") * 100
            < F.col("previous_patients") * short_threshold_percent,
            "short",
        )
        .when(F.col("n_rows") > F.col("n_patients"), "doubled")
        .otherwise("ok")
    )
    return with_previous.withColumn("status", status)


def compact(
    target: ParquetTarget, archive: ParquetTarget, keep_latest: int = 2
) -> None:
    """Archive all but the last ``keep_latest`` pulls, and deduplicate archived and retained pulls by patient.

    The job is safe to interrupt and rerun: a pull is removed from the target only after it is archived, and retained
    pulls without duplicates are not rewritten. The latest pull is always retained because the next pull number is
    derived from it. Obsolete files are moved from the target folder to ``<target>_superseded``.
    """
    if keep_latest < 1:
        raise UsageError("the latest pull must stay in the target")
    target.folder.recover()
    pull_numbers = target.pulls()
    if not pull_numbers:
        return
    if "record_id" not in target.schema().names:
        raise SchemaError(
            f"{target.name} has no record_id by which to choose among a patient's rows"
        )
    if pulls_to_archive := pull_numbers[:-keep_latest]:
        archive.put_pulls(
            deduplicate_pulls(
                target.read().filter(F.col(PULL_NUMBER_COLUMN).isin(pulls_to_archive))
            )
        )
        for pull_number in pulls_to_archive:
            target.retire(pull_number)
    for pull_number in pull_numbers[-keep_latest:]:
        pull = target.read_pull(pull_number)
        if not pull.groupBy(*PATIENT_KEY).count().filter(F.col("count") > 1).isEmpty():
            target.put_pulls(deduplicate_pulls(pull))
    target.folder.hand_over_replaced()
