"""Entry points that run the reconciliation jobs and their individual steps on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from wardledger.functions.dates import ReportWindow
from wardledger.operators.cleaning import LATEST_RECORD_ORDER
from wardledger.operators.sites import get_synced_sites
from wardledger.plans.loading.trial import create_trial_target
from wardledger.plans.periods import QUARTER
from wardledger.plans.reconciliation.explain import (
    compute_agreement_by_pull,
    find_cohort_differences,
    explain_missing_patients,
    classify_load_impact,
)
from wardledger.plans.reconciliation.screen import (
    screen_visited_patients,
    build_patient_bloom_filter,
)
from wardledger.sources.tables import Tables
from wardledger.storage.scratch import create_scratch_folder


def approx_reconcile_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a Bloom filter of the loaded IDs and screen patients with visits using only that filter."""
    tables = Tables(spark, data_dir)
    bloom_filter = create_scratch_folder(spark, "reconciliation").save(
        "loaded_ids", build_patient_bloom_filter(tables["patient_pulls"])
    )
    return screen_visited_patients(tables["visits"], bloom_filter)
