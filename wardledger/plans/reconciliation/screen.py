"""Low-cost screening for patients who were never loaded, using a Bloom filter instead of the full target table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.operators.bloom import build_bloom_filter, probe_bloom_filter
from wardledger.operators.cleaning import drop_incomplete_patient_keys
from wardledger.plans.reconciliation.compare import stored_ids
from wardledger.schemas import PATIENT_KEY


def build_patient_bloom_filter(pulls: DataFrame) -> DataFrame:
    """Build a Bloom filter of the patient keys from all pulls, to be saved and reused across screenings."""
    return build_bloom_filter(
        drop_incomplete_patient_keys(stored_ids(pulls)), PATIENT_KEY
    )


def screen_visited_patients(visits: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Count visits per patient and add ``maybe_loaded``. False guarantees that the patient is not in any pull."""
    visit_counts = (
        drop_incomplete_patient_keys(visits)
        .groupBy(*PATIENT_KEY)
        .agg(F.count_distinct("visit_id").alias("n_visits"))
    )
    probe_key = [F.col("site_id").cast("bigint"), F.col("patient_id").cast("string")]
    return probe_bloom_filter(visit_counts, probe_key, bloom_filter, "maybe_loaded")
