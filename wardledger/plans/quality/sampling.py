"""Patient sampling for audits against the sites' paper records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardledger.operators.cleaning import drop_incomplete_patient_keys
from wardledger.schemas import PATIENT_KEY
from wardledger.session import get_shuffle_partitions


def draw_audit_sample(patients: DataFrame, per_site: int, seed: int = 0) -> DataFrame:
    """Sample patients without replacement, stratified by site, and add each patient's sampling weight.

    The patients with the lowest hashes are selected, so the sample depends on the seed but not on row order,
    duplicates or partitioning. Each site is first reduced within salted buckets, so no task ranks all its patients.
    """
    population = drop_incomplete_patient_keys(patients).select(PATIENT_KEY).distinct()
    key_hash = F.xxhash64(F.lit(seed), *PATIENT_KEY)
    salt = F.pmod(key_hash, F.lit(get_shuffle_partitions(patients.sparkSession)))
    sample = population
    for partition_columns in (["site_id", salt], ["site_id"]):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_columns).orderBy(key_hash, "patient_id")
        )
        sample = sample.withColumn("draw_no", row_number).filter(
            F.col("draw_no") <= per_site
        )
    population_sizes = population.groupBy("site_id").agg(
        F.count("*").alias("n_population")
    )
    weight = F.col("n_population") / F.least("n_population", F.lit(per_site))
    return sample.join(population_sizes, "site_id").select(
        "site_id", "draw_no", "patient_id", "n_population", weight.alias("weight")
    )
