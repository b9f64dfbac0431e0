"""Query entry point that runs the data release on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from wardledger.plans.sharing.release import release_visits
from wardledger.sources.tables import Tables
from wardledger.storage.scratch import create_scratch_folder


def pseudonymised_visit_release(
    spark: SparkSession,
    data_dir: str,
    secret: str = "example-release",
    min_group_size: int = 5,
) -> DataFrame:
    """Run a trial release of pseudonymised visits. A production release must use its own secret."""
    tables = Tables(spark, data_dir)
    output = create_scratch_folder(spark, "release")
    return release_visits(
        tables["visits"],
        tables["patients"],
        tables["facilities"],
        output,
        secret,
        min_group_size,
    )
