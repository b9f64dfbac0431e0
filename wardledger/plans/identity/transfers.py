"""Resolution of patient transfer chains across sites."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.operators.graphs import chain_ends
from wardledger.schemas import PATIENT_KEY


def resolve_transfer_chains(outcomes: DataFrame) -> DataFrame:
    """Resolve each transferred registration to its final destination, following the latest transfer at each hop.

    Chains that run into a cycle have no final destination and are flagged in ``loops``.
    """
    transfers = outcomes.filter(F.col("outcome") == "transferred_out").dropna(
        subset=[*PATIENT_KEY, "to_site_id", "to_patient_id"]
    )
    destination = F.struct(
        *(F.col(f"to_{column}").alias(column) for column in PATIENT_KEY)
    )
    sort_key = F.struct("event_ts", "outcome_id")
    latest_transfers = transfers.groupBy(*PATIENT_KEY).agg(
        F.max_by(destination, sort_key).alias("next")
    )
    return chain_ends(
        latest_transfers.select(F.struct(*PATIENT_KEY).alias("node"), "next")
    ).select(
        "node.*",
        *(F.col(f"end.{column}").alias(f"final_{column}") for column in PATIENT_KEY),
        F.col("hops").cast("int").alias("n_hops"),
        F.col("hops").isNull().alias("loops"),
    )
