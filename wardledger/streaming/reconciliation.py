"""Incrementally track unresolved patient ID differences as API response pages arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardledger.operators.joins import join_dimension
from wardledger.operators.sets import membership
from wardledger.plans.reconciliation.compare import side_of, stored_ids
from wardledger.plans.reconciliation.responses import is_answer, listed_ids
from wardledger.schemas import PATIENT_KEY
from wardledger.sources.buckets import (
    get_bucket_paths,
    read_parquet_paths,
    save_bucketed,
    collect_bucket_ids,
)
from wardledger.sources.keyed_table import KeyedTable
from wardledger.storage.folders import Folder
from wardledger.storage.scratch import materialize, create_scratch_folder
from wardledger.streaming.batches import Trigger, for_each_batch

RECONCILIATION_KEY = ["site_id", "start_date", "end_date"]
RECONCILIATION_KEY_SCHEMA = "site_id {}, start_date string, end_date string"


def open_differences_table(folder: Folder, site_type: str = "bigint") -> KeyedTable:
    """Open the table of unmatched IDs per request. Set ``site_type`` to ``string`` if responses use site codes."""
    return KeyedTable(
        folder,
        f"{RECONCILIATION_KEY_SCHEMA.format(site_type)}, patient_id string, side string",
        [*RECONCILIATION_KEY, "patient_id"],
    )


def start_reconciliation(
    responses: DataFrame,
    loaded: DataFrame,
    indicator: str,
    table: KeyedTable,
    checkpoint: Folder,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Reconcile one indicator's responses against a table that stays static while the stream runs.

    A request's first page inserts a difference for each of the site's loaded IDs. Each ID returned by the API then
    deletes its difference if it is in ``loaded`` and inserts one otherwise. Both operations are idempotent, so the
    only state needed is the set of requests already seen. Each batch reads loaded IDs only from its sites' buckets.
    """
    seen_requests = KeyedTable(
        checkpoint / "calls",
        RECONCILIATION_KEY_SCHEMA.format(dict(responses.dtypes)["site_id"]),
        RECONCILIATION_KEY,
    )
    loaded_ids_df = stored_ids(loaded, responses).distinct()
    site_hash = F.xxhash64(F.col("site_id").cast("string"))
    scratch_folder = create_scratch_folder(checkpoint.spark, "loaded-ids")
    save_bucketed(scratch_folder, "ids", loaded_ids_df, site_hash)

    def read_loaded_ids(requests_df: DataFrame) -> DataFrame:
        return read_parquet_paths(
            scratch_folder.spark,
            loaded_ids_df.schema,
            get_bucket_paths(
                scratch_folder, "ids", collect_bucket_ids(requests_df, site_hash)
            ),
        )

    def reconcile_batch(pages_df: DataFrame, batch_id: int) -> None:
        new_requests_df = materialize(
            pages_df.select(RECONCILIATION_KEY).subtract(
                seen_requests.read(before=batch_id)
            )
        )
        api_ids_df = listed_ids(pages_df, RECONCILIATION_KEY).distinct()
        membership_df = membership(
            table.keys,
            in_api=api_ids_df,
            settled=api_ids_df.join(read_loaded_ids(pages_df), PATIENT_KEY),
            opened=join_dimension(
                read_loaded_ids(new_requests_df), new_requests_df, ["site_id"]
            ),
        )
        changes_df = membership_df.filter(~(F.col("opened") & F.col("settled"))).select(
            "*", side_of(F.col("in_api"))
        )
        table.upsert(batch_id, changes_df, delete_where=F.col("settled"))
        seen_requests.upsert(batch_id, new_requests_df)

    valid_responses_df = responses.filter(
        is_answer() & (F.col("tx_indicator") == indicator)
    ).select(*RECONCILIATION_KEY, "payload")
    return for_each_batch(valid_responses_df, reconcile_batch, checkpoint, trigger)
