"""Purge patients from a store once they have been removed from the source register."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wardledger.functions.ids import id_to_bigint
from wardledger.operators.frames import union_all
from wardledger.operators.joins import join_splitting_hot_keys
from wardledger.operators.sets import membership
from wardledger.schemas import CARE_TABLE_ID_COLUMNS, PATIENT_KEY
from wardledger.sources.stores import FolderStore
from wardledger.storage.folders import Folder, generate_unique_token
from wardledger.storage.scratch import materialize, storing_only_result

# Foreign key from a transfer outcome to the patient's record at the destination site.
TRANSFER_KEY = ["to_site_id", "to_patient_id"]

COUNT_COLUMNS = (
    "rows_before",
    "rows_erased",
    "rows_after",
    "rows_unlinked",
    "n_patients",
)


def find_withdrawn_patients(pulls: DataFrame, patients: DataFrame) -> DataFrame:
    """Return the keys of patients present in any pull but absent from the register, with patient IDs as strings."""
    pulled_keys, registered_keys = (
        df.select(*_normalize_patient_key(df, *PATIENT_KEY)).dropna(subset=PATIENT_KEY)
        for df in (pulls, patients)
    )
    return (
        membership(PATIENT_KEY, pulled=pulled_keys, registered=registered_keys)
        .filter("NOT registered")
        .select(PATIENT_KEY)
    )


@storing_only_result
def purge(
    store: FolderStore, pulls_table: str, patients: DataFrame, audit: Folder
) -> DataFrame:
    """Delete the patients found by :func:`find_withdrawn_patients` from the pulls and any care tables in the store.

    ``to_patient_id`` is set to null on transfers to those patients. All other data is kept, including duplicates and
    rows with null IDs. Returns the ``COUNT_COLUMNS`` per ``table_name`` and ``site_id``. The counts contain no patient
    identifiers and are also saved under ``audit``, each table's before that table is modified.

    Only affected tables are rewritten. The pulls table identifies the withdrawn patients, so it is purged last and an
    interrupted purge can be rerun. Old files are moved to ``<store>_superseded`` rather than deleted: erasure is
    complete only once the store's owner has deleted that folder.
    """
    store.folder.recover()
    withdrawn = materialize(find_withdrawn_patients(store.read(pulls_table), patients))
    run_folder = audit / f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{generate_unique_token()}"
    tables = [*filter(store.has_table, CARE_TABLE_ID_COLUMNS), pulls_table]
    counts = union_all(
        [_purge_table(store, table, withdrawn, run_folder) for table in tables]
    )
    store.hand_over_old_copies(tables)
    totals = (F.zeroifnull(F.sum(name)).alias(name) for name in COUNT_COLUMNS)
    return run_folder.save(
        "totals", counts.groupBy("table_name", "site_id").agg(*totals)
    )


def _purge_table(
    store: FolderStore, table: str, withdrawn: DataFrame, run_folder: Folder
) -> DataFrame:
    """Rewrite one table if needed. Return two rows per site: pre-purge counts and the row count read back afterwards."""
    df = store.read(table)
    flagged = _flag_withdrawn(
        df.select(F.struct("*").alias("row")), PATIENT_KEY, withdrawn, "erased"
    )
    row, should_unlink = F.col("row"), F.lit(False)
    if set(TRANSFER_KEY) <= set(df.columns):
        flagged = _flag_withdrawn(flagged, TRANSFER_KEY, withdrawn, "dangling")
        should_unlink = F.col("dangling") & ~F.col("erased")
        row = row.withField(
            "to_patient_id", F.when(~should_unlink, F.col("row.to_patient_id"))
        )
    site_counts = flagged.groupBy(F.col("row.site_id").alias("site_id")).agg(
        F.count("*").alias("rows_before"),
        F.count_if("erased").alias("rows_erased"),
        F.count_if(should_unlink).alias("rows_unlinked"),
        F.count_distinct(F.when(F.col("erased"), F.col("row.patient_id"))).alias(
            "n_patients"
        ),
    )
    counts_before = run_folder.save(table, site_counts)
    if not counts_before.filter("rows_erased + rows_unlinked > 0").isEmpty():
        store.rewrite(
            table, flagged.filter("NOT erased").select(row.alias("row")).select("row.*")
        )
    counts_after = (
        store.read(table).groupBy("site_id").agg(F.count("*").alias("rows_after"))
    )
    return counts_before.unionByName(counts_after, allowMissingColumns=True).withColumn(
        "table_name", F.lit(table)
    )


def _flag_withdrawn(
    df: DataFrame, key_fields: list[str], withdrawn: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` for whether the ``key_fields`` of the ``row`` struct match a withdrawn patient."""
    keyed = df.select(
        "*", *_normalize_patient_key(df, *(f"row.{name}" for name in key_fields))
    )
    joined = join_splitting_hot_keys(
        keyed, withdrawn.withColumn(flag_col, F.lit(True)), PATIENT_KEY, "left"
    )
    return joined.select(*df.columns, F.col(flag_col).isNotNull().alias(flag_col))


def _normalize_patient_key(
    df: DataFrame, site_col: str, patient_col: str
) -> tuple[Column, Column]:
    """Return the key columns with a string patient ID. String IDs are unchanged; non-integer numbers become null."""
    id_type = df.select(patient_col).schema[0].dataType
    patient_id = (
        F.col(patient_col)
        if isinstance(id_type, StringType)
        else id_to_bigint(F.col(patient_col), id_type).cast("string")
    )
    return F.col(site_col).alias("site_id"), patient_id.alias("patient_id")
