"""Ad hoc report requests, each with its own site and user-entered date range."""

from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.functions.dates import parse_date
from wardledger.operators.cleaning import drop_rows_with_nulls
from wardledger.operators.joins import join_dimension
from wardledger.operators.sites import with_facility_name
from wardledger.sources.sql_files import fill, read_query, sql_scope

# Maps each SQL placeholder to the column that holds its value for the request joined to the row.
PARAMETER_COLUMNS = {
    "site_id": "site_id",
    "start_date": "start_day",
    "end_date": "end_day",
}


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Parse each request's dates and set its status to 'bad_start', 'bad_end', 'reversed' or 'ok' without raising."""
    start_col = parse_date(F.col("start_date"))
    end_col = parse_date(F.col("end_date"))
    status_col = (
        F.when(start_col.isNull(), "bad_start")
        .when(end_col.isNull(), "bad_end")
        .when(start_col > end_col, "reversed")
    )
    return requests_df.select(
        "request_id",
        "site_id",
        start_col.alias("start_day"),
        end_col.alias("end_day"),
        status_col.otherwise("ok").alias("status"),
        F.when(start_col <= end_col, F.datediff(end_col, start_col) + 1).alias(
            "n_days"
        ),
    )


def run_requests(
    sql_path: str | Path,
    requests_df: DataFrame,
    sources: Mapping[str, DataFrame],
    facilities_df: DataFrame,
) -> DataFrame:
    """Run the query in a SQL file once for all valid requests, instead of once per request.

    Each source is joined to the requests on ``site_id``, so every row appears once per matching ``request_id``. The
    query reads request parameters through ``{site_id}``, ``{start_date}`` and ``{end_date}``, and its output must
    include ``request_id`` and ``site_id``. The facility name is added, and rows containing nulls are dropped.
    """
    spark = requests_df.sparkSession
    query = fill(read_query(sql_path), PARAMETER_COLUMNS)
    valid_requests_df = (
        validate_requests(requests_df)
        .filter(F.col("status") == "ok")
        .select("request_id", *PARAMETER_COLUMNS.values())
    )
    with sql_scope(
        spark,
        {
            name: join_dimension(source_df, valid_requests_df, ["site_id"])
            for name, source_df in sources.items()
        },
    ):
        result_df = spark.sql(query)
    enriched_df = with_facility_name(result_df, facilities_df).select(
        "request_id", "facility", *result_df.drop("request_id").columns
    )
    return drop_rows_with_nulls(enriched_df)
