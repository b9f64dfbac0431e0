"""Call the sites' reporting APIs from the executors and write the responses to a landing folder."""

from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.operators.frames import create_empty_df
from wardledger.schemas import REQUEST_KEY, SCHEMAS
from wardledger.storage.folders import Folder, generate_unique_token

RESPONSE_SCHEMA = "status_code int, fetched_at timestamp_ntz, payload string"


def read_landed_responses(landing: Folder) -> DataFrame:
    """Read all responses in the landing folder, or return an empty DataFrame if it does not exist."""
    spark = landing.spark
    schema = SCHEMAS["api_responses"]
    return (
        spark.read.schema(schema).parquet(landing.path)
        if landing.exists()
        else create_empty_df(spark, schema)
    )


def land_responses(
    requests_df: DataFrame,
    url_template: str,
    landing: Folder,
    callers: int = 16,
    timeout_seconds: float = 600,
    open_url: Callable = urlopen,
) -> None:
    """Send every request and append the responses, including failures, to a Parquet table.

    The template may use ``{site_id}``, ``{tx_indicator}``, ``{start_date}`` and ``{end_date}``. At most ``callers``
    requests run concurrently. An unreachable site gets a null status and does not fail the job. Pass the ``open``
    method of a ``urllib`` opener as ``open_url`` to add credentials or a proxy.
    """

    def fetch_url(url: str) -> tuple[int | None, str | None]:
        try:
            with open_url(url, timeout=timeout_seconds) as response:
                return response.status or HTTPStatus.OK, response.read().decode(
                    errors="replace"
                )
        except HTTPError as error:
            return error.code, None
        except (OSError, HTTPException):
            return None, None

    def fetch_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Payloads can be very large, so yield one record batch per response.
        for request in (
            batch.slice(row_index, 1)
            for batch in batches
            for row_index in range(batch.num_rows)
        ):
            url_params = {
                name: quote(str(value), safe="")
                for name, value in request.to_pylist()[0].items()
            }
            status, payload = fetch_url(url_template.format(**url_params))
            yield (
                request.append_column("status_code", pa.array([status], pa.int32()))
                .append_column(
                    "fetched_at", pa.array([datetime.now(UTC)], pa.timestamp("us"))
                )
                .append_column("payload", pa.array([payload], pa.string()))
            )

    empty_df = create_empty_df(landing.spark, SCHEMAS["api_responses"])
    partitioned_df = (
        empty_df.select(REQUEST_KEY)
        .unionByName(requests_df.select(REQUEST_KEY))
        .repartition(callers, *REQUEST_KEY)
    )
    fetched_df = partitioned_df.mapInArrow(
        fetch_responses, f"{partitioned_df.schema.toDDL()}, {RESPONSE_SCHEMA}"
    )
    responses_df = fetched_df.withColumn(
        "response_id", F.xxhash64(F.lit(generate_unique_token()), *REQUEST_KEY)
    )
    responses_df.select(empty_df.columns).write.mode("append").parquet(landing.path)
