"""Shared streaming helpers for deduplication and micro-batch processing."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardledger.session import session_settings
from wardledger.storage.folders import Folder, write_and_count
from wardledger.storage.scratch import short_lived_copies

# Keyword arguments for ``DataStreamWriter.trigger``, such as {"availableNow": True}; None runs batches back to back.
Trigger = Mapping[str, Any] | None

# Applied unless the session overrides them. State grows with the number of records seen, so it is kept off-heap.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
STREAM_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def batch_time() -> Column:
    """Return the timestamp identifying the batch, in microseconds. Spark checkpoints it, so it is stable on replay."""
    return F.unix_micros(F.current_timestamp())


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each key once, in the batch where it first appears, with aggregates over its rows in that batch.

    A streaming ``dropDuplicates`` shuffles every duplicate of a key to one task. Using an aggregation instead lets
    Spark combine duplicates map-side before the shuffle.
    """
    grouped = stream_df.withColumn("_batch", batch_time()).groupBy(*keys)
    return (
        grouped.agg((F.min("_batch") == F.max("_batch")).alias("_new"), *aggregates)
        .filter("_new")
        .drop("_new")
    )


def start(
    writer: DataStreamWriter, checkpoint: Folder, trigger: Trigger
) -> StreamingQuery:
    """Start a query with the given checkpoint and trigger, using ``STREAM_DEFAULTS`` for any unset config keys."""
    spark = checkpoint.spark
    writer = writer.option("checkpointLocation", checkpoint.path_of("query"))
    defaults = {
        key: value
        for key, value in STREAM_DEFAULTS.items()
        if spark.conf.get(key, None) is None
    }
    with session_settings(spark, defaults):
        return (writer.trigger(**trigger) if trigger else writer).start()


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: Folder,
    trigger: Trigger,
) -> StreamingQuery:
    """Call ``handler(batch_df, batch_id)`` for each non-empty batch. A batch may be replayed after a restart.

    The batch is materialized for the duration of the call, so the handler can read it repeatedly without updating
    the streaming state twice, and Spark has size statistics for join planning. Anything else the handler
    materializes is deleted along with the batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with checkpoint.draft() as staging_dir, short_lived_copies(checkpoint):
            path = checkpoint.path_of(f"{staging_dir}/rows")
            if write_and_count(batch_df, path):
                handler(
                    checkpoint.spark.read.schema(batch_df.schema).parquet(path),
                    batch_id,
                )

    return start(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        checkpoint,
        trigger,
    )
