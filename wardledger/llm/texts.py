"""Pass text columns to NumPy in slices of bounded size, regardless of Spark's Arrow batch size."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger.storage.shipping import ship_package

SLICE_BYTES = 2 << 20
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Per-row overhead added to the text size, which limits the row count in slices of very short texts.
ROW_BYTES = 1024


def configure_workers(spark: SparkSession) -> None:
    """Make the operators importable in Python workers and cap the Arrow batch size, unless the session already does.

    The JVM and the worker each buffer a batch off-heap, where Spark's default of 64 MB adds up quickly.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, str(2 * SLICE_BYTES))


def plain_text(text: Column | str) -> Column:
    """Sanitize text for the operators, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    *text_cols: Column | str,
    slice_bytes: int = SLICE_BYTES
) -> Column:
    """Apply ``func`` to full texts as an Arrow UDF. It takes one array per text column and returns a value per row."""
    configure_workers(SparkSession.active())

    @F.arrow_udf(return_type)
    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        row_slices = _slice_by_bytes(columns, slice_bytes)
        return pa.concat_arrays(
            [
                func(*(column[row_slice] for column in columns))
                for row_slice in row_slices
            ]
        )

    return apply_in_slices(*map(plain_text, text_cols))


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Map each slice of ``df``, which must have a ``text`` column, to any number of output rows."""
    configure_workers(df.sparkSession)
    sanitized_df = df.withColumn("text", plain_text("text"))
    return sanitized_df.mapInArrow(
        lambda batches: map(func, slice_batches(batches)), schema
    )


def slice_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose ``text`` column holds at most ``slice_bytes`` plus one text."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in _slice_by_bytes([batch["text"]], slice_bytes)
        )


def _slice_by_bytes(
    columns: list[pa.Array] | tuple[pa.Array, ...], slice_bytes: int
) -> Iterator[slice]:
    row_sizes = (
        sum(pc.binary_length(column).to_numpy().astype(np.int64) for column in columns)
        + ROW_BYTES
    )
    starts = np.flatnonzero(
        np.diff(np.cumsum(row_sizes) // slice_bytes, prepend=-1)
    ).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(row_sizes)]))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair of start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


@dataclass(frozen=True)
class Words:
    """Lowercased texts split on whitespace. Text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``.

    Words are dictionary-encoded, so expensive operations run once per distinct word and are mapped back through
    ``codes``. A blank text has one empty word.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split a batch of texts into dictionary-encoded words."""
        word_lists = pc.utf8_split_whitespace(
            pc.utf8_trim_whitespace(pc.utf8_lower(texts))
        )
        encoded = word_lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            word_lists.offsets.to_numpy().astype(np.int64),
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)
