"""Pack tokenized documents into training sequences with little padding.

:func:`tokenize_and_chunk` produces chunks of token ids, :func:`pack_chunks` assigns them to sequences and
:func:`assemble_sequences` concatenates them. Only the histogram of chunk lengths is collected to the driver, where
``packing_plan`` computes a plan using non-negative least squares. Each chunk is assigned a slot by its rank among
chunks of the same length.

Documents are split only if they exceed the context window. A null or empty text yields just the end token. Every input
row is packed regardless of its id, so rows are not deduplicated. Other columns are ignored.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger.errors import UsageError
from wardledger.llm.packing_plan import SequenceLayout, plan_sequences
from wardledger.llm.texts import lengths_to_offsets, map_slices, concat_ranges
from wardledger.llm.tokenizing import Tokenizer
from wardledger.operators.numbering import add_group_row_index
from wardledger.storage.scratch import materialize_and_count

# Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")
SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "repeats",
    "first_sequence",
    "first_offset",
)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_length: int,
    end_id: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the ids into chunks of ``max_length`` plus any remainder.

    Each chunk has a ``doc_id``, a ``start`` offset in the document, a ``length``, its token ``ids`` and the document's
    total token count, ``doc_tokens``.
    """

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, doc_offsets = tokenizer.encode(batch["text"])
        ids = np.insert(ids, doc_offsets[1:], end_id).astype(TOKEN_ID_DTYPE, copy=False)
        doc_tokens = np.diff(doc_offsets) + 1
        n_chunks = -(-doc_tokens // max_length)
        doc_indices = np.repeat(np.arange(len(batch)), n_chunks)
        start = concat_ranges(0, n_chunks) * max_length
        length = np.minimum(doc_tokens[doc_indices] - start, max_length)
        byte_offsets = pa.array(
            lengths_to_offsets(length) * TOKEN_ID_DTYPE.itemsize, pa.int32()
        )
        binary_ids = pa.Array.from_buffers(
            pa.binary(),
            len(doc_indices),
            [None, byte_offsets.buffers()[1], pa.py_buffer(ids)],
        )
        columns = [
            batch["doc_id"].take(doc_indices),
            start,
            length,
            binary_ids,
            doc_tokens[doc_indices],
        ]
        return pa.record_batch(
            columns, names=["doc_id", "start", "length", "ids", "doc_tokens"]
        )

    texts = docs.select(F.col(id_col).cast("bigint"), text_col).toDF("doc_id", "text")
    return map_slices(
        texts,
        chunk_batch,
        "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint",
    )


def pack_chunks(
    chunks: DataFrame, max_length: int, *, max_depth: int = 4, n_length_bins: int = 256
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence, both zero-based and without gaps.

    Chunks need ``doc_id``, ``start`` and a ``length`` from 1 to ``max_length``; other columns are passed through.
    The solver tries combinations of up to ``max_depth`` chunks, with lengths rounded up into ``n_length_bins`` bins.
    """
    chunk_hash = F.xxhash64("doc_id", "start").alias("draw")
    sort_key = F.struct(chunk_hash, F.monotonically_increasing_id().alias("number"))
    rows = chunks.drop("sequence_id", "offset").select(
        F.struct("*").alias("piece"), "length", sort_key.alias("order")
    )
    rows, n_invalid = materialize_and_count(
        rows, ~F.col("length").between(1, max_length).eqNullSafe(True)
    )
    if n_invalid:
        raise UsageError(
            f"{n_invalid} pieces do not have a length from 1 to {max_length}"
        )
    histogram = Counter(dict(rows.groupBy("length").count().collect()))
    slots = _build_slot_table(
        chunks.sparkSession,
        plan_sequences(histogram, max_length, max_depth, n_length_bins),
    )
    rank = F.col("rank")
    join_condition = (
        (F.col("length") == F.col("slot_length"))
        & (rank >= F.col("first_rank"))
        & (rank < F.col("end_rank"))
    )
    packed_chunks = add_group_row_index(rows, "length", "order", "rank").join(
        F.broadcast(slots), join_condition
    )
    return packed_chunks.select(
        "piece.*",
        F.expr("first_sequence + (rank - first_rank) % repeats").alias("sequence_id"),
        F.expr("first_offset + ((rank - first_rank) div repeats) * length").alias(
            "offset"
        ),
    )


def _build_slot_table(spark: SparkSession, layouts: list[SequenceLayout]) -> DataFrame:
    """Map each length's rank ranges to sequences. Like the plan, the table's size is bounded by the context window."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for runs, repeats in layouts:
        offset = 0
        for length, count in runs:
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * repeats,
                    repeats,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats
    columns = np.array(rows, np.int64).reshape(-1, len(SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(list(columns), names=SLOT_COLUMNS))


def assemble_sequences(
    packed_chunks: DataFrame, max_length: int, pad_id: int
) -> DataFrame:
    """Concatenate chunks into one row per ``sequence_id``, with its ``ids`` and the count of non-padding ``tokens``.

    Sequences are padded to ``max_length`` unless their length is a power of two, as those batch well without padding.
    """
    ordered_ids = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), ordered_ids.alias("parts")
    )
    ids = F.aggregate("parts", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    n_tokens = F.col("tokens")
    padded = F.rpad(
        ids,
        max_length * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    is_power_of_two = n_tokens.bitwiseAND(n_tokens - 1) == 0
    return sequences.select(
        "sequence_id",
        "tokens",
        F.when(is_power_of_two, ids).otherwise(padded).alias("ids"),
    )
