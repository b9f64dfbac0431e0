"""Score document quality with a byte-level convolutional network.

Each text is split into overlapping chunks that cover every byte. The network scores each chunk, and the mean
of their log odds gives the document's probability. Scoring takes one pass with no shuffle.

A null text is scored as an empty text, which is one chunk of padding. With no training labels, every score is 0.5.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from wardledger.llm.byte_cnn import CHUNK_BYTES, PADDING, ByteNetwork, train_network
from wardledger.llm.texts import (
    lengths_to_offsets,
    concat_ranges,
    apply_text_udf,
    utf8_bytes,
)
from wardledger.llm.training import sample_labelled_documents, sigmoid

CHUNK_STRIDE = CHUNK_BYTES - 16

# Small enough for a batch's convolution activations to fit in the CPU cache.
CHUNK_BATCH_SIZE = 16


@dataclass(frozen=True)
class QualityModel:
    """A fitted, picklable classifier of about 130 kB."""

    network: ByteNetwork

    def score(self, text: Column | str) -> Column:
        """Return the probability, from 0 to 1, that the full text has label 1."""
        return apply_text_udf(
            lambda texts: pa.array(self.probabilities(texts)), "double", text
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Score a batch of texts."""
        content, offsets = utf8_bytes(texts)
        chunk_counts = 1 + -(
            -np.maximum(np.diff(offsets) - CHUNK_BYTES, 0) // CHUNK_STRIDE
        )
        starts, ends = _evenly_spaced_chunk_bounds(offsets, chunk_counts)
        batches = (
            slice(i, i + CHUNK_BATCH_SIZE)
            for i in range(0, len(starts), CHUNK_BATCH_SIZE)
        )
        log_odds = [
            self.network.log_odds(
                _extract_chunk_bytes(content, starts[batch], ends[batch])
            )
            for batch in batches
        ]
        return sigmoid(
            np.add.reduceat(
                np.concatenate(log_odds), lengths_to_offsets(chunk_counts)[:-1]
            )
            / chunk_counts
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_size: int = 6_000,
    chunks_per_document: int = 8,
    steps: int = 600,
    seed: int = 0,
) -> QualityModel:
    """Train a quality classifier on ``labels`` (the id column and a ``label`` of 0 or 1).

    Training samples at most ``sample_size`` documents and takes ``chunks_per_document`` evenly spaced chunks from
    each, so the training data is capped at 25 MB by default, regardless of corpus size.
    """

    def extract_training_chunks(texts: pa.Array) -> pa.Array:
        content, offsets = utf8_bytes(texts)
        chunks = _extract_chunk_bytes(
            content,
            *_evenly_spaced_chunk_bounds(
                offsets, np.full(len(texts), chunks_per_document)
            ),
        )
        return pa.array(
            [doc_chunks.tobytes() for doc_chunks in chunks.reshape(len(texts), -1)]
        )

    sample_df = sample_labelled_documents(docs, labels, sample_size, id_col, text_col)
    rows = sorted(
        sample_df.select(
            "draw",
            "label",
            apply_text_udf(extract_training_chunks, "binary", "text").alias("chunks"),
        ).collect()
    )
    inputs = np.frombuffer(b"".join(row.chunks for row in rows), np.uint16)
    targets = np.array([row.label for row in rows])
    return QualityModel(
        train_network(
            inputs.reshape(-1, chunks_per_document, CHUNK_BYTES), targets, steps, seed
        )
    )


def _evenly_spaced_chunk_bounds(
    offsets: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end offsets for ``counts`` chunks per text, evenly spaced from its first byte to its last."""
    text_idx = np.repeat(np.arange(len(counts)), counts)
    max_start = np.maximum(np.diff(offsets) - CHUNK_BYTES, 0)
    starts = (
        offsets[text_idx]
        + concat_ranges(0, counts)
        * max_start[text_idx]
        // np.maximum(counts - 1, 1)[text_idx]
    )
    return starts, np.minimum(starts + CHUNK_BYTES, offsets[text_idx + 1])


def _extract_chunk_bytes(
    content: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = starts[:, None] + np.arange(CHUNK_BYTES)
    in_bounds = positions < ends[:, None]
    chunks = np.full(positions.shape, PADDING, np.uint16)
    chunks[in_bounds] = content[positions[in_bounds]]
    return chunks
