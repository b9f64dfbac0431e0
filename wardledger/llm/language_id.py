"""Language identification using a nearest-centroid classifier over character n-gram vectors.

Each text is encoded as an L2-normalised TF-IDF vector of hashed letter 1- to 3-grams. Spherical k-means fits several
centroids per language to cover different scripts, dialects and registers. The score is the cosine similarity to the
nearest centroid, and a text is rejected if it scores well below that language's training texts.

Null texts and texts without letters are labelled ``und`` with score 0 and rejected, as is every text if the model is
empty. Rows with a null language are excluded from training, and texts are deduplicated when sampling.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardledger.llm.texts import (
    plain_text,
    configure_workers,
    slice_batches,
    apply_text_udf,
)
from wardledger.storage.scratch import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 14
NUM_FEATURES = 1 << FEATURE_BITS
HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Feature vectors are dense, so keep slices small: at most 128 texts.
SLICE_BYTES = 1 << 17
KMEANS_ITERATIONS = 12

# The rejection threshold is this fraction of the 2nd-percentile cosine similarity in the language's training sample.
REJECTION_SHARE, REJECTION_QUANTILE = 0.75, 0.02

OTHER, MARK, LETTER = 0, 1, 2


@dataclass(frozen=True)
class LanguageModel:
    """Unit-length ``centroids``, each with a label in ``languages`` and a rejection threshold in ``least_cosines``."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least_cosines: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Classify the whole text, returning a struct of the nearest ``language``, ``score`` and ``rejected`` flag."""
        return_type = "struct<language: string, score: double, rejected: boolean>"
        return apply_text_udf(
            self._identify, return_type, text, slice_bytes=SLICE_BYTES
        )

    def _identify(self, texts: pa.Array) -> pa.Array:
        counts = _count_ngrams(texts)
        # Column 0 is the undetermined language. It is selected when the text has no letters or there are no centroids.
        und_scores = np.where(counts.any(axis=1), -1.0, 0.0)
        cosines = np.column_stack(
            [und_scores, _tfidf_vectors(counts, self.idf) @ self.centroids.T]
        )
        nearest = cosines.argmax(axis=1)
        score = cosines.max(axis=1).clip(0, 1)
        rejected = score < np.append(np.inf, self.least_cosines)[nearest]
        language = pa.array([UNDETERMINED, *self.languages]).take(nearest)
        return pa.StructArray.from_arrays(
            [language, score, rejected], ["language", "score", "rejected"]
        )


def fit_language_model(
    docs: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    centroids_per_language: int = 4,
    sample_per_language: int = 600,
    max_languages: int = 500,
) -> LanguageModel:
    """Fit a language identification model on labelled documents.

    Document frequencies are computed over all labelled documents. The centroids are fitted on a bounded sample: at
    most ``sample_per_language`` texts for each of the ``max_languages`` most frequent languages.
    """
    configure_workers(docs.sparkSession)
    texts = docs.select(F.col(lang_col).cast("string"), plain_text(text_col)).toDF(
        "lang", "text"
    )
    texts = texts.filter(F.col("lang").isNotNull())
    idf = _inverse_document_frequencies(texts)

    def fit_centroids(key: tuple[pa.Scalar, ...], sample: pa.Table) -> pa.Table:
        batches = slice_batches(sample.sort_by("draw").to_batches(), SLICE_BYTES)
        vectors = np.concatenate(
            [_tfidf_vectors(_count_ngrams(batch["text"]), idf) for batch in batches]
        )
        centroids = _spherical_k_means(vectors, centroids_per_language)
        min_cosine = REJECTION_SHARE * float(
            np.quantile((vectors @ centroids.T).max(axis=1), REJECTION_QUANTILE)
        )
        rows = [
            {
                "lang": key[0].as_py(),
                "centroid": centroid.tobytes(),
                "least": min_cosine,
            }
            for centroid in centroids
        ]
        return pa.Table.from_pylist(rows)

    samples = _sample_by_language(
        texts.filter(F.col("text").rlike(r"\p{L}")), sample_per_language, max_languages
    )
    rows = sorted(
        samples.groupBy("lang")
        .applyInArrow(fit_centroids, "lang string, centroid binary, least double")
        .collect()
    )
    centroids = np.frombuffer(
        b"".join(row.centroid for row in rows), np.float32
    ).reshape(-1, NUM_FEATURES)
    return LanguageModel(
        idf,
        centroids,
        [row.lang for row in rows],
        np.array([row.least for row in rows]),
    )


def _sample_by_language(
    texts: DataFrame, sample_size: int, max_languages: int
) -> DataFrame:
    """Sample the ``sample_size`` lowest-hash distinct texts per language, prefiltering to keep the shuffle small."""
    hashed = texts.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("text"), 11) / float(1 << 53)
    )
    text_counts = hashed.groupBy("lang").agg(
        F.approx_count_distinct("draw").alias("n_texts")
    )
    languages = materialize(
        text_counts.orderBy(F.desc("n_texts"), "lang").limit(max_languages)
    )
    candidates = hashed.join(F.broadcast(languages), "lang").filter(
        F.col("draw") * F.col("n_texts") < 2 * sample_size + 50
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        candidates.distinct()
        .withColumn("place", rank)
        .filter(F.col("place") <= sample_size)
    )


def _inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Count the partition's documents containing each feature. An extra last entry counts all its documents."""
        doc_counts = np.zeros(NUM_FEATURES + 1, np.int64)
        for batch in slice_batches(batches, SLICE_BYTES):
            doc_counts += np.append(
                np.count_nonzero(_count_ngrams(batch["text"]), axis=0), len(batch)
            )
        yield pa.record_batch(
            [np.flatnonzero(doc_counts), doc_counts[doc_counts > 0]],
            names=["feature", "holders"],
        )

    partial_counts = texts.select("text").mapInArrow(
        count_doc_frequencies, "feature bigint, holders bigint"
    )
    frequencies = np.zeros(NUM_FEATURES + 1)
    for feature, doc_count in (
        partial_counts.groupBy("feature").sum("holders").collect()
    ):
        frequencies[feature] = doc_count
    return (1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))).astype(
        np.float32
    )


def _spherical_k_means(vectors: np.ndarray, k: int) -> np.ndarray:
    """Fit up to ``k`` unit-length centroids, initialised from the first ``k`` vectors."""
    centroids = vectors[:k]
    for _ in range(KMEANS_ITERATIONS):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = _l2_normalize(
            (np.unique(nearest)[:, None] == nearest).astype(np.float32) @ vectors
        )
    return centroids


def _tfidf_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute normalised TF-IDF vectors. Raw counts let each language in a mixed text contribute proportionally."""
    return _l2_normalize(counts.astype(np.float32) * idf)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors
        / np.sqrt(np.einsum("ij,ij->i", vectors, vectors)).clip(min=1e-9)[:, None]
    )


def _count_ngrams(texts: pa.Array) -> np.ndarray:
    """Return a texts x features count matrix. Each run of separators acts as one space, which n-grams never cross."""
    lowered = pc.utf8_lower(texts).to_pylist()
    code_points = np.frombuffer(f" {' '.join(lowered)} ".encode("utf-32-le"), np.uint32)
    offsets = np.cumsum([0, *(len(text) + 1 for text in lowered)])
    char_classes = _character_classes()[code_points]
    in_word = char_classes != OTHER
    letters = code_points * in_word
    row_offsets = np.repeat(np.arange(len(lowered)) * NUM_FEATURES, np.diff(offsets))
    flat_indices = []
    hashes = np.zeros(len(code_points), np.uint32)
    for size in range(1, min(MAX_NGRAM_LENGTH, len(code_points)) + 1):
        n_grams = len(code_points) - max(size - 1, 1)
        hashes = (
            hashes[:n_grams] + letters[size - 1 :][:n_grams] + 1
        ) * HASH_MULTIPLIER
        inner_masks = [in_word[position:][:n_grams] for position in range(1, size - 1)]
        counts = (
            np.logical_and.reduce(inner_masks)
            if inner_masks
            else in_word[:n_grams] | in_word[size - 1 :][:n_grams]
        )
        flat_indices.append(
            (row_offsets[:n_grams] + (hashes >> (32 - FEATURE_BITS)))[counts]
        )
    counts = np.bincount(
        np.concatenate(flat_indices), minlength=len(lowered) * NUM_FEATURES
    ).reshape(-1, NUM_FEATURES)
    counts[np.maximum.reduceat(char_classes, offsets[:-1]) != LETTER] = 0
    return counts


@cache
def _character_classes() -> np.ndarray:
    """Build a lookup table mapping every code point to ``LETTER``, ``MARK`` or ``OTHER``."""
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    char_classes = np.full(len(characters), OTHER, np.uint8)
    for char_class, pattern in ((LETTER, r"\p{L}+"), (MARK, r"\p{M}+")):
        for match in regex.finditer(pattern, characters):
            char_classes[match.start() : match.end()] = char_class
    return char_classes
