"""Document toxicity scoring based on lexicon hits and their context.

Each word is looked up in a lexicon that also matches misspellings. The surrounding words determine whether a hit is
used directly or only mentioned (quoted or reported). Each kind of evidence is summed over its highest-scoring sliding
window, so abuse at the end of a long document counts in full. A logistic regression model maps the two sums and the
text length to a probability.

Texts without a hit, including null and empty ones, score 0. Scoring takes a single pass and no shuffle.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.llm.lexicon import Lexicon, fit_lexicon
from wardledger.llm.prob_minhash import build_shingle_bags
from wardledger.llm.texts import Words, apply_text_udf
from wardledger.llm.training import sample_labelled_documents, sigmoid
from wardledger.storage.scratch import materialize

# In words: the evidence window size, the maximum quotation length, and how far before a hit a cue may appear.
STRETCH, QUOTATION_REACH, CUE_REACH = 200, 25, 5

# Quotation marks that begin or end a token.
OPENS_QUOTE = r"""^[(\[]?["'“„‘«]"""
CLOSES_QUOTE = r"""["'”“’»][.,;:!?)\]]*$"""

# Cue words for reported speech and for direct address, in English, German, French and Spanish.
REPORTING_CUES = """said says wrote writes called calling quoted shouted word words term terms slur insult
    sagte schrieb nannte wort begriff dit écrit traité mot terme dijo escribió llamó palabra término""".split()
SECOND_PERSON_CUES = "you your you're bist dich toi t'es eres usted".split()

# Confidence that a hit is only a mention when it is inside quotation marks, and when it follows a reporting cue.
QUOTED, REPORTED = 0.8, 0.6

# Log-odds coefficients for direct-use evidence, mention evidence and log length, then the intercept. Fitting starts
# from this prior and is regularized towards it, so cases missing from the labels, such as quotations, score sensibly.
PRIOR_COEFFICIENTS = (1.0, 0.05, -0.5, -4.0)
PRIOR_PRECISION = (4.0, 100.0, 4.0, 0.25)
NEWTON_STEPS = 60


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the coefficients that weight its hits. ``ToxicityModel(Lexicon.of(terms))`` needs no labels."""

    lexicon: Lexicon
    coefficients: tuple[float, ...] = PRIOR_COEFFICIENTS

    def score(self, text: Column | str) -> Column:
        """Return the probability, from 0 to 1, that the text as a whole is toxic."""
        return apply_text_udf(
            lambda texts: pa.array(self.probabilities(texts)), "double", text
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity probabilities for a batch of texts."""
        features = _extract_features(self.lexicon, texts)
        return np.where(_has_hit(features), sigmoid(features @ self.coefficients), 0.0)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_size: int = 30_000,
    max_entries: int = 20_000,
) -> ToxicityModel:
    """Fit a model on at most ``sample_size`` rows of ``labels`` (the id and a ``label``, 1 for toxic).

    Near-duplicates count once, as they would make every rare word of one toxic text look abusive. The lexicon holds
    at most ``max_entries`` of each kind. Unless both classes are present, it is empty and nothing scores as toxic.
    """
    labelled_df = sample_labelled_documents(docs, labels, sample_size, id_col, text_col)
    duplicate_groups = labelled_df.withColumn(
        "family", apply_text_udf(_min_shingle_hash, "bigint", "text")
    ).groupBy("family", "label")
    sample_df = materialize(
        duplicate_groups.agg(
            F.min("draw").alias("draw"), F.min_by("text", "draw").alias("text")
        )
    )
    lexicon = fit_lexicon(sample_df, max_entries)
    features_col = apply_text_udf(
        lambda texts: pa.array(_extract_features(lexicon, texts).tolist()),
        "array<double>",
        "text",
    )
    rows = sorted(
        sample_df.select("draw", "label", features_col.alias("features")).collect()
    )
    features = np.array([row.features for row in rows]).reshape(
        -1, len(PRIOR_COEFFICIENTS)
    )
    has_hit = _has_hit(features)
    return ToxicityModel(
        lexicon,
        _fit_logistic(
            features[has_hit], np.array([row.label for row in rows])[has_hit]
        ),
    )


def _min_shingle_hash(texts: pa.Array) -> pa.Array:
    bags = build_shingle_bags(texts, 5)
    return pa.array(bags.shingles[bags.bounds[:-1]].view(np.int64))


def _has_hit(features: np.ndarray) -> np.ndarray:
    return features[:, :2].any(axis=1)


def _extract_features(lexicon: Lexicon, texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text, in the order of ``PRIOR_COEFFICIENTS``."""
    words = Words.of(texts)
    weights = lexicon.weigh(words.vocabulary)
    hits = np.flatnonzero((weights > 0)[words.codes])
    doc_idx = np.searchsorted(words.bounds, hits, side="right") - 1
    # Count consecutive repeats of a word as a single hit.
    is_run_start = (hits == words.bounds[doc_idx]) | (
        words.codes[hits] != words.codes[hits - 1]
    )
    hits = hits[is_run_start]
    doc_idx = doc_idx[is_run_start]
    window_ends = np.searchsorted(
        hits, np.minimum(hits + STRETCH, words.bounds[doc_idx + 1])
    )
    mention_scores = _mention_scores(words, hits, doc_idx)
    features = np.column_stack(
        [np.zeros((len(texts), 2)), np.log1p(words.lengths), np.ones(len(texts))]
    )
    for feature_idx, fraction in enumerate((1 - mention_scores, mention_scores)):
        evidence = np.append(weights[words.codes[hits]] * fraction, 0)
        window_bounds = np.column_stack([np.arange(len(hits)), window_ends]).ravel()
        np.maximum.at(
            features[:, feature_idx],
            doc_idx,
            np.add.reduceat(evidence, window_bounds)[::2],
        )
    return features


def _mention_scores(words: Words, hits: np.ndarray, doc_idx: np.ndarray) -> np.ndarray:
    """Return the confidence, from 0 to 1, that each hit is quoted or reported rather than used directly."""
    doc_start = words.bounds[doc_idx]
    doc_end = words.bounds[doc_idx + 1]

    def find_positions(vocab_mask: pa.Array) -> np.ndarray:
        return np.concatenate(
            [
                [-1],
                np.flatnonzero(np.asarray(vocab_mask)[words.codes]),
                [len(words.codes)],
            ]
        )

    def find_last(positions: np.ndarray, limit: np.ndarray) -> np.ndarray:
        return positions[np.searchsorted(positions, limit, side="right") - 1]

    open_quotes, close_quotes = (
        find_positions(pc.match_substring_regex(words.vocabulary, pattern))
        for pattern in (OPENS_QUOTE, CLOSES_QUOTE)
    )
    quote_start = find_last(open_quotes, hits)
    quote_end = close_quotes[np.searchsorted(close_quotes, hits)]
    is_quote_open = (quote_start >= doc_start) & (
        find_last(close_quotes, hits - 1) < quote_start
    )
    is_quoted = (
        is_quote_open
        & (quote_end < doc_end)
        & (quote_end - quote_start < QUOTATION_REACH)
    )

    trimmed_vocab = pc.utf8_trim(words.vocabulary, string.punctuation)
    cue_positions = (
        find_positions(pc.is_in(trimmed_vocab, pa.array(cues, trimmed_vocab.type)))
        for cues in (REPORTING_CUES, SECOND_PERSON_CUES)
    )
    is_reported, is_addressed = (
        find_last(positions, hits - 1) >= np.maximum(doc_start, hits - CUE_REACH)
        for positions in cue_positions
    )
    return 1 - (1 - QUOTED * is_quoted) * (
        1 - REPORTED * (is_reported & (is_quoted | ~is_addressed))
    )


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Return the MAP estimate of the logistic coefficients, using Newton's method with a bounded step size."""
    prior = np.array(PRIOR_COEFFICIENTS)
    precision = np.diag(PRIOR_PRECISION)
    coefficients = prior
    for _ in range(NEWTON_STEPS):
        predicted = sigmoid(features @ coefficients)
        gradient = features.T @ (predicted - labels) + precision @ (
            coefficients - prior
        )
        step = np.linalg.solve(
            features.T * (predicted * (1 - predicted)) @ features + precision, gradient
        )
        coefficients = coefficients - step / max(1, 2 * np.abs(step).max())
    return tuple(coefficients.tolist())
