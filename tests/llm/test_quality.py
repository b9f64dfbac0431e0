"""Tests for the byte-level quality classifier. The low-quality texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import frame, generate_text, make_texts_df, words
from wardledger.llm.byte_cnn import CHUNK_BYTES, ByteNetwork
from wardledger.llm.quality import fit_quality_model
from wardledger.llm.training import sample_labelled_documents

LABELS_SCHEMA = "doc_id bigint, label int"


def generate_low_quality_text(seed: object, n_words: int) -> str:
    return " ~~ ".join(words(seed, n_words))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(
            rng.normal(0, 0.2, weight.shape)
            for weight in ByteNetwork.untrained(rng).weights
        )
    )
    documents = rng.integers(0, 257, (4, 2, CHUNK_BYTES))
    labels = np.array([0, 1, 1, 0])

    def compute_loss() -> float:
        log_odds = (
            network.log_odds(documents.reshape(-1, CHUNK_BYTES))
            .reshape(4, 2)
            .mean(axis=1)
        )
        return np.mean(np.logaddexp(0, log_odds) - labels * log_odds)

    for weight, gradient in zip(
        network.weights, network.gradients(documents, labels), strict=True
    ):
        max_gradient_index = np.abs(gradient).argmax()
        baseline_loss = compute_loss()
        weight.flat[max_gradient_index] += 1e-7
        assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
            gradient.flat[max_gradient_index], rel=1e-3
        )


def test_score_depends_on_entire_text(spark):
    docs = make_texts_df(
        spark,
        [
            (n, generate_text(n, 120) if n % 3 else generate_low_quality_text(n, 120))
            for n in range(90)
        ],
    )
    model = fit_quality_model(
        docs,
        frame(spark, LABELS_SCHEMA, [(n, int(n % 3 > 0)) for n in range(90)]),
        steps=150,
    )
    clean_text = generate_text("new", 400)
    clean_score, light_noise_score, heavy_noise_score = model.probabilities(
        pa.array(
            [
                clean_text,
                clean_text[:-4] + " ~~ ",
                clean_text + generate_low_quality_text("new", 20_000),
            ]
        )
    )
    assert (
        clean_score > 0.9
        and clean_score > light_noise_score
        and heavy_noise_score < 0.1
    )


def test_scores_default_to_one_half_without_labels(spark):
    docs = make_texts_df(spark, [(1, "some text"), (2, None)])
    model = fit_quality_model(docs, frame(spark, LABELS_SCHEMA, []))
    assert docs.select(model.score("text")).collect() == [(0.5,), (0.5,)]


def test_sample_respects_limit_and_excludes_null_or_conflicting_labels(spark):
    docs = make_texts_df(
        spark, [(i % 10, f"text {i % 10}") for i in range(30)] + [(None, "no id")]
    )
    labels_df = frame(
        spark,
        LABELS_SCHEMA,
        [(1, 1), (1, 1), (2, 0), (3, 0), (3, 1), (4, None), (5, 1), (None, 1), (99, 1)],
    )
    sample_df = sample_labelled_documents(docs, labels_df, 9, "doc_id", "text").select(
        "text", "label"
    )
    assert sorted(sample_df.collect()) == [("text 1", 1), ("text 2", 0), ("text 5", 1)]
    assert sample_labelled_documents(docs, labels_df, 2, "doc_id", "text").count() == 2
