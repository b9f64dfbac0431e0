"""Tests for batching and converting text columns for NumPy processing."""

import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.corpora import frame, make_texts_df
from wardledger.llm.language_id import fit_language_model
from wardledger.llm.lexicon import Lexicon
from wardledger.llm.quality import fit_quality_model
from wardledger.llm.texts import ROW_BYTES, slice_batches
from wardledger.llm.tokenizing import Tokenizer
from wardledger.llm.toxicity import ToxicityModel


def test_batch_slices_are_bounded_and_never_split_texts():
    texts = ["x" * length for length in (0, 3_000, 90_000, 1, 0, 4_000, 4_000, 4_000)]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], 8_192)
    ]
    assert sum(slices, []) == texts
    assert all(
        sum(len(text) + ROW_BYTES for text in batch_slice[1:]) <= 8_192
        for batch_slice in slices
    )


def test_scores_table_with_only_null_and_empty_texts(spark):
    docs = make_texts_df(spark, [(1, None), (2, "")]).withColumn("lang", F.lit("en"))
    quality_model = fit_quality_model(
        docs, frame(spark, "doc_id bigint, label int", [(1, 0), (2, 1)]), steps=2
    )
    scores_df = docs.select(
        F.round(quality_model.score("text"), 1),
        ToxicityModel(Lexicon.of(["term"])).score("text"),
        fit_language_model(docs).identify("text")["language"],
        Tokenizer.load("word_bpe_49k.json").count("text"),
    )
    assert scores_df.collect() == [(0.5, 0.0, "und", 0)] * 2


def test_invalid_utf8_does_not_prevent_scoring_remaining_text(spark):
    # The text deliberately contains invalid UTF-8.
    docs = frame(spark, "text binary", [(b"\xff\xc3 term term2 \xc3",)]).select(
        F.col("text").cast("string")
    )
    assert (
        docs.select(ToxicityModel(Lexicon.of(["term"])).score("text")).first()[0] > 0.5
    )
