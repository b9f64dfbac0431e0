"""Tests for planning and assembling packed training sequences."""

from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tests.llm.corpora import frame, generate_text, make_texts_df
from wardledger.errors import UsageError
from wardledger.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from wardledger.llm.packing_plan import (
    enumerate_size_combinations,
    plan_sequences,
    solve_repeat_counts,
    solve_layouts,
)
from wardledger.llm.tokenizing import Tokenizer


def test_enumerates_all_size_combinations_summing_to_sequence_length():
    expected = [
        sizes[::-1]
        for sizes in combinations_with_replacement(range(13), 4)
        if sum(sizes) == 12
    ]
    assert sorted(map(tuple, enumerate_size_combinations(12, 4).tolist())) == sorted(
        expected
    )


def test_solver_reaches_least_squares_optimum():
    combinations = enumerate_size_combinations(16, 3)
    demand = np.random.default_rng(0).integers(0, 500, 17).astype(float)
    size_counts = np.array([np.bincount(sizes, minlength=17) for sizes in combinations])
    repeats = solve_repeat_counts(combinations, demand)
    negative_gradient = size_counts @ (np.arange(17) * (demand - repeats @ size_counts))
    assert repeats.min() >= 0 and negative_gradient.max() < 0.5
    assert negative_gradient[repeats > 0] == pytest.approx(0, abs=1e-6)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 50), st.integers(1, 10**12)),
    st.sampled_from([1, 7, 16, 50]),
)
def test_plan_includes_every_chunk_exactly_once(histogram, n_size_classes):
    planned_counts = Counter()
    for layout in plan_sequences(Counter(histogram), 50, 3, n_size_classes):
        assert 0 < layout.tokens <= 50 and layout.repeats > 0
        for length, count in layout.runs:
            planned_counts[length] += count * layout.repeats
    assert planned_counts == histogram


def test_least_squares_packs_most_tokens_of_large_corpus():
    lengths = (
        np.random.default_rng(0).lognormal(6.8, 0.9, 200_000).astype(int) % 4096 + 1
    )
    histogram = Counter(lengths.tolist())
    _, residual = solve_layouts(histogram, 4096, 4, 256)
    assert (
        sum(length * count for length, count in residual.items()) < 0.05 * lengths.sum()
    )
    assert lengths.sum() > 0.99 * 4096 * sum(
        layout.repeats for layout in plan_sequences(histogram, 4096, 4, 256)
    )


def test_sequences_contain_chunk_token_ids_followed_by_padding(spark, as_if_large):
    docs = make_texts_df(
        spark, [(i % 30, generate_text(i % 30, i % 30)) for i in range(90)]
    )
    packed_df = pack_chunks(
        tokenize_and_chunk(docs, Tokenizer.load("word_bpe_49k.json"), 48, end_id=2), 48
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 48, pad_id=7).collect()
    }
    chunks = packed_df.collect()
    assert plain.padding_ratio(chunks, 48) < 0.06
    assert all(
        sequences[chunk.sequence_id].ids[4 * chunk.offset :].startswith(chunk.ids)
        for chunk in chunks
    )
    for _, n_tokens, ids in sequences.values():
        assert np.frombuffer(ids, "<u4")[n_tokens:].tolist() == (
            [] if n_tokens.bit_count() == 1 else [7] * (48 - n_tokens)
        )


def test_rejects_chunks_with_oversized_or_null_length(spark):
    with pytest.raises(UsageError, match="2 pieces"):
        pack_chunks(
            frame(
                spark,
                "doc_id bigint, start bigint, length bigint",
                [(1, 0, 9), (2, 0, None), (3, 0, 8)],
            ),
            8,
        )
