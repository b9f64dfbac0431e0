"""Naive reference implementations used to verify the operators."""

import os
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from functools import cache
from itertools import combinations

import numpy as np
import tokenizers
from pyspark.sql import Row


@cache
def _load_reference_tokenizer(file_name: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], file_name)
    )


def token_ids(text: str | None, file_name: str = "word_bpe_49k.json") -> list[int]:
    """Encode the full text in a single call and return its token ids."""
    return (
        _load_reference_tokenizer(file_name)
        .encode(text or "", add_special_tokens=False)
        .ids
    )


def shingles(text: str | None) -> Counter:
    """Count the occurrences of each five-word shingle."""
    words = (text or "").lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    )


def similarity(left: Counter, right: Counter) -> float:
    """Compute the probability Jaccard similarity directly from its definition."""
    x, y = np.array([(left[shingle], right[shingle]) for shingle in left | right]).T
    return sum(1 / np.maximum(x / x[i], y / y[i]).sum() for i in np.flatnonzero(x * y))


def find_near_duplicate_clusters(texts: Mapping[int, str | None]) -> dict[int, int]:
    """Map each document id to the smallest id in its cluster, comparing all pairs that share a shingle."""
    bags = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, bag in bags.items():
        for shingle in bag:
            inverted_index[shingle].append(doc_id)
    clusters = {doc_id: doc_id for doc_id in texts}
    for a, b in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        containment = (
            sum(count for shingle, count in bags[a].items() if shingle in bags[b])
            / bags[a].total()
        )
        if (
            clusters[a] != clusters[b]
            and containment > 0.7
            and similarity(bags[a], bags[b]) >= 0.8 - 1e-9
        ):
            min_label, max_label = sorted((clusters[a], clusters[b]))
            clusters = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in clusters.items()
            }
    return clusters


def padding_ratio(chunks: Sequence[Row], sequence_length: int) -> float:
    """Return the fraction of padding, asserting that sequence ids and offsets are contiguous and nothing overflows."""
    token_counts = Counter()
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        assert chunk.offset == token_counts[chunk.sequence_id]
        token_counts[chunk.sequence_id] += chunk.length
    assert sorted(token_counts) == list(range(len(token_counts)))
    assert max(token_counts.values(), default=0) <= sequence_length
    return (
        1 - token_counts.total() / (sequence_length * len(token_counts))
        if token_counts
        else 0.0
    )
