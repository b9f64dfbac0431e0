"""Weighted word shingles, ProbMinHash signatures (Ertl, 2020) and exact probability Jaccard similarity.

The probability Jaccard similarity of two weighted sets x and y (Moulton and Jiang, 2018) is the sum, over shared
elements i, of ``1 / sum_j max(x_j / x_i, y_j / y_i)``. It reduces to standard Jaccard similarity when all weights are
equal, and it is the probability that two signatures match at any given position.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from wardledger.llm.texts import Words, lengths_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, FIRST_MIX, SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

# Bits of each random 64-bit value that select an arrival's signature position. The rest determine its waiting time.
POSITION_BITS = 24
SHINGLE_BATCH_SIZE = 4_096

ShingleBag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ShingleBags:
    """The sorted, distinct ``shingles`` of each text in a batch, with their occurrence counts as ``weights``."""

    shingles: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, text: int) -> ShingleBag:
        span = slice(self.bounds[text], self.bounds[text + 1])
        return self.shingles[span], self.weights[span]

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each shingle belongs to."""
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    @property
    def shares(self) -> np.ndarray:
        """The weights, normalized to sum to 1 within each text."""
        return (
            self.weights / np.add.reduceat(self.weights, self.bounds[:-1])[self.owners]
        )


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> ShingleBags:
    """Hash every n-gram of ``shingle_size`` lowercased words. A shorter or empty text yields a single shingle."""
    words = Words.of(texts)
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )
    padded_offsets = lengths_to_offsets(np.maximum(words.lengths, shingle_size))
    padded_hashes = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], words.lengths)] = word_hashes[
        words.codes
    ]
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for i in range(shingle_size):
        rolling_hashes = (
            rolling_hashes * GOLDEN + padded_hashes[i : i + padded_offsets[-1]]
        )
    counts = np.diff(padded_offsets) - shingle_size + 1
    shingles = _mix_bits(rolling_hashes[concat_ranges(padded_offsets[:-1], counts)])
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_run_start = np.concatenate([[True], shingles[1:] != shingles[:-1], [True]])
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return ShingleBags(
        shingles[run_starts[:-1]],
        np.diff(run_starts).astype(float),
        np.searchsorted(run_starts, offsets),
    )


def compute_signatures(bags: ShingleBags, size: int) -> np.ndarray:
    """Return a (texts, ``size``) signature matrix holding the earliest-arriving shingle at each position.

    Each shingle is a Poisson process, seeded by its hash and with its weight as the rate, whose arrivals are assigned
    to random positions. It stops once its elapsed time exceeds the largest per-position minimum of its text, which
    takes one draw for most shingles of a long text. All active processes advance together, in growing batches of draws.
    """
    min_times = np.full(len(bags) * size, np.inf)
    signatures = np.zeros(len(bags) * size, np.uint64)
    text_idx, shingles, weights, elapsed = (
        bags.owners,
        bags.shingles,
        bags.weights,
        np.zeros(len(bags.shingles)),
    )
    num_draws = 0
    while len(shingles):
        draws = np.arange(
            num_draws + 1, num_draws + 2 + num_draws // 2, dtype=np.uint64
        )
        bits = _mix_bits(draws[:, None] * GOLDEN + shingles)
        wait_times = (
            -np.log(((bits >> POSITION_BITS) + 0.5) / (1 << (64 - POSITION_BITS)))
            / weights
        )
        times = elapsed + (
            np.cumsum(wait_times, axis=0) if len(draws) > 1 else wait_times
        )
        positions = text_idx * size + (
            (bits & ((1 << POSITION_BITS) - 1)) * size >> POSITION_BITS
        ).view(np.int64)
        np.minimum.at(min_times, positions.ravel(), times.ravel())
        is_earliest = times == min_times[positions]
        signatures[positions[is_earliest]] = np.broadcast_to(
            shingles, is_earliest.shape
        )[is_earliest]
        active = np.flatnonzero(
            times[-1] < min_times.reshape(-1, size).max(axis=1)[text_idx]
        )
        text_idx, shingles, weights, elapsed = (
            values[active] for values in (text_idx, shingles, weights, times[-1])
        )
        num_draws += len(draws)
    return signatures.reshape(-1, size)


def compute_band_keys(bags: ShingleBags, num_bands: int, band_size: int) -> np.ndarray:
    """Return (texts, ``num_bands``) LSH keys, each a hash of the band index and its ``band_size`` signature values."""
    bands = compute_signatures(bags, num_bands * band_size).reshape(
        len(bags), num_bands, band_size
    )
    keys = np.arange(num_bands, dtype=np.uint64)
    for i in range(band_size):
        keys = _mix_bits(keys * GOLDEN + bands[:, :, i])
    return keys.view(np.int64)


def probability_jaccard(left: ShingleBag, right: ShingleBag) -> float:
    """Compute the exact similarity. Sorting by x / y splits each inner sum into a prefix of y and a suffix of x."""
    match_idx = np.searchsorted(right[0], left[0]).clip(max=len(right[0]) - 1)
    is_shared = right[0][match_idx] == left[0]
    x = left[1][is_shared]
    y = right[1][match_idx[is_shared]]
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    x_suffix = left[1].sum() - np.cumsum(x)
    y_prefix = right[1].sum() - y.sum() + np.cumsum(y)
    return float((1 / (x_suffix / x + y_prefix / y)).sum())


def similarity_upper_bounds(bags: ShingleBags) -> np.ndarray:
    """Return a matrix of pairwise similarity upper bounds, which are exact when no shingle repeats within a text.

    If shared shingles make up fractions a and b of two texts' weights, their similarity is at most 1 / (1/a + 1/b - 1).
    """
    order = np.argsort(bags.shingles)
    is_duplicate = np.diff(bags.shingles[order]) == 0
    equals_prev = np.append(False, is_duplicate)
    equals_next = np.append(is_duplicate, False)
    shared_idx = order[equals_prev | equals_next]
    columns = np.cumsum(~equals_prev[equals_prev | equals_next]) - 1
    text_idx = bags.owners[shared_idx]
    normalized_weights = bags.shares[shared_idx]
    overlap = np.zeros((len(bags), len(bags)))
    batch_offsets = np.flatnonzero(
        np.diff(columns // SHINGLE_BATCH_SIZE, prepend=-1, append=-1)
    )
    for start, end in pairwise(batch_offsets):
        dense = np.zeros((len(bags), columns[end - 1] - columns[start] + 1))
        dense[text_idx[start:end], columns[start:end] - columns[start]] = (
            normalized_weights[start:end]
        )
        overlap += dense @ np.sign(dense).T
    overlap_product = overlap * overlap.T
    return overlap_product / (overlap + overlap.T - overlap_product).clip(
        min=np.finfo(float).tiny
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * FIRST_MIX
    values = (values ^ (values >> 27)) * SECOND_MIX
    return values ^ (values >> 31)
