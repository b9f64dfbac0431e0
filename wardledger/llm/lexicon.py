"""A weighted lexicon of abusive terms, specified manually or fitted on labelled documents.

Weights are natural log-likelihood ratios: how much more likely a word is in an abusive text than in a clean one.
"""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.llm.fuzzy_trie import FuzzyTrie
from wardledger.llm.texts import Words, map_slices, concat_ranges
from wardledger.storage.scratch import materialize

# Symbols used in place of letters in obfuscated words.
MASK_CHARS = "*@$!"

# Minimum term lengths for fuzzy matching at edit distances 1 and 2.
ONE_EDIT_FROM, TWO_EDITS_FROM = 4, 9
STEM_LENGTHS = range(4, 9)

# Priors: the fraction of words that are abusive, how much more likely such a word is in an abusive text, and the
# fraction of its occurrences that are misspelled.
ABUSIVE_SHARE = 1e-3
ABUSIVE_LIFT = 60.0
MISSPELLED_SHARE = 0.2


@dataclass(frozen=True)
class Lexicon:
    """Weights for exact matches (``terms``), fuzzy matches (``misspellings``) and prefix matches (``stems``).

    ``ordinary`` is an allowlist of legitimate words that get zero weight despite a fuzzy or prefix match.
    """

    terms: Mapping[str, float]
    misspellings: Mapping[str, float]
    stems: Mapping[str, float] = field(default_factory=dict)
    ordinary: frozenset[str] = frozenset()

    @classmethod
    def of(
        cls, terms: Iterable[str], ordinary: Iterable[str] = (), weight: float = 7.0
    ) -> "Lexicon":
        """Build a lexicon in which all terms have the same weight."""
        term_weights = {term.lower(): weight for term in terms}
        misspelling_weights = dict.fromkeys(
            term_weights, weight + math.log(MISSPELLED_SHARE)
        )
        return cls(
            term_weights,
            misspelling_weights,
            ordinary=frozenset(map(str.lower, ordinary)),
        )

    @cached_property
    def trie(self) -> FuzzyTrie:
        """A fuzzy-matching trie of the terms, with a maximum edit distance based on each term's length."""
        return FuzzyTrie(
            {
                term: (len(term) >= ONE_EDIT_FROM) + (len(term) >= TWO_EDITS_FROM)
                for term in self.terms
            }
        )

    def weigh(self, tokens: pa.Array) -> np.ndarray:
        """Return the total weight of each lowercase token, which may contain several words joined by punctuation."""
        token_words = extract_words(tokens)
        encoded = token_words.flatten().dictionary_encode()
        weights = self._weigh_words(encoded.dictionary)[encoded.indices.to_numpy()]
        return np.bincount(
            token_words.value_parent_indices().to_numpy(),
            weights,
            minlength=len(tokens),
        )

    def _weigh_words(self, words: pa.Array) -> np.ndarray:
        weights = np.zeros(len(words))
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        for length in sorted(set(map(len, self.stems))):
            has_stem = pc.is_in(
                pc.utf8_slice_codeunits(words, 0, length),
                pa.array(list(self.stems), words.type),
            )
            for i in np.flatnonzero(has_stem):
                weights[i] = (
                    0
                    if word_list[i] in self.ordinary
                    else self.stems[word_list[i][:length]]
                )
        for i, match in enumerate(map(self.trie.nearest, word_list)):
            if match and not match.edits:
                weights[i] = self.terms[match.term]
            elif match and word_list[i] not in self.ordinary:
                weights[i] = max(weights[i], self.misspellings.get(match.term, 0))
        return weights


def extract_words(tokens: pa.Array) -> pa.ListArray:
    """Split each token into alphanumeric words, keeping mask characters only inside a word."""
    parts = pc.split_pattern_regex(tokens, rf"[^\pL\pM\pN{MASK_CHARS}]+")
    return pa.ListArray.from_arrays(
        parts.offsets, pc.utf8_trim(parts.flatten(), MASK_CHARS)
    )


def fit_lexicon(sample: DataFrame, max_entries: int) -> Lexicon:
    """Fit a lexicon on ``text`` and ``label`` rows, keeping the top ``max_entries`` entries of each type.

    Terms are words that occur almost exclusively in toxic documents. Stems are selected the same way from prefixes of
    the remaining words, which pools the counts of forms that are individually too rare. A term's misspelling weight
    decreases with the number of its fuzzy matches that occur in exactly one clean document.
    """
    partial_counts = map_slices(
        sample.select("text", "label"),
        _count_words,
        "word string, toxic bigint, clean bigint",
    )
    word_counts = materialize(_sum_word_counts(partial_counts, F.col("word")))
    totals = word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not all(totals):
        return Lexicon({}, {})
    base_odds = totals[0] / totals[1]
    posterior = _toxicity_posterior(base_odds)
    weight = posterior * F.log(
        (F.col("toxic") + base_odds) / (F.col("clean") + 1) / base_odds
    )

    def collect_top_entries(counts: DataFrame) -> list:
        candidates = counts.filter(posterior > 0.5).select(
            "word", "toxic", weight.alias("weight")
        )
        return sorted(
            candidates.orderBy(F.desc("weight"), "word").limit(max_entries).collect()
        )

    terms = collect_top_entries(word_counts)
    remaining_words = word_counts.filter(posterior <= 0.5)
    prefixes = remaining_words.withColumn(
        "length", F.explode(F.lit(list(STEM_LENGTHS)))
    ).filter("length < length(word)")
    stems = collect_top_entries(_sum_word_counts(prefixes, F.left("word", "length")))
    fuzzy_matches = materialize(
        _find_clean_fuzzy_matches(
            remaining_words, Lexicon.of(row.word for row in terms)
        )
    )
    singleton_counts = dict(
        fuzzy_matches.filter("clean = 1").groupBy("term").count().collect()
    )
    allowlist = (
        fuzzy_matches.filter("clean > 1")
        .orderBy(F.desc("clean"), "word")
        .limit(max_entries)
        .collect()
    )

    def compute_misspelling_weight(term: str, toxic_count: int) -> float:
        return max(
            0.0,
            math.log(
                MISSPELLED_SHARE
                * toxic_count
                / (singleton_counts.get(term, 0) + 1)
                / base_odds
            ),
        )

    return Lexicon(
        terms={row.word: row.weight for row in terms},
        misspellings={
            row.word: min(row.weight, compute_misspelling_weight(row.word, row.toxic))
            for row in terms
        },
        stems={row.word: row.weight for row in stems},
        ordinary=frozenset(row.word for row in allowlist),
    )


def _count_words(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Count the toxic and clean documents containing each word in a batch."""
    tokens = Words.of(rows["text"])
    parts = extract_words(tokens.vocabulary)
    words = parts.flatten().dictionary_encode()
    offsets = parts.offsets.to_numpy()
    n_words = len(words.dictionary)
    n_parts = np.diff(offsets)[tokens.codes]
    doc_indices = np.repeat(np.repeat(np.arange(len(rows)), tokens.lengths), n_parts)
    pairs = pc.unique(
        doc_indices * n_words
        + words.indices.to_numpy()[concat_ranges(offsets[tokens.codes], n_parts)]
    )
    doc_indices, word_indices = np.divmod(pairs.to_numpy(), n_words)
    is_toxic = rows["label"].to_numpy()[doc_indices] == 1
    counts = [
        np.bincount(word_indices[mask], minlength=n_words)
        for mask in (is_toxic, ~is_toxic)
    ]
    return pa.record_batch(
        [words.dictionary, *counts], names=["word", "toxic", "clean"]
    )


def _sum_word_counts(counts: DataFrame, word: Column) -> DataFrame:
    sums = counts.groupBy(word.alias("word")).agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    return sums.filter("word <> ''")


def _toxicity_posterior(base_odds: float) -> Column:
    """Return the posterior probability that a word is abusive rather than neutral, given its document counts."""
    p_neutral = base_odds / (1 + base_odds)
    p_abusive = ABUSIVE_LIFT * base_odds / (1 + ABUSIVE_LIFT * base_odds)
    log_ratio = F.col("toxic") * math.log(p_abusive / p_neutral) + F.col(
        "clean"
    ) * math.log((1 - p_abusive) / (1 - p_neutral))
    return 1 / (1 + F.exp(-log_ratio) / ABUSIVE_SHARE)


def _find_clean_fuzzy_matches(word_counts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each ``word`` in clean documents that fuzzy-matches a ``term``, with its ``clean`` document count."""

    def match_terms(rows: pa.RecordBatch) -> pa.RecordBatch:
        matches = map(lexicon.trie.nearest, rows["text"].to_pylist())
        terms = pa.array([match and match.term for match in matches], pa.string())
        return pa.record_batch(
            [rows["text"], rows["clean"], terms], names=["word", "clean", "term"]
        ).drop_null()

    clean_words = word_counts.filter("clean > 0").select(
        F.col("word").alias("text"), "clean"
    )
    return map_slices(
        clean_words, match_terms, "word string, clean bigint, term string"
    )
