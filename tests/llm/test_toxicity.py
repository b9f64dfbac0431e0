"""Tests for toxicity scoring. The insults and their misspellings are synthetic test data."""

import random
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import frame, generate_text, make_texts_df, words
from wardledger.llm.fuzzy_trie import FuzzyTrie
from wardledger.llm.lexicon import Lexicon
from wardledger.llm.toxicity import ToxicityModel, fit_toxicity_model

INSULTS = ["idiot", "moron", "loser", "worthless"]
MANUAL_LEXICON_MODEL = ToxicityModel(Lexicon.of(INSULTS, ordinary=["closer"]))
SHORT_WORDS = st.text("abc", max_size=6)


@cache
def distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    return min(
        distance(a[1:], b) + 1,
        distance(a, b[1:]) + 1,
        distance(a[1:], b[1:]) + (a[0] != b[0]),
    )


def score(model: ToxicityModel, text: str) -> float:
    return model.probabilities(
        pa.array(['an open "quote, she said', text, 'closed" there'])
    )[1]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.dictionaries(SHORT_WORDS, st.integers(0, 2), max_size=6),
    st.lists(SHORT_WORDS, max_size=15),
)
def test_fuzzy_trie_matches_brute_force_search(terms, query_words):
    trie = FuzzyTrie(terms)
    for word in query_words:
        matches = [
            (distance(word, term), term)
            for term, max_edits in terms.items()
            if distance(word, term) <= max_edits
        ]
        assert trie.nearest(word) == min(matches, default=None)


@pytest.mark.parametrize(
    "text",
    [
        "You IDIOT!",
        "what an idi0t and a m*ron",
        "such a wrthles,looser",
        "I said you are an idiot",
        '"Fine" is all that this idiot can say, "fine"',
        f"{generate_text(1, 50_000)} worthless idiot",
    ],
    ids=lambda text: text[-30:],
)
def test_detects_insults_regardless_of_spelling_or_position(text):
    assert score(MANUAL_LEXICON_MODEL, text) > 0.5


@pytest.mark.parametrize(
    "text",
    [
        "",
        "Come closer, come closer.",
        'The note said "you idiot", which hurt.',
        "The word «moron» is dated.",
    ],
)
def test_does_not_flag_quotations_or_similar_words(text):
    assert score(MANUAL_LEXICON_MODEL, text) < 0.1


def test_fitted_lexicon_includes_insults_and_ignores_terms_inflated_by_duplicates(
    spark,
):
    def generate_toxic_text(seed: int) -> str:
        tokens, rng = words(seed, 80), random.Random(seed)
        for index in rng.sample(range(80), 3):
            tokens[index] = rng.choice(INSULTS)
        return " ".join(tokens)

    texts = [
        generate_toxic_text(i) if i % 8 == 0 else f"{generate_text(i, 80)} closer"
        for i in range(400)
    ]
    texts += [f"{generate_toxic_text(0)} zebra"] * 50
    labels_df = frame(
        spark,
        "doc_id bigint, label int",
        [(n, int(n % 8 == 0 or n >= 400)) for n in range(450)],
    )
    model = fit_toxicity_model(make_texts_df(spark, enumerate(texts)), labels_df)
    assert (
        set(INSULTS) <= set(model.lexicon.terms) and "zebra" not in model.lexicon.terms
    )
    assert score(model, f"{generate_text('new', 80)} id1ot m0ron") > 0.5
    assert score(model, f"closer {generate_text('new', 80)} closer zebra") < 0.1
