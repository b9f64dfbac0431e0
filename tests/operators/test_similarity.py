"""Tests for fuzzy text matching and typo correction."""

import random
from itertools import combinations

import pytest

from tests.support.comparing import assert_same_rows
from wardledger.operators.similarity import find_similar_text_pairs
from wardledger.operators.spelling import correct_typos


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for char_a in a:
        prev_row, row = row, [row[0] + 1]
        for j, char_b in enumerate(b):
            row.append(
                min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


@pytest.mark.parametrize("crowded_above", [1000, 3])
def test_finds_all_similar_pairs_with_and_without_bucket_refinement(
    make, crowded_above
):
    rng = random.Random(2)
    texts = sorted(
        {
            (rng.randrange(2), "".join(rng.choices("ab😀", k=rng.randint(1, 11))))
            for _ in range(400)
        }
    )
    expected = [
        (block, a, b, distance)
        for (block, a), (other_block, b) in combinations(texts, 2)
        if block == other_block and (distance := edit_distance(a, b)) <= 2
    ]
    assert_same_rows(
        find_similar_text_pairs(
            make.frame("block int, text string", texts), crowded_above
        ),
        expected,
    )


def test_corrects_typos_to_most_frequent_spelling_per_column(make, as_if_large):
    # The names are synthetic test data.
    raw_names = ["banda"] * 8 + ["bandá", "bnda", "baanda", "bnada", "phiri", None]
    names_df = make.frame(
        "family string, given string", [(name, "bnda") for name in raw_names]
    )
    expected = [("banda", "bnda")] * 12 + [("phiri", "bnda"), (None, "bnda")]
    assert_same_rows(correct_typos(names_df, names_df.columns), expected)


def test_does_not_merge_similar_high_frequency_names(make):
    names_df = make.frame(
        "given string", [("mark",)] * 99 + [("mary",)] * 100 + [("marry",)]
    )
    assert_same_rows(
        correct_typos(names_df, ["given"]).groupBy("given").count(),
        [("mark", 99), ("mary", 101)],
    )
