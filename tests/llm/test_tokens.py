"""Tests for tokenization and the token count ledger."""

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tests.llm.corpora import add_conflicting_columns, frame
from tests.support.comparing import assert_same_rows
from tests.support.plans import INJECTED_FAILURE_MESSAGE, inject_task_failure
from wardledger.llm.token_ledger import (
    SCHEMA,
    TokenLedger,
    count_tokens,
    deleted,
    compute_revision_delta,
)
from wardledger.llm.tokenizing import Tokenizer

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        *" \n\t\r\x1c\x85\xa0 ́.,!'#<|×é7ΣİßÀàÿ中😀",
        "'s",
        " The",
        "word",
        "<|endoftext|>",
    ]
)
TEXTS = st.lists(
    st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=2), max_size=25).map("".join),
    min_size=1,
    max_size=4,
)


@pytest.mark.parametrize("file_name", [WORD_BPE, BYTE_BPE])
def test_cached_segment_encoding_matches_full_text_encoding(file_name):
    tokenizer = Tokenizer.load(file_name)

    @settings(max_examples=400, deadline=None, database=None)
    @given(TEXTS)
    def assert_matches_reference(texts):
        ids, offsets = tokenizer.encode(pa.array(texts))
        assert [
            text_tokens.tolist() for text_tokens in np.split(ids, offsets[1:-1])
        ] == [plain.token_ids(text, file_name) for text in texts]

    assert_matches_reference()


def test_unrecognized_tokenizer_receives_unsplit_texts():
    phrase_tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "two words": 1}, unk_token="?")
    )
    assert Tokenizer("phrases", phrase_tokenizer.to_str()).encode(
        pa.array(["two words"])
    )[0].tolist() == [1]


def test_totals_match_recount_after_inserts_deletes_and_revisions(spark, folder):
    old_tokenizer = Tokenizer.load(BYTE_BPE)
    new_tokenizer = Tokenizer.load(WORD_BPE)

    def make_counts_df(tokenizer, *rows):
        return count_tokens(
            add_conflicting_columns(
                frame(spark, "source string, lang string, text string", rows)
            ),
            tokenizer,
        )

    retained_row = ("web", "en", "It stays.")
    deleted_row = ("spam", "en", "It goes.")
    draft_row = ("web", None, "A draft")
    ledger = TokenLedger(folder, snapshot_every=2)
    assert ledger.totals().collect() == []
    assert ledger.commit(
        make_counts_df(
            old_tokenizer,
            retained_row,
            retained_row,
            deleted_row,
            draft_row,
            (None, None, None),
        ),
        "load",
    )
    assert ledger.commit(deleted(make_counts_df(old_tokenizer, deleted_row)), 1)
    assert ledger.commit(
        compute_revision_delta(
            make_counts_df(old_tokenizer, draft_row),
            make_counts_df(new_tokenizer, ("web", "fr", "Déjà fini")),
        ),
        2,
    )
    assert ledger.commit(make_counts_df(new_tokenizer), "nothing new")
    assert not TokenLedger(folder).commit(
        deleted(make_counts_df(old_tokenizer, deleted_row)), 1
    )
    assert_same_rows(
        ledger.totals(),
        [
            (
                "web",
                "en",
                old_tokenizer.version,
                2,
                2 * len(plain.token_ids("It stays.", BYTE_BPE)),
                18,
            ),
            (
                "web",
                "fr",
                new_tokenizer.version,
                1,
                len(plain.token_ids("Déjà fini")),
                11,
            ),
            (None, None, old_tokenizer.version, 1, 0, 0),
        ],
    )
    assert sum(row.documents for row in ledger.totals(after_commits=1).collect()) == 5


def test_failed_batch_is_counted_only_after_retry(spark, folder):
    delta_df = frame(spark, SCHEMA, [("web", "en", "v1", 1, 10, 40)])
    ledger = TokenLedger(folder)
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        ledger.commit(inject_task_failure(delta_df), 7)
    assert ledger.totals().collect() == []
    assert ledger.commit(delta_df, 7)
    assert_same_rows(ledger.totals(), delta_df)
