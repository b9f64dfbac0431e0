"""Tests for language identification."""

from tests.llm.corpora import (
    add_conflicting_columns,
    frame,
    generate_text,
    make_texts_df,
)
from wardledger.llm.language_id import fit_language_model


def test_fits_centroid_per_script_and_rejects_unknown_languages(spark):
    lang_by_style = {"north": "two scripts", "east": "two scripts", "south": "south"}
    rows = [
        (lang, generate_text(seed, 60, style))
        for style, lang in lang_by_style.items()
        for seed in range(40)
    ]
    rows += [("south", generate_text(0, 60, "north"))] * 500 + [
        (None, "qqq www"),
        ("no letters", "123"),
        ("south", None),
    ]
    model = fit_language_model(
        add_conflicting_columns(frame(spark, "lang string, text string", rows)),
        sample_per_language=30,
    )
    assert set(model.languages) == {"two scripts", "south"}

    texts = [generate_text("new", 60, style) for style in lang_by_style]
    texts += [
        f"{generate_text(1, 500)} {generate_text(1, 40_000, 'south')}",
        "qqq www jjj wqj",
        "12 ́ !",
        None,
    ]
    predictions = (
        make_texts_df(spark, enumerate(texts))
        .select("doc_id", model.identify("text"))
        .collect()
    )
    *known, unknown, no_letters, null_text = (row[1] for row in sorted(predictions))
    assert [(row.language, row.rejected) for row in known] == [
        ("two scripts", False)
    ] * 2 + [("south", False)] * 2
    assert unknown.rejected and unknown.language in model.languages
    assert no_letters == null_text == ("und", 0.0, True)
