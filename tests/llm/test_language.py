"""Tests for language identification, using a brute-force parser and held-out texts."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aforo.errors import JobError
from aforo.llm import queries
from aforo.llm.cross_parsing import PhraseCounter, to_code_units
from aforo.llm.language import fit_language_model, identify_languages
from aforo.llm.tables import DOCUMENTS
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import values


def brute_force_parse(text, reference):
    n_phrases = n_unmatched = 0
    while text:
        length = max(n for n in range(len(text) + 1) if text[:n] in reference)
        n_phrases, n_unmatched, text = (
            n_phrases + (length > 0),
            n_unmatched + (length == 0),
            text[max(length, 1) :],
        )
    return n_phrases, n_unmatched


@pytest.fixture(scope="module")
def model(spark):
    doc_counts = {"en": 300, "de": 20, "fr": 3, "ru": 1}
    rows = [
        (n, generate_text(n, 80, lang), lang)
        for lang, count in doc_counts.items()
        for n in range(count)
    ]
    rows += [
        (1, None, "xx"),
        (2, "123", "yy"),
        (None, generate_text(9, 9, "ru"), None),
        *[rows[0]] * 50,
    ]
    return fit_language_model(with_conflicting_columns(documents(spark, rows)))


@given(
    st.text("abc", min_size=1, max_size=60), st.text("abcd", min_size=1, max_size=60)
)
@settings(deadline=None)
def test_automaton_finds_longest_matches(reference, text):
    counts = PhraseCounter.of(reference).parse(to_code_units(text)[:, None])
    assert tuple(count[0] for count in counts) == brute_force_parse(text, reference)


def test_identifies_languages_despite_class_imbalance(spark, model):
    rows = [
        (n, generate_text(1000 + n, 25, lang).title(), "wrong", lang)
        for lang in SYLLABLES
        for n in range(20)
    ]
    predictions = values(
        identify_languages(documents(spark, rows), model),
        "source",
        "lang_pred",
        "score",
    )
    assert model.languages == ("en", "de", "fr", "ru")
    assert all(
        expected == predicted and 0.9 < score <= 1
        for expected, predicted, score in predictions
    )


def test_long_text_is_classified_without_truncation(spark, model):
    text = f"{generate_text(1, 20_000, 'en')} {generate_text(2, 60_000, 'de')}"
    assert values(
        identify_languages(documents(spark, [(1, text)]), model), "lang_pred"
    ) == ["de"]


def test_marks_texts_without_letters_undetermined_and_preserves_all_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 \u0301 !! 😀"),
        (4, "漢字"),
        (5, "ст"),
        (5, "ст"),
        (None, "keit\x00"),
    ]
    predictions_df = identify_languages(
        with_conflicting_columns(documents(spark, rows)), model
    )
    actual = values(predictions_df, "doc_id", "lang_pred", "score", "verdict")
    assert actual[1:4] == [(n, "und", 0.0, "mine") for n in (1, 2, 3)]
    assert actual[4][1] in model.languages and [actual[n][1] for n in (0, 5, 6)] == [
        "de",
        "ru",
        "ru",
    ]


def test_ties_between_equally_frequent_languages_break_alphabetically(spark):
    docs_df = documents(spark, [(1, "same text", "b"), (2, "same text", "a")])
    assert (
        values(
            identify_languages(docs_df, fit_language_model(docs_df)),
            "lang_pred",
            "score",
        )
        == [("a", 0.5)] * 2
    )


def test_model_without_labels_predicts_undetermined(spark):
    model = fit_language_model(documents(spark, []))
    assert identify_languages(documents(spark, []), model).count() == 0
    assert values(
        identify_languages(documents(spark, [(1, "text")]), model), "lang_pred", "score"
    ) == [("und", 0.0)]


def test_rejects_too_many_languages(spark):
    with pytest.raises(JobError, match="more than 2"):
        fit_language_model(
            documents(spark, [(n, "text", str(n)) for n in range(3)]), max_languages=2
        )


def test_held_out_accuracy_on_sample_corpus(spark, data_dir):
    predictions_df = queries.document_languages(spark, data_dir).filter("held_out")
    pairs = values(
        predictions_df.join(DOCUMENTS.load(spark, data_dir), "doc_id"),
        "lang",
        "lang_pred",
    )
    assert sum(expected == predicted for expected, predicted in pairs) > 0.97 * len(
        pairs
    )
