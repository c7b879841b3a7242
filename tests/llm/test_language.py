"""Tests for language identification and language proportions on unseen texts."""

import random

import numpy as np
import pytest

from forecourt.llm.language import (
    fit_proportions,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import SYLLABLES, make_documents, prose
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(5)
    rows = [
        (n, prose(rng, 80, lang), lang) for n, lang in enumerate(list(SYLLABLES) * 30)
    ]
    invalid_rows = [(None, prose(rng, 50), None), (1, None, "dd"), (2, "123 !", "ee")]
    return train_language_model(make_documents(spark, rows + invalid_rows))


def test_trains_only_on_labelled_texts_with_letters(model):
    assert model.languages == ("aa", "bb", "cc")


def test_expectation_maximisation_matches_grid_search():
    rng = np.random.default_rng(6)
    likelihoods = rng.dirichlet([0.2] * 40, 2).T.astype(np.float32) + 1e-9
    counts = rng.multinomial(500, likelihoods @ [0.3, 0.69]).astype(np.float32)
    best_score = max(
        counts @ np.log(likelihoods @ [p, 1 - p]) for p in np.linspace(0, 1, 1001)
    )
    assert fit_proportions(likelihoods, counts)[1] == pytest.approx(
        best_score, abs=0.01
    )


def test_identifies_unseen_monolingual_texts(spark, model):
    rng = random.Random(7)
    langs = list(SYLLABLES) * 40
    rows = [
        (n, prose(rng, rng.choice([3, 30, 3000]), lang).upper(), "cc")
        for n, lang in enumerate(langs)
    ]
    predictions_df = identify_languages(make_documents(spark, rows), model).drop(
        "languages"
    )
    assert_rows_equal(predictions_df, [(n, lang, 1.0) for n, lang in enumerate(langs)])


def test_estimates_language_proportions_and_ignores_single_foreign_word(spark, model):
    rng = random.Random(8)
    mixtures = [
        {"aa": 70, "cc": 20},
        {"bb": 60, "aa": 50, "cc": 20},
        {"cc": 2000, "bb": 1},
    ]
    parts = [
        {lang: prose(rng, n_words, lang) for lang, n_words in mix.items()}
        for mix in mixtures
    ]
    docs = make_documents(spark, [" ".join(part.values()) for part in parts])
    *mixed_rows, foreign_word_row = (
        identify_languages(docs, model).orderBy("doc_id").collect()
    )
    for row, part in zip(mixed_rows, parts):
        total_bytes = len(" ".join(part.values()).encode())
        proportions = {
            lang: len(text.encode()) / total_bytes for lang, text in part.items()
        }
        assert dict(row.languages) == pytest.approx(proportions, abs=0.04)
        assert (row.lang_pred, row.score) == tuple(row.languages[0])
    assert dict(foreign_word_row.languages) == {"cc": 1.0}


def test_texts_without_letters_are_undetermined_regardless_of_id(spark, model):
    rows = [(1, None), (1, ""), (None, "12 … €3 \U0001f600"), (4, "kato"), (4, "kato")]
    expected = [
        (1, "und", 0.0),
        (1, "und", 0.0),
        (None, "und", 0.0),
        *[(4, "aa", 1.0)] * 2,
    ]
    assert_rows_equal(
        identify_languages(make_documents(spark, rows), model).drop("languages"),
        expected,
    )


def test_unseen_script_is_assigned_a_known_language(spark, model):
    assert (
        identify_languages(make_documents(spark, ["文字"]), model).first().lang_pred
        in SYLLABLES
    )


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    tied_docs = make_documents(spark, [(1, "ka to", "y"), (2, "ka to", "x")])
    assert (
        identify_languages(tied_docs, train_language_model(tied_docs)).first().lang_pred
        == "x"
    )
    assert (
        identify_languages(tied_docs, train_language_model(tied_docs.limit(0)))
        .first()
        .lang_pred
        == "und"
    )
