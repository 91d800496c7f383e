"""Tests for language identification, trained on labelled rows and evaluated on held-out rows."""

import random

import numpy as np
import pytest

from gearpulse.llm import jobs
from gearpulse.llm.language_id import (
    codeword_distances,
    fit_language_model,
    identify_languages,
    filter_identified_languages,
    make_codewords,
)
from tests.compare import to_pandas
from tests.llm.corpora import (
    assert_columns_preserved,
    create_documents_df,
    run_query,
    with_conflicting_columns,
)

SCHEMA = "text string, lang string"
SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstžч" for vowel in "aeiouéü"]


def make_synthetic_text(language, seed, n_words=30):
    """Generate text in a synthetic language that uses its own subset of the syllables."""
    syllables = random.Random(language).sample(SYLLABLES, 20)
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (make_synthetic_text(lang, n), lang)
        for lang in ("aa", "bb", "cc")
        for n in range(40)
    ]
    rows += [
        (None, "aa"),
        ("123", "digits"),
        (make_synthetic_text("dd", 0), None),
        *[rows[0]] * 100,
    ]
    return fit_language_model(
        with_conflicting_columns(create_documents_df(spark, rows, SCHEMA))
    )


@pytest.mark.parametrize("n_languages", [4, 7, 40])
def test_codewords_correct_single_bit_errors(n_languages):
    codewords = make_codewords(n_languages)
    bit_weights = np.full(codewords.shape, 1 / codewords.shape[1])
    for flipped_bit in range(codewords.shape[1]):
        log_odds = 9 * codewords
        log_odds[:, flipped_bit] *= -100
        nearest = codeword_distances(log_odds, codewords, bit_weights).argmin(axis=1)
        assert nearest.tolist() == list(range(n_languages))


def test_codeword_distances_use_per_language_bit_weights():
    codewords = np.array([[1, 1, 1], [-1, -1, -1]])
    log_odds = np.array([[9, -9, -9]])
    uniform, skewed = [1 / 3] * 3, [0.9, 0.05, 0.05]
    assert (
        codeword_distances(log_odds, codewords, np.array([uniform, uniform])).argmin()
        == 1
    )
    assert (
        codeword_distances(log_odds, codewords, np.array([skewed, uniform])).argmin()
        == 0
    )


def test_edge_case_texts_get_valid_predictions(spark, model):
    assert model.languages == ["aa", "bb", "cc"]
    mostly_bb = (
        f"{make_synthetic_text('aa', 99, 3000)} {make_synthetic_text('bb', 99, 30_000)}"
    )
    unambiguous = {make_synthetic_text("cc", 99).upper(): "cc", mostly_bb: "bb"}
    texts = [None, "", " 12 !? 🙂", "語", *unambiguous, *unambiguous]
    docs = with_conflicting_columns(
        create_documents_df(spark, [(text, None) for text in texts], SCHEMA)
    )
    result = identify_languages(docs, model)
    for row in result.collect():
        assert row.ambiguous == (row.text not in unambiguous) and 0 <= row.score <= 1
        assert row.text == "語" or row.lang_pred == unambiguous.get(row.text, "und")
        assert (row.score == 0) == (row.lang_pred == "und")
    assert_columns_preserved(result, "score")
    filtered_df = filter_identified_languages(docs, model)
    assert filtered_df.columns == docs.columns and filtered_df.count() == 4
    assert identify_languages(docs.limit(0), model).collect() == []


@pytest.mark.parametrize("rows, expected", [([], "und"), ([("some text", "xx")], "xx")])
def test_model_fits_with_zero_or_one_language(spark, rows, expected):
    fitted_model = fit_language_model(create_documents_df(spark, rows, SCHEMA))
    docs = create_documents_df(spark, [("more text", None)], SCHEMA)
    assert identify_languages(docs, fitted_model).first().lang_pred == expected


def test_classifies_many_languages_with_capped_training_sample(spark):
    languages = [f"l{n}" for n in range(20)]
    train = [
        (make_synthetic_text(lang, n), lang) for lang in languages for n in range(100)
    ]
    held_out = [
        (make_synthetic_text(lang, n, 8), lang)
        for lang in languages
        for n in range(100, 120)
    ]
    fitted_model = fit_language_model(
        create_documents_df(spark, train, SCHEMA), rows_per_language=30
    )
    predictions = to_pandas(
        identify_languages(create_documents_df(spark, held_out, SCHEMA), fitted_model)
    )
    assert (predictions.lang_pred == predictions.lang).mean() >= 0.99


def test_job_is_accurate_on_held_out_documents(spark, data_dir):
    labels = dict(run_query(data_dir, "SELECT doc_id, lang FROM documents"))
    predictions = to_pandas(jobs.language_predictions(spark, data_dir))
    held_out = predictions[predictions.held_out]
    assert len(predictions) == len(labels) and 0.2 < predictions.held_out.mean() < 0.3
    assert (held_out.lang_pred == held_out.doc_id.map(labels)).mean() >= 0.99
    assert predictions.ambiguous.mean() < 0.01
