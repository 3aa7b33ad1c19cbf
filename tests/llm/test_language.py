"""Tests for language identification on held-out texts and for its error-correcting output codes."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from repurchase.llm.language import LanguageModel, build_codewords, train_language_model
from repurchase.sources.tables import small_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        small_table(spark, rows, "text string, lang string")
    )


def make_multilingual_rows(seed: int, rows_per_language: int) -> list[tuple]:
    rng = Random(seed)
    return [
        (generate_text(rng, rng.choice((4, 30, 300)), language), language)
        for language in list(SYLLABLES) * rows_per_language
    ]


@pytest.fixture(scope="module")
def lessons(spark):
    return make_labelled_df(
        spark,
        [
            *make_multilingual_rows(15, 80),
            *((text, "en") for text in EDGE_CASE_TEXTS),
            ("sans nom", None),
        ],
    )


@pytest.fixture(scope="module")
def model(lessons) -> LanguageModel:
    return train_language_model(lessons, sample_rows=200)


@pytest.mark.parametrize(("languages", "wrong_bits"), [(2, 0), (4, 1), (6, 7), (40, 7)])
def test_decode_corrects_bit_errors(languages, wrong_bits):
    codewords = build_codewords(languages)
    model = LanguageModel(
        [], codewords, np.zeros(0), np.full(codewords.shape, 1 / codewords.shape[1])
    )
    flips = np.tile(
        np.where(np.arange(codewords.shape[1]) < wrong_bits, -1, 1), (languages, 1)
    )
    margins = 3.0 * codewords * np.random.default_rng(0).permuted(flips, axis=1)
    assert model.decode(margins).argmax(axis=1).tolist() == list(range(languages))


def test_decode_downweights_unreliable_bits():
    codewords = np.array([[1, 1, 1], [-1, -1, -1]])
    margins = np.array([[2.0, -2.0, -2.0]])
    for bit_weights, expected in (([1 / 3] * 3, 1), ([0.8, 0.1, 0.1], 0)):
        assert (
            LanguageModel([], codewords, np.zeros(0), np.array([bit_weights] * 2))
            .decode(margins)
            .argmax()
            == expected
        )


def test_identifies_language_of_held_out_texts(spark, model):
    rows = [
        *make_multilingual_rows(16, 100),
        ("1234 " * 200_000 + generate_text(Random(1), 30, "de"), "de"),
    ]
    predictions_df = model.identify(make_labelled_df(spark, rows))
    n_correct, n_ambiguous = predictions_df.agg(
        F.count_if(F.col("lang") == F.col("lang_pred")), F.count_if("ambiguous")
    ).first()
    assert n_correct >= len(rows) - 2 and n_ambiguous <= 2
    assert collect_rows(
        predictions_df.filter(F.length("text") > 10**6).select("lang_pred")
    ) == [("de",)]


def test_handles_edge_case_texts_and_unknown_scripts(spark, model):
    for row in model.identify(
        documents(
            spark,
            [(None, text) for text in [*EDGE_CASE_TEXTS * 2, "漢字かな交じり文書体系"]],
        )
    ).collect():
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0.25 <= row.score <= 1
            assert row.ambiguous or not row.text.startswith("漢")
        else:
            assert (row.lang_pred, row.score, row.ambiguous) == ("und", 0, False)


def test_training_is_independent_of_partitioning(lessons, model):
    assert np.array_equal(
        train_language_model(lessons.repartition(7), sample_rows=200).weights,
        model.weights,
    )


@pytest.mark.parametrize(
    ("language", "expected"), [("fr", ("fr", 1.0, False)), (None, ("und", 0.0, False))]
)
def test_training_with_single_language_or_no_labels(spark, language, expected):
    docs_df = make_labelled_df(spark, [("un texte", language)])
    assert_same_rows(
        train_language_model(docs_df)
        .identify(docs_df)
        .select("lang_pred", "score", "ambiguous"),
        [expected],
    )
