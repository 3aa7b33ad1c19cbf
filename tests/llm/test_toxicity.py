"""Tests for the string kernel against brute force and toxicity scoring on held-out texts. The insults are synthetic."""

from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from repurchase.llm.linear import fit_svm
from repurchase.llm.string_kernel import (
    DECAY,
    DEGREE,
    MAX_GAP,
    LandmarkKernel,
    normalize_words,
    split_sentences,
)
from repurchase.llm.toxicity import ToxicityModel, sample_labelled_texts
from repurchase.sources.tables import small_table
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, collect_rows

INSULTS = ["blockhead", "dimwit", "numbskull", "buffoon"]


def tokenize_sentences(texts: list[str | None]) -> list[list[list[str]]]:
    tokenized = split_sentences(pa.array(texts, pa.string()))
    words = normalize_words(tokenized.words).to_pylist()
    sentences = [words[start:end] for start, end in pairwise(tokenized.first_words)]
    return [sentences[start:end] for start, end in pairwise(tokenized.first_sentences)]


def score_texts(spark, model: ToxicityModel, texts: list[str | None]) -> np.ndarray:
    scored_df = model.score(documents(spark, list(enumerate(texts)))).orderBy("doc_id")
    return np.array(collect_rows(scored_df.select("score"))).ravel()


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng = Random(12)
    clean_rows = [
        (generate_text(rng, rng.choice((5, 50, 400))), int(rng.random() < 0.01))
        for _ in range(400)
    ]
    toxic_rows = [
        (f"{text} {rng.choice(INSULTS)} {generate_text(rng, 9)}", 1)
        for text, _ in clean_rows[:120]
    ]
    rows = [
        *clean_rows,
        *toxic_rows,
        *((text, 0) for text in EDGE_CASE_TEXTS),
        ("dimwit", None),
    ]
    return ToxicityModel.fit(small_table(spark, rows, "text string, label int"))


@given(st.lists(st.text("abcé\U0001f9f6", max_size=9), max_size=5))
def test_subsequence_kernel_matches_brute_force(words):
    landmarks = ["abc", "aabéb", "c"]
    expected = [
        [
            brute_force.subsequence_kernel(word, landmark, DECAY, MAX_GAP)
            for landmark in landmarks
        ]
        for word in words
    ]
    assert np.allclose(
        LandmarkKernel(landmarks)(words),
        np.reshape(expected, (-1, 3)) ** DEGREE,
        atol=1e-6,
    )


def test_splits_sentences_and_normalizes_words():
    expected = [[["you", "dimwit"], ["a", "b", "of"], ["dolt", "it"]], [], [["x"]]]
    assert (
        tokenize_sentences(["You D.i.m-wit! a b of\nd o l t it", None, "x"]) == expected
    )


@given(st.lists(st.none() | st.text("ab é.\n", max_size=14), max_size=5))
@settings(max_examples=300)
def test_batch_tokenization_matches_per_text_tokenization(texts):
    assert tokenize_sentences(texts) == [
        tokenize_sentences([text])[0] for text in texts
    ]


def test_classifies_held_out_texts(spark, model):
    rng = Random(13)
    clean_texts = [
        *(generate_text(rng, rng.choice((3, 80, 2000))) for _ in range(100)),
        *EDGE_CASE_TEXTS,
    ]
    toxic_texts = [
        f"{generate_text(rng, n_words)} {insult}"
        for insult in INSULTS
        for n_words in (0, 30, 200)
    ]
    assert (score_texts(spark, model, clean_texts) < 0.3).all() and (
        score_texts(spark, model, toxic_texts) >= 0.7
    ).all()


def test_detects_obfuscated_insults(spark, model):
    obfuscated = [
        "b.l.o.c.k.h.e.a.d",
        "d i m w i t",
        "NUMB*SKULL",
        "buffooon",
        "blockxhead",
        "numb5skull",
        "dimmwit",
    ]
    assert (
        score_texts(spark, model, [f"Thean reon {word} ating." for word in obfuscated])
        >= 0.7
    ).all()


def test_detects_toxicity_at_end_of_long_text(spark, model):
    text = generate_text(Random(14), 200_000)
    clean_score, toxic_score = score_texts(
        spark, model, [text, text + " dimwit. buffoon. blockhead."]
    )
    assert clean_score < 0.3 and toxic_score >= 0.7


@pytest.mark.parametrize(("bound", "learned"), [(50, 50), (3100, 3100), (None, 3200)])
def test_sample_sentences_limits_training_set_size(spark, monkeypatch, bound, learned):
    rng, toxic_counts = Random(15), []

    def fit_svm_spy(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
        toxic_counts.append(is_toxic.sum())
        return fit_svm(features, is_toxic)

    monkeypatch.setattr("repurchase.llm.toxicity.fit_svm", fit_svm_spy)
    clean_rows = [(generate_text(rng, 30), 0) for _ in range(800)]
    toxic_rows = [
        ("\n".join(f"{insult} {i}" for insult in INSULTS * 4), 1) for i in range(200)
    ]
    ToxicityModel.fit(
        small_table(spark, clean_rows + toxic_rows, "text string, label int"),
        sample_sentences=bound,
    )
    # Training uses both the original and an obfuscated copy of each toxic sentence.
    assert set(toxic_counts) == {2 * learned}


def test_handles_null_duplicate_and_conflicting_labels(spark):
    docs_df = documents(spark, with_edge_case_rows(list("abcde")))
    labels = [(0, 0), (0, 1), (2, 0), (2, 0), (3, None), (5, 1), (404, 1), (None, 1)]
    assert_same_rows(
        sample_labelled_texts(
            docs_df, small_table(spark, labels, "doc_id long, toxic int")
        ),
        [("a", 1), ("c", 0)],
    )


def test_single_class_training_data_gives_constant_score(spark, caplog):
    model = ToxicityModel.fit(
        small_table(spark, [("fine", 0), ("good", 0)], "text string, label int")
    )
    assert (
        score_texts(spark, model, ["dimwit", None]) == pytest.approx([0.25, 0.25])
        and "same score" in caplog.text
    )
