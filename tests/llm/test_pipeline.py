"""Per-stage and end-to-end tests for the corpus pipeline. The password is fake test data."""

from concurrent.futures import wait
from random import Random

import numpy as np
import pytest

import corpus_pipeline
from repurchase.sources.tables import small_table
from repurchase.storage import materialize
from tests.llm.corpora import (
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def fates() -> list[tuple]:
    """Return rows of (doc_id, lang, text) plus the expected text after each of the four cleaning stages (None if dropped)."""
    rng = Random(17)
    clean_rows = [
        (doc_id, lang, generate_text(rng, 150, lang))
        for doc_id, lang in enumerate(["en", "de", "fr"] * 20)
    ]
    clean_rows += [
        (70, None, generate_text(rng, 20_000)),
        (None, "de", generate_text(rng, 80, "de")),
    ]
    first_text = clean_rows[0][2]
    unique_text = generate_text(rng, 200)
    text_with_secret = (
        f"{generate_text(rng, 40)} password=hunter2hunter2 {generate_text(rng, 9)}"
    )
    return [
        *((*row, *[row[2]] * 4) for row in clean_rows),
        (*clean_rows[1], clean_rows[1][2], None, None, None),
        *(
            (80 + i, "en", text, *[None] * 4)
            for i, text in enumerate([None, "", "12 + 34"])
        ),
        (90, "en", *[first_text] * 2, *[None] * 3),
        (91, "en", *[apply_random_edits(rng, first_text, 1)] * 2, *[None] * 3),
        (
            92,
            "en",
            *[f"{unique_text}#{first_text[:300]}"] * 3,
            *[f"{unique_text}#"] * 2,
        ),
        (93, "en", *[first_text[:200]] * 3, None, None),
        (
            94,
            "en",
            *[text_with_secret] * 4,
            text_with_secret.replace("hunter2hunter2", "[SECRET]"),
        ),
    ]


@pytest.fixture(scope="module")
def docs(spark, fates):
    rows = [
        (doc_id, text, lang, None, text and len(text) or None)
        for doc_id, lang, text, *_ in fates
    ]
    return with_conflicting_columns(small_table(spark, rows, DOCUMENT_SCHEMA))


def test_each_stage_returns_expected_rows_and_preserves_schema(spark, docs, fates):
    for text_index, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1], 3):
        result_df = materialize(stage(spark, docs, ""), name)
        assert result_df.dtypes == docs.dtypes
        extras = ["mine"] * (len(docs.columns) - 5)
        expected = [
            (case[0], case[text_index], case[1], None, len(case[text_index]), *extras)
            for case in fates
            if case[text_index]
        ]
        assert_same_rows(result_df, expected)
        docs = result_df


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    small_table(spark, [], DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
