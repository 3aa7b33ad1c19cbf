"""Tests for SentencePiece encoding and decoding against the reference library."""

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from repurchase.errors import InvalidModelError
from repurchase.llm import piece_codec
from repurchase.llm.corpus import read_vocabulary, get_vocabulary_path
from repurchase.llm.piece_agenda import BpeMerger
from repurchase.llm.piece_codec import PieceCodec
from repurchase.sources.tables import small_table
from tests.llm.corpora import SYLLABLES, documents, generate_text, with_edge_case_rows
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def model_file() -> str:
    return get_vocabulary_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def unchecked(model_file) -> PieceCodec:
    return PieceCodec(read_vocabulary(model_file), check=False)


@given(
    st.lists(
        st.text()
        | st.text(" \N{LOWER ONE EIGHTH BLOCK}aé\n")
        | st.text("aenst-\U0010fffd", min_size=40)
    )
)
def test_encode_matches_sentencepiece(library, unchecked, texts):
    sliced = pa.array(["before", *texts])[1:]
    assert unchecked.encode(sliced, add_end=False).to_pylist() == list(
        map(library.encode, texts)
    )


@given(
    st.lists(
        st.integers(0, 31_999)
        | st.integers(0, 264)
        | st.sampled_from([0, 1, 2, 3 + 0xC3, 3 + 0xA9, 28_705])
    )
)
@settings(max_examples=300)
def test_decode_matches_sentencepiece_for_arbitrary_ids(library, unchecked, ids):
    assert unchecked.decode(pa.array([[264], ids], pa.list_(pa.int32()))[1:]) == [
        library.decode(ids) or ""
    ]


def test_validation_detects_incorrect_bpe_merge(model_file, monkeypatch):
    monkeypatch.setattr(BpeMerger, "_merge_in_step", lambda *_: None)
    with pytest.raises(ValueError, match="differ"):
        PieceCodec(read_vocabulary(model_file)).encode(
            pa.array(["merged"]), add_end=True
        )


def test_dataframe_round_trip(spark, model_file, library):
    rng = Random(3)
    rows = with_edge_case_rows(
        [
            *(generate_text(rng, 30_000, language) for language in SYLLABLES),
            "tion" * 20_000,
        ]
    )
    ids_per_doc = [[*library.encode(text or ""), 2] for _, text in rows]
    expected = [
        (doc_id, ids, library.decode(ids), "mine")
        for (doc_id, _), ids in zip(rows, ids_per_doc, strict=True)
    ]
    docs_df = documents(spark, rows)
    decoded_df = piece_codec.decode(piece_codec.encode(docs_df, model_file), model_file)
    for result_df in (piece_codec.round_trip(docs_df, model_file), decoded_df):
        assert_same_rows(
            result_df.select("doc_id", "ids", "decoded", "`dotted.name`"), expected
        )


def test_decode_ignores_null_ids(spark, model_file):
    ids_df = small_table(spark, [(None,), ([],), ([None, 264],)], "ids array<int>")
    assert_same_rows(
        piece_codec.decode(ids_df, model_file).select("decoded"), [("",), ("",), ("a",)]
    )


def test_rejects_non_sentencepiece_model_file(spark):
    with pytest.raises(InvalidModelError):
        piece_codec.encode(
            documents(spark, []), get_vocabulary_path("byte_bpe_50k.json")
        )
