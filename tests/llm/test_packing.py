"""Tests for tokenization against the tokenizers library and sequence packing against a brute-force reference."""

import json
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from repurchase.errors import UnreadableInputError
from repurchase.llm import packing
from repurchase.llm.corpus import get_vocabulary_path
from repurchase.llm.tokens import TextEncoder, to_tiktoken_encoding
from repurchase.sources.tables import small_table
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import collect_rows


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def encoder(tokenizer) -> TextEncoder:
    assert (tiktoken_encoding := to_tiktoken_encoding(tokenizer))
    return TextEncoder(tokenizer, tiktoken_encoding)


def get_sequence_loads(placements: list[tuple]) -> list[int]:
    """Return sorted per-sequence token counts from (sequence_id, offset, length) rows, asserting contiguity."""
    loads = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    return sorted(loads.values())


@given(st.lists(st.tuples(st.integers(1, 30), st.integers(1, 12))))
def test_packing_plan_matches_brute_force(size_counts):
    sizes = [size for size, count in size_counts for _ in range(count)]
    placements = {
        (run.size, run.first_rank + i): (
            run.first_sequence + row,
            run.first_offset + column * run.size,
            run.size,
        )
        for run in packing.plan_packing(Counter(sizes), 30)
        for i in range(run.pieces)
        for row, column in [divmod(i, run.per_sequence)]
    }
    assert placements.keys() == {
        (size, rank) for size, count in Counter(sizes).items() for rank in range(count)
    }
    assert get_sequence_loads(
        list(placements.values())
    ) == brute_force.packed_bin_loads(sizes, 30)


def test_packing_plan_size_is_bounded_for_large_corpus():
    rng = Random(1)
    assert (
        len(
            packing.plan_packing(
                {size: rng.randrange(10**12) for size in range(1, 1025)}, 1024
            )
        )
        < 10_000
    )


@given(
    st.lists(
        st.text()
        | st.text("a é's \n\t\xa0 \x1c1.")
        | st.text(st.characters(max_codepoint=0x7FF))
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(pa.array(["before", *texts])[1:])
    assert [part.tolist() for part in np.split(ids, offsets)[1:-1]] == [
        tokenizer.encode(text).ids for text in texts
    ]


def test_tiktoken_incompatible_tokenizer_falls_back_to_full_text_encoding(tokenizer):
    uncased_tokenizer = Tokenizer.from_str(
        json.dumps(
            json.loads(tokenizer.to_str()) | {"normalizer": {"type": "Lowercase"}}
        )
    )
    assert to_tiktoken_encoding(uncased_tokenizer) is None
    ids, _ = TextEncoder(uncased_tokenizer, None).encode(pa.array(EDGE_CASE_TEXTS))
    assert ids.tolist() == [
        token_id
        for text in EDGE_CASE_TEXTS
        for token_id in uncased_tokenizer.encode(text or "").ids
    ]


def test_packed_sequences_contain_every_document(spark, tokenizer):
    rng = Random(2)
    rows = with_edge_case_rows(
        [generate_text(rng, n_words) for n_words in [*range(1, 90), 20_000]]
        + [" a" * 63, " a" * 64]
    )
    packed_df = packing.pack_documents(
        documents(spark, rows), get_vocabulary_path("byte_bpe_50k.json"), capacity=64
    )
    ids_by_sequence = dict(
        collect_rows(packing.sequences(packed_df).select("sequence_id", "ids"))
    )
    pieces = packed_df.collect()
    for piece in pieces:
        assert (
            ids_by_sequence[piece.sequence_id][4 * piece.offset :][: 4 * piece.length]
            == piece.ids
        )
        assert piece.ids_crc32 == zlib.crc32(piece.ids)

    expected = Counter()
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "").ids, 2], "<u4")
        split_points = range((len(ids) - 1) % 64 + 1, len(ids), 64)
        for piece_index, (start, part) in enumerate(
            zip([0, *split_points], np.split(ids, split_points), strict=True)
        ):
            expected[doc_id, piece_index, start, part.tobytes()] += 1
    assert (
        Counter(
            (piece.doc_id, piece.piece, piece.start, bytes(piece.ids))
            for piece in pieces
        )
        == expected
    )
    loads = get_sequence_loads(
        [(piece.sequence_id, piece.offset, piece.length) for piece in pieces]
    )
    assert loads == brute_force.packed_bin_loads([piece.length for piece in pieces], 64)


def test_packing_skewed_lengths_is_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(packing, "_TOKENS_PER_RUN", 50)
    sizes = [3] * 400 + [7, 6, 4] * 30
    pieces_df = with_conflicting_columns(
        small_table(spark, list(enumerate(sizes)), "id long, length int")
    )
    placements = defaultdict(set)
    for n_partitions in (1, 5):
        for row in packing.pack(
            pieces_df.repartition(n_partitions), ["id"], 10
        ).collect():
            placements[row.id].add((row.sequence_id, row.offset, row.length))
    assert get_sequence_loads(
        [placement for (placement,) in placements.values()]
    ) == brute_force.packed_bin_loads(sizes, 10)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(UnreadableInputError):
        packing.pack(
            small_table(spark, [(1, length)], "id long, length int"), ["id"], 10
        )
