"""Tests for suffix arrays against naive sorting and passage deduplication against a brute-force window lookup."""

from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from repurchase.llm import passages
from repurchase.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from repurchase.storage import IntermediateTables
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_text,
    with_edge_case_rows,
)


@given(
    st.binary()
    | st.lists(st.sampled_from([b"a", b"ab", b"\0", b"\xff" * 30]), max_size=200).map(
        b"".join
    )
)
@example(b"a" * 5000)
@example(b"abaab" * 900)
@example(generate_text(Random(0), 400, "de").encode() * 2)
def test_suffix_array_and_lcp_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    suffixes = [b"", *(text[start:] for start in suffix_array)]
    expected = [
        len(commonprefix(suffixes[rank : rank + 2])) for rank in range(len(text))
    ]
    assert compute_permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected


def make_repeated_passage_rows() -> list[tuple]:
    rng = Random(4)
    passage = generate_text(rng, 60, "fr")
    long_text = generate_text(rng, 15_000)
    texts = [generate_text(rng, 80) for _ in range(20)]
    texts += [
        f"{generate_text(rng, rng.randrange(4))} {passage} {generate_text(rng, 5)}"
        for _ in range(150)
    ]
    texts += [apply_random_edits(rng, texts[5], rng.randrange(3)) for _ in range(60)]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 9),
        texts[6][:49],
        texts[7][:50],
        f"#{texts[8][10:61]}#",
    ]
    texts += [
        texts[9][-30:] + texts[10][:30],
        generate_text(rng, 30) * 3,
        "é" * 40 + "è",
        "é" * 40 + "ê",
        "a" * 70,
    ]
    return with_edge_case_rows(texts)


@pytest.mark.parametrize(
    ("window", "block_bytes", "shard_bytes"),
    [(50, 2**22, 2**20), (50, 40_000, 6000), (13, 90_000, 20_000)],
    ids=["one shard", "split homes", "short windows"],
)
def test_passage_deduplication_matches_brute_force(
    spark, window, block_bytes, shard_bytes
):
    rows = make_repeated_passage_rows()
    expected = brute_force.remove_repeated_passages(rows, window)
    docs_df = documents(spark, rows)
    results = passages.remove_duplicate_passages(
        docs_df, window, block_bytes=block_bytes, shard_bytes=shard_bytes
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        removed_spans, kept_bytes = expected[row.doc_id, row.text]
        assert (list(map(tuple, row.removed)), bytes(row.kept), row.version) == (
            removed_spans,
            kept_bytes,
            "mine",
        )
        assert (
            row.n_bytes
            == len((row.text or "").encode())
            == row.n_removed + len(kept_bytes)
        )


def test_partial_utf8_character_is_dropped_from_kept_text(spark):
    result_df = passages.remove_duplicate_passages(
        documents(spark, [(1, "x" * 49 + "è"), (2, "x" * 49 + "ê!")])
    )
    assert tuple(
        result_df.filter("doc_id = 2").select("kept", "kept_text").first()
    ) == (b"\xaa!", "!")


def test_skewed_key_is_split_across_shards(spark):
    segments_df = spark.range(3000).selectExpr(
        "id AS doc_id",
        "id AS version",
        "0L AS start",
        "0L AS home",
        "binary(repeat('x', 100)) AS bytes",
    )
    with IntermediateTables(spark, "test") as intermediate_tables:
        shard_sizes_df = (
            passages._assign_shards(segments_df, 10_000, intermediate_tables)
            .groupBy("shard")
            .count()
        )
        assert shard_sizes_df.agg(F.max("count")).first()[0] < 150
