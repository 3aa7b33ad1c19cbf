"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from fractions import Fraction
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from repurchase.llm.arrays import mix64
from repurchase.llm.jaccard import JaccardJoin
from repurchase.llm.segments import Segments
from repurchase.llm.shingles import compute_exact_overlaps, hash_shingles
from repurchase.storage import IntermediateTables
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_text,
    with_edge_case_rows,
)
from tests.support import assert_same_rows


@given(
    st.lists(st.none() | st.text("aAbÉé \t\n\x0b\x1c\xa0", max_size=40), min_size=1),
    st.integers(1, 5),
)
def test_shingle_counts_and_overlaps(texts, width):
    shingle_sets = [brute_force.shingle_set(text, width) for text in texts]
    text_array = pa.array(texts, pa.string())
    assert hash_shingles(text_array, width)[1].tolist() == list(map(len, shingle_sets))
    intersection_sizes, union_sizes = compute_exact_overlaps(
        text_array, text_array[:2], width
    )
    assert intersection_sizes.tolist() == [
        [len(left & right) for right in shingle_sets[:2]] for left in shingle_sets
    ]
    assert union_sizes.tolist() == [
        [len(left | right) for right in shingle_sets[:2]] for left in shingle_sets
    ]


@given(st.integers(1, 300), st.sampled_from([30, 50, 75, 90, 100]), st.randoms())
@settings(max_examples=400)
def test_pair_at_threshold_shares_signature_regardless_of_costs(n_common, percent, rng):
    n_different = n_common * 100 // percent - n_common
    n_larger_only = rng.randint((n_different + 1) // 2, n_different)
    elements = mix64(np.arange(n_common + n_different) + rng.randrange(1, 2**60))
    pair = [elements[: n_common + n_larger_only], elements[n_larger_only:]]
    threshold = Fraction(percent, 100)
    larger, smaller = (
        Segments(hashes, np.array([len(hashes)]), threshold) for hashes in pair
    )

    def allocate_signatures(left: Segments, right: Segments) -> tuple:
        noise = np.random.default_rng(n_common).integers(0, 4, len(left.whole()))
        exact_match = np.isin(left.whole(), right.whole())
        deletion_match = np.isin(left.whole(), right.shortened())
        assert left.may_have_partner(exact_match).all()
        return left.allocate(
            9 * exact_match + noise,
            deletion_match + noise[::-1],
            np.isin(left.shortened(), right.whole()) + 0,
        )

    assert set(allocate_signatures(larger, smaller)[0].keys) & set(
        allocate_signatures(smaller, larger)[1].keys
    )


def make_near_duplicate_rows() -> list[tuple]:
    rng = Random(5)
    texts = [
        generate_text(rng, n_words)
        for n_words in [*range(30, 0, -1), 66, 70, 131, 6000]
    ]
    texts += [
        apply_random_edits(rng, text, 1 + len(text) // rng.choice((250, 400)))
        for text in texts * 3
    ]
    texts += [apply_random_edits(rng, texts[32], rng.randrange(8)) for _ in range(120)]
    words = [f"w{i}" for i in range(400)]
    texts += [
        " ".join(words[start : start + 74]) for start in (*range(0, 200, 10), 201)
    ]
    texts += [" ".join(words[300:end]) for end in (307, 308, 334, 344, 358)]
    texts += ["Only FOUR words here", "only four\twords here "]
    return with_edge_case_rows(texts)


@pytest.mark.parametrize(
    ("percent", "width", "sizes"),
    [(75, 5, {"block_bytes": 60_000, "tile_bytes": 15_000}), (50, 2, {})],
    ids=["many blocks and tiles", "other settings"],
)
def test_clusters_match_brute_force(spark, percent, width, sizes):
    rows = make_near_duplicate_rows()
    clusters = brute_force.jaccard_clusters(rows, percent, width)
    expected = [
        (row[0], len(brute_force.shingle_set(row[1], width)), clusters.get(row), "mine")
        for row in rows
    ]
    result_df = JaccardJoin(width, Fraction(percent, 100), **sizes).groups(
        documents(spark, rows)
    )
    assert_same_rows(
        result_df.select("doc_id", "n_shingles", "component_id", "root"), expected
    )


def test_deduplicating_large_cluster_scales_linearly(spark, monkeypatch):
    rng = Random(6)
    row_counts = Counter()
    original_materialize = IntermediateTables.materialize

    def materialize_and_count(self, df, purpose):
        materialized_df = original_materialize(self, df, purpose)
        row_counts[purpose] += materialized_df.count()
        return materialized_df

    monkeypatch.setattr(IntermediateTables, "materialize", materialize_and_count)
    base_text = generate_text(rng, 150)
    rows = list(
        enumerate(apply_random_edits(rng, base_text, i % 8) for i in range(800))
    )
    deduplicated_df = (
        JaccardJoin().keep_one_of_each_group(documents(spark, rows)).select("doc_id")
    )
    assert_same_rows(
        deduplicated_df,
        [(doc_id,) for doc_id in set(brute_force.jaccard_clusters(rows).values())],
    )
    assert row_counts["meetings"] < 3 * len(rows)
