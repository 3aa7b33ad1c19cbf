"""Tests for embedding deduplication and nearest-neighbour search against brute-force references."""

import logging
import math
import re
from itertools import product

import numpy as np
import pytest

from repurchase.llm.curve_search import CurveSearch
from repurchase.llm.hilbert import hilbert_keys
from repurchase.llm.pivots import PivotIndex
from repurchase.llm.vectors import normalize_vectors
from tests.llm import brute_force
from tests.llm.corpora import embeddings
from tests.support import assert_same_rows, collect_rows

INVALID_VECTORS = [None, [], [0.0, 0.0], [1.0, None], [math.nan, 1.0], [math.inf, 1.0]]


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_near_duplicates_around_threshold_and_in_skewed_cluster(spark):
    rng = np.random.default_rng(1)
    base = normalize_vectors(rng.normal(size=(900, 64)))
    near = rotate_vectors(base[:200], 0.9501, rng)
    far = rotate_vectors(base[200:400], 0.9499, rng)
    chained = rotate_vectors(near[:50], 0.96, rng)
    dense_cluster = rotate_vectors(base[[500] * 400], 0.995, rng)
    vectors = np.concatenate(
        [base, 7 * near, far, chained, dense_cluster, base[[500] * 300]]
    )
    expected = brute_force.cosine_clusters(vectors)
    actual = (
        PivotIndex(tile_rows=150).near_duplicates(embeddings(spark, vectors)).collect()
    )
    assert len(actual) == len(vectors) and all(
        row.kept == (row.vec_id == row.component_id) for row in actual
    )
    assert all(row.n_links <= expected[row.vec_id][0] for row in actual)
    assert all(
        expected[row.component_id][1] == expected[row.vec_id][1] for row in actual
    )
    assert (
        sum((row.n_links, row.component_id) != expected[row.vec_id] for row in actual)
        <= 4
    )


@pytest.mark.parametrize(
    "index", [PivotIndex(), PivotIndex(tile_rows=400)], ids=["default", "small tiles"]
)
def test_finds_all_similar_pairs_in_dense_cluster(spark, index):
    rng = np.random.default_rng(3)
    background = normalize_vectors(rng.normal(size=(1500, 64)))
    cluster = rotate_vectors(background[[0] * 1500], math.sqrt(0.8), rng)
    vectors = np.concatenate(
        [background, cluster, rotate_vectors(cluster, 0.9501, rng), cluster[:100]]
    )
    expected = [
        (vec_id, int(n_links), root)
        for vec_id, (n_links, root) in brute_force.cosine_clusters(vectors).items()
    ]
    result_df = index.near_duplicates(embeddings(spark, vectors))
    assert_same_rows(result_df.select("vec_id", "n_links", "component_id"), expected)


def test_inverted_list_pruning_preserves_all_similar_pairs(spark):
    rng = np.random.default_rng(4)
    base = normalize_vectors(rng.normal(size=(1000, 6)))
    near = rotate_vectors(base[:700], 0.95 + 1e-6, rng)
    far = rotate_vectors(base[700:], 0.95 - 1e-6, rng)
    vectors = np.concatenate([base, near, far])
    # These vectors have more dimensions than the pivots and point in opposite directions in the shared dimensions.
    extra_dim_rows = [
        (5000, [0.1, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0]),
        (5001, [-0.1, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0]),
    ]
    expected = [
        (vec_id, int(n_links), root)
        for vec_id, (n_links, root) in brute_force.cosine_clusters(vectors).items()
    ]
    result_df = PivotIndex(tile_rows=20).near_duplicates(
        embeddings(spark, [*enumerate(vectors.tolist()), *extra_dim_rows])
    )
    assert_same_rows(
        result_df.select("vec_id", "n_links", "component_id"),
        [*expected, (5000, 1, 5000), (5001, 1, 5000)],
    )


def test_near_duplicates_handles_edge_case_rows(spark):
    cases = [
        *((10 + i, vector, 0, 10 + i) for i, vector in enumerate(INVALID_VECTORS * 2)),
        *[(1, [1.0, 0.0], 3, 1)] * 2,
        (2, [1e300, 1e290], 3, 1),
        (3, [1.0, -0.0], 3, 1),
        (3, [0.0, 1e-300], 1, 1),
        (4, [0.0, 2.0], 1, 1),
        (5, [1.0, 0.0, 0.0], 0, 5),
        (6, [-1.0, 0.0], 0, 6),
        (None, [1.0, 0.0], 0, None),
    ]
    result_df = PivotIndex().near_duplicates(
        embeddings(spark, [case[:2] for case in cases])
    )
    expected = [
        (vec_id, n_links, root, vec_id == root, "mine")
        for vec_id, _, n_links, root in cases
    ]
    assert_same_rows(
        result_df.select("vec_id", "n_links", "component_id", "kept", "version"),
        expected,
    )


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize(
    ("freedom", "widest_reach"), [(3, 150), (32, 1000)], ids=["flat data", "even data"]
)
def test_recall_generalizes_beyond_calibration_sample(
    spark, caplog, freedom, widest_reach
):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(4000, freedom)) @ rng.normal(size=(freedom, 32))
    vectors[1000::3] = vectors[0]
    df = embeddings(spark, vectors)
    with caplog.at_level(logging.INFO, "repurchase"):
        actual = collect_rows(
            CurveSearch(sample_queries=80, tile_rows=300).nearest(
                df.filter("vec_id % 10 = 0"), df
            )
        )
    ground_truth = {
        query_id: brute_force.nearest_neighbour_indices(vectors, query_id)
        for query_id in range(0, len(vectors), 10)
    }
    assert [row[:2] for row in sorted(actual)] == list(
        product(ground_truth, range(1, 11))
    )
    assert sorted(actual) == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    assert all(
        math.isclose(score, math.dist(vectors[query_id], vectors[vec_id]))
        for query_id, _, vec_id, score in actual
    )
    assert sum(
        vec_id in ground_truth[query_id] for query_id, _, vec_id, _ in actual
    ) >= 0.9 * len(actual)
    assert int(re.search(r"reach (\d+) rows", caplog.text)[1]) < widest_reach


def test_vectors_with_duplicate_ids_are_indexed_separately(spark):
    collinear_rows = [(i, [float(i), 1.0]) for i in range(600)]
    df = embeddings(spark, [*collinear_rows, (1000, [0.25, 1.0]), (1000, [598.5, 1.0])])
    result_df = CurveSearch(neighbours=1, curves=2, tile_rows=50).nearest(
        df.filter("vec_id IN (0, 599)"), df
    )
    assert_same_rows(result_df, [(0, 1, 1000, 0.25), (599, 1, 1000, 0.5)])


def test_nearest_neighbour_search_handles_edge_case_rows(spark):
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (2, [9.0, 9.0]),
        (4, [1.0, 0.0]),
    ]
    df = embeddings(
        spark,
        [
            *rows,
            (None, [1.0, 0.1]),
            (5, [1.0, 0.0, 0.0]),
            *enumerate(INVALID_VECTORS, 10),
        ],
    )
    result_df = CurveSearch().nearest(df.filter("vec_id = 0 OR vec_id >= 5"), df)
    assert_same_rows(result_df, [(0, 1, 4, 0.0), (0, 2, 2, 2.0), (0, 3, 3, 2.0)])
