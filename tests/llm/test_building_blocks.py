"""Tests for key aggregation, tiled comparison, sampling and spanning edges."""

from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from repurchase.llm import census
from repurchase.llm.arrays import mix64, compute_spanning_edges
from repurchase.llm.sampling import bounded_sample
from repurchase.llm.tiles import compare_in_tiles
from tests.llm import brute_force
from tests.support import assert_same_rows, collect_rows


@given(st.lists(st.tuples(st.integers(-9, 30), st.integers(-9, 30))))
def test_spanning_edges_point_to_smallest_node_in_component(edges):
    nodes, roots = compute_spanning_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    expected = brute_force.connected_components(range(-9, 31), edges)
    assert dict(zip(nodes, roots, strict=True)) == {
        node: root for node, root in expected.items() if node != root
    }


@pytest.mark.parametrize("most_parcels", [1000, 3], ids=["direct", "relayed"])
def test_each_block_receives_global_aggregates_for_duplicate_keys(
    spark, monkeypatch, most_parcels
):
    def compute_keys(block):
        return mix64(block["text"].cast(pa.int64()).to_numpy())

    def extract_entries(block):
        return compute_keys(block), {
            "count": np.ones(len(block), int),
            "first": block["doc_id"].to_numpy(),
        }

    def attach_totals(block, totals):
        return pa.table({"doc_id": block["doc_id"], **totals.of(compute_keys(block))})

    monkeypatch.setattr(census, "_MOST_PARCELS_PER_BLOCK", most_parcels)
    docs = spark.range(900).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 1, 7, id % 500)) AS text"
    )
    aggregator = census.KeyAggregator(
        extract_entries,
        {"count": np.add, "first": np.minimum},
        lambda totals: totals["count"] > 1,
    )
    actual = aggregator.inform(
        census.Blocks.of(docs, block_bytes=3000),
        attach_totals,
        "doc_id long, count long, first long",
    )
    texts = [text for _, text in sorted(collect_rows(docs))]
    totals = {
        text: (count, texts.index(text))
        for text, count in Counter(texts).items()
        if count > 1
    }
    assert_same_rows(
        actual,
        [(doc_id, *totals.get(text, (0, 0))) for doc_id, text in enumerate(texts)],
    )


def test_each_pair_is_compared_once_and_tile_size_is_bounded(spark):
    def cross_join(left, right):
        pairs = list(
            product(
                left["id"].to_pylist(),
                right["id"].to_pylist(),
                [max(len(left), len(right))],
            )
        )
        return map(list, zip(*pairs, strict=True))

    df = spark.range(200).selectExpr(
        "id", "id DIV 190 AS group", "id % 3 > 0 AS is_left", "id % 2 = 0 AS is_right"
    )
    schema = "one long, other long, side long"
    actual = collect_rows(
        compare_in_tiles(
            df, ["group"], cross_join, schema, identity=F.col("id"), share=F.lit(1 / 20)
        )
    )
    expected = [
        (left_id, right_id)
        for left_id, right_id in product(range(200), range(0, 200, 2))
        if left_id % 3
    ]
    assert sorted(row[:2] for row in actual) == [
        (left_id, right_id)
        for left_id, right_id in expected
        if left_id // 190 == right_id // 190
    ]
    assert max(tile_size for _, _, tile_size in actual) < 40


def test_sample_is_bounded_and_preserves_small_strata(spark):
    df = spark.range(20_000).withColumn(
        "kind", F.when(F.col("id") < 7, "rare").when(F.col("id") > 99, "common")
    )
    sample = collect_rows(bounded_sample(df, F.col("id"), 100, F.col("kind")))
    assert Counter(kind for _, kind in sample) == {"rare": 7, "common": 50}
    assert sorted(sample) == sorted(
        collect_rows(bounded_sample(df.repartition(5), F.col("id"), 100, F.col("kind")))
    )
