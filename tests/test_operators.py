"""Tests comparing generic operators with Python reference implementations on data with a hot key, ties and nulls."""

import math
from collections import defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from repurchase.operators import neighbours
from repurchase.operators.components import connected_components
from repurchase.operators.joins import as_of_join, lookup_join
from repurchase.operators.ranking import (
    compute_quantile_edges,
    top_k_per_group,
    with_global_row_number,
)
from repurchase.operators.running import with_preceding_aggregate
from repurchase.session import session_settings
from repurchase.sources.tables import small_table
from tests.support import assert_same_rows, parse_timestamp, as_pandas, collect_rows

KEYS = (1, 1, 1, 1, 2, 3, None)


@pytest.fixture
def random() -> Random:
    return Random(5)


@pytest.fixture
def rows(random) -> list[tuple]:
    return [
        (random.choice(KEYS), position, random.choice((None, *range(-9, 30))))
        for position in range(400)
    ]


@pytest.fixture
def table(spark, rows):
    return small_table(spark, rows, "key int, place int, value int").repartition(3)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(spark, table, how):
    lookup_df = small_table(
        spark,
        [(1, "one"), (2, "two"), (4, "four"), (None, "none")],
        "key int, name string",
    )
    assert_same_rows(
        lookup_join(table, lookup_df, ["key"], how), table.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize(
    ("combine", "plain"), [(F.max, max), (F.min, min), (F.sum, sum)]
)
def test_running_aggregates(table, rows, combine, plain):
    def aggregate_preceding(key, position):
        values = [
            value
            for row_key, _, value in rows[:position]
            if row_key == key and value is not None
        ]
        return plain(values) if values else None

    bucket = F.floor(F.col("place") / 7)
    result = with_preceding_aggregate(
        table,
        "before",
        combine,
        F.col("value"),
        keys=["key"],
        order=["place"],
        bucket=bucket,
    )
    assert_same_rows(result, [(*row, aggregate_preceding(*row[:2])) for row in rows])


@pytest.mark.parametrize("direction", ["backward", "forward"])
def test_as_of_join(spark, random, direction):
    timestamps = [
        None,
        *(
            parse_timestamp("2024-03-08") + timedelta(hours=7 * step)
            for step in range(40)
        ),
    ]
    queries = [(random.choice(KEYS), random.choice(timestamps)) for _ in range(200)]
    events = [
        (random.choice(KEYS), random.choice(timestamps), random.choice("abc"))
        for _ in range(60)
    ]

    def find_nearest_event(key, timestamp):
        candidates = [
            event[1:]
            for event in events
            if key and timestamp and event[0] == key and event[1]
        ]
        if direction == "backward":
            return max(
                (event for event in candidates if event[0] <= timestamp),
                default=(None, None),
            )
        return min(
            (event for event in candidates if event[0] > timestamp),
            default=(None, None),
        )

    left_df = small_table(spark, queries, "key int, asked timestamp_ntz")
    right_df = small_table(
        spark, events, "key int, happened timestamp_ntz, label string"
    )
    result = as_of_join(left_df, right_df, ["key"], "asked", "happened", direction)
    assert_same_rows(result, [(*row, *find_nearest_event(*row)) for row in queries])


@pytest.mark.parametrize("limit_threshold", ["1000", "2"])
def test_top_k_per_group(spark, table, rows, limit_threshold):
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": limit_threshold}
    ):
        result = collect_rows(
            top_k_per_group(table, ["key"], [F.desc("place")], 4, "rank")
        )
    expected_groups = [
        [row for row in reversed(rows) if row[0] == key][:4] for key in set(KEYS)
    ]
    assert_same_rows(
        result,
        [
            (*row, rank)
            for group in expected_groups
            for rank, row in enumerate(group, start=1)
        ],
    )


def test_global_row_numbers_are_consecutive_across_partitions(spark, table, rows):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result = with_global_row_number(table, [F.desc("place")], "position")
    assert_same_rows(result, [(*row, len(rows) - row[1]) for row in rows])


@pytest.mark.parametrize("parts", [2, 5, 10])
def test_quantile_edges_are_exact(spark, random, parts):
    groups = {
        "wide": [random.gauss(0, 1) * 10 ** random.randint(-3, 9) for _ in range(501)],
        "close": [1000 + random.random() / 100 for _ in range(100)],
        "tied": [0.0] * 70 + [1.0] * 30,
        "single": [-4.0],
    }
    values = [
        (name, value) for name, group in groups.items() for value in (*group, None)
    ]
    edges_df = compute_quantile_edges(
        small_table(spark, values, "name string, value double"),
        ["name"],
        "value",
        parts,
    )
    assert dict(collect_rows(edges_df)) == {
        name: [
            sorted(group)[math.ceil(k * len(group) / parts) - 1]
            for k in range(1, parts)
        ]
        for name, group in groups.items()
    }


def test_connected_components_on_long_chain_star_and_cycles(spark, random):
    chain = random.sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((50, leaf) for leaf in range(20, 50)),
        (7, 7),
        (8, 9),
        (9, 8),
    ]
    components_df = connected_components(
        small_table(spark, edges, "a int, b int"), "a", "b"
    )
    expected = [
        *((node, 100) for node in range(101, 160)),
        *((node, 20) for node in range(21, 51)),
        (9, 8),
    ]
    assert_same_rows(components_df, expected)


def find_neighbours(spark, queries, candidates, k, approximation_factor=1.0):
    points = [
        (point_id, list(point))
        for point_id, point in enumerate([*queries, *candidates])
    ]
    points_df = small_table(spark, points, "id bigint, point array<double>")
    is_query = F.col("id") < len(queries)
    return as_pandas(
        neighbours.find_nearest_neighbours(
            points_df.where(is_query),
            points_df.where(~is_query),
            k,
            approximation_factor,
        )
    )


@pytest.mark.parametrize("slack", [1.0, 1.5])
def test_knn_meets_distance_bound_with_dense_clusters_and_outliers(
    spark, monkeypatch, slack
):
    monkeypatch.setattr(neighbours, "_MOST_CELL_ROWS", 200)
    points = np.random.default_rng(3).standard_t(4, size=(9000, 6))
    points[:, 0] = points[:, 0].round()
    points[:500] += 30
    points[::3] = 0.25
    queries, candidates = points[:1200], points[1200:]
    result = find_neighbours(spark, queries, candidates, 5, slack)

    assert (result.groupby("query_id").neighbour_id.nunique() == 5).all() and len(
        result
    ) == 5 * len(queries)
    assert np.allclose(
        result.distance,
        np.linalg.norm(points[result.query_id] - points[result.neighbour_id], axis=1),
    )
    sorted_result = result.sort_values(["query_id", "distance", "neighbour_id"])
    assert list(sorted_result["rank"]) == [1, 2, 3, 4, 5] * len(queries)
    kth_distances = np.array(
        [np.sort(np.linalg.norm(candidates - query, axis=1))[4] for query in queries]
    )
    assert (result.distance <= slack * kth_distances[result.query_id] + 1e-9).all()


@pytest.mark.parametrize("candidates", [0, 2])
def test_knn_with_fewer_than_k_candidates(spark, candidates):
    result = find_neighbours(
        spark, [(0.0, 0.0), (90.0, 1.0)], [(-50.0, 3.0), (1.0, 1.0)][:candidates], k=5
    )
    neighbours_by_query = defaultdict(set)
    for query_id, neighbour_id in zip(result.query_id, result.neighbour_id):
        neighbours_by_query[query_id].add(neighbour_id)
    assert neighbours_by_query == ({0: {2, 3}, 1: {2, 3}} if candidates else {})
