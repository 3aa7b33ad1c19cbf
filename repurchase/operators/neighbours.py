"""An approximate nearest-neighbour join with bounded error (after Arya, Mount, Netanyahu, Silverman and Wu, 1998).

A k-d tree built from a small sample partitions space into balanced cells, which serve as the shuffle key. Each
query first searches its own cell. This gives an upper bound on the distance to its neighbours, and a second pass
searches the few other cells within that radius. Identical points are deduplicated beforehand to one query
or at most `k` candidates.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repurchase.operators.joins import lookup_join
from repurchase.operators.kd_tree import KdTree
from repurchase.operators.ranking import top_k_per_group
from repurchase.session import choose_partition_count, pickle_module_by_value
from repurchase.sources.tables import small_table
from repurchase.storage import materialize

pickle_module_by_value(__name__)

_LEAST_CELL_ROWS, _MOST_CELL_ROWS = 3_000, 30_000
_SAMPLES_PER_CELL, _MOST_SAMPLES = 32, 500_000
_POINTS_PER_LEAF = 24
_QUERIES_PER_STEP = 128
_ROUNDING_TOLERANCE_FACTOR = 1 + 1e-9

_MATCH_SCHEMA = "query_id bigint, neighbour_id bigint, distance double"


def find_nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, max_ratio: float = 1.0
) -> DataFrame:
    """Return each query's `k` approximate nearest candidates as (query_id, neighbour_id, distance, rank).

    All candidates are returned if there are fewer than `k`. Both inputs need a unique bigint `id` and a `point`,
    a low-dimensional array of finite coordinates; `queries` is read twice. No returned distance exceeds
    `max_ratio` times the distance to the query's true k-th nearest neighbour.
    """
    spark = queries.sparkSession
    query_points = materialize(
        queries.groupBy("point").agg(F.min("id").alias("id")), "query-points"
    )
    sites = materialize(
        top_k_per_group(candidates, ["point"], ["id"], k, "copy").drop("copy"),
        "candidate-points",
    )
    query_count = query_points.count()
    site_count = sites.count()
    if not query_count or not site_count:
        return small_table(spark, [], f"{_MATCH_SCHEMA}, rank int")

    num_cells = choose_partition_count(
        spark, query_count + site_count, _LEAST_CELL_ROWS, _MOST_CELL_ROWS
    )
    sample_size = min(num_cells * max(k, _SAMPLES_PER_CELL), _MOST_SAMPLES)
    site_sample = _sample_coordinates(sites, site_count, sample_size)
    sample = np.concatenate(
        [_sample_coordinates(query_points, query_count, sample_size), site_sample]
    )
    tree = KdTree.of(sample, max(1, len(sample) // num_cells))
    own_cell = _cells_within_radius(tree, F.lit(0.0))[0]
    own_cell_queries = query_points.withColumns(
        {"cell": own_cell, "radius": _knn_radius_bound(site_sample, k)}
    )
    sites_by_cell = sites.withColumn("cell", own_cell).groupBy("cell")

    def search(visits: DataFrame) -> DataFrame:
        return (
            visits.groupBy("cell")
            .cogroup(sites_by_cell)
            .applyInArrow(partial(_search_cell, k=k), _MATCH_SCHEMA)
        )

    matches = materialize(search(own_cell_queries), "own-cell-neighbours")
    kth = matches.groupBy(F.col("query_id").alias("id")).agg(
        F.when(F.count("*") == k, F.max("distance")).alias("kth")
    )
    other_cells = F.array_remove(
        _cells_within_radius(tree, F.coalesce(F.col("kth") / max_ratio, "radius")),
        F.col("cell"),
    )
    probes = own_cell_queries.join(kth, "id", "left").select(
        "id",
        "point",
        F.coalesce("kth", "radius").alias("radius"),
        F.explode(other_cells).alias("cell"),
    )
    nearest = top_k_per_group(
        matches.union(search(probes)),
        ["query_id"],
        ["distance", "neighbour_id"],
        k,
        "rank",
    )
    point_matches = nearest.join(
        query_points.withColumnRenamed("id", "query_id"), "query_id"
    ).drop("query_id")
    return lookup_join(
        queries.select(F.col("id").alias("query_id"), "point"), point_matches, ["point"]
    ).drop("point")


def _sample_coordinates(points: DataFrame, count: int, size: int) -> np.ndarray:
    """Return the coordinates of a deterministic, hash-based sample of at most `size` points."""
    id_hash = F.xxhash64("id")
    oversampled = points.filter(
        F.pmod(id_hash, F.lit(math.ceil(count / (2 * size)))) == 0
    )
    return _to_coordinate_matrix(
        oversampled.orderBy(id_hash).limit(size).toArrow()["point"].combine_chunks()
    )


def _cells_within_radius(tree: KdTree, radius: Column) -> Column:
    """Return an array column with each point's own cell, followed by all other cells closer than `radius`."""

    @F.arrow_udf("array<bigint>")
    def find_nearby_cells(points: pa.Array, radii: pa.Array) -> pa.Array:
        rows, cells = tree.cells_near(_to_coordinate_matrix(points), radii.to_numpy())
        order = np.argsort(rows, kind="stable")
        offsets = np.searchsorted(rows[order], np.arange(len(points) + 1))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), cells[order])

    return find_nearby_cells.asNondeterministic()("point", radius)


def _knn_radius_bound(sample: np.ndarray, k: int) -> Column:
    """Return a per-point radius containing `k` sampled candidates, used as a fallback when its own cell has too few."""
    tree = KdTree.of(sample, max(k, _POINTS_PER_LEAF))

    @F.arrow_udf("double")
    def compute_radius_bound(points: pa.Array) -> pa.Array:
        return pa.array(
            tree.radius_holding(_to_coordinate_matrix(points), k)
            * _ROUNDING_TOLERANCE_FACTOR
        )

    return compute_radius_bound("point")


def _search_cell(visits: pa.Table, sites: pa.Table, *, k: int) -> pa.Table:
    """For each query in `visits`, return up to `k` nearest candidates in `sites` within its search radius."""
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(sites):
        tree = KdTree.of(
            _to_coordinate_matrix(sites["point"].combine_chunks()),
            max(k, _POINTS_PER_LEAF),
        )
        site_ids = sites["id"].to_numpy()[tree.members]
        matches += [
            _nearest(batch, tree, site_ids, k)
            for batch in visits.to_batches(_QUERIES_PER_STEP)
            if len(batch)
        ]
    return pa.table(
        [np.concatenate(column) for column in zip(*matches)],
        ["query_id", "neighbour_id", "distance"],
    )


def _nearest(
    visits: pa.RecordBatch, tree: KdTree, site_ids: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    queries = _to_coordinate_matrix(visits["point"])
    radii = (
        np.minimum(visits["radius"].to_numpy(), tree.radius_holding(queries, k))
        * _ROUNDING_TOLERANCE_FACTOR
    )
    rows, leaves = tree.cells_near(queries, radii)
    leaf_distances = tree.distances(queries[rows], leaves)
    pair_idx, point_idx = np.nonzero(
        (leaf_distances <= radii[rows, None]) & np.isfinite(leaf_distances)
    )
    rows = rows[pair_idx]
    ids = site_ids[leaves[pair_idx], point_idx]
    distances = leaf_distances[pair_idx, point_idx]
    order = np.lexsort((ids, distances, rows))
    top_k = order[np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < k]
    return visits["id"].to_numpy()[rows[top_k]], ids[top_k], distances[top_k]


def _to_coordinate_matrix(points: pa.ListArray) -> np.ndarray:
    return points.flatten().to_numpy().reshape(len(points), -1)
