"""Approximate nearest neighbour search using shifted space-filling curves (Liao, Lopez and Leutenegger, 2001).

Spark range-partitions and sorts all vectors by their keys on several Hilbert curves. A query's candidates come from a
window around its position on each curve; they are merged and ranked by exact distance. Only keys and ids are sorted,
and the curves are searched sequentially, so only one shuffled copy of the vectors is on disk at a time.

The required window size depends on the data, so it is calibrated: a sample of queries is answered by brute force, and
the windows are made just wide enough to meet the target recall. They are narrow for vectors with low intrinsic
dimensionality and wide for uniformly distributed vectors.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repurchase.llm.arrays import to_list_array, concat_ranges
from repurchase.llm.columns import with_computed_columns
from repurchase.llm.hilbert import Curves
from repurchase.llm.sampling import bounded_sample
from repurchase.llm.tiles import compare_in_tiles, with_join_sides
from repurchase.llm.vectors import to_matrix, sample_matrix, filter_valid_vectors
from repurchase.sources.tables import small_table
from repurchase.storage import IntermediateTables, materialize

log = logging.getLogger(__name__)

_PAIRS_SCHEMA = "query_id long, vec_id long, score double"
_CELLS_PER_BATCH = 2**20
# Columns that identify a row without its embedding. The version distinguishes vectors that share an id.
_ROW_KEYS = ["vec_id", "version", "is_right"]


@dataclass(frozen=True)
class CurveSearch:
    """Approximate search for the `neighbours` nearest vectors to each query, calibrated to a target `recall`.

    Curves are fitted on at most `sample_vectors` rows, and windows are calibrated on at most `sample_queries` queries.
    """

    neighbours: int = 10
    curves: int = 8
    recall: float = 0.96
    sample_vectors: int = 4096
    sample_queries: int = 200
    tile_rows: int = 2048

    def nearest(self, queries: DataFrame, embeddings: DataFrame) -> DataFrame:
        """Return each query's nearest neighbours as (query_id, rank, vec_id, score), where `score` is the distance.

        Both inputs need vec_id and embedding; other columns are ignored. Ranks start at 1, with ties broken by the
        smaller vec_id. A query never matches its own id or a vector of a different dimension. Null ids and null, zero
        or non-finite vectors are excluded. Rows that share an id are deduplicated, keeping the smallest distance. The
        result is empty if either input is empty.
        """
        spark = embeddings.sparkSession
        with IntermediateTables(spark, "windows") as staging:
            with IntermediateTables(spark, "curves") as index_staging:
                queries = index_staging.materialize(
                    filter_valid_vectors(queries).distinct(), "queries"
                )
                vectors = index_staging.materialize(
                    self._reachable(filter_valid_vectors(embeddings)), "vectors"
                )
                if not len(sample := sample_matrix(vectors, self.sample_vectors)):
                    return self._best(small_table(spark, [], _PAIRS_SCHEMA))
                df = with_join_sides(queries, left=True).unionByName(
                    with_join_sides(vectors, right=True)
                )
                df = df.withColumns(
                    {"version": F.hash("embedding"), "width": F.size("embedding")}
                )
                ranked = _rank_along_curves(
                    df, Curves.fit(sample, self.curves), index_staging
                )
                reach = self._calibrate(
                    ranked,
                    index_staging.materialize(self._exact(queries, vectors), "exact"),
                )
                indexed = staging.materialize(self._with_places(df, ranked), "placed")
            pairs = [
                staging.materialize(self._windows(indexed, curve, reach), "found")
                for curve in range(self.curves)
            ]
            return materialize(self._best(reduce(DataFrame.union, pairs)), "neighbours")

    def _reachable(self, vectors: DataFrame) -> DataFrame:
        """Keep the `neighbours + 1` smallest ids per distinct embedding, since larger ids always lose the tie-break."""
        rank = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
        pruned = vectors.withColumn("place", rank).filter(
            F.col("place") <= self.neighbours + 1
        )
        return pruned.drop("place").distinct()

    def _exact(self, queries: DataFrame, vectors: DataFrame) -> DataFrame:
        """Compute the exact nearest neighbours of a sample of the queries by brute force."""
        sample = bounded_sample(
            queries, F.struct("vec_id", "embedding"), self.sample_queries
        )
        query_table = sample.withColumn("width", F.size("embedding")).toArrow()
        neighbours = self.neighbours

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for dim in np.intersect1d(query_table["width"], batch["width"]):
                    left, right = (
                        side.filter(side["width"].to_numpy() == dim)
                        for side in (query_table, batch)
                    )
                    yield pa.record_batch(
                        _find_nearest(left, right, neighbours),
                        ["query_id", "vec_id", "score"],
                    )

        return self._best(
            vectors.withColumn("width", F.size("embedding")).mapInArrow(
                scan, _PAIRS_SCHEMA
            )
        )

    def _calibrate(self, ranked: DataFrame, ground_truth: DataFrame) -> int:
        """Return the window radius, in rows, that meets the target recall using each true neighbour's best curve."""
        # Both broadcasts hold at most `sample_queries * neighbours * curves` rows.
        queries = (
            ranked.filter("NOT is_right")
            .select("vec_id", "curve", "place")
            .toDF("query_id", "curve", "origin")
        )
        true_pairs = queries.join(F.broadcast(ground_truth), "query_id")
        matched = ranked.filter("is_right").join(
            F.broadcast(true_pairs), ["vec_id", "curve"]
        )
        gaps = matched.groupBy("query_id", "vec_id").agg(
            F.min(F.abs(F.col("place") - F.col("origin"))).alias("gap")
        )
        gaps = np.sort(gaps.toArrow()["gap"].to_numpy())
        reach = int(
            gaps[: math.ceil(self.recall * len(gaps))].max(initial=4 * self.neighbours)
        )
        log.info(
            "Windows reach %d rows and hold %d of %d true neighbours.",
            reach,
            (gaps <= reach).sum(),
            len(gaps),
        )
        return reach

    def _with_places(self, df: DataFrame, ranked: DataFrame) -> DataFrame:
        """Add a `places` array with each row's position on every curve."""
        positions = (
            F.max(F.when(F.col("curve") == curve, F.col("place")))
            for curve in range(self.curves)
        )
        return df.join(
            ranked.groupBy(*_ROW_KEYS).agg(F.array(*positions).alias("places")),
            _ROW_KEYS,
        ).drop("version")

    def _windows(self, indexed: DataFrame, curve: int, reach: int) -> DataFrame:
        """Return each query's nearest candidates from every bucket of one curve that its window overlaps."""
        curve_df = indexed.withColumn("place", F.col("places")[curve]).drop("places")
        radius = F.when(F.col("is_left"), reach).otherwise(0)
        first_bucket, last_bucket = (
            F.floor((F.col("place") + sign * radius) / self.tile_rows)
            for sign in (-1, 1)
        )
        return compare_in_tiles(
            curve_df.withColumn(
                "stretch", F.explode(F.sequence(first_bucket, last_bucket))
            ),
            ["width", "stretch"],
            partial(_find_nearest, neighbours=self.neighbours, reach=reach),
            _PAIRS_SCHEMA,
            identity=F.col("vec_id"),
            share=F.lit(1 / (self.tile_rows + 1)),
        )

    def _best(self, pairs: DataFrame) -> DataFrame:
        deduped = pairs.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return deduped.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            F.col("rank") <= self.neighbours
        )


def _compute_distances(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, cols: np.ndarray
) -> np.ndarray:
    batches = np.array_split(
        np.arange(len(rows)), 1 + len(rows) * left.shape[1] // _CELLS_PER_BATCH
    )
    return np.concatenate(
        [
            np.sqrt(((left[rows[batch]] - right[cols[batch]]) ** 2).sum(axis=1))
            for batch in batches
        ]
    )


def _rank_along_curves(
    df: DataFrame, curves: Curves, staging: IntermediateTables
) -> DataFrame:
    """Return the `place` of each row (`_ROW_KEYS`) on each curve: the number of non-query rows that sort before it."""

    def compute_keys(embeddings: pa.Array) -> list[pa.Array]:
        keys = curves.keys(to_matrix(embeddings, len(curves.centre)))
        return [to_list_array(keys.ravel(), keys.shape[1] * np.arange(len(keys) + 1))]

    def add_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in batches:
            is_candidate = batch["is_right"].to_numpy(zero_copy_only=False)
            yield batch.append_column(
                "place", pa.array(offset + np.cumsum(is_candidate) - is_candidate)
            )
            offset += is_candidate.sum()

    keyed = with_computed_columns(
        df, F.col("embedding"), "keys array<long>", lambda: compute_keys
    )
    keyed = keyed.select(
        *_ROW_KEYS, "width", F.posexplode("keys").alias("curve", "key")
    )
    order = ["curve", "width", "key", *_ROW_KEYS]
    sorted_df = (
        keyed.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("part", F.spark_partition_id())
    )
    sorted_df = sorted_df.drop("key")
    numbered = staging.materialize(
        sorted_df.mapInArrow(add_positions, f"{sorted_df.schema.toDDL()}, place long"),
        "ordered",
    )
    # Collects only one row per partition.
    sizes = sorted(numbered.groupBy("part").agg(F.count_if("is_right")).collect())
    offsets = zip(
        (part_id for part_id, _ in sizes),
        accumulate((size for _, size in sizes), initial=0),
        strict=False,
    )
    offsets_df = small_table(df.sparkSession, list(offsets), "part int, earlier long")
    ranked = numbered.join(F.broadcast(offsets_df), "part").withColumn(
        "place", F.col("place") + F.col("earlier")
    )
    return ranked.drop("part", "earlier")


def _find_nearest(
    queries: pa.Table, candidates: pa.Table, neighbours: int, reach: int | None = None
) -> list[np.ndarray]:
    """Find each query's nearest candidates, within `reach` curve positions if given.

    A matrix product prefilters candidates with a tolerance for rounding error. Exact distances are then computed from
    element-wise differences.
    """
    ids = candidates["vec_id"].to_numpy()
    vectors = to_matrix(candidates["embedding"])
    squared_norms = (vectors**2).sum(axis=1)
    k = min(neighbours + len(ids) - len(np.unique(ids)), len(ids))
    batch_size = max(1, _CELLS_PER_BATCH // len(ids))
    results = []
    for batch in (
        queries[start : start + batch_size]
        for start in range(0, len(queries), batch_size)
    ):
        query_ids = batch["vec_id"].to_numpy()
        query_vectors = to_matrix(batch["embedding"])
        is_eligible = query_ids[:, None] != ids
        if reach is not None:
            is_eligible &= (
                np.abs(
                    batch["place"].to_numpy()[:, None] - candidates["place"].to_numpy()
                )
                <= reach
            )
        scale = (query_vectors**2).sum(axis=1, keepdims=True) + squared_norms
        approx_sq_dist = np.where(
            is_eligible, scale - 2 * query_vectors @ vectors.T, np.inf
        )
        tolerance = 1e-12 * scale
        cutoff = np.partition(approx_sq_dist + tolerance, k - 1)[:, [k - 1]]
        rows, cols = np.nonzero(is_eligible & ~(approx_sq_dist - tolerance > cutoff))
        scores = _compute_distances(query_vectors, rows, vectors, cols)
        counts = np.bincount(rows, minlength=len(query_vectors))
        top_k = np.lexsort([ids[cols], scores, rows])[
            concat_ranges(np.cumsum(counts) - counts, np.minimum(counts, k))
        ]
        results.append((query_ids[rows[top_k]], ids[cols[top_k]], scores[top_k]))
    return [np.concatenate(column) for column in zip(*results, strict=True)]
