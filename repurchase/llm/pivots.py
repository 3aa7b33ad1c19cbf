"""Find near-duplicate embeddings by exact search of a pivot-permutation index (Novak and Batko, 2009).

Each vector is indexed by its nearest reference points (pivots) and assigned to the inverted list of the closest, its
`home`. It also probes every list that those pivots cannot prune (Connor et al., 2016), and candidates are verified by
cosine similarity. A list is pruned only if it cannot contain a match, so pivot selection affects cost but not results.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repurchase.llm.arrays import to_list_array, compute_spanning_edges
from repurchase.llm.columns import with_computed_columns, with_lookup_columns
from repurchase.llm.tiles import compare_in_tiles
from repurchase.llm.vectors import (
    normalize_vectors,
    to_matrix,
    sample_matrix,
    filter_valid_vectors,
)
from repurchase.operators.components import connected_components
from repurchase.storage import IntermediateTables, materialize

_MATCHES_SCHEMA = "vec_id long, version long, links long, root long"
_CELLS_PER_BATCH = 2**20
# Pivots with at least this cosine similarity can rarely prune each other's lists, so only one of them is used.
_PIVOT_SPACING = 0.9
# Prevents rounding errors from pruning a list.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class PivotIndex:
    """Vectors link if their cosine is at least `threshold`. Every link is found, whatever the other settings are.

    A vector rules out lists by its `described` nearest pivots. The pivots are a sample of one in `tile_rows` vectors,
    and at most `max_pivots`. Few lists can be ruled out among vectors that fill many dimensions evenly, and the time
    then grows with the square of their number.
    """

    threshold: float = 0.95
    described: int = 24
    max_pivots: int = 32768
    tile_rows: int = 4096

    def near_duplicates(self, embeddings: DataFrame) -> DataFrame:
        """Add `n_links` (number of other rows matched directly), `component_id` (smallest connected vec_id) and `kept`.

        Null, zero and non-finite vectors never match, nor do vectors of different dimensions. A row with a null id
        never matches either; it gets a null component and is kept. Repeated rows count as duplicates of each other, and
        rows with equal ids share a component. Empty input gives empty output.
        """
        vectors = filter_valid_vectors(embeddings)
        with IntermediateTables(embeddings.sparkSession, "pivots") as staging:
            deduped = vectors.groupBy("embedding").agg(
                F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
            )
            deduped = staging.materialize(
                deduped.withColumn("version", F.xxhash64("embedding")), "classes"
            )
            with IntermediateTables(embeddings.sparkSession, "lists") as index_staging:
                indexed = index_staging.materialize(
                    self._describe(deduped), "described"
                )
                pass_results = [
                    staging.materialize(self._search(probes), "findings")
                    for probes in _split_into_passes(indexed)
                ]
            matches = reduce(DataFrame.union, pass_results)

            with_counts = matches.groupBy("vec_id", "version").agg(
                (F.sum("links") - 1).alias("n_links")
            )
            with_counts = deduped.join(
                with_counts, ["vec_id", "version"]
            ).withColumnRenamed("vec_id", "root")
            members = (
                vectors.join(with_counts, "embedding")
                .select("vec_id", "version", "n_links", "root")
                .distinct()
            )
            members = materialize(members, "members")
            edges = (
                matches.select("vec_id", "root")
                .union(members.select("vec_id", "root"))
                .distinct()
            )
            components = connected_components(edges, "vec_id", "root").toDF(
                "node", "component_id"
            )

        join_key = {
            "vec_id": embeddings["vec_id"],
            "version": F.xxhash64(embeddings["embedding"]),
        }
        with_counts = with_lookup_columns(
            embeddings, members.drop("root"), join_key
        ).fillna({"n_links": 0})
        with_components = with_lookup_columns(
            with_counts, components, {"node": with_counts["vec_id"]}
        )
        component_id = F.coalesce("component_id", F.col("vec_id").cast("long"))
        return with_components.withColumns(
            {"component_id": component_id, "kept": F.col("component_id").isNull()}
        )

    def _describe(self, deduped: DataFrame) -> DataFrame:
        """Add each vector's assigned list, `home`, and a bitmap of the lists it probes, `visits`."""
        sample_size = min(self.max_pivots, deduped.count() // self.tile_rows + 1)
        pivots = _prune_close_pivots(
            normalize_vectors(sample_matrix(deduped, sample_size))
        )
        pivots_bc = deduped.sparkSession.sparkContext.broadcast(pivots)
        num_words = len(pivots) // 64 + 1

        def assign_batch(embeddings: pa.Array) -> list[np.ndarray | pa.Array]:
            dims = pc.list_value_length(embeddings).to_numpy()
            home_ids = np.zeros(len(dims), np.int32)
            bitmaps = np.zeros((len(dims), 8 * num_words), np.uint8)
            for dim in np.unique(dims):
                for rows in _split_row_blocks(
                    np.flatnonzero(dims == dim), len(pivots_bc.value)
                ):
                    vectors = normalize_vectors(to_matrix(embeddings.take(rows)))
                    home_ids[rows], probe_mask = _assign_pivot_lists(
                        vectors, pivots_bc.value, self.threshold, self.described
                    )
                    packed = np.packbits(probe_mask, axis=1, bitorder="little")
                    bitmaps[rows, : packed.shape[1]] = packed
            return [
                home_ids,
                to_list_array(
                    bitmaps.view("<i8").ravel(), num_words * np.arange(len(dims) + 1)
                ),
            ]

        return with_computed_columns(
            deduped,
            F.col("embedding"),
            "home int, visits array<long>",
            lambda: assign_batch,
        )

    def _search(self, probes: DataFrame) -> DataFrame:
        """Compare the vectors that probe each list with the vectors assigned to it."""
        side_flags = {
            "is_left": F.lit(True),
            "is_right": F.col("pivot") == F.col("home"),
        }
        return compare_in_tiles(
            probes.withColumns({"width": F.size("embedding"), **side_flags}),
            ["width", "pivot"],
            partial(_verify, threshold=self.threshold),
            _MATCHES_SCHEMA,
            identity=F.col("version"),
            share=F.lit(1 / self.tile_rows),
        )


def _prune_close_pivots(sample: np.ndarray) -> np.ndarray:
    """Drop sampled unit vectors that are too similar to an earlier one."""
    drop_masks, offset = [np.zeros(0, bool)], 0
    for block in _split_row_blocks(sample, len(sample)):
        drop_masks.append(
            np.tril(block @ sample.T >= _PIVOT_SPACING, offset - 1).any(axis=1)
        )
        offset += len(block)
    return sample[~np.concatenate(drop_masks)]


def _split_row_blocks(rows: np.ndarray, num_columns: int) -> list[np.ndarray]:
    return np.array_split(rows, 1 + len(rows) * num_columns // _CELLS_PER_BATCH)


def _assign_pivot_lists(
    vectors: np.ndarray, pivots: np.ndarray, threshold: float, num_nearest: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit vector's home list and a mask of the lists it probes, including its own.

    All vectors assigned to a pivot lie on its side of the bisecting hyperplane with any other pivot. A vector farther
    beyond that hyperplane than the maximum match distance cannot match any of them.
    """
    dim = min(vectors.shape[1], pivots.shape[1])
    cosines = vectors[:, :dim] @ pivots[:, :dim].T
    nearest = np.argsort(-cosines)[:, :num_nearest]
    radius = math.sqrt(1 - np.clip(threshold, 0, 1) ** 2)
    home_ids = nearest[:, :1]
    list_ids = np.arange(len(pivots))
    # Probe each pair of lists in one direction only, balanced so that each list is probed by about half of the others.
    probe_mask = (home_ids <= list_ids) == ((home_ids + list_ids) % 2 == 0)
    for pivot_ids in nearest.T:
        distances = np.sqrt(np.maximum(2 - 2 * pivots[pivot_ids] @ pivots.T, 0))
        probe_mask &= (
            np.take_along_axis(cosines, pivot_ids[:, None], 1) - cosines
            <= radius * distances + _TOLERANCE
        )
    return home_ids.ravel(), probe_mask


def _split_into_passes(indexed: DataFrame) -> list[DataFrame]:
    """Explode to one row per probed `pivot`, split by list into passes that are each about the size of the input."""
    num_probes = F.aggregate(
        "visits", F.lit(0), lambda acc, word: acc + F.bit_count(word)
    )
    num_passes = math.ceil(indexed.agg(F.avg(num_probes)).first()[0] or 1)

    def explode_probes(pass_index: int) -> DataFrame:
        list_ids = F.sequence(
            F.lit(pass_index), 64 * F.size("visits") - 1, F.lit(num_passes)
        )
        probed = F.filter(
            list_ids,
            lambda pivot: F.bit_get(F.get("visits", F.shiftright(pivot, 6)), pivot % 64)
            == 1,
        )
        return indexed.withColumn("pivot", F.explode(probed)).drop("visits")

    return [explode_probes(pass_index) for pass_index in range(num_passes)]


def _verify(left: pa.Table, right: pa.Table, threshold: float) -> list[np.ndarray]:
    """Return each matched vector's count of matching rows on the other side (self included) and its component root."""
    combined = pa.concat_tables([left, right])
    ids, versions, copies = (
        combined[name].to_numpy() for name in ("vec_id", "version", "copies")
    )
    vectors = normalize_vectors(to_matrix(combined["embedding"]))
    is_cross_list = combined["home"].to_numpy() != combined["pivot"].to_numpy()
    # Prefilter candidates in single precision with a margin for rounding errors, then verify in double precision.
    vectors_f32 = vectors.astype(np.float32)
    prefilter_threshold = min(threshold, 1) - (vectors.shape[1] + 4) * 2**-23
    match_counts = np.zeros(len(combined), np.int64)
    components = np.arange(len(combined))
    for block in _split_row_blocks(np.arange(len(left)), len(right)):
        is_candidate = (
            vectors_f32[block] @ vectors_f32[len(left) :].T >= prefilter_threshold
        )
        rows = block[is_candidate.any(axis=1)]
        columns = len(left) + np.flatnonzero(is_candidate.any(axis=0))
        is_match = (vectors[rows] @ vectors[columns].T >= threshold) | (
            versions[rows, None] == versions[columns]
        )
        match_counts[rows] += is_match @ copies[columns]
        # Same-list pairs are compared again with sides swapped. Cross-list pairs are not, so count both sides here.
        match_counts[columns] += (copies[rows] * is_cross_list[rows]) @ is_match
        left_indices, right_indices = np.nonzero(
            is_match & (components[rows, None] != components[columns])
        )
        sources, targets = compute_spanning_edges(
            components[rows[left_indices]], components[columns[right_indices]]
        )
        component_map = np.arange(len(combined))
        component_map[sources] = targets
        components = component_map[components]
    roots = ids.copy()
    np.minimum.at(roots, components, ids)
    has_match = np.bincount(components)[components] > 1
    return [
        ids[has_match],
        versions[has_match],
        match_counts[has_match],
        roots[components[has_match]],
    ]
