"""Group near-duplicate documents with an exact Jaccard similarity join on word shingles.

1. Count segment signatures (see `segments`) to filter out the many documents that cannot have a match.
2. Deduplicate the remaining shingle sets into nodes, numbered by ascending signature rarity (`oddness`).
3. Count again, including one-deletion signatures, to estimate each segment's cost and pick each node's cheapest probes.
4. Compare each node with its leader, the representative node that contains most of its shingles. This connects most of
   a group, however large, with one comparison per member.
5. Verify the remaining candidates from the probes in tiles. A candidate pair is skipped only if it is already
   connected, and pairs are never shuffled as individual rows.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repurchase.llm.arrays import (
    from_byte_buffer,
    to_list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    compute_spanning_edges,
)
from repurchase.llm.census import (
    BLOCK_BYTES,
    Blocks,
    KeyAggregator,
    Measures,
    KeyTotals,
    document_key,
)
from repurchase.llm.columns import with_lookup_columns
from repurchase.llm.segments import IndexEntries, Segments
from repurchase.llm.shingles import compute_exact_overlaps, hash_shingles
from repurchase.llm.tiles import compare_in_tiles, with_join_sides
from repurchase.operators.components import connected_components
from repurchase.operators.joins import lookup_join
from repurchase.storage import IntermediateTables, materialize

_SCREENED_SCHEMA = "doc_id long, version long, n_shingles long, oddness double, set_hash binary, text string"
_INDEX_SCHEMA = "node long, leader long, size long, largest_partner long, probes array<long>, postings array<long>"
_TILE_ROWS = 1000


@dataclass(frozen=True)
class JaccardJoin:
    """Match documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    `block_bytes` and `tile_bytes` control how the work is partitioned and do not affect the result.
    """

    width: int = 5
    threshold: Fraction = Fraction(3, 4)
    block_bytes: int = BLOCK_BYTES
    tile_bytes: int = 2 * 2**20

    def __post_init__(self):
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10**6)
        )
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and a shingle needs at least one word."
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Add `n_shingles` and `component_id`, the smallest doc_id in the document's connected component.

        Text that is null or has no words has no shingles and no matches. A row with a null id has no matches and a null
        component. Rows that share an id are each matched on their own text, so duplicate rows get identical results.
        Empty input produces empty output.
        """
        return with_lookup_columns(
            docs, self._judge(docs).drop("is_follower"), document_key(docs)
        )

    def keep_one_of_each_group(self, docs: DataFrame) -> DataFrame:
        """Remove exact and near-duplicates, keeping one row with the smallest id in each group."""
        key = document_key(docs)
        keyed = docs.select(
            *(expr.alias(name) for name, expr in key.items()),
            F.struct("*").alias("row")
        )
        row_number = F.row_number().over(Window.partitionBy(*key).orderBy("doc_id"))
        deduped = keyed.withColumn("copy", row_number).filter(F.col("copy") == 1)
        return deduped.join(
            self._judge(docs).filter("is_follower"), list(key), "left_anti"
        ).select("row.*")

    def _judge(self, docs: DataFrame) -> DataFrame:
        key = document_key(docs)
        texts = docs.select(*(expr.alias(name) for name, expr in key.items()), "text")
        with IntermediateTables(docs.sparkSession, "jaccard") as staging:
            screened = staging.materialize(
                self._screen(Blocks.of(texts, self.block_bytes)), "screened"
            )
            candidates = screened.filter(
                F.col("doc_id").isNotNull() & F.col("oddness").isNotNull()
            )
            nodes = staging.materialize(_deduplicate_sets(candidates), "nodes")
            components = connected_components(
                self._links(nodes, staging), "one", "other"
            )

            roots = nodes.join(components, "node", "left").withColumn(
                "root", F.coalesce("root", "node")
            )
            min_keys = roots.groupBy("root").agg(F.min(F.struct(*key)).alias("first"))
            joined = screened.join(
                lookup_join(roots, min_keys, ["root"]).select("set_hash", "first"),
                "set_hash",
                "left",
            )
            min_key = F.when(
                F.col("doc_id").isNotNull(), F.coalesce("first", F.struct(*key))
            )
            output_cols = [
                min_key.doc_id.alias("component_id"),
                (min_key != F.struct(*key)).alias("is_follower"),
            ]
            return materialize(
                joined.select(*key, "n_shingles", *output_cols), "groups"
            )

    def _links(self, nodes: DataFrame, staging: IntermediateTables) -> DataFrame:
        texts = nodes.select("node", "doc_id", "text")
        index = staging.materialize(
            self._index(Blocks.of(texts, self.block_bytes // 2)), "index"
        )
        followers = index.filter(F.col("node") != F.col("leader")).select(
            F.col("leader").alias("cell"), "node"
        )
        leaders = followers.select("cell", F.col("cell").alias("node")).distinct()
        leader_edges = staging.materialize(
            self._verify(followers, leaders, texts, staging), "stars"
        )

        cells = staging.materialize(_assign_cells(index, leader_edges), "cells")
        probe_nodes = staging.materialize(
            _find_candidate_cells(index.join(cells, "node")), "visits"
        )
        members = (
            cells.filter("is_listed")
            .join(probe_nodes, "cell", "left_semi")
            .select("cell", "node")
        )
        return (
            self._verify(probe_nodes, members, texts, staging)
            .union(leader_edges)
            .distinct()
        )

    def _screen(self, blocks: Blocks) -> DataFrame:
        """Return each document's shingle count and 128-bit set hash, plus `oddness` and text if it may have a match."""
        build_segments = partial(
            _build_segments, width=self.width, threshold=self.threshold
        )

        def emit_keys(block: pa.Table) -> tuple[np.ndarray, Measures]:
            keys = build_segments(block)[0].whole()
            return keys, {"sets": np.ones(len(keys), np.int8)}

        def prefilter(block: pa.Table, totals: KeyTotals) -> pa.Table:
            segments, hashes, sizes = build_segments(block)
            doc_freqs = np.maximum(totals.of(segments.whole())["sets"], 1)
            is_candidate = segments.may_have_partner(doc_freqs > 1)
            hash_sums = np.zeros((2, len(sizes)), np.uint64)
            for hash_sum, terms in zip(hash_sums, [hashes, mix64(hashes)], strict=True):
                np.add.at(hash_sum, lengths_to_run_ids(sizes), terms)
            columns = {
                "n_shingles": sizes,
                "oddness": pa.array(segments.mean(1 / doc_freqs), mask=~is_candidate),
                "set_hash": from_byte_buffer(
                    hash_sums.T.ravel().view(np.uint8),
                    16 * np.arange(len(sizes) + 1),
                    pa.binary(),
                ),
                "text": block["text"].take(
                    pa.array(np.arange(len(block)), mask=~is_candidate)
                ),
            }
            return pa.table(
                {"doc_id": block["doc_id"], "version": block["version"], **columns}
            )

        return KeyAggregator(
            emit_keys, {"sets": np.add}, lambda totals: totals["sets"] > 1
        ).inform(blocks, prefilter, _SCREENED_SCHEMA)

    def _index(self, blocks: Blocks) -> DataFrame:
        """Build the index of probe and posting keys for the nodes that have any.

        The aggregation also counts individual shingles. Those a node shares with any other node bound its overlap, and
        thus the size of its `largest_partner`. Its leader is the median of those shingles' minimum node ids.
        """
        build_segments = partial(
            _build_segments, width=self.width, threshold=self.threshold
        )
        numerator, denominator = self.threshold.as_integer_ratio()

        def emit_keys(block: pa.Table) -> tuple[np.ndarray, Measures]:
            segments, hashes, sizes = build_segments(block)
            keys = [hashes, segments.whole(), segments.shortened()]
            is_whole = np.repeat([True, True, False], list(map(len, keys)))
            node_ids = np.pad(
                np.repeat(block["node"].to_numpy(), sizes),
                (0, len(is_whole) - len(hashes)),
            )
            return np.concatenate(keys), {
                "whole": is_whole,
                "shortened": ~is_whole,
                "first": node_ids,
            }

        def can_match(totals: Measures) -> np.ndarray:
            return (totals["whole"] > 0) & (totals["whole"] + totals["shortened"] > 1)

        def index_block(block: pa.Table, totals: KeyTotals) -> pa.Table:
            segments, hashes, sizes = build_segments(block)
            shingles, whole, shortened = map(
                totals.of, [hashes, segments.whole(), segments.shortened()]
            )
            is_shared = shingles["whole"] > 1
            shared_counts = np.bincount(
                lengths_to_run_ids(sizes)[is_shared], minlength=len(sizes)
            )
            min_node_ids = np.split(
                shingles["first"][is_shared], np.cumsum(shared_counts)[:-1]
            )
            max_match_sizes = (
                shared_counts * (numerator + denominator) // numerator - sizes
            )
            exact_match_counts = np.maximum(whole["whole"] - 1, 0)
            probes, postings = segments.allocate(
                exact_match_counts, whole["shortened"], shortened["whole"]
            )
            columns = {
                "node": block["node"],
                "leader": [
                    np.sort(ids)[len(ids) // 2] if len(ids) else 0
                    for ids in min_node_ids
                ],
                "size": sizes,
                "largest_partner": max_match_sizes,
                "probes": _group_keys_by_set(probes, np.ones(len(sizes), bool)),
                "postings": _group_keys_by_set(postings, max_match_sizes >= sizes),
            }
            return pa.table(columns).filter(
                denominator * shared_counts >= numerator * sizes
            )

        aggregator = KeyAggregator(
            emit_keys,
            {"whole": np.add, "shortened": np.add, "first": np.minimum},
            can_match,
        )
        return aggregator.inform(blocks, index_block, _INDEX_SCHEMA)

    def _verify(
        self,
        probe_nodes: DataFrame,
        members: DataFrame,
        texts: DataFrame,
        staging: IntermediateTables,
    ) -> DataFrame:
        """Compare each cell's probe nodes with its members, returning enough matches to preserve connectivity."""
        width, (numerator, denominator) = self.width, self.threshold.as_integer_ratio()

        def find_edges(
            left: pa.Table, right: pa.Table
        ) -> tuple[np.ndarray, np.ndarray]:
            overlap, union = compute_exact_overlaps(
                left["text"].combine_chunks(), right["text"].combine_chunks(), width
            )
            left_idx, right_idx = np.nonzero(denominator * overlap >= numerator * union)
            return compute_spanning_edges(
                left["node"].to_numpy()[left_idx], right["node"].to_numpy()[right_idx]
            )

        joined = (
            with_join_sides(probe_nodes, left=True)
            .unionByName(with_join_sides(members, right=True))
            .join(texts, "node")
        )
        df = staging.materialize(
            joined.withColumn("bytes", F.octet_length("text")), "meetings"
        )
        tile_fraction = F.greatest(
            F.col("bytes") / self.tile_bytes, F.lit(1 / _TILE_ROWS)
        )
        return compare_in_tiles(
            df,
            ["cell"],
            find_edges,
            "one long, other long",
            identity=F.col("node"),
            share=tile_fraction,
        )


def _build_segments(
    block: pa.Table, width: int, threshold: Fraction
) -> tuple[Segments, np.ndarray, np.ndarray]:
    hashes, sizes = hash_shingles(block["text"].combine_chunks(), width)
    return Segments(hashes, sizes, threshold), hashes, sizes


def _group_keys_by_set(entries: IndexEntries, set_mask: np.ndarray) -> pa.ListArray:
    mask = set_mask[entries.sets]
    return to_list_array(
        entries.keys[mask],
        lengths_to_offsets(np.bincount(entries.sets[mask], minlength=len(set_mask))),
    )


def _deduplicate_sets(candidates: DataFrame) -> DataFrame:
    deduped = candidates.groupBy("set_hash").agg(
        F.min(F.struct("doc_id", "version", "oddness", "text")).alias("first")
    )
    sorted_df = deduped.select("set_hash", "first.*").orderBy(
        "oddness", "doc_id", "version"
    )
    return sorted_df.withColumn("node", F.monotonically_increasing_id())


def _assign_cells(index: DataFrame, leader_edges: DataFrame) -> DataFrame:
    """Split each leader's nodes into two cells: those connected to it and those that did not match it.

    A leader has a smaller id than its followers, so every edge in `leader_edges` points from a follower to its leader.
    """
    is_connected = F.coalesce("other", "node") == F.col("leader")
    return index.join(
        leader_edges.withColumnRenamed("one", "node"), "node", "left"
    ).select(
        "node",
        F.struct("leader", is_connected.alias("connected")).alias("cell"),
        (F.col("largest_partner") >= F.col("size")).alias("is_listed"),
    )


def _find_candidate_cells(index: DataFrame) -> DataFrame:
    """Find the cells where a node's probes match a set within its size bound, skipping cells already connected to it."""
    postings = index.select(F.explode("postings").alias("key"), "cell", "size")
    probes = index.select(
        F.explode("probes").alias("key"),
        F.col("cell").alias("own"),
        F.least("size", "largest_partner").alias("largest"),
        "node",
    )
    min_sizes = postings.groupBy("key", "cell").agg(F.min("size").alias("smallest"))
    needs_check = (F.col("cell") != F.col("own")) | ~F.col("own.connected")
    matched = lookup_join(probes, min_sizes, ["key"]).filter(
        needs_check & (F.col("smallest") <= F.col("largest"))
    )
    return matched.select("cell", "node").distinct()
