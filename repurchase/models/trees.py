"""Tree ensemble models, stored as a Parquet table with one row per tree. A prediction is the sum of tree outputs.

Models are small and size-checked, so they are shipped to executors in the UDF closure. Each Arrow batch of
customers is scored with a vectorized traversal, which requires no join or shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from repurchase import schemas, storage
from repurchase.errors import InvalidModelError
from repurchase.schemas import CYCLE_FEATURES
from repurchase.session import pickle_module_by_value
from repurchase.sources.tables import open_table, small_table

pickle_module_by_value(__name__)

MAX_NODES = 1_000_000

# Spark skips underscore-prefixed directories, so an incomplete first version cannot corrupt an unversioned table.
_VERSIONS_DIR = "_versions"


class Node(NamedTuple):
    """A tree node. Leaves have no feature; splits send values below the threshold left and all others right."""

    feature: str | None
    threshold: float | None
    left_child: int | None
    right_child: int | None
    node_value: float

    @classmethod
    def leaf(cls, value: float) -> "Node":
        return cls(None, None, None, None, value)


@dataclass(frozen=True)
class TreeModel:
    """An ensemble of regression trees over the cycle features. Each tree is a list of nodes with its root first."""

    trees: Sequence[Sequence[Node]]

    def __post_init__(self) -> None:
        if not self.trees:
            raise InvalidModelError("The model has no trees.")
        for tree_id, nodes in enumerate(self.trees):
            if error := _find_validation_error(nodes):
                raise InvalidModelError(f"Tree {tree_id} {error}.")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeModel":
        """Load and validate the latest committed model version, falling back to an unversioned table of trees."""
        version = _get_latest_version(spark, path)
        trees_df = open_table(
            spark,
            path if version is None else f"{path}/{_VERSIONS_DIR}/{version}/trees",
        )
        if not set(schemas.TREE.names) <= set(trees_df.columns):
            raise InvalidModelError(f"{path} is no table of trees.")
        num_nodes = (
            trees_df.agg(F.sum(F.greatest(F.size("nodes"), F.lit(1)))).first()[0] or 0
        )
        if num_nodes > MAX_NODES:
            raise InvalidModelError(
                f"{path} has {num_nodes} nodes; at most {MAX_NODES} can be sent to every task."
            )
        rows = sorted(trees_df.to(schemas.TREE).collect(), key=lambda row: row.tree_id)
        return cls([[node and Node(*node) for node in row.nodes or []] for row in rows])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new version. The previous version stays active until the write is committed."""
        out_dir = f"{path}/{_VERSIONS_DIR}/{(_get_latest_version(spark, path) or 0) + 1}/trees"
        small_table(spark, list(enumerate(self.trees)), schemas.TREE).coalesce(
            1
        ).write.parquet(out_dir, "overwrite")

    def first(self, trees: int) -> "TreeModel":
        """Return the model truncated to its first `trees` trees."""
        return TreeModel(self.trees[:trees])

    @property
    def base_value(self) -> float:
        """The baseline prediction before any split: the sum of the root values."""
        return math.fsum(nodes[0].node_value for nodes in self.trees)

    def prediction(self) -> Column:
        """Return a column of predictions computed from the cycle feature columns."""
        trees = [_TreeArrays.of(nodes) for nodes in self.trees]

        @F.arrow_udf("double")
        def predict_cycle(*features: pa.Array) -> pa.Array:
            matrix = _to_feature_matrix(features)
            return pa.array(sum(tree.outputs(matrix) for tree in trees))

        return _apply_once(predict_cycle)

    def tree_outputs(self) -> Column:
        """Return an array column with the leaf value that a row reaches in each tree."""
        trees = [_TreeArrays.of(nodes) for nodes in self.trees]

        @F.arrow_udf("array<double>")
        def predict_per_tree(*features: pa.Array) -> pa.Array:
            matrix = _to_feature_matrix(features)
            outputs = np.column_stack([tree.outputs(matrix) for tree in trees])
            return pa.ListArray.from_arrays(
                np.arange(0, outputs.size + 1, len(trees), dtype=np.int32),
                outputs.ravel(),
            )

        return _apply_once(predict_per_tree)

    def contributions(self) -> Column:
        """Return an array column of each cycle feature's contribution to the prediction, relative to the base value."""
        trees = [_TreeArrays.of(nodes) for nodes in self.trees]

        @F.arrow_udf("array<double>")
        def explain_cycle(*features: pa.Array) -> pa.Array:
            matrix = _to_feature_matrix(features)
            contribs = np.zeros(matrix.size)
            for tree in trees:
                for flat_indices, parents, children in tree.descend(matrix):
                    contribs[flat_indices] += tree.value[children] - tree.value[parents]
            return pa.ListArray.from_arrays(
                np.arange(0, matrix.size + 1, len(features), dtype=np.int32), contribs
            )

        return _apply_once(explain_cycle)


@dataclass(frozen=True)
class _TreeArrays:
    """A tree stored as arrays indexed by node. Leaves point to themselves, so all rows traverse the same depth."""

    feature: np.ndarray
    threshold: np.ndarray
    right_then_left: np.ndarray
    value: np.ndarray
    depth: int

    @classmethod
    def of(cls, nodes: Sequence[Node]) -> "_TreeArrays":
        size = len(nodes)
        levels = list(_iter_levels(nodes))
        tree = cls(
            np.zeros(size, int),
            np.zeros(size),
            np.arange(size).repeat(2),
            np.zeros(size),
            len(levels) - 1,
        )
        for node_id in set().union(*levels):
            node = nodes[node_id]
            tree.value[node_id] = node.node_value
            if node.feature is not None:
                tree.feature[node_id] = CYCLE_FEATURES.index(node.feature)
                tree.threshold[node_id] = node.threshold
                tree.right_then_left[2 * node_id : 2 * node_id + 2] = (
                    node.right_child,
                    node.left_child,
                )
        return tree

    def descend(
        self, matrix: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each level, yield every row's split feature (as a flat index into `matrix`), parent and child node."""
        row_offsets = np.arange(0, matrix.size, matrix.shape[1])
        nodes = np.zeros(len(matrix), int)
        for _ in range(self.depth):
            flat_indices = row_offsets + self.feature[nodes]
            children = self.right_then_left[
                2 * nodes + (matrix.take(flat_indices) < self.threshold[nodes])
            ]
            yield flat_indices, nodes, children
            nodes = children

    def outputs(self, matrix: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row of the feature matrix."""
        leaves = np.zeros(len(matrix), int)
        for _, _, children in self.descend(matrix):
            leaves = children
        return self.value[leaves]


def _get_latest_version(spark: SparkSession, path: str) -> int | None:
    return storage.find_latest_committed_version(
        spark, f"{path}/{_VERSIONS_DIR}", "trees"
    )


def _apply_once(udf) -> Column:
    """Apply `udf` to the cycle features. It is marked nondeterministic only to stop Spark rerunning it per filter."""
    return udf.asNondeterministic()(
        *(F.col(name).cast("double") for name in CYCLE_FEATURES)
    )


def _to_feature_matrix(features: Sequence[pa.Array]) -> np.ndarray:
    return np.column_stack(
        [feature.to_numpy(zero_copy_only=False) for feature in features]
    )


def _iter_levels(nodes: Sequence[Node]) -> Iterator[set[int]]:
    """Yield the node indices at each depth, starting from the root."""
    level = {0}
    while level:
        yield level
        split_nodes = [
            nodes[node_id] for node_id in level if nodes[node_id].feature is not None
        ]
        level = {
            child
            for node in split_nodes
            for child in (node.left_child, node.right_child)
        }


def _find_validation_error(nodes: Sequence[Node]) -> str | None:
    for depth, level in enumerate(_iter_levels(nodes)):
        for node_id in level:
            if node_id not in range(len(nodes)) or nodes[node_id] is None:
                return f"has no node at position {node_id}"
            node = nodes[node_id]
            if node.node_value is None or not math.isfinite(node.node_value):
                return f"has no value at position {node_id}"
            if node.feature not in (None, *CYCLE_FEATURES):
                return f"tests the unknown feature {node.feature!r}"
            if node.feature is not None and (
                node.threshold is None or math.isnan(node.threshold)
            ):
                return f"has no threshold at position {node_id}"
        if depth >= len(nodes):
            return "leads in a circle"
    return None
