"""A k-d tree for the nearest-neighbour join, used to partition points across tasks and index them within a task."""

from dataclasses import dataclass

import numpy as np

from repurchase.session import pickle_module_by_value

pickle_module_by_value(__name__)


@dataclass(frozen=True)
class KdTree:
    """An array-backed k-d tree. Node n (1-based) splits along `axes[n]` at `cuts[n]` into nodes 2n and 2n + 1.

    A fixed `rotation` is applied first, so that points sharing a coordinate value can still be separated.
    `members` has one row of point indices per leaf cell, padded with -1. `points` holds the corresponding
    coordinates, padded with infinity.
    """

    rotation: np.ndarray
    axes: np.ndarray
    cuts: np.ndarray
    members: np.ndarray
    points: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, min_cell_size: int) -> "KdTree":
        """Build a tree from non-empty `points`, splitting at the median while cells keep `min_cell_size` points."""
        rotation, _ = np.linalg.qr(
            np.random.default_rng(0).normal(size=(points.shape[1],) * 2)
        )
        rotated = points @ rotation
        axes = [0]
        cuts = [0.0]
        cells = [np.arange(len(points))]
        while len(points) // (2 * len(cells)) >= min_cell_size:
            child_cells = []
            for cell in cells:
                axis = rotated[cell].var(axis=0).argmax()
                mid = len(cell) // 2
                partitioned = cell[np.argpartition(rotated[cell, axis], mid)]
                axes.append(axis)
                cuts.append(rotated[partitioned[mid], axis])
                child_cells += partitioned[:mid], partitioned[mid:]
            cells = child_cells
        members = np.full((len(cells), max(min_cell_size, *map(len, cells))), -1)
        for row, cell in zip(members, cells):
            row[: len(cell)] = cell
        padded = np.where(members[..., None] < 0, np.inf, points[members])
        return cls(rotation, np.array(axes), np.array(cuts), members, padded)

    def cells_near(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired query and cell indices: each query's own cell first, then all others closer than its radius."""
        rotated = queries @ self.rotation
        cell_offsets = np.zeros(queries.shape)
        rows = np.arange(len(queries))
        nodes = np.ones(len(queries), int)
        for _ in range(len(self.members).bit_length() - 1):
            split_offsets = rotated[rows, self.axes[nodes]] - self.cuts[nodes]
            far_offsets = cell_offsets.copy()
            far_offsets[np.arange(len(rows)), self.axes[nodes]] = split_offsets
            crosses = np.linalg.norm(far_offsets, axis=1) < radii[rows]
            near_child = 2 * nodes + (split_offsets >= 0)
            rows = np.concatenate([rows, rows[crosses]])
            nodes = np.concatenate([near_child, near_child[crosses] ^ 1])
            cell_offsets = np.concatenate([cell_offsets, far_offsets[crosses]])
        return rows, nodes - len(self.members)

    def distances(self, queries: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the Euclidean distance from each query to every point in its paired cell."""
        offsets = self.points[cells] - queries[:, None]
        return np.sqrt(np.einsum("qpd,qpd->qp", offsets, offsets))

    def radius_holding(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return each query's distance to the k-th nearest point in its own cell, or infinity if there are too few."""
        _, own_cells = self.cells_near(queries, np.zeros(len(queries)))
        return np.partition(self.distances(queries, own_cells), k - 1)[:, k - 1]
