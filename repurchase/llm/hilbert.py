"""Hilbert curve keys for random projections of a vector space."""

from dataclasses import dataclass
from typing import Self

import numpy as np

_AXES = 8
_BITS = 7


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates, which must be below `2 ** bits` (Skilling, 2004)."""
    axes = coords.T.astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(coords), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits form a Gray code, decoded here one bit at a time.
            keys = keys << 1 | (axis >> level ^ keys) & 1
    return keys


@dataclass(frozen=True)
class Curves:
    """Hilbert curves with separate projections and grid shifts, so neighbours split by one can be close on another."""

    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_curves: int) -> Self:
        """Fit random projections biased towards the sample's high-variance directions and scaled to its spread."""
        rng = np.random.default_rng(0)
        centre = np.median(sample, axis=0)
        # Clip outlier norms, which would otherwise compress all other vectors into one grid cell.
        norms = np.linalg.norm(sample - centre, axis=1, keepdims=True)
        clip_norm = np.quantile(norms, 0.9) or 1.0
        centred = (sample - centre) * clip_norm / np.maximum(norms, clip_norm)
        n_axes = min(_AXES, sample.shape[1])
        projections = np.linalg.qr(
            centred.T @ rng.normal(size=(n_curves, len(sample), n_axes))
        ).Q
        spreads = np.abs(centred @ projections).max(axis=(1, 2), keepdims=True)
        shifts = rng.uniform(0.25, 0.75, (n_curves, 1, n_axes))
        return cls(centre, projections / np.where(spreads > 0, 4 * spreads, 1), shifts)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return a matrix of Hilbert keys with one row per vector and one column per curve."""
        projected = np.nan_to_num(
            (vectors - self.centre) @ self.projections + self.shifts
        )
        coords = np.clip(projected * 2**_BITS, 0, 2**_BITS - 1)
        return np.column_stack(
            [hilbert_keys(curve_coords, _BITS) for curve_coords in coords]
        )
