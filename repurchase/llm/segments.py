"""Partition-based pigeonhole signatures for set similarity joins (Deng, Li, Wen and Feng, 2015).

Similar sets differ in at most d elements. Elements are hashed into segments, and each segment is allocated 0, 1 or 2
units from a budget of d + 1. Some segment must then differ in fewer elements than it has units: with one unit it is
identical in both sets, and with two it is identical after at most one deletion. Each set allocates its units to
minimize the number of candidates.

Sets are grouped into size bands (2 ** (b - 1), 2 ** b], each with its own segments. A pair is found in the band of
its larger set, so each set is also indexed in the higher bands that may contain a match.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from repurchase.llm.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)

_DELETION_SALT = 0x9E3779B97F4A7C15
# Sets that share a subset are usually similar and are verified together. The empty subset matches unrelated sets.
_FALSE_POSITIVE_COST = 1000


class IndexEntries(NamedTuple):
    """Index keys and the id of the set that each belongs to."""

    keys: np.ndarray
    sets: np.ndarray


class Segments:
    """Segment signatures for concatenated sets of hashes. In attribute names, a "seat" is a (set, band) pair.

    `whole` returns a key for each segment's subset, and `shortened` a key for each subset with one element deleted.
    Equal subsets in the same band and segment have equal keys.
    """

    def __init__(self, hashes: np.ndarray, sizes: np.ndarray, threshold: Fraction):
        self._sizes = sizes
        numerator, denominator = threshold.as_integer_ratio()
        max_match_size = sizes * denominator // numerator
        band_counts = np.where(
            sizes > 0, _size_band(max_match_size) - _size_band(sizes) + 1, 0
        )
        self._set_of_seat = lengths_to_run_ids(band_counts)
        bands = concat_ranges(_size_band(sizes), band_counts)
        size = sizes[self._set_of_seat]
        band_max_size = 1 << bands

        def get_max_distance(other_size: np.ndarray) -> np.ndarray:
            return (
                (size + other_size)
                * (denominator - numerator)
                // (denominator + numerator)
            )

        self._tolerance = get_max_distance(
            np.minimum(band_max_size, max_match_size[self._set_of_seat])
        )
        self._units = np.where(bands == _size_band(size), get_max_distance(size) + 1, 0)

        segment_counts = band_max_size * (denominator - numerator) // numerator + 2
        self._seat_of_segment = lengths_to_run_ids(segment_counts)
        self._elements = hashes[
            concat_ranges(lengths_to_offsets(sizes)[self._set_of_seat], size)
        ]
        local_segment_ids = (self._elements >> 32).astype(np.int64) * np.repeat(
            segment_counts, size
        ) >> 32
        self._segment_of_element = (
            np.repeat(lengths_to_offsets(segment_counts)[:-1], size) + local_segment_ids
        )
        self._sums = mix64(concat_ranges((bands + 1) << 40, segment_counts))
        np.add.at(self._sums, self._segment_of_element, self._elements)

    def whole(self) -> np.ndarray:
        """Return the exact-match key for each segment."""
        return mix64(self._sums)

    def shortened(self) -> np.ndarray:
        """Return the 1-deletion key for each element in each band."""
        return mix64(self._sums[self._segment_of_element] - self._elements)

    def mean(self, segment_values: np.ndarray) -> np.ndarray:
        """Return each set's mean of `segment_values`, weighted by the number of elements in each segment."""
        set_ids = self._set_of_seat[self._seat_of_segment[self._segment_of_element]]
        totals = np.bincount(
            set_ids, segment_values[self._segment_of_element], len(self._sizes)
        )
        return totals / np.maximum(np.bincount(set_ids, minlength=len(self._sizes)), 1)

    def may_have_partner(self, is_shared: np.ndarray) -> np.ndarray:
        """Return a mask that is False for sets with too many unshared segments to match another set in any band."""
        num_unshared = np.bincount(
            self._seat_of_segment[~is_shared], minlength=len(self._set_of_seat)
        )
        return (
            np.bincount(
                self._set_of_seat[num_unshared <= self._tolerance],
                minlength=len(self._sizes),
            )
            > 0
        )

    def allocate(
        self, num_equal: np.ndarray, num_longer: np.ndarray, num_shorter: np.ndarray
    ) -> tuple[IndexEntries, IndexEntries]:
        """Return the probes that find each set's candidates of equal or smaller size, and the postings that index it.

        Per segment, `num_equal` counts the other sets with the same subset and `num_longer` those with one extra
        element. Per element, `num_shorter` counts the sets missing only that element. Unmatchable keys are omitted.
        """
        segment_ids = self._segment_of_element
        segment_sizes = np.bincount(segment_ids, minlength=len(num_equal))
        first_cost = num_equal * np.where(segment_sizes == 0, _FALSE_POSITIVE_COST, 1)
        deletion_cost = np.bincount(
            segment_ids, num_shorter, len(num_equal)
        ) * np.where(segment_sizes == 1, _FALSE_POSITIVE_COST, 1)
        units = self._cheapest_units(first_cost, num_longer + deletion_cost)
        exact_keys = self.whole()
        deletion_keys = self.shortened()
        set_ids = self._set_of_seat[self._seat_of_segment]
        probes = [
            (exact_keys, set_ids, (units >= 1) & (num_equal > 0)),
            (exact_keys ^ _DELETION_SALT, set_ids, (units == 2) & (num_longer > 0)),
            (
                deletion_keys,
                set_ids[segment_ids],
                (units[segment_ids] == 2) & (num_shorter > 0),
            ),
        ]
        postings = [
            (exact_keys, set_ids, num_equal + num_longer > 0),
            (deletion_keys ^ _DELETION_SALT, set_ids[segment_ids], num_shorter > 0),
        ]
        return _build_index_entries(probes), _build_index_entries(postings)

    def _cheapest_units(
        self, first_cost: np.ndarray, second_cost: np.ndarray
    ) -> np.ndarray:
        # A segment's second unit requires its first, so if the second is cheaper, both are assigned their mean cost.
        mean_cost = (first_cost + second_cost) / 2
        costs = np.column_stack(
            [np.minimum(first_cost, mean_cost), np.maximum(second_cost, mean_cost)]
        ).ravel()
        set_band_ids = np.repeat(self._seat_of_segment, 2)
        order = np.lexsort([costs, set_band_ids])
        selected = order[
            concat_ranges(
                np.searchsorted(set_band_ids, np.arange(len(self._units))), self._units
            )
        ]
        return np.bincount(selected // 2, minlength=len(first_cost))


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the smallest b such that size <= 2 ** b, for each size."""
    return np.frexp(np.maximum(sizes - 1, 0))[1].astype(np.int64)


def _build_index_entries(
    selections: list[tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> IndexEntries:
    keys = np.concatenate([keys[mask] for keys, _, mask in selections])
    set_ids = np.concatenate([set_ids[mask] for _, set_ids, mask in selections])
    order = np.argsort(set_ids, kind="stable")
    return IndexEntries(keys[order].view(np.int64), set_ids[order])
