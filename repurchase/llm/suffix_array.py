"""Per-shard suffix array construction by induced sorting (SA-IS; Nong, Zhang and Chan, 2009), and the permuted
longest common prefix (LCP) array (Kärkkäinen, Manzini and Puglisi, 2009).

A suffix is S-type if it sorts before the suffix that follows it, and L-type otherwise. An LMS (leftmost S-type) suffix
is an S-type suffix that follows an L-type one. Once those are sorted, two passes induce the order of all others.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from repurchase.llm.arrays import lengths_to_offsets, concat_ranges

_PENDING = -1
# Below this many ready slots, vectorized operations are slower than a plain loop.
_NARROW_WAVE = 24


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a byte array, in lexicographic order."""
    if not len(data):
        return np.zeros(0, np.int32)
    return _sort_suffixes(np.append(data.astype(np.int32) + 1, np.int32(0)))[1:]


def compute_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length, in bytes, of each position's suffix and its predecessor in the suffix array.

    Most values are reducible: they equal the previous value minus one. Only the rest require comparing bytes.
    """
    size = len(data)
    positions = np.arange(size, dtype=np.int32)
    previous = np.full(size, size, np.int32)
    previous[suffix_array[1:]] = suffix_array[:-1]
    is_reducible = (
        (positions > 0)
        & (previous > 0)
        & (previous < size)
        & (data[positions - 1] == data[previous - 1])
    )
    irreducible = positions[~is_reducible]
    ends = np.zeros(size, np.int32)
    ends[irreducible] = irreducible + _compute_lcp_lengths(
        data, irreducible, previous[irreducible]
    )
    return np.maximum.accumulate(ends) - positions


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix array of a string terminated by a unique 0 sentinel."""
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)
    by_first_symbol = np.sort(
        symbols[lms_positions].astype(np.int64) << 32 | lms_positions
    ).astype(np.int32)
    partially_sorted = _induced_sort(symbols, is_s_type, by_first_symbol)
    sorted_lms = partially_sorted[is_lms[partially_sorted]]
    ranks = _rank_lms_substrings(
        symbols, lms_positions, np.cumsum(is_lms, dtype=np.int32)[sorted_lms] - 1
    )
    if ranks.max() + 1 < len(ranks):
        sorted_lms = lms_positions[_sort_suffixes(ranks)]
    return _induced_sort(symbols, is_s_type, sorted_lms)


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return the S-type mask: True for the sentinel and for each run of equal symbols followed by a greater symbol."""
    run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    return np.append(
        np.repeat(
            symbols[run_ends] < symbols[run_ends + 1], np.diff(run_ends, prepend=-1)
        ),
        True,
    )


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Rank the substrings between consecutive LMS positions, given their sort `order`. Equal ones share a rank."""
    starts = lms_positions[order]
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[order]
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1])
    positions = concat_ranges(starts[same_length], lengths[same_length])
    is_mismatch = (
        symbols[positions]
        != symbols[
            positions
            + np.repeat(
                starts[same_length + 1] - starts[same_length], lengths[same_length]
            )
        ]
    )
    is_new_rank = np.ones(len(order), bool)
    is_new_rank[same_length + 1] = np.logical_or.reduceat(
        is_mismatch, lengths_to_offsets(lengths[same_length])[:-1]
    )
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(is_new_rank) - 1
    return ranks


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, lms_suffixes: np.ndarray
) -> np.ndarray:
    """Place the LMS suffixes at the ends of their buckets, then induce the L-type and the S-type suffixes."""
    counts = np.bincount(2 * symbols + is_s_type, minlength=2 * (symbols.max() + 1))
    bucket_offsets = lengths_to_offsets(counts)[::2]
    is_s_slot = np.repeat(np.arange(len(counts)) % 2 == 1, counts)
    # Suffix 0 induces nothing, so it is a safe placeholder for the slots that the first pass will not fill.
    slots = np.where(is_s_slot, np.int32(0), np.int32(_PENDING))
    lms_counts = np.bincount(symbols[lms_suffixes], minlength=len(bucket_offsets) - 1)
    slots[concat_ranges(bucket_offsets[1:] - lms_counts, lms_counts)] = lms_suffixes

    def get_prev_buckets(type_mask: np.ndarray) -> np.ndarray:
        return np.append(
            np.int32(-1), np.where(type_mask[:-1], symbols[:-1], np.int32(-1))
        )

    _induce_pass(slots, get_prev_buckets(~is_s_type), bucket_offsets[:-1].copy())
    slots[1:][is_s_slot[1:]] = _PENDING
    _induce_pass(
        slots[::-1], get_prev_buckets(is_s_type), len(slots) - bucket_offsets[1:]
    )
    return slots


def _induce_pass(
    slots: np.ndarray, prev_buckets: np.ndarray, heads: np.ndarray
) -> None:
    """Scan the slots and, for each suffix i, append suffix i - 1 to its bucket unless that bucket is -1.

    All slots before the next pending one are final, so they are processed as one vectorized batch.
    """
    cursor, lookahead = 0, 1024
    while cursor < len(slots):
        batch = slots[cursor : cursor + lookahead]
        if batch[first_pending := batch.argmin()] == _PENDING:
            batch = batch[:first_pending]
        if len(batch) < _NARROW_WAVE:
            cursor = _induce_sequentially(
                slots.data,
                prev_buckets.data,
                heads.data,
                cursor,
                min(cursor + 256, len(slots)),
            )
            continue
        cursor = cursor + len(batch)
        lookahead = 2 * len(batch) + 1024
        buckets = prev_buckets[batch].astype(np.int64)
        inducing = np.flatnonzero(buckets >= 0)
        entries = np.sort(buckets[inducing] << 32 | inducing)
        buckets = entries >> 32
        targets = (
            heads[buckets] + np.arange(len(buckets)) - np.searchsorted(buckets, buckets)
        )
        slots[targets] = batch[entries & 0xFFFFFFFF] - 1
        np.add.at(heads, buckets, 1)


def _induce_sequentially(
    slots: memoryview, prev_buckets: memoryview, heads: memoryview, start: int, end: int
) -> int:
    for slot in range(start, end):
        suffix = slots[slot]
        if (bucket := prev_buckets[suffix]) >= 0:
            slots[heads[bucket]] = suffix - 1
            heads[bucket] += 1
    return end


def _compute_lcp_lengths(
    data: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each suffix pair. The comparison window widens as fewer pairs still match."""
    max_width = 4096
    padded = np.concatenate([data, np.zeros(max_width, np.uint8)])
    limits = len(data) - np.maximum(left_starts, right_starts)
    lengths = np.zeros(len(left_starts), np.int32)
    active = np.flatnonzero(limits > 0)
    while len(active):
        width = int(np.clip(len(data) // len(active), 8, max_width))
        windows = sliding_window_view(padded, width)
        offsets = lengths[active]
        is_mismatch = (
            windows[left_starts[active] + offsets]
            != windows[right_starts[active] + offsets]
        )
        first_mismatch = is_mismatch.argmax(axis=1)
        has_mismatch = is_mismatch[np.arange(len(first_mismatch)), first_mismatch]
        lengths[active] += np.where(has_mismatch, first_mismatch, width)
        active = active[~has_mismatch & (lengths[active] < limits[active])]
    return np.minimum(lengths, limits)
