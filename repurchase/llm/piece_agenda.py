"""Merge adjacent symbols in score order, as SentencePiece does for a BPE vocabulary.

Each word has a priority queue of the adjacent pairs that form a piece. The highest-scoring pair is merged, leftmost
first on ties, and the new pairs it forms with its neighbours are enqueued. This repeats until the queue is empty.
"""

import heapq

import numpy as np
import pandas as pd

from repurchase.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    find_run_starts,
)

_NO_MERGE = 2**30
# Words up to this length are merged in a vectorized loop, one merge per word per step. Longer words each use a heap.
_SHORT_WORD_LENGTH = 48


class BpeMerger:
    """Applies a vocabulary's BPE merges, given the id and score of each normal piece."""

    def __init__(self, ids: dict[str, int], scores: dict[str, float]):
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        self._merges = {
            ids[piece[:split]] << 32
            | ids[piece[split:]]: (rank_by_score[scores[piece]], ids[piece])
            for piece in ids
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self._pairs = pd.Index(list(self._merges), dtype=np.int64)
        self._priorities, self._results = np.array(
            [*self._merges.values(), (_NO_MERGE, -1)]
        ).T.copy()

    def merge(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to consecutive words of the given lengths. Return the merged symbols and their word indices."""
        symbols = symbols.copy()
        word_ids = lengths_to_run_ids(lengths)
        offsets = lengths_to_offsets(lengths)
        self._merge_in_step(
            symbols, word_ids, np.flatnonzero(lengths[word_ids] <= _SHORT_WORD_LENGTH)
        )
        for word_id in np.flatnonzero(lengths > _SHORT_WORD_LENGTH):
            span = slice(offsets[word_id], offsets[word_id + 1])
            symbols[span] = self._merge_by_heap(symbols[span].tolist())
        return symbols[symbols >= 0], word_ids[symbols >= 0]

    def _merge_in_step(
        self, symbols: np.ndarray, word_ids: np.ndarray, active: np.ndarray
    ) -> None:
        """Merge in place, storing each result at the left symbol and setting the right symbol to -1."""
        merge_ids = np.full(len(symbols), -1)
        stale = np.arange(len(active))
        while len(active):
            left = active[stale]
            right = active[np.minimum(stale + 1, len(active) - 1)]
            pair_indices = self._pairs.get_indexer(symbols[left] << 32 | symbols[right])
            merge_ids[left] = np.where(
                (word_ids[left] == word_ids[right]) & (left != right), pair_indices, -1
            )

            word_starts = find_run_starts(word_ids[active])
            best = np.minimum.reduceat(
                self._priorities[merge_ids[active]] << 32 | np.arange(len(active)),
                word_starts,
            )
            has_merge = best >> 32 < _NO_MERGE
            selected = best[has_merge] & 0xFFFFFFFF
            symbols[active[selected]] = self._results[merge_ids[active[selected]]]
            symbols[active[selected + 1]] = -1

            keep_mask = np.repeat(has_merge, np.diff(word_starts, append=len(active)))
            keep_mask[selected + 1] = False
            is_stale = np.zeros(len(active), bool)
            is_stale[selected] = is_stale[selected - 1] = True
            active = active[keep_mask]
            stale = np.flatnonzero(is_stale[keep_mask])

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        end = len(symbols)
        prev_index = list(range(-1, end))
        next_index = list(range(1, end + 1))
        heap = []

        def push_candidate(left: int) -> None:
            if left >= 0 and next_index[left] < end:
                pair = symbols[left] << 32 | symbols[next_index[left]]
                if pair in self._merges:
                    heapq.heappush(heap, (self._merges[pair][0], left, pair))

        for position in range(end):
            push_candidate(position)
        while heap:
            _, left, pair = heapq.heappop(heap)
            right = next_index[left]
            if right < end and symbols[left] << 32 | symbols[right] == pair:
                symbols[left], symbols[right] = self._merges[pair][1], -1
                next_index[left] = next_index[right]
                prev_index[next_index[left]] = left
                push_candidate(prev_index[left])
                push_candidate(left)
        return symbols
