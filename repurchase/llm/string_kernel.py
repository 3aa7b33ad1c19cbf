"""A string subsequence kernel for words (Lodhi et al., 2002), and the sentence splitting that prepares its input.

Two words are similar if they share three-character subsequences. Each skipped character decays an occurrence's
weight, so a word with insertions stays close to the original. Gaps are bounded, which keeps the cost linear in word
length. The kernel of two sentences is the sum over all their word pairs.
"""

import math
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from repurchase.llm.arrays import (
    to_byte_buffer,
    to_code_points,
    from_byte_buffer,
    mix64,
    lengths_to_run_ids,
    concat_ranges,
    find_run_starts,
)

DECAY = 0.7
MAX_GAP = 2
# The normalized kernel is raised to this power so that many weak matches do not add up to a strong one.
DEGREE = 3

_GAPS = list(product(range(MAX_GAP + 1), repeat=2))
_WORD_BATCH_SIZE = 512
_SENTENCE_WORDS = 16


class Sentences(NamedTuple):
    """Words, each sentence's word offset, and each text's sentence offset. Both offset arrays end with the total."""

    words: pa.Array
    first_words: np.ndarray
    first_sentences: np.ndarray


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts into sentences of whitespace-delimited words. Four or more spaced-out letters form one word.

    A sentence ends at a newline or after a word ending in one of `.!?`. Long sentences are split further, because
    weak matches summed over many words could score as high as an insult, or mask a real one.
    """
    data, offsets = to_byte_buffer(texts)
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[offsets] = True
    is_boundary = is_text_start.copy()
    is_boundary[1:-1] |= (data[:-1] <= 0x20) & (data[1:] > 0x20)
    bounds = np.flatnonzero(is_boundary)

    is_letter = np.append(((data | 0x20) - ord("a") < 26) | (data >= 0x80), False)
    is_single = (
        is_letter[bounds[:-1]]
        & (np.diff(bounds) <= 3)
        & (~is_letter | is_text_start)[bounds[:-1] + 1]
    )
    continues_run = (
        np.append(False, is_single[:-1] & is_single[1:])[: len(is_single)]
        & ~is_text_start[bounds[:-1]]
    )
    run_lengths = np.diff(np.flatnonzero(~continues_run), append=len(continues_run))
    bounds = bounds[
        np.append(~continues_run | np.repeat(run_lengths < 4, run_lengths), True)
    ]

    inner_bounds = bounds[1:-1]
    is_sentence_start = is_text_start[bounds]
    is_sentence_start[1:-1] |= (data[inner_bounds - 1] == ord("\n")) | (
        np.isin(data[inner_bounds - 2], list(b".!?")) & ~is_text_start[inner_bounds - 1]
    )
    position_in_sentence = concat_ranges(
        0, np.diff(np.flatnonzero(is_sentence_start), append=len(is_sentence_start))
    )
    first_words = np.flatnonzero(position_in_sentence % _SENTENCE_WORDS == 0)
    return Sentences(
        from_byte_buffer(data, bounds, pa.string()),
        first_words,
        np.searchsorted(bounds[first_words], offsets),
    )


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and remove all non-alphanumeric characters."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pN]+", "")


class LandmarkKernel:
    """The kernel between arbitrary words and a fixed set of landmark words."""

    def __init__(self, landmarks: list[str]):
        self.landmarks = len(landmarks)
        landmark_ids, subsequences, weights = _extract_features(landmarks)
        order = np.argsort(subsequences)
        self._owners = landmark_ids[order]
        self._weights = weights[order]
        self._firsts = find_run_starts(subsequences[order])
        self._lengths = np.diff(self._firsts, append=len(order))
        self._index = pd.Index(subsequences[order][self._firsts])

    def __call__(self, words: list[str]) -> np.ndarray:
        """Return the kernel matrix, with one row per word, one column per landmark and values from 0 to 1."""
        return np.concatenate(list(self._in_parts(words)))

    def weigh(self, words: list[str], weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each kernel row and `weights`. Unlike matmul, this is independent of batching."""
        return np.concatenate(
            [np.einsum("wl,l->w", rows, weights) for rows in self._in_parts(words)]
        )

    def _in_parts(self, words: list[str]) -> Iterator[np.ndarray]:
        for start in range(0, max(len(words), 1), _WORD_BATCH_SIZE):
            yield self._rows(words[start : start + _WORD_BATCH_SIZE])

    def _rows(self, words: list[str]) -> np.ndarray:
        word_ids, subsequences, weights = _extract_features(words)
        positions = self._index.get_indexer(subsequences)
        matched = np.flatnonzero(positions >= 0)
        lengths = self._lengths[positions[matched]]
        word_entries = np.repeat(matched, lengths)
        landmark_entries = concat_ranges(self._firsts[positions[matched]], lengths)
        cells = word_ids[word_entries] * self.landmarks + self._owners[landmark_entries]
        products = np.bincount(
            cells,
            weights[word_entries] * self._weights[landmark_entries],
            len(words) * self.landmarks,
        )
        return math.prod([products.astype(np.float32)] * DEGREE).reshape(
            len(words), self.landmarks
        )


def _extract_features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (word id, subsequence hash, weight) arrays, L2-normalized per word. Spaces mark word boundaries."""
    code_points, lengths = to_code_points([f" {word} " for word in words])
    word_ids = lengths_to_run_ids(lengths)
    remaining = np.cumsum(lengths)[word_ids] - np.arange(len(code_points))
    entries = []
    for first_gap, second_gap in _GAPS:
        total_gap = first_gap + second_gap
        pos = np.flatnonzero(remaining > total_gap + 2)
        hashes = (
            mix64(
                code_points[pos] << 42
                | code_points[pos + first_gap + 1] << 21
                | code_points[pos + total_gap + 2]
            )
            >> 20
        )
        entries.append(word_ids[pos] << 47 | hashes.view(np.int64) << 3 | total_gap)
    entries = np.sort(np.concatenate(entries))
    starts = find_run_starts(entries >> 3)
    weights = np.add.reduceat((DECAY ** np.arange(8))[entries & 7], starts)
    word_ids = entries[starts] >> 47
    return (
        word_ids,
        entries[starts] >> 3 & 2**44 - 1,
        weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
    )
