"""Word splitting and caching, to run expensive computations once per distinct word instead of per occurrence."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from repurchase.llm.arrays import to_byte_buffer, from_byte_buffer


def split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, keeping leading spaces, and return the words and each text's offset into them.

    Splits occur only at a space that follows a known non-whitespace character: visible ASCII, or U+00C0 to U+07FF.
    Subword tokens never span such a boundary, so the words can be encoded independently.
    """
    data, offsets = to_byte_buffer(texts)
    after_visible = np.zeros(len(data), bool)
    after_visible[1:] = (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    after_visible[2:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_boundary = np.append(after_visible & (data == 0x20), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_byte_buffer(data, boundaries, pa.string()), np.searchsorted(
        boundaries, offsets
    )


class WordCache:
    """Memoizes a function from words to values, caching up to `limit_bytes` of words and results.

    There is no eviction: frequent words tend to appear early, so they are cached before the limit is reached.
    """

    def __init__(
        self, function: Callable[[pa.Array], pa.Array], limit_bytes: int = 24 * 2**20
    ):
        self._function = function
        self._limit_bytes = limit_bytes
        self._words = pa.array([], pa.string())
        self._values = function(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary
        match_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        batch_starts = range(0, len(new_words), 4096)
        values = pa.concat_arrays(
            [
                self._values,
                *(self._function(new_words[i : i + 4096]) for i in batch_starts),
            ]
        )
        if self._words.nbytes + new_words.nbytes + values.nbytes <= self._limit_bytes:
            self._words, self._values = (
                pa.concat_arrays([self._words, new_words]),
                values,
            )
        return values.take(cache_indices[encoded.indices.to_numpy()])
