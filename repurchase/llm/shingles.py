"""Word shingling with ASCII lowercasing and whitespace splitting. A text shorter than the width is one shingle."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from repurchase.llm.arrays import (
    mix64,
    lengths_to_run_ids,
    concat_ranges,
    sorted_distinct,
)

_CELLS_PER_BATCH = 2**22


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 64-bit hashes of each text's distinct shingles, and the count per text."""
    vocabulary, columns, text_ids = _shingle_words(texts, width)
    words = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.append(
        np.uint64(0),
        np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)),
    )
    hashes = np.zeros(len(text_ids), np.uint64)
    for column in columns:
        hashes = mix64(hashes + word_hashes[column])
    is_first_occurrence = ~pd.Index(hashes + mix64(text_ids)).duplicated()
    return hashes[is_first_occurrence], np.bincount(
        text_ids[is_first_occurrence], minlength=len(texts)
    )


def compute_exact_overlaps(
    left: pa.Array, right: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return intersection and union sizes for each pair of left and right texts, comparing shingles, not hashes."""
    vocabulary, columns, text_ids = _shingle_words(
        pa.concat_arrays([left, right]), width
    )
    shingles = np.zeros(len(text_ids), np.int64)
    for column in columns:
        shingles = pd.factorize(shingles * (len(vocabulary) + 1) + column)[0]
    entries = sorted_distinct(shingles << 32 | text_ids)
    shingles = entries >> 32
    text_ids = entries & 0xFFFFFFFF
    sizes = np.bincount(text_ids, minlength=len(left) + len(right))

    is_on_side = np.zeros((2, len(entries)), bool)
    is_on_side[(text_ids >= len(left)).astype(int), shingles] = True
    is_shared = is_on_side.all(axis=0)
    text_ids = text_ids[is_shared[shingles]]
    shingles = (np.cumsum(is_shared) - 1)[shingles[is_shared[shingles]]]
    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    num_shared = is_shared.sum()
    batch_size = max(1, _CELLS_PER_BATCH // len(sizes))
    for start in range(0, num_shared, batch_size):
        batch = slice(*np.searchsorted(shingles, [start, start + batch_size]))
        incidence = np.zeros(
            (len(sizes), min(batch_size, num_shared - start)), np.float32
        )
        incidence[text_ids[batch], shingles[batch] - start] = 1
        intersection_sizes += (
            incidence[: len(left)] @ incidence[len(left) :].T
        ).astype(np.int64)
    return (
        intersection_sizes,
        sizes[: len(left), None] + sizes[len(left) :] - intersection_sizes,
    )


def _shingle_words(
    texts: pa.Array, width: int
) -> tuple[pa.Array, list[np.ndarray], np.ndarray]:
    """Return the vocabulary, shingles as `width` columns of 1-based word ids (0 is padding), and their text ids."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    word_counts = np.bincount(
        pc.list_parent_indices(tokens).filter(is_word).to_numpy(), minlength=len(texts)
    )
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    text_ends = np.cumsum(word_counts)
    starts = concat_ranges(text_ends - word_counts, shingle_counts)
    text_ids = lengths_to_run_ids(shingle_counts)
    word_ids = np.append(words.indices.to_numpy() + 1, np.zeros(width, np.int32))
    remaining = text_ends[text_ids] - starts
    return (
        words.dictionary,
        [word_ids[starts + offset] * (remaining > offset) for offset in range(width)],
        text_ids,
    )
