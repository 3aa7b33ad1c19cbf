"""Tokenization of documents into pieces of token ids that fit in a training sequence."""

import json
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from repurchase.llm.arrays import (
    from_byte_buffer,
    to_list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)
from repurchase.llm.columns import BatchFunction, with_computed_columns
from repurchase.llm.corpus import read_vocabulary
from repurchase.llm.words import WordCache, split_before_spaces

_PIECES_SCHEMA = (
    "pieces array<struct<piece: int, start: long, length: long, ids: binary>>"
)
# The pre-tokenization pattern that byte-level BPE applies before merging.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_MAX_ORDINARY_WORD_LENGTH = 256


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize documents and return one (doc_id, piece, start, length, ids) row per piece.

    `ids` holds little-endian unsigned 32-bit integers. `eos_id` is appended to each document, so a null or empty text
    yields only that id. Only documents longer than `max_length` are split: the first piece holds the remainder and
    the rest are full length. Each row is a separate document, even if its id is null or duplicated. Other columns are
    ignored.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        read_vocabulary(tokenizer_file)
    )

    def init_task() -> BatchFunction:
        tokenizer = Tokenizer.from_buffer(tokenizer_broadcast.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encoder = TextEncoder(tokenizer, to_tiktoken_encoding(tokenizer))

        def tokenize_batch(texts: pa.Array) -> list[pa.Array]:
            ids, offsets = encoder.encode(texts)
            return [
                _split_into_pieces(
                    np.insert(ids, offsets[1:], eos_id),
                    np.diff(offsets) + 1,
                    max_length,
                )
            ]

        return tokenize_batch

    tokenized_df = with_computed_columns(
        docs.select("doc_id", "text"),
        F.col("text"),
        _PIECES_SCHEMA,
        init_task,
        batch_bytes=2 * 2**20,
    )
    return tokenized_df.select("doc_id", F.inline("pieces"))


class TextEncoder:
    """Encodes texts as token ids.

    Given an encoding from `to_tiktoken_encoding`, it works word by word, which is several times faster.
    """

    def __init__(
        self, tokenizer: Tokenizer, tiktoken_encoding: tiktoken.Encoding | None
    ):
        self._tokenizer = tokenizer
        self._twin = tiktoken_encoding
        # The tiktoken encoding has no added tokens, and its Unicode version may classify rare characters differently.
        added_tokens = [
            re.escape(token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._unusual = "|".join([r"[^\x{0}-\x{7FF}]", *added_tokens])
        self._encode_known = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets of each text."""
        if self._twin is None:
            encoded = _ids_to_list_array(
                list(map(self._encode_whole, texts.fill_null("").to_pylist()))
            )
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()
        words, text_offsets = split_before_spaces(texts)
        encoded = self._encode_known(words)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[text_offsets]

    def _encode_whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_long = pc.greater(pc.binary_length(words), _MAX_ORDINARY_WORD_LENGTH)
        needs_fallback = pc.or_(is_long, pc.match_substring_regex(words, self._unusual))
        flagged_words = zip(np.asarray(words), np.asarray(needs_fallback), strict=True)
        return _ids_to_list_array(
            [
                (
                    self._encode_whole(word)
                    if fallback
                    else self._twin.encode_ordinary(word)
                )
                for word, fallback in flagged_words
            ]
        )


def to_tiktoken_encoding(tokenizer: Tokenizer) -> tiktoken.Encoding | None:
    """Convert a plain byte-level BPE tokenizer with ids in merge order to tiktoken. Return None for any other."""
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_plain_bpe = (
        config["normalizer"] is None
        and pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                [
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ],
            )
        )
        and not any(
            " " in added_token["content"] or added_token["rstrip"]
            for added_token in config["added_tokens"]
        )
    )
    if not is_plain_bpe:
        return None
    # In the vocabulary, printable bytes map to themselves and all others map to code points starting at 256.
    printable = [byte for byte in range(0x21, 256) if chr(byte).isprintable()]
    non_printable = dict(enumerate(sorted(set(range(256)) - set(printable)), 256))
    tokens = [*map(chr, [*printable, *non_printable]), *map("".join, model["merges"])]
    ids = list(map(model["vocab"].get, tokens))
    if None in ids or ids[256:] != sorted(ids[256:]):
        return None
    ranks = {
        token.translate(non_printable).encode("latin-1"): rank
        for token, rank in zip(tokens, ids, strict=True)
    }
    return tiktoken.Encoding(
        "twin", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
    )


def _ids_to_list_array(ids: list[list[int]]) -> pa.ListArray:
    return to_list_array(
        np.fromiter(chain.from_iterable(ids), np.uint32),
        lengths_to_offsets(list(map(len, ids))),
    )


def _split_into_pieces(
    ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.ListArray:
    counts = -(-doc_lengths.astype(np.int64) // max_length)
    piece_index = concat_ranges(0, counts)
    doc_index = lengths_to_run_ids(counts)
    end = doc_lengths[doc_index] - (counts[doc_index] - 1 - piece_index) * max_length
    length = np.minimum(end, max_length)
    packed_ids = from_byte_buffer(
        ids.astype("<u4").view(np.uint8), 4 * lengths_to_offsets(length), pa.binary()
    )
    fields = {
        "piece": piece_index.astype(np.int32),
        "start": end - length,
        "length": length,
        "ids": packed_ids,
    }
    return to_list_array(
        pa.StructArray.from_arrays(list(fields.values()), list(fields)),
        lengths_to_offsets(counts),
    )
