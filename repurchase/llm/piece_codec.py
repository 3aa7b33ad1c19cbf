"""SentencePiece encoding and decoding for BPE vocabularies, validated per batch against the sentencepiece library.

Supports the typical language-model vocabulary: BPE with byte fallback, a dummy prefix and no normalization.
Any other type is rejected at load time.
"""

import re
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from repurchase.errors import InvalidModelError
from repurchase.llm.arrays import (
    to_byte_buffer,
    to_code_points,
    to_list_array,
    lengths_to_offsets,
)
from repurchase.llm.columns import BatchFunction, with_computed_columns
from repurchase.llm.corpus import read_vocabulary
from repurchase.llm.piece_agenda import BpeMerger
from repurchase.llm.words import WordCache, split_before_spaces

_BATCH_BYTES = 2 * 2**20
_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
# Sample text that exposes an unsupported model type, normalization or whitespace handling.
_PROBE_TEXT = "  The \N{LATIN SMALL LIGATURE FI}rst  unremarkable\tproof: 2048 \N{SNOWMAN}\U0010fffd\n "


def encode(
    docs: DataFrame, model_file: str, *, add_end: bool = True, check: bool = True
) -> DataFrame:
    """Add `ids`, the token ids of the full `text`, followed by the EOS id if `add_end`. Null text is treated as empty.

    With `check`, the library also encodes each distinct word, and a mismatch fails the job. Rows are processed
    independently, so duplicate rows, nulls in other columns and empty tables pass through.
    """
    model = _broadcast_model(docs, model_file)

    def init_task() -> BatchFunction:
        codec = PieceCodec(model.value, check)
        return lambda texts: [codec.encode(texts, add_end)]

    return with_computed_columns(
        docs, F.col("text"), "ids array<int>", init_task, _BATCH_BYTES
    )


def decode(df: DataFrame, model_file: str, *, check: bool = True) -> DataFrame:
    """Add `decoded`, the text decoded from `ids`. Null lists and null ids produce no text; an unknown id fails the job.

    With `check`, the library also decodes each row, and a mismatch fails the job.
    """
    model = _broadcast_model(df, model_file)

    def init_task() -> BatchFunction:
        codec = PieceCodec(model.value, check)
        return lambda ids: [codec.decode(ids)]

    return with_computed_columns(
        df, F.coalesce(F.array_compact("ids"), F.array()), "decoded string", init_task
    )


def round_trip(docs: DataFrame, model_file: str, *, check: bool = True) -> DataFrame:
    """Apply `encode` and then `decode` in a single pass through the Python worker."""
    model = _broadcast_model(docs, model_file)

    def init_task() -> BatchFunction:
        codec = PieceCodec(model.value, check)

        def encode_and_decode(texts: pa.Array) -> list:
            ids = codec.encode(texts, add_end=True)
            return [ids, codec.decode(ids)]

        return encode_and_decode

    return with_computed_columns(
        docs, F.col("text"), "ids array<int>, decoded string", init_task, _BATCH_BYTES
    )


class PieceCodec:
    """Encodes and decodes Arrow batches with one vocabulary."""

    def __init__(self, model: bytes, check: bool = True):
        self._library = processor = SentencePieceProcessor(model_proto=model)
        self._check = check
        self._size = processor.get_piece_size()
        all_ids = list(range(self._size))
        pieces = processor.id_to_piece(all_ids)
        self._is_byte = np.array(processor.is_byte(all_ids))
        self._is_control = np.array(processor.is_control(all_ids))
        is_normal = ~(
            self._is_byte | self._is_control | np.array(processor.is_unknown(all_ids))
        )
        ids = {
            pieces[piece_id]: piece_id
            for piece_id in np.flatnonzero(is_normal).tolist()
        }
        if not self._is_byte.any() or any(
            _SPACE in piece.lstrip(_SPACE) for piece in ids
        ):
            raise ValueError(
                "The vocabulary has no byte pieces, or has pieces that span words."
            )

        self._agenda = BpeMerger(
            ids, dict(zip(pieces, processor.get_score(all_ids), strict=True))
        )
        # An out-of-vocabulary character maps to the symbol `size + code point` until byte fallback is applied.
        self._symbols = np.arange(self._size, self._size + 0x110000, dtype=np.int32)
        for character in (piece for piece in ids if len(piece) == 1):
            self._symbols[ord(character)] = ids[character]
        self._symbols[ord(" ")] = ids[_SPACE]
        self._byte_ids = np.array(
            processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        )

        surfaces = [piece.replace(_SPACE, " ").encode() for piece in pieces]
        for piece_id in np.flatnonzero(~is_normal).tolist():
            is_byte = self._is_byte[piece_id]
            surfaces[piece_id] = (
                bytes.fromhex(pieces[piece_id][3:5])
                if is_byte
                else processor.decode([piece_id]).encode()
            )
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._opens_word = np.array([piece.startswith(_SPACE) for piece in pieces])
        self._encode_known = WordCache(self._encode_words)

    def encode(self, texts: pa.Array, add_end: bool) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
        )
        words, text_offsets = split_before_spaces(prefixed)
        encoded = self._encode_known(words)
        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()[text_offsets]
        if add_end:
            ids = np.insert(ids, offsets[1:], self._library.eos_id())
            offsets = offsets + np.arange(len(offsets))
        return to_list_array(ids, offsets)

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text."""
        rows = np.split(
            id_lists.flatten().to_numpy(),
            lengths_to_offsets(id_lists.value_lengths())[1:-1],
        )
        texts = [self._decode_row(ids) for ids in rows]
        if self._check and texts != [
            self._library.decode(ids.tolist()) or "" for ids in rows
        ]:
            raise ValueError(
                "The decoded text differs from the sentencepiece library's."
            )
        return texts

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        words = np.asarray(words).tolist()
        code_points, lengths = to_code_points(words)
        symbols, word_ids = self._agenda.merge(
            self._symbols[code_points].astype(np.int64), lengths
        )
        is_unknown = symbols >= self._size
        fallback_bytes = [
            chr(code_point).encode()
            for code_point in (symbols[is_unknown] - self._size).tolist()
        ]
        token_counts = np.ones(len(symbols), np.int64)
        token_counts[is_unknown] = list(map(len, fallback_bytes))
        ids = np.repeat(symbols, token_counts).astype(np.int32)
        ids[ids >= self._size] = self._byte_ids[
            np.frombuffer(b"".join(fallback_bytes), np.uint8)
        ]
        if self._check and words:
            # Strip each word's leading space, since the library adds it back as the dummy prefix.
            expected = self._library.encode([word[1:] for word in words], num_threads=1)
            space_ids = [self._symbols[ord(" ")]]
            if ids.tolist() != list(
                chain.from_iterable(word or space_ids for word in expected)
            ):
                raise ValueError("The ids differ from the sentencepiece library's.")
        return to_list_array(
            ids,
            lengths_to_offsets(
                np.bincount(np.repeat(word_ids, token_counts), minlength=len(words))
            ),
        )

    def _decode_row(self, ids: np.ndarray) -> str:
        text_indices = np.flatnonzero(~self._is_control.take(ids))
        if not len(text_indices):
            return ""
        ids = ids[text_indices[0] : text_indices[-1] + 1]
        # A control id also terminates a run of byte pieces, so the ids on either side are decoded separately.
        runs = (
            [ids]
            if len(ids) == len(text_indices)
            else [list(run) for _, run in groupby(ids, self._is_control.item)]
        )
        text = "".join(
            _decode_utf8_lossy(to_byte_buffer(self._surfaces.take(run))[0].tobytes())
            for run in runs
        )
        return text[1:] if self._opens_word[ids[0]] else text


def _decode_utf8_lossy(data: bytes) -> str:
    """Decode UTF-8, substituting one replacement character for each invalid byte."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub(
            "[\udc80-\udcff]",
            "\N{REPLACEMENT CHARACTER}",
            data.decode(errors="surrogateescape"),
        )


def _broadcast_model(df: DataFrame, model_file: str) -> Broadcast:
    model = read_vocabulary(model_file)
    try:
        codec = PieceCodec(model)
        codec.decode(codec.encode(pa.array([_PROBE_TEXT]), add_end=False))
    except (ValueError, RuntimeError) as error:
        raise InvalidModelError(
            f"{model_file} is no plain BPE vocabulary with byte fallback. {error}"
        ) from error
    return df.sparkSession.sparkContext.broadcast(model)
