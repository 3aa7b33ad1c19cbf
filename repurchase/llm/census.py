"""Aggregate hashed keys across a corpus and give each block of documents the totals for its relevant keys.

Documents yield about one key per word, and nearly all of them are unique. Keys are therefore shuffled as arrays of
32-bit fingerprints rather than as rows, and only those that pass a filter are sent back. Each block pre-aggregates its
keys, so even the hottest key has at most one entry per block. Keys with colliding fingerprints are counted together;
callers use the totals only for pruning, so collisions affect performance but not correctness.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repurchase.llm.arrays import to_list_array, find_run_starts, slice_by_size

BLOCK_BYTES = 4 * 2**20
_PORTION_BYTES = 2**19
_ROW_OVERHEAD = 32
# Above this bucket count, key batches are too small to amortize the row overhead, so an intermediate shuffle is added.
_MOST_PARCELS_PER_BLOCK = 16_384

Measures = dict[str, np.ndarray]


def document_key(docs_df: DataFrame) -> dict[str, Column]:
    """Return a composite key of document ID and text hash, which distinguishes rows with duplicate IDs."""
    return {
        "doc_id": docs_df["doc_id"].cast("long"),
        "version": F.xxhash64(docs_df["text"]),
    }


@dataclass(frozen=True)
class Blocks:
    """Distinct document rows, hash-partitioned by `doc_id` and `text` into `count` blocks of similar size."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, docs_df: DataFrame, block_bytes: int = BLOCK_BYTES) -> Self:
        """Measure the input size and assign rows to blocks. The costly `distinct` runs only if there are duplicates."""
        row_hash = F.xxhash64("doc_id", "text")
        row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_OVERHEAD
        row_stats_df = docs_df.groupBy(row_hash).agg(
            F.max(row_bytes).alias("size"), F.count("*").alias("copies")
        )
        total_bytes, max_copies = row_stats_df.agg(
            F.sum("size"), F.max("copies")
        ).first()
        num_blocks = math.ceil((total_bytes or 1) / block_bytes)
        deduplicated_df = docs_df.distinct() if (max_copies or 0) > 1 else docs_df
        return cls(
            deduplicated_df.withColumn("block", F.pmod(row_hash, F.lit(num_blocks))),
            num_blocks,
        )


class KeyTotals:
    """Lookup of corpus-wide totals for the keys in one block."""

    def __init__(self, keys: np.ndarray, measures: Measures, num_buckets: int):
        self._index = pd.Index(keys)
        self._measures = measures
        self._buckets = num_buckets

    def of(self, keys: np.ndarray) -> Measures:
        """Return the corpus-wide measures for each key, or zeros if the key was filtered out."""
        indices = self._index.get_indexer(_compress_keys(keys, self._buckets))
        return {
            name: np.append(values, 0)[indices]
            for name, values in self._measures.items()
        }


@dataclass(frozen=True)
class _ShuffleStage:
    """A shuffle of key batches from senders to reducers (`station`). Every `span` reducers share `span` buckets."""

    measures: tuple[str, ...]
    span: int = 1

    @property
    def schema(self) -> str:
        measures_ddl = "".join(f", {name} array<long>" for name in self.measures)
        return f"sender long, station long, keys array<{'int' if self.span == 1 else 'long'}>{measures_ddl}"

    def send(self, sender: int, keys: np.ndarray, measures: Measures) -> pa.Table:
        """Pack sorted keys and their measures into one batch per reducer."""
        reducer_ids = (keys >> 32) // self.span * self.span + sender % self.span
        return self._pack(np.full(len(keys), sender), reducer_ids, keys, measures)

    def answer(
        self, batches: pa.Table, indices: np.ndarray, measures: Measures
    ) -> pa.Table:
        """Build replies to the senders. `indices` maps each received key to a row of `measures`, or -1 to omit it."""
        matched = np.flatnonzero(indices >= 0)
        routing_cols = [
            _repeat_per_key(batches, "sender"),
            _repeat_per_key(batches, "station"),
            self.keys(batches),
        ]
        matched_measures = {
            name: values[indices[matched]] for name, values in measures.items()
        }
        return self._pack(
            *(column[matched] for column in routing_cols), matched_measures
        )

    def keys(self, batches: pa.Table) -> np.ndarray:
        flat_keys = pc.list_flatten(batches["keys"]).to_numpy()
        return (
            _repeat_per_key(batches, "station") << 32 | flat_keys.view(np.uint32)
            if self.span == 1
            else flat_keys
        )

    def unpack(self, batches: pa.Table) -> tuple[np.ndarray, Measures]:
        return self.keys(batches), {
            name: pc.list_flatten(batches[name]).to_numpy() for name in self.measures
        }

    def _pack(
        self,
        sender_ids: np.ndarray,
        reducer_ids: np.ndarray,
        keys: np.ndarray,
        measures: Measures,
    ) -> pa.Table:
        starts = find_run_starts(sender_ids, reducer_ids)
        flat_cols = {
            "keys": keys.astype(np.int32) if self.span == 1 else keys,
            **measures,
        }
        list_cols = {
            name: to_list_array(values, np.append(starts, len(keys)))
            for name, values in flat_cols.items()
        }
        return pa.table(
            {"sender": sender_ids[starts], "station": reducer_ids[starts], **list_cols}
        )


@dataclass(frozen=True)
class KeyAggregator:
    """Corpus-wide aggregation of measures by hashed key.

    `entries` extracts a block's 64-bit keys and integer measures, and `combine` reduces the measures per key.
    `matters` is a predicate on the reduced measures that selects which keys are sent back to the blocks.
    """

    entries: Callable[[pa.Table], tuple[np.ndarray, Measures]]
    combine: dict[str, np.ufunc]
    matters: Callable[[Measures], np.ndarray]

    def inform(
        self,
        blocks: Blocks,
        transform_fn: Callable[[pa.Table, KeyTotals], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Compute key totals, then apply `transform_fn` to all documents. Both passes share one shuffle of the text."""
        num_buckets = blocks.count
        stage = _ShuffleStage(
            tuple(self.combine),
            1 if num_buckets <= _MOST_PARCELS_PER_BLOCK else math.isqrt(num_buckets),
        )

        def aggregate_block(block: pa.Table) -> pa.Table:
            keys, measures = zip(*map(self.entries, _split_block(block)), strict=True)
            block_measures = {
                name: np.concatenate([chunk[name] for chunk in measures])
                for name in self.combine
            }
            return stage.send(
                block["block"][0].as_py(),
                *self._reduce(
                    _compress_keys(np.concatenate(keys), num_buckets), block_measures
                ),
            )

        def transform_block(block: pa.Table, replies: pa.Table) -> pa.Table:
            totals = KeyTotals(*stage.unpack(replies), num_buckets)
            return pa.concat_tables(
                transform_fn(chunk, totals) for chunk in _split_block(block)
            )

        replies_df = self._replies(
            blocks.rows.groupBy("block").applyInArrow(aggregate_block, stage.schema),
            stage,
        )
        return (
            blocks.rows.groupBy("block")
            .cogroup(replies_df.groupBy("sender"))
            .applyInArrow(transform_block, schema)
        )

    def _replies(self, partials_df: DataFrame, stage: _ShuffleStage) -> DataFrame:
        """Merge partial aggregates and return the filtered totals for each sender.

        A reducer that owns a bucket replies directly. An intermediate reducer combines its input, forwards it to
        the final reducers and relays their replies.
        """
        by_reducer = partials_df.groupBy("station")
        final_stage = _ShuffleStage(stage.measures)

        def reduce_and_reply(batches: pa.Table) -> pa.Table:
            received_keys, measures = stage.unpack(batches)
            keys, totals = self._reduce(received_keys, measures)
            is_relevant = self.matters(totals)
            indices = pd.Index(keys[is_relevant]).get_indexer(received_keys)
            return stage.answer(
                batches,
                indices,
                {name: total[is_relevant] for name, total in totals.items()},
            )

        def reduce_and_forward(batches: pa.Table) -> pa.Table:
            return final_stage.send(
                batches["station"][0].as_py(), *self._reduce(*stage.unpack(batches))
            )

        def relay_replies(batches: pa.Table, replies: pa.Table) -> pa.Table:
            keys, totals = final_stage.unpack(replies)
            return stage.answer(
                batches, pd.Index(keys).get_indexer(stage.keys(batches)), totals
            )

        if stage == final_stage:
            return by_reducer.applyInArrow(reduce_and_reply, stage.schema)
        replies_df = self._replies(
            by_reducer.applyInArrow(reduce_and_forward, final_stage.schema), final_stage
        )
        return by_reducer.cogroup(replies_df.groupBy("sender")).applyInArrow(
            relay_replies, stage.schema
        )

    def _reduce(
        self, keys: np.ndarray, measures: Measures
    ) -> tuple[np.ndarray, Measures]:
        order = np.argsort(keys)
        starts = find_run_starts(keys[order])
        totals = {
            name: ufunc.reduceat(measures[name][order], starts, dtype=np.int64)
            for name, ufunc in self.combine.items()
        }
        return keys[order[starts]], totals


def _split_block(block: pa.Table) -> list[pa.Table]:
    """Split a block into chunks, because key extraction uses dozens of times as much memory as the text."""
    sizes = pc.binary_length(block["text"]).fill_null(0).to_numpy()
    return [block[chunk_slice] for chunk_slice in slice_by_size(sizes, _PORTION_BYTES)]


def _compress_keys(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Encode each key as an int64 with its bucket in the high 32 bits and its fingerprint in the low 32 bits."""
    return (((keys >> 32) * num_buckets >> 32) << 32 | keys & 0xFFFFFFFF).view(np.int64)


def _repeat_per_key(batches: pa.Table, name: str) -> np.ndarray:
    return np.repeat(
        batches[name].to_numpy(), pc.list_value_length(batches["keys"]).to_numpy()
    )
