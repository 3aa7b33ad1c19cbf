"""Pack pieces into fixed-capacity sequences by pairing large pieces and placing small ones with best-fit.

Pieces of equal length are interchangeable, so the packing is planned on a length histogram whose size depends only on
the capacity. Each piece's position is then derived from its rank among pieces of the same length. The result matches
single-machine packing at any corpus size, and no space is wasted at partition boundaries.
"""

import bisect
import math
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repurchase.errors import UnreadableInputError
from repurchase.llm.columns import other_columns
from repurchase.llm.expressions import constant_array
from repurchase.llm.tokens import tokenize_into_pieces
from repurchase.operators.running import with_preceding_aggregate
from repurchase.sources.tables import small_table
from repurchase.storage import materialize

_PLACEMENTS_SCHEMA = "size long, first_rank long, pieces long, first_sequence long, per_sequence long, first_offset long"
# Rank each length in salted buckets of about this many tokens to avoid skew: often a third of pieces are full-length.
_TOKENS_PER_RUN = 2**20


class Placement(NamedTuple):
    """An assignment of consecutive equal-size pieces to consecutive sequences, `per_sequence` in each."""

    size: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    end_id: int = 2,
    *,
    keep_ids: bool = True,
) -> DataFrame:
    """Split documents with `tokenize_into_pieces`, add the `ids_crc32` checksum and place the pieces with `pack`.

    Texts are tokenized once. If `keep_ids` is false, only the layout is returned and no tokens are stored or shuffled.
    """
    pieces = tokenize_into_pieces(docs, tokenizer_file, capacity, end_id).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return pack(
        materialize(pieces if keep_ids else pieces.drop("ids"), "pieces"),
        ["doc_id", "piece"],
        capacity,
    )


def pack(pieces: DataFrame, identity: Sequence[str], capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length` from 1 to `capacity`; other lengths raise an error.

    Sequences are numbered from 0 and filled from offset 0 without gaps. The `identity` columns break ties between
    equal lengths; rows with duplicate or null values in them still get distinct positions. Empty input gives empty
    output. `pieces` is read three times, so materialize it if it is expensive to compute.
    """
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise UnreadableInputError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )
    placements = small_table(
        pieces.sparkSession, plan_packing(histogram, capacity), _PLACEMENTS_SCHEMA
    )

    token_counts = (histogram.get(size, 1) * size for size in range(capacity + 1))
    bucket_counts = constant_array(
        (math.ceil(count / _TOKENS_PER_RUN) for count in token_counts), "long"
    )
    salted = pieces.select(
        F.struct(*other_columns(pieces, ["sequence_id", "offset"])).alias("row"),
        F.col("length").cast("long").alias("size"),
        F.struct(*identity).alias("identity"),
        F.pmod(F.xxhash64(*identity), bucket_counts[F.col("length")]).alias("salt"),
    )
    order = ["identity", F.xxhash64("row")]
    ranked = with_preceding_aggregate(
        salted,
        "rank",
        F.sum,
        F.lit(1),
        keys=["size"],
        order=order,
        bucket=F.col("salt"),
    )
    return (
        ranked.join(F.broadcast(placements), "size")
        .withColumn("place", F.coalesce("rank", F.lit(0)) - F.col("first_rank"))
        .filter((F.col("place") >= 0) & (F.col("place") < F.col("pieces")))
        .select(
            "row.*",
            (F.col("first_sequence") + F.expr("place div per_sequence")).alias(
                "sequence_id"
            ),
            (
                F.col("first_offset")
                + F.col("place") % F.col("per_sequence") * F.col("size")
            ).alias("offset"),
        )
    )


def sequences(packed: DataFrame) -> DataFrame:
    """Build training rows of (sequence_id, length, ids, offsets). `offsets` holds each piece's start, for masking."""
    grouped = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"),
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    return grouped.select(
        "sequence_id",
        "length",
        ids.alias("ids"),
        F.col("parts.offset").alias("offsets"),
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute placements for a length histogram. Plan size is bounded by the capacity, regardless of piece count."""
    plan = _PackingPlan(histogram, capacity)
    sizes_desc = sorted(histogram, reverse=True)
    large_sizes = [size for size in sizes_desc if 3 * size > capacity]
    for size in large_sizes:
        plan.match(
            size,
            [
                partner
                for partner in large_sizes
                if partner <= min(size, capacity - size)
            ],
        )
    for size in sizes_desc[len(large_sizes) :]:
        plan.best_fit(size)
    return plan.placements


class _SequenceGroup(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    sequences: int


class _PackingPlan:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._capacity = capacity
        self._left = Counter(histogram)
        self._shelves: list[_SequenceGroup] = []
        self._opened = 0

    def match(self, size: int, partner_sizes: list[int]) -> None:
        """Open a sequence for each piece, paired with the largest unplaced partner. A third large piece cannot fit."""
        for partner in partner_sizes:
            num_pairs = (
                self._left[size] // 2
                if partner == size
                else min(self._left[size], self._left[partner])
            )
            if num_pairs:
                self._keep(
                    self._put(partner, 1, self._put(size, 1, self._open(num_pairs)))
                )
        if self._left[size]:
            self._keep(self._put(size, 1, self._open(self._left[size])))

    def best_fit(self, size: int) -> None:
        """Place each piece in the smallest gap that fits. That gap remains the best fit until it is too small."""
        while remaining := self._left[size]:
            best_index = bisect.bisect_left(self._shelves, (size,))
            if best_index < len(self._shelves):
                group = self._shelves.pop(best_index)
            else:
                group = self._open(-(-remaining // (self._capacity // size)))
            per_sequence = min(group.room // size, remaining)
            num_used = min(group.sequences, remaining // per_sequence)
            self._keep(
                self._put(size, per_sequence, group._replace(sequences=num_used))
            )
            self._keep(
                _SequenceGroup(
                    group.room, group.first + num_used, group.sequences - num_used
                )
            )

    def _open(self, count: int) -> _SequenceGroup:
        self._opened += count
        return _SequenceGroup(self._capacity, self._opened - count, count)

    def _put(
        self, size: int, per_sequence: int, group: _SequenceGroup
    ) -> _SequenceGroup:
        rank = self._histogram[size] - self._left[size]
        count = per_sequence * group.sequences
        self.placements.append(
            Placement(
                size,
                rank,
                count,
                group.first,
                per_sequence,
                self._capacity - group.room,
            )
        )
        self._left[size] -= count
        return group._replace(room=group.room - per_sequence * size)

    def _keep(self, group: _SequenceGroup) -> None:
        if group.room and group.sequences:
            bisect.insort(self._shelves, group)
