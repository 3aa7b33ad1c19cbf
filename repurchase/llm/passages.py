"""Remove passages that already occur in an earlier document, using one suffix array per shard.

A "window" is a substring of the minimum match length. Equal windows must be colocated in one shard:

1. A window's anchor (minimizer) is the smallest hash of its shorter substrings, so equal windows have equal anchors.
2. An aggregation finds each anchor's `home`, the first document containing it. Windows whose anchor is in no other
   document cannot be duplicates. The rest are shuffled to their home's shard, with adjacent windows that share a home
   merged into one span.
3. Each shard sorts its suffixes. Those with a long common prefix share a window, which only its first document keeps.

A skewed `home` key is split across several shards, each with a replica of the home document's spans. The few windows
those shards leave unresolved are then compared across shards. Hashes are only used for routing; matches are byte-exact.
"""

import math
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repurchase.llm.arrays import (
    to_byte_buffer,
    from_byte_buffer,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    find_run_starts,
    slice_by_size,
)
from repurchase.llm.census import (
    BLOCK_BYTES,
    Blocks,
    KeyAggregator,
    Measures,
    KeyTotals,
    document_key,
)
from repurchase.llm.columns import with_computed_columns, with_lookup_columns
from repurchase.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from repurchase.operators.joins import lookup_join
from repurchase.storage import IntermediateTables, materialize

_SPANS_SCHEMA = "doc_id long, version long, start long, home long, bytes binary"
_MATCHES_SCHEMA = "doc_id long, version long, start long, end long, undecided binary"
_RESULT_SCHEMA = "n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, kept binary, kept_text string"
_HASH_BATCH_SIZE = 2**16


def remove_duplicate_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = 2**20
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` that also occurs in a document with a smaller id.

    Adds `n_bytes`, `n_removed`, `removed` (the maximal byte ranges, end-exclusive), `kept` (the remaining bytes) and
    `kept_text` (the remaining text without partially removed characters). Substrings are matched against the original
    input and never cross document boundaries. `block_bytes` and `shard_bytes` only affect partitioning.

    Null text is treated as empty. Rows with equal ids are not deduplicated against each other, so repeats within a
    document are kept and duplicate rows get identical results. Rows with a null id are excluded from matching. Empty
    input gives empty output.
    """
    if min_bytes < 8:
        raise ValueError("Repeats must be at least 8 bytes long.")
    doc_key = document_key(docs)
    texts = docs.select(*(value.alias(name) for name, value in doc_key.items()), "text")
    texts = texts.where(
        F.col("doc_id").isNotNull() & (F.octet_length("text") >= min_bytes)
    )
    with IntermediateTables(docs.sparkSession, "passages") as staging:
        shared_spans = staging.materialize(
            _find_shared_spans(Blocks.of(texts, block_bytes), min_bytes), "stretches"
        )
        shards = _assign_shards(shared_spans, shard_bytes, staging).groupBy("shard")
        matches = staging.materialize(
            shards.applyInArrow(
                lambda shard: _judge(shard, min_bytes), _MATCHES_SCHEMA
            ),
            "findings",
        )
        spans = (
            matches.where(F.col("undecided").isNull())
            .drop("undecided")
            .unionByName(_resolve_cross_shard_duplicates(matches, min_bytes))
        )
        spans_by_doc = spans.groupBy(*doc_key).agg(
            F.array_sort(F.collect_list(F.struct("start", "end"))).alias("removed")
        )
        docs_with_spans = with_lookup_columns(
            docs, materialize(spans_by_doc, "repeats"), doc_key
        )
    return with_computed_columns(
        docs_with_spans,
        F.struct("text", "removed"),
        _RESULT_SCHEMA,
        lambda: _remove_spans,
    )


def _find_shared_spans(blocks: Blocks, window_size: int) -> DataFrame:
    def extract_anchors(block: pa.Table) -> tuple[np.ndarray, Measures]:
        anchors, rows, _, _ = _find_anchor_runs(
            block["text"].combine_chunks(), window_size
        )
        doc_ids = block["doc_id"].to_numpy()[rows]
        is_first = ~pd.Index(anchors ^ mix64(doc_ids)).duplicated()
        return anchors[is_first], {
            "holders": np.ones(is_first.sum(), np.int8),
            "home": doc_ids[is_first],
        }

    def extract_spans(block: pa.Table, totals: KeyTotals) -> pa.Table:
        texts = block["text"].combine_chunks()
        anchors, rows, starts, ends = _find_anchor_runs(texts, window_size)
        stats = totals.of(anchors)
        is_shared = stats["holders"] > 1
        first_runs = find_run_starts(rows, is_shared, stats["home"])
        first_runs, last_runs = (
            first_runs[is_shared[first_runs]],
            (np.append(first_runs[1:], len(rows)) - 1)[is_shared[first_runs]],
        )
        data, offsets = to_byte_buffer(texts)
        sizes = ends[last_runs] - starts[first_runs] + window_size - 1
        span_bytes = data[
            concat_ranges(offsets[rows[first_runs]] + starts[first_runs], sizes)
        ]
        doc_keys = block.select(["doc_id", "version"]).take(rows[first_runs])
        columns = [
            starts[first_runs],
            stats["home"][first_runs],
            from_byte_buffer(span_bytes, lengths_to_offsets(sizes), pa.binary()),
        ]
        return pa.table(
            [*doc_keys.columns, *columns],
            ["doc_id", "version", "start", "home", "bytes"],
        )

    aggregator = KeyAggregator(
        extract_anchors,
        {"holders": np.add, "home": np.minimum},
        lambda totals: totals["holders"] > 1,
    )
    return aggregator.inform(blocks, extract_spans, _SPANS_SCHEMA)


def _find_anchor_runs(texts: pa.Array, window_size: int) -> tuple[np.ndarray, ...]:
    """Return (anchor, text index, first window, end) for each run of consecutive windows with the same anchor."""
    data, offsets = to_byte_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[offsets[1:] - window_size + 1] = True
    batches = []
    for base in range(0, len(data) - window_size + 1, _HASH_BATCH_SIZE):
        anchors = _compute_anchors(
            data[base : base + _HASH_BATCH_SIZE + window_size - 1], window_size
        )
        starts = np.flatnonzero(
            np.append(True, anchors[1:] != anchors[:-1])
            | is_boundary[base : base + len(anchors)]
        )
        batches.append((anchors[starts], starts + base))
    anchors, starts = map(np.concatenate, zip(*batches, strict=True))
    ends = np.append(starts[1:], len(data) - window_size + 1)
    rows = lengths_to_run_ids(np.diff(np.searchsorted(starts, offsets)))
    in_bounds = starts + window_size <= offsets[rows + 1]
    return (
        mix64(anchors[in_bounds]),
        rows[in_bounds],
        (starts - offsets[rows])[in_bounds],
        (ends - offsets[rows])[in_bounds],
    )


def _compute_anchors(data: np.ndarray, window_size: int) -> np.ndarray:
    """Compute each window's anchor from substrings about two thirds its length, which rarely repeat by chance."""
    num_words = max(1, window_size // 12)
    word_hashes = mix64(np.ndarray(len(data) - 7, "<u8", data, strides=1))
    count = len(data) - 8 * num_words + 1
    min_hashes = sum(
        (2 * word + 1) * word_hashes[8 * word : 8 * word + count]
        for word in range(num_words)
    )
    covered = 1
    num_substrings = window_size - 8 * num_words + 1
    while covered < num_substrings:
        step = min(covered, num_substrings - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes


def _assign_shards(
    spans: DataFrame, shard_bytes: int, staging: IntermediateTables
) -> DataFrame:
    is_home_doc = F.col("doc_id") == F.col("home")
    size = F.octet_length("bytes")
    key_sizes = spans.groupBy("home").agg(
        F.sum(size).alias("load"), F.sum(F.when(is_home_doc, size)).alias("own")
    )
    key_sizes = staging.materialize(key_sizes, "loads")
    num_shards = math.ceil((key_sizes.agg(F.sum("load")).first()[0] or 1) / shard_bytes)
    # Keep each part large enough that the replicated home document text is only a small fraction of it.
    num_parts = F.ceil(F.col("load") / F.greatest(F.lit(shard_bytes), 4 * F.col("own")))
    skewed_keys = key_sizes.select("home", num_parts.alias("parts")).where(
        F.col("parts") > 1
    )
    salt = F.array(F.pmod(F.xxhash64("doc_id", "version", "start"), F.col("parts")))
    return (
        spans.join(staging.materialize(skewed_keys, "crowded"), "home", "left")
        .fillna({"parts": 1})
        .withColumn(
            "part",
            F.explode(
                F.when(is_home_doc, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(
                    salt
                )
            ),
        )
        .withColumn("shard", F.pmod(F.hash("home") + F.col("part"), F.lit(num_shards)))
        .select(
            "shard",
            "doc_id",
            "version",
            "start",
            "bytes",
            ((F.col("parts") > 1) & ~is_home_doc).alias("is_split"),
        )
    )


def _judge(shard: pa.Table, window_size: int) -> pa.Table:
    """Return a shard's duplicate spans, plus the bytes of spans from split keys that need a cross-shard check."""
    spans = shard["bytes"].combine_chunks().dictionary_encode()
    doc_ids = shard["doc_id"].to_numpy()
    span_ids = spans.indices.to_numpy()
    data, offsets = to_byte_buffer(spans.dictionary)
    window_counts = np.diff(offsets) - window_size + 1
    distinct_ids, doc_ranks = np.unique(doc_ids, return_inverse=True)
    min_rank_by_span = np.full(len(window_counts), len(distinct_ids))
    np.minimum.at(min_rank_by_span, span_ids, doc_ranks)
    rank_by_position = np.full(len(data), len(distinct_ids), np.int32)
    rank_by_position[concat_ranges(offsets[:-1], window_counts)] = np.repeat(
        min_rank_by_span, window_counts
    )
    min_rank_by_window = _find_first_occurrences(data, rank_by_position, window_size)

    tables = []
    for batch in slice_by_size(window_counts[span_ids], 2**18):
        counts = window_counts[span_ids[batch]]
        rows = lengths_to_run_ids(counts) + batch.start
        positions = concat_ranges(offsets[span_ids[batch]], counts)
        is_duplicate = min_rank_by_window[positions] < doc_ranks[rows]
        run_starts = find_run_starts(rows, is_duplicate)
        sizes = np.diff(run_starts, append=len(rows)) + window_size - 1
        should_emit = (
            is_duplicate[run_starts] | shard["is_split"].to_numpy()[rows[run_starts]]
        )
        run_starts = run_starts[should_emit]
        sizes = sizes[should_emit]
        sources = shard.select(["doc_id", "version", "start"]).take(rows[run_starts])
        start = (
            sources["start"].to_numpy()
            + positions[run_starts]
            - offsets[span_ids[rows[run_starts]]]
        )
        payload_sizes = np.where(is_duplicate[run_starts], 0, sizes)
        unresolved = from_byte_buffer(
            data[concat_ranges(positions[run_starts], payload_sizes)],
            lengths_to_offsets(payload_sizes),
            pa.binary(),
        )
        columns = [
            *sources.columns[:2],
            start,
            start + sizes,
            pc.if_else(payload_sizes > 0, unresolved, None),
        ]
        tables.append(
            pa.table(columns, ["doc_id", "version", "start", "end", "undecided"])
        )
    return pa.concat_tables(tables)


def _find_first_occurrences(
    data: np.ndarray, doc_ranks: np.ndarray, window_size: int
) -> np.ndarray:
    """For each position, return the minimum document rank over all positions with the same next `window_size` bytes."""
    suffixes = build_suffix_array(data)
    group_starts = np.flatnonzero(
        compute_permuted_lcp(data, suffixes)[suffixes] < window_size
    )
    min_ranks = np.empty_like(doc_ranks)
    min_ranks[suffixes] = np.repeat(
        np.minimum.reduceat(doc_ranks[suffixes], group_starts),
        np.diff(group_starts, append=len(suffixes)),
    )
    return min_ranks


def _resolve_cross_shard_duplicates(matches: DataFrame, window_size: int) -> DataFrame:
    """Return windows that are the first occurrence in their own shard of a split key, but not across all its shards."""
    shift = F.explode(F.sequence(F.lit(0), F.octet_length("undecided") - window_size))
    windows = (
        matches.where(F.col("undecided").isNotNull())
        .withColumn("shift", shift)
        .select(
            "doc_id",
            "version",
            (F.col("start") + F.col("shift")).alias("start"),
            F.substring("undecided", F.col("shift") + 1, window_size).alias("bytes"),
        )
    )
    doc_id_ranges = windows.groupBy("bytes").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    duplicates = lookup_join(
        windows, doc_id_ranges.where(F.col("first") < F.col("last")), ["bytes"]
    ).where("doc_id > first")
    return duplicates.select(
        "doc_id", "version", "start", (F.col("start") + window_size).alias("end")
    )


def _remove_spans(rows: pa.StructArray) -> list[list]:
    results = []
    texts = rows.field("text").cast(pa.binary()).fill_null(b"")
    for data, spans in zip(
        texts.to_pylist(), rows.field("removed").to_pylist(), strict=True
    ):
        merged = []
        for span in spans or []:
            if merged and span["start"] <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], span["end"])
            else:
                merged.append(span)
        with_sentinels = [{"end": 0}, *merged, {"start": len(data)}]
        parts = [
            data[prev_span["end"] : next_span["start"]]
            for prev_span, next_span in pairwise(with_sentinels)
        ]
        kept_bytes = b"".join(parts)
        kept_text = "".join(part.decode(errors="ignore") for part in parts)
        results.append(
            (len(data), len(data) - len(kept_bytes), merged, kept_bytes, kept_text)
        )
    return [list(column) for column in zip(*results, strict=True)]
