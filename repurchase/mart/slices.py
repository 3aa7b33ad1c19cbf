"""A Parquet layout for reading a small set of customers without a full table scan.

Customers are hashed into slices. Consecutive slices form a bucket, stored as a partition whose files are sorted by
slice and use small pages. Filtering on slice ranges then enables partition pruning and page skipping.
"""

import heapq
from collections.abc import Sequence
from functools import reduce
from itertools import chain, groupby, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "256"}

_NUM_BUCKETS = 16
_SLICES_PER_BUCKET = 4096
_RANGES_PER_BUCKET = 64


def with_slice(df: DataFrame) -> DataFrame:
    """Add `slice` and `bucket` columns derived from a hash of `customer_id`."""
    sliced = df.withColumn(
        "slice", F.pmod(F.hash("customer_id"), F.lit(_NUM_BUCKETS * _SLICES_PER_BUCKET))
    )
    return sliced.withColumn(
        "bucket", F.floor(F.col("slice") / _SLICES_PER_BUCKET).cast("int")
    )


def collect_slice_ids(df: DataFrame) -> list[int]:
    """Collect the distinct slice IDs in ascending order. There are at most 65,536, regardless of customer count."""
    return sorted(
        slice_id for (slice_id,) in with_slice(df).select("slice").distinct().collect()
    )


def filter_by_slice_ranges(table: DataFrame, slice_ids: Sequence[int]) -> DataFrame:
    """Filter to ranges covering the sorted, non-empty `slice_ids`. Rows in the smallest gaps may also be returned.

    If the ranges cover most of a bucket, it is read in full, which is cheaper than evaluating the range predicates.
    """
    scans, full_buckets = [], []
    for bucket, bucket_slice_ids in groupby(
        slice_ids, lambda slice_id: slice_id // _SLICES_PER_BUCKET
    ):
        ranges = compute_covering_ranges(list(bucket_slice_ids), _RANGES_PER_BUCKET)
        if (
            sum(last - first + 1 for first, last in ranges)
            > _SLICES_PER_BUCKET * 3 // 4
        ):
            full_buckets.append(bucket)
            continue
        range_predicate = " OR ".join(
            f"slice >= {first} AND slice <= {last}" for first, last in ranges
        )
        scans.append(table.filter(f"bucket = {bucket} AND ({range_predicate})"))
    if full_buckets:
        scans.append(table.filter(F.col("bucket").isin(full_buckets)))
    return reduce(DataFrame.union, scans)


def compute_covering_ranges(
    numbers: Sequence[int], max_ranges: int
) -> list[tuple[int, int]]:
    """Return at most `max_ranges` inclusive ranges that cover the ascending `numbers` with the fewest extra values."""
    gaps = [
        (before, after) for before, after in pairwise(numbers) if after > before + 1
    ]
    largest_gaps = sorted(
        heapq.nlargest(max_ranges - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    endpoints = [numbers[0], *chain.from_iterable(largest_gaps), numbers[-1]]
    return list(zip(endpoints[::2], endpoints[1::2], strict=True))
