"""Skew-tolerant lookup and as-of joins."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repurchase.functions.rows import all_not_null
from repurchase.functions.times import time_slot
from repurchase.operators.running import with_preceding_aggregate


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table with few rows per key. Join key types must match on both sides.

    Adaptive query execution (AQE) broadcasts `lookup_df` if it is small, and otherwise splits skewed partitions.
    Skew handling requires both sides to come directly from a shuffle, which is not the case if `lookup_df`
    was just aggregated by the same keys. Adding the key hash as a join key forces a separate shuffle.
    """
    key_hash = {"_key_hash": F.hash(*keys)}
    return (
        df.withColumns(key_hash)
        .join(lookup_df.withColumns(key_hash), [*keys, "_key_hash"], how)
        .drop("_key_hash")
    )


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_time_col: str,
    event_time_col: str,
    direction: Literal["backward", "forward"],
    bucket_minutes: int = 24 * 60,
) -> DataFrame:
    """Left join each row to the nearest event in time with the same join keys.

    "backward" matches the latest event at or before the row's time, breaking ties by the largest remaining columns.
    "forward" matches the earliest event strictly after it, breaking ties by the smallest. Null keys and times never
    match. Rows and events are unioned into one timeline, so each row matches at most one event.
    The timeline is sorted in time buckets of `bucket_minutes`, so even a hot key is spread over many tasks.
    """
    event_cols = [
        event_time_col,
        *(name for name in events.columns if name not in (*keys, event_time_col)),
    ]
    is_joinable = all_not_null(*keys, row_time_col)
    timeline = (
        events.dropna(subset=[*keys, event_time_col])
        .select(
            *keys,
            F.col(event_time_col).alias("_time"),
            F.struct(*event_cols).alias("_event")
        )
        .unionByName(
            df.filter(is_joinable).withColumn("_time", F.col(row_time_col)),
            allowMissingColumns=True,
        )
    )
    time_bucket = time_slot(F.col("_time"), bucket_minutes)
    is_left_row = F.col("_event").isNull()
    if direction == "backward":
        agg_fn = F.max
        bucket = time_bucket
        order = [F.asc("_time"), is_left_row.asc()]
    else:
        agg_fn = F.min
        bucket = -time_bucket
        order = [F.desc("_time"), is_left_row.desc()]
    matched = with_preceding_aggregate(
        timeline,
        "_nearest",
        agg_fn,
        F.col("_event"),
        keys=keys,
        order=order,
        bucket=bucket,
    )
    return (
        matched.filter(is_left_row)
        .select(*df.columns, "_nearest.*")
        .unionByName(df.filter(~is_joinable), allowMissingColumns=True)
    )
