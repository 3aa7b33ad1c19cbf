"""Topic audits: traffic, offset gaps, late messages and reconciliation with the stored table."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repurchase import schemas
from repurchase.functions.times import hour_start, invoice_day, seconds_between
from repurchase.ingest.messages import parse_messages, materialize_transactions
from repurchase.ingest.upkeep import find_duplicate_candidates
from repurchase.operators.running import with_preceding_aggregate
from repurchase.session import repartition_small_scan
from repurchase.sources.topic import POSITION
from repurchase.storage import materialize

# Inclusive upper bound of each lateness band, in minutes.
LATENESS_BANDS = {"in_order": 0, "hour": 60, "day": 1440, "week": 10080}


def compute_hourly_traffic(messages_df: DataFrame) -> DataFrame:
    """Compute message count, total and maximum payload size, and peak messages per minute for each arrival hour."""
    payload_size = F.zeroifnull(F.length("payload"))
    return (
        messages_df.groupBy(
            hour_start(F.col("received_at")).alias("hour_start"),
            F.minute("received_at"),
        )
        .agg(
            F.count("*").alias("arrivals"),
            F.sum(payload_size).alias("bytes"),
            F.max(payload_size).alias("largest"),
        )
        .groupBy("hour_start")
        .agg(
            F.sum("arrivals").alias("messages"),
            F.sum("bytes").alias("payload_bytes"),
            F.max("largest").alias("max_payload_bytes"),
            F.max("arrivals").alias("peak_per_minute"),
        )
    )


def find_offset_gaps(messages_df: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive retained messages in each topic partition."""
    offsets_df = messages_df.select(*POSITION, "received_at")
    with_previous_df = _with_preceding_max(
        offsets_df, "below", F.struct("topic_offset", "received_at")
    )
    return with_previous_df.select(
        "topic_partition",
        (F.col("below.topic_offset") + 1).alias("first_missing"),
        (F.col("topic_offset") - 1).alias("last_missing"),
        (F.col("topic_offset") - F.col("below.topic_offset") - 1).alias(
            "missing_count"
        ),
        F.col("below.received_at").alias("received_before"),
        F.col("received_at").alias("received_after"),
    ).filter(F.col("missing_count") > 0)


def compute_lateness_bands(messages_df: DataFrame) -> DataFrame:
    """Count messages by topic partition and lateness band, relative to the partition's maximum event time so far."""
    event_times_df = materialize(
        parse_messages(repartition_small_scan(messages_df), POSITION).select(
            *POSITION, "invoice_date"
        ),
        "message-dates",
    )
    running_max_df = _with_preceding_max(
        event_times_df, "newest", F.col("invoice_date")
    )
    minutes_late = F.floor(
        seconds_between(F.col("invoice_date"), F.greatest("newest", "invoice_date"))
        / 60
    )
    band = F.when(F.col("minutes").isNull(), "undated")
    for name, max_minutes in LATENESS_BANDS.items():
        band = band.when(F.col("minutes") <= max_minutes, name)
    share = F.col("messages") / F.sum("messages").over(
        Window.partitionBy("topic_partition")
    )
    return (
        running_max_df.withColumn("minutes", minutes_late)
        .groupBy("topic_partition", band.otherwise("longer").alias("band"))
        .agg(F.count("*").alias("messages"), F.max("minutes").alias("max_minutes_late"))
        .select(
            "topic_partition",
            "band",
            "messages",
            share.alias("share"),
            "max_minutes_late",
        )
    )


def reconcile(messages_df: DataFrame, transactions_df: DataFrame) -> DataFrame:
    """For each invoice day in the topic, count topic and table rows, and matched and unmatched distinct lines."""
    parsed_df = materialize_transactions(messages_df)
    combined_df = parsed_df.withColumn("on_topic", F.lit(True)).unionByName(
        find_duplicate_candidates(transactions_df, parsed_df).withColumn(
            "on_topic", F.lit(False)
        )
    )
    line_counts_df = combined_df.groupBy(*schemas.TRANSACTION.names).agg(
        F.count_if("on_topic").alias("topic_copies"),
        F.count_if(~F.col("on_topic")).alias("stored_copies"),
    )
    in_topic = F.col("topic_copies") > 0
    in_table = F.col("stored_copies") > 0
    return (
        line_counts_df.groupBy(invoice_day().alias("invoice_day"))
        .agg(
            F.sum("topic_copies").alias("topic_rows"),
            F.sum("stored_copies").alias("stored_rows"),
            F.count_if(in_topic & in_table).alias("matched_lines"),
            F.count_if(~in_table).alias("topic_only_lines"),
            F.count_if(~in_topic).alias("stored_only_lines"),
        )
        .filter(F.col("topic_rows") > 0)
    )


def _with_preceding_max(df: DataFrame, output_col: str, value: Column) -> DataFrame:
    """Add the maximum of `value` over preceding offsets in the same topic partition.

    A topic has few partitions, so each is split into buckets of about sqrt(row count) offsets for parallelism.
    """
    offset_bucket = F.call_function(
        "div", F.col("topic_offset"), F.lit(math.isqrt(df.count()) + 1)
    )
    return with_preceding_aggregate(
        df,
        output_col,
        F.max,
        value,
        keys=["topic_partition"],
        order=["topic_offset"],
        bucket=offset_bucket,
    )
