"""Top-k, global row numbers and exact quantiles, without sorting a whole group in one task."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repurchase.functions.rows import row_index_in_partition
from repurchase.sources.tables import small_table
from repurchase.storage import materialize

_BUCKETS_PER_DOUBLING = 256
_NUM_SHARDS = 256


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based rank in `rank_col`.

    Spark limits each input partition to `k` rows per group before the shuffle. That optimization is disabled when
    `k` exceeds `windowGroupLimitThreshold`, so in that case groups are salted and each shard is limited first.
    """

    def take_top_k(candidates: DataFrame, *salt: Column) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys, *salt).orderBy(*order))
        return candidates.withColumn(rank_col, rank).filter(F.col(rank_col) <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return take_top_k(
            take_top_k(df, F.pmod(F.hash(*df.columns), F.lit(_NUM_SHARDS)))
        )
    return take_top_k(df)


def with_global_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number over a total order, using a parallel range sort and cumulative partition offsets."""
    sorted_df = df.orderBy(*order).withColumns(
        {"_range": F.spark_partition_id(), "_row": row_index_in_partition()}
    )
    sorted_df = materialize(sorted_df, "sorted")
    sizes = sorted(sorted_df.groupBy("_range").count().collect())
    offsets = zip(
        (partition_id for partition_id, _ in sizes),
        accumulate((size for _, size in sizes), initial=1),
    )
    offsets_df = small_table(
        df.sparkSession, list(offsets), "_range int, _start bigint"
    )
    joined_df = sorted_df.join(F.broadcast(offsets_df), "_range")
    return joined_df.select(
        *df.columns, (F.col("_start") + F.col("_row")).alias(output_col)
    )


def magnitude_bucket(value: Column) -> Column:
    """Map amounts and counts to order-preserving log-scale buckets with a relative width of about 0.3%."""
    return F.floor(F.signum(value) * F.log2(1 + F.abs(value)) * _BUCKETS_PER_DOUBLING)


def compute_quantile_edges(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    parts: int,
    bucket: Callable[[Column], Column] = magnitude_bucket,
) -> DataFrame:
    """Return per group a sorted array `edges` of exact quantiles that split its non-null values into `parts` bins.

    Edge k is the smallest value with at least k / parts of the values at or below it; with two parts it is the
    lower median. A histogram over the order-preserving `bucket` locates each edge, so only the distinct values in
    the few buckets containing an edge are sorted. Rows with a null key are dropped.
    """
    value_counts = (
        df.dropna(subset=[*keys, value])
        .groupBy(*keys, value)
        .agg(F.count("*").alias("_rows"))
    )
    bucketed_counts = materialize(value_counts, "value-counts").withColumn(
        "_bucket", bucket(F.col(value))
    )

    def to_quantile_index(cumulative_count: Column) -> Column:
        return F.least(
            F.call_function("div", cumulative_count * parts, F.col("_total")),
            F.lit(parts - 1),
        )

    edge_count = to_quantile_index(
        F.col("_below") + F.col("_rows")
    ) - to_quantile_index(F.col("_below"))
    group_window = Window.partitionBy(*keys)
    edge_buckets = (
        bucketed_counts.groupBy(*keys, "_bucket")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumn(
            "_below",
            F.sum("_rows").over(group_window.orderBy("_bucket")) - F.col("_rows"),
        )
        .withColumn("_total", F.sum("_rows").over(group_window))
        .filter(edge_count > 0)
        .drop("_rows")
    )
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(value)
    return (
        bucketed_counts.join(edge_buckets, [*keys, "_bucket"])
        .withColumn(
            "_below",
            F.col("_below") + F.sum("_rows").over(bucket_window) - F.col("_rows"),
        )
        .select(
            *keys,
            F.explode(F.array_repeat(F.col(value), edge_count.cast("int"))).alias(
                "_edge"
            )
        )
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("_edge")).alias("edges"))
    )


def count_edges_below(value: Column, edges: Column) -> Column:
    """Count the elements of `edges` that are strictly less than `value`."""
    return F.size(F.filter(edges, lambda edge: edge < value))
