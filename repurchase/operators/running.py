"""Running aggregates over groups of any size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_preceding_aggregate(
    df: DataFrame,
    output_col: str,
    agg_fn: Callable[[str], Column],
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
) -> DataFrame:
    """Add `output_col`, the aggregate of `value` over all preceding rows in the group (null for the first row).

    A plain window would sort a whole group in one task. Instead, each group is partitioned by `bucket`, which
    must be non-decreasing along `order`. Each bucket is pre-aggregated to one row, and the aggregate of all
    preceding buckets is prepended to each bucket as a carry row. `agg_fn` must be `F.min`, `F.max` or `F.sum`.

    `df` is read twice, so materialize it first if it is expensive to compute.
    """
    bucketed = df.withColumns({"_bucket": bucket, "_value": value})
    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_rows = (
        bucketed.groupBy(*keys, "_bucket")
        .agg(agg_fn("_value").alias("_value"))
        .withColumns(
            {"_value": agg_fn("_value").over(preceding_buckets), "_carry": F.lit(True)}
        )
        .filter(F.col("_value").isNotNull())
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(F.asc_nulls_last("_carry"), *order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucketed.unionByName(carry_rows, allowMissingColumns=True)
        .withColumn(output_col, agg_fn("_value").over(preceding_rows))
        .filter(F.col("_carry").isNull())
        .select(*df.columns, output_col)
    )
