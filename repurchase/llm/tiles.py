"""Pairwise comparison of each group's left and right rows in bounded-size tiles, to avoid shuffling the pairs."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from repurchase.operators.joins import lookup_join


def with_join_sides(
    df: DataFrame, *, left: bool = False, right: bool = False
) -> DataFrame:
    """Add the `is_left` and `is_right` flags that assign rows to join sides in `compare_in_tiles`."""
    return df.withColumns({"is_left": F.lit(left), "is_right": F.lit(right)})


def compare_in_tiles(
    df: DataFrame,
    join_keys: Sequence[str],
    compare: Callable[[pa.Table, pa.Table], Sequence],
    schema: str,
    *,
    identity: Column,
    share: Column,
) -> DataFrame:
    """Compare every pair of left and right rows with the same join keys in exactly one call to `compare`.

    `share` is the fraction of a tile's per-side capacity that one row uses. A side that exceeds the capacity is
    hash-partitioned by `identity`, and each pair of left and right partitions forms a tile. This spreads skewed keys
    across the cluster, while a typical group is a single tile whose rows are not replicated. `compare` must return
    the columns of `schema`.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compare_sides(tile: pa.Table) -> pa.Table:
        left = tile.filter(tile["is_left"])
        right = tile.filter(tile["is_right"])
        return (
            pa.table(list(compare(left, right)), schema=arrow_schema)
            if len(left) and len(right)
            else arrow_schema.empty_table()
        )

    def count_partitions(side: str) -> Column:
        return F.ceil(
            F.sum(F.when(F.col(f"is_{side}"), F.least(share, F.lit(1))))
        ).alias(f"{side}_parts")

    def get_partition_id(side: str) -> Column:
        return F.when(
            F.col(f"is_{side}"), F.pmod(F.xxhash64(identity), F.col(f"{side}_parts"))
        ).otherwise(-1)

    width = F.col("right_parts")
    height = F.col("left_parts")
    row = get_partition_id("left")
    column = get_partition_id("right")
    row_tiles = F.when(
        row >= 0, F.sequence(row * width, (row + 1) * width - 1)
    ).otherwise(F.array())
    column_tiles = F.when(
        column >= 0, F.sequence(column, height * width - 1, width)
    ).otherwise(F.array())
    grid_sizes_df = (
        df.groupBy(*join_keys)
        .agg(count_partitions("left"), count_partitions("right"))
        .dropna()
    )
    return (
        lookup_join(df, grid_sizes_df, join_keys)
        .withColumn("tile", F.explode(F.array_union(row_tiles, column_tiles)))
        .withColumns(
            {
                "is_left": F.floor(F.col("tile") / width) == row,
                "is_right": F.col("tile") % width == column,
            }
        )
        .drop("left_parts", "right_parts")
        .groupBy(*join_keys, "tile")
        .applyInArrow(compare_sides, schema)
    )
