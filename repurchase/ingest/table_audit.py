"""Audits of the stored transaction table, before any cleansing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from repurchase.functions.rows import is_finite

# Lowercase placeholder strings that represent missing values.
PLACEHOLDERS = ("", "nan", "none", "null")

KEY_COLUMNS = ("customer_id", "stock_code", "country")

_CELL = ("column_name", "text", "number", "time")

# Tracking this many values bounds the sketch's error at 0.05% of the row count.
_TRACKED_VALUES = 6000
_MERGE_TASKS = 256


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null, placeholder and exact distinct counts per column, plus statistics of finite numbers."""
    text = F.col("text")
    number = F.col("number")
    frequency = F.col("count")
    unpivoted_df = df.select(
        F.stack(
            F.lit(len(df.columns)),
            *(expr for field in df.schema for expr in _to_typed_cell(field)),
        )
    )
    value_counts_df = unpivoted_df.toDF(*_CELL).groupBy(*_CELL).count()
    is_null = text.isNull() & number.isNull() & F.col("time").isNull()
    is_placeholder = F.lower(F.trim(text)).isin(*PLACEHOLDERS) | ~is_finite(number)
    counts_df = value_counts_df.groupBy("column_name").agg(
        F.sum(frequency).alias("row_count"),
        F.sum(F.when(is_null, frequency)).alias("null_count"),
        F.sum(F.when(is_placeholder, frequency)).alias("placeholder_count"),
        F.count_if(~is_null).alias("distinct_count"),
    )
    stats_df = df.agg(
        F.array(*map(_summarize_column, df.schema)).alias("columns")
    ).select(F.inline("columns"))
    return counts_df.join(stats_df, "column_name", "right").fillna(
        0, counts_df.columns[1:]
    )


def find_heavy_hitters(
    df: DataFrame, columns: tuple[str, ...] = KEY_COLUMNS, min_share: float = 0.004
) -> DataFrame:
    """Find values estimated to occur in at least `min_share` of the rows, in a single pass.

    Each task shuffles one frequent-items sketch per column instead of its distinct values, and the sketches are
    merged in two stages so that no task receives them all.
    """
    shard = (F.spark_partition_id() % _MERGE_TASKS).alias("shard")
    merged_sketch_sql = f"approx_top_k_combine(sketch, {_TRACKED_VALUES})"
    return (
        df.select(shard, *columns)
        .unpivot("shard", list(columns), "column_name", "value")
        .groupBy("column_name", "shard")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {_TRACKED_VALUES})").alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
        .groupBy("column_name")
        .agg(
            F.expr(
                f"approx_top_k_estimate({merged_sketch_sql}, {_TRACKED_VALUES})"
            ).alias("values"),
            F.sum("rows").alias("rows"),
        )
        .select("column_name", "rows", F.inline("values"))
        .filter(
            F.col("item").isNotNull() & (F.col("count") >= F.col("rows") * min_share)
        )
        .select(
            "column_name",
            F.col("item").alias("key_value"),
            F.col("count").alias("estimated_rows"),
        )
    )


def _to_typed_cell(field: StructField) -> list[Column]:
    """Return the column's name and string, double and timestamp expressions, all null except the matching type.

    Casting every value to a string would be much slower.
    """
    if isinstance(field.dataType, StringType):
        target_type = "string"
    elif isinstance(field.dataType, NumericType):
        target_type = "double"
    else:
        target_type = "timestamp_ntz"
    dtypes = ("string", "double", "timestamp_ntz")
    return [
        F.lit(field.name),
        *(
            (F.col(field.name) if dtype == target_type else F.lit(None)).cast(dtype)
            for dtype in dtypes
        ),
    ]


def _summarize_column(field: StructField) -> Column:
    agg_fns = {
        "min_value": F.min,
        "max_value": F.max,
        "mean_value": F.avg,
        "stddev_value": F.stddev_samp,
    }
    number = (
        F.col(field.name) if isinstance(field.dataType, NumericType) else F.lit(None)
    ).cast("double")
    finite_value = F.when(is_finite(number), number)
    agg_exprs = [agg_fn(finite_value).alias(name) for name, agg_fn in agg_fns.items()]
    return F.struct(F.lit(field.name).alias("column_name"), *agg_exprs)
