"""Maintenance of the append-only transaction table: backfill from the topic, and compaction."""

import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from repurchase import schemas
from repurchase.errors import OutputValidationError
from repurchase.functions.times import (
    UNDATED_PARTITION,
    invoice_day,
    invoice_month,
    month_partition,
)
from repurchase.mart.cleanse import LINE_KEY
from repurchase.operators.sizing import deal
from repurchase.schemas import MONTH_PARTITION_COLUMN
from repurchase.sources.tables import overwrite_partitions, read_month_partitioned_table
from repurchase.storage import materialize

log = logging.getLogger(__name__)

_DATE_RANGE_PREDICATE = (
    "invoice_date >= TIMESTAMP_NTZ '{}' AND invoice_date < TIMESTAMP_NTZ '{}'"
)
_MERGED_TRANSACTION = schemas.extend(schemas.TRANSACTION, inserted=BooleanType())


def find_duplicate_candidates(
    stored_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return stored rows within the per-month date ranges of `incoming_df`, including null dates if it has any.

    Month-partitioned tables use partition pruning; otherwise the date bounds are pushed down to the Parquet scan.
    In both cases, an old outlier date adds only that day to the scan rather than all the years since.
    """
    start_date = F.min(invoice_day()).cast("string")
    end_date_exclusive = (F.max(invoice_day()) + 1).cast("string")
    month_ranges = (
        incoming_df.groupBy(month_partition())
        .agg(start_date, end_date_exclusive)
        .collect()
    )
    predicates = [
        _DATE_RANGE_PREDICATE.format(start, end) if start else "invoice_date IS NULL"
        for _, start, end in month_ranges
    ]
    if MONTH_PARTITION_COLUMN in stored_df.columns:
        stored_df = stored_df.filter(
            F.col(MONTH_PARTITION_COLUMN).isin([month for month, _, _ in month_ranges])
        ).drop(MONTH_PARTITION_COLUMN)
    return stored_df.filter(" OR ".join(predicates) or "false")


def append_by_month(df: DataFrame, table_path: str) -> None:
    """Append rows to a month-partitioned table. Small partitions get one file, and large ones are split."""
    rebalanced_df = df.withColumn(MONTH_PARTITION_COLUMN, month_partition()).hint(
        "rebalance", MONTH_PARTITION_COLUMN
    )
    rebalanced_df.write.parquet(
        table_path, mode="append", partitionBy=MONTH_PARTITION_COLUMN
    )


def find_missing_rows(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return distinct incoming rows absent from `stored_df`. Both sides are deduplicated map-side before shuffling."""
    columns = incoming_df.columns
    combined_df = incoming_df.select(
        *columns, F.lit(False).alias("stored")
    ).unionByName(
        find_duplicate_candidates(stored_df, incoming_df).select(
            *columns, F.lit(True).alias("stored")
        )
    )
    return (
        combined_df.groupBy(*columns)
        .agg(F.bool_or("stored").alias("stored"))
        .filter(~F.col("stored"))
        .drop("stored")
    )


def merge_into_table(incoming_df: DataFrame, table_path: str) -> int:
    """Insert incoming rows missing from the table, skipping all-null rows, and return the number inserted.

    The merge is idempotent: existing files are never modified, and rows are compared with the table's current
    contents. Rerunning it, even after a crash at any point, creates no duplicates.
    """
    stored_df = read_month_partitioned_table(
        incoming_df.sparkSession, table_path, schemas.TRANSACTION
    )
    has_non_null = F.greatest(
        *(F.col(name).isNotNull() for name in schemas.TRANSACTION.names)
    )
    candidates_df = incoming_df.select(*schemas.TRANSACTION.names).filter(has_non_null)
    new_rows_df = materialize(
        find_missing_rows(candidates_df, stored_df).withColumn("inserted", F.lit(True)),
        "missing-rows",
    )
    if MONTH_PARTITION_COLUMN in stored_df.columns:
        append_by_month(new_rows_df, table_path)
    else:
        new_rows_df.write.parquet(f"{table_path}/batch=merge-{uuid.uuid4().hex}")
    inserted_count = new_rows_df.count()
    log.info("Merged %d rows into %s.", inserted_count, table_path)
    return inserted_count


def copy_table(transactions_df: DataFrame, table_path: str) -> None:
    """Copy transactions to a month-partitioned merge target. Empty input produces a single schema-only file."""
    if transactions_df.isEmpty():
        transactions_df.write.parquet(f"{table_path}/batch=copy")
    else:
        append_by_month(transactions_df, table_path)


def read_merged_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the transaction table with an `inserted` flag that is true for rows added by a merge."""
    merged_df = (
        spark.read.schema(_MERGED_TRANSACTION)
        .option("recursiveFileLookup", True)
        .parquet(table_path)
    )
    return merged_df.fillna({"inserted": False})


def compact(transactions_df: DataFrame, output_path: str) -> DataFrame:
    """Write deduplicated rows partitioned by month, validate the written row count and return monthly statistics.

    A single range shuffle on time co-locates duplicates and keeps each month's file count proportional to its rows.
    """
    partition_col = F.coalesce(
        F.date_format("month", "yyyy-MM"), F.lit(UNDATED_PARTITION)
    ).alias("invoice_month")
    source_counts_df = (
        transactions_df.groupBy(invoice_month().alias("month"))
        .agg(F.count("*").alias("source_rows"))
        .select(partition_col, "source_rows")
    )
    write_metrics = Observation()
    deduplicated_df = (
        deal(transactions_df, LINE_KEY, transactions_df.count(), in_order=True)
        .distinct()
        .withColumn("month", invoice_month())
        .select(*transactions_df.columns, partition_col)
        .observe(write_metrics, F.count("*").alias("rows"))
    )
    output_stats_df = (
        overwrite_partitions(deduplicated_df, output_path, "invoice_month")
        .groupBy("invoice_month")
        .agg(
            F.count("*").alias("kept_rows"),
            F.zeroifnull(F.sum("quantity")).alias("kept_quantity"),
        )
    )
    removed_count = (F.col("source_rows") - F.col("kept_rows")).alias("removed_rows")
    monthly_stats_df = source_counts_df.join(output_stats_df, "invoice_month")
    report_df = materialize(
        monthly_stats_df.select(
            "invoice_month", "source_rows", "kept_rows", removed_count, "kept_quantity"
        ),
        "months",
    )
    read_back_count = report_df.agg(F.zeroifnull(F.sum("kept_rows"))).first()[0]
    if read_back_count != write_metrics.get["rows"]:
        raise OutputValidationError(
            f"Wrote {write_metrics.get['rows']} rows to {output_path} but read back {read_back_count}."
        )
    return report_df
