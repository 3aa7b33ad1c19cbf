"""Cleansing: filter transactions to valid sales to known customers. Supports batch and streaming input."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repurchase import schemas
from repurchase.functions.customers import (
    parse_validated_customer_id,
    is_valid_customer_id,
)
from repurchase.functions.rows import FINGERPRINT_COLUMNS, fingerprint, is_finite
from repurchase.functions.times import invoice_month
from repurchase.operators.sizing import deal
from repurchase.sources.tables import overwrite_table

# Case-sensitive invoice number prefix that marks a cancellation.
CANCELLATION_PREFIX = "C"

CLEAN, REPEAT = "clean", "repeat"

# Near-unique key: duplicates always match on these columns, and other rows rarely do.
LINE_KEY = ("invoice_date", "invoice_no", "customer_id", "stock_code")


def is_cancellation() -> Column:
    """Check whether a row cancels an earlier sale."""
    return F.col("invoice_no").startswith(CANCELLATION_PREFIX)


def has_price() -> Column:
    """Check whether the unit price is positive and finite."""
    return (F.col("unit_price") > 0) & is_finite(F.col("unit_price"))


def _validation_rules() -> dict[str, Column]:
    """Return the conditions for a valid sale in evaluation order, keyed by rejection reason."""
    return {
        "no_invoice": F.col("invoice_no").isNotNull(),
        "cancellation": ~is_cancellation(),
        "bad_quantity": F.col("quantity") > 0,
        "bad_price": has_price(),
        "no_customer": is_valid_customer_id(F.col("customer_id")),
    }


def is_valid_sale() -> Column:
    """Check whether a transaction row passes every validation rule."""
    return reduce(operator.and_, _validation_rules().values())


def to_line_items(transactions: DataFrame) -> DataFrame:
    """Parse `customer_id` as a number and add `total_amount`. Customer IDs must already be validated."""
    return transactions.withColumns(
        {
            "customer_id": parse_validated_customer_id(F.col("customer_id")),
            "total_amount": F.col("quantity") * F.col("unit_price"),
        }
    )


def get_clean_lines(transactions: DataFrame) -> DataFrame:
    """Return valid sales, deduplicated on their raw values before the customer ID is parsed."""
    return to_line_items(
        _colocate_duplicates(transactions).filter(is_valid_sale()).distinct()
    )


def to_fingerprinted_lines(transactions: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` from `to_line_items` plus a fingerprint of the full raw row. Equal results are duplicates."""
    return to_line_items(
        transactions.withColumns(fingerprint(schemas.TRANSACTION.names))
    ).select(*columns, *FINGERPRINT_COLUMNS)


def select_clean_lines(transactions: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` from the clean lines. The rest enter the shuffle or streaming state only as a fingerprint."""
    return to_fingerprinted_lines(
        transactions.filter(is_valid_sale()), *columns
    ).distinct()


def get_sales_with_duplicates(transactions: DataFrame) -> DataFrame:
    """Return valid sales without deduplicating them.

    Deduplication reads every column and shuffles every row. Computations unaffected by duplicates, such as finding
    distinct purchase days, start from here to benefit from column pruning.
    """
    return to_line_items(transactions.filter(is_valid_sale()))


def get_rejected_rows(transactions: DataFrame) -> DataFrame:
    """Return each distinct rejected row with its rejection reason (`verdict`) and the `row_count` it applies to."""
    first_failed_rule = F.coalesce(
        *(
            F.when(~rule.eqNullSafe(True), reason)
            for reason, rule in _validation_rules().items()
        )
    )
    first_occurrence = F.struct(
        first_failed_rule.alias("verdict"), F.lit(1).cast("bigint").alias("row_count")
    )
    duplicates = F.struct(
        F.lit(REPEAT).alias("verdict"), (F.col("count") - 1).alias("row_count")
    )
    return (
        _colocate_duplicates(transactions)
        .groupBy(*schemas.TRANSACTION.names)
        .count()
        .select(
            *schemas.TRANSACTION.names, F.inline(F.array(first_occurrence, duplicates))
        )
        .filter(F.col("verdict").isNotNull() & (F.col("row_count") > 0))
    )


def report_rejects(transactions: DataFrame, rejects_path: str) -> DataFrame:
    """Write the rejected rows and return row counts by month and verdict."""
    rejects = overwrite_table(get_rejected_rows(transactions), rejects_path)
    month = invoice_month().alias("invoice_month")
    # Derive the clean count as total rows minus rejects to avoid a second deduplication.
    signed_counts = (
        rejects.select(month, "verdict", "row_count")
        .union(rejects.select(month, F.lit(CLEAN), -F.col("row_count")))
        .union(transactions.select(month, F.lit(CLEAN), F.lit(1)))
    )
    return (
        signed_counts.groupBy("invoice_month", "verdict")
        .agg(F.sum("row_count").alias("row_count"))
        .filter(F.col("row_count") > 0)
        .withColumn(
            "share",
            F.col("row_count")
            / F.sum("row_count").over(Window.partitionBy("invoice_month")),
        )
    )


def _colocate_duplicates(transactions: DataFrame) -> DataFrame:
    """Repartition batch input by `LINE_KEY` so that duplicates share a partition.

    Duplicates are too rare to justify map-side aggregation, where each task would buffer its entire input.
    """
    df = transactions.select(*schemas.TRANSACTION.names)
    return df if df.isStreaming else deal(df, LINE_KEY, df.count())
