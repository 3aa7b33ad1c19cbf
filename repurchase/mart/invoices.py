"""Invoice-level aggregation of transactions, including the guest sales and cancellations that the mart excludes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repurchase import schemas
from repurchase.functions.customers import customer_number
from repurchase.functions.rows import FINGERPRINT_COLUMNS, fingerprint, is_finite
from repurchase.mart.cleanse import is_cancellation, is_valid_sale


def aggregate_invoices(transactions: DataFrame) -> DataFrame:
    """Aggregate deduplicated lines by invoice. `customer_id` is null unless the invoice has exactly one customer."""
    lines = (
        transactions.dropna(subset="invoice_no")
        .withColumns(fingerprint(schemas.TRANSACTION.names))
        .select(
            "invoice_no",
            "invoice_date",
            customer_number(F.col("customer_id")).alias("customer"),
            F.when(
                is_finite(F.col("unit_price")), F.col("quantity") * F.col("unit_price")
            ).alias("amount"),
            is_valid_sale().alias("is_clean"),
            *FINGERPRINT_COLUMNS,
        )
        .distinct()
    )

    def sum_abs_amount_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.abs("amount")).otherwise(0.0))

    return lines.groupBy("invoice_no").agg(
        is_cancellation().alias("is_cancellation"),
        F.min("invoice_date").alias("invoiced_at"),
        F.count("*").alias("line_count"),
        F.count_distinct("customer").alias("customers"),
        F.when(F.count_distinct("customer") == 1, F.min("customer")).alias(
            "customer_id"
        ),
        sum_abs_amount_if(F.col("amount") > 0).alias("charged"),
        sum_abs_amount_if(F.col("amount") < 0).alias("credited"),
        sum_abs_amount_if(F.col("is_clean")).alias("clean_amount"),
    )
