"""Product reports: repurchase cycles, due replenishments and outlier invoice lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repurchase.analytics.customers import get_purchase_days
from repurchase.functions.times import invoice_day
from repurchase.mart.cleanse import (
    to_fingerprinted_lines,
    is_valid_sale,
    get_sales_with_duplicates,
    select_clean_lines,
)
from repurchase.mart.features import get_reference_date
from repurchase.operators.joins import lookup_join
from repurchase.operators.ranking import compute_quantile_edges
from repurchase.operators.sizing import deal
from repurchase.storage import materialize

MIN_REGULAR_DAYS = 3


def compute_repurchase_cycles(transactions: DataFrame) -> DataFrame:
    """Return each product's most common description, buyer and repeat buyer counts, and days between purchases."""
    described_lines = transactions.filter(
        F.col("invoice_date").isNotNull() & (F.col("description") != "nan")
    )
    descriptions = (
        select_clean_lines(described_lines, "stock_code", "description")
        .groupBy("stock_code", "description")
        .count()
        .groupBy("stock_code")
        .agg(
            F.min_by("description", F.struct(-F.col("count"), "description")).alias(
                "description"
            )
        )
    )
    # The histogram has one row per product and gap length, regardless of the product's sales volume.
    histogram = (
        get_purchase_days(transactions, "customer_id", "stock_code")
        .groupBy("stock_code", "gap")
        .agg(
            F.count_if(F.col("ordinal") == 1).alias("buyers"),
            F.count_if(F.col("ordinal") == 2).alias("repeat_buyers"),
            F.count("gap").alias("gaps"),
        )
    )
    cycles = histogram.groupBy("stock_code").agg(
        F.sum("buyers").alias("buyers"),
        F.sum("repeat_buyers").alias("repeat_buyers"),
        F.sum("gaps").alias("gap_count"),
        F.try_divide(F.sum(F.col("gap") * F.col("gaps")), F.sum("gaps")).alias(
            "avg_gap"
        ),
        F.percentile("gap", 0.5, F.col("gaps")).alias("median_gap"),
    )
    return cycles.join(descriptions, "stock_code", "left").select(
        "stock_code", "description", *cycles.columns[1:]
    )


def find_due_replenishments(transactions: DataFrame, within_days: int = 3) -> DataFrame:
    """Find each customer's regularly bought products due within `within_days`, by average purchase interval."""
    lines = get_sales_with_duplicates(transactions)
    recurring_purchases = (
        lines.dropna(subset=["stock_code", "invoice_date"])
        .select("customer_id", "stock_code", invoice_day().alias("day"))
        .transform(deal, ["customer_id", "stock_code"], transactions.count())
        .distinct()
        .groupBy("customer_id", "stock_code")
        .agg(
            F.count("*").alias("purchase_days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
        .filter(F.col("purchase_days") >= MIN_REGULAR_DAYS)
    )
    return (
        recurring_purchases.withColumn(
            "avg_gap",
            F.try_divide(
                F.datediff("last_day", "first_day"), F.col("purchase_days") - 1
            ),
        )
        .withColumn("due_day", F.date_add("last_day", F.ceil("avg_gap").cast("int")))
        .withColumn(
            "days_left", F.datediff("due_day", get_reference_date(lines, invoice_day()))
        )
        .filter(F.col("days_left").between(0, within_days))
        .drop("first_day")
    )


def find_outlier_lines(transactions: DataFrame, factor: int = 50) -> DataFrame:
    """Return the clean lines whose quantity or price exceeds `factor` times their product's exact lower median.

    Once the medians are computed, the table is filtered before deduplication, so only the outliers are deduplicated.
    """
    product_lines = transactions.dropna(subset="stock_code")
    output_cols = [
        "invoice_no",
        "stock_code",
        "customer_id",
        "invoice_date",
        "quantity",
        "unit_price",
    ]
    flags = {
        "quantity_outlier": F.col("quantity")
        > F.col("median_quantity").cast("bigint") * factor,
        "price_outlier": F.col("unit_price") > F.col("median_price") * factor,
    }
    medians = materialize(_compute_medians(product_lines), "medians")
    return (
        lookup_join(
            to_fingerprinted_lines(product_lines.filter(is_valid_sale()), *output_cols),
            medians,
            ["stock_code"],
        )
        .withColumns(flags)
        .filter(F.col("quantity_outlier") | F.col("price_outlier"))
        .distinct()
        .select(*output_cols, "median_quantity", "median_price", *flags)
    )


def _compute_medians(transactions: DataFrame) -> DataFrame:
    def get_median(measure: str) -> Column:
        return F.max(F.when(F.col("measure") == measure, F.col("edges")[0]))

    measures = ["quantity", "unit_price"]
    values = select_clean_lines(transactions, "stock_code", *measures).unpivot(
        "stock_code", measures, "measure", "value"
    )
    return (
        compute_quantile_edges(values, ["stock_code", "measure"], "value", parts=2)
        .groupBy("stock_code")
        .agg(
            get_median("quantity").cast("int").alias("median_quantity"),
            get_median("unit_price").alias("median_price"),
        )
    )
