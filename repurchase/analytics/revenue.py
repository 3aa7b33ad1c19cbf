"""Revenue reports, and reports on the cancellations excluded from the mart."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repurchase.functions.customers import customer_number, is_valid_customer_id
from repurchase.functions.rows import round_sum
from repurchase.functions.times import invoice_day
from repurchase.mart.cleanse import (
    to_fingerprinted_lines,
    has_price,
    is_cancellation,
    is_valid_sale,
    get_sales_with_duplicates,
    select_clean_lines,
)
from repurchase.operators.joins import as_of_join, lookup_join
from repurchase.storage import materialize


def build_revenue_cube(transactions: DataFrame) -> DataFrame:
    """Aggregate orders, customers, revenue and returning-customer revenue over a country and month cube.

    Clean lines are pre-aggregated to orders before being expanded into the four grouping sets. Distinct counts
    are exact and computed in stages, by order and then by customer, so even the grand total runs across all tasks.
    """
    dated_transactions = transactions.dropna(subset="invoice_date")
    orders = materialize(
        select_clean_lines(
            dated_transactions,
            "customer_id",
            "invoice_no",
            "country",
            "invoice_date",
            "total_amount",
        )
        .groupBy("customer_id", "invoice_no", "country", invoice_day().alias("day"))
        .agg(F.sum("total_amount").alias("revenue")),
        "orders",
    )
    first_purchase_days = orders.groupBy("customer_id").agg(
        F.min("day").alias("first_day")
    )
    returning_revenue = F.when(
        F.col("day") > F.col("first_day"), F.col("revenue")
    ).otherwise(0.0)
    order_keys = ["customer_id", "invoice_no"]
    group_keys = ["level", "country", "invoice_month"]
    levels = {
        "country_month": group_keys[1:],
        "country": ["country"],
        "month": ["invoice_month"],
        "total": [],
    }
    revenue_aggs = [
        F.sum(name).alias(name) for name in ("revenue", "returning_revenue")
    ]
    return (
        lookup_join(orders, first_purchase_days, ["customer_id"])
        .withColumns(
            {
                "invoice_month": F.trunc("day", "month"),
                "returning_revenue": returning_revenue,
            }
        )
        .groupingSets(
            [order_keys + columns for columns in levels.values()],
            *order_keys,
            "country",
            "invoice_month",
        )
        .agg(F.grouping_id().cast("int").alias("level"), *revenue_aggs)
        .groupBy(*group_keys, "customer_id")
        .agg(F.count("*").alias("orders"), *revenue_aggs)
        .groupBy(*group_keys)
        .agg(
            F.sum("orders").alias("orders"),
            F.count("*").alias("customers"),
            *revenue_aggs,
        )
        .withColumn("level", F.get(F.lit(list(levels)), "level"))
    )


def compute_net_revenue(transactions: DataFrame) -> DataFrame:
    """Compute each customer's order and cancellation counts, and gross, cancelled and net revenue."""
    invoices = (
        to_fingerprinted_lines(
            transactions.filter(is_valid_sale() | _is_credit()),
            "customer_id",
            "invoice_no",
            "total_amount",
        )
        .distinct()
        .groupBy("customer_id", "invoice_no")
        .agg(F.sum(F.abs("total_amount")).alias("amount"))
    )
    gross = F.sum(F.when(~is_cancellation(), F.col("amount")).otherwise(0.0))
    cancelled = F.sum(F.when(is_cancellation(), F.col("amount")).otherwise(0.0))
    return invoices.groupBy("customer_id").agg(
        F.count_if(~is_cancellation()).alias("orders"),
        F.count_if(is_cancellation()).alias("cancellations"),
        round_sum(gross, 2).alias("gross"),
        round_sum(cancelled, 2).alias("cancelled"),
        round_sum(gross - cancelled, 2, gross + cancelled).alias("net"),
    )


def compute_cancellation_rates(transactions: DataFrame) -> DataFrame:
    """Compute each product's sold and cancelled units and amounts, and its ratio of cancelled to sold units."""
    sales_and_credits = transactions.dropna(subset="stock_code").filter(
        is_valid_sale() | _is_credit()
    )
    lines = to_fingerprinted_lines(
        sales_and_credits, "stock_code", "invoice_no", "quantity", "total_amount"
    ).distinct()
    conditions = {"sold": ~is_cancellation(), "cancelled": is_cancellation()}
    measures = {
        "units": F.abs(F.col("quantity").cast("bigint")),
        "amount": F.abs("total_amount"),
    }
    agg_exprs = [
        F.sum(F.when(condition, value).otherwise(0)).alias(f"{measure}_{status}")
        for measure, value in measures.items()
        for status, condition in conditions.items()
    ]
    rate = F.try_divide("units_cancelled", "units_sold")
    return (
        lines.groupBy("stock_code")
        .agg(*agg_exprs)
        .withColumn("cancellation_rate", rate)
    )


def match_cancellations_to_purchases(transactions: DataFrame) -> DataFrame:
    """As-of join each distinct cancelled line to the customer's latest purchase of that product, if any."""
    join_keys = ["customer_id", "stock_code"]
    cancellations = materialize(
        transactions.filter(is_cancellation())
        .distinct()
        .withColumn("customer_id", customer_number(F.col("customer_id")))
        .select("invoice_no", "stock_code", "customer_id", "invoice_date", "quantity"),
        "cancellations",
    )
    # Few purchases are ever cancelled, so a semi join drops most of them before the as-of join's sort.
    purchases = materialize(
        lookup_join(
            get_sales_with_duplicates(transactions),
            cancellations.select(*join_keys).distinct(),
            join_keys,
            "left_semi",
        )
        .select(
            *join_keys,
            F.col("invoice_date").alias("purchase_date"),
            F.col("invoice_no").alias("purchase_invoice_no"),
        )
        .distinct(),
        "purchases",
    )
    return as_of_join(
        cancellations, purchases, join_keys, "invoice_date", "purchase_date", "backward"
    ).select(
        *cancellations.columns,
        "purchase_invoice_no",
        "purchase_date",
        F.datediff(invoice_day(), F.col("purchase_date").cast("date")).alias(
            "days_to_cancel"
        ),
    )


def _is_credit() -> Column:
    """Check whether a row is a cancellation with a non-zero quantity, a price and a valid customer ID."""
    return (
        is_cancellation()
        & (F.col("quantity") != 0)
        & has_price()
        & is_valid_customer_id(F.col("customer_id"))
    )
