"""Customer features: recency, frequency and monetary value (RFM), purchase intervals and shopping times."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repurchase import schemas
from repurchase.functions.times import clock_seconds, invoice_day, is_weekend
from repurchase.mart.cleanse import get_sales_with_duplicates, select_clean_lines
from repurchase.mart.ledger import (
    LEDGER_SCHEMA,
    build_activity_ledger,
    compute_customer_totals,
)
from repurchase.operators.running import with_preceding_aggregate
from repurchase.storage import materialize

INTERVAL_FEATURES = (
    "avg_purchase_interval",
    "std_purchase_interval",
    "last_purchase_interval",
)

_MIN_DAY_SENTINEL = -(1 << 40)
_UNDATED_RUNS = 1024


def with_features(totals: DataFrame) -> DataFrame:
    """Add every feature except recency to the customer totals. Undefined features are null."""
    interval_count = F.greatest(F.col("dated_purchases") - 1, F.lit(0))
    span_days = F.datediff("last_day", "first_day").cast("double")
    variance = F.when(
        interval_count > 1,
        (F.zeroifnull("squared_gaps") - span_days * span_days / interval_count)
        / (interval_count - 1),
    )
    return totals.withColumns(
        {
            "avg_order_value": F.col("monetary") / F.col("frequency"),
            "interval_count": interval_count,
            "avg_purchase_interval": F.try_divide(span_days, interval_count),
            "std_purchase_interval": F.sqrt(variance),
            "avg_shopping_hour": F.try_divide("hour_sum", "dated_lines"),
            "weekend_purchase_ratio": F.zeroifnull("weekend_lines")
            / F.col("line_count"),
        }
    )


def build_customer_profiles(ledger: DataFrame) -> DataFrame:
    """Compute totals and features per customer. A profile changes only when that customer makes a purchase."""
    return with_features(compute_customer_totals(ledger))


def profiles_to_mart(
    profiles: DataFrame, reference_date: Column, *extra_columns: str
) -> DataFrame:
    """Build the mart as of `reference_date` for customers with a dated purchase, filling null intervals with 0."""
    return (
        profiles.filter(F.col("last_day").isNotNull())
        .withColumn("recency", F.datediff(reference_date, "last_day"))
        .fillna(0, list(INTERVAL_FEATURES))
        .select(*schemas.MART.names, *extra_columns)
    )


def get_reference_date(df: DataFrame, date_column: Column | str) -> Column:
    """Return the latest date in the data as a literal. Using it in place of today keeps results reproducible."""
    return F.lit(df.agg(F.max(date_column).cast("string")).first()[0]).cast("date")


def build_customer_mart(transactions: DataFrame) -> DataFrame:
    """Build one `schemas.MART` row for each customer with a dated clean line.

    Profiles are materialized eagerly so that looking up the reference date does not recompute them.
    """
    profiles = materialize(
        build_customer_profiles(build_activity_ledger(transactions)), "profiles"
    )
    return profiles_to_mart(profiles, get_reference_date(profiles, "last_day"))


def with_country(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add the latest known country from each customer's sales, or null if none. Ties resolve to the smallest value."""
    last_seen = F.col("last_seen")
    newest_first = F.struct(last_seen.isNull(), -clock_seconds(last_seen), "country")
    countries = (
        get_sales_with_duplicates(transactions)
        .filter(F.col("country") != "nan")
        .groupBy("customer_id", "country")
        .agg(F.max("invoice_date").alias("last_seen"))
        .groupBy("customer_id")
        .agg(F.min_by("country", newest_first).alias("country"))
    )
    return customers.join(countries, "customer_id", "left")


def compute_rfm(transactions: DataFrame) -> DataFrame:
    """Compute RFM and average order value for every customer with a clean line, including undated lines."""
    lines = select_clean_lines(
        transactions, "customer_id", "invoice_no", "invoice_date", "total_amount"
    )
    customers = materialize(
        lines.groupBy("customer_id").agg(
            F.max(invoice_day()).alias("last_day"),
            F.count_distinct("invoice_no").alias("frequency"),
            F.sum("total_amount").alias("monetary"),
        ),
        "rfm",
    )
    return customers.select(
        "customer_id",
        F.datediff(get_reference_date(customers, "last_day"), "last_day").alias(
            "recency"
        ),
        "frequency",
        "monetary",
        (F.col("monetary") / F.col("frequency")).alias("avg_order_value"),
    )


def purchases(transactions: DataFrame) -> DataFrame:
    """Return the distinct (customer_id, invoice_no, invoice_date) combinations in the clean lines."""
    return (
        get_sales_with_duplicates(transactions)
        .select("customer_id", "invoice_no", "invoice_date")
        .distinct()
    )


def build_purchase_history(transactions: DataFrame) -> DataFrame:
    """Return each purchase with the customer's previous purchase timestamp and the calendar days between them."""
    undated_bucket = (
        F.pmod(F.hash("invoice_no"), F.lit(_UNDATED_RUNS)) + _MIN_DAY_SENTINEL
    )
    history = with_preceding_aggregate(
        materialize(purchases(transactions), "purchases"),
        "prev_invoice_date",
        F.max,
        F.col("invoice_date"),
        keys=["customer_id"],
        order=["invoice_date", "invoice_no"],
        bucket=F.coalesce(F.unix_date(invoice_day()), undated_bucket),
    )
    previous_day = F.col("prev_invoice_date").cast("date")
    return history.withColumn(
        "days_since_last_purchase", F.datediff(invoice_day(), previous_day)
    )


def compute_interval_statistics(transactions: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation and latest value of each customer's purchase intervals."""
    dated_count = F.count("invoice_date").alias("purchases")
    daily_counts = (
        purchases(transactions)
        .groupBy("customer_id", invoice_day().alias("day"))
        .agg(dated_count)
    )
    return build_customer_profiles(daily_counts.to(LEDGER_SCHEMA)).select(
        "customer_id", "interval_count", *INTERVAL_FEATURES
    )


def compute_shopping_patterns(transactions: DataFrame) -> DataFrame:
    """Compute each customer's shopping time features and distinct product count, weighting clean lines equally."""
    lines = select_clean_lines(
        transactions, "customer_id", "invoice_date", "stock_code"
    )
    return lines.groupBy("customer_id").agg(
        F.count("*").alias("line_count"),
        F.avg(F.hour("invoice_date")).alias("avg_shopping_hour"),
        (F.count_if(is_weekend(invoice_day())) / F.count("*")).alias(
            "weekend_purchase_ratio"
        ),
        F.count_distinct("stock_code").alias("distinct_item_count"),
    )
