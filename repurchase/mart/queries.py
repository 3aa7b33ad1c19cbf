"""Entry points for running cleansing, feature, mart and audit queries on a directory of shop tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repurchase import schemas
from repurchase.functions.times import time_literal
from repurchase.ingest.messages import materialize_transactions
from repurchase.mart import audit, features
from repurchase.mart.cleanse import get_clean_lines, report_rejects
from repurchase.mart.history import HORIZON_DAYS, History, backfill_snapshots
from repurchase.mart.incremental import IncrementalMart
from repurchase.mart.invoices import aggregate_invoices
from repurchase.models.cycle import filter_repeat_buyers
from repurchase.sources.database import Database, append_transactions, read_transactions
from repurchase.sources.tables import ShopCatalog, overwrite_table
from repurchase.storage import materialize, create_scratch_dir


def cleanse_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line items with their amounts, excluding duplicates, cancellations, invalid amounts and guest sales."""
    return get_clean_lines(ShopCatalog(spark, data_dir).transactions())


def cleansing_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejected rows and report how many each cleansing rule removes per month."""
    return report_rejects(
        ShopCatalog(spark, data_dir).transactions(),
        create_scratch_dir(spark, "rejects"),
    )


def build_invoice_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per invoice, including guest sales and cancellations."""
    return overwrite_table(
        aggregate_invoices(ShopCatalog(spark, data_dir).transactions()),
        create_scratch_dir(spark, "invoices"),
    )


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency, monetary value and average order value for every customer."""
    return features.compute_rfm(ShopCatalog(spark, data_dir).transactions())


def purchase_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every purchase with the number of days since the customer's previous purchase."""
    return features.build_purchase_history(ShopCatalog(spark, data_dir).transactions())


def purchase_interval_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and latest of each customer's purchase intervals, null where undefined."""
    return features.compute_interval_statistics(
        ShopCatalog(spark, data_dir).transactions()
    )


def shopping_time_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's shopping time features and distinct product count."""
    return features.compute_shopping_patterns(
        ShopCatalog(spark, data_dir).transactions()
    )


def mart_with_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart with each customer's most recent country."""
    transactions = ShopCatalog(spark, data_dir).transactions()
    return features.with_country(
        features.build_customer_mart(transactions), transactions
    )


def upsert_mart_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the earlier and later halves of the messages into the mart, then replay the later half."""
    catalog = ShopCatalog(spark, data_dir)
    mart = IncrementalMart(spark, create_scratch_dir(spark, "mart"))
    mart.start(catalog.transactions())
    messages = materialize_transactions(catalog.messages(), ["received_at"])
    midpoint = time_literal(
        messages.agg(
            F.percentile_approx("received_at", 0.5, 100).cast("string")
        ).first()[0]
    )
    is_earlier = F.col("received_at") <= midpoint
    for batch_filter in (is_earlier, ~is_earlier, ~is_earlier):
        mart.apply(messages.filter(batch_filter))
    return mart.current()


def backfill_mart_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill month-end mart snapshots, partitioned by month."""
    return backfill_snapshots(
        ShopCatalog(spark, data_dir).transactions(),
        create_scratch_dir(spark, "snapshots"),
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each model feature over the last 90 days."""
    history = History.of(ShopCatalog(spark, data_dir).transactions())
    old_mart = materialize(
        history.past_mart(HORIZON_DAYS).select(*schemas.MART.names), "old-mart"
    )
    return audit.compute_drift(old_mart, history.mart())


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the model's features and target for repeat buyers."""
    customers = filter_repeat_buyers(
        features.build_customer_mart(ShopCatalog(spark, data_dir).transactions())
    )
    return audit.compute_correlations(
        customers, [schemas.CYCLE_TARGET, *schemas.CYCLE_FEATURES]
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of every mart feature."""
    return audit.compute_approx_percentiles(
        features.build_customer_mart(ShopCatalog(spark, data_dir).transactions())
    )
