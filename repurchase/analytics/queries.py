"""Entry points that run the customer, revenue and product reports on a directory of shop tables."""

from pyspark.sql import DataFrame, SparkSession

from repurchase.analytics import affinity, customers, products, recommendations, revenue
from repurchase.analytics.baskets import Baskets
from repurchase.mart.features import build_customer_mart
from repurchase.sources.tables import ShopCatalog


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and monetary scores from 1 to 5."""
    return customers.compute_rfm_scores(
        build_customer_mart(_read_transactions(spark, data_dir))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and revenue for each cohort, defined by the month of first purchase."""
    return customers.compute_cohort_retention(_read_transactions(spark, data_dir))


def purchase_day_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's intervals between purchases, counting same-day purchases as one."""
    return customers.compute_purchase_intervals(_read_transactions(spark, data_dir))


def next_purchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a customer has not repurchased after a given number of days."""
    return customers.compute_survival_curves(_read_transactions(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active customers for every trading day."""
    return customers.estimate_active_customers(_read_transactions(spark, data_dir))


def revenue_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, orders and customers by country and month, with totals and the returning-customer share."""
    return revenue.build_revenue_cube(_read_transactions(spark, data_dir))


def net_customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's revenue net of cancellations."""
    return revenue.compute_net_revenue(_read_transactions(spark, data_dir))


def match_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancelled line to the customer's most recent purchase of that product."""
    return revenue.match_cancellations_to_purchases(_read_transactions(spark, data_dir))


def product_cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each product's sold units that are cancelled, to identify faulty or misdescribed goods."""
    return revenue.compute_cancellation_rates(_read_transactions(spark, data_dir))


def product_purchase_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's repeat buyer count and repurchase interval in days."""
    return products.compute_repurchase_cycles(_read_transactions(spark, data_dir))


def replenishment_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's regularly bought products that are due for replenishment within three days."""
    return products.find_due_replenishments(_read_transactions(spark, data_dir))


def flag_line_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that pass cleansing but have an implausibly large quantity or price."""
    return products.find_outlier_lines(_read_transactions(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products that most often appear on the same invoice as each product."""
    return affinity.find_top_copurchases(
        Baskets.of(_read_transactions(spark, data_dir))
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products bought on the same invoice."""
    return affinity.find_frequent_itemsets(
        Baskets.of(_read_transactions(spark, data_dir))
    )


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster frequently co-purchased products into families."""
    return affinity.cluster_product_families(
        Baskets.of(_read_transactions(spark, data_dir))
    )


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unpurchased products per customer as of 90 days ago, and flag those bought since."""
    return recommendations.backtest_recommendations(_read_transactions(spark, data_dir))


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ShopCatalog(spark, data_dir).transactions()
