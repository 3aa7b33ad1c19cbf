"""Customer reports: RFM scores, purchase intervals, survival curves, retention and active customers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repurchase.functions.rows import round_sum
from repurchase.functions.times import invoice_day, invoice_month
from repurchase.mart.cleanse import get_sales_with_duplicates, select_clean_lines
from repurchase.mart.features import get_reference_date
from repurchase.operators.ranking import count_edges_below, compute_quantile_edges
from repurchase.storage import materialize

_RFM_LEVELS = 5

# Sketches of 2^14 registers take 8 KB and have a standard error of 0.8%.
_SKETCH_BITS = 14


def compute_rfm_scores(mart: DataFrame) -> DataFrame:
    """Score recency, frequency and monetary value from 1 to 5, by the share of customers who rank strictly lower.

    At least k/5 of customers rank below a customer if and only if the k-th quintile edge does. Twelve exact edges
    therefore replace three global sorts, and scoring itself needs no shuffle.
    """
    metrics = {
        "r_score": -F.col("recency"),
        "f_score": F.col("frequency"),
        "m_score": round_sum(F.col("monetary"), 2),
    }
    customers = mart.select(
        "customer_id",
        *(metric.cast("double").alias(name) for name, metric in metrics.items())
    )
    values = customers.unpivot([], list(metrics), "score", "merit")
    edges_by_metric = dict(
        compute_quantile_edges(values, ["score"], "merit", _RFM_LEVELS).collect()
    )
    edges = {
        name: F.lit(edges_by_metric.get(name, [])).cast("array<double>")
        for name in metrics
    }
    scored = customers.withColumns(
        {name: 1 + count_edges_below(F.col(name), edges[name]) for name in metrics}
    )
    return scored.withColumn("rfm_cell", F.concat_ws("", *metrics))


def get_purchase_days(transactions: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct purchase days per `keys`, with their `ordinal`, preceding `gap` and following `next_gap`.

    Days are deduplicated first, so each window partition holds at most one row per calendar day.
    """
    day_window = Window.partitionBy(*keys).orderBy("day")
    lines = get_sales_with_duplicates(
        transactions.dropna(subset=[*keys, "invoice_date"])
    )
    days = lines.select(*keys, invoice_day().alias("day")).distinct()
    return days.withColumns(
        {
            "ordinal": F.row_number().over(day_window),
            "gap": F.datediff("day", F.lag("day").over(day_window)),
            "next_gap": F.datediff(F.lead("day").over(day_window), "day"),
        }
    )


def compute_purchase_intervals(transactions: DataFrame) -> DataFrame:
    """Summarize each customer's intervals between purchases, counting same-day purchases as one."""
    return (
        get_purchase_days(transactions, "customer_id")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("purchase_days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.avg("gap").alias("avg_gap"),
            F.median("gap").alias("median_gap"),
            F.max("gap").alias("max_gap"),
            F.max_by("gap", "day").alias("last_gap"),
        )
    )


def compute_survival_curves(transactions: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier curves of the time to the next purchase day, separately for first and later purchases."""
    after_purchase = (
        F.when(F.col("ordinal") == 1, "first")
        .otherwise("later")
        .alias("after_purchase")
    )
    censored_start = F.when(F.col("next_gap").isNull(), F.col("day")).alias(
        "open_since"
    )
    days = get_purchase_days(transactions, "customer_id")
    # After this aggregation there are at most four rows per calendar day.
    duration_counts = materialize(
        days.groupBy(after_purchase, "next_gap", censored_start).count(), "waits"
    )
    duration = F.coalesce(
        "next_gap",
        F.datediff(get_reference_date(duration_counts, "open_since"), "open_since"),
    )
    event_count = F.when(F.col("open_since").isNull(), F.col("count"))
    curve_window = Window.partitionBy("after_purchase")
    conditional_survival = 1 - F.col("returned") / F.col("at_risk")
    return (
        duration_counts.groupBy("after_purchase", duration.alias("wait_days"))
        .agg(F.sum("count").alias("waits"), F.sum(event_count).alias("returned"))
        .withColumn(
            "at_risk", F.sum("waits").over(curve_window.orderBy(F.desc("wait_days")))
        )
        .filter(F.col("returned") > 0)
        .withColumn(
            "survival",
            F.product(conditional_survival).over(curve_window.orderBy("wait_days")),
        )
        .select("after_purchase", "wait_days", "at_risk", "returned", "survival")
    )


def compute_cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for each cohort, defined by the month of first purchase."""
    active_count = F.col("active_customers")
    return (
        select_clean_lines(
            transactions.dropna(subset="invoice_date"),
            "customer_id",
            "invoice_date",
            "total_amount",
        )
        .groupBy("customer_id", invoice_month().alias("month"))
        .agg(F.sum("total_amount").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
        .withColumn(
            "cohort_size",
            F.min_by(active_count, "months_since").over(
                Window.partitionBy("cohort_month")
            ),
        )
        .withColumn("retention", active_count / F.col("cohort_size"))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "retention",
            "revenue",
        )
    )


def estimate_active_customers(
    transactions: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct customers over trailing windows of `window_days` days, ending on each trading day.

    The lines are aggregated once into one HyperLogLog sketch per day; every window is a union of those sketches.
    """
    return (
        get_sales_with_duplicates(transactions.dropna(subset="invoice_date"))
        .groupBy(invoice_day().alias("day"))
        .agg(F.hll_sketch_agg("customer_id", _SKETCH_BITS).alias("buyers"))
        .withColumn("window_days", F.explode(F.lit(list(window_days))))
        .withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.col("window_days") - 1))
        )
        .groupBy(F.date_add("day", "days_later").alias("activity_day"), "window_days")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("active_customers"),
            F.bool_or(F.col("days_later") == 0).alias("is_trading_day"),
        )
        .filter("is_trading_day")
        .drop("is_trading_day")
    )
