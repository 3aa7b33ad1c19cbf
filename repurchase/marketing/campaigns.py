"""Campaign lists and marketing summaries built from scored customers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repurchase.functions.customers import SEED, hash_customer_id
from repurchase.functions.rows import round_sum
from repurchase.marketing.scoring import filter_overdue
from repurchase.operators.ranking import compute_quantile_edges, top_k_per_group
from repurchase.storage import materialize

CAMPAIGN_LIST_SIZE = 100

# Use standard CSV quoting, and preserve whitespace and line breaks in country names.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Bucket each `draw` hash by its top 16 bits.
_DRAW_BUCKET_SHIFT = 48


def get_top_overdue_customers(
    scores: DataFrame, per_country: int = CAMPAIGN_LIST_SIZE
) -> DataFrame:
    """Return each country's top overdue customers by monetary value. `scores` must have `country` and `monetary`."""
    candidates = filter_overdue(scores).withColumn(
        "monetary", round_sum(F.col("monetary"), 2)
    )
    ranked = top_k_per_group(
        candidates,
        ["country"],
        [F.desc("monetary"), "customer_id"],
        per_country,
        "list_rank",
    )
    return ranked.select(
        "customer_id", "country", "list_rank", "monetary", "days_overdue"
    )


def save_campaign_list(
    scores: DataFrame, output_path: str, per_country: int = CAMPAIGN_LIST_SIZE
) -> DataFrame:
    """Overwrite the overdue campaign's CSV files and return the campaign list."""
    campaign = materialize(get_top_overdue_customers(scores, per_country), "campaign")
    campaign.write.mode("overwrite").options(**_CSV_OPTIONS).csv(output_path)
    return campaign


def summarize_statuses(scores: DataFrame) -> DataFrame:
    """Aggregate customer counts and historical revenue by country and status, with subtotals and a grand total."""
    levels = F.lit(["country_status", "country", "status", "total"])
    measures = {
        "customers": F.count("*"),
        "monetary": F.sum("monetary"),
        "avg_recency": F.avg("recency"),
        "avg_predicted_cycle": F.avg("predicted_cycle"),
    }
    return (
        scores.cube("country", "marketing_status")
        .agg(
            F.grouping_id().cast("int").alias("level"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select(
            F.get(levels, "level").alias("level"),
            "country",
            "marketing_status",
            *measures,
        )
    )


def get_status_changes(old_scores: DataFrame, new_scores: DataFrame) -> DataFrame:
    """Return the customers whose status changed between two scoring runs, including new customers."""

    def select_prefixed(scores: DataFrame, prefix: str) -> DataFrame:
        selected = scores.select("customer_id", "marketing_status", "remaining_days")
        return selected.toDF(
            "customer_id", f"{prefix}_status", f"{prefix}_remaining_days"
        )

    return (
        select_prefixed(new_scores, "new")
        .join(select_prefixed(old_scores, "old"), "customer_id", "left")
        .filter(~F.col("old_status").eqNullSafe(F.col("new_status")))
        .select(
            "customer_id",
            "old_status",
            "new_status",
            "old_remaining_days",
            "new_remaining_days",
        )
    )


def compute_status_transitions(snapshot_scores: DataFrame) -> DataFrame:
    """Aggregate customer counts and historical revenue by `snapshot_month` and status transition.

    `from_status` is the status in the previous snapshot, or null for new customers.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("snapshot_month")
    return (
        snapshot_scores.withColumn(
            "from_status", F.lag("marketing_status").over(customer_window)
        )
        .groupBy(
            "snapshot_month",
            "from_status",
            F.col("marketing_status").alias("to_status"),
        )
        .agg(F.count("*").alias("customers"), F.sum("monetary").alias("monetary"))
    )


def assign_holdout(
    scores: DataFrame, num_quantiles: int = 10, seed: int = SEED
) -> DataFrame:
    """Assign exactly 1 / `num_quantiles` of the customers in each status, rounded up, to the "control" arm.

    The control arm contains the customers with the smallest seeded hashes. To avoid ranking a whole status in one
    task, the cutoff is computed as an exact quantile and each customer's hash is compared with it.
    """
    customers = materialize(
        scores.select("customer_id", "marketing_status"), "statuses"
    )
    hashed = customers.withColumn(
        "draw", hash_customer_id(F.col("customer_id"), "holdout", seed)
    )
    edges_by_status = compute_quantile_edges(
        hashed,
        ["marketing_status"],
        "draw",
        num_quantiles,
        bucket=lambda value: F.shiftright(value, _DRAW_BUCKET_SHIFT),
    )
    arm = F.when(F.col("draw") <= F.col("edges")[0], "control").otherwise("contact")
    return hashed.join(F.broadcast(edges_by_status), "marketing_status").select(
        *customers.columns, arm.alias("arm")
    )
