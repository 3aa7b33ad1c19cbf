"""Customer scoring: derive days to the next purchase and a marketing status from the predicted purchase cycle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repurchase.models.trees import TreeModel
from repurchase.schemas import CYCLE_FEATURES
from repurchase.sources.tables import overwrite_table

# Marketing status labels, and the inclusive upper bound on remaining days for BUYING_SOON.
OVERDUE = "Immediate Action Needed (Overdue)"
BUYING_SOON = "High Probability to Buy Soon"
STABLE = "Stable"
SOON_DAYS = 3

SCORE_COLUMNS = (
    "customer_id",
    "recency",
    "predicted_cycle",
    "remaining_days",
    "marketing_status",
)


def with_marketing_status(customers: DataFrame) -> DataFrame:
    """Add `remaining_days` and `marketing_status` to rows with a `predicted_cycle` and a `recency`.

    The status is derived from the rounded `remaining_days`, so the two columns are always consistent.
    """
    remaining = F.bround(F.col("predicted_cycle") - F.col("recency"), 1)
    days = F.col("remaining_days")
    status = (
        F.when(days < 0, OVERDUE)
        .when(days <= SOON_DAYS, BUYING_SOON)
        .when(days > SOON_DAYS, STABLE)
    )
    return customers.withColumn("remaining_days", remaining).withColumn(
        "marketing_status", status
    )


def score(mart: DataFrame, model: TreeModel) -> DataFrame:
    """Add `predicted_cycle`, `remaining_days` and `marketing_status` to mart rows."""
    return with_marketing_status(mart.withColumn("predicted_cycle", model.prediction()))


def save_scores(mart: DataFrame, model: TreeModel, scores_path: str) -> DataFrame:
    """Overwrite the customer scores table and return it."""
    return overwrite_table(score(mart, model).select(*SCORE_COLUMNS), scores_path)


def filter_overdue(scores: DataFrame) -> DataFrame:
    """Filter to customers who are past their predicted purchase date, and add `days_overdue`."""
    return scores.filter(F.col("marketing_status") == OVERDUE).withColumn(
        "days_overdue", -F.col("remaining_days")
    )


def explain(mart: DataFrame, model: TreeModel) -> DataFrame:
    """Return one row per customer and feature. The base value and a customer's contributions sum to the prediction."""
    feature_structs = [
        F.struct(
            F.lit(name).alias("feature"),
            F.col(name).cast("double").alias("feature_value"),
            F.col("contributions")[index].alias("contribution"),
        )
        for index, name in enumerate(CYCLE_FEATURES)
    ]
    return mart.withColumn("contributions", model.contributions()).select(
        "customer_id",
        F.inline(F.array(*feature_structs)),
        F.lit(model.base_value).alias("base_value"),
    )
