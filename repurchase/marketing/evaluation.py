"""Evaluation of the production model: accuracy on the current mart and backtests against later purchases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repurchase.functions.metrics import mean_absolute_error, r_squared
from repurchase.marketing.scoring import score
from repurchase.mart.history import HORIZON_DAYS, History
from repurchase.models.trees import TreeModel
from repurchase.schemas import CYCLE_TARGET


def evaluate_by_segment(scores: DataFrame) -> DataFrame:
    """Compute error metrics for all customers, for repeat buyers, and for repeat buyers by order count."""
    actual = F.col(CYCLE_TARGET)
    predicted = F.col("predicted_cycle")
    order_count = F.col("frequency")
    order_bucket = (
        F.when(order_count <= 2, "up_to_2")
        .when(order_count <= 9, "3_to_9")
        .otherwise("10_or_more")
    )
    segments = F.when(
        actual > 0, F.array(F.lit("all"), F.lit("positive"), order_bucket)
    ).otherwise(F.lit(["all"]))
    return (
        scores.withColumn("segment", F.explode(segments))
        .groupBy("segment")
        .agg(
            F.count("*").alias("customers"),
            mean_absolute_error(actual, predicted).alias("mae"),
            r_squared(actual, predicted).alias("r2"),
            F.avg(actual).alias("mean_actual"),
            F.avg(predicted).alias("mean_predicted"),
        )
    )


def backtest(
    history: History, model: TreeModel, days_ago: int = HORIZON_DAYS
) -> DataFrame:
    """Score the mart as of `days_ago` days ago, and report per status how many customers repurchased and how soon."""
    days_to_purchase = F.datediff("returned_day", "mart_day")
    return (
        score(history.hindsight(days_ago, horizon=days_ago), model)
        .groupBy("marketing_status")
        .agg(
            F.count("*").alias("customers"),
            F.count(days_to_purchase).alias("bought"),
            F.count_if(days_to_purchase <= 3).alias("bought_in_3"),
            F.count_if(days_to_purchase <= 30).alias("bought_in_30"),
            mean_absolute_error(days_to_purchase, F.col("remaining_days")).alias(
                "mae_days"
            ),
        )
    )
