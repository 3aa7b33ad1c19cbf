"""Training and forecasting entry points that read the shop's tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from repurchase.mart.features import build_customer_mart
from repurchase.mart.history import History
from repurchase.mart.ledger import build_activity_ledger
from repurchase.models import (
    cycle,
    forecasts,
    grading,
    ranges,
    segments,
    xgboost_export,
)
from repurchase.models.learning import with_split
from repurchase.models.trees import TreeModel
from repurchase.schemas import CYCLE_FEATURES, CYCLE_TARGET
from repurchase.sources.tables import ShopCatalog, small_table
from repurchase.storage import create_scratch_dir

_PROMOTION_REPORT_SCHEMA = (
    "customer_id bigint, actual double, saved_prediction double, new_prediction double,"
    " promoted boolean, served_prediction double"
)


def train_test_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cycle model's features and target with each customer's 80/20 train/test assignment."""
    return with_split(
        _build_mart(spark, data_dir).select(
            "customer_id", *CYCLE_FEATURES, CYCLE_TARGET
        )
    )


def tune_cycle_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation MAE for nine combinations of depth and tree count, and save the best model."""
    return cycle.tune_hyperparameters(
        _build_mart(spark, data_dir), create_scratch_dir(spark, "tuned")
    )


def promote_retrained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a retrained model with a copy of the production model, and replace the copy if test MAE improves."""
    scratch_dir = create_scratch_dir(spark, "promotion")
    TreeModel.load(spark, ShopCatalog(spark, data_dir).model_path).save(
        spark, f"{scratch_dir}/model"
    )
    report = cycle.promote_if_better(
        _build_mart(spark, data_dir), f"{scratch_dir}/model", f"{scratch_dir}/decisions"
    )
    return (
        small_table(spark, [], _PROMOTION_REPORT_SCHEMA) if report is None else report
    )


def export_cycle_model_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the production model as JSON, and list each reloaded tree with its mean output over the mart."""
    model = TreeModel.load(spark, ShopCatalog(spark, data_dir).model_path)
    mart = _build_mart(spark, data_dir)
    return xgboost_export.build_tree_report(
        xgboost_export.export_model(model, mart, create_scratch_dir(spark, "export")),
        mart,
    )


def cycle_prediction_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repeat buyer's predicted purchase cycle with a 90% prediction interval."""
    return ranges.compute_prediction_intervals(_build_mart(spark, data_dir))


def grade_vip_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on staff labels and classify every customer as VIP or Regular, with a probability."""
    grades = ShopCatalog(spark, data_dir).grades()
    return grading.train_and_grade(
        _build_mart(spark, data_dir),
        grades,
        f"{create_scratch_dir(spark, 'grading')}/model",
    )


def approx_vip_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five lookalike customers per known VIP by approximate nearest neighbour search on purchase behaviour."""
    return segments.find_vip_lookalikes(
        _build_mart(spark, data_dir), ShopCatalog(spark, data_dir).grades()
    )


def cluster_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(_build_mart(spark, data_dir))


def next_purchase_gap_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the gap in days before each customer's latest purchase from point-in-time features."""
    return forecasts.forecast_next_gap(
        build_activity_ledger(ShopCatalog(spark, data_dir).transactions())
    )


def churn_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's 90-day churn probability as of 90 days ago, with the actual outcome."""
    return forecasts.predict_churn_risk(
        History.of(ShopCatalog(spark, data_dir).transactions())
    )


def customer_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's 90-day spend forecast as of 90 days ago, with the actual spend."""
    return forecasts.forecast_spend(
        History.of(ShopCatalog(spark, data_dir).transactions())
    )


def _build_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_customer_mart(ShopCatalog(spark, data_dir).transactions())
