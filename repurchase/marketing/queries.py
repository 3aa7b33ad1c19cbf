"""Scoring, evaluation and campaign queries that run the production model on a directory of shop tables."""

from pyspark.sql import DataFrame, SparkSession

from repurchase.ingest.messages import materialize_transactions
from repurchase.marketing import campaigns, evaluation, scoring
from repurchase.mart.features import build_customer_mart, with_country
from repurchase.mart.history import History
from repurchase.mart.incremental import build_marts_before_and_after
from repurchase.models.trees import TreeModel
from repurchase.sources.database import Database
from repurchase.sources.tables import ShopCatalog
from repurchase.storage import create_scratch_dir


def score_all_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every customer's predicted cycle, days to the next purchase and marketing status."""
    catalog, model = _open(spark, data_dir)
    return scoring.save_scores(
        build_customer_mart(catalog.transactions()),
        model,
        create_scratch_dir(spark, "scores"),
    )


def explain_cycle_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each predicted cycle into a base value plus one contribution per feature."""
    catalog, model = _open(spark, data_dir)
    return scoring.explain(build_customer_mart(catalog.transactions()), model)


def saved_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's error metrics on the current mart, overall and by purchase frequency."""
    return evaluation.evaluate_by_segment(_score_customers(*_open(spark, data_dir)))


def backtest_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the statuses as of 90 days ago with the customers' subsequent purchases."""
    catalog, model = _open(spark, data_dir)
    return evaluation.backtest(History.of(catalog.transactions()), model)


def marketing_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers whose status changes after the topic's messages are ingested."""
    catalog, model = _open(spark, data_dir)
    before, after = build_marts_before_and_after(
        catalog.transactions(), materialize_transactions(catalog.messages())
    )
    return campaigns.get_status_changes(
        scoring.score(before, model), scoring.score(after, model)
    )


def monthly_status_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer status transitions between consecutive month-end snapshots."""
    catalog, model = _open(spark, data_dir)
    return campaigns.compute_status_transitions(
        scoring.score(History.of(catalog.transactions()).monthly_snapshots(), model)
    )


def overdue_campaign_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each country's top 100 overdue customers by monetary value as CSV."""
    catalog, model = _open(spark, data_dir)
    scores = with_country(_score_customers(catalog, model), catalog.transactions())
    return campaigns.save_campaign_list(
        scores, create_scratch_dir(spark, "campaign-csv")
    )


def status_summary_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer counts and historical revenue per status, by country and in total."""
    catalog, model = _open(spark, data_dir)
    return campaigns.summarize_statuses(
        with_country(_score_customers(catalog, model), catalog.transactions())
    )


def campaign_holdout_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a deterministic 10% control group, stratified by status, to measure campaign lift."""
    return campaigns.assign_holdout(_score_customers(*_open(spark, data_dir)))


def _open(spark: SparkSession, data_dir: str) -> tuple[ShopCatalog, TreeModel]:
    """Return the catalog and model. The model is loaded up front so that the job fails fast if it is invalid."""
    catalog = ShopCatalog(spark, data_dir)
    return catalog, TreeModel.load(spark, catalog.model_path)


def _score_customers(catalog: ShopCatalog, model: TreeModel) -> DataFrame:
    return scoring.score(build_customer_mart(catalog.transactions()), model)
