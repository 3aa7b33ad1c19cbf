"""CLI commands for batch jobs."""

from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from repurchase import schemas
from repurchase.catalog import all_queries
from repurchase.cli.locations import (
    Destination,
    Name,
    open_customer,
    open_mart,
    open_topic,
    open_transactions,
)
from repurchase.cli.output import write_or_show
from repurchase.errors import OutputValidationError, SettingsError, UnknownCustomerError
from repurchase.ingest import upkeep
from repurchase.ingest.messages import materialize_transactions
from repurchase.ingest.publish import publish_files
from repurchase.marketing import answers, campaigns, scoring
from repurchase.mart import audit, store
from repurchase.mart.features import with_country
from repurchase.mart.history import backfill_snapshots
from repurchase.mart.incremental import IncrementalMart
from repurchase.mart.invoices import aggregate_invoices
from repurchase.models import cycle, grading, xgboost_export
from repurchase.models.boosting import BoostingSettings
from repurchase.models.cycle import DEFAULT_SETTINGS
from repurchase.models.trees import TreeModel
from repurchase.models.xgboost_json import read_xgboost_model
from repurchase.plans import runs
from repurchase.sources.tables import open_table, overwrite_table, read_table


def publish(spark: SparkSession, csv_files: str, topic: str) -> None:
    """Publish one JSON message per valid record in the CSV exports."""
    publish_files(spark, csv_files, open_topic(spark, topic))


def merge(spark: SparkSession, topic: str, table_folder: str) -> None:
    """Insert messages missing from the Parquet transaction table, e.g. after losing a checkpoint."""
    upkeep.merge_into_table(
        materialize_transactions(open_topic(spark, topic).read(spark)), table_folder
    )


def compact(spark: SparkSession, transactions: str, destination: Destination) -> None:
    """Write a deduplicated copy of the transactions, partitioned by month."""
    write_or_show(
        upkeep.compact(open_transactions(spark, transactions), destination).orderBy(
            "invoice_month"
        )
    )


def build_invoices(
    spark: SparkSession, transactions: str, destination: Destination
) -> None:
    """Aggregate the transactions to one row per invoice."""
    overwrite_table(
        aggregate_invoices(open_transactions(spark, transactions)), destination
    )


def build_mart(
    spark: SparkSession,
    transactions: str,
    destination: Destination,
    *,
    serving: str | None = None,
) -> None:
    """Rebuild the customer mart and its serving table.

    The serving table is written to the database if one is configured. Otherwise it is registered in the Spark
    catalog, with its files under --serving or in the warehouse directory.
    """
    serving_store = store.serving_store(
        spark, serving or spark.conf.get("spark.sql.warehouse.dir")
    )
    store.rebuild_mart(
        open_transactions(spark, transactions), destination, serving_store
    )


def update_mart(
    spark: SparkSession, transactions: str, state_folder: str, destination: Destination
) -> None:
    """Incrementally update the mart, handling new, late-arriving and duplicate transactions.

    STATE_FOLDER tracks what previous runs have processed.
    """
    mart = IncrementalMart(spark, state_folder)
    increment = open_transactions(spark, transactions)
    if not mart.start(increment):
        mart.apply(increment)
    overwrite_table(mart.current().select(*schemas.MART.names), destination)


def backfill(
    spark: SparkSession,
    transactions: str,
    destination: Destination,
    *,
    month: str | None = None,
) -> None:
    """Backfill month-end snapshots of the mart for all months, or only for --month YYYY-MM."""
    try:
        months = [date.fromisoformat(f"{month}-01")] if month else None
    except ValueError:
        raise SettingsError(f"{month} is not a month of the form YYYY-MM.") from None
    backfill_snapshots(open_transactions(spark, transactions), destination, months)


def check_mart(spark: SparkSession, mart: str) -> None:
    """Show the saved mart's column types, statistics and size, and fail if it has nulls."""
    customers = open_mart(spark, mart)
    write_or_show(audit.profile_columns(customers, customers.columns))
    audit.validate_no_nulls(customers)


def train(
    spark: SparkSession,
    mart: str,
    model: Destination,
    *,
    repeat_buyers_only: bool = False,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> None:
    """Train, evaluate and save the model that predicts a customer's days between purchases."""
    train_fn = cycle.retrain if repeat_buyers_only else cycle.train
    train_fn(open_mart(spark, mart), model, settings)


def tune(spark: SparkSession, mart: str, folder: str) -> None:
    """Tune the tree depth and number of trees, and save the best model to FOLDER/model."""
    write_or_show(cycle.tune_hyperparameters(open_mart(spark, mart), folder))


def promote(
    spark: SparkSession,
    mart: str,
    model: Destination,
    decisions: str,
    *,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> None:
    """Retrain, replace the model only if the new one is better, and record the decision."""
    cycle.promote_if_better(open_mart(spark, mart), model, decisions, settings)


def import_model(spark: SparkSession, xgboost_json: str, model: Destination) -> None:
    """Import a purchase-cycle model from XGBoost JSON."""
    read_xgboost_model(spark, xgboost_json).save(spark, model)


def export_model(spark: SparkSession, model: str, mart: str, folder: str) -> None:
    """Save a cycle model as FOLDER/customer_model.json in XGBoost's layout, once it is shown to score MART alike."""
    xgboost_export.export_model(
        TreeModel.load(spark, model), open_mart(spark, mart), folder
    )


def score(spark: SparkSession, mart: str, model: str, destination: Destination) -> None:
    """Save every customer's predicted cycle, remaining days and marketing status."""
    scoring.save_scores(
        open_mart(spark, mart), TreeModel.load(spark, model), destination
    )


def predict(spark: SparkSession, mart: str, model: str, customer_id: int) -> None:
    """Print one customer's prediction record as JSON."""
    if not 0 <= customer_id < 10**18:
        raise SettingsError(f"{customer_id} is no customer number.")
    customer = open_customer(spark, mart, customer_id)
    predictions = answers.predict_customer(
        customer, TreeModel.load(spark, model), customer_id
    )
    json_row = predictions.select(F.to_json(F.struct("*"))).first()
    if json_row is None:
        raise UnknownCustomerError(f"Customer {customer_id} not found.")
    print(json_row[0])


def answer(
    spark: SparkSession, requests: str, mart: str, model: str, destination: Destination
) -> None:
    """Write JSON responses for a Parquet log of prediction requests."""
    request_log = read_table(spark, requests, schemas.REQUEST)
    answers.answer_logged_requests(
        request_log, open_mart(spark, mart), TreeModel.load(spark, model), destination
    )


def campaign(
    spark: SparkSession,
    transactions: str,
    mart: str,
    model: str,
    destination: Destination,
    *,
    per_country: int = campaigns.CAMPAIGN_LIST_SIZE,
) -> None:
    """Save each country's most valuable overdue customers as CSV."""
    scores = scoring.score(open_mart(spark, mart), TreeModel.load(spark, model))
    campaigns.save_campaign_list(
        with_country(scores, open_transactions(spark, transactions)),
        destination,
        per_country,
    )


def train_grades(
    spark: SparkSession, mart: str, labels: str, model: Destination
) -> None:
    """Train a VIP classifier on staff-assigned labels and save it."""
    if not grading.learn(
        grading.build_labelled_dataset(
            open_mart(spark, mart), read_table(spark, labels, schemas.GRADE)
        ),
        model,
    ):
        raise OutputValidationError(
            "The labelled train customers must include both VIPs and regulars."
        )


def grade(
    spark: SparkSession,
    customers: str,
    model: str,
    *,
    output: Destination | None = None,
) -> None:
    """Classify customers as VIP or Regular. CUSTOMERS is the mart or any Parquet table with its behaviour features."""
    write_or_show(grading.grade(open_table(spark, customers), model), output)


def daily(
    spark: SparkSession,
    transactions: str,
    workspace: str,
    *,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    retry_seconds: float = runs.RETRY_DELAY_SECONDS,
) -> None:
    """Rebuild WORKSPACE/mart and the serving table, then retrain WORKSPACE/model."""
    runs.run_daily_pipeline(
        lambda: open_transactions(spark, transactions),
        runs.Workspace(workspace),
        settings,
        retry_seconds,
    )


def run_all(
    spark: SparkSession,
    csv_files: str,
    workspace: str,
    *,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> None:
    """Run the end-to-end pipeline from CSV exports to WORKSPACE/scores."""
    runs.run_pipeline_from_exports(
        spark, csv_files, runs.Workspace(workspace), settings
    )


def query(
    spark: SparkSession,
    name: Name,
    tables_folder: str,
    *,
    output: Destination | None = None,
) -> None:
    """Run a named query against the source tables in TABLES_FOLDER."""
    queries = all_queries()
    if name not in queries:
        raise SettingsError(
            f"There is no query {name}. Choose from: {', '.join(sorted(queries))}."
        )
    write_or_show(queries[name](spark, tables_folder), output)


COMMANDS = (
    publish,
    merge,
    compact,
    build_invoices,
    build_mart,
    update_mart,
    backfill,
    check_mart,
    train,
    tune,
    promote,
    import_model,
    export_model,
    score,
    predict,
    answer,
    campaign,
    train_grades,
    grade,
    daily,
    run_all,
    query,
)
