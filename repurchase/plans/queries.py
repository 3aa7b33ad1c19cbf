"""Entry points that run the pipelines against a directory of shop tables."""

from pyspark.sql import DataFrame, SparkSession

from repurchase.plans.runs import (
    Workspace,
    run_daily_pipeline,
    run_pipeline_from_exports,
)
from repurchase.sources.export import restore_export_files
from repurchase.sources.tables import ShopCatalog, small_table
from repurchase.storage import create_scratch_dir

_DAILY_REPORT_SCHEMA = "customer_id bigint, recency int, frequency bigint, split string, actual double, predicted double, test_mae double"


def daily_mart_and_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the mart, retrain on its repeat buyers, and return them with the new model's predictions."""
    empty_df = small_table(spark, [], _DAILY_REPORT_SCHEMA)
    result = run_daily_pipeline(
        ShopCatalog(spark, data_dir).transactions,
        Workspace(create_scratch_dir(spark, "daily")),
        retry_delay=0,
    )
    return result.report().select(*empty_df.columns) if result else empty_df


def export_to_marketing_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from the CSV exports alone and return every customer's marketing status."""
    scratch_dir = create_scratch_dir(spark, "export-run")
    csv_files = restore_export_files(
        ShopCatalog(spark, data_dir).export_lines(), f"{scratch_dir}/csv"
    )
    return run_pipeline_from_exports(spark, csv_files, Workspace(scratch_dir))
