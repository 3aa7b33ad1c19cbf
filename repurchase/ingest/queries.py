"""Entry points for publishing, audits and table maintenance on a directory of the shop's tables."""

from pyspark.sql import DataFrame, SparkSession

from repurchase.ingest import publish, table_audit, topic_audit, upkeep
from repurchase.ingest.messages import decode_payloads, materialize_transactions
from repurchase.session import repartition_small_scan
from repurchase.sources.export import restore_export_files
from repurchase.sources.tables import ShopCatalog
from repurchase.storage import create_scratch_dir


def topic_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the topic's hourly message count, bytes and peak rate, for sizing brokers and ingestion batches."""
    return topic_audit.compute_hourly_traffic(ShopCatalog(spark, data_dir).messages())


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges of lost messages."""
    return topic_audit.find_offset_gaps(ShopCatalog(spark, data_dir).messages())


def message_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lateness of out-of-order messages, for choosing streaming watermark delays."""
    return topic_audit.compute_lateness_bands(ShopCatalog(spark, data_dir).messages())


def reconcile_topic_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic with the stored table by day to detect missing, extra and duplicate rows."""
    catalog = ShopCatalog(spark, data_dir)
    return topic_audit.reconcile(catalog.messages(), catalog.transactions_by_month())


def merge_messages_into_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the whole topic into a copy of the stored table twice; the second merge is a no-op."""
    catalog = ShopCatalog(spark, data_dir)
    table_path = create_scratch_dir(spark, "merged")
    upkeep.copy_table(catalog.transactions(), table_path)
    incoming_df = materialize_transactions(catalog.messages())
    upkeep.merge_into_table(incoming_df, table_path)
    upkeep.merge_into_table(incoming_df, table_path)
    return upkeep.read_merged_table(spark, table_path)


def compact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored table, rewrite it partitioned by month and return per-partition statistics."""
    return upkeep.compact(
        ShopCatalog(spark, data_dir).transactions(),
        create_scratch_dir(spark, "compacted"),
    )


def profile_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null, placeholder and distinct counts and numeric statistics for each column of the stored table."""
    return table_audit.profile_columns(ShopCatalog(spark, data_dir).transactions())


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent customers, products and countries in the stored table."""
    return table_audit.find_heavy_hitters(ShopCatalog(spark, data_dir).transactions())
