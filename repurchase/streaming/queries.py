"""Streaming jobs that replay the archived topic from the shop's data directory."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repurchase import schemas
from repurchase.functions.times import time_literal
from repurchase.ingest.messages import materialize_transactions
from repurchase.mart.features import build_customer_mart
from repurchase.models.trees import TreeModel
from repurchase.sources.database import SETTINGS_PREFIX, Database, read_transactions
from repurchase.sources.feed import FileFeed, replay, replay_in_order
from repurchase.sources.tables import ShopCatalog
from repurchase.storage import create_scratch_dir
from repurchase.streaming.conversions import RequestConversions
from repurchase.streaming.customers import (
    ReactivationTracker,
    InactivityAlerts,
    StreamingMart,
)
from repurchase.streaming.runner import BatchInfo, RunOptions
from repurchase.streaming.sales import HourlyRevenue, TopProducts
from repurchase.streaming.serving import LiveScoring, ReleaseRegistry
from repurchase.streaming.sessions import ShoppingSessions

# Rows per core per micro-batch when a view catches up on an archive. The backlog always spans multiple batches.
_CATCH_UP_ROWS_PER_CORE = 250_000
_MIN_BATCHES = 2

# Batch boundaries determine which late rows are dropped, so batching for watermarked views depends only on the data.
_ORDERED_BATCH_ROWS = 50_000_000
_MIN_ORDERED_BATCHES = 4


class SimulatedFailure(Exception):
    """Raised to fail a stream at the worst-case point and test its recovery."""


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by hour and country, accepting messages up to one day late."""
    view = HourlyRevenue(spark, create_scratch_dir(spark, "hourly-revenue"))
    messages = ShopCatalog(spark, data_dir).messages()
    for message_stream in replay_in_order(
        messages, "received_at", _MIN_ORDERED_BATCHES, _ORDERED_BATCH_ROWS
    ):
        view.run(message_stream)
    return view.read()


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products in each sliding seven-day window."""
    return TopProducts(spark, create_scratch_dir(spark, "top-products")).run(
        _replay_backlog(spark, data_dir)
    )


def stream_customer_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer mart incrementally, using only the message stream."""
    return StreamingMart(spark, create_scratch_dir(spark, "live-mart")).run(
        _replay_backlog(spark, data_dir)
    )


def stream_shopping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's purchases with a 30-minute inactivity gap."""
    return ShoppingSessions(spark, create_scratch_dir(spark, "sessions")).run(
        _replay_backlog(spark, data_dir)
    )


def stream_inactivity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open an alert for each customer inactive for over 30 days, and close it on their next purchase."""
    return InactivityAlerts(spark, create_scratch_dir(spark, "alerts")).run(
        _replay_backlog(spark, data_dir)
    )


def stream_overdue_comebacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overdue customers who have purchased again, so marketing can stop targeting them."""
    catalog = ShopCatalog(spark, data_dir)
    view = ReactivationTracker(spark, create_scratch_dir(spark, "comebacks"))
    view.watch(catalog.transactions(), TreeModel.load(spark, catalog.model_path))
    return view.run(_replay_backlog(spark, data_dir))


def stream_request_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the prediction requests that were followed by a purchase within three days."""
    requests = replay(
        ShopCatalog(spark, data_dir).requests(),
        _MIN_BATCHES,
        _get_catch_up_batch_size(spark),
    )
    view = RequestConversions(spark, create_scratch_dir(spark, "conversions"))
    return view.run(requests, _replay_backlog(spark, data_dir))


def stream_scoring_with_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve requests from a single streaming query, publishing a new mart and model halfway through.

    Release 1 scores the stored transactions with the saved model. Release 2 adds the messages received by the
    midpoint and uses a model retrained on that mart if it performs better. Each response records its release.
    """
    catalog = ShopCatalog(spark, data_dir)
    scratch_dir = create_scratch_dir(spark, "live-scoring")
    transactions = catalog.transactions()
    requests = catalog.requests()
    median_time = time_literal(
        requests.agg(F.percentile_approx("requested_at", 0.5).cast("string")).first()[0]
    )
    is_after_median = (F.col("requested_at") > median_time).eqNullSafe(True)

    model = TreeModel.load(spark, catalog.model_path)
    scoring = LiveScoring(
        ReleaseRegistry(spark, f"{scratch_dir}/releases"), scratch_dir
    )
    scoring.releases.publish(build_customer_mart(transactions), model)
    num_cores = spark.sparkContext.defaultParallelism
    request_feed = FileFeed(
        f"{scratch_dir}/requests",
        schemas.REQUEST,
        num_cores,
        _get_catch_up_batch_size(spark),
    )
    request_feed.append(requests.filter(~is_after_median))
    with scoring.serving(
        request_feed.read_stream(spark), RunOptions(follow=True)
    ) as query:
        query.processAllAvailable()
        new_transactions = materialize_transactions(
            catalog.messages().filter(F.col("received_at") <= median_time)
        )
        scoring.releases.refresh(
            build_customer_mart(transactions.union(new_transactions))
        )
        request_feed.append(requests.filter(is_after_median))
        query.processAllAvailable()
    return scoring.answers()


def _replay_topic(
    spark: SparkSession, data_dir: str, min_batches: int = 1
) -> DataFrame:
    return replay(ShopCatalog(spark, data_dir).messages(), min_batches)


def _replay_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay(
        ShopCatalog(spark, data_dir).messages(),
        _MIN_BATCHES,
        _get_catch_up_batch_size(spark),
    )


def _get_catch_up_batch_size(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism * _CATCH_UP_ROWS_PER_CORE
