"""CLI commands for streaming jobs. Each stops once caught up, or at its time limit when --follow is set."""

from pyspark.sql import SparkSession

from repurchase import schemas
from repurchase.cli.locations import (
    Destination,
    Name,
    open_mart,
    open_topic,
    open_transactions,
    transaction_sink,
)
from repurchase.cli.output import write_or_show
from repurchase.errors import SettingsError
from repurchase.mart.incremental import IncrementalMart
from repurchase.models.trees import TreeModel
from repurchase.sources.feed import FileFeed
from repurchase.sources.tables import overwrite_table
from repurchase.sources.topic import INGESTION_GROUP
from repurchase.streaming.conversions import RequestConversions
from repurchase.streaming.customers import (
    ReactivationTracker,
    InactivityAlerts,
    StreamingMart,
)
from repurchase.streaming.ingest import (
    BATCH_METRICS,
    QUARANTINE,
    Ingestion,
    ingest_clean_lines,
    ingest_into_mart,
)
from repurchase.streaming.runner import RunOptions, await_termination
from repurchase.streaming.sales import HourlyRevenue, TopProducts
from repurchase.streaming.serving import LiveScoring, ReleaseRegistry
from repurchase.streaming.sessions import ShoppingSessions
from repurchase.streaming.sinks import AppendTable

ONE_HOUR_RUN_OPTIONS = RunOptions(time_limit=3600, batch_seconds=10)

_VIEWS = {
    "mart": StreamingMart,
    "hourly-revenue": HourlyRevenue,
    "top-products": TopProducts,
    "sessions": ShoppingSessions,
    "inactivity": InactivityAlerts,
}


def ingest(
    spark: SparkSession,
    topic: str,
    transactions: str,
    checkpoint: str,
    *,
    quarantine: str | None = None,
    metrics: str | None = None,
    preview: bool = False,
    options: RunOptions = ONE_HOUR_RUN_OPTIONS,
) -> None:
    """Parse the topic's messages and append them to the transaction table.

    Invalid messages are written to the --quarantine directory and batch metrics to --metrics, if given.
    --preview prints the first rows of each micro-batch.
    """
    ingestion = Ingestion(
        transaction_sink(spark, transactions),
        checkpoint,
        quarantine=AppendTable(quarantine, QUARANTINE) if quarantine else None,
        metrics=AppendTable(metrics, BATCH_METRICS) if metrics else None,
        preview=preview,
    )
    ingestion.run(open_topic(spark, topic, INGESTION_GROUP).read_stream(spark), options)


def ingest_clean(
    spark: SparkSession,
    topic: str,
    lines: str,
    checkpoint: str,
    *,
    options: RunOptions = ONE_HOUR_RUN_OPTIONS,
) -> None:
    """Cleanse and deduplicate incoming messages, and append them to a Parquet table."""
    messages = open_topic(spark, topic).read_stream(spark)
    ingest_clean_lines(
        messages, AppendTable(lines, schemas.CLEAN_LINE), checkpoint, options
    )


def ingest_mart(
    spark: SparkSession,
    topic: str,
    state_folder: str,
    destination: Destination,
    *,
    options: RunOptions = ONE_HOUR_RUN_OPTIONS,
) -> None:
    """Apply the topic's messages to a mart initialized by update-mart, and save the result.

    Every micro-batch adds a version with its own directories, so use --follow only with a large --batch-seconds.
    """
    mart = IncrementalMart(spark, state_folder)
    ingest_into_mart(open_topic(spark, topic).read_stream(spark), mart, options)
    overwrite_table(mart.current().select(*schemas.MART.names), destination)


def live(
    spark: SparkSession,
    view: Name,
    topic: str,
    state_folder: str,
    *,
    output: Destination | None = None,
    options: RunOptions = ONE_HOUR_RUN_OPTIONS,
) -> None:
    """Maintain a streaming view: mart, hourly-revenue, top-products, sessions or inactivity."""
    if view not in _VIEWS:
        raise SettingsError(
            f"There is no view {view}. Choose from: {', '.join(_VIEWS)}."
        )
    messages = open_topic(spark, topic).read_stream(spark)
    write_or_show(
        _VIEWS[view](spark, state_folder).run(messages, options=options), output
    )


def comebacks(
    spark: SparkSession,
    topic: str,
    transactions: str,
    model: str,
    state_folder: str,
    *,
    output: Destination | None = None,
    options: RunOptions = ONE_HOUR_RUN_OPTIONS,
) -> None:
    """Detect reactivations: new purchases by customers who were overdue at the first run."""
    tracker = ReactivationTracker(spark, state_folder)
    tracker.watch(open_transactions(spark, transactions), TreeModel.load(spark, model))
    write_or_show(
        tracker.run(open_topic(spark, topic).read_stream(spark), options=options),
        output,
    )


def conversions(
    spark: SparkSession,
    topic: str,
    requests_folder: str,
    state_folder: str,
    *,
    output: Destination | None = None,
    options: RunOptions = ONE_HOUR_RUN_OPTIONS,
) -> None:
    """Track which prediction requests are followed by a purchase within three days."""
    requests = FileFeed(requests_folder, schemas.REQUEST).read_stream(spark)
    messages = open_topic(spark, topic).read_stream(spark)
    view = RequestConversions(spark, state_folder)
    write_or_show(view.run(requests, messages, options=options), output)


def release(spark: SparkSession, mart: str, model: str, releases_folder: str) -> None:
    """Publish a mart and a model as one release. A running answer-stream picks it up in its next micro-batch."""
    ReleaseRegistry(spark, releases_folder).publish(
        open_mart(spark, mart), TreeModel.load(spark, model)
    )


def answer_stream(
    spark: SparkSession,
    requests_folder: str,
    releases_folder: str,
    state_folder: str,
    *,
    options: RunOptions = ONE_HOUR_RUN_OPTIONS,
) -> None:
    """Score incoming prediction requests with the latest release and write responses to STATE_FOLDER/answers."""
    requests = FileFeed(requests_folder, schemas.REQUEST).read_stream(spark)
    with LiveScoring(ReleaseRegistry(spark, releases_folder), state_folder).serving(
        requests, options
    ) as query:
        await_termination(query, options.time_limit)


COMMANDS = (
    ingest,
    ingest_clean,
    ingest_mart,
    live,
    comebacks,
    conversions,
    release,
    answer_stream,
)
