"""Helpers for starting and stopping streaming queries."""

import logging
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from repurchase.session import is_local_mode, session_settings

log = logging.getLogger(__name__)

# Store state off-heap in RocksDB, with changelog checkpointing so each batch uploads only its changes.
# No-data micro-batches are disabled because none of these jobs emit output without new input.
_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# A query copies the session config on startup, so queries must not start concurrently.
_QUERY_START_LOCK = threading.Lock()

_GRACE_SECONDS = 600
_POLL_SECONDS = 0.02


@dataclass(frozen=True)
class BatchInfo:
    """Micro-batch identifier. `stream` is the checkpoint's query ID, so the identifier is stable across replays."""

    stream: str
    number: int


@dataclass(frozen=True)
class RunOptions:
    """Options for running a streaming query. By default, it processes all available data and stops.

    `after_batch` is called after a batch is written but before it is committed to the checkpoint.
    """

    follow: bool = field(
        default=False,
        metadata={"help": "wait for more input instead of stopping when caught up"},
    )
    time_limit: float | None = field(
        default=None, metadata={"help": "seconds after which no new batch begins"}
    )
    batch_seconds: int = field(
        default=0,
        metadata={"help": "least seconds from batch to batch while following"},
    )
    state_partitions: int | None = field(
        default=None, metadata={"help": "tasks with state; the first run fixes them"}
    )
    after_batch: Callable[[BatchInfo], None] | None = None


DEFAULT_RUN_OPTIONS = RunOptions()

BatchHandler = Callable[[DataFrame, BatchInfo], None]


@contextmanager
def running(
    rows: DataFrame, store: BatchHandler, checkpoint: str, options: RunOptions
) -> Iterator[StreamingQuery]:
    """Pass each batch's new or updated rows to `store` until the context exits. `store` must be idempotent."""
    spark = rows.sparkSession
    sc = spark.sparkContext

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = BatchInfo(sc.getLocalProperty("sql.streaming.queryId"), batch_id)
        store(batch_df, batch)
        if options.after_batch:
            options.after_batch(batch)

    writer = (
        rows.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(process_batch)
    )
    trigger = (
        {"processingTime": f"{options.batch_seconds} seconds"}
        if options.follow
        else {"availableNow": True}
    )
    with _QUERY_START_LOCK:
        partition_settings = {
            "spark.sql.shuffle.partitions": str(
                options.state_partitions or _default_partitions(spark)
            )
        }
        with session_settings(spark, _STREAM_SETTINGS | partition_settings):
            query = writer.trigger(**trigger).start()
    try:
        yield query
    finally:
        query.stop()
        if progress := query.lastProgress:
            log.info(
                "Stream stopped after batch %d at %s.",
                progress.batchId,
                [s.endOffset for s in progress.sources],
            )


def run_stream(
    rows: DataFrame,
    store: BatchHandler,
    checkpoint: str,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> None:
    """Run a streaming query until it terminates or reaches its time limit. Raise if a batch fails."""
    with running(rows, store, checkpoint, options) as query:
        await_termination(query, options.time_limit)


def await_termination(query: StreamingQuery, time_limit: float | None) -> None:
    """Wait for the query to terminate or time out. An in-flight batch gets a grace period to avoid a replay."""
    query.awaitTermination(time_limit)
    last_timestamp = _last_progress_timestamp(query)
    deadline = time.monotonic() + _GRACE_SECONDS
    while (
        query.status["isTriggerActive"]
        and _last_progress_timestamp(query) == last_timestamp
        and time.monotonic() < deadline
    ):
        query.awaitTermination(_POLL_SECONDS)
    if error := query.exception():
        raise error


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch for reuse until the context exits. Lost blocks are recomputed from the source."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _last_progress_timestamp(query: StreamingQuery) -> str | None:
    progress = query.lastProgress
    return progress.timestamp if progress else None


def _default_partitions(spark: SparkSession) -> int:
    """Return the default number of state partitions.

    Each partition adds overhead to every batch, so local mode uses at most one per core. A cluster may scale out
    later, so it uses at least one per core.
    """
    num_cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(num_cores, shuffle_partitions)
        if is_local_mode(spark)
        else max(num_cores, shuffle_partitions)
    )
