"""Live views: incrementally maintained tables that match a batch computation over all data received."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from repurchase.functions.times import time_literal
from repurchase.operators.joins import lookup_join
from repurchase.streaming.runner import DEFAULT_RUN_OPTIONS, RunOptions, run_stream
from repurchase.streaming.sinks import EventLog, KeyedTable


class LiveView(ABC):
    """Base class for live views. The checkpoint and tables share one `folder` because they are only valid together."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def run(
        self, *streams: DataFrame, options: RunOptions = DEFAULT_RUN_OPTIONS
    ) -> DataFrame:
        """Process the streams, resuming from the checkpoint, and return the updated view."""
        checkpoint = f"{self.folder}/checkpoint"
        run_stream(
            self.changes(*streams),
            lambda batch_df, batch: self.apply(batch_df, batch.number),
            checkpoint,
            options,
        )
        return self.read()

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame that emits new or updated rows in each micro-batch."""

    @abstractmethod
    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Apply batch `batch_id` to the view's tables, evaluating `changes` exactly once."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the view as of the last written batch."""

    def table(self, name: str, schema: StructType | str, *key_cols: str) -> KeyedTable:
        """Return a keyed table stored under the view's directory."""
        parsed_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        return KeyedTable(self.spark, f"{self.folder}/{name}", parsed_schema, key_cols)

    def log(self, name: str, schema: str, time_col: str) -> EventLog:
        """Return an event log stored under the view's directory."""
        return EventLog(
            self.spark, f"{self.folder}/{name}", StructType.fromDDL(schema), time_col
        )


def get_affected_rows(
    start_times: DataFrame, read_since: Callable[[Column], DataFrame], time_col: str
) -> DataFrame:
    """For each customer in `start_times`, return the rows whose `time_col` is at or after their earliest `since`.

    `read_since` receives the global minimum as a literal, so its scan can skip older files.
    """
    min_time = time_literal(start_times.agg(F.min("since").cast("string")).first()[0])
    customer_cutoffs = start_times.groupBy("customer_id").agg(
        F.min("since").alias("since")
    )
    df = read_since(min_time)
    return (
        lookup_join(df, customer_cutoffs, ["customer_id"])
        .filter(F.col(time_col) >= F.col("since"))
        .select(*df.columns)
    )
