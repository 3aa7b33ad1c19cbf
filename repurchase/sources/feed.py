"""Streaming sources backed by Parquet directories, and helpers that replay stored logs through them."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from repurchase import storage
from repurchase.errors import UnreadableInputError
from repurchase.functions.times import hour_start, time_literal
from repurchase.session import choose_partition_count

MAX_BATCH_ROWS = 500_000

_MIN_ROWS_PER_FILE = 7_000
_MAX_ROWS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class FileFeed:
    """A directory that producers append to and streams read, oldest file first.

    Spark limits a micro-batch by files, not rows, so file size is capped to keep `files_per_batch` files within
    `max_batch_rows`. A file that is deleted before it is read fails the stream, unless `files_expire` is set.
    """

    folder: str
    schema: StructType
    files_per_batch: int = 8
    max_batch_rows: int = MAX_BATCH_ROWS
    files_expire: bool = False

    def __post_init__(self) -> None:
        if not 1 <= self.files_per_batch <= self.max_batch_rows:
            raise ValueError("files_per_batch must lie between 1 and max_batch_rows.")

    def append(self, df: DataFrame) -> None:
        """Append rows as new Parquet files."""
        writer = df.select(*self.schema.names).write.mode("append")
        writer.option(
            "maxRecordsPerFile", self.max_batch_rows // self.files_per_batch
        ).parquet(self.folder)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows appended so far as a batch DataFrame."""
        return spark.read.schema(self.schema).parquet(self._existing_folder(spark))

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read the feed as a stream, starting from the oldest file."""
        reader = spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch,
            ignoreMissingFiles=self.files_expire,
        )
        return reader.schema(self.schema).parquet(self._existing_folder(spark))

    def _existing_folder(self, spark: SparkSession) -> str:
        if not storage.exists(spark, self.folder):
            raise UnreadableInputError(
                f"There is no folder {self.folder} to read from."
            )
        return self.folder


def replay(
    log_df: DataFrame, min_batches: int = 1, max_batch_rows: int = MAX_BATCH_ROWS
) -> DataFrame:
    """Replay a stored log as a stream of at least `min_batches` micro-batches, for order-independent jobs.

    There is no sort or shuffle, so rows that are stored together stay together.
    """
    spark = log_df.sparkSession
    batch_rows = min(max_batch_rows, math.ceil(max(log_df.count(), 1) / min_batches))
    files_per_batch = choose_partition_count(
        spark, batch_rows, _MIN_ROWS_PER_FILE, _MAX_ROWS_PER_FILE
    )
    rounded_batch_rows = min(
        max_batch_rows, files_per_batch * math.ceil(batch_rows / files_per_batch)
    )
    feed = FileFeed(
        storage.create_scratch_dir(spark, "replay"),
        log_df.schema,
        files_per_batch,
        rounded_batch_rows,
    )
    feed.append(log_df)
    return feed.read_stream(spark)


def replay_in_order(
    log_df: DataFrame, time_column: str, min_batches: int, batch_rows: int
) -> Iterator[DataFrame]:
    """Replay a log in whole-hour batches ordered by the non-null `time_column`, yielding the same stream after each.

    Run the stream until it has caught up at each step. Batches are then limited to about `batch_rows` rows and
    depend only on the log, not on cluster size or file modification times.
    """
    spark = log_df.sparkSession
    arrival_time = F.col(time_column)
    hours = sorted(
        log_df.groupBy(hour_start(arrival_time).cast("string")).count().collect()
    )
    *row_offsets, total = accumulate((row_count for _, row_count in hours), initial=0)
    step = min(batch_rows, math.ceil(total / min_batches))
    batch_starts = {
        offset // step: hour
        for offset, (hour, _) in reversed(list(zip(row_offsets, hours, strict=True)))
    }
    replay_dir = storage.create_scratch_dir(spark, "replay")
    for start, end in pairwise([*sorted(batch_starts.values()), None]):
        batch_df = log_df.filter(arrival_time >= time_literal(start))
        (
            batch_df.filter(arrival_time < time_literal(end)) if end else batch_df
        ).write.mode("append").parquet(replay_dir)
        yield spark.readStream.schema(log_df.schema).parquet(replay_dir)
