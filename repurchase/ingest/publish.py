"""Publish each valid record in the CSV exports as a JSON message."""

import logging
import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from repurchase.ingest.messages import encode_payloads
from repurchase.sources import export
from repurchase.sources.topic import Topic

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishMetrics:
    """Line counts by outcome and elapsed time for a publish run."""

    sent: int
    failed: int
    skipped: int
    seconds: float

    @property
    def messages_per_second(self) -> float:
        return self.sent / self.seconds


def publish_files(
    spark: SparkSession, source_path: str, topic: Topic
) -> PublishMetrics:
    """Publish the CSV files at `source_path`."""
    return publish_lines(export.read_export_files(spark, source_path), topic)


def publish_lines(lines_df: DataFrame, topic: Topic) -> PublishMetrics:
    """Validate, count and publish export lines in one pass without a shuffle. Invalid records do not fail the job."""
    start_time = time.perf_counter()
    observation = Observation()
    records_df = export.parse_export_lines(lines_df).observe(
        observation,
        _count_by_verdict(export.VALID).alias("sent"),
        _count_by_verdict(*export.PARSE_ERRORS).alias("failed"),
        _count_by_verdict(export.SKIPPED).alias("skipped"),
    )
    topic.publish(encode_payloads(records_df.filter(F.col("verdict") == export.VALID)))
    metrics = PublishMetrics(
        **observation.get, seconds=time.perf_counter() - start_time
    )
    log.info(
        "Published %d messages in %.2f s (%.0f per second); %d lines failed, %d were skipped.",
        metrics.sent,
        metrics.seconds,
        metrics.messages_per_second,
        metrics.failed,
        metrics.skipped,
    )
    return metrics


def count_line_outcomes(lines_df: DataFrame) -> DataFrame:
    """Count the lines per file that publishing would skip, reject (by error type) and send."""
    return (
        export.parse_export_lines(lines_df)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("total_lines"),
            _count_by_verdict(export.SKIPPED).alias("skipped_lines"),
            *(
                _count_by_verdict(error_type).alias(error_type)
                for error_type in export.PARSE_ERRORS
            ),
            _count_by_verdict(export.VALID).alias("sent_messages"),
        )
    )


def _count_by_verdict(*verdicts: str) -> Column:
    return F.count_if(F.col("verdict").isin(*verdicts))
