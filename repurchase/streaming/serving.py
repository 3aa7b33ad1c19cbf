"""Serve a stream of prediction requests while marts and models are hot-swapped."""

import logging
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from repurchase import schemas, storage
from repurchase.errors import UnreadableInputError
from repurchase.marketing.answers import answer_requests
from repurchase.marketing.scoring import save_scores
from repurchase.models.cycle import promote_if_better
from repurchase.models.trees import TreeModel
from repurchase.sources.tables import open_table
from repurchase.streaming.repeats import deduplicate_stream
from repurchase.streaming.runner import BatchInfo, RunOptions, running
from repurchase.streaming.sinks import AppendTable

log = logging.getLogger(__name__)

_RESPONSE_SCHEMA = (
    "request_id bigint, customer_id bigint, outcome string, prediction_results struct<average_cycle_predicted: double,"
    " days_since_last_purchase: double, expected_remaining_days: double>, marketing_status string, message string,"
    " release int"
)


@dataclass(frozen=True)
class ReleaseRegistry:
    """Versioned releases stored under `folder`, each containing a model and its scores for one mart.

    Releases are immutable and become visible only once their scores are committed, so readers never see a partial
    release or a mismatched model and mart. Assumes a single writer.
    """

    spark: SparkSession
    folder: str

    def publish(self, mart: DataFrame, model: TreeModel) -> int:
        """Publish a new release and return its version."""
        version = (
            storage.find_latest_committed_version(self.spark, self.folder, "scores")
            or 0
        ) + 1
        model.save(self.spark, f"{self.folder}/{version}/model")
        save_scores(mart, model, f"{self.folder}/{version}/scores")
        log.info("Published release %d in %s.", version, self.folder)
        return version

    def refresh(self, mart: DataFrame) -> int:
        """Publish a release for a new mart, using a retrained model if it outperforms the current one."""
        model_path = f"{storage.create_scratch_dir(self.spark, 'refresh')}/model"
        self.model(self.newest()[0]).save(self.spark, model_path)
        promote_if_better(mart, model_path, f"{self.folder}/decisions")
        return self.publish(mart, TreeModel.load(self.spark, model_path))

    def model(self, version: int) -> TreeModel:
        """Load the model for the given release version."""
        return TreeModel.load(self.spark, f"{self.folder}/{version}/model")

    def newest(self) -> tuple[int, DataFrame]:
        """Return the version and scores of the latest committed release."""
        version = storage.find_latest_committed_version(
            self.spark, self.folder, "scores"
        )
        if version is None:
            raise UnreadableInputError(
                f"No release has been published in {self.folder}."
            )
        return version, open_table(self.spark, f"{self.folder}/{version}/scores")


@dataclass(frozen=True)
class LiveScoring:
    """Serves each request exactly once, using the latest release at the start of its micro-batch."""

    releases: ReleaseRegistry
    folder: str

    def serving(
        self, requests: DataFrame, options: RunOptions
    ) -> AbstractContextManager[StreamingQuery]:
        """Return a context manager that serves the request stream until it exits."""
        unique_requests = deduplicate_stream(requests.select(*schemas.REQUEST.names))
        return running(
            unique_requests, self._answer, f"{self.folder}/checkpoint", options
        )

    def answers(self) -> DataFrame:
        """Return all responses written so far, each tagged with the `release` that produced it."""
        return self._answer_table().read(self.releases.spark)

    def _answer(self, requests: DataFrame, batch: BatchInfo) -> None:
        # AQE is disabled for stateful streams. Write the batch and read it back so the join can split skewed keys.
        request_table = AppendTable(f"{self.folder}/accepted", schemas.REQUEST)
        request_table.append(requests, batch)
        version, scores = self.releases.newest()
        responses = answer_requests(
            request_table.read_batch(self.releases.spark, batch), scores
        )
        self._answer_table().append(
            responses.withColumn("release", F.lit(version)), batch
        )

    def _answer_table(self) -> AppendTable:
        return AppendTable(
            f"{self.folder}/answers", StructType.fromDDL(_RESPONSE_SCHEMA)
        )
