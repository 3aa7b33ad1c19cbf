"""The daily pipeline and the CSV-to-marketing-status pipeline. A failed stage stops all downstream stages."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repurchase import schemas
from repurchase.ingest.publish import publish_files
from repurchase.marketing.scoring import with_marketing_status
from repurchase.mart.audit import validate_no_nulls
from repurchase.mart.store import rebuild_mart, serving_store
from repurchase.models.boosting import BoostingSettings
from repurchase.models.cycle import DEFAULT_SETTINGS, TrainingResult, retrain
from repurchase.models.trees import TreeModel
from repurchase.sources.tables import overwrite_table
from repurchase.sources.topic import FolderTopic
from repurchase.streaming.ingest import Ingestion
from repurchase.streaming.sinks import AppendTable

log = logging.getLogger(__name__)

RETRY_DELAY_SECONDS = 300

Result = TypeVar("Result")


@dataclass(frozen=True)
class Workspace:
    """The root directory on shared storage for all outputs of a pipeline run."""

    folder: str

    def path(self, name: str) -> str:
        """Return the path for `topic`, `transactions`, `checkpoint`, `mart`, `serving`, `model` or `scores`."""
        return f"{self.folder}/{name}"


def run_daily_pipeline(
    read_transactions: Callable[[], DataFrame],
    workspace: Workspace,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> TrainingResult | None:
    """Rebuild the mart and its serving table, then retrain. Each step replaces its output, so it is safe to retry."""

    def build_mart() -> DataFrame:
        transactions = read_transactions()
        serving = serving_store(transactions.sparkSession, workspace.path("serving"))
        return rebuild_mart(transactions, workspace.path("mart"), serving)

    mart = _run_with_retry(build_mart, retry_delay)
    return _run_with_retry(
        lambda: retrain(mart, workspace.path("model"), settings), retry_delay
    )


def run_pipeline_from_exports(
    spark: SparkSession,
    source_path: str,
    workspace: Workspace,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish and ingest the CSV files at `source_path`, build and validate the mart, retrain, and score all customers.

    Returns the saved scores. Predictions are null if there were too few customers to train on.
    The files may cover only a subset of customers, so the serving table is not updated.
    """
    topic = FolderTopic(workspace.path("topic"))
    publish_files(spark, source_path, topic)
    table = AppendTable(workspace.path("transactions"), schemas.TRANSACTION)
    Ingestion(table, workspace.path("checkpoint")).run(topic.read_stream(spark))
    mart = rebuild_mart(table.read(spark), workspace.path("mart"))
    validate_no_nulls(mart)
    if retrain(mart, workspace.path("model"), settings):
        prediction = TreeModel.load(spark, workspace.path("model")).prediction()
    else:
        prediction = F.lit(None).cast("double")
    customers = mart.select(
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        schemas.CYCLE_TARGET,
        prediction.alias("predicted_cycle"),
    )
    return overwrite_table(with_marketing_status(customers), workspace.path("scores"))


def _run_with_retry(step: Callable[[], Result], delay: float) -> Result:
    try:
        return step()
    except Exception:
        log.exception("A step failed and will be tried once more in %s seconds.", delay)
    time.sleep(delay)
    return step()
