"""Train, tune and promote the model that predicts a customer's average days between purchases.

The features leak the target because both come from the same purchases: with two purchases, the last interval equals
the average. Test metrics therefore overstate forecast accuracy. See `models.forecasts` for models without leakage.
"""

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, replace

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repurchase.errors import OutputValidationError
from repurchase.functions.customers import in_customer_sample
from repurchase.functions.metrics import mean_absolute_error, r_squared
from repurchase.models.boosting import BoostingSettings, fit_cycle_model
from repurchase.models.learning import TEST, TRAIN, in_split, with_split
from repurchase.models.trees import TreeModel
from repurchase.schemas import CYCLE_TARGET
from repurchase.sources.tables import small_table
from repurchase.storage import create_scratch_dir

log = logging.getLogger(__name__)

DEFAULT_SETTINGS = BoostingSettings()
MIN_RETRAINING_CUSTOMERS = 10
MIN_TUNING_CUSTOMERS = 50

_TUNING_REPORT_SCHEMA = (
    "max_depth int, trees int, customers bigint, validation_mae double, chosen boolean,"
    " test_mae double, baseline_mae double"
)


@dataclass(frozen=True, eq=False)
class TrainingResult:
    """The result of a training run. `customers` has the mart columns plus `split`, `actual` and `predicted`."""

    customers: DataFrame
    test_mae: float | None
    test_r2: float | None
    importances: dict[str, float]

    def report(self) -> DataFrame:
        """Return the scored customers with the test metrics added as constant columns."""
        metrics = {"test_mae": self.test_mae, "test_r2": self.test_r2}
        return self.customers.withColumns(
            {name: F.lit(value).cast("double") for name, value in metrics.items()}
        )


def filter_repeat_buyers(mart: DataFrame) -> DataFrame:
    """Keep customers who have a purchase cycle. For all others the target is an imputed zero."""
    return mart.filter(F.col(CYCLE_TARGET) > 0)


def train(
    mart: DataFrame, model_path: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> TrainingResult:
    """Fit on the train split, save the model, and evaluate the reloaded model on the test split."""
    spark = mart.sparkSession
    customers = with_split(mart)
    fit_result = fit_cycle_model(customers.filter(in_split(TRAIN)), settings)
    fit_result.model.save(spark, model_path)
    reloaded_model = TreeModel.load(spark, model_path)
    if reloaded_model != fit_result.model:
        raise OutputValidationError(
            f"The model read from {model_path} is not the one that was saved."
        )
    eval_columns = {
        "actual": F.col(CYCLE_TARGET),
        "predicted": reloaded_model.prediction(),
    }

    actual = F.col("actual")
    predicted = F.col("predicted")
    test_df = customers.filter(in_split(TEST)).withColumns(eval_columns)
    mae, r2 = test_df.agg(
        mean_absolute_error(actual, predicted), r_squared(actual, predicted)
    ).first()
    log.info("Saved the model to %s. Test MAE: %s days, R2: %s.", model_path, mae, r2)
    formatted_importances = [
        f"{name} {score:.3f}"
        for name, score in _rank_importances(fit_result.importances)
    ]
    log.info("Feature importances: %s.", ", ".join(formatted_importances))
    return TrainingResult(
        customers.withColumns(eval_columns), mae, r2, fit_result.importances
    )


def retrain(
    mart: DataFrame, model_path: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> TrainingResult | None:
    """Train on repeat buyers. If there are too few, leave the saved model unchanged and return None."""
    customers = filter_repeat_buyers(mart)
    if customers.count() < MIN_RETRAINING_CUSTOMERS:
        log.warning(
            "Fewer than %d repeat buyers; training is skipped.",
            MIN_RETRAINING_CUSTOMERS,
        )
        return None
    return train(customers, model_path, settings)


def build_importance_table(
    spark: SparkSession, importances: dict[str, float]
) -> DataFrame:
    """Return the features ranked by descending importance, breaking ties by name."""
    rows = [
        (name, score, rank)
        for rank, (name, score) in enumerate(_rank_importances(importances), start=1)
    ]
    return small_table(
        spark, rows, "feature string, importance double, importance_rank int"
    )


def tune_hyperparameters(
    mart: DataFrame,
    output_dir: str,
    depths: Sequence[int] = (3, 5, 7),
    sizes: Sequence[int] = (25, 50, 100),
) -> DataFrame:
    """Grid-search tree depth and tree count, and save the best `model` and `settings` under `output_dir`.

    A quarter of the train split is held out for validation. Boosting only appends trees, so one fit per depth can
    be truncated to every ensemble size. The fits run concurrently, and all candidates are evaluated in one pass.
    """
    spark = mart.sparkSession
    customers = with_split(filter_repeat_buyers(mart))
    customer_count = customers.count()
    if customer_count < MIN_TUNING_CUSTOMERS:
        return small_table(spark, [], _TUNING_REPORT_SCHEMA)
    train_df = customers.filter(in_split(TRAIN))
    is_validation = in_customer_sample(4, F.col("customer_id"), "validation")

    def fit(depth: int) -> TreeModel:
        settings = replace(DEFAULT_SETTINGS, max_depth=depth, trees=max(sizes))
        return fit_cycle_model(train_df.filter(~is_validation), settings).model

    with ThreadPoolExecutor(len(depths)) as pool:
        futures = {
            depth: pool.submit(inheritable_thread_target(spark)(fit), depth)
            for depth in depths
        }
    models = {
        (depth, size): futures[depth].result().first(size)
        for depth in sorted(depths)
        for size in sorted(sizes)
    }
    val_maes = dict(
        zip(
            models,
            _compute_maes(
                train_df.filter(is_validation),
                [m.prediction() for m in models.values()],
            ),
        )
    )
    best = min(val_maes, key=lambda params: val_maes[params] or 0.0)

    train_mean = F.lit(train_df.agg(F.avg(CYCLE_TARGET)).first()[0])
    test_maes = _compute_maes(
        customers.filter(in_split(TEST)), [models[best].prediction(), train_mean]
    )
    models[best].save(spark, f"{output_dir}/model")
    best_settings = replace(DEFAULT_SETTINGS, max_depth=best[0], trees=best[1])
    _create_single_row_df(spark, **asdict(best_settings)).write.mode("overwrite").json(
        f"{output_dir}/settings"
    )
    rows = [
        (
            *params,
            customer_count,
            mae,
            params == best,
            *(test_maes if params == best else (None, None)),
        )
        for params, mae in val_maes.items()
    ]
    return small_table(spark, rows, _TUNING_REPORT_SCHEMA)


def promote_if_better(
    mart: DataFrame,
    model_path: str,
    decisions_path: str,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame | None:
    """Retrain, and replace the model at `model_path` only if the candidate has a lower MAE on the same test split.

    Appends both MAEs and the decision to `decisions_path`. Returns the test customers with predictions from
    both models and from the one served afterwards, or None if training was skipped.
    """
    spark = mart.sparkSession
    current_model = TreeModel.load(spark, model_path)
    candidate_path = f"{create_scratch_dir(spark, 'candidate')}/model"
    if retrain(mart, candidate_path, settings) is None:
        return None
    candidate_model = TreeModel.load(spark, candidate_path)
    test_df = with_split(filter_repeat_buyers(mart)).filter(in_split(TEST))
    saved_mae, new_mae = _compute_maes(
        test_df, [current_model.prediction(), candidate_model.prediction()]
    )
    promoted = new_mae is not None and new_mae < saved_mae
    if promoted:
        candidate_model.save(spark, model_path)
    decision = _create_single_row_df(
        spark, saved_mae=saved_mae, new_mae=new_mae, promoted=promoted
    )
    decision.withColumn("decided_at", F.current_timestamp()).write.mode("append").json(
        decisions_path
    )
    log.info(
        "Test MAE is %s in service and %s retrained; promoted: %s.",
        saved_mae,
        new_mae,
        promoted,
    )
    return test_df.select(
        "customer_id",
        F.col(CYCLE_TARGET).alias("actual"),
        current_model.prediction().alias("saved_prediction"),
        candidate_model.prediction().alias("new_prediction"),
        F.lit(promoted).alias("promoted"),
        TreeModel.load(spark, model_path).prediction().alias("served_prediction"),
    )


def _compute_maes(
    customers: DataFrame, predictions: Sequence[Column]
) -> tuple[float | None, ...]:
    """Compute the mean absolute error of each prediction column in a single pass."""
    prediction_columns = {
        f"prediction_{i}": prediction for i, prediction in enumerate(predictions)
    }
    mae_exprs = [
        mean_absolute_error(F.col(CYCLE_TARGET), F.col(name))
        for name in prediction_columns
    ]
    return tuple(customers.withColumns(prediction_columns).agg(*mae_exprs).first())


def _rank_importances(importances: dict[str, float]) -> list[tuple[str, float]]:
    return sorted(importances.items(), key=lambda item: (-item[1], item[0]))


def _create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        *(F.lit(value).alias(name) for name, value in values.items())
    )
