"""Prediction intervals for purchase cycles, using locally weighted split conformal prediction (Lei et al., 2018)."""

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repurchase.functions.customers import in_customer_sample
from repurchase.models.cycle import MIN_RETRAINING_CUSTOMERS, filter_repeat_buyers
from repurchase.models.learning import TRAIN, Forest, in_split, with_split
from repurchase.schemas import CYCLE_FEATURES, CYCLE_TARGET

log = logging.getLogger(__name__)

_PERCENTILE_ACCURACY = 100_000
_MIN_SPREAD_DAYS = 1.0
_PREDICTION_COLUMNS = ("predicted", "lower_days", "upper_days")


def compute_prediction_intervals(mart: DataFrame, coverage: float = 0.9) -> DataFrame:
    """Return each repeat buyer's predicted purchase cycle and a prediction interval with the given `coverage`.

    One forest predicts the cycle and a second predicts the absolute residuals of the first. A third of the train
    split is held out from both to calibrate the factor that scales predicted residuals into interval widths.
    """
    customers = with_split(filter_repeat_buyers(mart)).withColumnRenamed(
        CYCLE_TARGET, "actual"
    )
    train_df = customers.filter(in_split(TRAIN))
    is_calibration = in_customer_sample(3, F.col("customer_id"), "calibration")
    train_count, calibration_count = train_df.agg(
        F.count("*"), F.count_if(is_calibration)
    ).first()
    if train_count < MIN_RETRAINING_CUSTOMERS:
        null_columns = (
            F.lit(None).cast("double").alias(name) for name in _PREDICTION_COLUMNS
        )
        return customers.select("customer_id", "split", "actual", *null_columns)
    if 0 < calibration_count < train_count:
        fit_df = train_df.filter(~is_calibration)
        calibration_df = train_df.filter(is_calibration)
    else:
        log.warning(
            "No train customer can be set aside for calibration, so the ranges may be too narrow."
        )
        fit_df = train_df
        calibration_df = train_df
        calibration_count = train_count

    features = [F.col(name) for name in CYCLE_FEATURES]
    residual = F.abs(F.col("actual") - F.col("predicted"))
    cycle_forest = Forest.fit(fit_df, features, F.col("actual"), min_leaf_rows=3)
    residual_forest = Forest.fit(
        cycle_forest.predict(fit_df, "predicted"), features, residual
    )

    def predict(df: DataFrame) -> DataFrame:
        return residual_forest.predict(
            cycle_forest.predict(df, "predicted"), "usual_miss"
        )

    spread = F.col("usual_miss") + _MIN_SPREAD_DAYS
    quantile = min(
        1.0, math.ceil((calibration_count + 1) * coverage) / calibration_count
    )
    factor = (
        predict(calibration_df)
        .agg(F.percentile_approx(residual / spread, quantile, _PERCENTILE_ACCURACY))
        .first()[0]
    )
    return predict(customers).select(
        "customer_id",
        "split",
        "actual",
        "predicted",
        F.greatest(F.col("predicted") - factor * spread, F.lit(0.0)).alias(
            "lower_days"
        ),
        (F.col("predicted") + factor * spread).alias("upper_days"),
    )
