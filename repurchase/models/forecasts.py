"""Forecasting models trained on point-in-time features and backtested against later outcomes."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repurchase import schemas
from repurchase.functions.metrics import has_multiple_values
from repurchase.mart.features import with_features
from repurchase.mart.history import HORIZON_DAYS, History
from repurchase.mart.ledger import compute_running_totals
from repurchase.models.learning import Forest
from repurchase.storage import materialize

log = logging.getLogger(__name__)

_UNKNOWN = -1


def predict_churn_risk(history: History, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Return each customer's churn probability as of `horizon` days ago, and whether they actually churned.

    Churn means no purchase within the horizon. The probability is null if the training period, one horizon
    earlier, contains only one class.
    """
    train_df, test_df = _split_train_test_periods(history, horizon, horizon)
    churned = F.col("returned_day").isNull()
    if train_df.agg(has_multiple_values(churned)).first()[0]:
        test_df = Forest.fit(train_df, _mart_features(), churned).predict(
            test_df, "churn_probability"
        )
    else:
        test_df = test_df.withColumn("churn_probability", F.lit(None).cast("double"))
    return test_df.select("customer_id", churned.alias("churned"), "churn_probability")


def forecast_spend(history: History, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Return each customer's spend forecast as of `horizon` days ago, and their actual spend since then.

    The target is log-transformed so that outliers such as wholesalers do not dominate. With less than two horizons
    of history at the cutoff, labels come from the second half of that history and are scaled to a full horizon.
    """
    history_days = (
        (history.ledger.agg(F.datediff(history.last_day, F.min("day"))).first()[0] or 0)
        + 1
        - horizon
    )
    label_days = min(horizon, max(1, history_days // 2))
    if label_days < horizon:
        log.warning(
            "The history is short, so spending is learned from %d days instead of %d.",
            label_days,
            horizon,
        )
    train_df, test_df = _split_train_test_periods(history, horizon, label_days)
    forest = Forest.fit(
        train_df,
        _spending_features(),
        F.log1p(F.col("later_spend") * (horizon / label_days)),
    )
    return forest.predict(test_df, "log_spend").select(
        "customer_id",
        F.col("later_spend").alias("actual_spend"),
        F.expm1("log_spend").alias("predicted_spend"),
    )


def forecast_next_gap(ledger: DataFrame) -> DataFrame:
    """Predict each customer's final gap between purchase days with a model trained on all other gaps.

    Features are the customer's running totals at the start of the gap. Only customers with at least three
    purchase days are scored.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("last_day")
    gaps = (
        with_features(compute_running_totals(ledger))
        .withColumns(
            {
                "previous_gap": F.datediff(
                    "last_day", F.lag("last_day").over(customer_window)
                ),
                "is_final": F.lead("next_day").over(customer_window).isNull(),
            }
        )
        .filter(F.col("next_day").isNotNull())
    )
    tenure = F.datediff("last_day", "first_day")
    prior_gap_count = F.col("purchase_days") - 1
    features = {
        "purchase_days": F.col("purchase_days"),
        "tenure": tenure,
        "previous_gap": F.col("previous_gap"),
        "mean_gap": F.try_divide(tenure, prior_gap_count),
        "root_mean_square_gap": F.sqrt(F.try_divide("squared_gaps", prior_gap_count)),
        "avg_order_value": F.col("avg_order_value"),
    }
    dataset = materialize(
        gaps.select(
            "customer_id",
            "is_final",
            F.col("last_day").alias("from_day"),
            F.datediff("next_day", "last_day").alias("actual_gap"),
            *(
                F.coalesce(feature, F.lit(_UNKNOWN)).alias(name)
                for name, feature in features.items()
            ),
        ),
        "gaps",
    )
    # Gaps are long-tailed. A square-root transform moves predictions towards the median, which minimises MAE.
    forest = Forest.fit(
        dataset.filter(~F.col("is_final")),
        [F.col(name) for name in features],
        F.sqrt("actual_gap"),
    )
    test_df = dataset.filter(F.col("is_final") & (prior_gap_count > 0))
    return forest.predict(test_df, "root").select(
        "customer_id",
        "from_day",
        "actual_gap",
        (F.col("root") ** 2).alias("predicted_gap"),
    )


def _split_train_test_periods(
    history: History, horizon: int, label_days: int
) -> tuple[DataFrame, DataFrame]:
    """Return a time-based (train, test) split in which all training labels are known when the test period starts."""
    train_df = history.hindsight(horizon + label_days, "first_day", horizon=label_days)
    return materialize(train_df, "training-period"), history.hindsight(
        horizon, "first_day", horizon=horizon
    )


def _mart_features() -> list[Column]:
    return list(map(F.col, schemas.MART.names[1:]))


def _spending_features() -> list[Column]:
    missed_cycles = F.coalesce(
        F.try_divide("recency", schemas.CYCLE_TARGET), F.lit(_UNKNOWN)
    )
    tenure_days = F.datediff("mart_day", "first_day") + 1
    return [
        *_mart_features(),
        missed_cycles,
        tenure_days,
        F.col("monetary") / tenure_days,
    ]
