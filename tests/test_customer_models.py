"""Tests for customer grades, segments, lookalikes and forecasts, with predictions evaluated on held-out data."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd

from repurchase.analytics.sql import PURCHASE_DAYS
from repurchase.mart.sql import CUSTOMER_MART, DATED_LINES
from repurchase.models import queries
from repurchase.models.learning import Forest
from repurchase.schemas import BEHAVIOUR_FEATURES, MART
from tests import shops
from tests.support import (
    roc_auc,
    assert_same_rows,
    as_pandas,
    make_line,
    mean_absolute_error,
    sql_to_pandas,
)

LATEST_LABELS = r"""
SELECT try_cast(regexp_extract(customer_id, '^ *([0-9]{1,18})(\.0)? *$', 1) AS BIGINT) AS customer_id,
       last(is_vip ORDER BY graded_at NULLS FIRST, grade_id) AS label
FROM customer_grades WHERE is_vip IN (0, 1) GROUP BY 1"""

LABELLED_MART = f"FROM ({CUSTOMER_MART}) LEFT JOIN ({LATEST_LABELS}) USING (customer_id) ORDER BY customer_id"

HOLDOUT_SPEND = f"""
SELECT customer_id, coalesce(sum(total_amount) FILTER (age < 90), 0) AS spend FROM ({DATED_LINES})
GROUP BY 1 HAVING max(age) >= 90 ORDER BY 1"""

LAST_PURCHASE_INTERVALS = f"""
SELECT customer_id, max(day) AS last_day, last(gap ORDER BY day) AS gap, count(*) AS days FROM ({PURCHASE_DAYS})
GROUP BY 1 ORDER BY 1"""


def sort_by_customer(result) -> pd.DataFrame:
    return as_pandas(result).sort_values("customer_id", ignore_index=True)


def log_standardise(values: pd.DataFrame) -> np.ndarray:
    log_values = np.log1p(values.astype(float))
    return ((log_values - log_values.mean()) / log_values.std()).to_numpy()


def test_vip_grades(spark, large_shop):
    grades = sort_by_customer(queries.grade_vip_customers(spark, large_shop))
    mart = sql_to_pandas(LABELLED_MART, large_shop)
    assert grades.customer_id.equals(mart.customer_id) and grades.is_vip.equals(
        mart.label
    )
    assert (
        grades.is_vip.isna() == (grades.split == "unlabelled")
    ).all() and grades.probability_pct.between(50, 100).all()
    test_set = grades[grades.split == "test"]
    vip_probability_pct = test_set.probability_pct.where(
        test_set.grade == "VIP", 100 - test_set.probability_pct
    )
    assert roc_auc(test_set.is_vip == 1, vip_probability_pct) >= 0.75


def test_vip_lookalikes(spark, large_shop):
    lookalikes = as_pandas(queries.approx_vip_lookalikes(spark, large_shop))
    mart = sql_to_pandas(LABELLED_MART, large_shop)
    features = log_standardise(mart[list(BEHAVIOUR_FEATURES)])
    index_by_id = pd.Series(mart.index, mart.customer_id)
    is_vip = (mart.label == 1).to_numpy()
    assert (
        sorted(lookalikes.vip_id) == sorted([*mart.customer_id[is_vip]] * 5)
        and not is_vip[index_by_id[lookalikes.customer_id]].any()
    )
    differences = (
        features[index_by_id[lookalikes.vip_id]]
        - features[index_by_id[lookalikes.customer_id]]
    )
    assert np.allclose(lookalikes.distance, np.linalg.norm(differences, axis=1))
    non_vip_features = features[~is_vip]
    fifth_nearest_distance = {
        vip: np.partition(
            np.linalg.norm(non_vip_features - features[index_by_id[vip]], axis=1), 4
        )[4]
        for vip in set(lookalikes.vip_id)
    }
    assert (
        lookalikes.distance
        <= 1.05 * lookalikes.vip_id.map(fifth_nearest_distance) + 1e-9
    ).all()


def test_customer_segments(spark, large_shop):
    segments = sort_by_customer(queries.cluster_customers(spark, large_shop))
    mart = sql_to_pandas(LABELLED_MART, large_shop)
    features = log_standardise(mart[["recency", "frequency", "monetary"]])
    assert np.allclose(
        segments[["z_recency", "z_frequency", "z_monetary"]], features
    ) and set(segments.segment) == set(range(5))
    centroids = np.array(
        [features[segments.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assert np.allclose(segments.distance, distances[segments.index, segments.segment])
    assert (distances.argmin(axis=1) == segments.segment).mean() >= 0.97
    assert (segments.distance**2).sum() <= 0.35 * (features**2).sum()


def test_cycle_prediction_intervals_have_90_percent_coverage(spark, large_shop):
    intervals = as_pandas(queries.cycle_prediction_ranges(spark, large_shop))
    assert (intervals.lower_days >= 0).all() and intervals.predicted.between(
        intervals.lower_days, intervals.upper_days
    ).all()
    test_set = intervals[intervals.split == "test"]
    assert abs(
        test_set.actual.between(test_set.lower_days, test_set.upper_days).mean() - 0.9
    ) <= 1.5 / math.sqrt(len(test_set))
    assert (test_set.upper_days - test_set.lower_days).mean() <= 0.8 * np.ptp(
        intervals.actual.quantile([0.05, 0.95])
    )


def test_churn_risk(spark, large_shop):
    predictions = sort_by_customer(queries.churn_risk_model(spark, large_shop))
    holdout = sql_to_pandas(HOLDOUT_SPEND, large_shop)
    assert predictions.customer_id.equals(
        holdout.customer_id
    ) and predictions.churned.equals(holdout.spend == 0)
    assert predictions.churn_probability.between(0, 1).all()
    assert roc_auc(predictions.churned, predictions.churn_probability) >= 0.8


def test_spend_forecast(spark, large_shop):
    forecast = sort_by_customer(queries.customer_spend_forecast(spark, large_shop))
    holdout = sql_to_pandas(HOLDOUT_SPEND, large_shop)
    assert (
        np.allclose(forecast.actual_spend, holdout.spend)
        and (forecast.predicted_spend >= 0).all()
    )
    actual = np.log1p(forecast.actual_spend)
    predicted = np.log1p(forecast.predicted_spend)
    assert math.sqrt(((actual - predicted) ** 2).mean()) <= 0.85 * actual.std(ddof=0)


def test_next_gap_forecast(spark, large_shop):
    forecast = sort_by_customer(queries.next_purchase_gap_model(spark, large_shop))
    last_gaps = sql_to_pandas(
        f"SELECT *, last_day - gap AS from_day FROM ({LAST_PURCHASE_INTERVALS}) WHERE days > 2 ORDER BY 1",
        large_shop,
    )
    assert forecast.actual_gap.equals(last_gaps.gap) and forecast.from_day.equals(
        last_gaps.from_day
    )
    mean_gap = sql_to_pandas(
        f"FROM ({PURCHASE_DAYS}) WHERE next_gap IS NOT NULL", large_shop
    ).gap.mean()
    assert (forecast.predicted_gap >= 0).all()
    assert mean_absolute_error(
        forecast.actual_gap, forecast.predicted_gap
    ) <= 0.85 * mean_absolute_error(forecast.actual_gap, mean_gap)


def test_post_cutoff_data_does_not_leak_into_forecasts(spark, awkward_shop, tmp_path):
    modified_shop = shops.make_edge_case_shop()
    holdout_time = (
        shops.SHOP_OPENING_DATE + timedelta(shops.STORED_DAYS - 40)
    ).isoformat()
    modified_shop.transactions += [
        make_line(str(customer), "1", holdout_time, quantity=500)
        for customer in range(1000, 1040, 2)
    ]
    data_dirs = awkward_shop, modified_shop.save(tmp_path)
    assert_same_rows(
        *(
            queries.churn_risk_model(spark, data_dir).drop("churned")
            for data_dir in data_dirs
        )
    )
    assert_same_rows(
        *(
            queries.customer_spend_forecast(spark, data_dir).drop("actual_spend")
            for data_dir in data_dirs
        )
    )


def test_final_purchase_does_not_leak_into_gap_forecast(spark, tmp_path_factory):
    def predict_gaps(final_gap: int):
        purchase_days = {
            customer: [0, customer, 2 * customer, 2 * customer + final_gap]
            for customer in range(1, 60)
        }
        purchases = [
            (customer, shops.SHOP_OPENING_DATE + timedelta(day))
            for customer in purchase_days
            for day in purchase_days[customer]
        ]
        shop = shops.from_lines(
            [
                make_line(str(customer), str(time), time.isoformat())
                for customer, time in purchases
            ]
        )
        return queries.next_purchase_gap_model(
            spark, shop.save(tmp_path_factory.mktemp("gaps"))
        ).drop("actual_gap")

    assert_same_rows(predict_gaps(1), predict_gaps(300))


def test_training_handles_infinite_spend(spark, tmp_path):
    shop = shops.make_edge_case_shop()
    shop.transactions.append(make_line("1000", quantity=9, price=1e308))
    data_dir = shop.save(tmp_path)
    assert np.isfinite(
        as_pandas(queries.cluster_customers(spark, data_dir)).distance
    ).all()
    assert np.isfinite(
        as_pandas(queries.customer_spend_forecast(spark, data_dir)).predicted_spend
    ).all()


def test_churn_model_uses_only_mart_features(spark, awkward_shop, monkeypatch):
    original_fit = Forest.fit

    def fit_on_mart_columns(df, features, label):
        return original_fit(df.select(*MART.names, "returned_day"), features, label)

    monkeypatch.setattr(Forest, "fit", fit_on_mart_columns)
    assert (
        as_pandas(queries.churn_risk_model(spark, awkward_shop))
        .churn_probability.notna()
        .all()
    )


def test_spend_forecast_handles_short_history(spark, tmp_path, caplog):
    times = [
        (shops.SHOP_OPENING_DATE + timedelta(day)).isoformat()
        for day in range(0, 150, 5)
    ]
    shop = shops.from_lines(
        [
            make_line(str(customer), time, time)
            for customer in range(40)
            for time in times
        ]
    )
    forecast = as_pandas(queries.customer_spend_forecast(spark, shop.save(tmp_path)))
    assert (
        np.allclose(forecast.predicted_spend, forecast.actual_spend, rtol=0.15)
        and "history is short" in caplog.text
    )
