"""Tests for marketing statuses, responses and campaigns."""

import csv
import math

import numpy as np
from pyspark.sql import functions as F

from repurchase.marketing import campaigns
from repurchase.marketing.queries import campaign_holdout_sample
from repurchase.marketing.scoring import (
    BUYING_SOON,
    OVERDUE,
    STABLE,
    with_marketing_status,
)
from repurchase.marketing.sql import SCORES
from repurchase.sources.tables import small_table
from tests.support import assert_same_rows, as_pandas, collect_rows, sql_to_pandas


def make_scores(spark, cycles):
    """Build scores for customers 0, 1, ... with zero recency, so remaining days equal the predicted cycle."""
    customers_df = small_table(
        spark, list(enumerate(cycles)), "customer_id bigint, predicted_cycle double"
    )
    return with_marketing_status(customers_df.withColumn("recency", F.lit(0)))


def test_marketing_status_uses_rounded_remaining_days(spark):
    expected = {
        -0.06: ("-0.1", OVERDUE),
        -0.04: ("0.0", BUYING_SOON),
        0.25: ("0.2", BUYING_SOON),
        0.75: ("0.8", BUYING_SOON),
        3.04: ("3.0", BUYING_SOON),
        3.06: ("3.1", STABLE),
        None: ("None", None),
    }
    rows = collect_rows(
        make_scores(spark, expected).select(
            "predicted_cycle", "remaining_days", "marketing_status"
        )
    )
    assert {cycle: (str(days), status) for cycle, days, status in rows} == expected


def test_campaign_export_overwrites_previous_list(spark, tmp_path):
    country = ' Nor,"va"lia '
    constant_columns = {"country": F.lit(country), "monetary": F.lit(5.004)}
    scores_df = make_scores(spark, [-1.0, -2.0, -3.0, 9.0]).withColumns(
        constant_columns
    )
    for limit in (3, 2):
        campaigns.save_campaign_list(scores_df, str(tmp_path), per_country=limit)
    records = [
        record
        for file in tmp_path.glob("*.csv")
        for record in csv.DictReader(file.read_text().splitlines())
    ]
    assert [list(record.values()) for record in records] == [
        ["0", country, "1", "5.0", "1.0"],
        ["1", country, "2", "5.0", "2.0"],
    ]


def test_holdout_is_uniform_ten_percent_sample_per_status(spark, large_shop):
    scores_pdf = sql_to_pandas(SCORES, large_shop)
    assignments_pdf = as_pandas(campaign_holdout_sample(spark, large_shop)).merge(
        scores_pdf
    )
    assert len(assignments_pdf) == len(scores_pdf) and set(assignments_pdf.arm) == {
        "control",
        "contact",
    }
    for _, stratum in assignments_pdf.groupby("marketing_status"):
        assert (stratum.arm == "control").sum() == math.ceil(len(stratum) / 10)
        for sort_columns in (["customer_id"], ["recency", "customer_id"]):
            for half in np.array_split(
                (stratum.sort_values(sort_columns).arm == "control").to_numpy(), 2
            ):
                assert abs(half.mean() - 0.1) <= 2 / math.sqrt(len(half))


def test_holdout_assignment_depends_on_seed_not_row_order(spark):
    scores_df = make_scores(spark, [9.0] * 200)
    assignments = collect_rows(campaigns.assign_holdout(scores_df))
    assert_same_rows(campaigns.assign_holdout(scores_df.repartition(5)), assignments)
    assert set(collect_rows(campaigns.assign_holdout(scores_df, seed=1))) != set(
        assignments
    )
