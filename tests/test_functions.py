"""Tests for the column expression helpers."""

import math

from pyspark.sql import functions as F

from repurchase.functions.customers import customer_number, in_customer_sample
from repurchase.functions.metrics import mean_absolute_error, r_squared
from repurchase.functions.rows import FINGERPRINT_COLUMNS, fingerprint, round_sum
from repurchase.functions.times import hour_start, parse_invoice_time, seconds_between
from repurchase.sources.tables import small_table
from tests.support import parse_timestamp, collect_rows


def apply_to_texts(spark, column_fn, texts) -> dict:
    df = small_table(spark, [(text,) for text in texts], "text string")
    return dict(collect_rows(df.select("text", column_fn(F.col("text")))))


def test_parses_customer_ids(spark):
    expected = {
        **dict.fromkeys(("310452", "00310452", "310452.0", "  310452.0 "), 310452),
        "0": 0,
        "9007199254740993": 9007199254740993,
        "9" * 18 + ".0": 10**18 - 1,
        **dict.fromkeys(
            (
                None,
                "",
                " ",
                "nan",
                "GUEST",
                "1.5",
                "1.00",
                "1.",
                ".0",
                "-1",
                "+1",
                "1e3",
                "1 2",
            )
        ),
        **dict.fromkeys(("\t1", "1\n", "１２", "1" * 19)),
    }
    assert apply_to_texts(spark, customer_number, expected) == expected


def test_parses_invoice_timestamps(spark):
    expected = {
        "2024-12-01 8:26": parse_timestamp("2024-12-01 08:26"),
        "2024-12-01 08:26": parse_timestamp("2024-12-01 08:26"),
        "2024-02-29 23:59": parse_timestamp("2024-02-29 23:59"),
        "2024-03-10 2:30": parse_timestamp("2024-03-10 02:30"),
        **dict.fromkeys(
            (
                "2023-02-29 8:00",
                "2024-13-01 8:00",
                "2024-01-01 24:00",
                "2024-01-01 8:60",
            )
        ),
        **dict.fromkeys(
            (
                None,
                "nan",
                "2024-12-01 08:26:00",
                "12/1/2024 8:26",
                "2024-1-1 8:00",
                " 2024-12-01 8:26",
            )
        ),
    }
    assert apply_to_texts(spark, parse_invoice_time, expected) == expected


def test_timestamp_ntz_arithmetic_ignores_daylight_saving(spark):
    df = small_table(
        spark,
        [(parse_timestamp("2024-03-10 01:30"), parse_timestamp("2024-03-10 02:45"))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    result = df.select(seconds_between(F.col("a"), F.col("b")), hour_start(F.col("b")))
    assert collect_rows(result) == [(75 * 60, parse_timestamp("2024-03-10 02:00"))]


def test_fingerprints_match_iff_rows_are_equal(spark):
    texts = (None, "", "a", "A", "ab", "b", "a ")
    numbers = (None, 0.0, -0.0, 1.0, math.nan)
    rows = [
        (first, second, number)
        for first in texts
        for second in texts
        for number in numbers
    ]
    df = small_table(spark, rows * 2, "one string, other string, number double")
    fingerprinted_df = df.withColumns(fingerprint(df.columns))
    assert (
        fingerprinted_df.select(*FINGERPRINT_COLUMNS).distinct().count()
        == fingerprinted_df.distinct().count()
        == df.distinct().count()
    )


def test_customer_sampling_is_uniform_and_independent_across_salts(spark):
    in_split, in_holdout = (
        in_customer_sample(5, F.col("id"), salt) for salt in ("split", "holdout")
    )
    sample_count, overlap_count = (
        spark.range(100_000)
        .agg(F.count_if(in_split), F.count_if(in_split & in_holdout))
        .first()
    )
    assert abs(sample_count - 20_000) < 500 and abs(overlap_count - 4_000) < 250


def test_round_sum_corrects_only_floating_point_error(spark):
    expected = {
        1.004996: 1.0,
        math.nextafter(1.005, 0): 1.01,
        -math.nextafter(2.675, 0): -2.68,
        1e12 + 0.004: 1e12,
    }
    df = small_table(spark, [(total,) for total in expected], "total double")
    assert (
        dict(collect_rows(df.select("total", round_sum(F.col("total"), 2)))) == expected
    )


def test_regression_metrics(spark):
    df = small_table(
        spark, [(1.0, 2.0), (3.0, 3.0), (5.0, 3.0)], "actual double, predicted double"
    )
    metrics = [
        metric(F.col("actual"), F.col("predicted"))
        for metric in (mean_absolute_error, r_squared)
    ]
    mae, r2 = df.agg(*metrics).first()
    assert mae == 1 and math.isclose(r2, 1 - 5 / 8)
    assert collect_rows(df.withColumn("actual", F.lit(0.1)).agg(metrics[1])) == [
        (None,)
    ]
