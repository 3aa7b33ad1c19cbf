"""Tests for customer mart features, persistence and incremental updates."""

import math
from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from repurchase import schemas
from repurchase.errors import OutputValidationError, UnreadableInputError
from repurchase.mart import audit, slices, sql
from repurchase.mart.features import build_customer_mart
from repurchase.mart.history import backfill_snapshots
from repurchase.mart.incremental import IncrementalMart
from repurchase.mart.queries import approx_feature_quantiles
from tests import shops
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    as_pandas,
    make_line,
    collect_rows,
    sql_to_pandas,
    transactions,
)


def test_features_match_hand_computed_values(spark):
    rows = [
        make_line("1", "10", "2024-01-05 23:59", "A", 2, 1.5),
        make_line("1", "10", "2024-01-05 23:59", "A", 2, 1.5),
        make_line("1.0", "11", "2024-01-06 00:01", "B", 1, 4.0),
        make_line("01", "12", "2024-01-06 00:01", "A", 1, 1.0),
        make_line("1", "13", "2024-01-11 09:30", None, 1, 2.0),
        make_line("1", "14", None, "C", 1, 5.0),
        make_line("2", "20", "2024-01-14 12:00", "A", 3, 1.0),
        make_line("3", "30", None),
        make_line("2", "C21", "2024-02-01 12:00", "A", -3, 1.0),
    ]
    expected = [
        (1, 3, 5, 15.0, 3.0, 2.0, math.sqrt(7), 5, 8.0, 0.4, 3),
        (2, 0, 1, 3.0, 3.0, 0.0, 0.0, 0, 12.0, 1.0, 1),
    ]
    mart_df = build_customer_mart(transactions(spark, rows))
    assert mart_df.schema.simpleString() == schemas.MART.simpleString()
    assert_same_rows(mart_df, expected)


def test_mart_validation_rejects_nulls(spark):
    with pytest.raises(OutputValidationError, match="monetary"):
        audit.validate_no_nulls(
            spark.range(2).withColumn("monetary", F.nullif(F.col("id"), F.lit(1)))
        )


def test_out_of_order_increments_match_full_rebuild(
    spark, awkward_shop, tmp_path, monkeypatch
):
    rows = shops.make_edge_case_shop().transactions
    Random(2).shuffle(rows)
    first_batch, second_batch, third_batch = (
        transactions(spark, [*rows[start::3], *rows[:20]]) for start in range(3)
    )
    mart = IncrementalMart(spark, str(tmp_path))
    with pytest.raises(UnreadableInputError):
        mart.apply(first_batch)
    assert mart.start(first_batch) and not mart.start(second_batch)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(IncrementalMart, "_complete", lambda *_: 1 / 0)
        mart.apply(third_batch)
    assert (
        mart.apply(second_batch)
        and mart.apply(third_batch)
        and not mart.apply(second_batch)
    )
    assert mart.version() == 2
    assert_matches_sql(
        mart.current().drop("change_kind"), sql.CUSTOMER_MART, awkward_shop
    )


def test_increment_writes_only_affected_customers_and_prunes_partitions(
    spark, tmp_path
):
    mart = IncrementalMart(spark, str(tmp_path))
    mart.start(
        transactions(
            spark,
            [
                make_line(str(n), str(n), f"2024-0{n % 3 + 1}-01 10:00")
                for n in range(100)
            ],
        )
    )
    customer_bucket = (
        spark.read.parquet(f"{tmp_path}/entries")
        .where("customer_id = 2")
        .first()
        .bucket
    )
    # Corrupt files in unaffected partitions so the increment fails if it reads them.
    for file in tmp_path.glob("*/version=0/*/part-*"):
        if file.parent.name not in (
            f"bucket={customer_bucket}",
            "invoice_month=2024-03",
        ):
            file.write_bytes(b"unreadable")
    assert mart.apply(transactions(spark, [make_line("2", "new", "2024-03-05 10:00")]))
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/profiles/version=1").select("customer_id")
    ) == [(2,)]
    changes_df = (
        mart.current()
        .where("customer_id IN (2, 5)")
        .select("recency", "frequency", "change_kind")
    )
    assert_same_rows(changes_df, [(0, 2, "updated"), (4, 1, "aged")])


def test_slice_filter_skips_unrelated_parquet_pages(spark, tmp_path):
    customer_ids = F.explode(F.sequence(F.lit(1), F.lit(30_000)).cast("array<string>"))
    IncrementalMart(spark, str(tmp_path)).start(
        transactions(spark, [make_line()]).withColumn("customer_id", customer_ids)
    )
    entries_df = spark.read.parquet(f"{tmp_path}/entries")
    requested_df = entries_df.where("customer_id <= 50")
    filtered_df = slices.filter_by_slice_ranges(
        entries_df, slices.collect_slice_ids(requested_df)
    )
    assert set(requested_df.collect()) <= set(filtered_df.collect())
    scans = filtered_df._jdf.queryExecution().executedPlan().collectLeaves()
    rows_scanned = sum(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )
    assert 0 < rows_scanned < entries_df.count() / 5


def test_slice_filter_reads_densely_selected_bucket_in_full(spark):
    df = slices.with_slice(spark.range(3000).toDF("customer_id"))
    slice_ids = [*range(0, 4096, 2), df.where("bucket = 1").first().slice]
    assert_same_rows(
        slices.filter_by_slice_ranges(df, slice_ids),
        df.where(f"bucket = 0 OR slice = {slice_ids[-1]}"),
    )


def test_covering_ranges_exclude_largest_gaps():
    numbers = [1, 2, 4, 10, 11, 30]
    assert slices.compute_covering_ranges(numbers, 1) == [(1, 30)]
    assert slices.compute_covering_ranges(numbers, 3) == [(1, 4), (10, 11), (30, 30)]
    assert slices.compute_covering_ranges(numbers, 9) == [
        (1, 2),
        (4, 4),
        (10, 11),
        (30, 30),
    ]


def test_backfill_overwrites_only_requested_month(spark, tmp_path):
    rows = [
        make_line("1", "1", "2024-01-10 10:00"),
        make_line("2", "2", "2024-02-10 10:00"),
    ]
    backfill_snapshots(transactions(spark, rows), str(tmp_path))
    late_row = make_line("3", "3", "2024-01-20 10:00")
    snapshots_df = backfill_snapshots(
        transactions(spark, [*rows, late_row]), str(tmp_path), [date(2024, 2, 1)]
    )
    expected = [(1, 1, 0), (2, 1, 31), (2, 2, 0), (2, 3, 21)]
    assert_same_rows(
        snapshots_df.select(F.month("snapshot_month"), "customer_id", "recency"),
        expected,
    )


def test_approx_percentiles_are_within_rank_error_bounds(spark, large_shop):
    mart_pdf = sql_to_pandas(sql.CUSTOMER_MART, large_shop)
    estimates_pdf = as_pandas(approx_feature_quantiles(spark, large_shop))
    assert len(estimates_pdf) == 10 * len(audit.PERCENTILES)
    for feature, percentile, estimate in estimates_pdf.itertuples(index=False):
        assert (mart_pdf[feature] < estimate - 1e-6).sum() <= (
            percentile / 100 + 0.002
        ) * len(mart_pdf) + 1
        assert (mart_pdf[feature] <= estimate + 1e-6).sum() >= (
            percentile / 100 - 0.002
        ) * len(mart_pdf) - 1
