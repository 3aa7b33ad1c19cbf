"""Rows per task stay bounded as tables grow, and jobs avoid unnecessary shuffles."""

from collections.abc import Callable
from uuid import uuid4

import pytest
from pyspark.sql import DataFrame

from repurchase.analytics.affinity import find_top_copurchases
from repurchase.analytics.baskets import Baskets
from repurchase.analytics.products import find_due_replenishments
from repurchase.ingest.upkeep import compact
from repurchase.mart import cleanse, incremental
from repurchase.mart.features import build_customer_mart
from repurchase.session import session_settings
from repurchase.storage import materialize
from tests.support import assert_same_rows, make_line, collect_rows, transactions

ROWS, ROWS_PER_TASK = 4000, 500


@pytest.fixture(autouse=True)
def as_if_large(spark):
    settings = {
        "spark.repurchase.rowsPerTask": str(ROWS_PER_TASK),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="module")
def table(spark) -> DataFrame:
    """Transactions for 90 customers and one wholesaler, each buying the same products on four consecutive days."""
    rows = [
        make_line(
            str(min(n // 40, 90)),
            f"{n // 40}-{n % 4}",
            f"2024-01-0{n % 4 + 1} 10:00",
            f"P{n // 4 % 100}",
        )
        for n in range(ROWS)
    ]
    return materialize(transactions(spark, [*rows, *rows[::100]]).coalesce(1), "table")


@pytest.fixture(scope="module")
def increment(spark) -> DataFrame:
    rows = [
        make_line(customer_id, "new", "2024-02-01 10:00", code)
        for customer_id in ("0", "90", "91")
        for code in ("P0", "new")
    ]
    return transactions(spark, rows)


def measure_shuffle(spark, action: Callable) -> tuple[object, int, float]:
    """Run the action and return its result, total shuffle records written and peak shuffle records read per task.

    Records per task are averaged within each stage; the peak is the highest stage average.
    """
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        result = action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stages = [jvm_sc.statusStore().lastStageAttempt(max(job.stageIds)) for job in jobs]
    peak_rows_per_task = max(
        stage.shuffleReadRecords() / stage.numTasks() for stage in stages
    )
    return (
        result,
        sum(stage.shuffleWriteRecords() for stage in stages),
        peak_rows_per_task,
    )


def test_mart_shuffles_lines_once_and_entries_once_per_increment(
    spark, table, increment, tmp_path
):
    mart = incremental.IncrementalMart(spark, str(tmp_path))
    assert measure_shuffle(spark, lambda: mart.start(table))[1] < 1.4 * ROWS
    assert measure_shuffle(spark, lambda: mart.apply(increment))[1] < 0.6 * ROWS
    assert_same_rows(
        mart.current().drop("change_kind"), build_customer_mart(table.union(increment))
    )


def test_cleansing_bounds_rows_per_task(spark, table):
    lines, _, peak_rows_per_task = measure_shuffle(
        spark, lambda: collect_rows(cleanse.get_clean_lines(table))
    )
    assert (
        len(lines) == len(set(lines)) == ROWS
        and 0 < peak_rows_per_task <= ROWS_PER_TASK
    )


def test_compaction_shuffles_each_row_once(spark, table, tmp_path):
    report, shuffled_rows, peak_rows_per_task = measure_shuffle(
        spark, lambda: collect_rows(compact(table, str(tmp_path)))
    )
    assert report == [("2024-01", ROWS + 40, ROWS, 40, ROWS)]
    assert shuffled_rows < 1.1 * ROWS and 0 < peak_rows_per_task <= ROWS_PER_TASK


def test_reject_report_bounds_rows_per_task(spark, table, tmp_path):
    report, _, peak_rows_per_task = measure_shuffle(
        spark, lambda: collect_rows(cleanse.report_rejects(table, str(tmp_path)))
    )
    assert (
        sorted(row[1:3] for row in report) == [("clean", ROWS), ("repeat", 40)]
        and 0 < peak_rows_per_task <= ROWS_PER_TASK
    )


def test_replenishments_shuffle_once_and_bound_rows_per_task(spark, table):
    replenishments, shuffled_rows, peak_rows_per_task = measure_shuffle(
        spark, lambda: collect_rows(find_due_replenishments(table))
    )
    assert (
        len(replenishments) == ROWS // 4
        and shuffled_rows < 1.1 * ROWS
        and 0 < peak_rows_per_task <= ROWS_PER_TASK
    )


def test_basket_counting_bounds_rows_per_task(spark, table):
    copurchases, _, peak_rows_per_task = measure_shuffle(
        spark, lambda: collect_rows(find_top_copurchases(Baskets.of(table)))
    )
    assert [row[3] for row in copurchases] == [
        40
    ] * 500 and 0 < peak_rows_per_task < 1.1 * ROWS_PER_TASK
    assert (
        spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        is None
    )


def test_marts_before_and_after_shuffle_lines_and_entries_once_each(
    spark, table, increment
):
    (before_df, after_df), shuffled_rows, _ = measure_shuffle(
        spark, lambda: incremental.build_marts_before_and_after(table, increment)
    )
    assert shuffled_rows < 2 * ROWS
    assert_same_rows(before_df, build_customer_mart(table))
    assert_same_rows(after_df, build_customer_mart(table.union(increment)))
