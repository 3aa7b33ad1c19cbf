"""Streaming results match batch results regardless of arrival order or restarts."""

import logging
import re
import time
from collections.abc import Callable

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repurchase import schemas
from repurchase.ingest.sql import PARSED_MESSAGES
from repurchase.marketing.sql import RESPONSES
from repurchase.mart.features import build_customer_mart
from repurchase.models.trees import Node, TreeModel
from repurchase.session import session_settings
from repurchase.sources.feed import FileFeed, replay, replay_in_order
from repurchase.sources.tables import ShopCatalog, small_table
from repurchase.streaming import customers, queries, runner, sql
from repurchase.streaming.conversions import RequestConversions
from repurchase.streaming.customers import (
    ReactivationTracker,
    InactivityAlerts,
    StreamingMart,
)
from repurchase.streaming.runner import BatchInfo, RunOptions, run_stream
from repurchase.streaming.sales import HourlyRevenue, TopProducts
from repurchase.streaming.serving import LiveScoring, ReleaseRegistry
from repurchase.streaming.sessions import ShoppingSessions
from tests.shops import MODEL
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    parse_timestamp,
    as_pandas,
    make_line,
    messages,
    payload,
    collect_rows,
    run_sql,
    transactions,
)

HOURLY_TOTALS = """
SELECT date_trunc('hour', invoice_date) AS hour_start, country, count(*) AS line_count, sum(total_amount) AS revenue
FROM ({lines}) WHERE invoice_date IS NOT NULL GROUP BY ALL"""

PUNCTUAL_ROWS = f"""
SELECT {", ".join(schemas.TRANSACTION.names)} FROM ({PARSED_MESSAGES})
QUALIFY invoice_date > max(invoice_date) OVER (ORDER BY received_at) - INTERVAL 24 HOUR"""

PARTITION_COUNTS = f"""
SELECT topic_partition, count(*) AS messages, count(*) FILTER (m.malformed) AS malformed,
       count(*) FILTER (NOT m.malformed AND invoice_date IS NULL) AS undated,
       min(topic_offset) AS first_offset, max(topic_offset) AS last_offset
FROM ({PARSED_MESSAGES}) m GROUP BY 1"""


def make_shuffled_stream(df: DataFrame) -> DataFrame:
    """Replay the rows in random order as a stream of three micro-batches."""
    return replay(df.coalesce(1).sortWithinPartitions(F.rand(1)), min_batches=3)


def run_with_crash_recovery(
    run: Callable[[RunOptions], DataFrame | None],
) -> DataFrame | None:
    """Crash after the second micro-batch is written but before it is committed, then resume from the checkpoint."""

    def inject_failure(batch: BatchInfo) -> None:
        assert batch.number == 0, "crash on purpose"

    with pytest.raises(StreamingQueryException, match="crash on purpose"):
        run(RunOptions(after_batch=inject_failure, state_partitions=2))
    return run(RunOptions())


@pytest.fixture(scope="module")
def disorderly_topic(spark, awkward_shop) -> DataFrame:
    return make_shuffled_stream(ShopCatalog(spark, awkward_shop).messages())


@pytest.mark.parametrize(
    ("make_view", "expected"),
    [
        (StreamingMart, sql.STREAMED_MART),
        (TopProducts, sql.TOP_PRODUCTS),
        (ShoppingSessions, sql.SHOPPING_SESSIONS),
        (InactivityAlerts, sql.INACTIVITY_ALERTS),
        (
            lambda *args: HourlyRevenue(*args, wait=None),
            HOURLY_TOTALS.format(lines=sql.STREAMED_LINES),
        ),
    ],
    ids=["mart", "top products", "sessions", "inactivity", "hourly revenue"],
)
def test_views_handle_out_of_order_data_and_restart(
    spark, awkward_shop, disorderly_topic, tmp_path, make_view, expected
):
    result = run_with_crash_recovery(
        lambda options: make_view(spark, str(tmp_path)).run(
            disorderly_topic, options=options
        )
    )
    assert_matches_sql(result, expected, awkward_shop)


@pytest.mark.parametrize(
    "limit", [1000, 0], ids=["broadcast watchlist", "salted watchlist"]
)
def test_reactivations_handle_out_of_order_data_and_restart(
    spark, awkward_shop, disorderly_topic, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(customers, "_MOST_BROADCAST_CUSTOMERS", limit)
    view = ReactivationTracker(spark, str(tmp_path))
    view.watch(ShopCatalog(spark, awkward_shop).transactions(), MODEL)
    view.watch(transactions(spark, []), MODEL)
    result = run_with_crash_recovery(
        lambda options: view.run(disorderly_topic, options=options)
    )
    assert not result.isEmpty()
    assert_matches_sql(result, sql.CUSTOMER_REACTIVATIONS, awkward_shop)
    with session_settings(spark, runner._STREAM_SETTINGS):
        assert (
            spark.read.format("statestore").load(f"{tmp_path}/checkpoint").count()
            == result.count()
        )


def test_conversions_handle_out_of_order_data_and_restart(
    spark, awkward_shop, disorderly_topic, tmp_path
):
    view = RequestConversions(spark, str(tmp_path))
    requests = make_shuffled_stream(ShopCatalog(spark, awkward_shop).requests())
    result = run_with_crash_recovery(
        lambda options: view.run(requests, disorderly_topic, options=options)
    )
    assert_matches_sql(result, sql.REQUEST_CONVERSIONS, awkward_shop)


def test_replay_respects_max_batch_rows(spark, tmp_path):
    stream = replay(spark.range(500).repartition(3), max_batch_rows=120)
    batches = []
    run_stream(
        stream,
        lambda batch_df, _: batches.append(collect_rows(batch_df)),
        str(tmp_path),
    )
    assert (
        sorted(n for batch in batches for (n,) in batch) == list(range(500))
        and max(map(len, batches)) <= 120
    )


def test_ordered_replay_emits_batches_in_timestamp_order(spark, tmp_path):
    events_df = spark.range(240).selectExpr(
        "id", "TIMESTAMP_NTZ '2024-03-10 00:00' + make_dt_interval(0, 0, id) AS time"
    )
    batches = []
    for stream in replay_in_order(
        events_df.repartition(3), "time", min_batches=2, batch_rows=60
    ):
        run_stream(
            stream,
            lambda batch_df, _: batches.append(
                sorted(n for n, _ in collect_rows(batch_df))
            ),
            str(tmp_path),
        )
    assert batches == [list(range(start, start + 60)) for start in range(0, 240, 60)]


def test_stream_in_follow_mode_stops_at_time_limit(spark, tmp_path):
    stream = replay(spark.range(3, numPartitions=1))
    run_stream(
        stream,
        lambda batch_df, _: batch_df.count(),
        str(tmp_path),
        RunOptions(follow=True, time_limit=1),
    )
    assert not spark.streams.active


def test_in_flight_batch_at_time_limit_is_not_reprocessed(spark, tmp_path):
    stream = replay(spark.range(3, numPartitions=1))
    written_rows = []

    def write_batch_slowly(batch_df: DataFrame, _: BatchInfo) -> None:
        written_rows.extend(collect_rows(batch_df))
        time.sleep(4)

    for time_limit in (3, None):
        run_stream(
            stream, write_batch_slowly, str(tmp_path), RunOptions(time_limit=time_limit)
        )
    assert sorted(written_rows) == [(0,), (1,), (2,)]


def test_hourly_revenue_is_bounded_by_on_time_and_full_totals(spark, large_shop):
    def index_by_hour_and_country(table) -> dict:
        return {row[:2]: row[2:] for row in collect_rows(table)}

    actual = index_by_hour_and_country(queries.stream_hourly_revenue(spark, large_shop))
    lower_bounds = index_by_hour_and_country(
        run_sql(
            HOURLY_TOTALS.format(
                lines=sql.CLEAN_LINES_TEMPLATE.format(rows=PUNCTUAL_ROWS)
            ),
            large_shop,
        )
    )
    upper_bounds = index_by_hour_and_country(
        run_sql(HOURLY_TOTALS.format(lines=sql.STREAMED_LINES), large_shop)
    )
    assert lower_bounds and lower_bounds.keys() <= actual.keys() <= upper_bounds.keys()
    for key, values in actual.items():
        for low, value, high in zip(
            lower_bounds.get(key, (0, 0)), values, upper_bounds[key]
        ):
            assert low - 1e-6 <= value <= high + 1e-6


def test_hourly_revenue_drops_only_lines_behind_watermark(spark, tmp_path):
    event_times = [
        "01-01 10:00",
        "01-05 10:00",
        "01-05 11:00",
        "01-01 10:30",
        "01-04 11:30",
    ]
    arrival_times = [
        parse_timestamp(f"2024-01-05 {hour}:00") for hour in (10, 11, 12, 13, 13)
    ]
    rows = [
        (0, n, arrival_times[n], payload(make_line(time=f"2024-{time}")))
        for n, time in enumerate(event_times)
    ]
    view = HourlyRevenue(spark, str(tmp_path))
    for stream in replay_in_order(
        small_table(spark, rows, schemas.MESSAGE), "received_at", 5, 100
    ):
        view.run(stream, options=RunOptions(state_partitions=1))
    counts_df = view.read().select(
        F.dayofmonth("hour_start"), F.hour("hour_start"), "line_count"
    )
    assert_same_rows(counts_df, [(1, 10, 1), (4, 11, 1), (5, 10, 1), (5, 11, 1)])
    with session_settings(spark, runner._STREAM_SETTINGS):
        assert (
            spark.read.format("statestore").load(f"{tmp_path}/checkpoint").count() == 3
        )


def test_alerts_are_raised_closed_and_retracted(spark, tmp_path):
    feed = FileFeed(f"{tmp_path}/topic", schemas.MESSAGE)
    view = InactivityAlerts(spark, f"{tmp_path}/view")

    def ingest_and_collect_alerts(customer_id: str, day: str) -> list[tuple]:
        feed.append(
            messages(spark, [payload(make_line(customer_id, time=f"{day} 10:00"))])
        )
        alerts = view.run(
            feed.read_stream(spark), options=RunOptions(state_partitions=1)
        )
        return collect_rows(
            alerts.select(
                "customer_id", F.col("returned_day").cast("string"), "silent_days"
            )
        )

    assert ingest_and_collect_alerts("1", "2024-01-01") == []
    assert ingest_and_collect_alerts("2", "2024-02-01") == [(1, None, 31)]
    assert ingest_and_collect_alerts("1", "2024-02-05") == [(1, "2024-02-05", 35)]
    assert ingest_and_collect_alerts("1", "2024-01-31") == []


def test_live_scoring_switches_only_to_complete_releases(spark, tmp_path):
    mart = build_customer_mart(transactions(spark, [make_line("1")]))
    registry = ReleaseRegistry(spark, f"{tmp_path}/releases")
    request_feed = FileFeed(f"{tmp_path}/requests", schemas.REQUEST)
    scoring = LiveScoring(registry, str(tmp_path))

    def send_requests(*request_ids: int) -> None:
        request_feed.append(
            small_table(
                spark,
                [
                    (request_id, parse_timestamp("2024-01-02"), "1")
                    for request_id in request_ids
                ],
                schemas.REQUEST,
            )
        )

    registry.publish(mart, TreeModel([[Node.leaf(10.0)]]))
    (tmp_path / "releases/2/scores").mkdir(parents=True)
    send_requests(1, 1)
    with scoring.serving(
        request_feed.read_stream(spark), RunOptions(follow=True)
    ) as query:
        query.processAllAvailable()
        registry.publish(mart, TreeModel([[Node.leaf(20.0)]]))
        send_requests(1, 2)
        query.processAllAvailable()
    responses_df = scoring.answers().select(
        "request_id", "release", "prediction_results.average_cycle_predicted"
    )
    assert_same_rows(responses_df, [(1, 1, 10.0), (2, 2, 20.0)])


@pytest.mark.slow
def test_refresh_publishes_full_size_model(spark, awkward_shop, tmp_path, caplog):
    mart = build_customer_mart(ShopCatalog(spark, awkward_shop).transactions())
    registry = ReleaseRegistry(spark, str(tmp_path))
    registry.publish(mart, TreeModel([[Node.leaf(-500.0)]]))
    with caplog.at_level(logging.INFO, "repurchase"):
        assert len(registry.model(registry.refresh(mart)).trees) == 100
    assert (
        re.search(r"Test MAE: \d+\.\d+ days", caplog.text)
        and "promoted: True" in caplog.text
    )


def test_requests_are_scored_exactly_once_across_model_refresh(spark, awkward_shop):
    responses_df = queries.stream_scoring_with_model_refresh(spark, awkward_shop)
    expected_by_id = {
        row[0]: row for row in collect_rows(run_sql(RESPONSES, awkward_shop))
    }
    responses_pdf = as_pandas(responses_df)
    assert sorted(responses_pdf.request_id) == sorted(expected_by_id) and set(
        responses_pdf.release
    ) == {1, 2}
    first_release_rows = collect_rows(responses_df.where("release = 1").drop("release"))
    assert_same_rows(
        first_release_rows, [expected_by_id[row[0]] for row in first_release_rows]
    )
