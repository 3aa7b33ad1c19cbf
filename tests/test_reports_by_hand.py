"""Tests comparing reports with hand-computed values on a small dataset."""

import math
from datetime import date

import pytest
from repurchase.marketing import queries as marketing
from repurchase.mart import queries as mart
from tests import shops
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    make_line,
    payload,
    collect_rows,
)

JANUARY, FEBRUARY, MAY = (date(2024, month, 1) for month in (1, 2, 5))

# The latest transaction is on 1 May, so the cutoff 90 days earlier is 1 February.
LINES = [
    make_line("1", "1", "2024-01-01 10:00", "A", 2, 5.0),
    make_line("1", "2", "2024-01-11 10:00", "A", 2, 5.0),
    make_line("2", "3", "2024-01-01 10:00", "B", 1, 50.0, country="Norvalia"),
    make_line("3", "4", "2024-02-01 10:00", "B", 1, 1.004996),
    make_line("1", "5", "2024-02-03 10:00", "A", 4, 5.0),
    make_line("2", "6", "2024-05-01 10:00", "B", 1, 50.0, country="Norvalia"),
    make_line("1", "C7", "2024-02-04 10:00", "A", -2, 5.0),
]
# (arrival minute, event time) for each message, in offset order.
ARRIVALS = [
    (0, "10 12:00"),
    (0, "10 11:00"),
    (1, "10 10:59"),
    (59, "03 12:00"),
    (60, "03 11:59"),
    (61, None),
]


@pytest.fixture(scope="module")
def tiny_shop(tmp_path_factory) -> str:
    shop = shops.ShopRows(transactions=LINES)
    for offset, (minute, event_time) in enumerate(ARRIVALS):
        body = payload(make_line(time=event_time and f"2024-09-{event_time}")).ljust(
            300
        )
        shop.messages.append(
            (
                0,
                offset,
                parse_timestamp(f"2024-09-10 {12 + minute // 60}:{minute % 60:02}"),
                body,
            )
        )
    requests = [(1, "1"), (1, "1"), (2, "1.0"), (3, "404"), (4, "nan")]
    shop.requests = [
        (request_id, parse_timestamp("2024-05-01 09:00"), customer_id)
        for request_id, customer_id in requests
    ]
    return shop.save(tmp_path_factory.mktemp("tiny"))


def test_frequency_drift(spark, tiny_shop):
    """Frequencies change from 1, 1, 2 to 1, 2, 3, shifting one count from the lowest bin to the empty highest bin."""
    psi = (math.log(2.5 / 1.5) + math.log(1.5 / 0.5)) / 8
    drift_df = mart.feature_drift(spark, tiny_shop).filter("feature = 'frequency'")
    assert_same_rows(drift_df, [("frequency", 3, 3, 4 / 3, 2.0, psi)])


def test_feature_contributions_for_single_customer(spark, tiny_shop):
    """Customer 1's decision path has node values 30, 50, 80.03 in the first tree and 0.5, 2.4 in the second."""
    rows = collect_rows(
        marketing.explain_cycle_predictions(spark, tiny_shop).filter(
            "customer_id = 1 AND contribution != 0"
        )
    )
    contributions = [
        ("last_purchase_interval", 23.0, 20.0),
        ("frequency", 3.0, 30.03),
        ("avg_order_value", 40 / 3, 1.9),
    ]
    assert_same_rows(rows, [(1, *contribution, 31.2) for contribution in contributions])
