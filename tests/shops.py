"""Synthetic shop datasets for tests. All rows are made up, including the malformed payloads and CSV lines."""

import csv
import io
import math
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from repurchase import schemas
from repurchase.models.trees import Node, TreeModel
from repurchase.sources.export import HEADER
from tests.support import parse_timestamp, make_line, payload

SHOP_OPENING_DATE = datetime(2023, 6, 1)
STORED_DAYS, STREAMED_DAYS = 480, 100
LARGE_ID = 2**53 + 1

MODEL = TreeModel(
    [
        [
            Node("last_purchase_interval", 20.0, 1, 2, 30.0),
            Node.leaf(12.01),
            Node("frequency", 4.0, 4, 3, 50.0),
            Node.leaf(35.02),
            Node.leaf(80.03),
        ],
        [Node("avg_order_value", 40.1, 2, 1, 0.5), Node.leaf(-1.2), Node.leaf(2.4)],
        [Node.leaf(0.7)],
    ]
)

EDGE_CASE_LINES = [
    *[(None,) * 9] * 2,
    *[make_line("7", "700", "2024-02-29 23:59")] * 30,
    make_line("7.0", "700", "2024-02-29 23:59"),
    make_line(" 007 ", "700", "2024-03-01 00:01"),
    make_line("7", "700", None),
    make_line("7", "701", "2024-03-10 02:30", description=None, country="Estmark"),
    make_line("7", "701", "2024-03-10 02:30", description="Estmark", country=None),
    make_line("7", "702", "2024-03-10 02:30", code="a", description="é" * 3000),
    make_line("7", "c703", "2024-03-10 03:00", code="A ", country="ESTMARK "),
    make_line("8", "700", "2024-03-10 03:00", code=None, country="nan"),
    make_line("9", "900", None),
    make_line("10", "", "2023-11-05 01:30", code="", description="", country=""),
    make_line(
        "11", "110", "2024-01-06 09:00", code="\U0001f9f6", country='Nor,"va"\nlia'
    ),
    make_line("11", "110", "2024-01-06 09:00", code="\uff21", quantity=2**31 - 1),
    make_line(str(LARGE_ID), "120", "2024-05-05 12:00", quantity=900),
    make_line(f"{LARGE_ID - 1}.0", "121", "2024-05-05 12:00", price=5000.0),
    *(
        make_line(invalid_id, "130")
        for invalid_id in (
            None,
            "",
            "nan",
            "None",
            "GUEST",
            "-5",
            "7.00",
            "7\n",
            "٧",
            "1" * 19,
        )
    ),
    *(
        make_line("7", "140", price=price)
        for price in (None, 0.0, -1.0, math.nan, math.nan, math.inf)
    ),
    *(make_line("7", "150", quantity=quantity) for quantity in (None, 0, -3)),
    make_line("7", None),
    *[make_line("7", "C1", "2024-03-10 02:30", quantity=-1)] * 2,
    make_line("7", "C2", "2023-01-01 08:00", quantity=-(2**31)),
    make_line("7", "C3", None, quantity=2),
    make_line("12", "C4", code="NEVER SOLD", quantity=-4),
    make_line("nan", "C5", quantity=-1),
]

EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b"  ",
    b"{}",
    b"null",
    b"[1, 2]",
    b"not json",
    b"\xff\xfe{}",
    payload(make_line())[:-25],
    payload(make_line()) + b" trailing",
    payload(make_line("13", "160")) + b"\r\n",
    b'{"customer_id": 13, "quantity": 2, "unit_price": 3, "invoice_no": 161, "colour": {"quantity": 9}}',
    b'{"invoice_no": "162", "quantity": "two", "unit_price": "1.5", "customer_id": "13"}',
    b'{"invoice_no": "163", "quantity": 1, "unit_price": 1.5, "invoice_date": "2024-02-30 9:00", "customer_id": "13"}',
    payload(make_line("9", "901", "2024-10-01 09:00")),
]

EDGE_CASE_EXPORT_LINES = [
    "",
    "1,2,3",
    "1,A,X,1,2024-01-01 9:00,1.0,7,Estmark,",
    '1,A,"OPEN,1,,1.0,7,Estmark',
    ",,, +2 ,, .5,,",
    '1,\uffff,"""\uffff"", X",1,,"",7,""',
]


@dataclass
class ShopRows:
    """In-memory rows for each source table of a shop dataset."""

    transactions: list[tuple] = field(default_factory=list)
    messages: list[tuple] = field(default_factory=list)
    export: list[tuple] = field(default_factory=list)
    requests: list[tuple] = field(default_factory=list)
    grades: list[tuple] = field(default_factory=list)

    def save(self, data_dir: Path) -> str:
        for name, rows, schema in (
            ("retail_transactions", self.transactions, schemas.TRANSACTION),
            ("retail_messages", self.messages, schemas.MESSAGE),
            ("retail_export", self.export, schemas.EXPORT_LINE),
            ("prediction_requests", self.requests, schemas.REQUEST),
            ("customer_grades", self.grades, schemas.GRADE),
            ("cycle_model_trees", enumerate(MODEL.trees), schemas.TREE),
        ):
            records = [dict(zip(schema.names, row, strict=True)) for row in rows]
            pq.write_table(
                pa.Table.from_pylist(records, to_arrow_schema(schema)),
                data_dir / f"{name}.parquet",
            )
        return str(data_dir)


def make_edge_case_shop() -> ShopRows:
    """Build a small dataset with a few dozen customers and all the edge-case rows."""
    return _generate_shop(customers=40)


def make_repeat_customer_shop() -> ShopRows:
    """Build a dataset with enough regular repeat buyers for model training, plus all the edge-case rows."""
    return _generate_shop(customers=900)


def from_lines(lines: list[tuple]) -> ShopRows:
    """Build a dataset whose transaction table, topic and CSV export contain only the given invoice lines."""
    return ShopRows(
        transactions=lines,
        messages=[
            (0, offset, SHOP_OPENING_DATE, payload(row))
            for offset, row in enumerate(lines)
        ],
        export=[("only.csv", csv_line(row)) for row in lines],
        requests=[(request_id, row[4], row[6]) for request_id, row in enumerate(lines)],
        grades=[(grade_id, row[6], 1, None) for grade_id, row in enumerate(lines)],
    )


def csv_line(row: tuple) -> str:
    buffer = io.StringIO()
    fields = [
        value.isoformat(" ", "minutes") if isinstance(value, datetime) else value
        for value in row[:8]
    ]
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue().replace("\n", " ")


def _generate_shop(customers: int) -> ShopRows:
    rng, invoice_numbers = Random(1), count(10_000)
    shop, sales = ShopRows(), []
    for customer_id in range(1000, 1000 + customers):
        cycle_days = rng.choice((12, 20, 30, 45, 70, 100))
        customer_sales = _generate_customer_sales(
            f"{customer_id}.0", cycle_days, rng, invoice_numbers
        )
        sales += customer_sales
        shop.grades.append(
            (
                customer_id,
                str(customer_id),
                int((cycle_days <= 20) != (rng.random() < 0.05)),
                SHOP_OPENING_DATE,
            )
        )
        for hours in rng.sample((0, 1, 72, 73, 500), 2):
            shop.requests.append(
                (
                    len(shop.requests),
                    customer_sales[-1][4] - timedelta(hours=hours),
                    f" {customer_id}",
                )
            )

    cutoff = SHOP_OPENING_DATE + timedelta(STORED_DAYS)
    stored_sales = [row for row in sales if row[4] < cutoff]
    cancellations = [
        (f"C{row[0]}", *row[1:3], -row[3], *row[4:])
        for row in rng.sample(stored_sales, customers)
    ]
    shop.transactions = [
        *stored_sales,
        *rng.sample(stored_sales, customers),
        *cancellations,
        *EDGE_CASE_LINES,
    ]
    rng.shuffle(shop.transactions)

    recent_sales = [row for row in sales if row[4] >= cutoff - timedelta(14)]
    arrivals = [
        (
            row[4] + timedelta(hours=rng.choice((0,) * 12 + (1, 20, 90, 400))),
            payload(row),
        )
        for row in recent_sales
    ]
    arrivals += [
        (time + timedelta(30), body)
        for time, body in rng.sample(arrivals, customers // 2)
    ]
    arrivals += [
        (cutoff + timedelta(rng.randrange(90)), body)
        for body in (*EDGE_CASE_PAYLOADS, *map(payload, EDGE_CASE_LINES))
    ]
    offsets = [5, 65_530, 2**40]
    for time, body in sorted(arrivals, key=lambda arrival: arrival[0]):
        partition = rng.randrange(len(offsets))
        offsets[partition] += rng.choice((1,) * 9 + (2, 70_000))
        shop.messages.append((partition, offsets[partition], time, body))

    csv_lines = [*map(csv_line, shop.transactions), *EDGE_CASE_EXPORT_LINES]
    file_names = ("north.csv", "North.csv", "empty.csv")
    shop.export = [
        *((name, HEADER) for name in file_names),
        *((rng.choice(file_names[:2]), line) for line in csv_lines),
    ]
    raw_customer_ids = (
        None,
        "",
        "nan",
        "7; DROP",
        "9",
        "404",
        "007.0",
        str(LARGE_ID),
        "9" * 500,
    )
    shop.requests += [
        (-index, parse_timestamp("2024-02-28 10:00"), raw_id)
        for index, raw_id in enumerate(raw_customer_ids, start=1)
    ]
    shop.requests += [(-100, None, "7"), *shop.requests[:5]]
    shop.grades += [
        (1, "7", 1, None),
        (2, "7.0", 0, SHOP_OPENING_DATE),
        (3, "7", None, cutoff),
    ]
    shop.grades += [(4, "nan", 1, cutoff), (5, "404", 1, cutoff)]
    return shop


def _generate_customer_sales(
    customer_id: str, cycle_days: int, rng: Random, invoice_numbers: count
) -> list[tuple]:
    """Generate purchases from one preferred product group about every `cycle_days` days. The customer may churn."""
    product_group = rng.randrange(6)
    base_quantity = rng.choice((1, 3, 12))
    country = rng.choice(("Estmark", "Estmark", "Norvalia", "nan"))
    day = rng.randrange(STORED_DAYS * 3 // 4)
    end_day = min(day + rng.choice((1, 60, 200, 999, 999)), STORED_DAYS + STREAMED_DAYS)
    sales = []
    while day < end_day:
        time = SHOP_OPENING_DATE + timedelta(day, minutes=rng.randrange(24 * 60))
        for offset_minutes in rng.choice([(0,)] * 12 + [(0, 30), (0, 31), (0, 25, 50)]):
            invoice = str(next(invoice_numbers))
            sold_at = (time + timedelta(minutes=offset_minutes)).isoformat()
            for product in {
                int(rng.triangular(0, 14, 0)) for _ in range(rng.randint(1, 5))
            }:
                code = f"P{product_group}-{product}"
                quantity = base_quantity * rng.randint(1, 3)
                description = rng.choice(("LADLE", "Ladle", "nan"))
                price = 0.25 * (product + 4)
                sales.append(
                    make_line(
                        customer_id,
                        invoice,
                        sold_at,
                        code,
                        quantity,
                        price,
                        description=description,
                        country=country,
                    )
                )
        day += max(1, round(rng.gauss(cycle_days, cycle_days / 6)))
    return sales
