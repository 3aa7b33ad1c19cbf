"""Helpers for building small test tables and comparing results."""

import json
import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from repurchase import schemas
from repurchase.sources.tables import small_table


def parse_timestamp(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text)


def make_line(
    customer="1",
    invoice="100",
    time="2024-01-01 10:00",
    code="A",
    quantity=1,
    price=1.0,
    **overrides,
) -> tuple:
    """Build one row of the transaction table."""
    description = overrides.get("description", "LADLE")
    country = overrides.get("country", "Estmark")
    return (
        invoice,
        code,
        description,
        quantity,
        parse_timestamp(time),
        price,
        customer,
        country,
        parse_timestamp(time),
    )


def transactions(spark: SparkSession, lines: Iterable[tuple]) -> DataFrame:
    return small_table(spark, list(lines), schemas.TRANSACTION)


def payload(row: tuple) -> bytes:
    """Serialise a transaction row as the JSON payload of its source message."""
    fields = dict(zip(schemas.PAYLOAD.names, row))
    time = fields["invoice_date"]
    return json.dumps(
        fields | {"invoice_date": time and time.isoformat(" ", "minutes")}
    ).encode()


def messages(spark: SparkSession, payloads: Iterable[bytes | None]) -> DataFrame:
    rows = [
        (0, offset, parse_timestamp("2024-01-01"), body)
        for offset, body in enumerate(payloads)
    ]
    return small_table(spark, rows, schemas.MESSAGE)


def as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table if isinstance(table, pa.Table) else table.toArrow()


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in as_arrow(table).columns)))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet file in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(sql))


def sql_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    return run_sql(sql, data_dir).to_pandas()


def as_pandas(result: DataFrame | pa.Table) -> pd.DataFrame:
    return as_arrow(result).to_pandas()


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    actual = as_arrow(result)
    expected = run_sql(sql, data_dir)
    assert [(f.name, f.type.id) for f in actual.schema] == [
        (f.name, f.type.id) for f in expected.schema
    ]
    assert_same_rows(actual, expected)


def mean_absolute_error(actual: pd.Series, predicted: pd.Series | float) -> float:
    return (actual - predicted).abs().mean(skipna=False)


def roc_auc(is_positive: pd.Series, score: pd.Series) -> float:
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    return (score.rank()[is_positive].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, tolerating floating-point error caused by summation order."""
    actual_rows, expected_rows = (
        sorted(
            result if isinstance(result, list) else collect_rows(result), key=_sort_key
        )
        for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _sort_key(row: Sequence) -> tuple[str, str]:
    rounded_floats = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
    return repr([0.0 if isinstance(value, float) else value for value in row]), repr(
        rounded_floats
    )


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    if isinstance(one, dict) and isinstance(other, dict):
        return _values_match(tuple(one.items()), tuple(other.items()))
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_values_match, one, other))
    return one == other
