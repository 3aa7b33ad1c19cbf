"""Tests for shared storage and relational database access."""

import math
from contextlib import ExitStack

import pytest
from pyspark.sql import functions as F

from repurchase import storage
from repurchase.errors import SettingsError, UnreadableInputError
from repurchase.session import (
    choose_partition_count,
    session_settings,
    repartition_small_scan,
)
from repurchase.sources.database import (
    SETTINGS_PREFIX,
    Database,
    append_transactions,
    read_transactions,
)
from tests.shops import EDGE_CASE_LINES
from tests.support import assert_same_rows, make_line, collect_rows, transactions


@pytest.fixture(scope="module")
def database(spark) -> Database:
    return Database.embedded(spark)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = storage.materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_intermediate_tables_are_deleted_on_exit(spark):
    with storage.IntermediateTables(spark, "job") as intermediate_tables:
        intermediate_df = intermediate_tables.materialize(
            spark.range(9).repartition(2), "numbers"
        )
        files = intermediate_df.inputFiles()
        result_df = storage.materialize(intermediate_df, "result")
    assert result_df.count() == 9 and not any(
        storage.exists(spark, file) for file in files
    )


def test_checkpoint_dir_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        storage.create_scratch_dir(spark, "anything")


def test_contains_path():
    assert storage.contains_path(
        "/data/mart/", "file:///data/mart"
    ) and storage.contains_path("s3a://shop", "s3a://shop/lines")
    assert not storage.contains_path(
        "/data/mart", "/data/mart2"
    ) and not storage.contains_path("s3a://shop/a", "s3a://other/a")


def test_session_settings_are_restored_after_overlapping_contexts(spark):
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(session_settings(spark, {"spark.repurchase.example": "1"}))
        second.enter_context(session_settings(spark, {"spark.repurchase.example": "2"}))
        first.close()
        assert spark.conf.get("spark.repurchase.example") == "2"
    assert spark.conf.get("spark.repurchase.example", None) is None


def test_partition_counts(spark):
    assert [
        choose_partition_count(spark, row_count, 10, 100)
        for row_count in (0, 25, 300, 1001)
    ] == [1, 2, 4, 11]
    assert [
        repartition_small_scan(
            spark.range(9, numPartitions=count)
        ).rdd.getNumPartitions()
        for count in (1, 3, 9)
    ] == [4, 3, 9]


def test_transactions_round_trip_through_database(spark, database):
    append_transactions(transactions(spark, EDGE_CASE_LINES), database, "sales")
    expected = [
        (*row[:5], row[5] if math.isfinite(row[5] or 0) else None, *row[6:])
        for row in EDGE_CASE_LINES
    ]
    assert_same_rows(read_transactions(spark, database, "sales"), expected)


def test_overwrite_and_range_partitioned_read(spark, database):
    for start, end in ((0, 100), (-3, 2), (5, 6), (0, 0)):
        database.overwrite(spark.range(start, end), "numbers")
        assert sorted(collect_rows(database.read(spark, "numbers", split_by="id"))) == [
            (n,) for n in range(start, end)
        ]


def test_overwrite_rewrites_when_task_retry_inserts_duplicates(
    spark, database, monkeypatch
):
    original_append = Database.append
    append_calls = []

    def append_with_duplicates_once(self, df, table):
        original_append(self, df if append_calls else df.union(df), table)
        append_calls.append(table)

    monkeypatch.setattr(Database, "append", append_with_duplicates_once)
    database.overwrite(spark.range(5), "retried")
    assert (
        database.read(spark, "retried", split_by="id").count() == 5
        and len(append_calls) == 2
    )


def test_failed_overwrite_preserves_existing_rows_and_drops_staging_table(spark):
    database = Database.embedded(spark)
    database.create(spark, "served", spark.range(0).schema, unique=["id"])
    database.overwrite(spark.range(3), "served")
    for failing_df in (
        spark.range(9).selectExpr("1 DIV (id - 8) AS id"),
        spark.range(9).selectExpr("id % 2 AS id"),
    ):
        with pytest.raises(Exception, match="DIVIDE_BY_ZERO|duplicate key"):
            database.overwrite(failing_df, "served")
    assert_same_rows(database.read(spark, "served", split_by="id"), spark.range(3))
    tables_df = spark.read.jdbc(database.url, "SYS.SYSTABLES").filter("TABLETYPE = 'T'")
    assert collect_rows(tables_df.select("TABLENAME")) == [("SERVED",)]


def test_outliers_do_not_skew_read_partitions(spark, database):
    times = ["1900-01-01", "9999-01-01"]
    times += [
        f"2024-{month:02}-{day:02}" for month in range(1, 9) for day in range(1, 21)
    ]
    df = transactions(
        spark,
        [make_line(time=time, quantity=n or 2**31 - 1) for n, time in enumerate(times)],
    )
    append_transactions(df, database, "outliers")
    for column in ("invoice_date", "quantity"):
        sizes_df = (
            database.read(spark, "outliers", split_by=column)
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert (
            sum(size for _, size in collect_rows(sizes_df)) == len(times)
            and sizes_df.agg(F.max("count")).first()[0] <= 22
        )


def test_point_lookup_avoids_table_scan(spark, database, monkeypatch):
    df = spark.range(2**53, 2**53 + 3).selectExpr(
        "id", "int(id % 4) AS small", "0.1D AS share"
    )
    database.overwrite(df, "keyed")
    monkeypatch.delattr(Database, "_select")
    fetched = [
        collect_rows(database.fetch(spark, "keyed", df.schema, "id", key))
        for key in (2**53 + 1, 404)
    ]
    assert fetched == [[(2**53 + 1, 1, 0.1)], []]
    with pytest.raises(UnreadableInputError):
        database.fetch(spark, "absent", df.schema, "id", 1)


def test_reading_missing_table_raises_error(spark, database):
    with pytest.raises(UnreadableInputError, match="absent"):
        read_transactions(spark, database, "absent")


def test_credentials_load_from_settings_and_repr_hides_password(spark):
    assert Database.from_settings(spark) is None
    # Dummy credentials for this test.
    credentials = {
        "url": "jdbc:postgresql://db.invalid/shop",
        "user": "etl",
        "password": "made-up-secret",
    }
    with session_settings(
        spark, {SETTINGS_PREFIX + name: value for name, value in credentials.items()}
    ):
        database = Database.from_settings(spark)
    assert database == Database(**credentials) and "made-up-secret" not in repr(
        database
    )
