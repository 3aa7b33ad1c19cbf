"""Tests for physical plan properties that matter at scale but cannot be verified from results on small datasets."""

import re

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repurchase import schemas
from repurchase.analytics.affinity import find_top_copurchases
from repurchase.analytics.baskets import Baskets
from repurchase.ingest.messages import to_transactions, encode_payloads
from repurchase.ingest.upkeep import copy_table, find_duplicate_candidates
from repurchase.marketing.scoring import score
from repurchase.mart import features
from repurchase.mart.cleanse import get_sales_with_duplicates
from repurchase.mart.ledger import build_activity_ledger
from repurchase.operators.joins import lookup_join
from repurchase.session import session_settings
from repurchase.sources import export
from repurchase.sources.tables import ShopCatalog, read_month_partitioned_table
from repurchase.streaming import repeats
from tests.shops import MODEL
from tests.support import make_line, transactions


@pytest.fixture
def shop(spark, awkward_shop) -> ShopCatalog:
    return ShopCatalog(spark, awkward_shop)


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_plan_lines(plan: str, label: str) -> str:
    return "\n".join(re.findall(rf"^{label}.*$", plan, re.MULTILINE))


def test_mart_does_not_shuffle_description_column(shop, plan_of):
    plan = plan_of(
        features.build_customer_profiles(build_activity_ledger(shop.transactions()))
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert len(shuffle_inputs) == 4 and not any(
        "description" in columns or "country" in columns for columns in shuffle_inputs
    )
    assert (
        extract_plan_lines(plan, "PushedFilters").count("GreaterThan(quantity,0)") == 2
        and "Join" not in plan
    )


def test_interval_statistics_prune_unused_columns(shop, plan_of):
    read_schema = extract_plan_lines(
        plan_of(features.compute_interval_statistics(shop.transactions())), "ReadSchema"
    )
    assert (
        "invoice_date" in read_schema
        and "description" not in read_schema
        and "stock_code" not in read_schema
    )


def test_duplicate_lookup_pushes_down_date_filter(spark, shop, plan_of):
    plan = plan_of(
        find_duplicate_candidates(
            shop.transactions(),
            transactions(spark, [make_line(time="2024-05-06 10:00")]),
        )
    )
    assert "GreaterThanOrEqual(invoice_date,2024-05-06" in extract_plan_lines(
        plan, "PushedFilters"
    )


def test_duplicate_lookup_prunes_month_partitions(spark, shop, plan_of, tmp_path):
    copy_table(shop.transactions(), str(tmp_path))
    incoming_df = transactions(
        spark,
        [
            make_line(time=time)
            for time in ("2024-05-06 10:00", "1970-01-01 00:00", None)
        ],
    )
    plan = plan_of(
        find_duplicate_candidates(
            read_month_partitioned_table(spark, str(tmp_path), schemas.TRANSACTION),
            incoming_df,
        )
    )
    months = re.search(r"IN \((.*)\)", extract_plan_lines(plan, "PartitionFilters"))[1]
    assert sorted(months.split(",")) == ["1970-01", "2024-05", "undated"]


def test_filters_do_not_duplicate_json_or_csv_parsing(shop, plan_of):
    plan = plan_of(get_sales_with_duplicates(to_transactions(shop.messages())))
    # Expect one expression with two from_json branches: one for simple payloads and a fallback for the rest.
    assert [
        line.count("from_json") for line in plan.splitlines() if "from_json" in line
    ] == [2]
    valid_df = export.parse_export_lines(shop.export_lines()).filter(
        F.col("verdict") == export.VALID
    )
    plan = plan_of(encode_payloads(valid_df))
    assert plan.count("split(") == 1 and "Exchange" not in plan


def test_top_k_applies_partial_limit_before_shuffle(shop, plan_of):
    plan = plan_of(find_top_copurchases(Baskets.of(shop.transactions())))
    assert (
        "row_number(), 5, Partial" in plan
        and "Cartesian" not in plan
        and "NestedLoop" not in plan
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_too_large_to_broadcast_uses_skew_join(spark, plan_of, how):
    skewed_df = spark.range(60_000, numPartitions=6).selectExpr(
        "id", "if(id % 10 > 0, 0, id) AS key"
    )
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    with session_settings(spark, skew_join_settings):
        joined_df = lookup_join(
            skewed_df, skewed_df.groupBy("key").count(), ["key"], how
        )
        totals_df = joined_df.groupBy("key").agg(F.sum(F.hash(*joined_df.columns)))
        totals_df.collect()
    assert "skew=true" in plan_of(totals_df)


def test_stream_is_partially_deduplicated_before_shuffle():
    high = pa.array([5, 5, 1, 5, 1, 5])
    low = pa.array([7, 7, 7, 8, 7, 7])
    assert repeats._first_occurrence_mask(high, low).to_pylist() == [
        True,
        False,
        True,
        True,
        False,
        False,
    ]
