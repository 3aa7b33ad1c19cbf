"""Tests for the train/test split and the outputs saved by cycle model training, tuning and promotion."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from repurchase.mart.sql import CUSTOMER_MART
from repurchase.models import cycle, queries
from repurchase.models.boosting import BoostingSettings
from repurchase.models.learning import with_split
from repurchase.models.trees import Node, TreeModel
from repurchase.schemas import CYCLE_FEATURES, CYCLE_TARGET
from tests.shops import MODEL
from tests.support import assert_matches_sql, collect_rows, run_sql

FAST_BOOSTING_SETTINGS = BoostingSettings(trees=2, max_depth=3)


@pytest.fixture(scope="module")
def mart(spark, habitual_shop):
    return spark.createDataFrame(run_sql(CUSTOMER_MART, habitual_shop))


def test_split_is_uniform_and_depends_only_on_customer_id(spark, large_shop):
    split_df = queries.train_test_assignment(spark, large_shop)
    columns = ", ".join(("customer_id", *CYCLE_FEATURES, CYCLE_TARGET))
    assert_matches_sql(
        split_df.drop("split"), f"SELECT {columns} FROM ({CUSTOMER_MART})", large_shop
    )
    split_by_customer = dict(
        sorted(collect_rows(split_df.select("customer_id", "split")))
    )
    is_test = np.array([split == "test" for split in split_by_customer.values()])
    for chunk in (is_test, *np.array_split(is_test, 2)):
        assert abs(chunk.mean() - 0.2) <= 2 / math.sqrt(len(chunk))
    subset_df = with_split(
        split_df.select("customer_id").filter("customer_id % 7 = 0").repartition(5)
    )
    assert dict(collect_rows(subset_df)).items() <= split_by_customer.items()


def test_tuning_saves_best_model_and_hyperparameters(spark, mart, tmp_path):
    (best,) = (
        cycle.tune_hyperparameters(mart, str(tmp_path), depths=(1, 3), sizes=(1, 3))
        .filter("chosen")
        .collect()
    )
    settings = spark.read.json(f"{tmp_path}/settings").first()
    assert (settings.max_depth, settings.trees) == (best.max_depth, best.trees)
    assert len(TreeModel.load(spark, f"{tmp_path}/model").trees) == best.trees


def test_model_with_equal_mae_is_not_promoted(spark, mart, tmp_path):
    TreeModel([[Node.leaf(-50.0)]]).save(spark, f"{tmp_path}/model")
    for _ in range(2):
        cycle.promote_if_better(
            mart, f"{tmp_path}/model", f"{tmp_path}/decisions", FAST_BOOSTING_SETTINGS
        )
    first, second = (
        spark.read.json(f"{tmp_path}/decisions").orderBy("decided_at").collect()
    )
    assert (
        first.promoted
        and not second.promoted
        and first.new_mae == second.saved_mae == second.new_mae
    )


def test_training_is_independent_of_test_labels_and_row_order(spark, mart, tmp_path):
    corrupted_target = F.when(F.col("split") == "test", 1e6).otherwise(
        F.col(CYCLE_TARGET)
    )
    corrupted_mart = (
        with_split(mart)
        .withColumn(CYCLE_TARGET, corrupted_target)
        .drop("split")
        .repartition(5, "monetary")
    )
    cycle.train(mart, f"{tmp_path}/one", FAST_BOOSTING_SETTINGS)
    cycle.train(corrupted_mart, f"{tmp_path}/other", FAST_BOOSTING_SETTINGS)
    assert TreeModel.load(spark, f"{tmp_path}/one") == TreeModel.load(
        spark, f"{tmp_path}/other"
    )


def test_retrain_with_too_few_repeat_buyers_keeps_saved_model(spark, mart, tmp_path):
    MODEL.save(spark, f"{tmp_path}/model")
    undersized_mart = (
        cycle.filter_repeat_buyers(mart)
        .limit(9)
        .union(mart.filter(F.col(CYCLE_TARGET) == 0))
    )
    assert cycle.retrain(undersized_mart, f"{tmp_path}/model") is None
    assert TreeModel.load(spark, f"{tmp_path}/model") == MODEL
