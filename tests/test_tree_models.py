"""Tests for tree model persistence, validation on load and conversion from other formats."""

import json
import math

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from repurchase import schemas
from repurchase.errors import (
    InvalidModelError,
    OutputValidationError,
    UnreadableInputError,
)
from repurchase.models import trees, xgboost_export
from repurchase.models.boosting import to_tree_model
from repurchase.models.learning import feature_vector
from repurchase.models.trees import Node, TreeModel
from repurchase.models.xgboost_json import read_xgboost_model
from repurchase.schemas import CYCLE_FEATURES
from repurchase.sources.tables import small_table
from tests.shops import MODEL
from tests.support import as_pandas, collect_rows

LEAF = Node.leaf(1.0)


def test_save_overwrites_existing_model(spark, tmp_path):
    for model in (MODEL, MODEL.first(1)):
        model.save(spark, f"{tmp_path}/new/folder")
        assert TreeModel.load(spark, f"{tmp_path}/new/folder") == model


def test_failed_save_preserves_existing_model(spark, tmp_path, monkeypatch):
    small_table(spark, list(enumerate(MODEL.trees)), schemas.TREE).write.parquet(
        f"{tmp_path}/model"
    )
    for existing_model in (MODEL, MODEL.first(2)):
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="disk full"
        ):
            patch.setattr(
                trees,
                "small_table",
                lambda *_: spark.range(1).where(F.raise_error("disk full").isNull()),
            )
            MODEL.first(1).save(spark, f"{tmp_path}/model")
        assert TreeModel.load(spark, f"{tmp_path}/model") == existing_model
        MODEL.first(2).save(spark, f"{tmp_path}/model")


def test_export_overwrites_existing_file_only_if_predictions_match(
    spark, tmp_path, monkeypatch
):
    mart = spark.range(50).withColumns(dict.fromkeys(CYCLE_FEATURES, F.col("id")))
    export_dir = tmp_path / "new/folder"
    for model in (MODEL, MODEL.first(2)):
        xgboost_export.export_model(model, mart, str(export_dir))
    mismatched_document = xgboost_export._document(MODEL.first(1))
    monkeypatch.setattr(xgboost_export, "_document", lambda _: mismatched_document)
    with pytest.raises(OutputValidationError):
        xgboost_export.export_model(MODEL, mart, str(export_dir))
    (model_file,) = export_dir.glob("[!.]*")
    learner = json.loads(model_file.read_text())["learner"]
    assert model_file.name == "customer_model.json" and learner[
        "feature_names"
    ] == list(CYCLE_FEATURES)
    assert len(learner["gradient_booster"]["model"]["trees"]) == 2
    assert len(read_xgboost_model(spark, str(model_file)).trees) == 3


@pytest.mark.parametrize(
    ("nodes", "fault"),
    [
        ([], "no node at position 0"),
        ([Node("recency", 1.0, 1, 2, 0.0), LEAF], "no node at position 2"),
        ([Node("recency", 1.0, -1, 1, 0.0), LEAF], "no node at position -1"),
        ([Node("recency", 1.0, None, 1, 0.0), LEAF], "no node at position None"),
        ([Node("shoe_size", 1.0, 1, 1, 0.0), LEAF], "unknown feature"),
        ([Node("recency", None, 1, 1, 0.0), LEAF], "no threshold"),
        ([Node("recency", 1.0, 0, 1, 0.0), LEAF], "circle"),
        ([Node.leaf(math.nan)], "no value"),
    ],
)
def test_load_rejects_malformed_trees(spark, tmp_path, nodes, fault):
    small_table(spark, [(0, [LEAF]), (1, nodes)], schemas.TREE).write.parquet(
        f"{tmp_path}/model"
    )
    with pytest.raises(InvalidModelError, match=fault):
        TreeModel.load(spark, f"{tmp_path}/model")


def test_load_rejects_missing_and_oversized_models(spark, tmp_path, monkeypatch):
    with pytest.raises(UnreadableInputError):
        TreeModel.load(spark, f"{tmp_path}/model")
    MODEL.save(spark, f"{tmp_path}/model")
    monkeypatch.setattr(trees, "MAX_NODES", 5)
    with pytest.raises(InvalidModelError, match="at most 5"):
        TreeModel.load(spark, f"{tmp_path}/model")


def test_converted_model_matches_spark_predictions_including_at_thresholds(spark):
    def make_feature_grid(step: float):
        features = {
            name: F.pmod(F.hash("id", F.lit(name)), F.lit(9)) * step
            for name in CYCLE_FEATURES
        }
        return (
            spark.range(300, numPartitions=1)
            .withColumns(features)
            .withColumn("features", feature_vector(features))
        )

    label = F.col("recency") * F.col("frequency") - F.col("last_purchase_interval")
    gbt_model = GBTRegressor(maxIter=3, maxDepth=3).fit(
        make_feature_grid(1.0).withColumn("label", label)
    )
    model = to_tree_model(spark, gbt_model)
    converted_cols = {"predicted": model.prediction(), "parts": model.contributions()}
    predictions_pdf = as_pandas(
        gbt_model.transform(make_feature_grid(0.5))
        .withColumns(converted_cols)
        .select("prediction", *converted_cols)
    )
    assert np.allclose(predictions_pdf.prediction, predictions_pdf.predicted)
    assert np.allclose(
        predictions_pdf.prediction, predictions_pdf.parts.map(sum) + model.base_value
    )


def write_xgboost_model(model_dir, objective="reg:squarederror") -> str:
    """Write a hand-built test model in XGBoost's JSON format and return its path."""
    tree = {
        "left_children": [1, -1, -1],
        "right_children": [2, -1, -1],
        "split_indices": [1, 0, 0],
        "split_conditions": [0.1, -2.0, 6.0],
        "sum_hessian": [4.0, 3.0, 1.0],
    }
    learner = {
        "feature_names": ["recency", "weekend_purchase_ratio"],
        "learner_model_param": {"base_score": "[3E1]"},
        "objective": {"name": objective},
        "gradient_booster": {"name": "gbtree", "model": {"trees": [tree]}},
    }
    (model_dir / "model.json").write_text(json.dumps({"learner": learner}))
    return str(model_dir / "model.json")


def test_xgboost_model_splits_in_single_precision(spark, tmp_path):
    model = read_xgboost_model(spark, write_xgboost_model(tmp_path))
    ratios = [0.0, 1.0, *(0.1 + step * 1e-9 for step in range(-9, 9))]
    customers = small_table(
        spark, [(ratio,) for ratio in ratios], "weekend_purchase_ratio double"
    ).to(schemas.MART)
    expected = [
        (28.0 if np.float32(ratio) < np.float32(0.1) else 36.0,) for ratio in ratios
    ]
    assert (
        collect_rows(customers.select(model.prediction())) == expected
        and model.base_value == 30
    )


def test_xgboost_reader_rejects_unsupported_objective_and_non_model_json(
    spark, tmp_path
):
    with pytest.raises(InvalidModelError, match="binary:logistic"):
        read_xgboost_model(spark, write_xgboost_model(tmp_path, "binary:logistic"))
    (tmp_path / "other.json").write_text("[]")
    with pytest.raises(InvalidModelError, match="not an XGBoost"):
        read_xgboost_model(spark, str(tmp_path / "other.json"))
