"""Load a cycle model from XGBoost's JSON format, so that externally trained models can still be served."""

import json
import math
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from repurchase import storage
from repurchase.errors import InvalidModelError, UnreadableInputError
from repurchase.models.trees import Node, TreeModel
from repurchase.schemas import CYCLE_FEATURES

MAX_FILE_BYTES = 64 << 20


def read_xgboost_model(
    spark: SparkSession, path: str, single_precision: bool = True
) -> TreeModel:
    """Load a squared-error tree ensemble from `path`. `single_precision` reproduces XGBoost's float32 comparisons."""
    if len(storage.glob_paths(spark, path)) != 1:
        raise UnreadableInputError(f"Expected one model file at {path}.")
    file = (
        spark.read.format("binaryFile")
        .load(path)
        .filter(F.col("length") <= MAX_FILE_BYTES)
        .first()
    )
    if file is None:
        raise InvalidModelError(
            f"{path} is empty or larger than {MAX_FILE_BYTES} bytes."
        )
    try:
        return _parse_learner(
            json.loads(file.content)["learner"],
            _to_double_threshold if single_precision else float,
        )
    except (
        LookupError,
        TypeError,
        ValueError,
        ArithmeticError,
        RecursionError,
    ) as error:
        raise InvalidModelError(
            f"{path} is not an XGBoost tree model in JSON."
        ) from error


def _parse_learner(learner: dict, threshold: Callable[[float], float]) -> TreeModel:
    """Parse the learner, prepending its base score (a one-element list in newer files) as a single-leaf tree."""
    booster = learner["gradient_booster"]
    objective = learner["objective"]["name"]
    if (booster["name"], objective) != ("gbtree", "reg:squarederror"):
        raise InvalidModelError(
            f"A {booster['name']} model for {objective} is no plain sum of regression trees."
        )
    feature_names = learner.get("feature_names") or CYCLE_FEATURES
    base_score = float(learner["learner_model_param"]["base_score"].strip("[]"))
    trees = [
        _parse_nodes(tree, feature_names, threshold)
        for tree in booster["model"]["trees"]
    ]
    return TreeModel([[Node.leaf(base_score)], *trees])


def _parse_nodes(
    tree: dict, feature_names: Sequence[str], threshold: Callable[[float], float]
) -> list[Node]:
    """Parse a tree's nodes. `split_conditions` holds the threshold for a split node and the output for a leaf."""
    children = list(zip(tree["left_children"], tree["right_children"], strict=True))
    split_conditions = tree["split_conditions"]
    cover = tree["sum_hessian"]

    def mean_output(node_id: int) -> float:
        left, right = children[node_id]
        if left < 0:
            return float(split_conditions[node_id])
        return (mean_output(left) * cover[left] + mean_output(right) * cover[right]) / (
            cover[left] + cover[right]
        )

    def parse_node(node_id: int) -> Node:
        left, right = children[node_id]
        if left < 0:
            return Node.leaf(mean_output(node_id))
        feature = feature_names[tree["split_indices"][node_id]]
        return Node(
            feature,
            threshold(split_conditions[node_id]),
            left,
            right,
            mean_output(node_id),
        )

    return [parse_node(node_id) for node_id in range(len(children))]


def _to_double_threshold(threshold: float) -> float:
    """Return the smallest double that is not below `threshold` under XGBoost's float32 comparison."""
    threshold_f32 = np.float32(threshold)
    midpoint = (
        float(threshold_f32) + float(np.nextafter(threshold_f32, np.float32(-np.inf)))
    ) / 2
    return (
        midpoint
        if np.float32(midpoint) == threshold_f32
        else math.nextafter(midpoint, math.inf)
    )
