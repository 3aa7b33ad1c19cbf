"""Export a cycle model in XGBoost's JSON format for use by a prediction service."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repurchase import storage
from repurchase.errors import OutputValidationError
from repurchase.models.trees import Node, TreeModel
from repurchase.models.xgboost_json import read_xgboost_model
from repurchase.schemas import CYCLE_FEATURES
from repurchase.sources.tables import small_table

MODEL_FILE = "customer_model.json"

_FORMAT_VERSION = [2, 0, 0]
_NO_PARENT = 2**31 - 1
_TREE_REPORT_SCHEMA = (
    "tree_no int, left_children array<int>, right_children array<int>, split_indices array<int>,"
    " split_conditions array<double>, mean_output double"
)


def export_model(model: TreeModel, mart: DataFrame, out_dir: str) -> TreeModel:
    """Save `folder/customer_model.json`, and return the trees as read back.

    An older file is replaced only after the new one has scored every customer of `mart` exactly as `model` does.
    Numbers keep all their digits in the file; XGBoost itself rounds them to single precision.
    """
    spark = mart.sparkSession
    with storage.replacing_file(
        spark, f"{out_dir}/{MODEL_FILE}", json.dumps(_document(model)).encode()
    ) as temp_path:
        reloaded = read_xgboost_model(spark, temp_path, single_precision=False)
        if not mart.filter(model.prediction() != reloaded.prediction()).isEmpty():
            raise OutputValidationError(
                "The exported model scores some customers differently from its source."
            )
    _base_score, *trees = reloaded.trees
    return TreeModel(trees)


def build_tree_report(model: TreeModel, mart: DataFrame) -> DataFrame:
    """Return one row per tree with its exported node arrays and its mean output over the customers in `mart`."""
    outputs_df = mart.select(F.posexplode(model.tree_outputs()).alias("tree", "output"))
    means = dict(outputs_df.groupBy("tree").avg("output").collect())
    rows = [
        (index, *_to_node_arrays(nodes).values(), means.get(index))
        for index, nodes in enumerate(model.trees)
    ]
    return small_table(mart.sparkSession, rows, _TREE_REPORT_SCHEMA)


def _document(model: TreeModel) -> dict:
    num_trees = len(model.trees)
    num_features = str(len(CYCLE_FEATURES))
    booster_model = {
        "gbtree_model_param": {"num_parallel_tree": "1", "num_trees": str(num_trees)},
        "iteration_indptr": list(range(num_trees + 1)),
        "tree_info": [0] * num_trees,
        "trees": [
            _serialize_tree(tree_id, nodes) for tree_id, nodes in enumerate(model.trees)
        ],
    }
    learner = {
        "attributes": {},
        "feature_names": list(CYCLE_FEATURES),
        "feature_types": [],
        "gradient_booster": {"name": "gbtree", "model": booster_model},
        "learner_model_param": {
            "base_score": "0",
            "num_class": "0",
            "num_feature": num_features,
            "num_target": "1",
        },
        "objective": {
            "name": "reg:squarederror",
            "reg_loss_param": {"scale_pos_weight": "1"},
        },
    }
    return {"learner": learner, "version": _FORMAT_VERSION}


def _to_node_arrays(nodes: Sequence[Node]) -> dict[str, list]:
    return {
        "left_children": [node.left_child if node.feature else -1 for node in nodes],
        "right_children": [node.right_child if node.feature else -1 for node in nodes],
        "split_indices": [
            CYCLE_FEATURES.index(node.feature) if node.feature else 0 for node in nodes
        ],
        "split_conditions": [
            node.threshold if node.feature else node.node_value for node in nodes
        ],
    }


def _serialize_tree(tree_id: int, nodes: Sequence[Node]) -> dict:
    """Serialize one tree. Training statistics get placeholders because they are neither stored nor used in scoring."""
    size = len(nodes)
    parents = {
        child: node_id
        for node_id, node in enumerate(nodes)
        for child in (node.left_child, node.right_child)
    }
    tree_params = {
        "num_deleted": 0,
        "num_feature": len(CYCLE_FEATURES),
        "num_nodes": size,
        "size_leaf_vector": 1,
    }
    return {
        "id": tree_id,
        "tree_param": {name: str(value) for name, value in tree_params.items()},
        **_to_node_arrays(nodes),
        "parents": [parents.get(node_id, _NO_PARENT) for node_id in range(size)],
        "base_weights": [node.node_value for node in nodes],
        "loss_changes": [0.0] * size,
        "sum_hessian": [1.0] * size,
        "default_left": [0] * size,
        "split_type": [0] * size,
        **{
            name: []
            for name in (
                "categories",
                "categories_nodes",
                "categories_segments",
                "categories_sizes",
            )
        },
    }
