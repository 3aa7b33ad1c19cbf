"""Train gradient-boosted trees with Spark ML and convert them to the library's `TreeModel` format."""

import math
from dataclasses import dataclass, field

from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession

from repurchase.errors import SettingsError
from repurchase.functions.customers import SEED
from repurchase.models.learning import build_training_set
from repurchase.models.trees import MAX_NODES, Node, TreeModel
from repurchase.schemas import CYCLE_FEATURES, CYCLE_TARGET
from repurchase.storage import create_scratch_dir

_THRESHOLDS_PER_FEATURE = 128


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient boosting with squared-error loss."""

    trees: int = field(default=100, metadata={"help": "number of trees"})
    max_depth: int = field(
        default=5, metadata={"help": "most splits from a root to a leaf"}
    )
    learning_rate: float = field(
        default=0.1, metadata={"help": "weight of each further tree"}
    )
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.trees < 1 or self.max_depth < 1 or not 0 < self.learning_rate <= 1:
            raise SettingsError(
                "Trees and depth must be positive, and the learning rate above 0 and at most 1."
            )
        if self.trees * 2 ** (self.max_depth + 1) > MAX_NODES:
            raise SettingsError(
                f"These settings could give a model of more than {MAX_NODES} nodes."
            )


@dataclass(frozen=True)
class BoostingResult:
    """A fitted model and its feature importances (each feature's share of the error reduction)."""

    model: TreeModel
    importances: dict[str, float]


def fit_cycle_model(customers: DataFrame, settings: BoostingSettings) -> BoostingResult:
    """Fit the purchase cycle model on all given mart rows. If the input is empty, the model predicts 0."""
    training_set = build_training_set(
        customers, CYCLE_FEATURES, customers[CYCLE_TARGET]
    )
    if training_set is None:
        return BoostingResult(
            TreeModel([[Node.leaf(0.0)]]), dict.fromkeys(CYCLE_FEATURES, 0.0)
        )
    gbt_model = GBTRegressor(
        maxIter=settings.trees,
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate,
        seed=settings.seed,
        lossType="squared",
        maxBins=_THRESHOLDS_PER_FEATURE,
    ).fit(training_set)
    importances = dict(
        zip(CYCLE_FEATURES, gbt_model.featureImportances.toArray().tolist())
    )
    return BoostingResult(to_tree_model(customers.sparkSession, gbt_model), importances)


def to_tree_model(spark: SparkSession, gbt_model: GBTRegressionModel) -> TreeModel:
    """Convert a GBT model to an equivalent `TreeModel` via its saved files, as PySpark does not expose the nodes."""
    model_path = f"{create_scratch_dir(spark, 'boosting')}/model"
    gbt_model.save(model_path)
    weights = gbt_model.treeWeights
    trees: list[list[Node]] = [[] for _ in weights]
    node_rows = (
        spark.read.parquet(f"{model_path}/data")
        .select("treeID", "nodeData.*")
        .collect()
    )
    for row in sorted(node_rows, key=lambda r: r.id):
        value = row.prediction * weights[row.treeID]
        if row.leftChild < 0:
            node = Node.leaf(value)
        else:
            # Spark ML also routes values equal to the threshold to the left child, so use the next larger float.
            threshold = math.nextafter(row.split.leftCategoriesOrThreshold[0], math.inf)
            node = Node(
                CYCLE_FEATURES[row.split.featureIndex],
                threshold,
                row.leftChild,
                row.rightChild,
                value,
            )
        trees[row.treeID].append(node)
    return TreeModel(trees)
