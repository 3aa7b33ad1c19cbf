"""Classify every customer as VIP or Regular with a model trained on a staff-labelled subset."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repurchase.errors import UnreadableInputError
from repurchase.functions.customers import customer_number
from repurchase.functions.metrics import has_multiple_values
from repurchase.models.learning import (
    TRAIN,
    feature_vector,
    in_split,
    build_training_set,
    with_split,
)
from repurchase.schemas import BEHAVIOUR_FEATURES
from repurchase.storage import exists, materialize

VIP, REGULAR = "VIP", "Regular"
UNLABELLED = "unlabelled"


def with_labels(mart: DataFrame, grades: DataFrame) -> DataFrame:
    """Add `is_vip` from each customer's latest valid label, treating a null `graded_at` as oldest."""
    labels = (
        grades.withColumn("customer_id", customer_number(F.col("customer_id")))
        .filter(F.col("is_vip").isin(0, 1))
        .groupBy("customer_id")
        .agg(F.max_by("is_vip", F.struct("graded_at", "grade_id")).alias("is_vip"))
    )
    return mart.join(labels, "customer_id", "left")


def build_labelled_dataset(mart: DataFrame, grades: DataFrame) -> DataFrame:
    """Add `is_vip` and `split` to the mart, assigning customers without a label to the "unlabelled" split."""
    split = F.when(F.col("is_vip").isNull(), UNLABELLED).otherwise(F.col("split"))
    return materialize(
        with_split(with_labels(mart, grades)).withColumn("split", split),
        "labelled-customers",
    )


def learn(customers: DataFrame, model_path: str) -> bool:
    """Fit and save a model on the train split from `build_labelled_dataset`. Return False if a class is missing.

    Labels are scarce and noisy, so logistic regression is used: it resists overfitting and gives
    well-calibrated probabilities.
    """
    train_df = customers.filter(in_split(TRAIN))
    if not train_df.agg(has_multiple_values(F.col("is_vip"))).first()[0]:
        return False
    training_set = build_training_set(train_df, _features(), F.col("is_vip"))
    LogisticRegression(regParam=1e-3, tol=1e-4).fit(
        training_set
    ).write().overwrite().save(model_path)
    return True


def grade(customers: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's predicted `grade` and its `probability_pct`. Both are null if a feature is missing."""
    if not exists(customers.sparkSession, model_path):
        raise UnreadableInputError(f"No grading model at {model_path}.")
    model = LogisticRegressionModel.load(model_path)
    scored = model.transform(
        customers.withColumn(
            "features", feature_vector(list(map(F.zeroifnull, _features())))
        )
    )
    has_all_features = F.forall(
        F.array(*_features()), lambda value: value.isNotNull() & ~F.isnan(value)
    )
    graded = _with_grades(
        scored, F.when(has_all_features, vector_to_array(F.col("probability"))[1])
    )
    return graded.select(*customers.columns, "grade", "probability_pct")


def train_and_grade(mart: DataFrame, grades: DataFrame, model_path: str) -> DataFrame:
    """Train, save and reload a model, then grade all customers. Grades are null if training is skipped."""
    customers = build_labelled_dataset(mart, grades)
    if learn(customers, model_path):
        graded = grade(customers, model_path)
    else:
        graded = _with_grades(customers, F.lit(None).cast("double"))
    return graded.select("customer_id", "is_vip", "split", "grade", "probability_pct")


def _features() -> list[Column]:
    return [F.log1p(name) for name in BEHAVIOUR_FEATURES]


def _with_grades(customers: DataFrame, vip_probability: Column) -> DataFrame:
    return customers.withColumns(
        {
            "grade": F.when(vip_probability > 0.5, VIP).when(
                vip_probability <= 0.5, REGULAR
            ),
            "probability_pct": F.round(
                100 * F.greatest(vip_probability, 1 - vip_probability), 2
            ),
        }
    )
