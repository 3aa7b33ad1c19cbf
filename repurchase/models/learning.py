"""Shared training utilities: train/test splitting, feature vectors and training set partitioning."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repurchase.functions.customers import SEED, in_customer_sample
from repurchase.functions.metrics import has_multiple_values
from repurchase.session import choose_partition_count
from repurchase.storage import get_shared_dir

log = logging.getLogger(__name__)

TRAIN, TEST = "train", "test"

_MIN_ROWS_PER_TASK = 2_000
_MAX_ROWS_PER_TASK = 1_000_000

# Sums of extreme prices can overflow to infinity, which Spark ML rejects. Use the maximum float32 value instead.
_INFINITY_REPLACEMENT = float(np.finfo(np.float32).max)


def with_split(customers: DataFrame) -> DataFrame:
    """Add an 80/20 train/test `split` column. It depends only on the customer ID, so it is stable across runs."""
    return customers.withColumn(
        "split",
        F.when(in_customer_sample(5, F.col("customer_id"), "split"), TEST).otherwise(
            TRAIN
        ),
    )


def in_split(name: str) -> Column:
    """Return a predicate that matches rows in the given split."""
    return F.col("split") == name


def feature_vector(features: Sequence[Column | str]) -> Column:
    """Assemble the features into a Spark ML vector column."""
    return array_to_vector(F.array(*map(_replace_infinity, features)))


def build_training_set(
    df: DataFrame, features: Sequence[Column | str], label: Column
) -> DataFrame | None:
    """Return a checkpointed (features, label) DataFrame, or None if the input is empty.

    Training incurs per-partition overhead on every iteration, so the partition count scales with the row count.
    Rows are partitioned and sorted by value, which makes a seeded fit independent of input order.
    """
    spark, row_count = df.sparkSession, df.count()
    if row_count == 0:
        log.warning(
            "There are no rows to learn from; the model will estimate 0 for everyone."
        )
        return None
    get_shared_dir(spark)
    return (
        df.select(
            "customer_id",
            F.array(*map(_replace_infinity, features)).alias("values"),
            _replace_infinity(label).alias("label"),
        )
        .repartition(
            choose_partition_count(
                spark, row_count, _MIN_ROWS_PER_TASK, _MAX_ROWS_PER_TASK
            ),
            "customer_id",
        )
        .sortWithinPartitions("customer_id", "values")
        .select(array_to_vector(F.col("values")).alias("features"), "label")
        .checkpoint()
    )


def log_standardize(customers: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return the z-score of ln(1 + value) over all customers for each column, or 0 for a constant column."""
    log_columns = [F.log1p(_replace_infinity(name)) for name in columns]
    stats = customers.agg(
        *(
            F.struct(F.avg(x), F.when(has_multiple_values(x), F.stddev_samp(x)))
            for x in log_columns
        )
    ).first()
    return [
        (x - mean) / stddev if stddev else F.lit(0.0)
        for x, (mean, stddev) in zip(log_columns, stats)
    ]


@dataclass(frozen=True, eq=False)
class Forest:
    """A random forest regressor and its feature expressions. Trees are trained in parallel, one pass per level."""

    features: Sequence[Column]
    model: Transformer | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[Column],
        label: Column,
        min_leaf_rows: int = 10,
    ) -> "Forest":
        """Fit a regressor for `label`. Inputs are cast to float32 to mask order-dependent rounding errors in sums."""
        features = [feature.cast("float") for feature in features]
        training_set = build_training_set(df, features, label.cast("float"))
        estimator = RandomForestRegressor(
            numTrees=24,
            maxDepth=7,
            minInstancesPerNode=min_leaf_rows,
            featureSubsetStrategy="0.5",
            seed=SEED,
        )
        return cls(
            features, None if training_set is None else estimator.fit(training_set)
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add predictions as `output_col`. Predictions are 0 if the training set was empty."""
        if self.model is None:
            return df.withColumn(output_col, F.lit(0.0))
        scored = self.model.transform(
            df.withColumn("features", feature_vector(self.features))
        )
        # With very few training rows, a tree may get an empty bootstrap sample and predict NaN.
        return scored.select(
            *df.columns, F.nanvl("prediction", F.lit(0.0)).alias(output_col)
        )


def _replace_infinity(value: Column | str) -> Column:
    value = F.col(value) if isinstance(value, str) else value
    double_value = value.cast("double")
    return F.when(double_value == math.inf, _INFINITY_REPLACEMENT).otherwise(
        double_value
    )
