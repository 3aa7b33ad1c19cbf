"""K-means customer segmentation and nearest neighbour search for VIP lookalikes."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repurchase.functions.customers import SEED
from repurchase.functions.metrics import has_multiple_values
from repurchase.models.grading import with_labels
from repurchase.models.learning import (
    feature_vector,
    log_standardize,
    build_training_set,
)
from repurchase.operators.neighbours import find_nearest_neighbours
from repurchase.schemas import BEHAVIOUR_FEATURES
from repurchase.storage import materialize

_RFM_COLUMNS = ("recency", "frequency", "monetary")


def segment_customers(mart: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each customer's standardised RFM features, k-means segment and distance to the segment centroid."""
    z_columns = [f"z_{name}" for name in _RFM_COLUMNS]
    points = mart.withColumns(
        dict(zip(z_columns, log_standardize(mart, _RFM_COLUMNS)))
    ).select("customer_id", *z_columns)
    # Spark's k-means requires at least two distinct points.
    if not points.agg(has_multiple_values(F.struct(*z_columns))).first()[0]:
        return points.withColumns({"segment": F.lit(0), "distance": F.lit(0.0)})
    training_set = build_training_set(points, z_columns, F.lit(0))
    model = KMeans(
        k=num_segments, seed=SEED, maxIter=60, tol=5e-3, predictionCol="segment"
    ).fit(training_set)
    clustered = model.transform(
        points.withColumn("features", feature_vector(z_columns))
    ).drop("features")
    centroids = clustered.groupBy("segment").agg(
        *(F.avg(name).alias(f"mean_{name}") for name in z_columns)
    )
    distance = F.sqrt(
        sum((F.col(name) - F.col(f"mean_{name}")) ** 2 for name in z_columns)
    )
    return clustered.join(F.broadcast(centroids), "segment").select(
        "customer_id", *z_columns, "segment", distance.alias("distance")
    )


def find_vip_lookalikes(
    mart: DataFrame, grades: DataFrame, k: int = 5, approx_factor: float = 1.05
) -> DataFrame:
    """For each labelled VIP, find the `k` nearest customers not labelled VIP by standardised purchase behaviour.

    Each match is within `approx_factor` times the distance to the true k-th nearest neighbour. A factor of 1
    gives an exact search.
    """
    points = with_labels(mart, grades).select(
        F.col("customer_id").alias("id"),
        F.array(*log_standardize(mart, BEHAVIOUR_FEATURES)).alias("point"),
        F.col("is_vip").eqNullSafe(1).alias("is_vip"),
    )
    points = materialize(points, "behaviour")
    vips, candidates = (
        points.filter(F.col("is_vip") == is_vip).drop("is_vip")
        for is_vip in (True, False)
    )
    matches = find_nearest_neighbours(vips, candidates, k, approx_factor).select(
        "query_id", "neighbour_id", "rank", "distance"
    )
    return matches.toDF("vip_id", "customer_id", "match_rank", "distance")
