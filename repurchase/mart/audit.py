"""Mart audits: column profiling, percentiles, feature correlations and feature drift."""

import logging
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repurchase import schemas
from repurchase.errors import OutputValidationError
from repurchase.functions.rows import round_sum
from repurchase.mart.features import INTERVAL_FEATURES
from repurchase.operators.ranking import count_edges_below, compute_quantile_edges

log = logging.getLogger(__name__)

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# Approximate percentiles have a relative rank error of at most 1 / accuracy.
_PERCENTILE_ACCURACY = 5000

_DRIFT_BINS = 10
_DRIFT_DECIMALS = 6
_DRIFT_SMOOTHING = 0.5


def profile_columns(
    mart: DataFrame, columns: Sequence[str] = INTERVAL_FEATURES
) -> DataFrame:
    """Compute each column's type, null count and summary statistics, plus the customer count, in a single pass."""
    types = dict(mart.dtypes)

    def build_column_stats(name: str) -> Column:
        value = F.col(name).cast("double")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(types[name]).alias("data_type"),
            F.count(value).alias("value_count"),
            F.count_if(value.isNull()).alias("null_count"),
            F.avg(value).alias("mean_value"),
            F.stddev_samp(value).alias("stddev_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.count("*").alias("total_customers"),
        )

    return mart.agg(F.array(*map(build_column_stats, columns)).alias("columns")).select(
        F.inline("columns")
    )


def validate_no_nulls(mart: DataFrame) -> None:
    """Raise `OutputValidationError` if any mart column contains nulls."""
    column_stats = profile_columns(mart, mart.columns).collect()
    if columns_with_nulls := [
        row.column_name for row in column_stats if row.null_count
    ]:
        raise OutputValidationError(
            f"The mart has nulls in {', '.join(columns_with_nulls)}."
        )
    log.info(
        "The mart holds %d customers and no nulls.", column_stats[0].total_customers
    )


def compute_approx_percentiles(
    mart: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Approximate the percentiles of every feature, using mergeable sketches to avoid a sort."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        mart.unpivot([], schemas.MART.names[1:], "column_name", "value")
        .groupBy("column_name")
        .agg(
            F.percentile_approx("value", probabilities, _PERCENTILE_ACCURACY).alias(
                "estimate"
            )
        )
        .withColumn("percentile", F.lit(list(percentiles)))
        .select("column_name", F.inline(F.arrays_zip("percentile", "estimate")))
    )


def compute_correlations(customers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations in a single pass. A correlation is null if either column is constant."""
    stddev_sql = {
        name: f"if(min({name}) < max({name}), stddev_pop({name}), NULL)"
        for name in columns
    }
    pairs = [
        F.expr(
            f"named_struct('column_a', '{a}', 'column_b', '{b}', 'customers', count(*),"
            f" 'correlation', try_divide(covar_pop({a}, {b}), {stddev_sql[a]} * {stddev_sql[b]}))"
        )
        for a, b in combinations(sorted(columns), 2)
    ]
    clamped = F.when(F.abs("correlation") > 1, F.signum("correlation")).otherwise(
        F.col("correlation")
    )
    return (
        customers.agg(F.array(*pairs).alias("pairs"))
        .select(F.inline("pairs"))
        .withColumn("correlation", clamped)
    )


def compute_drift(
    old_mart: DataFrame,
    new_mart: DataFrame,
    features: Sequence[str] = schemas.CYCLE_FEATURES,
) -> DataFrame:
    """Compute each feature's population stability index (PSI), binning both marts by the old mart's exact deciles."""

    def unpivot_features(mart: DataFrame, side: str) -> DataFrame:
        values = mart.unpivot([], list(features), "feature", side)
        return values.withColumn("rounded", round_sum(F.col(side), _DRIFT_DECIMALS))

    bin_edges = compute_quantile_edges(
        unpivot_features(old_mart, "old"), ["feature"], "rounded", _DRIFT_BINS
    )
    sides = ("old", "new")
    feature_window = Window.partitionBy("feature")
    bins = (
        unpivot_features(old_mart, "old")
        .unionByName(unpivot_features(new_mart, "new"), allowMissingColumns=True)
        .join(F.broadcast(bin_edges), "feature")
        .groupBy(
            "feature", count_edges_below(F.col("rounded"), F.col("edges")).alias("bin")
        )
        .agg(
            *(F.count(side).alias(f"{side}_count") for side in sides),
            *(F.sum(side).alias(side) for side in sides),
        )
        .withColumns(
            {
                f"{side}_customers": F.sum(f"{side}_count").over(feature_window)
                for side in sides
            }
        )
    )
    populated_bins_psi = F.sum(_psi_term(F.col("old_count"), F.col("new_count")))
    empty_bins_psi = (_DRIFT_BINS - F.count("*")) * _psi_term(F.lit(0), F.lit(0))
    return bins.groupBy("feature", "old_customers", "new_customers").agg(
        *(
            F.try_divide(F.sum(side), F.col(f"{side}_customers")).alias(f"{side}_mean")
            for side in sides
        ),
        (populated_bins_psi + empty_bins_psi).alias("psi"),
    )


def _psi_term(old_count: Column, new_count: Column) -> Column:
    """Return one bin's PSI contribution. Additive smoothing keeps both shares above zero."""
    old_share = (old_count + _DRIFT_SMOOTHING) / (
        F.col("old_customers") + _DRIFT_SMOOTHING * _DRIFT_BINS
    )
    new_share = (new_count + _DRIFT_SMOOTHING) / (
        F.col("new_customers") + _DRIFT_SMOOTHING * _DRIFT_BINS
    )
    return (new_share - old_share) * F.ln(new_share / old_share)
