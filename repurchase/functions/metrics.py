"""Aggregate expressions for regression metrics. Each is null when undefined and skips rows with a null `actual`."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_multiple_values(column: Column) -> Column:
    """Check whether a group has at least two distinct values, avoiding the floating-point error of a variance."""
    return F.min(column) < F.max(column)


def mean_absolute_error(actual: Column, predicted: Column) -> Column:
    """Compute the mean absolute error (MAE) between actual and predicted values."""
    return F.avg(F.abs(actual - predicted))


def r_squared(actual: Column, predicted: Column) -> Column:
    """Compute the coefficient of determination: 1 - MSE / variance of the actual values."""
    return F.when(
        has_multiple_values(actual),
        1 - F.try_divide(F.avg((actual - predicted) ** 2), F.var_pop(actual)),
    )
