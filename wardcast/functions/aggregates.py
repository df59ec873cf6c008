"""Aggregate expressions that return null, never NaN or an error, for undefined statistics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardcast.functions.encoding import nan_to_null


def count_where(condition: Column) -> Column:
    """Count the rows that match a condition.

    Equivalent to ``count_if``, which projects one extra column per count and is much slower when
    an aggregation contains dozens of them.
    """
    return F.count(F.when(condition, 1))


def safe_stddev(value: Column, row_count: Column) -> Column:
    """Return the sample standard deviation, or 0 for a one-row group even if its value is null."""
    return F.when(row_count == 1, 0.0).otherwise(nan_to_null(F.stddev_samp(value)))


def value_range(value: Column) -> Column:
    """Return the maximum minus the minimum."""
    return F.max(value) - F.min(value)


def rmse(label: Column, prediction: Column) -> Column:
    """Compute the root mean squared error over rows where both columns are non-null."""
    error = prediction - label
    return F.sqrt(F.avg(error * error))


def correlation(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation over non-null pairs; null if either column is constant."""
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    corr = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(both_vary, clamp(corr, -1.0, 1.0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
