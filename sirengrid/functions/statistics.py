"""Aggregate expressions that support partial aggregation and guard against division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    covar_pop,
    signum,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)


def varies(column: str) -> Column:
    """Return whether a group is non-constant. Unlike variance, this is immune to rounding error."""
    return F.min(column) < F.max(column)


def weighted_mean(value: Column, weight: Column) -> Column:
    """Compute the frequency-weighted mean, or null if the total weight is zero or null."""
    return try_divide(F.sum(value * weight), F.sum(weight))


def correlation(x: str, y: str) -> Column:
    """Compute the Pearson correlation, or null if either column is constant."""
    ratio = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    clamped = when(F.abs(ratio) > 1, signum(ratio)).otherwise(ratio)
    return when(varies(x) & varies(y), clamped)


def slope(x: str, y: str) -> Column:
    """Compute the least-squares regression slope of `y` on `x`, or null if `x` is constant."""
    coefficient = when(varies(y), try_divide(covar_pop(x, y), var_pop(x))).otherwise(
        0.0
    )
    return when(varies(x), coefficient)


def intercept(x: str, y: str) -> Column:
    """Compute the least-squares regression intercept of `y` on `x`."""
    return avg(y) - slope(x, y) * avg(x)


def rmse(error: Column, weight: Column | None = None) -> Column:
    """Compute the root mean squared error, optionally weighted."""
    squared_error = error * error
    return sqrt(
        avg(squared_error) if weight is None else weighted_mean(squared_error, weight)
    )


def mae(error: Column, weight: Column | None = None) -> Column:
    """Compute the mean absolute error, optionally weighted."""
    return avg(F.abs(error)) if weight is None else weighted_mean(F.abs(error), weight)


def r_squared(label_column: str, error: Column) -> Column:
    """Compute the coefficient of determination (R-squared), or null if the label is constant."""
    return when(
        varies(label_column), 1 - try_divide(avg(error * error), var_pop(label_column))
    )
