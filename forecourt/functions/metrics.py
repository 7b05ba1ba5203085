"""Regression metrics as aggregate expressions, computable in a single pass over any grouping."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit, sqrt, try_divide, var_pop, when

# Relative tolerance within which an error is treated as floating-point noise.
_EPSILON = 1e-12


def error_metrics(
    actual: Column, predicted: Column, *metric_names: str
) -> list[Column]:
    """Build the requested aggregates: any of `mae`, `mse`, `rmse`, `r2` and `mean_residual`."""
    metric_fns = {
        "mae": mae,
        "mse": mse,
        "rmse": rmse,
        "r2": r2,
        "mean_residual": mean_residual,
    }
    return [metric_fns[name](actual, predicted).alias(name) for name in metric_names]


def mean_residual(actual: Column, predicted: Column) -> Column:
    """Compute the mean residual, which is positive when the model underpredicts on average."""
    return avg(actual - predicted)


def mae(actual: Column, predicted: Column) -> Column:
    """Compute the mean absolute error."""
    return avg(F.abs(actual - predicted))


def mse(actual: Column, predicted: Column) -> Column:
    """Compute the mean squared error."""
    residual = actual.cast("double") - predicted
    return avg(residual * residual)


def rmse(actual: Column, predicted: Column) -> Column:
    """Compute the root mean squared error."""
    return sqrt(mse(actual, predicted))


def r2(actual: Column, predicted: Column) -> Column:
    """Compute R-squared, which is negative when the fit is worse than predicting the mean.

    Returns null for fewer than two rows. If `actual` is constant, returns 1 for a perfect fit and
    0 otherwise.
    """
    mean_squared_error = mse(actual, predicted)
    is_perfect_fit = sqrt(mean_squared_error) <= _EPSILON * F.abs(
        F.max(actual).cast("double")
    )
    return (
        when(count(actual) < 2, lit(None))
        .when(F.min(actual) == F.max(actual), is_perfect_fit.cast("double"))
        .otherwise(1 - try_divide(mean_squared_error, var_pop(actual)))
    )
