"""Influence diagnostics for training rows: leverage and Cook's distance."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit, log1p, try_divide, when

from forecourt.models import least_squares
from forecourt.models.moments import MEAN_COLUMNS
from forecourt.models.training import TrainingResult
from forecourt.operators.encoding import NUMERIC_FEATURES

# Cook's distance is numerically unstable beyond these thresholds.
_MAX_LEVERAGE = 0.999999
_MIN_VARIANCE = 1e-12


def with_influence(train_df: DataFrame, training: TrainingResult) -> DataFrame:
    """Add `fitted`, `leverage` and `cooks_distance` to a model's training data.

    With one indicator per fuel type, a row's leverage is the reciprocal of its group's row count
    plus its squared distance from the group means, normalised by the within-group scatter. Matrix
    sizes are therefore independent of the number of rows and fuel types. Cook's distance is null
    for rows with leverage near 1, and for all rows if the fit is perfect.
    """
    by_fuel = training.moments.by_fuel
    summary = training.moments.summary
    axes = least_squares.decompose_scatter(summary.within[:-1, :-1])[0].T.tolist()
    deviations = [col(feature) - col(f"mean_{feature}") for feature in NUMERIC_FEATURES]
    scores = (
        sum(deviation * weight for deviation, weight in zip(deviations, axis))
        for axis in axes
    )
    leverage_expr = least(
        1 / col("weight") + sum(score**2 for score in scores), lit(1.0)
    )

    num_params = summary.fuel_means.weight + len(axes)
    residual_dof = summary.total.weight - num_params
    rss = least_squares.residual_sum_of_squares(training.model.coefficients, summary)
    variance = rss / residual_dof if residual_dof > 0 else 0.0
    leverage = col("leverage")
    residual = log1p("price") - col("fitted")
    distance = try_divide(
        residual**2 * leverage, num_params * variance * (1 - leverage) ** 2
    )
    is_defined = (leverage <= _MAX_LEVERAGE) & lit(variance >= _MIN_VARIANCE)

    means = by_fuel.narrowed_to(
        by_fuel.table.select("fuel_type", "weight", *MEAN_COLUMNS)
    )
    joined_df = means.join_to(training.model.predict(train_df), ["fuel_type"])
    return joined_df.withColumn("leverage", leverage_expr).select(
        *train_df.columns,
        "fitted",
        leverage,
        when(is_defined, distance).alias("cooks_distance"),
    )
