"""Robust regression with Huber loss, limiting the influence of outliers such as mistyped prices."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, lit, when

from forecourt.models import least_squares, linear
from forecourt.models.linear import Coefficients
from forecourt.models.moments import (
    MEAN_COLUMNS,
    VARIABLES,
    FuelMoments,
    Summary,
    to_sql_literals,
    weighted_moments,
)
from forecourt.models.training import TrainingResult
from forecourt.operators import encoding
from forecourt.operators.lookup import Lookup
from forecourt.storage.scratch import stage

# Stop iterating once the relative improvement in loss is within this tolerance.
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class RobustFit:
    """Fitted coefficients, mean training loss, iteration count and convergence status."""

    coefficients: Coefficients
    mean_loss: float
    passes: int
    converged: bool


def fit_huber(
    listings: DataFrame,
    initial_fit: TrainingResult,
    threshold: float = 0.5,
    max_iterations: int = 200,
) -> RobustFit:
    """Minimise the mean Huber loss of the log price by iteratively reweighted least squares.

    The loss is quadratic for residuals up to `threshold` and linear beyond it. Each iteration runs
    one aggregation that computes both the current loss and the statistics for the next fit.
    (MLlib's Huber regression estimates the threshold itself, so it solves a different problem.)
    """
    encoded_df = encoding.apply_target_encoding(
        encoding.log_target(listings), initial_fit.model.encoders
    )
    training_df = stage(encoded_df.select("fuel_type", *VARIABLES))
    moments = initial_fit.moments
    total = initial_fit.moments.summary.total
    aggregates = [
        *Summary.aggregates(to_sql_literals(total.mean)),
        F.sum("loss").alias("loss"),
    ]

    abs_error = col("miss")
    weight = threshold / greatest(abs_error, lit(threshold))
    loss = when(abs_error <= threshold, abs_error * abs_error / 2).otherwise(
        threshold * (abs_error - threshold / 2)
    )

    previous_loss, iterations = float("inf"), 0
    while True:
        terms = least_squares.fit_ols(moments.summary).as_column()
        fuel_cols = (
            "fuel_type",
            least_squares.fuel_effect(terms),
            array(*MEAN_COLUMNS).alias("centre"),
        )
        fuel_lookup = moments.by_fuel.narrowed_to(
            moments.by_fuel.table.select(*fuel_cols)
        )
        weighted_df = (
            fuel_lookup.join_to(training_df, ["fuel_type"])
            .withColumn(
                "miss", F.abs(col("log_price") - linear.predict_log_price(terms))
            )
            .withColumns({"weight": weight, "loss": loss})
        )
        moments_df = weighted_moments(weighted_df, ["fuel_type"], totals=["loss"])
        by_fuel, stats = Lookup.observed(moments_df, *aggregates)
        mean_loss = stats["loss"] / total.weight
        iterations = iterations + 1
        converged = previous_loss - mean_loss <= _TOLERANCE * mean_loss
        if converged or iterations >= max_iterations:
            return RobustFit(
                least_squares.fit_linear_model(moments),
                mean_loss,
                iterations,
                converged,
            )
        moments = FuelMoments(by_fuel, Summary.of(stats, total.mean))
        previous_loss = mean_loss
