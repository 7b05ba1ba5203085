"""Lasso price models, fitted for any number of penalties from the moments of one training pass.

Most fuel types have a zero coefficient and are pooled into one group. A fuel type enters the active
set only when its gradient exceeds the penalty. Each scan finds at most `variance / penalty**2` such
fuel types, regardless of the number of listings or spellings. Scans repeat until none is added.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sqrt, try_divide

from forecourt.models.least_squares import fuel_effect
from forecourt.models.linear import Coefficients, LinearTerms
from forecourt.models.moments import MEAN_COLUMNS, FuelMoments, Summary, to_sql_literals
from forecourt.operators.lookup import Lookup
from forecourt.sources.tables import create_small_table

# A fit has converged when its relative duality gap is within this tolerance.
_TOLERANCE = 1e-8
_MAX_ITERATIONS = 10_000
_BISECTIONS = 60


@dataclass(frozen=True)
class LassoFit:
    """Coefficients on the original feature scale, with their objective value."""

    coefficients: Coefficients
    objective: float
    converged: bool


@dataclass(frozen=True)
class _Solution:
    plane: LinearTerms
    effects: np.ndarray
    objective: float
    converged: bool


def fit_lasso(moments: FuelMoments, penalties: Sequence[float]) -> list[LassoFit]:
    """Minimise half the mean squared log error plus a penalty times the standardised L1 norm."""
    moments_df = moments.by_fuel.table
    total = moments.summary.total
    is_active, active_fuels, inactive_summary = lit(False), [], moments.summary
    while True:
        solutions = [
            _solve_active_set(moments.summary, active_fuels, inactive_summary, penalty)
            for penalty in penalties
        ]
        for solution, penalty in zip(solutions, penalties, strict=True):
            is_active |= _indicator_gradient(solution.plane, total.weight) > penalty
        next_active = sorted(
            moments_df.where(is_active)
            .select("fuel_type", "weight", *MEAN_COLUMNS)
            .collect()
        )
        if len(next_active) == len(active_fuels):
            return [
                _to_lasso_fit(solution, active_fuels, moments.by_fuel)
                for solution in solutions
            ]
        sums = (
            moments_df.where(~is_active)
            .agg(*Summary.aggregates(to_sql_literals(total.mean)))
            .first()
        )
        active_fuels, inactive_summary = next_active, Summary.of(sums, total.mean)


def _indicator_gradient(terms: LinearTerms, total_weight: float) -> Column:
    """Return the absolute gradient for a standardised fuel indicator whose coefficient is zero."""
    odds = try_divide("weight", total_weight - col("weight"))
    return coalesce(F.abs(fuel_effect(terms.as_column())) * sqrt(odds), lit(0.0))


def _to_lasso_fit(
    solution: _Solution, active_fuels: Sequence[Row], by_fuel: Lookup
) -> LassoFit:
    columns = {"fuel_type": "string", "fuel_effect": "double"}
    rows = zip(
        (fuel.fuel_type for fuel in active_fuels),
        solution.effects.tolist(),
        strict=False,
    )
    active_df = create_small_table(by_fuel.table.sparkSession, columns, rows)
    effects = (
        by_fuel.table.select("fuel_type")
        .join(active_df, "fuel_type", "left")
        .fillna(0.0)
    )
    coefficients = solution.plane.with_effects(by_fuel.narrowed_to(effects))
    return LassoFit(coefficients, solution.objective, solution.converged)


def _solve_active_set(
    summary: Summary,
    active_fuels: Sequence[Row],
    inactive_summary: Summary | None,
    penalty: float,
) -> _Solution:
    """Solve the lasso by coordinate descent, allowing fuel effects only for `active_fuels`.

    Each iteration updates the slopes one at a time, then solves exactly for the intercept and all
    fuel effects given those slopes. Iteration stops once the duality gap is within tolerance.
    """
    total, within = summary.total, summary.within
    groups = [fuel[1:] for fuel in active_fuels]
    if inactive_summary:
        groups.append((inactive_summary.total.weight, *inactive_summary.total.mean))
        within = within + (inactive_summary.total.scatter - inactive_summary.within)
    proportions = np.array(groups)[:, 0] / total.weight
    means = np.array(groups)[:, 1:]
    fuel_std = np.sqrt(proportions * (1 - proportions))
    thresholds = np.where(
        np.arange(len(groups)) < len(active_fuels),
        penalty * fuel_std / proportions,
        np.inf,
    )

    # Standardise the features. Constant features become zero.
    std = np.sqrt(np.diag(total.scatter)[:-1] / total.weight)
    inv_std = np.divide(1, std, out=np.zeros_like(std), where=std > 0)
    scales = np.append(inv_std, float(total.scatter[-1, -1] > 0))
    means = (means - total.mean) * scales
    within = within / total.weight * np.outer(scales, scales)
    covariance = total.scatter / total.weight * np.outer(scales, scales)

    weights = np.zeros(len(std))
    residual_cov = np.zeros(len(scales))
    for _ in range(_MAX_ITERATIONS):
        for j, weight in enumerate(weights):
            weights[j] = _soft_threshold(weight + residual_cov[j], penalty)
            residual_cov -= covariance[j] * (weights[j] - weight)
        contrast = np.append(-weights, 1.0)
        intercept, effects = _solve_fuel_effects(
            means @ contrast, proportions, thresholds
        )
        bias = means @ contrast - intercept - effects
        residual_cov = within @ contrast + means.T @ (proportions * bias)

        mse = contrast @ within @ contrast + proportions @ bias**2
        primal = mse / 2 + penalty * (
            np.abs(weights).sum() + fuel_std @ np.abs(effects)
        )
        dual_scale = penalty / max(np.abs(residual_cov[:-1]).max(), penalty)
        dual = dual_scale * residual_cov[-1] - dual_scale**2 * mse / 2
        if converged := bool(primal - dual <= _TOLERANCE * primal):
            break

    slopes = weights * inv_std
    terms = LinearTerms(
        float(total.mean[-1] + intercept - slopes @ total.mean[:-1]),
        tuple(slopes.tolist()),
    )
    return _Solution(terms, effects, float(primal), converged)


def _solve_fuel_effects(
    residuals: np.ndarray, proportions: np.ndarray, thresholds: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the intercept and the soft-thresholded fuel effects.

    Bisection finds the intercept at which the remaining residuals have a weighted mean of zero.
    """
    low, high = residuals.min(), residuals.max()
    for _ in range(_BISECTIONS):
        intercept = (low + high) / 2
        too_low = (
            proportions @ np.clip(residuals - intercept, -thresholds, thresholds) > 0
        )
        low, high = (intercept, high) if too_low else (low, intercept)
    return intercept, _soft_threshold(residuals - intercept, thresholds)


def _soft_threshold(values: np.ndarray, threshold: np.ndarray | float) -> np.ndarray:
    return values - np.clip(values, -threshold, threshold)
