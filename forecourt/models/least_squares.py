"""Ordinary least squares from the moments of each fuel type.

With one indicator per fuel type, the slopes depend only on the within-group scatter (the
Frisch-Waugh-Lovell theorem). The linear system therefore stays 4 by 4 regardless of the number of
fuel spellings. Each fuel's effect is its mean residual, computed from its row of the moments table.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col

from forecourt.models.linear import Coefficients, LinearTerms, slope
from forecourt.models.moments import FuelMoments, Moments, Summary
from forecourt.operators.encoding import NUMERIC_FEATURES

# Eigenvalues of the standardised scatter matrix up to this threshold are treated as zero.
_RANK_TOLERANCE = 1e-11


def fit_linear_model(moments: FuelMoments) -> Coefficients:
    """Regress log price on the numeric features and all fuel indicators; see `fit_ols`."""
    terms = fit_ols(moments.summary)
    effects = moments.by_fuel.table.select("fuel_type", fuel_effect(terms.as_column()))
    return terms.with_effects(moments.by_fuel.narrowed_to(effects))


def fit_ols(
    summary: Summary, features: Sequence[str] = NUMERIC_FEATURES
) -> LinearTerms:
    """Return the intercept and slopes of an unpenalised fit on `features` and all fuel indicators.

    The indicators are collinear with the intercept, so the solution is not unique. This returns
    the minimum-norm solution (excluding the intercept), whose fuel effects sum to zero.
    """
    indices = [NUMERIC_FEATURES.index(feature) for feature in features]
    basis, null_space = decompose_scatter(summary.within[np.ix_(indices, indices)])
    solution = basis @ (basis.T @ summary.within[indices, -1])
    if null_space.size:
        # Moving within the null space changes the slopes and fuel effects but not the predictions.
        # The small `scatter_root` matrix has the same sums of squares as all the centred fuel means.
        means_scatter = summary.fuel_means.scatter
        scatter_root = decompose_scatter(means_scatter)[0].T @ means_scatter
        norm_matrix = np.vstack([np.eye(len(indices)), scatter_root[:, indices]])
        target = np.concatenate([np.zeros(len(indices)), scatter_root[:, -1]])
        solution += (
            null_space
            @ np.linalg.lstsq(
                norm_matrix @ null_space, target - norm_matrix @ solution
            )[0]
        )

    slopes = np.zeros(len(NUMERIC_FEATURES))
    slopes[indices] = solution
    intercept = summary.fuel_means.mean @ np.append(-slopes, 1.0)
    return LinearTerms(float(intercept), tuple(slopes.tolist()))


def fuel_effect(terms: Column) -> Column:
    """Compute `fuel_effect`, the mean residual under `terms`, from a row of per-fuel means."""
    effect = col("mean_log_price")
    for feature in NUMERIC_FEATURES:
        effect -= slope(terms, feature) * col(f"mean_{feature}")
    return (effect - terms["intercept"]).alias("fuel_effect")


def pool_fuel_types(summary: Summary) -> Summary:
    """Pool all fuel types into one group, for a fit on the numeric features only."""
    total = summary.total
    return Summary(
        total, total.scatter, Moments(1.0, total.mean, np.zeros_like(total.scatter))
    )


def residual_sum_of_squares(fit: LinearTerms, summary: Summary) -> float:
    """Return the log-scale residual sum of squares of a least-squares fit on its training data."""
    contrast = np.append(-np.array(fit.slopes), 1.0)
    return max(float(contrast @ summary.within @ contrast), 0.0)


def log_scale_r2(fit: LinearTerms, summary: Summary) -> float | None:
    """Return the in-sample, log-scale R-squared of an OLS fit, or None with fewer than two rows."""
    if summary.total.weight < 2:
        return None
    total_sum_squares = float(summary.total.scatter[-1, -1])
    return (
        max(1 - residual_sum_of_squares(fit, summary) / total_sum_squares, 0.0)
        if total_sum_squares > 0
        else 1.0
    )


def decompose_scatter(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a whitening basis and a unit-norm null space basis of `scatter`, as column vectors."""
    size = len(scatter)
    has_variance = np.diag(scatter) > 0
    scaling = np.eye(size)[:, has_variance] / np.sqrt(np.diag(scatter)[has_variance])
    eigvals, eigvecs = np.linalg.eigh(scaling.T @ scatter @ scaling)
    is_nonzero = eigvals > _RANK_TOLERANCE
    # Zero out round-off error in the null vectors; very different feature scales would amplify it.
    null_vectors = np.where(
        np.abs(eigvecs[:, ~is_nonzero]) > _RANK_TOLERANCE, eigvecs[:, ~is_nonzero], 0.0
    )
    null_space = np.hstack([scaling @ null_vectors, np.eye(size)[:, ~has_variance]])
    return scaling @ eigvecs[:, is_nonzero] / np.sqrt(
        eigvals[is_nonzero]
    ), null_space / np.linalg.norm(null_space, axis=0)
