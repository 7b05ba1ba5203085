"""Sufficient statistics for linear regression: counts, means and scatter matrices.

Moments are computed per fuel type. Misspellings make fuel type cardinality grow with the data, so
the per-fuel moments stay in a DataFrame and only a fixed-size `Summary` is collected for the solver.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from forecourt.operators.encoding import NUMERIC_FEATURES
from forecourt.operators.lookup import Lookup

VARIABLES = (*NUMERIC_FEATURES, "log_price")
MEAN_COLUMNS = tuple(f"mean_{name}" for name in VARIABLES)

_VARIABLE_PAIRS = tuple(combinations_with_replacement(VARIABLES, 2))
# Scatter below these fractions of the underlying sums is treated as floating-point error.
_CANCELLATION_TOLERANCE = 1e-12
_ROUNDING_TOLERANCE = 1e-26


def moment_columns(variables: Sequence[str]) -> list[Column]:
    """Return aggregates for `mean_<a>` and `scatter_<a>_<b>`, the sum of products of deviations."""
    # Long sums accumulate rounding error. Clamping to [min, max] keeps a constant's mean exact.
    means = [
        f"least(greatest(avg({v}), min({v})), max({v})) AS mean_{v}" for v in variables
    ]
    scatters = [
        f"covar_pop({a}, {b}) * count(*) AS {scatter_name(a, b)}"
        for a, b in combinations_with_replacement(variables, 2)
    ]
    return [F.expr(expr) for expr in means + scatters]


def scatter_name(a: str, b: str) -> str:
    """Return the scatter column name for two variables, ordered as in `moment_columns`."""
    return f"scatter_{a}_{b}"


def weighted_moments(
    df: DataFrame,
    group_cols: Sequence[str],
    preaggregated: Sequence[str] = (),
    totals: Sequence[str] = (),
) -> DataFrame:
    """Compute each group's total `weight`, `moment_columns` of `VARIABLES` and sums of `totals`.

    Each row needs a `weight` and its group's `centre`, an array of approximate group means used
    to avoid catastrophic cancellation in the sums of products. For `preaggregated` variables,
    each row represents a subgroup and has its own mean and scatter columns.
    """
    value_cols = [
        f"mean_{name}" if name in preaggregated else name for name in VARIABLES
    ]
    offsets = {
        name: f"({value_cols[i]} - centre[{i}])" for i, name in enumerate(VARIABLES)
    }
    agg_exprs = [f"sum({name}) AS {name}" for name in ("weight", *totals)]
    for i, name in enumerate(VARIABLES):
        agg_exprs.append(f"max(centre[{i}]) AS centre_{name}")
        agg_exprs.append(f"sum(weight * {offsets[name]}) / sum(weight) AS shift_{name}")
    for a, b in _VARIABLE_PAIRS:
        row_scatter = (
            scatter_name(a, b) if a in preaggregated and b in preaggregated else 0
        )
        agg_exprs.append(
            f"sum(weight * {offsets[a]} * {offsets[b]} + {row_scatter}) AS {scatter_name(a, b)}"
        )

    def scatter_expr(a: str, b: str) -> str:
        return f"({scatter_name(a, b)} - weight * shift_{a} * shift_{b})"

    def has_variance_expr(a: str) -> str:
        tolerance = f"{_CANCELLATION_TOLERANCE} * {scatter_name(a, a)}"
        return f"{scatter_expr(a, a)} > {tolerance} + {_ROUNDING_TOLERANCE} * weight * centre_{a} * centre_{a}"

    passthrough_cols = (*group_cols, "weight", *totals)
    return (
        df.groupBy(*group_cols)
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            "*", *(f"{has_variance_expr(name)} AS varies_{name}" for name in VARIABLES)
        )
        .selectExpr(
            *passthrough_cols,
            *(f"centre_{name} + shift_{name} AS mean_{name}" for name in VARIABLES),
            *(
                f"if(varies_{a} AND varies_{b}, {scatter_expr(a, b)}, 0) AS {scatter_name(a, b)}"
                for a, b in _VARIABLE_PAIRS
            ),
        )
    )


@dataclass(frozen=True)
class Moments:
    """The total weight of a set of rows, with the means and scatter matrix of `VARIABLES`."""

    weight: float
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def without_noise(
        cls,
        weight: float,
        mean: np.ndarray,
        scatter: np.ndarray,
        tolerance: np.ndarray | float = 0.0,
    ) -> "Moments":
        """Build moments with exactly zero scatter for constant variables, so solvers detect them."""
        has_variance = (
            np.diag(scatter) > tolerance + _ROUNDING_TOLERANCE * weight * mean**2
        )
        return cls(float(weight), mean, scatter * np.outer(has_variance, has_variance))

    def correlation(self, a: str, b: str) -> float | None:
        """Return the Pearson correlation, or None if either variable is constant."""
        i, j = VARIABLES.index(a), VARIABLES.index(b)
        denominator = np.sqrt(self.scatter[i, i]) * np.sqrt(self.scatter[j, j])
        return (
            float(np.clip(self.scatter[i, j] / denominator, -1, 1))
            if denominator > 0
            else None
        )


@dataclass(frozen=True)
class Summary:
    """A fixed-size summary of the moments across all fuel types.

    Attributes:
        total: the moments of all rows combined.
        within: the within-group scatter matrix, with rows grouped by fuel type.
        fuel_means: the moments of the per-fuel means, with each fuel type weighted equally.
    """

    total: Moments
    within: np.ndarray
    fuel_means: Moments

    @staticmethod
    def aggregates(centre: Sequence[str]) -> list[Column]:
        """Return aggregates over a moments table. `centre` holds approximate means as SQL."""
        offsets = {
            name: f"(mean_{name} - {value})" for name, value in zip(VARIABLES, centre)
        }
        arrays = {
            "within": (f"sum({scatter_name(a, b)})" for a, b in _VARIABLE_PAIRS),
            "offsets": (f"sum(weight * {offset})" for offset in offsets.values()),
            "products": (
                f"sum(weight * {offsets[a]} * {offsets[b]})" for a, b in _VARIABLE_PAIRS
            ),
            "mean_of_means": (f"avg({mean})" for mean in MEAN_COLUMNS),
            "covariance_of_means": (
                f"covar_pop(mean_{a}, mean_{b})" for a, b in _VARIABLE_PAIRS
            ),
        }
        exprs = (
            f"array({', '.join(terms)}) AS {name}" for name, terms in arrays.items()
        )
        return [
            *map(F.expr, exprs),
            count("*").alias("fuels"),
            F.sum("weight").alias("weight"),
        ]

    @classmethod
    def of(
        cls, stats: Mapping[str, object], centre: Sequence[float]
    ) -> "Summary | None":
        """Build a summary from the results of `aggregates`, or return None for empty input."""
        if not stats["fuels"]:
            return None
        weight = stats["weight"]
        num_fuels = stats["fuels"]
        within = _to_symmetric_matrix(stats["within"])
        shift = np.array(stats["offsets"]) / weight
        products = _to_symmetric_matrix(stats["products"])
        total = Moments.without_noise(
            weight,
            np.asarray(centre) + shift,
            within + products - weight * np.outer(shift, shift),
            _CANCELLATION_TOLERANCE * np.diag(products),
        )
        mean_of_means = np.array(stats["mean_of_means"])
        covariance = _to_symmetric_matrix(stats["covariance_of_means"])
        return cls(
            total,
            within,
            Moments.without_noise(num_fuels, mean_of_means, num_fuels * covariance),
        )


@dataclass(frozen=True)
class FuelMoments:
    """A table of `fuel_type`, `weight` and `moment_columns(VARIABLES)`, with its summary."""

    by_fuel: Lookup
    summary: Summary | None

    @classmethod
    def of(cls, moments_df: DataFrame, centre: Sequence[float]) -> "FuelMoments":
        """Materialise and summarise `moments_df` once. `centre` approximates the overall means."""
        by_fuel, stats = Lookup.observed(
            moments_df, *Summary.aggregates(to_sql_literals(centre))
        )
        return cls(by_fuel, Summary.of(stats, centre))


def to_sql_literals(values: Sequence[float]) -> list[str]:
    """Format numbers as SQL doubles without losing precision."""
    return [f"double('{float(value)!r}')" for value in values]


def _to_symmetric_matrix(upper_triangle: Sequence[float]) -> np.ndarray:
    matrix = np.zeros((len(VARIABLES), len(VARIABLES)))
    matrix[np.triu_indices_from(matrix)] = upper_triangle
    return matrix + np.triu(matrix, 1).T
