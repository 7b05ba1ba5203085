"""Joint price effects of company, model, year and fuel, fitted by categorical ridge regression.

There is one coefficient per category. Misspellings make the cardinality grow with the data, so the
coefficients stay in a DataFrame and the normal equations are solved by conjugate gradients, with
one pass over the distinct cars per iteration. Frequent categories slow convergence because they
are collinear (a company's indicator is the sum of its models'). The preconditioner solves that
block exactly, so a few iterations suffice.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from forecourt.functions.columns import constant, stack_columns
from forecourt.models.moments import moment_columns, scatter_name
from forecourt.operators import encoding, ordering
from forecourt.operators.lookup import Lookup
from forecourt.storage.scratch import checkpoint, store_with_metrics, release, stage

FACTORS = ("company", "model", "year", "fuel_type")

# The fit has converged when its objective is provably within this relative tolerance of the minimum.
_TOLERANCE = 1e-4
_MAX_ITERATIONS = 200
_STATE_COLUMNS = ("train_rows", "target", "effect", "residual", "direction")


@dataclass(frozen=True)
class EffectsFit:
    """Fitted effects (`factor`, `category`, `train_rows`, `effect`) and convergence status."""

    effects: DataFrame
    objective: float
    steps: int
    converged: bool


def fit_effects(
    listings: DataFrame, penalty: float = 10.0, block: int = 1024
) -> EffectsFit:
    """Minimise the squared error of the centred log price plus `penalty` times squared effects.

    The preconditioner solves the `block` most frequent categories exactly.
    """
    cars, total_sum_squares = _aggregate_centred_prices(listings)
    categories = Lookup.of(_index_categories(cars))
    cars = checkpoint(_with_category_ids(cars, categories))
    normal_matrix = _normal_matrix(cars, min(block, categories.rows), penalty)
    # Avoid `inv`: the threaded LU in some OpenBLAS builds deadlocks in a process that has forked.
    block_inverse = np.linalg.pinv(normal_matrix, hermitian=True)

    initial_values = {
        "effect": lit(0.0),
        "residual": col("target"),
        "direction": lit(0.0),
    }
    state = staged_state = categories.table.withColumns(initial_values).select(
        "id", *_STATE_COLUMNS
    )
    iterations, prev_descent = 0, float("inf")
    while True:
        progress = _Progress.of(state, block_inverse, penalty)
        objective = total_sum_squares - progress.explained
        # The penalty is a lower bound on the curvature, which bounds the optimality gap.
        converged = progress.squared_residual / penalty <= _TOLERANCE * objective
        if converged or iterations == _MAX_ITERATIONS:
            break
        direction = progress.correction + progress.descent / prev_descent * col(
            "direction"
        )
        response_df = _with_response(
            state.withColumn("direction", direction), cars, categories
        )
        response = col("response") + penalty * col("direction")
        curvature = F.sum(col("direction") * response).alias("curvature")
        state, metrics = store_with_metrics(stage, response_df, curvature)
        release(staged_state)
        staged_state = state
        step_size = progress.descent / metrics["curvature"]
        updates = {
            "effect": col("effect") + step_size * col("direction"),
            "residual": col("residual") - step_size * response,
        }
        state = state.withColumns(updates)
        prev_descent = progress.descent
        iterations = iterations + 1

    effects = categories.join_to(
        state.select("id", "effect"), ["id"], "inner", skewed=False
    )
    columns = ("factor", "category", "train_rows", "effect")
    return EffectsFit(effects.select(*columns), objective, iterations, converged)


@dataclass(frozen=True)
class _Progress:
    """Solver metrics for one iteration. `correction` is each state row's preconditioned residual."""

    explained: float
    squared_residual: float
    descent: float
    correction: Column

    @classmethod
    def of(
        cls, state: DataFrame, block_inverse: np.ndarray, penalty: float
    ) -> "_Progress":
        residual = col("residual")
        in_block = col("id") < len(block_inverse)
        jacobi_correction = residual / (col("train_rows") + penalty)
        explained, squared_norm, descent, block_residuals = state.agg(
            F.sum(col("effect") * (col("target") + residual)),
            F.sum(residual * residual),
            F.sum(when(~in_block, residual * jacobi_correction)),
            sort_array(collect_list(when(in_block, struct("id", residual))))[
                "residual"
            ],
        ).collect()[0]
        block_solution = block_inverse @ np.array(block_residuals)
        block_correction = get(
            constant(block_solution.tolist(), "array<double>"),
            col("id").try_cast("int"),
        )
        descent = (descent or 0.0) + float(block_solution @ block_residuals)
        return cls(
            explained or 0.0,
            squared_norm or 0.0,
            descent,
            coalesce(block_correction, jacobi_correction),
        )


def _aggregate_centred_prices(listings: DataFrame) -> tuple[DataFrame, float]:
    """Return `rows` and summed centred log price per distinct car, and the total sum of squares."""
    factor_cols = (col(factor).cast("string").alias(factor) for factor in FACTORS)
    grouped = encoding.log_target(listings).groupBy(*factor_cols)
    cars = checkpoint(
        grouped.agg(F.count("*").alias("rows"), *moment_columns(["log_price"]))
    )
    count = col("rows")
    group_mean = col("mean_log_price")
    deviation = group_mean - (
        cars.agg(F.sum(count * group_mean) / F.sum(count)).collect()[0][0] or 0.0
    )
    scatter = (
        col(scatter_name("log_price", "log_price")) + count * deviation * deviation
    )
    total_sum_squares = cars.agg(F.sum(scatter)).collect()[0][0] or 0.0
    return (
        cars.select(*FACTORS, count, (count * deviation).alias("target")),
        total_sum_squares,
    )


def _index_categories(cars: DataFrame) -> DataFrame:
    """Aggregate totals per category and assign a zero-based `id` by descending frequency."""
    unpivoted = stack_columns(
        {factor: col(factor) for factor in FACTORS}, "factor", "category"
    )
    totals = (
        cars.select(unpivoted, "rows", "target")
        .where(col("category").isNotNull())
        .groupBy("factor", "category")
        .agg(F.sum("rows").alias("train_rows"), F.sum("target").alias("target"))
        .withColumn("rarity", -col("train_rows"))
    )
    ranked_df = ordering.with_global_row_number(
        totals, ["rarity", "factor", "category"], "place"
    )
    return ranked_df.withColumn("id", col("place") - 1).drop("rarity", "place")


def _with_category_ids(cars: DataFrame, categories: Lookup) -> DataFrame:
    """Replace each category value with its id."""
    for factor in FACTORS:
        factor_df = categories.table.where(col("factor") == factor)
        ids = categories.narrowed_to(
            factor_df.select(col("category").alias(factor), "id")
        )
        cars = ids.join_to(cars, [factor]).drop(factor).withColumnRenamed("id", factor)
    return cars.select(*FACTORS, "rows")


def _normal_matrix(cars: DataFrame, size: int, penalty: float) -> np.ndarray:
    """Build the regularised normal matrix of the first `size` ids from co-occurrence counts."""
    pairs = (
        struct(col(a).alias("a"), col(b).alias("b"))
        for a, b in combinations_with_replacement(FACTORS, 2)
    )
    cooccurrences = (
        cars.select(inline(array(*pairs)), "rows")
        .where((col("a") < size) & (col("b") < size))
        .groupBy("a", "b")
        .sum("rows")
    )
    a, b, counts = (column.to_numpy() for column in cooccurrences.toArrow().columns)
    matrix = np.zeros((size, size))
    matrix[a, b] = matrix[b, a] = counts
    return matrix + penalty * np.eye(size)


def _with_response(state: DataFrame, cars: DataFrame, categories: Lookup) -> DataFrame:
    """Add `response`, the product of the unpenalised normal matrix and the `direction` vector."""
    directions = state.select("id", "direction")
    for factor in FACTORS:
        direction_lookup = categories.narrowed_to(
            directions.toDF(factor, f"along_{factor}")
        )
        cars = direction_lookup.join_to(cars, [factor])
    delta = col("rows") * sum(
        coalesce(f"along_{factor}", lit(0.0)) for factor in FACTORS
    )
    category_id = explode(array_compact(array(*FACTORS)))
    return (
        cars.select(category_id.alias("id"), delta.alias("change"))
        .unionByName(state.select("id", *_STATE_COLUMNS), allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.sum("change").alias("response"),
            *(F.max(name).alias(name) for name in _STATE_COLUMNS),
        )
    )
