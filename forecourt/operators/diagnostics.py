"""Regression metrics and data for the diagnostic plots.

All functions operate on predictions with `price` and `predicted_price` columns. Those that need
the data range scan their input twice, so it should be materialised or cheap to recompute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from forecourt.functions.columns import is_finite
from forecourt.functions.draws import digest
from forecourt.functions.metrics import error_metrics
from forecourt.operators import ordering

# A (min, max) pair; both are None if there are no values.
Limits = Sequence[float | None]


def regression_metrics(
    predictions: DataFrame,
    by: Sequence[Column | str] = (),
    count: str = "test_rows",
    metrics: Sequence[str] = ("mae", "mse", "rmse", "r2"),
) -> DataFrame:
    """Compute the row count and the requested error metrics per group, on prices in rupees."""
    metric_aggs = error_metrics(col("price"), col("predicted_price"), *metrics)
    return predictions.groupBy(*by).agg(F.count("*").alias(count), *metric_aggs)


def residuals(predictions: DataFrame) -> DataFrame:
    """Add `residual`, which is positive where the model underpredicts."""
    return predictions.withColumn("residual", col("price") - col("predicted_price"))


def plot_limits() -> list[Column]:
    """Build `axis_limits` and `residual_limits` aggregates, so both plots can skip a scan."""
    residual = col("price") - col("predicted_price")
    return [
        _min_max(col("price"), col("predicted_price")).alias("axis_limits"),
        _min_max(when(is_finite(residual), residual)).alias("residual_limits"),
    ]


def actual_vs_predicted(
    predictions: DataFrame, limits: Limits | None = None
) -> DataFrame:
    """Add `axis_min` and `axis_max`, the limits that both axes of the scatter plot share."""
    low, high = limits or _collect_limits(predictions, "price", "predicted_price")
    axis_limits = {
        "axis_min": lit(low).cast("double"),
        "axis_max": lit(high).cast("double"),
    }
    return predictions.withColumns(axis_limits)


def error_histogram(
    predictions: DataFrame, bins: int, limits: Limits | None = None
) -> DataFrame:
    """Count finite residuals in `bins` equal-width bins, including empty bins."""
    errors = residuals(predictions).where(is_finite(col("residual")))
    low, high = limits or _collect_limits(errors, "residual")
    all_bins = errors.sparkSession.range(0 if low is None else bins, numPartitions=1)
    low, high = _widen_zero_range(low, high)
    return (
        errors.select(
            _bin_index(col("residual"), low, high, bins).alias("bin"),
            lit(1).alias("rows"),
        )
        .union(all_bins.select(col("id").cast("int"), lit(0)))
        .groupBy("bin")
        .agg(
            (low + col("bin") * (high - low) / bins).alias("lower_edge"),
            (low + (col("bin") + 1) * (high - low) / bins).alias("upper_edge"),
            F.sum("rows").alias("listings"),
        )
    )


def density_grid(predictions: DataFrame, bins: int) -> DataFrame:
    """Compute a square 2D histogram of actual and predicted prices, omitting empty cells."""
    points = predictions.where(is_finite(col("predicted_price")))
    low, high = _widen_zero_range(*_collect_limits(points, "price", "predicted_price"))
    return points.groupBy(
        _bin_index(col("price"), low, high, bins).alias("actual_bin"),
        _bin_index(col("predicted_price"), low, high, bins).alias("predicted_bin"),
    ).agg(F.count("*").alias("listings"))


def plot_sample(predictions: DataFrame, rows_per_company: int) -> DataFrame:
    """Draw a deterministic sample stratified by company; `weight` is the inverse sampling rate."""
    keyed = predictions.withColumn("stratum", struct("company"))
    order = [digest("plot", ["listing_id"]), "listing_id"]
    sample = ordering.top_per_group(keyed, ["stratum"], order, rows_per_company)
    sizes = keyed.groupBy("stratum").agg(F.count("*").alias("size"))
    weight = col("size") / least("size", lit(rows_per_company))
    return sample.join(sizes, "stratum").select(
        *predictions.columns, weight.alias("weight")
    )


def residual_bands(predictions: DataFrame, width: int, top_band: int) -> DataFrame:
    """Compute bias and exact residual quantiles per predicted price band.

    The top band has no upper bound.
    """
    clamped = least(greatest("predicted_price", lit(0.0)), lit(float(top_band)))
    residual = col("residual")
    frequency = col("copies")
    counts = (
        residuals(predictions)
        .groupBy((floor(clamped / width) * width).alias("band_start"), "residual")
        .agg(
            F.count("*").alias("copies"),
            F.sum("predicted_price").alias("predicted_sum"),
        )
    )
    ranked = ordering.with_running_totals(
        counts, ["band_start"], ["residual"], frequency
    )
    ranks = {f"residual_p{p}": ordering.quantile_rank(p / 100) for p in (10, 50, 90)}
    return ranked.groupBy("band_start").agg(
        F.sum(frequency).alias("listings"),
        (F.sum("predicted_sum") / F.sum(frequency)).alias("mean_predicted"),
        (F.sum(residual * frequency) / F.sum(frequency)).alias("mean_residual"),
        *(
            F.max(ordering.value_at_rank(residual, rank)).alias(name)
            for name, rank in ranks.items()
        ),
        F.sum(when(residual > 0, frequency).otherwise(0)).alias("underestimates"),
    )


def largest_errors(predictions: DataFrame, limit: int) -> DataFrame:
    """Return the `limit` predictions with the largest absolute error.

    Each row includes its rank (`place`) and the `cumulative_share` of total squared error.
    """
    errors = residuals(predictions)
    squared_error = col("residual") * col("residual")
    total = lit(errors.agg(F.sum(squared_error)).collect()[0][0]).cast("double")
    order = [F.abs("residual").desc(), col("listing_id")]
    window = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    share = try_divide(least(F.sum(squared_error).over(window), total), total)
    top_errors = errors.orderBy(*order).limit(limit)
    return top_errors.withColumns(
        {"place": row_number().over(window), "cumulative_share": share}
    )


def _collect_limits(df: DataFrame, *columns: str) -> Limits:
    return df.agg(_min_max(*map(col, columns))).collect()[0][0]


def _min_max(*values: Column) -> Column:
    doubles = array(*(value.cast("double") for value in values))
    return array(F.min(array_min(doubles)), F.max(array_max(doubles)))


def _widen_zero_range(low: float | None, high: float | None) -> tuple[float, float]:
    low, high = low or 0.0, high or 0.0
    return (low - 0.5, high + 0.5) if low == high else (low, high)


def _bin_index(value: Column, low: float, high: float, bins: int) -> Column:
    """Return the zero-based bin index of a value. The last bin includes its upper edge."""
    position = coalesce(try_divide(value - low, lit(high - low)), lit(0.5))
    return least(floor(position * bins), lit(bins - 1)).cast("int")
