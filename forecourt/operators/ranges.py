"""Approximate quantiles of prices and prediction errors, using one KLL sketch per group.

A KLL sketch stays bounded in size when merged, whereas `percentile_approx` stalls when merging the
partial aggregates of a few hundred tasks. Every quantile is an observed value. Results are exact
for small groups; for large groups they may vary slightly between runs.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    grouping,
    kll_sketch_agg_bigint,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_bigint,
    kll_sketch_get_quantile_double,
    lit,
    try_divide,
)

_PRICE_QUANTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
_ERROR_QUANTILES = {"error_p50": 0.5, "error_p90": 0.9, "error_p99": 0.99}

# Sketch sizes, giving normalized rank errors of about 0.15% and 0.04%.
_PRICE_SKETCH, _ERROR_SKETCH = 2048, 8192


def price_quantiles(listings: DataFrame) -> DataFrame:
    """Compute five price quantiles per company, plus a total row flagged `is_total`."""
    sketches = listings.rollup("company").agg(
        (grouping("company") == 1).alias("is_total"),
        count("*").alias("listings"),
        kll_sketch_agg_bigint("price", _PRICE_SKETCH).alias("sketch"),
    )
    quantiles = _quantile_columns(kll_sketch_get_quantile_bigint, _PRICE_QUANTILES)
    return sketches.select("is_total", "company", "listings", *quantiles)


def error_quantiles(predictions: DataFrame) -> DataFrame:
    """Compute absolute relative error quantiles per year, for positive asking prices only."""
    relative_error = try_divide(F.abs(col("predicted_price") - col("price")), "price")
    sketches = (
        predictions.where(col("error").isNull() & (col("price") > 0))
        .withColumn("miss", relative_error)
        .groupBy("year")
        .agg(
            count("*").alias("listings"),
            count_if(col("miss") <= 0.1).alias("within_tenth"),
            kll_sketch_agg_double("miss", _ERROR_SKETCH).alias("sketch"),
        )
    )
    quantiles = _quantile_columns(kll_sketch_get_quantile_double, _ERROR_QUANTILES)
    return sketches.select("year", "listings", "within_tenth", *quantiles)


def _quantile_columns(
    get_quantiles: Callable[[str, Column], Column], ranks: Mapping[str, float]
) -> list[Column]:
    values = get_quantiles("sketch", lit(list(ranks.values())))
    return [values[index].alias(name) for index, name in enumerate(ranks)]
