"""Bootstrap confidence intervals for metrics and conformal prediction margins for quotes."""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    log1p,
    percentile,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from forecourt.functions.draws import hash_to_uniform
from forecourt.operators import ordering

# Truncated Poisson(1) CDF; the omitted tail probability is below 1e-8.
_POISSON_CDF = tuple(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))


def bootstrap_means(
    df: DataFrame,
    key_col: str,
    metrics: Mapping[str, Column],
    num_resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Return each metric's row count (`size`), exact mean and 95% confidence interval.

    Uses a Poisson bootstrap with row weights derived from a hash of `key_col`. Partial aggregation
    means each task emits one row per resample. The bounds are null for fewer than two rows.
    """
    # Repartition because input partitions are sized for the stored rows, not the exploded resamples.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_hash = xxhash64(lit(seed), key_col).alias("row")
    metrics_df = df.select(
        row_hash, *(value.alias(name) for name, value in metrics.items())
    )

    # Resample 0 includes every row once, so it gives the exact count and mean.
    is_original = col("resample") == 0
    weight = col("times")
    poisson_weight = sum(
        (col("chance") > threshold).cast("int") for threshold in _POISSON_CDF
    )
    sample_size = F.sum(weight)
    means_df = (
        metrics_df.repartition(num_partitions, "row")
        .withColumn("resample", explode(sequence(lit(0), lit(num_resamples))))
        .withColumn("chance", hash_to_uniform(col("row"), col("resample")))
        .withColumn("times", when(is_original, 1).otherwise(poisson_weight))
        .groupBy("resample")
        .agg(
            sample_size.alias("size"),
            *(
                try_divide(F.sum(weight * col(name)), sample_size).alias(name)
                for name in metrics
            ),
        )
    )

    def summarise_metric(name: str) -> Column:
        count = coalesce(F.max(when(is_original, col("size"))), lit(0))
        bounds = when(
            count >= 2, percentile(when(~is_original, col(name)), [0.025, 0.975])
        )
        return struct(
            lit(name).alias("metric"),
            count.alias("size"),
            F.max(when(is_original, col(name))).alias("estimate"),
            bounds[0].alias("lower_bound"),
            bounds[1].alias("upper_bound"),
        )

    return means_df.agg(array(*map(summarise_metric, metrics)).alias("rows")).select(
        inline("rows")
    )


def conformal_log_margin(predictions: DataFrame, coverage: float) -> float | None:
    """Return the split-conformal bound on absolute log error for a `coverage` fraction of new cars.

    `predictions` are held-out rows with `price` and `fitted`. Returns None if there are too few.
    """
    errors_df = predictions.select(F.abs(log1p("price") - col("fitted")).alias("miss"))
    rank_fn = ordering.quantile_rank(coverage)
    margin_df = ordering.order_statistics(
        errors_df, [], "miss", {"margin": lambda n: rank_fn(n + 1)}
    )
    return margin_df.collect()[0]["margin"]
