"""Heavy hitter detection over an unbounded stream, using a mergeable Misra-Gries sketch.

With k counters, a count is never overestimated and is underestimated by at most `seen / (k + 1)`,
regardless of how the stream is batched (Agarwal et al., "Mergeable Summaries", 2012).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, nth_value

from forecourt.storage.scratch import checkpoint


def update_frequency_sketch(
    df: DataFrame, num_counters: int, sketch_df: DataFrame | None = None
) -> DataFrame:
    """Merge `df` into a sketch, returning its columns, a `count` and the total rows `seen`."""
    counts_df = checkpoint(df.groupBy(*df.columns).count())
    total_rows = counts_df.agg(F.sum("count")).collect()[0][0] or 0
    if sketch_df is not None:
        total_rows += sketch_df.agg(F.max("seen")).collect()[0][0] or 0
        combined_df = counts_df.unionByName(sketch_df.drop("seen"))
        counts_df = combined_df.groupBy(*df.columns).agg(F.sum("count").alias("count"))
    # Decrement all counts by the (k + 1)th largest. Zero-count rows are kept to preserve `seen`.
    sort_cols = [desc("count"), *df.columns]
    window = Window.orderBy(*sort_cols).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decrement = coalesce(nth_value("count", num_counters + 1).over(window), lit(0))
    top_df = counts_df.orderBy(*sort_cols).limit(num_counters + 1)
    return top_df.withColumns(
        {"count": col("count") - decrement, "seen": lit(total_rows).cast("bigint")}
    )


def filter_heavy_hitters(sketch_df: DataFrame, inverse_support: int) -> DataFrame:
    """Return sketch entries guaranteed to make up at least `1 / inverse_support` of all rows."""
    return sketch_df.where(col("count") * inverse_support >= col("seen")).drop("seen")
