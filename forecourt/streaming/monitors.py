"""Streaming jobs that monitor listing data quality, request traffic and model accuracy."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, window

from forecourt.functions.dates import utc_date, utc_hour_start
from forecourt.models import scoring
from forecourt.operators import cleaning, diagnostics, frequent
from forecourt.sources.tables import CAR_FIELDS
from forecourt.streaming.runner import StreamJob, StreamOptions, first_deliveries

# Report cars with at least 1/N of all deliveries. The sketch's error bound is a quarter of that.
HEAVY_HITTER_ONE_IN = 1000
_NUM_COUNTERS = 4 * HEAVY_HITTER_ONE_IN


def drop_audit_stream(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Count listings kept, and dropped by each rule, per UTC posting date in `daily_drop_audit`."""
    job = StreamJob(spark, data_dir, **options)
    daily_counts = (
        cleaning.with_drop_reason(job.stream("raw_listings"), job.settings)
        .groupBy(
            utc_date(col("posted_at")).alias("posted_day"),
            coalesce(cleaning.DROP_REASON_COLUMN, lit("kept")).alias("outcome"),
        )
        .agg(count("*").alias("listings"))
    )
    share = col("listings") / F.sum("listings").over(Window.partitionBy("posted_day"))
    return job.keep_current(
        "daily_drop_audit",
        daily_counts,
        finish=lambda df: df.withColumn("share", share),
    )


def request_traffic_stream(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Track hourly request metrics in `hourly_traffic`.

    Metrics cover volume, rejections, low-confidence and fallback quotes, and the mean quoted price.
    """
    job = StreamJob(spark, data_dir, **options)
    model = job.current_model()
    is_valid = col("error").isNull()
    is_known = col("company_known") & col("model_known")
    # Deduplication shuffles every row twice, so select only the required columns first.
    outcomes = scoring.score_requests(
        job.stream("valuation_requests"), model, job.settings
    ).select(
        "predicted_price",
        "request_id",
        utc_hour_start(col("requested_at")).alias("hour_start"),
        (~is_valid).alias("rejected"),
        "low_confidence",
        (is_valid & ~is_known).alias("fallback"),
    )
    hourly_metrics = (
        first_deliveries(outcomes, "request_id")
        .dropna(subset="hour_start")
        .groupBy("hour_start")
        .agg(
            count("*").alias("requests"),
            count_if("rejected").alias("rejected"),
            count_if("low_confidence").alias("low_confidence_quotes"),
            count_if("fallback").alias("fallback_quotes"),
            avg("predicted_price").alias("mean_price"),
        )
    )
    return job.keep_current("hourly_traffic", hourly_metrics, large_state=True)


def accuracy_monitor_stream(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Evaluate the current model on new asking prices over 7-day sliding windows.

    Metrics are written to `weekly_accuracy`.
    """
    job = StreamJob(spark, data_dir, **options)
    model = job.current_model()
    updates = job.stream("listing_updates").where(~col("withdrawn"))
    valid_df = cleaning.clean_listings(updates, job.settings).where(col("price") >= 0)
    eval_df = valid_df.select("update_id", "changed_at", "price", *CAR_FIELDS)
    weekly_metrics = diagnostics.regression_metrics(
        scoring.score_valid_requests(
            first_deliveries(eval_df, "update_id"), model, job.settings
        ),
        by=[window("changed_at", "7 days", "1 day")["start"].alias("period_start")],
        count="updates",
        metrics=("mae", "rmse", "r2", "mean_residual"),
    )
    return job.keep_current("weekly_accuracy", weekly_metrics, large_state=True)


def most_requested_cars_stream(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Report cars with at least 0.1% of all request deliveries, using a fixed-size sketch.

    The frequency sketch is stored in `requested_cars_summary` and never overestimates a count.
    """
    job = StreamJob(spark, data_dir, **options)
    sketch = job.output("requested_cars_summary")

    def update_sketch(cars: DataFrame, tag: str) -> None:
        if not sketch.has(tag):
            previous = sketch.read() if sketch.exists() else None
            sketch.replace(
                frequent.update_frequency_sketch(cars, _NUM_COUNTERS, previous), tag
            )

    cars = job.stream("valuation_requests").select("company", "model", "year").dropna()
    job.for_each_batch("requested_cars_summary", cars, update_sketch)
    heavy_hitters = frequent.filter_heavy_hitters(sketch.read(), HEAVY_HITTER_ONE_IN)
    return heavy_hitters.withColumnRenamed("count", "deliveries")
