"""Jobs that score listings and compute market price statistics."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_divide, when

from forecourt.job import Job, JobOptions
from forecourt.models import scoring, segments
from forecourt.operators import cleaning, market, ranges


def value_listings(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Write asking prices and the current model's predictions to `listing_valuations`."""
    job = Job(spark, data_dir, **options)
    columns = (
        "listing_id",
        "price",
        "error",
        "predicted_price",
        "price_ratio",
        "low_confidence",
    )
    valuations = _score_listings(job).select(*columns, "model_version")
    return job.output("listing_valuations").replace(valuations).select(*columns)


def price_unpriced_listings(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Predict prices for otherwise valid listings marked "Ask For Price"."""
    job = Job(spark, data_dir, **options)
    unpriced = cleaning.get_unpriced_ads(job.table("raw_listings"), job.settings)
    scored = scoring.score_requests(unpriced, job.current_model(), job.settings)
    return scored.select("listing_id", *scoring.RESPONSE_COLUMNS)


def best_deals(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Rank the three listings per car model priced furthest below their predicted price."""
    return market.best_deals(_score_listings(Job(spark, data_dir, **options))).select(
        "company",
        "model",
        "place",
        "listing_id",
        "price",
        "predicted_price",
        "price_ratio",
    )


def price_outliers(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Return listings far from their car model's median price for review; training keeps them."""
    return market.price_outliers(Job(spark, data_dir, **options).clean_listings())


def depreciation_curves(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Compute the median asking price by car model and age."""
    job = Job(spark, data_dir, **options)
    return market.depreciation_curves(job.clean_listings(), job.settings)


def approx_price_quantiles(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Compute approximate price quantiles per company, plus an overall row flagged `is_total`."""
    return ranges.price_quantiles(Job(spark, data_dir, **options).clean_listings())


def approx_error_quantiles(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Compute approximate quantiles of the current model's relative error by manufacture year."""
    return ranges.error_quantiles(_score_listings(Job(spark, data_dir, **options)))


def market_segments(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Cluster in-range listings by age, mileage and price, and write `segment_profiles`."""
    job = Job(spark, data_dir, **options)
    settings = job.settings
    listings = job.clean_listings().where(
        (col("price") > 0)
        & col("year").between(settings.min_year, settings.max_year)
        & (col("kms_driven") <= settings.max_kms)
    )
    features = listings.select("listing_id", "year", "kms_driven", "price")
    result = segments.segment_market(features, seed=settings.seed)
    job.output("segment_profiles").replace(result.profiles)
    job.report("segments", passes=result.passes)
    return result.listings.select("listing_id", "segment")


def _score_listings(job: Job) -> DataFrame:
    model = job.current_model()
    predicted_price = col("predicted_price")
    return scoring.score_requests(
        job.clean_listings(), model, job.settings
    ).withColumns(
        {
            "price_ratio": when(
                predicted_price > 0, try_divide("price", predicted_price)
            ),
            "model_version": lit(model.version).cast("bigint"),
        }
    )
