"""Data profiling jobs that inform the cleaning rules and feature design."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from forecourt.job import Job, JobOptions
from forecourt.operators import cleaning, profiling

TOP_REJECTED_VALUES = 20


def raw_column_profile(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Profile the six raw ad fields: missing values, cardinality, length and mode."""
    return profiling.profile_fields(
        Job(spark, data_dir, **options).table("raw_listings")
    )


def top_rejected_values(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """List the most frequently rejected raw year, price and mileage values, to fix upstream."""
    job = Job(spark, data_dir, **options)
    rejected = cleaning.rejected(job.judged_ads(), job.settings)
    return profiling.top_rejected_values(rejected, TOP_REJECTED_VALUES)


def price_skew_report(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Compare the skewness of raw and log prices, which motivates training on log price."""
    return profiling.price_skew(Job(spark, data_dir, **options).clean_listings())


def name_reduction_report(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Report how truncating titles and extracting the model name reduce cardinality."""
    return profiling.name_reduction(Job(spark, data_dir, **options).clean_listings())


def approx_category_growth(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Estimate daily growth in title and model cardinality, to size the encoders and catalog."""
    return profiling.category_growth(Job(spark, data_dir, **options).clean_listings())


def company_support(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Check the static low-confidence list against each company's training row count."""
    job = Job(spark, data_dir, **options)
    return profiling.company_support(job.split("company"), job.settings)


def shared_model_names(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Find model names that share a target encoding across companies and compare their prices."""
    job = Job(spark, data_dir, **options)
    return profiling.shared_models(job.split("company", "model").train, job.settings)
