"""Jobs that recover data lost to strict cleaning rules and single-token model name extraction."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from forecourt.concurrency import run_concurrently
from forecourt.job import Job, JobOptions
from forecourt.models.fuel import FuelGuesser
from forecourt.operators import cleaning, salvage, spelling, titles
from forecourt.storage.scratch import stage


def salvage_rejected_listings(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Extract company, year, price, mileage and fuel type from rejected ads, where present.

    Handles lakh amounts, unspaced unit suffixes, non-ASCII digits, shifted columns and free text.
    """
    job = Job(spark, data_dir, **options)
    rejected = cleaning.rejected(job.judged_ads(), job.settings)
    return salvage.recover_fields(rejected, job.clean_listings(), job.settings)


def impute_missing_fuel(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Predict fuel type for ads rejected for lacking it (`missing`) and, to validate, `test` rows."""
    job = Job(spark, data_dir, **options)
    columns = ("title", "model", "fuel_type")
    raw_df = job.table("raw_listings").withColumn("title", col("name"))
    missing_fuel = cleaning.get_ads_missing_fuel(raw_df, job.settings)
    split, unlabeled = run_concurrently(
        spark,
        lambda: job.split(*columns),
        lambda: stage(
            missing_fuel.select("listing_id", lit("missing").alias("role"), *columns)
        ),
    )
    ads = split.test.select("listing_id", lit("test").alias("role"), *columns).union(
        unlabeled
    )
    predictions = FuelGuesser.fit(split.train).predict(ads)
    return predictions.select("listing_id", "role", "fuel_type", "predicted_fuel")


def model_spelling_groups(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Group case variants and typos of each model name under a canonical spelling."""
    return spelling.spelling_groups(Job(spark, data_dir, **options).clean_listings())


def recover_full_model_names(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Parse clean listing titles into make, full model name and trim, keeping the `model` token."""
    listings = Job(spark, data_dir, **options).clean_listings()
    return titles.split_titles(
        listings.select("listing_id", "title", "company", "model")
    )
