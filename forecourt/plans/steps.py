"""Job wrappers that run a single cleaning, feature or scoring step on a full dataset.

These jobs are for inspection and write no output tables.
"""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from forecourt.job import Job, JobOptions
from forecourt.models import scoring
from forecourt.models.training import train
from forecourt.operators import cleaning, encoding
from forecourt.sources.tables import create_small_table


def clean_year(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Keep listings whose year is all digits and cast the year to a number."""
    return cleaning.clean_year(Job(spark, data_dir, **options).table("raw_listings"))


def clean_price(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Keep listings with a parseable price and convert the price to a number."""
    job = Job(spark, data_dir, **options)
    return cleaning.clean_price(job.table("raw_listings"), job.settings)


def clean_kms(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Parse the leading number in `kms_driven` and drop listings without one."""
    return cleaning.clean_kms(Job(spark, data_dir, **options).table("raw_listings"))


def drop_missing_fuel(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Drop listings with a missing fuel type."""
    return cleaning.drop_missing_fuel(
        Job(spark, data_dir, **options).table("raw_listings")
    )


def drop_rare_fuel(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Drop listings with an excluded fuel type."""
    job = Job(spark, data_dir, **options)
    return cleaning.drop_rare_fuel(job.table("raw_listings"), job.settings)


def truncate_name(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Truncate each listing name to the leading words that contain the company and model."""
    job = Job(spark, data_dir, **options)
    return cleaning.truncate_name(job.table("raw_listings"), job.settings)


def extract_model(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Extract the car model from the full name of every raw listing, valid or not."""
    job = Job(spark, data_dir, **options)
    raw_listings = job.table("raw_listings").select("listing_id", "name", "company")
    return cleaning.extract_model(raw_listings, job.settings)


def clean_listings(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Apply all cleaning steps and return the rows that `prepare_listings` would write."""
    job = Job(spark, data_dir, **options)
    return cleaning.clean_listings(job.table("raw_listings"), job.settings)


def log_target(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Log-transform the price of each clean listing; negative prices yield null."""
    listings = Job(spark, data_dir, **options).clean_listings()
    return encoding.log_target(listings.select("listing_id", "price"))


def apply_target_encoding(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Fit target encoders, encode each request's company and model, and flag known categories."""
    job = Job(spark, data_dir, **options)
    train_df = job.split(*encoding.ENCODERS).train
    encoders = encoding.fit_target_encoding(train_df, job.settings.smoothing)
    encoded = encoding.apply_target_encoding(
        job.distinct_requests(*encoding.ENCODERS), encoders
    )
    return encoded.drop(*encoding.ENCODERS)


def one_hot(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """One-hot encode the train and test sets using the fuel types seen in training."""
    split = Job(spark, data_dir, **options).split("fuel_type")
    fuel_df = split.rows.select("listing_id", "fuel_type")
    return encoding.one_hot(
        fuel_df, encoding.collect_fuel_types(encoding.category_vocabulary(split.train))
    )


def feature_matrix(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Build a numeric feature matrix of the train and test sets for use with other estimators."""
    job = Job(spark, data_dir, **options)
    split = job.split()
    encoders = encoding.fit_target_encoding(split.train, job.settings.smoothing)
    fuel_types = encoding.collect_fuel_types(encoding.category_vocabulary(split.train))
    passthrough_columns = ["listing_id", "side", "price"]
    return encoding.feature_matrix(
        split.rows, passthrough_columns, encoders, fuel_types
    )


def log_scale_r2(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Train a model and return its training-set R-squared on log price."""
    job = Job(spark, data_dir, **options)
    split = job.split()
    metrics = (split.train_rows, train(split.train, job.settings).r2_log)
    return create_small_table(
        spark, {"train_rows": "bigint", "r2": "double"}, [metrics]
    )


def predict_log_price(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Predict log price and price for clean listings with the current model, without validation."""
    job = Job(spark, data_dir, **options)
    predictions = job.current_model().predict(job.clean_listings())
    return predictions.select("listing_id", "fitted", "predicted_price")


def validate_requests(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Return the first validation error, if any, for each raw request without scoring it."""
    job = Job(spark, data_dir, **options)
    fuel_effects = job.current_model().coefficients.fuel_effects
    validated = scoring.validate_requests(
        job.table("valuation_requests"), fuel_effects, job.settings
    )
    return validated.select("request_id", "error")


def flag_low_confidence(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Flag raw requests, valid or not, for companies with few listings."""
    job = Job(spark, data_dir, **options)
    is_low_confidence = scoring.flag_low_confidence(job.settings).alias(
        "low_confidence"
    )
    return job.table("valuation_requests").select(
        "request_id", "company", is_low_confidence
    )
