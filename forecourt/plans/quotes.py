"""Jobs that score valuation requests and provide explanations and market context for the quotes."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expm1, lit

from forecourt.job import Job, JobOptions
from forecourt.models import linear, model_store, scoring, uncertainty
from forecourt.models.linear import PriceModel
from forecourt.models.training import train
from forecourt.operators import encoding, market
from forecourt.plans.training import MODEL_STORE, train_and_save
from forecourt.sources.tables import CAR_FIELDS


def score_requests(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Score every incoming request with the current model and write the responses to `answers`."""
    job = Job(spark, data_dir, **options)
    return _score_and_store_requests(job, job.current_model())


def retrain_and_score(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Train and save a new model, then reload it from the model store and score all requests."""
    job = Job(spark, data_dir, **options)
    train_and_save(job, job.split())
    return _score_and_store_requests(
        job, model_store.load_model(spark, job.output(MODEL_STORE).path)
    )


def quote_cards(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Build the user-facing card for each valid request: price, car summary and any warning."""
    job = Job(spark, data_dir, **options)
    requests = job.table("valuation_requests")
    cards = scoring.with_quote_cards(
        scoring.score_valid_requests(requests, job.current_model(), job.settings)
    )
    return cards.select(
        "request_id", "price_text", "summary", "low_confidence", "warning"
    )


def rejected_requests(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Write deduplicated invalid requests to `rejected_requests`, with inputs and failed checks."""
    job = Job(spark, data_dir, **options)
    fuels = job.current_model().coefficients.fuel_effects
    requests = job.table("valuation_requests").select(
        "request_id", "requested_at", *CAR_FIELDS
    )
    validated = scoring.validate_requests(requests, fuels, job.settings)
    message = scoring.error_message(
        encoding.collect_fuel_types(fuels.table), job.settings
    )
    rejected = (
        validated.where(col("error").isNotNull())
        .distinct()
        .withColumn("message", message)
    )
    output_df = job.output("rejected_requests").replace(rejected)
    return output_df.select("request_id", "error", "failed_checks", "message")


def explain_quotes(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Decompose each quote into a base price and one multiplicative factor per feature."""
    job = Job(spark, data_dir, **options)
    model = job.current_model()
    quotes = scoring.score_valid_requests(job.distinct_requests(), model, job.settings)
    factor_cols = [
        f"{name}_factor" for name in ("year", "kms", "company", "model", "fuel")
    ]
    explanations = scoring.with_price_factors(quotes, model, job.settings)
    return explanations.select("request_id", "base_price", *factor_cols, "main_driver")


def quote_intervals(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Retrain and return quotes with 90% conformal intervals calibrated on the holdout set."""
    job = Job(spark, data_dir, **options)
    split = job.split()
    model = train(split.train, job.settings).model
    margin = lit(
        uncertainty.conformal_log_margin(model.predict(split.test), coverage=0.9)
    ).cast("double")
    log_prediction = linear.predict_log_price(model.terms)
    return scoring.score_valid_requests(
        job.distinct_requests(), model, job.settings
    ).select(
        "request_id",
        "predicted_price",
        expm1(log_prediction - margin).alias("low_price"),
        expm1(log_prediction + margin).alias("high_price"),
    )


def quote_market_position(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Rank each quote against the asking prices of listings with the same model and year."""
    job = Job(spark, data_dir, **options)
    quotes = scoring.score_valid_requests(
        job.distinct_requests(), job.current_model(), job.settings
    )
    return market.market_position(quotes, job.clean_listings())


def comparable_listings(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """For each request, return the five listings for the same car with the closest mileage."""
    job = Job(spark, data_dir, **options)
    requests = job.distinct_requests()
    listings = job.clean_listings()
    return market.comparable_listings(requests, listings, settings=job.settings)


def _score_and_store_requests(job: Job, model: PriceModel) -> DataFrame:
    responses = scoring.score_requests(
        job.table("valuation_requests"), model, job.settings
    )
    return job.output("answers").replace(
        responses.select("request_id", *scoring.RESPONSE_COLUMNS)
    )
