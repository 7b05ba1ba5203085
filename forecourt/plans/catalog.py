"""Jobs for the catalog of companies and models available on the request form."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, lit, row_number, struct

from forecourt.job import Job, JobOptions
from forecourt.models import scoring
from forecourt.operators import catalog, corrections, encoding
from forecourt.sources import catalog_json
from forecourt.sources.tables import CAR_FIELDS
from forecourt.storage import filesystem
from forecourt.storage.scratch import stage


def read_catalog(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Load all JSON catalog versions into a DataFrame and flag the latest valid one.

    Malformed versions produce no rows and are quarantined in `unreadable_catalog_files`.
    """
    job = Job(spark, data_dir, **options)
    versions = _read_editions(job)
    malformed = versions.where(~catalog_json.is_valid_catalog_json())
    quarantined = job.output("unreadable_catalog_files").replace(malformed)
    job.report("unreadable_catalog_files", files=quarantined.count())
    # Each version was parsed from a single string, so it also fits in a single window partition.
    position = row_number().over(
        Window.partitionBy("catalog_version").orderBy("company")
    )
    is_current = col("catalog_version") == lit(catalog_json.current_version(versions))
    return catalog_json.parse_editions(versions).select(
        "catalog_version",
        "company",
        position.alias("position"),
        "models",
        is_current.alias("is_current"),
    )


def publish_catalog(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """List each company's models from all clean listings, and publish them as JSON in `catalog`."""
    job = Job(spark, data_dir, **options)
    companies = catalog.build_catalog(job.clean_listings())
    job.report(
        "catalog",
        file=catalog_json.write_catalog_file(companies, job.output("catalog")),
    )
    return companies


def models_for_company(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Look up the catalog models for each request's company and flag whether its model is listed."""
    job = Job(spark, data_dir, **options)
    enriched = catalog.models_for_company(
        job.distinct_requests("company", "model"), _current(job)
    )
    return enriched.select("request_id", "company", "model", "models", "model_offered")


def catalog_gaps(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Find models with listings but no catalog entry, and catalog entries with no listings."""
    job = Job(spark, data_dir, **options)
    return catalog.find_catalog_gaps(_current(job), job.clean_listings())


def price_guide(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Score every car on the form at its default mileage and write the prices to `price_guide`."""
    job = Job(spark, data_dir, **options)
    model = job.current_model()
    fuel_types = encoding.collect_fuel_types(model.coefficients.fuel_effects.table)
    requests = catalog.enumerate_form_requests(_current(job), fuel_types, job.settings)
    guide = scoring.score_requests(requests, model, job.settings).select(
        "company", "model", "year", "fuel_type", "predicted_price", "low_confidence"
    )
    return job.output("price_guide").replace(guide)


def correct_misspelt_requests(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Score each request using the catalog spelling, so typos do not fall back to the global mean.

    The quotes are written to `corrected_quotes` along with the original inputs.
    """
    job = Job(spark, data_dir, **options)
    model = job.current_model()
    matched = corrections.match_to_catalog(
        stage(job.distinct_requests()), _current(job)
    )
    uncorrected = scoring.score_requests(matched, model, job.settings).select(
        *matched.columns,
        struct(*CAR_FIELDS).alias("typed"),
        col("predicted_price").alias("uncorrected_price"),
    )
    corrected_cols = {
        name: coalesce(f"matched_{name}", name) for name in ("company", "model")
    }
    quotes = scoring.score_requests(
        uncorrected.withColumns(corrected_cols), model, job.settings
    )
    result_cols = (
        "matched_company",
        "matched_model",
        "uncorrected_price",
        "error",
        "predicted_price",
    )
    stored = job.output("corrected_quotes").replace(
        quotes.select("request_id", "typed.*", *result_cols)
    )
    return stored.select("request_id", *result_cols)


def _current(job: Job) -> DataFrame:
    return catalog_json.current_catalog(_read_editions(job))


def _read_editions(job: Job) -> DataFrame:
    catalog_path = filesystem.join(job.data_dir, catalog_json.CATALOG_FILE)
    if job.has_input("catalog_files") or not filesystem.exists(job.spark, catalog_path):
        return job.table("catalog_files")
    return catalog_json.read_catalog_file(job.spark, catalog_path)
