"""Jobs that clean scraped ads, audit the dropped records and reconcile the output."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from forecourt.job import Job, JobOptions
from forecourt.operators import cleaning, reconciliation
from forecourt.sources.tables import AD_FIELDS


def prepare_listings(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Write valid ads to `clean_listings`, with typed columns and a derived `model` column.

    Ads with unparseable prices are quarantined in `unreadable_prices`. With `strict_prices` they
    fail the job instead, leaving the existing table unchanged. Drop counts are reported per rule.
    """
    job = Job(spark, data_dir, **options)
    listings, observation = job.audited_listings()
    unparseable_df = cleaning.unreadable_prices(job.table("raw_listings"), job.settings)
    output_df, _ = job.store(clean_listings=listings, unreadable_prices=unparseable_df)
    job.report("cleaning", **observation.get)
    return output_df


def drop_audit(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Return the input, dropped and output row counts for each cleaning rule, in rule order."""
    job = Job(spark, data_dir, **options)
    return cleaning.drop_audit(job.judged_ads())


def rejected_listings(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Write each rejected ad to `rejected_listings` with its raw fields and all failed rules."""
    job = Job(spark, data_dir, **options)
    rejected = cleaning.rejected(job.judged_ads(), job.settings)
    columns = ("listing_id", "reason", "failed_rules", *AD_FIELDS)
    return job.output("rejected_listings").replace(rejected.select(*columns))


def reconcile_with_trusted(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Check whether the clean listings and the vendor table have matching row counts per car."""
    job = Job(spark, data_dir, **options)
    return reconciliation.reconcile(job.clean_listings(), job.table("trusted_listings"))


def reconcile_differences(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """List count mismatches with the vendor table and flag those explained by its LPG cars."""
    job = Job(spark, data_dir, **options)
    ads = cleaning.typed(job.judged_ads(), job.settings)
    return reconciliation.find_count_mismatches(ads, job.table("trusted_listings"))
