"""Jobs that ingest marketplace and vendor CSV files.

Each job reads either a table with one row per file or a directory configured in `csv_folders`.
"""

from collections.abc import Sequence
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull

from forecourt.job import Job, JobOptions
from forecourt.operators import intake
from forecourt.operators.lookup import Lookup
from forecourt.sources import csv_files
from forecourt.storage.scratch import store_with_metrics, stage


def read_listing_files(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Parse marketplace exports into the six ad fields, matching columns by header name.

    Unreadable files produce no rows and are quarantined in `unreadable_listing_files`.
    """
    return _read_feed(
        Job(spark, data_dir, **options), "listing_files", csv_files.LISTING_HEADERS
    )


def read_trusted_files(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Parse vendor files into typed rows and drop the index column. No cleaning is applied.

    Unreadable files produce no rows and are quarantined in `unreadable_trusted_files`.
    """
    return read_trusted_records(Job(spark, data_dir, **options))


def check_listing_files(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Validate each export before ingestion and return its status and error details."""
    job = Job(spark, data_dir, **options)
    results = intake.validate_files(job.files("listing_files"), job.settings)
    return results.select(
        "file_id", "verdict", "missing_columns", "records", "first_bad_record"
    )


def prepare_listing_files(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Write the cleaned records from all valid exports to `clean_file_listings`.

    Invalid files are quarantined in full in `refused_files`; the remaining files are still loaded.
    """
    return ingest_exports(Job(spark, data_dir, **options))[0]


def ingest_exports(job: Job) -> tuple[DataFrame, dict[str, int]]:
    """Clean and write marketplace exports, report metrics, and return the listings and counts."""
    result = intake.ingest_files(job.files("listing_files"), job.settings)
    listings, _ = job.store(
        clean_file_listings=result.listings, refused_files=result.refused_files
    )
    job.report("file_cleaning", **result.counts)
    return listings, result.counts


def read_trusted_records(job: Job) -> DataFrame:
    """Read vendor files and return typed records."""
    records = _read_feed(
        job, "trusted_files", csv_files.TRUSTED_HEADERS, optional=["fuel_type"]
    )
    return csv_files.with_trusted_types(records)


def _read_feed(
    job: Job, feed: str, required: Sequence[str], optional: Sequence[str] = ()
) -> DataFrame:
    files = job.files(feed)
    parsed = csv_files.split_records(files, required, optional)
    records, metrics = store_with_metrics(
        stage, parsed, count("problem").alias("files")
    )
    errors = records.where(isnotnull("problem")).select(
        "file_id", "problem", "missing_columns"
    )
    unreadable_files = Lookup.of(errors).join_to(
        files, ["file_id"], "inner", skewed=False
    )
    job.output(f"unreadable_{feed}").replace(unreadable_files)
    job.report(f"unreadable_{feed}", **metrics)
    return csv_files.drop_placeholder_rows(records)
