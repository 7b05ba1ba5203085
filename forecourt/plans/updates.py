"""Jobs that process listing change events: inserts, updates and withdrawals."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from forecourt.job import Job, JobOptions
from forecourt.operators import changes
from forecourt.operators.listing_store import ListingStore


def merge_listing_updates(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Merge inserts, updates and withdrawals into `live_listings` and return the active listings.

    The first run initializes the store from `raw_listings`. If a listing's latest update fails a
    cleaning rule, the listing is deactivated and the update is written to `rejected_updates`. The
    merge is idempotent, and a failed merge leaves the store unchanged.
    """
    job = Job(spark, data_dir, **options)
    store = ListingStore(job.output("live_listings"), job.settings)
    store.start_from(job.table("raw_listings"))
    latest_updates = store.winners(job.table("listing_updates"))
    job.output("rejected_updates").replace(
        changes.rejected_updates(latest_updates, job.settings)
    )
    store.merge(latest_updates)
    return store.live()


def listing_price_history(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Build each listing's asking price history as numbered validity intervals (SCD Type 2)."""
    job = Job(spark, data_dir, **options)
    raw_listings = job.table("raw_listings")
    updates = job.table("listing_updates")
    return changes.build_price_history(raw_listings, updates, job.settings)
