"""Streaming jobs that incrementally update the cleaned listings, encoders and coefficients."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, when

from forecourt.models.least_squares import fit_linear_model
from forecourt.models.moments import (
    MEAN_COLUMNS,
    VARIABLES,
    FuelMoments,
    moment_columns,
)
from forecourt.operators import changes, cleaning, encoding, intake
from forecourt.operators.listing_store import ListingStore
from forecourt.sources.tables import create_small_table
from forecourt.storage.scratch import checkpoint, store_with_metrics
from forecourt.streaming.runner import StreamJob, StreamOptions

_REFIT_SCHEMA = {"feature": "string", "coefficient": "double", "listings": "bigint"}


def ingest_listing_files_stream(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Ingest and clean each incoming CSV export exactly once, and return the ingestion log.

    Clean rows are appended to `ingested_listings`, rejected files to `ingest_refusals`, and one row
    per file to `ingest_log`. A file is logged only after its rows are committed.
    """
    job = StreamJob(spark, data_dir, **options)
    ingest_log = job.output("ingest_log")

    def ingest_batch(files: DataFrame, tag: str) -> None:
        result = intake.ingest_files(files, job.settings)
        job.output("ingested_listings").append(result.listings, tag)
        job.output("ingest_refusals").append(result.refused_files, tag)
        is_accepted = col("verdict") == intake.ACCEPTED
        dropped = when(is_accepted, col("records") - col("loaded_rows")).alias(
            "dropped_rows"
        )
        entries = result.verdicts.select(
            "file_id", "verdict", "records", "loaded_rows", dropped
        )
        ingest_log.append(entries, tag)

    job.for_each_batch("ingest_log", job.stream("listing_files"), ingest_batch)
    return ingest_log.read()


def merge_listing_updates_stream(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Merge incoming edits and withdrawals into the `live_listings` store.

    Late or duplicate updates never overwrite newer ones. A micro-batch writes only the listings
    that it updates.
    """
    job = StreamJob(spark, data_dir, **options)
    store = ListingStore(job.output("live_listings"), job.settings)
    store.start_from(job.table("raw_listings"))

    def merge_batch(updates: DataFrame, tag: str) -> None:
        store.merge(store.winners(updates), tag)

    job.for_each_batch("live_listings", job.stream("listing_updates"), merge_batch)
    return store.live()


def refresh_encoders_stream(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Maintain smoothed company and model target encodings of live listings in `live_encoders`.

    Each micro-batch retracts the previous contributions of its listings and adds their new
    versions. The `encoded_listings` store tracks those contributions.
    """
    job = StreamJob(spark, data_dir, **options)
    smoothing = job.settings.smoothing
    store = ListingStore(job.output("encoded_listings"), job.settings)
    store.start_from(job.table("raw_listings"))
    encoders = job.output("live_encoders")
    if not encoders.exists():
        initial_deltas = encoding.compute_encoder_deltas(store.live())
        encoders.replace(encoding.merge_encoder_deltas([initial_deltas], smoothing))

    def refresh_encoders(updates: DataFrame, tag: str) -> None:
        latest_updates = store.winners(updates)
        # Commit the encoders first: a replay needs the store's old versions to retract them.
        if not encoders.has(tag):
            deltas = [
                encoders.read(),
                encoding.compute_encoder_deltas(
                    store.live_before(latest_updates), sign=-1
                ),
                encoding.compute_encoder_deltas(
                    changes.clean_versions(latest_updates, job.settings).where("live")
                ),
            ]
            encoders.replace(encoding.merge_encoder_deltas(deltas, smoothing), tag)
        store.merge(latest_updates, tag)

    job.for_each_batch("live_encoders", job.stream("listing_updates"), refresh_encoders)
    return encoders.read().where(col("category").isNotNull()).drop("price_sum")


def refit_coefficients_stream(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Refit the current model's coefficients on all listings so far, into `refitted_coefficients`.

    The encoders stay fixed, so the state is one row of moments per fuel type known to the model.
    """
    job = StreamJob(spark, data_dir, **options)
    model = job.current_model()
    listings = cleaning.clean_listings(job.stream("raw_listings"), job.settings)
    train_df = model.encode(listings).where("price >= 0 AND fuel_effect IS NOT NULL")
    grouped_by_fuel = encoding.log_target(train_df).groupBy("fuel_type")

    def refit(fuel_stats: DataFrame) -> DataFrame:
        mean_exprs = (
            expr(f"sum(weight * {mean}) / sum(weight) AS {mean}")
            for mean in MEAN_COLUMNS
        )
        fuel_stats, means = store_with_metrics(checkpoint, fuel_stats, *mean_exprs)
        if None in means.values():
            return create_small_table(spark, _REFIT_SCHEMA, [])
        moments = FuelMoments.of(fuel_stats, [means[mean] for mean in MEAN_COLUMNS])
        # Fuel types not yet seen in the stream keep their feature, with a zero coefficient.
        features = model.coefficients.table().select("feature")
        terms = features.join(
            fit_linear_model(moments).table(), "feature", "left"
        ).fillna(0.0)
        listing_count = lit(moments.summary.total.weight).cast("bigint")
        return terms.withColumn("listings", listing_count).select(*_REFIT_SCHEMA)

    agg_df = grouped_by_fuel.agg(count("*").alias("weight"), *moment_columns(VARIABLES))
    return job.keep_current("refitted_coefficients", agg_df, refit)
