"""Jobs that evaluate a newly trained model on the holdout set, without saving the model."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    broadcast,
    col,
    count,
    exp,
    explode,
    lit,
    log1p,
    unhex,
    when,
)

from forecourt.functions.columns import stack_columns
from forecourt.functions.draws import content_digest
from forecourt.functions.metrics import error_metrics, r2
from forecourt.job import Job, JobOptions
from forecourt.models import scoring, uncertainty
from forecourt.models.training import train
from forecourt.operators import diagnostics
from forecourt.operators.cleaning import clean_listings
from forecourt.operators.lookup import Lookup
from forecourt.operators.split import split_by_group, split_listings
from forecourt.sources.tables import AD_FIELDS, CAR_FIELDS, create_small_table
from forecourt.storage.scratch import checkpoint

GRID_BINS = 100
SAMPLE_PER_COMPANY = 50
BAND_WIDTH, TOP_BAND = 100_000, 5_000_000
WORST_PREDICTIONS = 100


def holdout_predictions(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Return the prediction and residual for each holdout listing, with plot axis limits."""
    predictions = _holdout_predictions(Job(spark, data_dir, **options)).drop("company")
    return diagnostics.actual_vs_predicted(diagnostics.residuals(predictions))


def error_histogram(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Count holdout residuals in equal-width bins between their minimum and maximum."""
    job = Job(spark, data_dir, **options)
    return diagnostics.error_histogram(
        _holdout_predictions(job), job.settings.histogram_bins
    )


def actual_vs_predicted_grid(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Bin actual and predicted prices into a density grid for plotting at any data volume."""
    return diagnostics.density_grid(
        _holdout_predictions(Job(spark, data_dir, **options)), GRID_BINS
    )


def diagnostic_plot_sample(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Return a weighted sample of holdout predictions, stratified to represent rare companies."""
    return diagnostics.plot_sample(
        _holdout_predictions(Job(spark, data_dir, **options)), SAMPLE_PER_COMPANY
    )


def error_by_company(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Return holdout error metrics and the low-confidence flag for each company."""
    job = Job(spark, data_dir, **options)
    metrics = ("mae", "rmse", "r2", "mean_residual")
    errors = diagnostics.regression_metrics(
        _holdout_predictions(job), ["company"], metrics=metrics
    )
    return errors.withColumn(
        "low_confidence", scoring.flag_low_confidence(job.settings)
    )


def residuals_by_price_band(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Compute the bias and spread of holdout residuals for each predicted price band."""
    predictions = _holdout_predictions(Job(spark, data_dir, **options))
    return diagnostics.residual_bands(predictions, BAND_WIDTH, TOP_BAND)


def worst_predictions(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Return the holdout ads with the largest errors and their cumulative squared error share."""
    job = Job(spark, data_dir, **options)
    top_errors = checkpoint(
        diagnostics.largest_errors(_holdout_predictions(job), WORST_PREDICTIONS)
    )
    # Join titles to these few rows only, to avoid carrying the column through training.
    titles = job.table("raw_listings").select("listing_id", col("name").alias("title"))
    return titles.join(broadcast(top_errors), "listing_id").select(
        "place", "listing_id", "title", "price", "predicted_price", "cumulative_share"
    )


def bootstrap_error_intervals(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Bootstrap 95% intervals for holdout MAE and MSE, which a few expensive cars can dominate."""
    job = Job(spark, data_dir, **options)
    errors = {"mae": F.abs("residual"), "mse": col("residual") * col("residual")}
    residuals = diagnostics.residuals(_holdout_predictions(job))
    intervals = uncertainty.bootstrap_means(
        residuals, "listing_id", errors, seed=job.settings.seed
    )
    return intervals.withColumnRenamed("size", "test_rows")


def fit_by_side(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Compare train and test metrics on the log and rupee scales to detect overfitting."""
    job = Job(spark, data_dir, **options)
    split = job.split()
    predictions = train(split.train, job.settings).model.predict(split.rows)
    scales = {
        "log": array(log1p("price"), "fitted"),
        "rupees": array(col("price").cast("double"), "predicted_price"),
    }
    metrics = error_metrics(col("pair")[0], col("pair")[1], "mae", "rmse", "r2")
    pairs = predictions.select("side", stack_columns(scales, "scale", "pair"))
    return pairs.groupBy("side", "scale").agg(count("*").alias("listings"), *metrics)


def repost_leakage(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Compute holdout metrics with and without test ads that are duplicated in the training set.

    A repost matches exactly on all six raw fields. Duplicates only in the test set are not leakage.
    """
    job = Job(spark, data_dir, **options)
    listings = _with_ad_digests(job).withColumn("ad", unhex("ad"))
    split = split_listings(listings, settings=job.settings)
    in_both_splits = bool_or(col("side") == "train") & bool_or(col("side") == "test")
    leakage_flags = split.rows.groupBy("ad").agg(in_both_splits.alias("leaked"))
    predictions = train(split.train, job.settings).model.predict(split.test)
    flagged_df = Lookup.of(leakage_flags.where("leaked")).join_to(predictions, ["ad"])

    subsets = array(lit("all"), when(col("leaked"), "leaked").otherwise("not_leaked"))
    scores = (
        flagged_df.withColumn("subset", explode(subsets))
        .groupBy("subset")
        .agg(
            count("*").alias("test_rows"),
            *error_metrics(col("price"), col("predicted_price"), "mae", "rmse", "r2"),
            r2(log1p("price"), col("fitted")).alias("r2_log"),
        )
    )
    labels = create_small_table(
        spark, {"subset": "string"}, zip(["all", "leaked", "not_leaked"])
    )
    return labels.join(scores, "subset", "left").fillna(0, ["test_rows"])


def repost_free_split(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Hold out 20% of distinct ads, grouped with their reposts, to prevent train/test leakage.

    Each listing eligible for training gets a split label in `side` and a hash of its six raw
    fields in `ad`. Reposts share the same hash.
    """
    job = Job(spark, data_dir, **options)
    listings = _with_ad_digests(job).where(col("price") >= 0).select("listing_id", "ad")
    return split_by_group(listings, "ad", job.settings).rows


def retransformation_bias(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Compare Duan's smearing estimator with the naive back-transform from log price to rupees.

    Exponentiating the mean log price underestimates the mean price. The smearing factor, the mean
    of the exponentiated training residuals, corrects this bias.
    """
    job = Job(spark, data_dir, **options)
    split = job.split()
    model = train(split.train, job.settings).model
    smearing = model.predict(split.train).agg(avg(exp(log1p("price") - col("fitted"))))
    factors = {"plain": lit(1.0), "corrected": lit(max(smearing.collect()[0][0], 1.0))}
    predicted = col("factor") * exp("fitted") - 1
    return (
        model.predict(split.test)
        .select("price", "fitted", stack_columns(factors, "variant", "factor"))
        .groupBy("variant", "factor")
        .agg(
            count("*").alias("test_rows"),
            avg("price").alias("mean_price"),
            avg(predicted).alias("mean_predicted"),
            *error_metrics(col("price"), predicted, "mae", "rmse"),
        )
    )


def _holdout_predictions(job: Job) -> DataFrame:
    split = job.split()
    predictions = train(split.train, job.settings).model.predict(split.test)
    return predictions.select("listing_id", "company", "price", "predicted_price")


def _with_ad_digests(job: Job) -> DataFrame:
    ads = job.table("raw_listings").withColumn(
        "ad", content_digest(*map(col, AD_FIELDS))
    )
    return clean_listings(ads, job.settings).select(
        "listing_id", "ad", "price", *CAR_FIELDS
    )
