"""Jobs that expose each feature engineering step. All state is fitted on training data only."""

from collections.abc import Mapping
from itertools import combinations
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from forecourt.job import Job, JobOptions
from forecourt.models import training
from forecourt.models.moments import VARIABLES
from forecourt.models.validation import Folds
from forecourt.operators import encoding
from forecourt.operators.column_encoders import ColumnEncoders
from forecourt.operators.encoding import NUMERIC_FEATURES
from forecourt.operators.lookup import Lookup
from forecourt.sources.tables import create_small_table
from forecourt.storage import filesystem
from forecourt.storage.store import write_tables

VENDOR_TARGETS = {"company": "price", "year": "kms_driven", "fuel_type": "kms_driven"}


def split_listings(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Assign each listing eligible for training to the `train` (80%) or `test` (20%) split."""
    return (
        Job(spark, data_dir, **options).split("price").rows.select("listing_id", "side")
    )


def fit_target_encoders(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Compute the target encoding (smoothed mean price) for each company and car model."""
    job = Job(spark, data_dir, **options)
    train_df = job.split(*encoding.ENCODERS).train
    encoders = encoding.fit_target_encoding(train_df, job.settings.smoothing)
    return encoders.values.table.withColumn("global_mean", encoders.fallback)


def target_encode_columns(
    spark: SparkSession,
    data_dir: str,
    targets: Mapping[str, str] = VENDOR_TARGETS,
    fit_on: str = "trusted_listings",
    apply_to: str = "valuation_requests",
    **options: Unpack[JobOptions],
) -> DataFrame:
    """Fit smoothed target encoders on arbitrary columns of one table and apply them to another.

    `targets` maps each categorical column to its numeric target; smoothing comes from the job
    settings. The encoders are saved to `column_encoders` and reloaded before being applied.
    """
    job = Job(spark, data_dir, **options)
    encoders = ColumnEncoders.fit(job.table(fit_on), targets, job.settings.smoothing)
    encoders.save(job.output("column_encoders"))
    for summary in encoders.summaries.values():
        job.report("column_encoders", **summary._asdict())
    loaded_encoders = ColumnEncoders.load(job.output("column_encoders"))
    return loaded_encoders.apply(job.table(apply_to), list(targets))


def fuel_vocabulary(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """List the distinct `fuel_type` values in the training set, in one-hot feature order."""
    train_df = Job(spark, data_dir, **options).split("fuel_type").train
    vocabulary = encoding.category_vocabulary(train_df)
    return vocabulary.select("fuel_type", "position", "feature", "train_rows")


def listing_features(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Write the features and log price for both splits, along with the ordered feature names.

    The `listing_features` output directory contains the `rows` and `names` tables.
    """
    job = Job(spark, data_dir, **options)
    split = job.split()
    encoders = encoding.fit_target_encoding(split.train, job.settings.smoothing)
    vocabulary = Lookup.of(encoding.category_vocabulary(split.train))
    encoded = encoding.log_target(encoding.apply_target_encoding(split.rows, encoders))
    one_hot = encoding.with_fuel_flags(encoded, vocabulary)
    features = one_hot.select(
        "listing_id", "side", *NUMERIC_FEATURES, "fuel_flags", "log_price"
    )
    numeric = enumerate(NUMERIC_FEATURES, start=1)
    names_df = create_small_table(
        spark, {"position": "int", "feature": "string"}, numeric
    ).union(vocabulary.table.select(col("position") + len(NUMERIC_FEATURES), "feature"))
    with job.output("listing_features").writing() as output_dir:
        rows_path = filesystem.join(output_dir, "rows")
        write_tables(
            spark, {rows_path: features, filesystem.join(output_dir, "names"): names_df}
        )
    return spark.read.schema(features.schema).parquet(rows_path)


def out_of_fold_encoding(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Target-encode each training row using only the other folds, to prevent target leakage."""
    job = Job(spark, data_dir, **options)
    encoded = Folds.at_random(job.split().train, job.settings).encoded(
        job.settings.smoothing
    )
    return encoded.select("listing_id", "fold", "company_encoded", "model_encoded")


def feature_correlations(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Compute pairwise correlations of the numeric features and log price on the training set."""
    job = Job(spark, data_dir, **options)
    split = job.split("year", "kms_driven", *encoding.ENCODERS)
    correlations = dict.fromkeys(combinations(VARIABLES, 2))
    if split.train_rows:
        pooled_fuel_df = split.train.withColumn("fuel_type", lit("any"))
        moments = training.train(pooled_fuel_df, job.settings).moments.summary.total
        correlations = {pair: moments.correlation(*pair) for pair in correlations}
    schema = {
        "first_variable": "string",
        "second_variable": "string",
        "correlation": "double",
        "train_rows": "bigint",
    }
    rows = [
        (*pair, correlation, split.train_rows)
        for pair, correlation in correlations.items()
    ]
    return create_small_table(spark, schema, rows)
