"""Jobs for model comparison, promotion, drift monitoring and release impact analysis."""

from dataclasses import replace
from functools import partial
from typing import Unpack

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, col, count, desc, log1p, row_number

from forecourt.concurrency import run_concurrently
from forecourt.functions import metrics
from forecourt.job import Job, JobOptions
from forecourt.models import model_store, scoring
from forecourt.models.linear import PriceModel
from forecourt.models.training import train
from forecourt.operators import diagnostics, drift
from forecourt.sources.tables import CAR_FIELDS, create_small_table

_MODEL_COMPARISON_SCHEMA = {
    "contender": "string",
    "model_version": "bigint",
    "test_rows": "bigint",
    "mae": "double",
    "rmse": "double",
    "chosen": "boolean",
}


def compare_saved_models(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Evaluate all saved model versions on the same clean listings in one pass, ranked by MAE."""
    job = Job(spark, data_dir, **options)
    models = model_store.load_versions(spark, job.model_dir)
    price = col("price")
    predictions = models.predict(
        models.for_each_version(job.clean_listings().where(price >= 0))
    )
    scores = predictions.groupBy("model_version").agg(
        count("*").alias("listings"),
        *metrics.error_metrics(price, col("predicted_price"), "mae", "rmse", "r2"),
        metrics.r2(log1p(price), col("fitted")).alias("r2_log"),
    )
    versions = create_small_table(
        spark, {"model_version": "bigint"}, zip(models.versions)
    )
    rank_window = Window.orderBy(asc_nulls_last("mae"), desc("model_version"))
    version_scores = versions.join(scores, "model_version", "left").fillna(
        0, ["listings"]
    )
    return version_scores.withColumn("place", row_number().over(rank_window))


def promote_model_if_better(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Train a new model and promote it only if its holdout MAE is lower than the current model's.

    All previous versions, plus the new one if promoted, are written to `released_models`. The job
    fails if this would modify or remove a version already in that store.
    """
    job = Job(spark, data_dir, **options)
    champion, split = run_concurrently(spark, job.current_model, job.split)
    challenger = replace(
        train(split.train, job.settings).model, version=champion.version + 1
    )
    models = {"new": challenger, "current": champion}

    def evaluate(model: PriceModel) -> Row:
        return diagnostics.regression_metrics(model.predict(split.test)).first()

    results = run_concurrently(
        spark, *(partial(evaluate, model) for model in models.values())
    )
    scores = dict(zip(models, results, strict=True))
    # Retraining on unchanged data reproduces the current model. Force a tie to avoid promoting it.
    if model_store.is_same_model(challenger, champion):
        scores["new"] = scores["current"]
    selected = "new" if scores["new"].mae < scores["current"].mae else "current"
    promoted_model = challenger if selected == "new" else None
    model_store.save_history(
        job.model_dir, promoted_model, job.output("released_models")
    )
    job.report("release", chosen=selected, model_version=models[selected].version)
    rows = [
        (
            name,
            models[name].version,
            score.test_rows,
            score.mae,
            score.rmse,
            name == selected,
        )
        for name, score in scores.items()
    ]
    return create_small_table(spark, _MODEL_COMPARISON_SCHEMA, rows)


def rescoring_impact(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Summarize quote changes per company between the previous and current model versions."""
    job = Job(spark, data_dir, **options)
    models = model_store.load_versions(spark, job.model_dir, newest=2)
    return scoring.quote_changes(job.distinct_requests(), models, job.settings)


def request_drift(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Compute the weekly population stability index (PSI) of requests against the training set."""
    job = Job(spark, data_dir, **options)
    requests = job.distinct_requests("requested_at", *CAR_FIELDS)
    return drift.compute_weekly_psi(requests, job.split().train)


def unseen_request_categories(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """List companies and models defaulting to the global mean and whether retraining would help."""
    job = Job(spark, data_dir, **options)
    requests = job.distinct_requests("requested_at", *CAR_FIELDS)
    quotes = scoring.score_valid_requests(requests, job.current_model(), job.settings)
    return drift.find_unseen_categories(quotes, job.clean_listings())
