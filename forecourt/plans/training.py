"""Jobs that train, save and evaluate the price model."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from forecourt.concurrency import run_concurrently
from forecourt.errors import SetupError
from forecourt.functions.metrics import error_metrics
from forecourt.job import Job, JobOptions
from forecourt.models import model_store
from forecourt.models.linear import PriceModel
from forecourt.models.training import TrainingResult, train
from forecourt.operators import diagnostics, reconciliation
from forecourt.operators.split import Split, split_listings
from forecourt.plans import exports
from forecourt.sources.tables import CAR_FIELDS, create_small_table
from forecourt.storage.scratch import checkpoint, store_with_metrics

# Subdirectory of the output directory where a newly trained model is saved.
MODEL_STORE = "price_model"
STAGES = ("train", "evaluate", "all")

_METRICS_SCHEMA = {
    "test_rows": "bigint",
    **dict.fromkeys(("mae", "mse", "rmse", "r2"), "double"),
}
_RUN_SUMMARY_SCHEMA = {
    **dict.fromkeys(("files_refused", "raw_rows", "clean_rows"), "bigint"),
    "matches_trusted": "boolean",
    **dict.fromkeys(("train_rows", "test_rows", "companies", "models"), "bigint"),
    "features": "int",
    **dict.fromkeys(
        ("global_mean", "train_r2_log", "mae", "mse", "rmse", "r2"), "double"
    ),
}


def train_price_model(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Clean, reconcile, split and fit; save the model to `price_model` and return its coefficients.

    Reconciliation against the vendor table is informational and is skipped if the table is missing.
    """
    job = Job(spark, data_dir, **options)
    listings, audit = job.audited_listings()
    model_input = listings.select("listing_id", "price", *CAR_FIELDS)
    split = split_listings(model_input, settings=job.settings)
    job.report("cleaning", **audit.get)
    training_result, _ = run_concurrently(
        spark,
        lambda: train_and_save(job, split),
        lambda: _reconcile(job, split.offered, "trusted_listings"),
    )
    return training_result.model.coefficients.table()


def evaluate_price_model(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Train and save a model, then report its test-set error metrics on prices in rupees.

    Also writes the data for three plots: `actual_vs_predicted`, `residuals` and `error_histogram`.
    """
    job = Job(spark, data_dir, **options)
    split = job.split()
    training_result = train(split.train, job.settings)
    metrics, _ = run_concurrently(
        spark,
        lambda: _evaluate(job, training_result.model, split),
        lambda: _save_and_report(job, training_result, split),
    )
    return create_small_table(
        spark, _METRICS_SCHEMA, [[metrics[name] for name in _METRICS_SCHEMA]]
    )


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    stage: str = "all",
    **options: Unpack[JobOptions],
) -> DataFrame:
    """Ingest CSV exports, then train, save and evaluate a model and append a summary to `run_log`.

    Stage `train` stops after saving and leaves the test metrics null. Stage `evaluate` always
    retrains the model, so it is equivalent to `all`.
    """
    if stage not in STAGES:
        raise SetupError(f"Unknown stage {stage!r}; choose one of {', '.join(STAGES)}")
    job = Job(spark, data_dir, **options)
    listings, ingest_counts = exports.ingest_exports(job)
    matches_trusted, model_metrics = run_concurrently(
        spark,
        lambda: _reconcile(job, listings, "trusted_files"),
        lambda: _train_from_exports(job, listings, evaluate=stage != "train"),
    )
    run_metrics = {
        "files_refused": ingest_counts["files_refused"],
        "raw_rows": ingest_counts["records"],
        "clean_rows": ingest_counts["loaded_rows"],
        "matches_trusted": matches_trusted,
        **model_metrics,
    }
    summary = create_small_table(
        spark,
        _RUN_SUMMARY_SCHEMA,
        [[run_metrics.get(name) for name in _RUN_SUMMARY_SCHEMA]],
    )
    log_entry = summary.withColumns(
        {"stage": lit(stage), "finished_at": current_timestamp()}
    )
    job.output("run_log").append(log_entry)
    return summary


def train_and_save(job: Job, split: Split) -> TrainingResult:
    """Fit on the training set, overwrite the saved model, and report split sizes and R-squared."""
    training_result = train(split.train, job.settings)
    _save_and_report(job, training_result, split)
    return training_result


def _save_and_report(job: Job, training_result: TrainingResult, split: Split) -> None:
    model_store.save_model(training_result.model, job.output(MODEL_STORE))
    split_sizes = {"train_rows": split.train_rows, "test_rows": split.test_rows}
    job.report("training", **split_sizes, train_r2_log=training_result.r2_log)


def _train_from_exports(
    job: Job, listings: DataFrame, *, evaluate: bool
) -> dict[str, object]:
    key_columns = ["file_id", "record_no"]
    split = split_listings(
        listings.drop("name"), key_columns, job.settings, stored=True
    )
    training_result = train(split.train, job.settings)
    model = training_result.model
    category_counts, metrics, _ = run_concurrently(
        job.spark,
        lambda: dict(model.encoders.values.table.groupBy("encoder").count().collect()),
        lambda: _evaluate(job, model, split) if evaluate else {},
        lambda: _save_and_report(job, training_result, split),
    )
    return {
        "train_rows": split.train_rows,
        "test_rows": split.test_rows,
        "companies": category_counts.get("company", 0),
        "models": category_counts.get("model", 0),
        "features": len(model.coefficients.slopes)
        + model.coefficients.fuel_effects.rows,
        "global_mean": model.encoders.global_mean,
        "train_r2_log": training_result.r2_log,
        **metrics,
    }


def _reconcile(job: Job, listings: DataFrame, source: str) -> bool | None:
    if not job.has_input(source):
        return None
    trusted = (
        exports.read_trusted_records(job)
        if source == "trusted_files"
        else job.table(source)
    )
    result = reconciliation.reconcile(listings, trusted).collect()[0]
    job.report("reconciliation", **result.asDict())
    return result["matches"]


def _evaluate(job: Job, model: PriceModel, split: Split) -> dict[str, float | None]:
    passthrough_columns = [
        column for column in split.test.columns if column not in CAR_FIELDS
    ]
    metric_exprs = error_metrics(
        col("price"), col("predicted_price"), *list(_METRICS_SCHEMA)[1:]
    )
    predictions = model.predict(split.test).select(
        *passthrough_columns, "predicted_price"
    )
    checkpointed, stats = store_with_metrics(
        checkpoint, predictions, *metric_exprs, *diagnostics.plot_limits()
    )
    num_bins = job.settings.histogram_bins
    job.store(
        actual_vs_predicted=diagnostics.actual_vs_predicted(
            checkpointed, stats.pop("axis_limits")
        ),
        residuals=diagnostics.residuals(checkpointed).drop("price"),
        error_histogram=diagnostics.error_histogram(
            checkpointed, num_bins, stats.pop("residual_limits")
        ),
    )
    metrics = {"test_rows": split.test_rows, **stats}
    job.report("evaluation", **metrics)
    return metrics
