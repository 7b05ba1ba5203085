"""Jobs that evaluate alternative hyperparameters, loss functions and model types."""

from functools import reduce
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    desc,
    expm1,
    lit,
    log1p,
    row_number,
    trunc,
    unix_date,
)

from forecourt.functions import metrics
from forecourt.functions.columns import map_values, stack_columns
from forecourt.functions.dates import utc_date
from forecourt.job import Job, JobOptions
from forecourt.models import (
    attribution,
    depreciation,
    effects,
    influence,
    lasso,
    least_squares,
    model_store,
    robust,
    scoring,
)
from forecourt.models.forest import ForestModel
from forecourt.models.linear import predict_log_price
from forecourt.models.moments import MEAN_COLUMNS
from forecourt.models.training import train
from forecourt.models.validation import Folds
from forecourt.operators.encoding import NUMERIC_FEATURES, apply_target_encoding
from forecourt.sources.tables import CAR_FIELDS, create_small_table
from forecourt.storage.scratch import stage
from forecourt.storage.store import TransactionalFolder

SMOOTHINGS = (0, 1, 3, 10, 30, 100)
LASSO_PENALTIES = (0.001, 0.01, 0.1)


def cross_validate_price_model(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Cross-validate on the training set, refitting the encoders and model for each fold."""
    job = Job(spark, data_dir, **options)
    folds = Folds.at_random(job.split().train, job.settings)
    predictions = folds.predictions([job.settings.smoothing])
    return predictions.groupBy("fold", "fit_rows").agg(
        count("*").alias("held_rows"),
        *metrics.error_metrics(
            col("price"), col("predicted_price"), "mae", "rmse", "r2"
        ),
        metrics.rmse(col("log_price"), col("fitted")).alias("rmse_log"),
    )


def backtest_by_month(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Run an expanding-window backtest, scoring each month with a model fit on all prior months.

    Months are derived from `posted_at` in UTC. Ads with a null `posted_at` are excluded.
    """
    job = Job(spark, data_dir, **options)
    month = unix_date(trunc(utc_date(col("posted_at")), "month")).alias("month")
    listings = job.clean_listings().where("price >= 0 AND posted_at IS NOT NULL")
    folds = Folds.in_time(
        stage(listings.select(month, "price", *CAR_FIELDS)), col("month")
    )
    price = col("price")
    predicted = col("predicted_price")
    return (
        folds.predictions([job.settings.smoothing])
        .groupBy(date_from_unix_date("month").alias("month_start"))
        .agg(
            F.max("fit_rows").alias("train_rows"),
            count("*").alias("test_rows"),
            *metrics.error_metrics(price, predicted, "mae", "rmse", "r2"),
            metrics.r2(col("log_price"), col("fitted")).alias("r2_log"),
            *metrics.error_metrics(price, predicted, "mean_residual"),
        )
    )


def training_influence(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Compute leverage and Cook's distance per training row to help decide on outlier removal."""
    job = Job(spark, data_dir, **options)
    train_df = job.split().train
    df = influence.with_influence(train_df, train(train_df, job.settings))
    return df.selectExpr(
        "listing_id", "fitted AS fitted_value", "leverage", "cooks_distance"
    )


def influence_trimmed_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: float = 4.0,
    **options: Unpack[JobOptions]
) -> DataFrame:
    """Refit without the most influential training rows and compare both models on the test set.

    A row is excluded if its Cook's distance exceeds `cutoff` divided by the training row count.
    Excluded rows are written to `influential_listings` for review, and the refit to
    `trimmed_model`. Returns one row each for `full` and `trimmed`, scored on the entire test set.
    """
    job = Job(spark, data_dir, **options)
    split = job.split()
    full_fit = train(split.train, job.settings)
    influence_df = stage(influence.with_influence(split.train, full_fit))
    is_influential = coalesce(
        col("cooks_distance") > cutoff / split.train_rows, lit(False)
    )
    trimmed_fit = train(influence_df.where(~is_influential), job.settings)
    job.store(influential_listings=influence_df.where(is_influential))
    model_store.save_model(trimmed_fit.model, job.output("trimmed_model"))

    scores = (
        fit.model.predict(split.test).agg(
            lit(name).alias("fit"),
            lit(fit.moments.summary.total.weight).cast("bigint").alias("train_rows"),
            count("*").alias("test_rows"),
            *metrics.error_metrics(col("price"), col("predicted_price"), "mae", "rmse"),
            metrics.rmse(log1p("price"), col("fitted")).alias("rmse_log"),
        )
        for name, fit in {"full": full_fit, "trimmed": trimmed_fit}.items()
    )
    return reduce(DataFrame.union, scores)


def tune_encoder_smoothing(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Tune target encoder smoothing by cross-validated log RMSE. Ties go to the larger value."""
    job = Job(spark, data_dir, **options)
    folds = Folds.at_random(job.split().train, job.settings)
    predictions = folds.predictions(SMOOTHINGS)
    scores = predictions.groupBy(col("smoothing").cast("int").alias("smoothing")).agg(
        count("*").alias("held_rows"),
        metrics.mae(col("price"), col("predicted_price")).alias("mae"),
        metrics.rmse(col("log_price"), col("fitted")).alias("rmse_log"),
    )
    param_grid = create_small_table(spark, {"smoothing": "int"}, zip(SMOOTHINGS))
    rank_window = Window.orderBy(
        F.round("rmse_log", 6).asc_nulls_last(), desc("smoothing")
    )
    cv_results = param_grid.join(scores, "smoothing", "left").fillna(0, ["held_rows"])
    return cv_results.withColumn("best", row_number().over(rank_window) == 1)


def feature_ablation(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Measure each feature's importance by refitting without it. All fits share one data pass."""
    job = Job(spark, data_dir, **options)
    split = job.split()
    training = train(split.train, job.settings)
    summary = training.moments.summary
    by_fuel = training.moments.by_fuel
    fitted, train_r2 = {}, {}
    for ablated in ("none", *NUMERIC_FEATURES, "fuel"):
        stats = least_squares.pool_fuel_types(summary) if ablated == "fuel" else summary
        ols_fit = least_squares.fit_ols(
            stats, [f for f in NUMERIC_FEATURES if f != ablated]
        )
        effect = (
            lit(0.0)
            if ablated == "fuel"
            else least_squares.fuel_effect(ols_fit.as_column())
        )
        fitted[ablated] = predict_log_price(ols_fit.as_column(), effect)
        train_r2[ablated] = least_squares.log_scale_r2(ols_fit, stats)

    fuel_means = by_fuel.narrowed_to(by_fuel.table.select("fuel_type", *MEAN_COLUMNS))
    return (
        fuel_means.join_to(
            apply_target_encoding(split.test, training.model.encoders), ["fuel_type"]
        )
        .select("price", stack_columns(fitted, "left_out", "fitted"))
        .groupBy("left_out")
        .agg(
            map_values(col("left_out"), train_r2, "double").alias("train_r2_log"),
            metrics.r2(log1p("price"), col("fitted")).alias("test_r2_log"),
            metrics.mae(col("price"), expm1("fitted")).alias("test_mae"),
        )
    )


def robust_price_model(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Fit the price model with Huber loss to downweight mistyped and placeholder prices."""
    job = Job(spark, data_dir, **options)
    train_df = job.split().train
    fit = robust.fit_huber(train_df, train(train_df, job.settings))
    job.report(
        "robust_fit",
        converged=fit.converged,
        passes=fit.passes,
        mean_loss=fit.mean_loss,
    )
    return fit.coefficients.table().withColumn("mean_loss", lit(fit.mean_loss))


def lasso_price_models(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Fit lasso models with increasing penalties to find features and fuel categories to drop."""
    job = Job(spark, data_dir, **options)
    fits = lasso.fit_lasso(
        train(job.split().train, job.settings).moments, LASSO_PENALTIES
    )
    tables = []
    for strength, (penalty, fit) in enumerate(
        zip(LASSO_PENALTIES, fits, strict=True), start=1
    ):
        job.report(
            "lasso_fit", strength=strength, penalty=penalty, converged=fit.converged
        )
        columns = (
            lit(strength).alias("strength"),
            "*",
            lit(fit.objective).alias("objective"),
        )
        tables.append(fit.coefficients.table().select(*columns))
    return reduce(DataFrame.union, tables)


def category_price_effects(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Estimate company, model, year and fuel effects jointly to avoid confounding by age."""
    job = Job(spark, data_dir, **options)
    fit = effects.fit_effects(job.split(*effects.FACTORS).train)
    job.report(
        "effects_fit", converged=fit.converged, steps=fit.steps, objective=fit.objective
    )
    return fit.effects.withColumn("objective", lit(fit.objective))


def per_model_regressions(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Estimate depreciation rates by age and mileage for each car model."""
    job = Job(spark, data_dir, **options)
    return depreciation.fit_per_model(job.split().train, settings=job.settings)


def nonlinear_price_model(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Train the nonlinear challenger model, save it to `nonlinear_model` and score the test set."""
    job = Job(spark, data_dir, **options)
    split = job.split()
    model = ForestModel.fit(split.train, job.settings)
    model.save(job.output("nonlinear_model"))
    return model.predict(split.test).select("listing_id", "price", "predicted_price")


def explain_nonlinear_quotes(
    spark: SparkSession, data_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Attribute the challenger model's quote for each valid request to its five input features.

    The model is retrained unless `model_dir` points to a saved `nonlinear_model`.
    """
    job = Job(spark, data_dir, **options)
    if options.get("model_dir"):
        model = ForestModel.load(TransactionalFolder(spark, job.model_dir))
    else:
        model = ForestModel.fit(job.split().train, job.settings)
    requests = job.distinct_requests()
    validated = scoring.validate_requests(requests, model.fuels, job.settings)
    return attribution.explain_quotes(
        validated.where(col("error").isNull()), model, job.settings
    )
