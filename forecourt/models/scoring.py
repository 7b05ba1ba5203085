"""Validate and score valuation requests, using the same functions for batch and streaming."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    exp,
    expm1,
    isnotnull,
    lit,
    when,
)

from forecourt.functions import display
from forecourt.functions.columns import (
    true_condition_names,
    evaluate_once,
    first_true_name,
    is_one_of,
    largest_magnitude_name,
    map_values,
    unique_column_name,
)
from forecourt.models import linear
from forecourt.models.linear import VersionedModels, PriceModel
from forecourt.operators.lookup import Lookup
from forecourt.settings import DEFAULTS, Settings
from forecourt.sources.tables import CAR_FIELDS

RESPONSE_COLUMNS = (*CAR_FIELDS, "error", "predicted_price", "low_confidence")

_LOW_CONFIDENCE_WARNING = (
    "This estimate rests on few listings of this maker. Treat it as a rough guide only."
)


def score_requests(
    requests: DataFrame,
    model: PriceModel | VersionedModels,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Add `error`, `predicted_price`, `low_confidence` and the encoded features.

    Every request is returned. Invalid requests get an error and a null price, and never fail the job.
    """
    error = first_true_name(_failure_conditions(isnotnull("fuel_effect"), settings))
    validated_df = model.encode(requests).withColumn("error", evaluate_once(error))
    return _score_validated_requests(validated_df, model, settings)


def score_valid_requests(
    requests: DataFrame, model: PriceModel, settings: Settings = DEFAULTS
) -> DataFrame:
    """Like `score_requests`, but drop invalid requests using filters pushed down to the scan."""
    valid_df = model.encode(requests)
    for condition in _validation_checks(isnotnull("fuel_effect"), settings).values():
        valid_df = valid_df.where(condition)
    return _score_validated_requests(
        valid_df.withColumn("error", lit(None).cast("string")), model, settings
    )


def validate_requests(
    requests: DataFrame, known_fuels: Lookup, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the first `error` and all `failed_checks`, given a lookup of known `fuel_type` values."""
    flag_col = unique_column_name("known_fuel", requests)
    fuel_lookup = known_fuels.narrowed_to(
        known_fuels.table.select("fuel_type", lit(True).alias(flag_col))
    )
    failures = _failure_conditions(col(flag_col), settings)
    error_cols = {
        "error": first_true_name(failures),
        "failed_checks": true_condition_names(failures),
    }
    return (
        fuel_lookup.join_to(requests, ["fuel_type"])
        .withColumns(error_cols)
        .drop(flag_col)
    )


def error_message(fuel_types: Sequence[str], settings: Settings = DEFAULTS) -> Column:
    """Map the `error` code to a user-facing message naming the field and its allowed values."""
    messages = {
        "invalid_company": "company is required",
        "invalid_model": "model is required",
        "invalid_year": f"year has to be from {settings.min_year} to {settings.max_year}",
        "invalid_kms": f"kms_driven has to be from 0 to {settings.max_kms}",
        "invalid_fuel_type": f"fuel_type has to be one of: {', '.join(fuel_types)}",
    }
    return map_values(col("error"), messages, "string")


def flag_low_confidence(settings: Settings = DEFAULTS) -> Column:
    """Flag rows whose `company` is configured as having too few listings for a reliable estimate."""
    return is_one_of(col("company"), settings.low_confidence_companies)


def with_quote_cards(quotes: DataFrame) -> DataFrame:
    """Add display columns: `price_text`, `summary` and, for low-confidence quotes, `warning`."""
    return quotes.withColumns(
        {
            "price_text": display.price_text(col("predicted_price")),
            "summary": display.car_summary(),
            "warning": when(col("low_confidence"), _LOW_CONFIDENCE_WARNING),
        }
    )


def with_price_factors(
    quotes: DataFrame, model: PriceModel, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add `base_price`, one `<input>_factor` per input, and the most influential as `main_driver`.

    The baseline car has the form's default year and distance, the global mean for company and
    model, and no fuel effect. (1 + base price) * product of factors = 1 + predicted price.
    """
    terms = model.terms
    baseline = {
        "year": ("year", settings.default_year),
        "kms": ("kms_driven", settings.default_kms),
        "company": ("company_encoded", model.encoders.global_mean),
        "model": ("model_encoded", model.encoders.global_mean),
    }
    base_log_price, effects = terms["intercept"], {}
    for name, (feature, value) in baseline.items():
        base_log_price += linear.slope(terms, feature) * value
        effects[name] = linear.slope(terms, feature) * (col(feature) - value)
    effects["fuel"] = col("fuel_effect")
    return quotes.withColumns(
        {
            "base_price": expm1(base_log_price),
            **{f"{name}_factor": exp(effect) for name, effect in effects.items()},
            "main_driver": largest_magnitude_name(effects),
        }
    )


def quote_changes(
    requests: DataFrame, models: VersionedModels, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare request validity and prices per company between the two latest model versions.

    `big_moves` counts price changes above 10%. The result is empty with fewer than two versions.
    """
    versions = dict(
        zip(("new", "old"), sorted(models.versions, reverse=True), strict=False)
    )
    comparison_df = requests.where(lit(len(versions) == 2))
    for name in ("new", "old"):
        versioned_df = comparison_df.withColumn(
            "model_version", lit(versions.get(name)).cast("bigint")
        )
        scored_df = score_requests(versioned_df, models, settings)
        comparison_df = scored_df.select(
            *comparison_df.columns, col("predicted_price").alias(name)
        )
    new_price, old_price = col("new"), col("old")
    both_valid = new_price.isNotNull() & old_price.isNotNull()
    return (
        comparison_df.where(new_price.isNotNull() | old_price.isNotNull())
        .groupBy("company")
        .agg(
            count_if(both_valid).alias("both_valid"),
            count_if(old_price.isNull()).alias("only_new"),
            count_if(new_price.isNull()).alias("only_old"),
            avg(when(both_valid, old_price)).alias("mean_old_price"),
            avg(when(both_valid, new_price)).alias("mean_new_price"),
            count_if(F.abs(new_price - old_price) > F.abs(old_price) / 10).alias(
                "big_moves"
            ),
        )
    )


def _score_validated_requests(
    validated_df: DataFrame, model: PriceModel | VersionedModels, settings: Settings
) -> DataFrame:
    is_valid = col("error").isNull()
    return validated_df.withColumns(
        {
            "predicted_price": when(
                is_valid, expm1(linear.predict_log_price(model.terms))
            ),
            "low_confidence": is_valid & flag_low_confidence(settings),
        }
    )


def _validation_checks(
    is_known_fuel: Column, settings: Settings
) -> Mapping[str, Column]:
    """Return the conditions a valid request must meet, keyed by error code in priority order."""
    return {
        "invalid_company": col("company") != "",
        "invalid_model": col("model") != "",
        "invalid_year": col("year").between(settings.min_year, settings.max_year),
        "invalid_kms": col("kms_driven").between(0, settings.max_kms),
        "invalid_fuel_type": is_known_fuel,
    }


def _failure_conditions(
    is_known_fuel: Column, settings: Settings
) -> Mapping[str, Column]:
    checks = _validation_checks(is_known_fuel, settings)
    return {
        error: ~coalesce(condition, lit(False)) for error, condition in checks.items()
    }
