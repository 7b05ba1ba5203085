"""Validate and parse raw ads into typed listings, recording a reason for every dropped ad.

`clean_listings` applies all rules in one pass without a shuffle. The individual steps at the end
of the module are for feeds that need only a subset of the rules.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    format_string,
    inline,
    lit,
    raise_error,
    struct,
    when,
)

from forecourt.functions import parsing
from forecourt.functions.columns import (
    true_condition_names,
    evaluate_once,
    first_true_name,
    is_one_of,
    named,
)
from forecourt.settings import DEFAULTS, Settings
from forecourt.sources.tables import AD_FIELDS, require_columns

# Order matters: an ad's drop reason is the first rule that it fails.
RULES = (
    "invalid_year",
    "ask_for_price",
    "invalid_price",
    "invalid_kms",
    "missing_fuel_type",
    "rare_fuel_type",
)

MODEL_KEY = ("company", "model")

DROP_REASON_COLUMN = "_drop_reason"
_PARSED_NUMBERS_COLUMN = "_numbers"
_PARSERS = {
    "year": parsing.parse_year,
    "price": parsing.parse_price,
    "kms_driven": parsing.parse_kms,
}


def clean_listings(ads: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return valid, parsed ads with a shortened `name` and a `model`; other columns are kept."""
    require_columns(ads, AD_FIELDS, "the listings")
    if not settings.strict_prices:
        # Apply the filters that need no parsing first, so they are pushed down to the scan.
        non_null_ads = ads.where(
            " AND ".join(f"{field} IS NOT NULL" for field in _PARSERS)
        )
        ads = drop_missing_fuel(non_null_ads.where(~_is_price_on_request(settings)))
    return kept(with_drop_reason(ads, settings), settings)


def with_titles(ads: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the clean listings with their original name preserved as `title`."""
    return clean_listings(ads.withColumn("title", col("name")), settings)


def filter_named_models(listings: DataFrame) -> DataFrame:
    """Keep the clean listings with a non-null company and model."""
    with_model = listings.withColumn("model", evaluate_once(col("model")))
    return with_model.dropna(subset=list(MODEL_KEY))


def with_drop_reason(ads: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Validate ads, recording the first failed rule in `DROP_REASON_COLUMN` (null if valid).

    All rows and their raw values are preserved.
    """
    require_columns(ads, AD_FIELDS, "the listings")
    parsed = ads.withColumn(_PARSED_NUMBERS_COLUMN, evaluate_once(parsed_numbers()))
    return parsed.withColumn(
        DROP_REASON_COLUMN, first_true_name(_failure_conditions(settings))
    )


def parsed_numbers() -> Column:
    """Parse a raw ad's year, price and distance into the struct that the rules check."""
    return struct(
        *(parse(col(field)).alias(field) for field, parse in _PARSERS.items())
    )


def kept(validated: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return valid ads as clean listings. With `strict_prices`, an invalid price fails the job."""
    is_valid = col(DROP_REASON_COLUMN).isNull()
    if settings.strict_prices:
        is_valid = when(
            col(DROP_REASON_COLUMN) == "invalid_price", _price_error()
        ).otherwise(is_valid)
    return typed(validated.where(is_valid), settings).drop(DROP_REASON_COLUMN)


def get_unpriced_ads(ads: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return parsed ads that are priced on request but otherwise valid."""
    validated = with_drop_reason(ads.where(_is_price_on_request(settings)), settings)
    is_otherwise_valid = failed_rules(settings) == lit(["ask_for_price"])
    return typed(validated.where(is_otherwise_valid), settings).drop(DROP_REASON_COLUMN)


def get_ads_missing_fuel(ads: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return parsed ads that have a null fuel type but are otherwise valid."""
    validated = with_drop_reason(ads.where(col("fuel_type").isNull()), settings)
    return typed(
        validated.where(col(DROP_REASON_COLUMN) == "missing_fuel_type"), settings
    ).drop(DROP_REASON_COLUMN)


def unreadable_prices(ads: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the ads dropped for an unparseable price, with the same schema as `rejected`."""
    candidates = ads.where(parsing.parse_price(col("price")).isNull())
    return rejected(with_drop_reason(candidates, settings), settings).where(
        col("reason") == "invalid_price"
    )


def typed(validated: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Replace the raw values of validated ads with clean ones; unparseable numbers become null."""
    parsed = validated.withColumns(
        {field: col(_PARSED_NUMBERS_COLUMN)[field] for field in _PARSERS}
    )
    return extract_model(
        truncate_name(parsed.drop(_PARSED_NUMBERS_COLUMN), settings), settings
    )


def failed_rules(settings: Settings = DEFAULTS) -> Column:
    """Return an array of all rules that a validated ad fails, each evaluated independently."""
    return true_condition_names(_failure_conditions(settings))


def rejected(validated: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the dropped ads with their raw values, the first `reason` and all `failed_rules`."""
    return (
        validated.where(col(DROP_REASON_COLUMN).isNotNull())
        .withColumns(
            {"reason": col(DROP_REASON_COLUMN), "failed_rules": failed_rules(settings)}
        )
        .drop(_PARSED_NUMBERS_COLUMN, DROP_REASON_COLUMN)
    )


def drop_counts() -> list[Column]:
    """Build aggregates for validated ads: `rows_in`, a drop count per rule, and `rows_out`."""
    return [
        count("*").alias("rows_in"),
        *(count_if(col(DROP_REASON_COLUMN) == rule).alias(rule) for rule in RULES),
        count_if(col(DROP_REASON_COLUMN).isNull()).alias("rows_out"),
    ]


def drop_audit(validated: DataFrame) -> DataFrame:
    """Return one row per rule, in order, with its input, dropped and output row counts."""
    steps, rows_in = [], col("rows_in")
    for step, rule in enumerate(RULES, start=1):
        rows_out = rows_in - col(rule)
        steps.append(
            struct(
                lit(step).alias("step"),
                lit(rule).alias("reason"),
                rows_in.alias("rows_in"),
                col(rule).alias("rows_dropped"),
                rows_out.alias("rows_out"),
            )
        )
        rows_in = rows_out
    return validated.agg(*drop_counts()).select(inline(array(*steps)))


def clean_year(ads: DataFrame) -> DataFrame:
    """Parse `year`, dropping ads where it is not numeric."""
    return _filter_parseable(ads, "year")


def clean_price(ads: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Parse `price`, keeping only the ads that state a valid one."""
    keep_condition = ~_is_price_on_request(settings)
    if settings.strict_prices:
        is_unparseable = keep_condition & parsing.parse_price(col("price")).isNull()
        keep_condition = when(is_unparseable, _price_error()).otherwise(keep_condition)
    return _filter_parseable(ads.where(keep_condition), "price")


def clean_kms(ads: DataFrame) -> DataFrame:
    """Parse `kms_driven`, dropping ads where it does not start with a number."""
    return _filter_parseable(ads, "kms_driven")


def drop_missing_fuel(ads: DataFrame) -> DataFrame:
    """Drop ads with a null fuel type."""
    return ads.where(col("fuel_type").isNotNull())


def drop_rare_fuel(ads: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Drop ads with an excluded fuel type. Null fuel types are kept."""
    return ads.where(~is_one_of(col("fuel_type"), settings.excluded_fuel_types))


def truncate_name(ads: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Truncate `name` to the words that identify the company and model."""
    return ads.withColumn(
        "name", parsing.shorten_title(col("name"), settings.name_words)
    )


def extract_model(ads: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Extract `model` from `name` and insert it after the last `AD_FIELDS` column."""
    model = parsing.extract_model_name(
        col("name"), col("company"), settings.sub_brand_companies
    )
    columns = [name for name in ads.columns if name.lower() != "model"]
    insert_at = max(
        i for i, name in enumerate(columns, start=1) if name.lower() in AD_FIELDS
    )
    return ads.select(
        *map(named, columns[:insert_at]),
        model.alias("model"),
        *map(named, columns[insert_at:]),
    )


def _failure_conditions(settings: Settings) -> Mapping[str, Column]:
    numbers = col(_PARSED_NUMBERS_COLUMN)
    fuel = col("fuel_type")
    on_request = _is_price_on_request(settings)
    return {
        "invalid_year": numbers["year"].isNull(),
        "ask_for_price": on_request,
        "invalid_price": numbers["price"].isNull() & ~on_request,
        "invalid_kms": numbers["kms_driven"].isNull(),
        "missing_fuel_type": fuel.isNull(),
        "rare_fuel_type": is_one_of(fuel, settings.excluded_fuel_types),
    }


def _is_price_on_request(settings: Settings) -> Column:
    return col("price").cast("string").eqNullSafe(settings.price_on_request)


def _filter_parseable(ads: DataFrame, field: str) -> DataFrame:
    parsed = ads.withColumn(field, evaluate_once(_PARSERS[field](col(field))))
    return parsed.where(col(field).isNotNull())


def _price_error() -> Column:
    return raise_error(format_string("Unreadable price: %s", col("price")))
