"""Recover fields from ads rejected during cleaning, using lenient parsing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    min_by,
    posexplode,
    struct,
    when,
)

from forecourt.concurrency import run_concurrently
from forecourt.functions import lenient, parsing
from forecourt.functions.columns import (
    true_condition_names,
    most_frequent,
    is_one_of,
    stack_columns,
)
from forecourt.operators import cleaning
from forecourt.operators.lookup import Lookup
from forecourt.settings import DEFAULTS, Settings
from forecourt.storage.scratch import stage

RECOVERED_FIELDS = ("company", "year", "price", "kms_driven", "fuel_type")

_NAMES = ("company", "fuel_type")


def recover_fields(
    rejected: DataFrame, listings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per rejected ad with the `RECOVERED_FIELDS` that can be parsed from it.

    Each value is parsed from its own field, falling back to an adjacent field it was shifted into
    and then to the title. Makers and fuel types must appear in the clean `listings` and are
    normalized to their most frequent spelling. Nothing is imputed: missing values stay null.
    `repaired` lists the fields that differ from the strict parse, and an ad is `usable` if all
    five fields are non-null and its fuel type is not excluded.
    """
    ads, spellings = run_concurrently(
        rejected.sparkSession,
        lambda: stage(rejected.withColumn("strict", cleaning.parsed_numbers())),
        lambda: Lookup.of(_canonical_spellings(listings)),
    )
    with_names = _recover_names(ads, spellings, settings)
    original = struct("company", "strict.*", "fuel_type").alias("as_read")
    recovered = (col(f"found_{field}").alias(field) for field in RECOVERED_FIELDS)
    comparison = _recover_numbers(with_names, settings).select(
        "listing_id", "reason", *recovered, original
    )

    changed = {}
    is_usable = ~is_one_of(col("fuel_type"), settings.excluded_fuel_types)
    for field in RECOVERED_FIELDS:
        value = col(field)
        changed[field] = value.isNotNull() & ~value.eqNullSafe(col("as_read")[field])
        is_usable &= value.isNotNull()
    return comparison.withColumns(
        {"repaired": true_condition_names(changed), "usable": is_usable}
    ).drop("as_read")


def _recover_numbers(ads: DataFrame, settings: Settings) -> DataFrame:
    """Add `found_year`, `found_price` and `found_kms_driven`."""
    fields = ("name", "year", "price", "kms_driven", "fuel_type")
    normalized = ads.withColumns(
        {f"plain_{field}": lenient.plain(col(field)) for field in fields}
    )
    title, year, price, kms, fuel = (col(f"plain_{field}") for field in fields)
    candidates = {
        "found_year": [
            "strict.year",
            lenient.parse_year(year, settings.max_year),
            lenient.extract_year(title, settings.max_year),
        ],
        "found_price": [
            "strict.price",
            lenient.parse_price(price),
            lenient.extract_price(title),
        ],
        # The strict parser ignores units, so the lenient parser takes precedence here.
        "found_kms_driven": [
            lenient.parse_kms(kms),
            "strict.kms_driven",
            lenient.extract_kms(concat_ws(" ; ", price, fuel, title)),
        ],
    }
    return normalized.withColumns(
        {name: coalesce(*exprs) for name, exprs in candidates.items()}
    )


def _recover_names(ads: DataFrame, spellings: Lookup, settings: Settings) -> DataFrame:
    """Add `found_company` and `found_fuel_type`."""
    makers, fuels = (
        spellings.narrowed_to(
            spellings.table.where(col("field") == field).drop("field")
        )
        for field in _NAMES
    )
    df = ads.join(_extract_names_from_title(ads, spellings), "listing_id", "left")
    for field, lookup in (
        ("company", makers),
        ("fuel_type", fuels),
        ("kms_driven", fuels),
    ):
        keyed = df.withColumn("key", lenient.normalize_name(col(field)))
        df = lookup.join_to(keyed, ["key"]).withColumnRenamed("standard", f"in_{field}")
    fuel = col("fuel_type")
    excluded_fuel = when(is_one_of(fuel, settings.excluded_fuel_types), fuel)
    return df.withColumns(
        {
            "found_company": coalesce("in_company", "title_company"),
            "found_fuel_type": coalesce(
                excluded_fuel, "in_fuel_type", "in_kms_driven", "title_fuel_type"
            ),
        }
    )


def _extract_names_from_title(ads: DataFrame, spellings: Lookup) -> DataFrame:
    """Extract the first known maker and the first known fuel type from each title's words."""
    words = ads.select(
        "listing_id", posexplode(parsing.words(col("name"))).alias("at", "word")
    )
    keyed = words.withColumn("key", lenient.normalize_name(col("word")))
    first_matches = (
        min_by("standard", when(col("field") == field, col("at"))).alias(
            f"title_{field}"
        )
        for field in _NAMES
    )
    return (
        spellings.join_to(keyed, ["key"], "inner")
        .groupBy("listing_id")
        .agg(*first_matches)
    )


def _canonical_spellings(listings: DataFrame) -> DataFrame:
    """Return the most frequent spelling for each normalized company and fuel type `key`."""
    fields = {field: col(field) for field in _NAMES}
    return (
        listings.select(stack_columns(fields, "field", "spelling"))
        .groupBy("field", "spelling")
        .count()
        .groupBy("field", lenient.normalize_name(col("spelling")).alias("key"))
        .agg(most_frequent("spelling", "count").alias("standard"))
    )
