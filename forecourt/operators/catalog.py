"""The request form's catalog: a table with each `company` and its array of `models`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    sequence,
    sort_array,
    when,
)

from forecourt.functions.columns import constant
from forecourt.operators import ordering
from forecourt.operators.cleaning import MODEL_KEY, filter_named_models
from forecourt.operators.lookup import Lookup
from forecourt.settings import DEFAULTS, Settings


def count_models(listings: DataFrame) -> DataFrame:
    """Count `listings` per company and model, excluding rows where either is null."""
    return (
        filter_named_models(listings)
        .groupBy(*MODEL_KEY)
        .agg(count("*").alias("listings"))
    )


def build_catalog(listings: DataFrame) -> DataFrame:
    """Return each company with its `position` and distinct models, both in code point order."""
    models = sort_array(collect_list("model")).alias("models")
    companies = count_models(listings).groupBy("company").agg(models)
    ranked = ordering.with_global_row_number(companies, ["company"], "position")
    return ranked.select("company", col("position").cast("int"), "models")


def models_for_company(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the catalog `models` for each request's company and a `model_offered` flag."""
    joined = Lookup.of(catalog.select("company", "models")).join_to(
        requests, ["company"]
    )
    return joined.withColumns(
        {
            "models": coalesce("models", array()),
            "model_offered": coalesce(
                array_contains("models", col("model")), lit(False)
            ),
        }
    )


def find_catalog_gaps(catalog: DataFrame, listings: DataFrame) -> DataFrame:
    """Find models missing from the catalog (`not_offered`) or the listings (`no_listings`)."""
    catalog_lookup = Lookup.of(catalog.withColumn("company_offered", lit(True)))
    catalog_models = _offered_models(catalog_lookup.table).withColumn(
        "offered", lit(True)
    )
    unmatched = (
        count_models(listings)
        .join(catalog_models, list(MODEL_KEY), "full")
        .where(col("offered").isNull() | col("listings").isNull())
    )
    return catalog_lookup.join_to(unmatched, ["company"]).select(
        *MODEL_KEY,
        when(col("offered"), "no_listings").otherwise("not_offered").alias("gap"),
        coalesce("listings", lit(0)).alias("listings"),
        col("company_offered").isNotNull().alias("company_offered"),
    )


def enumerate_form_requests(
    catalog: DataFrame, fuel_types: Sequence[str], settings: Settings = DEFAULTS
) -> DataFrame:
    """Generate every possible form request, with `kms_driven` fixed at its default."""
    years = sequence(lit(settings.min_year).cast("bigint"), lit(settings.max_year))
    return (
        _offered_models(catalog)
        .where((col("company") != "") & (col("model") != ""))
        .withColumn("year", explode(years))
        .withColumn("fuel_type", explode(constant(list(fuel_types), "array<string>")))
        .withColumn("kms_driven", lit(settings.default_kms).cast("bigint"))
    )


def _offered_models(catalog: DataFrame) -> DataFrame:
    return catalog.select("company", explode(array_distinct("models")).alias("model"))
