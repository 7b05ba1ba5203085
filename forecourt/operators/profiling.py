"""Data profiling of the listings, used to justify the cleaning rules and feature selection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    log1p,
    sqrt,
    struct,
    trim,
    try_divide,
    when,
    xxhash64,
)

from forecourt.functions.columns import is_one_of, stack_columns
from forecourt.functions.dates import utc_date
from forecourt.operators import encoding, ordering
from forecourt.operators.lookup import Lookup
from forecourt.operators.ordering import MEDIAN_RANKS
from forecourt.operators.split import Split
from forecourt.settings import DEFAULTS, Settings
from forecourt.sources.tables import AD_FIELDS, create_small_table
from forecourt.storage.scratch import checkpoint

_FIELD_BY_RULE = {
    "invalid_year": "year",
    "invalid_price": "price",
    "invalid_kms": "kms_driven",
}

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8%.
_HLL_PRECISION = 14


def profile_fields(ads: DataFrame) -> DataFrame:
    """Return one row per raw ad field with missing counts, cardinality, max length and mode."""
    value, frequency = col("value"), col("copies")
    schema = {"field": "string", "value": "string", "copies": "bigint"}
    placeholder_rows = create_small_table(
        ads.sparkSession, schema, [(name, None, 0) for name in AD_FIELDS]
    )
    counts = (
        ads.select(
            stack_columns({name: col(name) for name in AD_FIELDS}, "field", "value")
        )
        .groupBy("field", "value")
        .agg(F.count("*").alias("copies"))
        .unionByName(placeholder_rows)
    )
    mode = F.min(when(value.isNotNull(), struct((-frequency).alias("rarity"), value)))
    return counts.groupBy("field").agg(
        F.sum(frequency).alias("listings"),
        F.sum(when(value.isNull(), frequency).otherwise(0)).alias("null_values"),
        F.sum(when(trim(value) == "", frequency).otherwise(0)).alias("blank_values"),
        F.count(value).alias("distinct_values"),
        F.max(length(value)).alias("max_length"),
        mode["value"].alias("top_value"),
        (-mode["rarity"]).alias("top_count"),
    )


def top_rejected_values(rejected: DataFrame, limit: int) -> DataFrame:
    """Return the `limit` most frequently rejected raw values per parsing rule, with their share."""
    reason = col("reason")
    raw_value = coalesce(
        *(when(reason == r, col(f)) for r, f in _FIELD_BY_RULE.items())
    )
    counts = checkpoint(
        rejected.where(reason.isin(*_FIELD_BY_RULE))
        .groupBy("reason", raw_value.alias("raw_value"))
        .agg(F.count("*").alias("listings"))
    )
    rule_totals = counts.groupBy("reason").agg(F.sum("listings").alias("dropped"))
    order = [desc("listings"), asc_nulls_first("raw_value")]
    top_values = ordering.top_per_group(counts, ["reason"], order, limit)
    # Safe to broadcast: the totals have one row per parsing rule.
    return top_values.join(broadcast(rule_totals), "reason").select(
        "reason",
        "place",
        "raw_value",
        "listings",
        expr("listings / dropped").alias("share"),
    )


def price_skew(listings: DataFrame) -> DataFrame:
    """Compute summary statistics and skewness of non-negative prices, in rupees and log scale."""
    frequency = col("copies")
    priced = listings.where(col("price") >= 0)
    counts = priced.groupBy("price").agg(F.count("*").alias("copies"))
    prices = ordering.OrderedGroups.of(counts, [], ["price"])
    scales = {"rupees": col("price").cast("double"), "log": log1p("price")}
    means = prices.to_frame().agg(
        *(F.sum(v * frequency) / F.sum(frequency) for v in scales.values())
    )

    def summarize(scale: str, value: Column, mean: float | None) -> Column:
        mean_col = lit(mean).cast("double")
        m2, m3 = (
            F.sum(frequency * (value - mean_col) ** k) / F.sum(frequency)
            for k in (2, 3)
        )
        std_dev = when(F.min(value) == F.max(value), 0.0).otherwise(sqrt(m2))
        lower, upper = (
            F.max(ordering.value_at_rank(value, rank)) for rank in MEDIAN_RANKS.values()
        )
        return struct(
            lit(scale).alias("scale"),
            coalesce(F.sum(frequency), lit(0)).alias("listings"),
            mean_col.alias("mean"),
            F.min(value).alias("minimum"),
            ((lower + upper) / 2).alias("median"),
            F.max(value).alias("maximum"),
            std_dev.alias("std_dev"),
            try_divide(m3, std_dev**3).alias("skew"),
        )

    summaries = array(*map(summarize, scales, scales.values(), means.collect()[0]))
    ranked = prices.with_running_total(frequency).to_frame()
    return ranked.agg(summaries.alias("rows")).select(inline("rows"))


def name_reduction(listings: DataFrame) -> DataFrame:
    """Count distinct titles, names and models per company, plus a total row flagged `is_total`."""
    kind, frequency = col("kind"), col("copies")
    fields = ("title", "name", "model")
    schema = {"is_total": "boolean", "kind": "string", "copies": "bigint"}
    counts = (
        listings.groupBy("company", *fields)
        .agg(F.count("*").alias("copies"))
        .select(
            "company",
            "copies",
            stack_columns({field: col(field) for field in fields}, "kind", "text"),
        )
        .groupingSets(
            [("company", "kind", "text"), ("kind", "text")], "company", "kind", "text"
        )
        .agg(
            (grouping("company") == 1).alias("is_total"),
            F.sum(frequency).alias("copies"),
        )
    )
    empty_total = create_small_table(
        listings.sparkSession, schema, [(True, "model", 0)]
    )
    has_text = col("text").isNotNull()
    return (
        counts.unionByName(empty_total, allowMissingColumns=True)
        .groupBy("is_total", "company")
        .agg(
            F.sum(when(kind == "model", frequency)).alias("listings"),
            *(
                count_if(has_text & (kind == field)).alias(f"{field}s")
                for field in fields
            ),
            count_if(has_text & (kind == "model") & (frequency == 1)).alias(
                "single_use_models"
            ),
        )
    )


def category_growth(listings: DataFrame) -> DataFrame:
    """Count cumulative listings and approximate distinct titles, names and models per UTC day.

    Each day aggregates to one mergeable HLL sketch per field, so distinct values are never
    shuffled and the cumulative window processes only one row per day.
    """
    fields = ("title", "name", "model")
    # Hash the values first, because HLL sketches ignore empty strings.
    hashes = {field: when(col(field).isNotNull(), xxhash64(field)) for field in fields}
    daily_sketches = (
        listings.where(col("posted_at").isNotNull())
        .groupBy(utc_date(col("posted_at")).alias("posted_day"))
        .agg(
            F.count("*").alias("listings"),
            *(
                hll_sketch_agg(hashes[field], _HLL_PRECISION).alias(field)
                for field in fields
            ),
        )
    )
    window = Window.orderBy("posted_day").rowsBetween(Window.unboundedPreceding, 0)
    return daily_sketches.select(
        "posted_day",
        F.sum("listings").over(window).alias("listings"),
        *(
            hll_sketch_estimate(hll_union_agg(c).over(window)).alias(f"{c}s")
            for c in fields
        ),
    )


def company_support(split: Split, settings: Settings = DEFAULTS) -> DataFrame:
    """Count the rows supporting each company's encoding, always including low-confidence makers."""
    makers = settings.low_confidence_companies
    placeholder_rows = create_small_table(
        split.rows.sparkSession, {"company": "string"}, zip(makers)
    )
    train_rows = col("train_rows")
    return (
        split.rows.where(col("company").isNotNull())
        .unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("company")
        .agg(
            is_one_of(col("company"), makers).alias("low_confidence"),
            count_if(col("side") == "train").alias("train_rows"),
            count_if(col("side") == "test").alias("test_rows"),
        )
        .withColumns(
            {
                "own_weight": _safe_ratio(train_rows, train_rows + settings.smoothing),
                "train_share": _safe_ratio(train_rows, lit(split.train_rows)),
                "mostly_market": train_rows < settings.smoothing,
            }
        )
    )


def shared_models(listings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compare each company's mean price with the pooled encoding of model names it shares."""
    totals = checkpoint(
        listings.groupBy("company", "model").agg(*encoding.price_totals())
    )
    price_sum = F.sum("price_sum")
    count = F.sum("listings")
    global_mean = lit(totals.agg(price_sum / count).collect()[0][0]).cast("double")
    encoded = encoding.smoothed_mean(
        price_sum, count, global_mean, lit(settings.smoothing)
    )
    models = totals.groupBy("model").agg(
        F.count("company").alias("companies"), encoded.alias("encoded")
    )
    shared = Lookup.of(models.where(col("companies") >= 2))
    mean_price = col("price_sum") / col("listings")
    return shared.join_to(
        totals.where(col("company").isNotNull()), ["model"], "inner"
    ).select(
        "model",
        "company",
        "companies",
        col("listings").alias("train_rows"),
        mean_price.alias("mean_price"),
        "encoded",
        try_divide(mean_price, "encoded").alias("price_ratio"),
    )


def _safe_ratio(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
