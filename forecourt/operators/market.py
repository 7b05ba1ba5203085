"""Market analysis of asking prices: comparable listings, outliers, deals and depreciation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    first,
    flatten,
    floor,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from forecourt.functions.columns import evaluate_once, to_decimal, stack_columns
from forecourt.operators import ordering
from forecourt.operators.cleaning import MODEL_KEY, filter_named_models
from forecourt.operators.lookup import Lookup
from forecourt.operators.ordering import MEDIAN_RANKS
from forecourt.operators.skew import CrowdedKeys
from forecourt.settings import DEFAULTS, Settings
from forecourt.storage.scratch import checkpoint, stage

# Spark sorts fastest when the highest-cardinality key comes first.
_MODEL_YEAR_KEY = ["model", "company", "year"]
_CAR_KEY = [*_MODEL_YEAR_KEY, "fuel_type"]
_BAND_KEY = [*_CAR_KEY, "band"]
_BAND_WIDTH_KMS = 4096


def price_outliers(
    listings: DataFrame, factor: int = 5, min_peers: int = 5
) -> DataFrame:
    """Return ads priced above `median * factor` or below `median / factor` for their model."""
    prices_df = stage(
        filter_named_models(listings).select("listing_id", *MODEL_KEY, "price")
    )
    # Twice the median is an integer, which keeps comparisons exact at the thresholds.
    twice_median = to_decimal(col("lower_middle")) + to_decimal(col("upper_middle"))
    twice_price = 2 * to_decimal(col("price"))
    medians_df = ordering.medians(prices_df, MODEL_KEY, "price")
    eligible_models = Lookup.of(
        medians_df.where((col("size") >= min_peers) & (twice_median > 0))
    )
    too_high = twice_price > factor * twice_median
    too_low = factor * twice_price < twice_median
    return (
        eligible_models.join_to(prices_df, MODEL_KEY, "inner")
        .where(too_high | too_low)
        .select(
            *prices_df.columns,
            col("size").alias("peers"),
            col("median").alias("median_price"),
            when(too_high, "high").otherwise("low").alias("direction"),
        )
    )


def depreciation_curves(
    listings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return median price and distance per model and age, and price relative to the lowest age."""
    is_valid = col("year").between(settings.min_year, settings.max_year) & (
        col("price") > 0
    )
    unpivoted_df = (
        filter_named_models(listings)
        .where(is_valid)
        .select(
            *MODEL_KEY,
            (settings.max_year - col("year")).try_cast("int").alias("age"),
            stack_columns(
                {"price": col("price"), "kms": col("kms_driven")}, "measure", "value"
            ),
        )
    )
    medians_df = (
        ordering.medians(unpivoted_df, [*MODEL_KEY, "age", "measure"], "value")
        .groupBy(*MODEL_KEY, "age")
        .agg(
            F.max("size").alias("listings"),
            *(
                F.max(when(col("measure") == name, col("median"))).alias(
                    f"median_{name}"
                )
                for name in ("price", "kms")
            ),
        )
    )
    baseline_price = first("median_price").over(
        Window.partitionBy(*MODEL_KEY).orderBy("age")
    )
    return medians_df.withColumn("retained_share", col("median_price") / baseline_price)


def best_deals(
    valuations_df: DataFrame, per_model: int = 3, min_ratio: float = 0.3
) -> DataFrame:
    """Return each model's ads priced furthest below a confident estimate.

    Price ratios below `min_ratio` are excluded as data entry errors.
    """
    ratio = col("price_ratio")
    deals_df = valuations_df.where(
        ~col("low_confidence") & (ratio >= min_ratio) & (ratio < 1)
    )
    return ordering.top_per_group(deals_df, MODEL_KEY, [ratio, "listing_id"], per_model)


def market_position(quotes_df: DataFrame, listings: DataFrame) -> DataFrame:
    """For each quote, count the ads with the same model and year, and how many are cheaper.

    Quotes are unioned with the asking prices and ranked with a running count, which avoids a
    join between quotes and ads.
    """
    ad_count = col("copies")
    price_counts_df = (
        filter_named_models(listings)
        .where(col("price") > 0)
        .groupBy(*_MODEL_YEAR_KEY, "price")
        .agg(F.count("*").alias("copies"))
    )
    # An integer price is below a quote if and only if it is below the quote's ceiling. On a tie,
    # the quote sorts before the ads because its `copies` is 0.
    quote_prices_df = quotes_df.select(
        *_MODEL_YEAR_KEY,
        ceil("predicted_price").alias("price"),
        lit(0).alias("copies"),
        "request_id",
        "predicted_price",
    )
    combined_df = price_counts_df.unionByName(quote_prices_df, allowMissingColumns=True)
    median_exprs = {
        name: ordering.value_at_rank(col("price"), rank_fn)
        for name, rank_fn in MEDIAN_RANKS.items()
    }
    ranked_df = (
        ordering.OrderedGroups.of(
            combined_df, _MODEL_YEAR_KEY, ["price", "copies", "request_id"]
        )
        .with_running_total(ad_count)
        .with_maxima(median_exprs)
        .to_frame()
    )
    return ranked_df.where(ad_count == 0).select(
        "request_id",
        "predicted_price",
        col("total").alias("peers"),
        col("before").alias("cheaper_peers"),
        try_divide("before", "total").alias("share_cheaper"),
        ordering.median_column().alias("median_price"),
    )


def comparable_listings(
    requests_df: DataFrame,
    listings: DataFrame,
    count: int = 5,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """For each request, return the `count` ads for the same car nearest in distance driven.

    Ads are grouped by car and distance (`stop`), keeping the top `count` per group. Requests are
    sorted together with these groups, so each only needs to search the `count` groups on either
    side. Distances above the request limit share one overflow group. A car key with too many rows
    for one task is split into distance bands, each padded with the nearest groups outside its
    boundaries, and its requests are deduplicated before the search.
    """
    valid_requests_df = requests_df.dropna(subset=_CAR_KEY).where(
        col("kms_driven").between(0, settings.max_kms)
    )
    capped_kms = least("kms_driven", lit(settings.max_kms + 1))
    ad_groups_df = _top_ads_per_distance(
        filter_named_models(listings).withColumn("stop", capped_kms), count
    )
    distances_df = valid_requests_df.select(
        "request_id", *_CAR_KEY, col("kms_driven").alias("stop")
    )
    banded_df = _assign_distance_bands(
        checkpoint(ad_groups_df.unionByName(distances_df, allowMissingColumns=True)),
        count,
    )
    unskewed_df = _find_nearest_ads(banded_df.where(isnull("band")), count)
    skewed_df = _find_nearest_ads_deduplicated(
        banded_df.where(isnotnull("band")), count
    )
    return (
        unskewed_df.unionByName(skewed_df)
        .select("request_id", posexplode("nearest").alias("index", "ad"))
        .withColumn("place", col("index") + 1)
        .select("request_id", "place", "ad.listing_id", "ad.kms_gap", "ad.price")
    )


def _top_ads_per_distance(ads_df: DataFrame, count: int) -> DataFrame:
    """Collect the top `count` ads for each car and distance."""
    # Both steps sort by this key. Keeping a car's rows adjacent improves shuffle compression.
    group_cols = [*_CAR_KEY, "stop"]
    top_df = ordering.top_per_group(
        ads_df, group_cols, ["kms_driven", "listing_id"], count
    )
    ads = sort_array(collect_list(struct("kms_driven", "listing_id", "price")))
    return top_df.groupBy(*group_cols).agg(ads.alias("ads"))


def _assign_distance_bands(places: DataFrame, count: int) -> DataFrame:
    """Add a distance `band` for skewed keys and replicate adjacent ad groups into each band."""
    skewed_keys = CrowdedKeys.of(places, _CAR_KEY)
    band = when(skewed_keys.is_crowded(), floor(col("stop") / _BAND_WIDTH_KMS))
    places = places.withColumn("band", band)
    if not skewed_keys.tasks:
        return places

    def take_lowest(ad_groups: Column) -> Column:
        return F.slice(sort_array(ad_groups), 1, count)

    def take_highest(ad_groups: Column) -> Column:
        return F.slice(sort_array(ad_groups, asc=False), 1, count)

    band_groups = collect_list(when(isnotnull("ads"), struct("stop", "ads")))
    boundaries_df = (
        places.dropna(subset="band")
        .groupBy(*_BAND_KEY)
        .agg(
            take_lowest(band_groups).alias("first"),
            take_highest(band_groups).alias("last"),
        )
    )
    window = Window.partitionBy(*_CAR_KEY).orderBy("band")
    preceding = collect_list("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    following = collect_list("first").over(
        window.rowsBetween(1, Window.unboundedFollowing)
    )
    overlap_df = boundaries_df.withColumn(
        "beside",
        concat(take_highest(flatten(preceding)), take_lowest(flatten(following))),
    )
    return places.unionByName(
        overlap_df.select(*_BAND_KEY, inline("beside")), allowMissingColumns=True
    )


def _find_nearest_ads(places: DataFrame, count: int) -> DataFrame:
    """Return the request rows (those where `ads` is null) with their `nearest` ads."""
    requests_df = _with_near_ads(places, count).where(isnull("ads"))
    nearest = evaluate_once(_nearest_ads_column(count)).alias("nearest")
    return requests_df.select("request_id", *_CAR_KEY, "stop", nearest)


def _find_nearest_ads_deduplicated(places: DataFrame, count: int) -> DataFrame:
    """Like `_find_nearest_ads`, but deduplicate identical requests, which banding cannot split."""
    ad_groups_df = places.where(isnotnull("ads"))
    requests_df = places.where(isnull("ads"))
    distances_df = requests_df.select(*_BAND_KEY, "stop").distinct()
    nearest_df = _find_nearest_ads(
        ad_groups_df.unionByName(distances_df, allowMissingColumns=True), count
    )
    return Lookup.of(nearest_df.drop("request_id")).join_to(
        requests_df.select("request_id", *_CAR_KEY, "stop"),
        [*_CAR_KEY, "stop"],
        "inner",
    )


def _with_near_ads(places: DataFrame, count: int) -> DataFrame:
    """Add `nearby` candidates: `count` ads at or below each request's distance, `count` above."""
    window = Window.partitionBy(*_BAND_KEY).orderBy("stop", isnull("ads"))

    def get_candidates(offset_fn: str) -> Column:
        offsets = range(1, count + 1)
        ad_groups = [
            expr(f"{offset_fn}(ads, {offset}) IGNORE NULLS").over(window)
            for offset in offsets
        ]
        return F.slice(concat(*(coalesce(ads, array()) for ads in ad_groups)), 1, count)

    return places.withColumn(
        "nearby", concat(get_candidates("lag"), get_candidates("lead"))
    )


def _nearest_ads_column(count: int) -> Column:
    def with_kms_gap(ad: Column) -> Column:
        gap = F.abs(ad["kms_driven"] - col("stop")).alias("kms_gap")
        return struct(
            gap, ad["listing_id"].alias("listing_id"), ad["price"].alias("price")
        )

    return F.slice(sort_array(transform("nearby", with_kms_gap)), 1, count)
