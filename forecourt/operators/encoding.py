"""Categorical feature encoding: smoothed target encoding and one-hot encoding of fuel types."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_insert,
    array_repeat,
    coalesce,
    col,
    concat,
    lit,
    log1p,
    row_number,
    try_divide,
    when,
)

from forecourt.functions.columns import to_decimal, named, stack_columns
from forecourt.operators import ordering
from forecourt.operators.lookup import Lookup
from forecourt.storage.scratch import checkpoint, store_with_metrics

ENCODERS = ("company", "model")
NUMERIC_FEATURES = ("year", "kms_driven", "company_encoded", "model_encoded")
FUEL_PREFIX = "fuel_"


@dataclass(frozen=True)
class TargetEncoders:
    """Fitted target encodings, in rupees, for each company and model.

    `values` has at least the columns `encoder`, `category` and `encoded`. It is not collected to
    the driver, because misspellings make its cardinality grow with the number of listings.
    """

    values: Lookup
    global_mean: float | None

    @property
    def fallback(self) -> Column:
        """The encoding for null or unseen categories: the mean price of all training rows."""
        return lit(self.global_mean).cast("double")

    @classmethod
    def from_totals(
        cls, totals: Lookup, global_mean: float | None, smoothing: float
    ) -> "TargetEncoders":
        """Build both encoders from the output of `category_totals`."""
        listing_count = col("listings")
        price_sum = col("price_sum")
        prior = lit(global_mean).cast("double")
        encodings_df = totals.table.where(col("category").isNotNull()).select(
            "encoder",
            "category",
            listing_count.alias("train_rows"),
            (price_sum / listing_count).alias("mean_price"),
            smoothed_mean(price_sum, listing_count, prior, lit(smoothing)).alias(
                "encoded"
            ),
        )
        return cls(totals.narrowed_to(encodings_df), global_mean)


def fit_target_encoding(listings: DataFrame, smoothing: float) -> TargetEncoders:
    """Fit the company and model encoders in one pass over `listings`."""
    totals_df = category_totals(listings.groupBy(*ENCODERS).agg(*price_totals()))
    totals, metrics = Lookup.observed(totals_df, _mean_price())
    return TargetEncoders.from_totals(totals, metrics["mean_price"], smoothing)


def apply_target_encoding(df: DataFrame, encoders: TargetEncoders) -> DataFrame:
    """Add `company_encoded` and `model_encoded`; see `with_encodings`."""
    return with_encodings(df, encoders.values, encoders.fallback)


def with_encodings(
    df: DataFrame, encodings: Lookup, fallback: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add `<encoder>_encoded` and `<encoder>_known`. Null and unseen values get `fallback`."""
    joined_df = look_up_categories(df, encodings, ["encoded"], group_cols)
    columns = {}
    for encoder in ENCODERS:
        columns[f"{encoder}_known"] = col(f"{encoder}_encoded").isNotNull()
        columns[f"{encoder}_encoded"] = coalesce(f"{encoder}_encoded", fallback)
    return joined_df.withColumns(columns)


def look_up_categories(
    df: DataFrame,
    lookup: Lookup,
    columns: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add `<encoder>_<column>` from a lookup keyed by `group_cols`, `encoder` and `category`."""
    for encoder in ENCODERS:
        encoder_df = lookup.table.where(col("encoder") == encoder).select(
            *group_cols,
            col("category").alias(encoder),
            *(col(column).alias(f"{encoder}_{column}") for column in columns),
        )
        df = lookup.narrowed_to(encoder_df).join_to(df, [*group_cols, encoder])
    return df


def compute_encoder_deltas(listings: DataFrame, sign: int = 1) -> DataFrame:
    """Return count and price deltas for `merge_encoder_deltas`; `sign=-1` retracts the listings."""
    return listings.where(col("price") >= 0).select(
        categories(),
        lit(sign).alias("listings"),
        (to_decimal(col("price")) * sign).alias("price_sum"),
    )


def merge_encoder_deltas(dfs: Sequence[DataFrame], smoothing: float) -> DataFrame:
    """Build encoders from `compute_encoder_deltas` output and previous results of this function.

    The sums are exact, so retracting a listing leaves no rounding error. The null category is
    retained because it contributes to the global mean.
    """
    columns = ("encoder", "category", "listings", "price_sum")
    combined_df = reduce(DataFrame.unionByName, (df.select(*columns) for df in dfs))
    non_empty_df = _sum_by_category(combined_df).where(col("listings") > 0)
    totals_df, metrics = store_with_metrics(checkpoint, non_empty_df, _mean_price())
    global_mean = lit(metrics["mean_price"]).cast("double")
    price_sum = col("price_sum").cast("double")
    encoded = smoothed_mean(price_sum, col("listings"), global_mean, lit(smoothing))
    return totals_df.withColumns({"encoded": encoded, "global_mean": global_mean})


def price_totals() -> list[Column]:
    """Return the aggregates needed for target encoding: `listings` and `price_sum`."""
    return [
        F.count("*").alias("listings"),
        F.sum(col("price").cast("double")).alias("price_sum"),
    ]


def category_totals(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sum price totals per `encoder` and `category`, including the null category."""
    return _sum_by_category(
        df.select(*group_cols, "listings", "price_sum", categories()), group_cols
    )


def categories() -> Column:
    """Return a generator that unpivots company and model into two (`encoder`, `category`) rows."""
    return stack_columns(
        {encoder: col(encoder) for encoder in ENCODERS}, "encoder", "category"
    )


def smoothed_mean(
    price_sum: Column, count: Column, prior: Column, smoothing: Column
) -> Column:
    """Shrink the mean price towards `prior` with weight `smoothing`; use `prior` if no data."""
    return coalesce(try_divide(price_sum + smoothing * prior, count + smoothing), prior)


def category_vocabulary(listings: DataFrame) -> DataFrame:
    """Return each `fuel_type` with its `train_rows` and the `with_feature_positions` columns."""
    counts_df = listings.groupBy("fuel_type").agg(F.count("*").alias("train_rows"))
    return with_feature_positions(Lookup.of(counts_df))


def with_feature_positions(fuels: Lookup) -> DataFrame:
    """Add each fuel type's 1-based `position` in code point order and its `feature` name."""
    if fuels.is_small:
        position = row_number().over(Window.orderBy("fuel_type"))
        ranked_df = fuels.table.coalesce(1).withColumn("position", position)
    else:
        ranked_df = ordering.with_global_row_number(
            fuels.table, ["fuel_type"], "position"
        )
    feature = concat(lit(FUEL_PREFIX), "fuel_type")
    return ranked_df.withColumns(
        {"position": col("position").cast("int"), "feature": feature}
    )


def collect_fuel_types(fuels_df: DataFrame) -> list[str]:
    """Collect fuel types in feature order, for outputs that list them all per row or in a header."""
    return sorted(row["fuel_type"] for row in fuels_df.select("fuel_type").collect())


def with_fuel_flags(df: DataFrame, vocabulary: Lookup) -> DataFrame:
    """Add `fuel_flags`, a one-hot array over `category_vocabulary`; all zeros for unseen fuels."""
    positions = vocabulary.narrowed_to(
        vocabulary.table.selectExpr("fuel_type", "position fuel_flags")
    )
    position, zero = col("fuel_flags"), lit(0)
    one_hot_array = array_insert(array_repeat(zero, vocabulary.rows - 1), position, 1)
    flags = when(position > 0, one_hot_array).otherwise(
        array_repeat(zero, vocabulary.rows)
    )
    return positions.join_to(df, ["fuel_type"]).withColumn("fuel_flags", flags)


def one_hot(df: DataFrame, fuel_types: Sequence[str]) -> DataFrame:
    """Add one indicator column per known fuel type.

    Spark and Parquet readers treat `fuel_CNG` and `fuel_cng` as the same column, so a colliding
    name gets a numeric suffix: `fuel_cng_2`.
    """
    used_names = {name.lower() for name in df.columns}
    indicators = []
    for fuel_type in fuel_types:
        name, suffix = FUEL_PREFIX + fuel_type, 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{FUEL_PREFIX}{fuel_type}_{suffix}"
        used_names.add(name.lower())
        indicators.append(
            col("fuel_type").eqNullSafe(fuel_type).cast("int").alias(name)
        )
    return df.select("*", *indicators)


def feature_matrix(
    df: DataFrame,
    keys: Sequence[str],
    encoders: TargetEncoders,
    fuel_types: Sequence[str],
) -> DataFrame:
    """Return `keys` and one numeric column per feature, in model order, for other estimators."""
    encoded_df = apply_target_encoding(df, encoders)
    features_df = encoded_df.select(*map(named, keys), *NUMERIC_FEATURES, "fuel_type")
    return one_hot(features_df, fuel_types).drop("fuel_type")


def log_target(listings: DataFrame) -> DataFrame:
    """Add `log_price`, ln(1 + price), which makes the price distribution roughly symmetric."""
    return listings.withColumn("log_price", log1p("price"))


def _mean_price() -> Column:
    return (F.sum("price_sum").cast("double") / F.sum("listings")).alias("mean_price")


def _sum_by_category(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    sums = (F.sum(column).alias(column) for column in ("listings", "price_sum"))
    return df.groupBy(*group_cols, "encoder", "category").agg(*sums)
