"""Measure feature drift between price requests and the training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log,
    struct,
    when,
)

from forecourt.functions.columns import stack_columns
from forecourt.functions.dates import utc_week_start
from forecourt.operators import encoding
from forecourt.operators.encoding import ENCODERS
from forecourt.operators.lookup import Lookup
from forecourt.sources.tables import CAR_FIELDS

# Distance bin width in kilometres, and the indices of the underflow and overflow bins.
_KMS_PER_BIN = 10_000
_LOWEST_BIN, _HIGHEST_BIN = -1, 30
# Added to every count to keep the PSI finite when a bin is empty in one distribution.
_PSEUDOCOUNT = 0.5


def compute_weekly_psi(requests: DataFrame, training: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) per feature and UTC week against `training`.

    Given smoothed request and training counts `r` and `t` per bin, PSI is the mean of `ln(r / t)`
    weighted by `r`, minus its mean weighted by `t`. Baseline sums are computed once assuming zero
    requests, then adjusted for the bins observed each week. This avoids a cross join of weeks
    and bins.
    """
    train_bins = Lookup.of(
        training.select(_explode_feature_bins()).groupBy("feature", "bin").count()
    )
    train_count = coalesce("count", lit(0)) + _PSEUDOCOUNT
    base_terms = _psi_terms(lit(_PSEUDOCOUNT), train_count)
    terms = _psi_terms(col("requests") + _PSEUDOCOUNT, train_count)
    base_sums = train_bins.table.groupBy("feature").agg(
        *(F.sum(term).alias(f"base_{name}") for name, term in base_terms.items())
    )
    weekly_counts = (
        requests.select(
            utc_week_start(col("requested_at")).alias("week_start"),
            _explode_feature_bins(),
        )
        .groupBy("week_start", "feature", "bin")
        .agg(count("*").alias("requests"))
    )
    in_baseline = col("count").isNotNull().cast("int")
    adjustments = (
        train_bins.join_to(weekly_counts, ["feature", "bin"])
        .groupBy("week_start", "feature")
        .agg(
            F.sum("requests").alias("requests"),
            *(
                F.sum(terms[name] - in_baseline * base_terms[name]).alias(name)
                for name in terms
            ),
        )
    )
    sums = {name: col(name) + coalesce(f"base_{name}", lit(0)) for name in terms}
    psi = sums["r_log"] / sums["r"] - sums["t_log"] / sums["t"]
    # The baseline sums have only one row per feature, so they are safe to broadcast.
    return adjustments.join(broadcast(base_sums), "feature", "left").select(
        "week_start",
        "feature",
        "requests",
        sums["bins"].alias("bins"),
        greatest(psi, lit(0.0)).alias("psi"),
    )


def find_unseen_categories(quotes: DataFrame, listings: DataFrame) -> DataFrame:
    """Count requests and clean listings for unseen companies and models.

    A category is unseen if a quote fell back to the market mean for it.
    """
    unseen = {name: when(~col(f"{name}_known"), col(name)) for name in ENCODERS}
    requested = quotes.select(
        stack_columns(unseen, "encoder", "category"), "requested_at"
    )
    from_request = col("from_request")
    return (
        requested.withColumn("from_request", lit(True))
        .unionByName(listings.select(encoding.categories()), allowMissingColumns=True)
        .where(col("category").isNotNull())
        .groupBy("encoder", "category")
        .agg(
            count(from_request).alias("requests"),
            F.min("requested_at").alias("first_requested"),
            F.max("requested_at").alias("last_requested"),
            count_if(from_request.isNull()).alias("clean_listings"),
        )
        .where(col("requests") > 0)
    )


def _explode_feature_bins() -> Column:
    """Explode a row into `feature` and `bin` pairs. Bins are structs to make joins null-safe."""
    values = {field: col(field) for field in CAR_FIELDS}
    kms_bin = floor(col("kms_driven") / _KMS_PER_BIN)
    clamped = least(greatest(kms_bin, lit(_LOWEST_BIN)), lit(_HIGHEST_BIN))
    values["kms_driven"] = when(kms_bin.isNotNull(), clamped)
    bins = {
        name: struct(value.cast("string").alias("value"))
        for name, value in values.items()
    }
    return stack_columns(bins, "feature", "bin")


def _psi_terms(r: Column, t: Column) -> dict[str, Column]:
    return {
        "bins": lit(1),
        "r": r,
        "t": t,
        "r_log": r * log(r / t),
        "t_log": t * log(r / t),
    }
