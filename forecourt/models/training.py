"""Train the price model with a single pass over the listings.

Listings with the same company, model and fuel type share the same encodings and indicators. They
are therefore pre-aggregated to one row per combination, and the encoders, fuel effects and
regression are all derived from that much smaller table.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.concurrency import run_concurrently
from forecourt.errors import TrainingError
from forecourt.models import least_squares
from forecourt.models.linear import PriceModel
from forecourt.models.moments import (
    VARIABLES,
    FuelMoments,
    moment_columns,
    weighted_moments,
)
from forecourt.operators import encoding
from forecourt.operators.encoding import TargetEncoders
from forecourt.operators.lookup import Lookup
from forecourt.settings import DEFAULTS, Settings
from forecourt.storage.scratch import checkpoint, store_with_metrics

_SUMMARY_VARIABLES = ("year", "kms_driven", "log_price")


@dataclass(frozen=True)
class TrainingResult:
    """A trained model and its training data moments, reusable for further fits and metrics."""

    model: PriceModel
    moments: FuelMoments

    @property
    def r2_log(self) -> float | None:
        """The R-squared on the training data, in log space."""
        return least_squares.log_scale_r2(self.model.coefficients, self.moments.summary)


def train(listings: DataFrame, settings: Settings = DEFAULTS) -> TrainingResult:
    """Fit encoders, fuel effects and coefficients using only the given cleaned listings."""
    summary_df, totals = store_with_metrics(
        checkpoint, summarise_cars(listings), *Market.aggregates()
    )
    market = Market.of([totals])
    category_totals, centres = run_concurrently(
        summary_df.sparkSession,
        lambda: Lookup.of(encoding.category_totals(summary_df)),
        lambda: fuel_centres(summary_df),
    )
    encoders = TargetEncoders.from_totals(
        category_totals, market.mean_price, settings.smoothing
    )
    moments_df = moments_by_fuel(
        encoding.apply_target_encoding(summary_df, encoders), centres
    )
    moments = FuelMoments.of(moments_df, market.centre)
    return TrainingResult(
        PriceModel(least_squares.fit_linear_model(moments), encoders), moments
    )


def summarise_cars(listings: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate price totals and moments by `group_cols`, company, model and fuel type."""
    grouped = encoding.log_target(listings).groupBy(
        *group_cols, *encoding.ENCODERS, "fuel_type"
    )
    has_nulls = " OR ".join(
        f"{name} IS NULL" for name in (*_SUMMARY_VARIABLES, "fuel_type")
    )
    invalid_count = F.expr(f"count_if({has_nulls}) AS unusable")
    return grouped.agg(
        *encoding.price_totals(), invalid_count, *moment_columns(_SUMMARY_VARIABLES)
    )


def fuel_centres(summary_df: DataFrame, group_cols: Sequence[str] = ()) -> Lookup:
    """Estimate per-fuel means of `VARIABLES` as `centre`, approximating encodings by mean price."""
    sum_terms = (
        f"listings * mean_{name}" if name in _SUMMARY_VARIABLES else "price_sum"
        for name in VARIABLES
    )
    means = ", ".join(f"sum({term}) / sum(listings)" for term in sum_terms)
    return Lookup.of(
        summary_df.groupBy(*group_cols, "fuel_type").agg(
            F.expr(f"array({means}) AS centre")
        )
    )


def moments_by_fuel(
    encoded_df: DataFrame, centres: Lookup, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute moments by `group_cols` and fuel type from encoded, pre-aggregated listings."""
    joined_df = centres.join_to(encoded_df, centres.table.columns[:-1])
    weighted_df = joined_df.withColumnRenamed("listings", "weight")
    return weighted_moments(weighted_df, [*group_cols, "fuel_type"], _SUMMARY_VARIABLES)


@dataclass(frozen=True)
class Market:
    """Training set statistics: row count, mean price and approximate means of `VARIABLES`."""

    listings: int
    mean_price: float
    centre: list[float]

    @staticmethod
    def aggregates() -> list[Column]:
        """Return the aggregates over `summarise_cars` output whose results are passed to `of`."""
        sums = [
            f"sum({name}) AS {name}" for name in ("listings", "price_sum", "unusable")
        ]
        weighted_sums = [
            f"sum(listings * mean_{name}) AS {name}" for name in _SUMMARY_VARIABLES
        ]
        return [F.expr(expr) for expr in sums + weighted_sums]

    @classmethod
    def of(cls, partial_totals: Sequence[Mapping[str, float | None]]) -> "Market":
        """Merge partial totals, raising `TrainingError` if there are no rows or any are invalid."""

        def total(name: str) -> float:
            return sum(partial[name] or 0 for partial in partial_totals)

        if not total("listings"):
            raise TrainingError("There are no training rows")
        if total("unusable"):
            raise TrainingError(
                f"{total('unusable')} training rows have a negative price"
                " or lack price, year, distance or fuel"
            )
        means = {
            name: total(name) / total("listings")
            for name in ("price_sum", *_SUMMARY_VARIABLES)
        }
        centre = [means.get(name, means["price_sum"]) for name in VARIABLES]
        return cls(total("listings"), means["price_sum"], centre)
