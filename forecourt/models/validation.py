"""Validation in which encoders, fuel types and coefficients are all refitted per fold.

The listings are scanned twice regardless of the number of folds and smoothing weights: once to
aggregate them per fold and car, and once to generate predictions.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, explode, get, posexplode

from forecourt.functions.columns import constant, lookup_value
from forecourt.functions.draws import assign_fold
from forecourt.models import least_squares, linear, training
from forecourt.models.moments import VARIABLES, Summary
from forecourt.models.training import Market
from forecourt.operators import encoding
from forecourt.operators.lookup import Lookup
from forecourt.settings import DEFAULTS, Settings
from forecourt.storage.scratch import checkpoint


class Folds:
    """Listings with an integer `fold` column, plus the training set aggregates for each fold.

    `trains_on(fold, other)` tests whether `other` is in the training set for `fold`, and must
    accept both numbers and columns. A fold that is empty or has no training data cannot be
    validated.
    """

    def __init__(
        self, listings: DataFrame, trains_on: Callable[[Any, Any], Any]
    ) -> None:
        self._listings = listings
        cars = checkpoint(training.summarise_cars(listings, ["fold"]))
        totals = sorted(cars.groupBy("fold").agg(*Market.aggregates()).collect())
        train_totals = {
            row.fold: [t for t in totals if trains_on(row.fold, t.fold)]
            for row in totals
        }
        self._markets = {
            fold: Market.of(rows) for fold, rows in train_totals.items() if rows
        }
        self._folds = constant(list(self._markets), "array<int>")
        validation_folds = F.filter(
            self._folds, lambda fold: trains_on(fold, col("fold"))
        )
        self._fit_cars = cars.withColumn("fold", explode(validation_folds))
        self._totals = Lookup.of(encoding.category_totals(self._fit_cars, ["fold"]))

    @classmethod
    def at_random(cls, listings: DataFrame, settings: Settings = DEFAULTS) -> "Folds":
        """Create cross-validation folds by listing ID, each using all other folds for training."""
        fold = assign_fold(["listing_id"], settings.folds)
        return cls(listings.withColumn("fold", fold), operator.ne)

    @classmethod
    def in_time(cls, listings: DataFrame, period: Column) -> "Folds":
        """Create one backtest fold per numbered period, each using earlier periods for training."""
        return cls(listings.withColumn("fold", period), operator.gt)

    def encoded(self, smoothing: float) -> DataFrame:
        """Return every listing with its `fold` and out-of-fold target encodings."""
        return self._encode(self._listings, [smoothing])

    def predictions(self, smoothings: Sequence[float]) -> DataFrame:
        """Return one out-of-fold prediction per listing and `smoothing` value.

        `fit_rows` is the size of the fold's training set.
        """
        fit_key = ["fold", "trial"]
        centres = training.fuel_centres(self._fit_cars, ["fold"])
        encoded_cars = self._encode(self._fit_cars, smoothings)
        fuel_moments = Lookup.of(
            training.moments_by_fuel(encoded_cars, centres, fit_key)
        )

        centred = fuel_moments.table.withColumn(
            "centre", self._of_fold("centre", "array<double>")
        )
        aggregates = Summary.aggregates([f"centre[{i}]" for i in range(len(VARIABLES))])
        ols_fits = [
            least_squares.fit_ols(Summary.of(sums, self._markets[sums.fold].centre))
            for sums in sorted(centred.groupBy(*fit_key).agg(*aggregates).collect())
        ]
        fold_index = array_position(self._folds, col("fold")).cast("int") - 1
        terms = get(
            linear.terms_array(ols_fits), fold_index * len(smoothings) + col("trial")
        )
        effects = fuel_moments.table.select(
            *fit_key, "fuel_type", least_squares.fuel_effect(terms)
        )

        holdout = self._listings.withColumn(
            "fit_rows", self._of_fold("listings", "bigint")
        )
        encoded = self._encode(
            encoding.log_target(holdout.dropna(subset="fit_rows")), smoothings
        )
        features = fuel_moments.narrowed_to(effects).join_to(
            encoded, [*fit_key, "fuel_type"]
        )
        return linear.with_predictions(features, terms)

    def _encode(self, df: DataFrame, smoothings: Sequence[float]) -> DataFrame:
        """Repeat each row per smoothing value, indexed by `trial`, and add its fold's encodings."""
        with_totals = encoding.look_up_categories(
            df, self._totals, ["listings", "price_sum"], ["fold"]
        )
        trials = posexplode(constant(list(smoothings), "array<double>"))
        return (
            with_totals.withColumn("market", self._of_fold("mean_price", "double"))
            .select("*", trials.alias("trial", "smoothing"))
            .withColumns(_smoothed_encodings())
        )

    def _of_fold(self, field: str, data_type: str) -> Column:
        """Look up a field of the training `Market` for the row's fold, or null if it has none."""
        values = [getattr(market, field) for market in self._markets.values()]
        return lookup_value(
            col("fold"), self._folds, constant(values, f"array<{data_type}>")
        )


def _smoothed_encodings() -> Mapping[str, Column]:
    return {
        f"{encoder}_encoded": encoding.smoothed_mean(
            *map(
                col,
                (f"{encoder}_price_sum", f"{encoder}_listings", "market", "smoothing"),
            )
        )
        for encoder in encoding.ENCODERS
    }
