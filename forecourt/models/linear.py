"""The log-linear price model: ln(1 + price) = intercept + slopes * features + fuel effect."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    explode,
    expm1,
    lit,
    unix_micros,
)

from forecourt.functions.columns import constant, lookup_value
from forecourt.operators import encoding
from forecourt.operators.encoding import NUMERIC_FEATURES, TargetEncoders
from forecourt.operators.lookup import Lookup
from forecourt.sources.tables import create_small_table

_TERMS_SCHEMA = "struct<intercept:double,slopes:array<double>>"


@dataclass(frozen=True)
class LinearTerms:
    """The fixed-size terms of a model: the intercept and `slopes` in `NUMERIC_FEATURES` order."""

    intercept: float
    slopes: tuple[float, ...]

    def as_column(self) -> Column:
        """Return the terms as a struct literal for `predict_log_price`."""
        return constant(_to_terms_dict(self), _TERMS_SCHEMA)

    def with_effects(self, fuel_effects: Lookup) -> "Coefficients":
        """Combine these terms with the fuel effects into a full set of coefficients."""
        return Coefficients(self.intercept, self.slopes, fuel_effects)


@dataclass(frozen=True)
class Coefficients(LinearTerms):
    """Linear terms plus a lookup table from each known `fuel_type` to its `fuel_effect`."""

    fuel_effects: Lookup

    def table(self) -> DataFrame:
        """Return `position`, `feature` and `coefficient` per term, with the intercept at 0."""
        fixed_rows = zip(
            count(), ("intercept", *NUMERIC_FEATURES), (self.intercept, *self.slopes)
        )
        schema = {"position": "int", "feature": "string", "coefficient": "double"}
        fuels_df = encoding.with_feature_positions(self.fuel_effects).select(
            col("position") + len(NUMERIC_FEATURES), "feature", "fuel_effect"
        )
        return create_small_table(fuels_df.sparkSession, schema, fixed_rows).union(
            fuels_df
        )


def terms_array(model_terms: Sequence[LinearTerms]) -> Column:
    """Return the terms of several models as an array literal that can be indexed per row."""
    return constant(
        [_to_terms_dict(terms) for terms in model_terms], f"array<{_TERMS_SCHEMA}>"
    )


def slope(terms: Column, feature: str) -> Column:
    """Return the coefficient of a numeric feature."""
    return terms["slopes"][NUMERIC_FEATURES.index(feature)]


def predict_log_price(
    terms: Column, fuel_effect: Column | str = "fuel_effect"
) -> Column:
    """Predict the log price of an encoded row. An unknown fuel type contributes zero."""
    prediction = terms["intercept"] + coalesce(fuel_effect, lit(0.0))
    for feature in NUMERIC_FEATURES:
        prediction += slope(terms, feature) * col(feature)
    return prediction


def with_predictions(encoded_df: DataFrame, terms: Column) -> DataFrame:
    """Add `fitted` (log scale) and `predicted_price` (rupees, unclipped)."""
    fitted_df = encoded_df.withColumn("fitted", predict_log_price(terms))
    return fitted_df.withColumn("predicted_price", expm1("fitted"))


@dataclass(frozen=True)
class PriceModel:
    """Model coefficients and the target encoders used to fit them."""

    coefficients: Coefficients
    encoders: TargetEncoders
    version: int = 1

    @property
    def terms(self) -> Column:
        """The intercept and slopes as a struct column."""
        return self.coefficients.as_column()

    def encode(self, cars: DataFrame) -> DataFrame:
        """Add the company and model encodings, and `fuel_effect` (null for unknown fuel types)."""
        encoded_df = encoding.apply_target_encoding(cars, self.encoders)
        return self.coefficients.fuel_effects.join_to(encoded_df, ["fuel_type"])

    def predict(self, cars: DataFrame) -> DataFrame:
        """Predict a price for every car, without validating the inputs."""
        return with_predictions(self.encode(cars), self.terms)


@dataclass(frozen=True)
class Release:
    """A saved model version, excluding its encodings and fuel effects."""

    version: int
    saved_at_micros: int
    plane: LinearTerms
    global_mean: float


@dataclass(frozen=True)
class VersionedModels:
    """A set of saved model versions. Each row's `model_version` selects the one that scores it."""

    releases: Sequence[Release]
    encodings: Lookup
    fuel_effects: Lookup

    @property
    def versions(self) -> list[int]:
        """The version numbers."""
        return [release.version for release in self.releases]

    @property
    def terms(self) -> Column:
        """The intercept and slopes for each row's model version."""
        return self._of_row(terms_array([release.plane for release in self.releases]))

    def encode(self, cars: DataFrame) -> DataFrame:
        """Add the company and model encodings and the fuel effect for each row's model version."""
        means = constant(
            [release.global_mean for release in self.releases], "array<double>"
        )
        cars = encoding.with_encodings(
            cars, self.encodings, self._of_row(means), ["model_version"]
        )
        return self.fuel_effects.join_to(cars, ["model_version", "fuel_type"])

    def predict(self, cars: DataFrame) -> DataFrame:
        """Predict each car's price with its model version, without validating the inputs."""
        return with_predictions(self.encode(cars), self.terms)

    def for_each_version(self, cars: DataFrame) -> DataFrame:
        """Explode each car into one row per model version."""
        return cars.withColumn(
            "model_version", explode(constant(self.versions, "array<bigint>"))
        )

    def in_service_at(self, timestamp: Column) -> Column:
        """Return the highest version saved at or before `timestamp`, or null if there is none."""
        history = constant(
            [{"version": r.version, "since": r.saved_at_micros} for r in self.releases],
            "array<struct<version: bigint, since: bigint>>",
        )
        available = F.filter(
            history, lambda release: release["since"] <= unix_micros(timestamp)
        )
        return array_max(available["version"])

    def _of_row(self, release_values: Column) -> Column:
        versions = constant(self.versions, "array<bigint>")
        return lookup_value(col("model_version"), versions, release_values)


def _to_terms_dict(terms: LinearTerms) -> dict[str, object]:
    return {"intercept": terms.intercept, "slopes": terms.slopes}
