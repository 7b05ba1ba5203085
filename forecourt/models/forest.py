"""Non-linear challenger model: a robust baseline plus a random forest fitted to its residuals.

The baseline log price is a linear trend in year and mileage, plus a company level, plus a model
level within the company. An MLlib random forest then fits the residuals to capture non-linear
depreciation, fuel effects and feature interactions. A forest needs one pass per tree level for all
its trees, whereas boosting would need that many for each tree.

Levels are based on medians and the forest's target is clipped, for robustness to mistyped prices.
Both are quantised, which makes every sum exact and reruns deterministic.
"""

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    expm1,
    greatest,
    least,
    lit,
    percentile,
    rint,
)

from forecourt.errors import ModelUnavailableError, TrainingError
from forecourt.operators import encoding, ordering
from forecourt.operators.lookup import Lookup
from forecourt.settings import DEFAULTS, Settings
from forecourt.sources.tables import create_small_table
from forecourt.storage import filesystem
from forecourt.storage.scratch import checkpoint, store_with_metrics
from forecourt.storage.store import TransactionalFolder, write_tables

# Maps each request input to its feature column.
FEATURES = {
    "year": "year_value",
    "kms": "kms_value",
    "company": "company_level",
    "model": "model_level",
    "fuel": "fuel_rank",
}

_JOIN_KEYS = ("company_key", "model_key")
_TABLES = ("companies", "models", "fuels")
_STEPS_PER_UNIT = 256
_CLIP = 0.5
# Pseudo-count that shrinks each level towards its parent level.
_SHRINKAGE = 0.5
_ROWS_PER_PARTITION = 1_000_000
_MIN_PARTITIONS = 8

_TREND_COLUMNS = {
    "years": "array<double>",
    "max_kms": "double",
    "intercept": "double",
    "per_year": "double",
    "per_km": "double",
}


@dataclass(frozen=True)
class Trend:
    """The linear component of the model and its supported input ranges."""

    years: list[float]
    max_kms: float
    intercept: float = 0.0
    per_year: float = 0.0
    per_km: float = 0.0

    def with_inputs(self, cars: DataFrame) -> DataFrame:
        """Add year and mileage features, clamped to the supported ranges."""
        return cars.withColumns(
            {
                "year_value": _clamp(col("year"), *self.years),
                "kms_value": _clamp(col("kms_driven"), 0.0, self.max_kms),
            }
        )

    def value(self) -> Column:
        """Return the log price of an average car with the row's year and mileage."""
        year = col("year_value")
        kms = col("kms_value")
        return self.intercept + self.per_year * year + self.per_km * kms


@dataclass(frozen=True)
class ForestModel:
    """A fitted challenger model."""

    trend: Trend
    companies: Lookup
    models: Lookup
    fuels: Lookup
    forest: RandomForestRegressionModel

    @classmethod
    def fit(cls, listings: DataFrame, settings: Settings = DEFAULTS) -> "ForestModel":
        """Train on cleaned listings that have a `listing_id` and a non-negative price."""
        fuels, row_count = _rank_fuels(listings)
        trend = _fit_trend(encoding.log_target(listings), settings)
        df = trend.with_inputs(encoding.log_target(listings))
        companies, models = _fit_levels(
            df.withColumn("miss", col("log_price") - trend.value())
        )
        residual = _clamp(col("log_price") - _baseline_prediction(trend), -_CLIP, _CLIP)
        # The forest samples per partition, so partition and sort by key for deterministic results.
        train_df = (
            _with_levels(df, companies, models, fuels)
            .select(
                "listing_id", *FEATURES.values(), _quantise(residual).alias("label")
            )
            .repartition(
                max(row_count // _ROWS_PER_PARTITION, _MIN_PARTITIONS), "listing_id"
            )
            .sortWithinPartitions("listing_id")
        )
        regressor = RandomForestRegressor(
            numTrees=8,
            maxDepth=7,
            minInstancesPerNode=50,
            featureSubsetStrategy="4",
            seed=settings.seed,
            predictionCol="refinement",
        )
        return cls(
            trend,
            companies,
            models,
            fuels,
            regressor.fit(_assemble_features(checkpoint(train_df))),
        )

    def with_features(self, cars: DataFrame) -> DataFrame:
        """Add the `FEATURES` columns. An unseen company, model or fuel type is encoded as 0."""
        return _with_levels(
            self.trend.with_inputs(cars), self.companies, self.models, self.fuels
        )

    def predict_from_features(self, df: DataFrame) -> DataFrame:
        """Add a finite, non-negative `predicted_price` to a DataFrame with the `FEATURES` columns."""
        price = greatest(
            expm1(_baseline_prediction(self.trend) + col("refinement")), lit(0.0)
        )
        predictions = self.forest.transform(_assemble_features(df))
        return predictions.select(*df.columns, price.alias("predicted_price"))

    def predict(self, cars: DataFrame) -> DataFrame:
        """Add `predicted_price` to rows with the five request fields."""
        return self.predict_from_features(self.with_features(cars)).drop(
            *FEATURES.values()
        )

    def save(self, store: TransactionalFolder) -> None:
        """Save this model as the current version in `store`."""
        trend = create_small_table(
            store.spark, _TREND_COLUMNS, [asdict(self.trend).values()]
        )
        tables = {
            "trend": trend,
            **{name: getattr(self, name).table for name in _TABLES},
        }
        with store.writing() as folder:
            write_tables(
                store.spark, {filesystem.join(folder, n): t for n, t in tables.items()}
            )
            self.forest.save(filesystem.join(folder, "forest"))

    @classmethod
    def load(cls, store: TransactionalFolder) -> "ForestModel":
        """Load the latest model saved in `store`."""
        folder = (store.parts() or [store.path])[-1]
        if not filesystem.exists(store.spark, filesystem.join(folder, "forest")):
            raise ModelUnavailableError(f"No non-linear model is saved in {store.path}")
        trend, *tables = (
            store.spark.read.parquet(filesystem.join(folder, name))
            for name in ("trend", *_TABLES)
        )
        return cls(
            Trend(**trend.first().asDict()),
            *map(Lookup.measured, tables),
            RandomForestRegressionModel.load(filesystem.join(folder, "forest")),
        )


def _rank_fuels(listings: DataFrame) -> tuple[Lookup, int]:
    """Return a lookup of `fuel_rank` (1 is the most frequent) and the total row count."""
    counts = listings.groupBy("fuel_type").agg((-count("*")).alias("rarity"))
    counts, metrics = store_with_metrics(
        checkpoint, counts, (-F.sum("rarity")).alias("size")
    )
    if not metrics["size"]:
        raise TrainingError("There are no training rows")
    ranked_df = ordering.with_global_row_number(
        counts, ["rarity", "fuel_type"], "fuel_rank"
    )
    return (
        Lookup.of(ranked_df.select("fuel_type", col("fuel_rank").cast("double"))),
        metrics["size"],
    )


def _fit_trend(listings: DataFrame, settings: Settings) -> Trend:
    """Fit a least-squares regression of log price on year and mileage."""
    ranges = (
        [float(settings.min_year), float(settings.max_year)],
        float(settings.max_kms),
    )
    variables = ("year_value", "kms_value", "log_price")
    covariances = (array(*(covar_pop(a, b) for b in variables)) for a in variables[:2])
    df = Trend(*ranges).with_inputs(listings)
    summary = np.array(df.agg(array(*map(avg, variables)), *covariances).collect()[0])
    means, cov = summary[0], summary[1:]
    slopes = [
        _round_significant(slope) for slope in np.linalg.lstsq(cov[:, :2], cov[:, 2])[0]
    ]
    intercept = _round_significant(means[2] - means[:2] @ slopes)
    return Trend(*ranges, intercept, *slopes)


def _fit_levels(df: DataFrame) -> tuple[Lookup, Lookup]:
    """Estimate company levels and within-company model levels from the residuals in `miss`."""
    # Quantising the residuals bounds the size of the per-model histogram behind the exact median.
    histogram = (
        _with_join_keys(df)
        .groupBy(*_JOIN_KEYS, _quantise(col("miss")).alias("miss"))
        .count()
    )
    model_stats = checkpoint(
        histogram.groupBy(*_JOIN_KEYS).agg(
            percentile("miss", 0.5, col("count")).alias("median"),
            F.sum("count").alias("rows"),
        )
    )
    level = F.sum(col("median") * col("rows")) / (F.sum("rows") + _SHRINKAGE)
    companies = Lookup.of(
        model_stats.groupBy("company_key").agg(_quantise(level).alias("company_level"))
    )
    shrinkage_factor = col("rows") / (col("rows") + _SHRINKAGE)
    offset = _quantise(shrinkage_factor * (col("median") - col("company_level")))
    joined_df = companies.join_to(model_stats, ["company_key"])
    return companies, Lookup.of(
        joined_df.select(*_JOIN_KEYS, offset.alias("model_level"))
    )


def _with_levels(
    cars: DataFrame, companies: Lookup, models: Lookup, fuels: Lookup
) -> DataFrame:
    joined_df = models.join_to(
        companies.join_to(_with_join_keys(cars), ["company_key"]), _JOIN_KEYS
    )
    encoded_df = fuels.join_to(joined_df.drop(*_JOIN_KEYS), ["fuel_type"])
    return encoded_df.fillna(0.0, ["company_level", "model_level", "fuel_rank"])


def _with_join_keys(cars: DataFrame) -> DataFrame:
    """Add null-safe join keys, so a row missing its company or model still matches on the other."""
    keys = {f"{name}_key": coalesce(name, lit("")) for name in ("company", "model")}
    return cars.withColumns(keys)


def _baseline_prediction(trend: Trend) -> Column:
    return trend.value() + col("company_level") + col("model_level")


def _assemble_features(df: DataFrame) -> DataFrame:
    return VectorAssembler(
        inputCols=list(FEATURES.values()), outputCol="features"
    ).transform(df)


def _clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value.cast("double"), lit(low)), lit(high))


def _quantise(value: Column) -> Column:
    return rint(value * _STEPS_PER_UNIT) / _STEPS_PER_UNIT


def _round_significant(value: float) -> float:
    """Round to six significant digits to remove noise from floating-point summation order."""
    return float(f"{value:.6g}")
