"""Feature attribution for the non-linear model's quotes, using exact Shapley values."""

from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, getbit, lit, sequence, when

from forecourt.functions.columns import constant, largest_magnitude_name
from forecourt.functions.draws import content_digest
from forecourt.models.forest import FEATURES, ForestModel
from forecourt.operators.lookup import Lookup
from forecourt.settings import DEFAULTS, Settings
from forecourt.storage.scratch import stage

_NUM_COALITIONS = 2 ** len(FEATURES)


def explain_quotes(
    requests: DataFrame, model: ForestModel, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each request's id, quote, `base_price` and one `<input>_effect` per input, in rupees.

    The baseline car has the form's default year and mileage, an average company and model, and the
    most frequent fuel type. Each distinct car is scored for all 32 feature coalitions, with absent
    features set to the baseline, so the effects are exact and sum to the quote minus the base
    price. A company's effect is that of its average model, and a model's effect is relative to its
    company.
    """
    baseline = {
        "year": settings.default_year,
        "kms": settings.default_kms,
        "company": 0,
        "model": 0,
        "fuel": 1,
    }
    coalition = col("blend")
    price = col("predicted_price")
    masked_features = (
        when(getbit(coalition, lit(bit)) == 1, col(feature))
        .otherwise(float(baseline[name]))
        .alias(feature)
        for bit, (name, feature) in enumerate(FEATURES.items())
    )
    car_key = content_digest(*map(col, FEATURES.values())).alias("car")
    cars = stage(
        model.with_features(requests).select("request_id", car_key, *FEATURES.values())
    )
    # AQE would size the partitions for the cars, ignoring the 32x fan-out from the explode.
    num_partitions = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    coalitions_df = (
        cars.groupBy("car")
        .agg(*(F.max(feature).alias(feature) for feature in FEATURES.values()))
        .repartition(num_partitions, "car")
        .withColumn("blend", explode(sequence(lit(0), lit(_NUM_COALITIONS - 1))))
        .select("car", "blend", *masked_features)
    )
    effects = {
        name: F.sum(price * _shapley_weight(bit, coalition))
        for bit, name in enumerate(FEATURES)
    }
    attributions = Lookup.of(
        model.predict_from_features(coalitions_df)
        .groupBy("car")
        .agg(
            F.max(when(coalition == _NUM_COALITIONS - 1, price)).alias(
                "predicted_price"
            ),
            F.max(when(coalition == 0, price)).alias("base_price"),
            *(effect.alias(f"{name}_effect") for name, effect in effects.items()),
            largest_magnitude_name(effects).alias("main_driver"),
        )
    )
    return attributions.join_to(cars, ["car"]).drop("car")


def _shapley_weight(bit: int, coalition: Column) -> Column:
    """Return a coalition's signed weight in the Shapley value of the feature at index `bit`."""
    num_features, weights = len(FEATURES), []
    for mask in range(_NUM_COALITIONS):
        num_others = (mask & ~(1 << bit)).bit_count()
        weight = (
            factorial(num_others)
            * factorial(num_features - num_others - 1)
            / factorial(num_features)
        )
        weights.append(weight if mask >> bit & 1 else -weight)
    return constant(weights, "array<double>")[coalition]
