"""Predict a listing's fuel type from its model and title with a decision list.

The default prediction is the model's most frequent fuel type. Engine badges in the title are often
more informative, so a title word that strongly predicts one fuel type can override the default.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    sqrt,
    struct,
)

from forecourt.errors import TrainingError
from forecourt.functions.columns import most_frequent
from forecourt.operators.lookup import Lookup
from forecourt.storage.scratch import checkpoint

# Minimum confidence for a word rule, and the z-score of the Wilson lower bound.
_MIN_CONFIDENCE = 0.85
_WILSON_Z = 2.0


@dataclass(frozen=True)
class FuelGuesser:
    """Fuel classifier with confidence-scored model and word rules, and a majority-class fallback."""

    by_model: Lookup
    by_word: Lookup
    usual_fuel: str

    @classmethod
    def fit(cls, listings: DataFrame) -> "FuelGuesser":
        """Train on listings with `title`, `model` and `fuel_type` columns."""
        model_counts = checkpoint(listings.groupBy("model", "fuel_type").count())
        fuel_counts = model_counts.groupBy("fuel_type").agg(
            F.sum("count").alias("count")
        )
        default_fuel = fuel_counts.agg(most_frequent("fuel_type", "count")).collect()[
            0
        ][0]
        if default_fuel is None:
            raise TrainingError("There are no training rows")
        word_counts = (
            listings.select(_explode_title_words(), "fuel_type")
            .groupBy("word", "fuel_type")
            .count()
        )
        word_rules = _most_likely_fuels(word_counts, "word").where(
            col("word_guess.certainty") >= _MIN_CONFIDENCE
        )
        return cls(
            Lookup.of(_most_likely_fuels(model_counts, "model")),
            Lookup.of(word_rules),
            default_fuel,
        )

    def predict(self, listings: DataFrame) -> DataFrame:
        """Add `predicted_fuel` to listings with `listing_id`, `title` and `model` columns."""
        word_matches = self.by_word.join_to(
            listings.select("listing_id", _explode_title_words()), ["word"], "inner"
        )
        best_word = word_matches.groupBy("listing_id").agg(
            F.max("word_guess").alias("word_guess")
        )
        joined_df = self.by_model.join_to(listings, ["model"]).join(
            best_word, "listing_id", "left"
        )
        fuel = coalesce(
            greatest("word_guess", "model_guess")["fuel"], lit(self.usual_fuel)
        )
        return joined_df.select(*listings.columns, fuel.alias("predicted_fuel"))


def _explode_title_words() -> Column:
    words = regexp_extract_all(lower("title"), lit(r"[\p{L}\p{M}\p{N}]++"), 0)
    return explode(array_distinct(words)).alias("word")


def _most_likely_fuels(counts: DataFrame, key_col: str) -> DataFrame:
    """Return the most frequent fuel per key, scored by the Wilson lower bound of its proportion."""
    fuel = most_frequent("fuel_type", "count")
    successes = F.max("count").cast("double")
    total = F.sum("count")
    z = _WILSON_Z
    margin = z * sqrt(successes * (total - successes) / total + z**2 / 4)
    confidence = (successes + z**2 / 2 - margin) / (total + z**2)
    prediction = struct(confidence.alias("certainty"), fuel.alias("fuel"))
    return counts.groupBy(key_col).agg(prediction.alias(f"{key_col}_guess"))
