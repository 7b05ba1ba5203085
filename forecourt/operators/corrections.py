"""Fuzzy-match user-entered companies and models to the catalog without pairwise comparisons."""

import string
import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    explode,
    length,
    lit,
    make_valid_utf8,
    md5,
    struct,
    translate,
    trim,
)

from forecourt.operators.lookup import Lookup
from forecourt.operators.spelling import MIN_LENGTH_FOR_TYPOS, wildcard_patterns
from forecourt.storage.scratch import checkpoint

_AS_TYPED, _FOLDED, _ONE_EDIT = range(3)


def match_to_catalog(cars: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the catalog spellings as `matched_company` and `matched_model`, or null if unmatched.

    Rules are tried in order: exact match, normalised match, then an edit distance of one between
    sufficiently long normalised names. The first rule with any candidates applies, and must yield
    exactly one. Models are matched within the matched company. Each distinct spelling is matched
    only once.
    """
    catalog = checkpoint(catalog)
    global_scope = lit("")
    companies = _match_names(
        cars.select(global_scope, "company"), catalog.select(global_scope, "company")
    )
    companies = Lookup.of(companies.drop("company").toDF("company", "matched_company"))
    cars = companies.join_to(cars, ["company"])

    catalog_models = catalog.select("company", explode("models"))
    models = _match_names(cars.select("matched_company", "model"), catalog_models)
    models = Lookup.of(models.toDF("matched_company", "model", "matched_model"))
    return models.join_to(cars, ["matched_company", "model"])


def _match_names(input_names: DataFrame, catalog_names: DataFrame) -> DataFrame:
    """Match two (company, name) tables within each company, keeping only unambiguous matches."""
    candidates = Lookup.of(
        _build_match_keys(catalog_names).selectExpr("test", "key", "node.name AS offer")
    )
    matches = candidates.join_to(
        _build_match_keys(input_names), ["test", "key"], "inner", skewed=False
    )
    best_matches = matches.groupBy("node").agg(
        F.min(struct("test", "offer"))["offer"].alias("lowest"),
        F.max(struct(-col("test"), "offer"))["offer"].alias("highest"),
    )
    return best_matches.where("lowest = highest").select("node.*", "lowest")


def _build_match_keys(names: DataFrame) -> DataFrame:
    """Build join keys for each match rule (`test`).

    Two names in the same company match under a rule if and only if they share a `key`.
    """
    names = (
        names.toDF("company", "name")
        .where("company IS NOT NULL AND name != ''")
        .distinct()
    )
    node = struct("company", "name").alias("node")
    normalised = checkpoint(
        names.select(node, "company", _normalise_name(col("name")).alias("word"))
    )

    def build_exact_keys(rule: int, column: str) -> DataFrame:
        key = concat(md5("company"), column).cast("binary")
        return normalised.select("node", lit(rule).alias("test"), key.alias("key"))

    patterns = wildcard_patterns(
        normalised.where(length("word") >= MIN_LENGTH_FOR_TYPOS)
    )
    fuzzy_keys = patterns.select("node", lit(_ONE_EDIT), "pattern")
    return (
        build_exact_keys(_AS_TYPED, "node.name")
        .union(build_exact_keys(_FOLDED, "word"))
        .union(fuzzy_keys)
    )


def _normalise_name(name: Column) -> Column:
    """Normalise to Unicode NFC, trim spaces and lowercase ASCII letters."""

    # Use a UDF because Spark has no built-in Unicode normalisation.
    @arrow_udf("string")
    def normalise_nfc(names: pa.Array) -> pa.Array:
        return pa.array(
            [unicodedata.normalize("NFC", text) for text in names.to_pylist()]
        )

    trimmed = trim(normalise_nfc(make_valid_utf8(name)))
    return translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
