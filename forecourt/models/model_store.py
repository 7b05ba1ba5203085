"""Save and load price models using the `saved_models` and `saved_encodings` tables.

A model directory is either a data directory containing both tables, or a store written by
`save_model`, which updates both tables atomically.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    current_timestamp,
    desc,
    expr,
    forall,
    inline,
    isnotnull,
    lit,
    size,
    sort_array,
    substr,
    transform,
    unix_micros,
)

from forecourt.errors import (
    MissingColumnsError,
    ModelUnavailableError,
    ReleaseConflictError,
    SetupError,
)
from forecourt.functions.columns import constant, lookup_value
from forecourt.models.linear import VersionedModels, LinearTerms, PriceModel, Release
from forecourt.operators.encoding import FUEL_PREFIX, NUMERIC_FEATURES, TargetEncoders
from forecourt.operators.lookup import Lookup
from forecourt.sources.tables import SCHEMAS, read_table, table_path
from forecourt.storage.store import TransactionalFolder, write_tables

_MODELS = "saved_models"
_ENCODINGS = "saved_encodings"
_TERM = "term"
# Relative tolerance between two fits of the same data. Its square is the absolute tolerance.
_COMPARISON_TOLERANCE = 1e-6


def save_model(model: PriceModel, store: TransactionalFolder) -> None:
    """Save `model` to `store`, overwriting any existing models."""
    _write_model_tables(_model_to_tables(model), store)


def save_history(
    model_dir: str, new_model: PriceModel | None, store: TransactionalFolder
) -> None:
    """Write all versions in `model_dir`, plus `new_model` if given, to `store`.

    Every version already in `store` must be included unchanged.
    """
    tables = _read_model_tables(store.spark, model_dir)
    if new_model is not None:
        new_tables = _model_to_tables(new_model)
        tables = {
            name: table.unionByName(new_tables[name]) for name, table in tables.items()
        }
    if store.exists() and (
        conflicts := _find_changed_versions(
            _read_model_tables(store.spark, store.path), tables
        )
    ):
        raise ReleaseConflictError(
            f"{store.path} holds other models as versions {conflicts}. To release on top of them,"
            " give that folder as the model folder."
        )
    _write_model_tables(tables, store)


def is_same_model(left: PriceModel, right: PriceModel) -> bool:
    """Return whether all terms and encodings match, allowing for floating-point summation error."""
    if not math.isclose(
        left.encoders.global_mean,
        right.encoders.global_mean,
        rel_tol=_COMPARISON_TOLERANCE,
    ):
        return False
    return not _find_changed_versions(
        _model_to_tables(left), _model_to_tables(replace(right, version=left.version))
    )


def load_model(spark: SparkSession, model_dir: str) -> PriceModel:
    """Load the model with the highest version."""
    models = load_versions(spark, model_dir, newest=1)
    if not models.releases:
        raise ModelUnavailableError(
            f"No model is saved in {model_dir}; train one first"
        )
    (release,) = models.releases
    fuel_effects = models.fuel_effects.narrowed_to(
        models.fuel_effects.table.drop("model_version")
    )
    encoders = TargetEncoders(models.encodings, release.global_mean)
    return PriceModel(
        release.plane.with_effects(fuel_effects), encoders, release.version
    )


def load_versions(
    spark: SparkSession, model_dir: str, newest: int | None = None
) -> VersionedModels:
    """Load all versions, or the latest `newest` of them, as a snapshot unaffected by later saves."""
    with _translate_load_errors(model_dir):
        tables = _read_model_tables(spark, model_dir)
        releases = _load_releases(tables[_MODELS], newest)
        version_filter = col("model_version").isin(
            [release.version for release in releases]
        )
        params = Lookup.of(_values(tables).where(version_filter))
    is_term = col("encoder") == _TERM
    effects_df = params.table.where(
        is_term & col("category").startswith(FUEL_PREFIX)
    ).select(
        "model_version",
        substr("category", lit(len(FUEL_PREFIX) + 1)).alias("fuel_type"),
        col("encoded").alias("fuel_effect"),
    )
    encodings = params.narrowed_to(params.table.where(~is_term))
    return VersionedModels(releases, encodings, params.narrowed_to(effects_df))


def _load_releases(models_df: DataFrame, newest: int | None) -> list[Release]:
    """Collect each version's fixed-size fields. Fuel arrays are validated on the executors."""
    features = col("feature_columns")
    coefficients = col("coefficients")
    fuel_features = transform("fuel_types", lambda fuel: concat(lit(FUEL_PREFIX), fuel))
    expected_features = concat(lit(list(NUMERIC_FEATURES)), fuel_features)
    params = concat(coefficients, array("intercept", "global_mean"))
    has_all_params = (size(features) == size(coefficients)) & forall(params, isnotnull)
    releases_df = models_df.select(
        "model_version",
        unix_micros("saved_at"),
        "intercept",
        array(
            *(
                lookup_value(lit(name), features, coefficients)
                for name in NUMERIC_FEATURES
            )
        ),
        "global_mean",
        has_all_params & (sort_array(features) == sort_array(expected_features)),
    )
    rows = (
        releases_df.orderBy(desc("model_version")).take(newest)
        if newest
        else releases_df.collect()
    )
    releases = []
    for version, saved_at, intercept, slopes, global_mean, is_complete in rows:
        if not is_complete:
            raise ModelUnavailableError(f"Saved model {version} is incomplete")
        releases.append(
            Release(
                version, saved_at, LinearTerms(intercept, tuple(slopes)), global_mean
            )
        )
    return releases


def _values(tables: dict[str, DataFrame]) -> DataFrame:
    """Return all versions' parameters in the encodings schema, with terms under encoder `_TERM`."""
    names = concat(lit(["intercept", "global_mean"]), "feature_columns")
    values = concat(array("intercept", "global_mean"), "coefficients")
    terms = inline(arrays_zip(names, values))
    return tables[_ENCODINGS].union(
        tables[_MODELS].select("model_version", lit(_TERM), terms)
    )


def _find_changed_versions(
    old_tables: dict[str, DataFrame], new_tables: dict[str, DataFrame]
) -> list[int]:
    """Return the versions in `old_tables` that are missing or different in `new_tables`."""
    old_df = _values(old_tables).withColumnRenamed("encoded", "before")
    new_df = _values(new_tables).join(old_tables[_MODELS], "model_version", "semi")
    joined_df = old_df.join(new_df, ["model_version", "encoder", "category"], "full")
    is_close = (
        F.abs(col("encoded") - col("before"))
        <= _COMPARISON_TOLERANCE * F.abs("before") + _COMPARISON_TOLERANCE**2
    )
    changed_df = (
        joined_df.where(~coalesce(is_close, lit(False)))
        .select("model_version")
        .distinct()
    )
    return sorted(row["model_version"] for row in changed_df.collect())


def _model_to_tables(model: PriceModel) -> dict[str, DataFrame]:
    coefficients = model.coefficients
    version = lit(model.version).cast("bigint")
    # The schema stores a version's fuel types in arrays, so build the row in a single partition.
    fuels_df = coefficients.fuel_effects.table.coalesce(1).agg(
        expr("sort_array(collect_list(struct(fuel_type, fuel_effect))) AS fuels")
    )
    fuel_features = transform(
        "fuels.fuel_type", lambda fuel: concat(lit(FUEL_PREFIX), fuel)
    )
    columns = {
        "model_version": version,
        "saved_at": current_timestamp(),
        "intercept": lit(coefficients.intercept),
        "feature_columns": concat(
            constant(NUMERIC_FEATURES, "array<string>"), fuel_features
        ),
        "coefficients": concat(
            constant(coefficients.slopes, "array<double>"), "fuels.fuel_effect"
        ),
        "fuel_types": col("fuels.fuel_type"),
        "global_mean": model.encoders.fallback,
    }
    encodings_df = model.encoders.values.table.withColumn("model_version", version)
    return {
        _MODELS: fuels_df.select(
            *(columns[name].alias(name) for name in SCHEMAS[_MODELS])
        ),
        _ENCODINGS: encodings_df.select(*SCHEMAS[_ENCODINGS]),
    }


def _write_model_tables(
    tables: dict[str, DataFrame], store: TransactionalFolder
) -> None:
    with store.writing() as folder:
        write_tables(
            store.spark, {table_path(folder, name): tables[name] for name in tables}
        )


def _read_model_tables(spark: SparkSession, model_dir: str) -> dict[str, DataFrame]:
    folder = (TransactionalFolder(spark, model_dir).parts() or [model_dir])[-1]
    names = (_MODELS, _ENCODINGS)
    return {
        name: read_table(spark, folder, name).select(*SCHEMAS[name]) for name in names
    }


@contextmanager
def _translate_load_errors(model_dir: str) -> Iterator[None]:
    try:
        yield
    except SetupError as error:
        message = f"No model is saved in {model_dir}; train one first. {error}"
        raise ModelUnavailableError(message) from error
    except (MissingColumnsError, PySparkException, Py4JJavaError) as error:
        raise ModelUnavailableError(
            f"The model saved in {model_dir} cannot be read"
        ) from error
