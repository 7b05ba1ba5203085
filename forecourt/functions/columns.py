"""General helpers for building column expressions."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    explode,
    from_json,
    get,
    greatest,
    inline,
    lit,
    struct,
    when,
)


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Return a temporary column name not used by any of the DataFrames (case-insensitive)."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while candidate.lower() in existing_names:
        candidate = f"_{candidate}"
    return candidate


def constant(value: object, data_type: str) -> Column:
    """Build a struct or array literal that the optimizer constant-folds before execution."""
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def lookup_value(key: Column, keys: Column, values: Column) -> Column:
    """Look up `key` in the parallel arrays `keys` and `values`, returning null if it is absent.

    The lookup is a linear scan, so put the most frequent keys first.
    """
    return get(values, array_position(keys, key).cast("int") - 1)


def map_values(key: Column, mapping: Mapping[str, object], value_type: str) -> Column:
    """Map a string column through a dictionary using `lookup_value`."""
    keys = constant(list(mapping), "array<string>")
    return lookup_value(
        key, keys, constant(list(mapping.values()), f"array<{value_type}>")
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` so that downstream filters reuse its result instead of recomputing it.

    Predicate pushdown inlines a projected expression into every filter on it, but cannot cross a
    generator. A single-element explode therefore avoids re-evaluating expensive regexes.
    """
    return explode(array(expr))


def is_one_of(value: Column, choices: Sequence[str]) -> Column:
    """Null-safe `isin`: return false instead of null for a null value."""
    return coalesce(value.isin(list(choices)), lit(False))


def first_true_name(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if there is none."""
    return coalesce(*(when(cond, name) for name, cond in conditions.items()))


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of all true conditions, in input order."""
    return array_compact(
        array(*(when(cond, name) for name, cond in conditions.items()))
    )


def largest_magnitude_name(values: Mapping[str, Column]) -> Column:
    """Return the name of the entry with the largest absolute value. Ties go to the first entry."""
    max_abs = greatest(*(F.abs(value) for value in values.values()))
    return first_true_name(
        {name: F.abs(value) == max_abs for name, value in values.items()}
    )


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate to the value with the highest count, breaking ties by the smallest value."""
    return F.min(struct(-col(count_col), value_col))[value_col]


def stack_columns(
    columns: Mapping[str, Column], key_col: str, value_col: str
) -> Column:
    """Unpivot to one row per entry, with its name in `key_col` and its value in `value_col`."""
    entries = (
        struct(lit(k).alias(key_col), v.alias(value_col)) for k, v in columns.items()
    )
    return inline(array(*entries))


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def to_decimal(value: Column) -> Column:
    """Cast a bigint to decimal to avoid overflow or precision loss in sums and small multiples."""
    return value.cast("decimal(28,0)")
