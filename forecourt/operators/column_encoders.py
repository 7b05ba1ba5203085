"""Smoothed target encoders for arbitrary categorical columns and numeric targets."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, struct

from forecourt.errors import ModelUnavailableError, SetupError
from forecourt.functions.columns import (
    map_values,
    named,
    stack_columns,
    unique_column_name,
)
from forecourt.operators.encoding import smoothed_mean
from forecourt.operators.lookup import Lookup
from forecourt.sources.tables import require_columns, create_small_table
from forecourt.storage import filesystem
from forecourt.storage.store import TransactionalFolder, write_tables

_SUMMARY_SCHEMA = {
    "column": "string",
    "target": "string",
    "categories": "bigint",
    "global_mean": "double",
}


class EncoderSummary(NamedTuple):
    """Training metadata for one encoder. `global_mean` is None if there were no training rows."""

    column: str
    target: str
    categories: int = 0
    global_mean: float | None = None


@dataclass(frozen=True)
class ColumnEncoders:
    """Target encoders by column. `values` holds `encoder`, `category` (string) and `encoded`."""

    summaries: Mapping[str, EncoderSummary]
    values: Lookup

    @classmethod
    def fit(
        cls, df: DataFrame, targets: Mapping[str, str], smoothing: float
    ) -> "ColumnEncoders":
        """Fit an encoder for each column-to-target pair in `targets` in a single pass.

        Each encoder ignores rows where its target is null. Null categories count towards the
        global mean. Category means are shrunk towards it with a prior weight of `smoothing` rows.
        """
        if not targets or smoothing < 0:
            raise SetupError(
                "Name a column to encode, and a smoothing that is not negative"
            )
        require_columns(
            df, dict.fromkeys([*targets, *targets.values()]), "the rows to fit on"
        )
        pairs = {
            column: struct(
                _category(column), named(target).cast("double").alias("target")
            )
            for column, target in targets.items()
        }
        unpivoted = df.select(stack_columns(pairs, "encoder", "pair")).select(
            "encoder", "pair.*"
        )
        by_category = unpivoted.where(isnotnull("target")).groupBy(
            "encoder", "category"
        )
        category_aggs = count("*").alias("rows"), F.sum("target").alias("sum")
        totals = Lookup.of(by_category.agg(*category_aggs))

        global_aggs = count("category"), F.sum("sum") / F.sum("rows")
        stats = {
            row[0]: row[1:]
            for row in totals.table.groupBy("encoder").agg(*global_aggs).collect()
        }
        summaries = {
            c: EncoderSummary(c, targets[c], *stats.get(c, ())) for c in targets
        }
        means = map_values(
            col("encoder"), {c: summaries[c].global_mean for c in targets}, "double"
        )
        encoded = smoothed_mean(col("sum"), col("rows"), means, lit(float(smoothing)))
        non_null_categories = totals.table.where(isnotnull("category"))
        values = non_null_categories.select(
            "encoder", "category", encoded.alias("encoded")
        )
        return cls(summaries, totals.narrowed_to(values))

    def apply(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add `<column>_encoded` for each column. Null and unseen values get the global mean."""
        if unfitted := [column for column in columns if column not in self.summaries]:
            raise ModelUnavailableError(
                f"No encoder has been fitted for {', '.join(unfitted)}"
            )
        require_columns(df, columns, "the rows to encode")
        for column in columns:
            key_col = unique_column_name("category", df)
            value_col = unique_column_name("encoded", df)
            encodings = self.values.table.where(col("encoder") == column).drop(
                "encoder"
            )
            keyed = df.withColumn(key_col, _category(column))
            joined = self.values.narrowed_to(
                encodings.toDF(key_col, value_col)
            ).join_to(keyed, [key_col])
            encoded = coalesce(value_col, lit(self.summaries[column].global_mean))
            df = joined.withColumn(f"{column}_encoded", encoded).drop(
                key_col, value_col
            )
        return df

    def save(self, store: TransactionalFolder) -> None:
        """Save the encoders to `store`, replacing any existing ones."""
        summaries = create_small_table(
            store.spark, _SUMMARY_SCHEMA, self.summaries.values()
        )
        with store.writing() as folder:
            tables = {"summaries": summaries, "values": self.values.table}
            write_tables(
                store.spark, {filesystem.join(folder, n): t for n, t in tables.items()}
            )

    @classmethod
    def load(cls, store: TransactionalFolder) -> "ColumnEncoders":
        """Load the most recently saved encoders from `store`."""
        if not store.exists():
            raise ModelUnavailableError(
                f"No encoders are saved in {store.path}; fit them first"
            )
        folder = store.parts()[-1]
        reader = store.spark.read
        summaries = reader.parquet(filesystem.join(folder, "summaries")).collect()
        values = Lookup.measured(reader.parquet(filesystem.join(folder, "values")))
        return cls({row["column"]: EncoderSummary(*row) for row in summaries}, values)


def _category(column: str) -> Column:
    return named(column).cast("string").alias("category")
