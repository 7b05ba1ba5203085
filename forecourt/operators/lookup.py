"""Joins against lookup tables that are usually small but grow with the data, such as encoders."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from forecourt.functions.columns import named, unique_column_name
from forecourt.operators.skew import CrowdedKeys
from forecourt.storage.scratch import checkpoint, store_with_metrics

# Session config for the broadcast threshold, in bytes.
BROADCAST_BYTES_KEY = "spark.forecourt.lookup.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 2**20

_BYTES_PER_FIELD = 16
# Skew cannot be measured up front for a stream, so every key gets the same number of salts.
_STREAM_SALTS = 16


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with one or very few rows per key, and its size statistics."""

    table: DataFrame
    rows: int
    size_in_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Checkpoint `df` so that it cannot change between uses, and measure its size."""
        return cls.observed(df)[0]

    @classmethod
    def observed(cls, df: DataFrame, *aggregates: Column) -> tuple["Lookup", dict]:
        """Like `of`, but also return named aggregates computed in the same pass."""
        size_exprs = count("*").alias("table_rows"), F.sum(
            _estimate_row_bytes(df)
        ).alias("table_bytes")
        checkpointed_df, metrics = store_with_metrics(
            checkpoint, df, *size_exprs, *aggregates
        )
        return (
            cls(checkpointed_df, metrics["table_rows"], metrics["table_bytes"] or 0),
            metrics,
        )

    @classmethod
    def measured(cls, df: DataFrame) -> "Lookup":
        """Build a lookup by measuring an already materialized DataFrame."""
        row_count, size_in_bytes = df.agg(
            count("*"), F.sum(_estimate_row_bytes(df))
        ).collect()[0]
        return cls(df, row_count, size_in_bytes or 0)

    @property
    def is_small(self) -> bool:
        """Whether the table is within the broadcast threshold."""
        threshold = self.table.sparkSession.conf.get(
            BROADCAST_BYTES_KEY, str(_DEFAULT_BROADCAST_BYTES)
        )
        return self.size_in_bytes <= int(threshold)

    def narrowed_to(self, subset_df: DataFrame) -> "Lookup":
        """Wrap a filter or projection of the table, remeasuring only if too large to broadcast."""
        return (
            replace(self, table=subset_df)
            if self.is_small
            else Lookup.measured(subset_df)
        )

    def join_to(
        self,
        df: DataFrame,
        on: Sequence[str],
        how: str = "left",
        *,
        skewed: bool = True
    ) -> DataFrame:
        """Join `df` (the left side) with the lookup table; `how` is left, inner, semi or anti.

        A table within the threshold is broadcast, so `df` is not shuffled. A larger one uses a
        sort-merge join, with the skewed keys of `df` salted across several tasks; adaptive query
        execution handles any remaining skew. Pass `skewed=False` to skip skew detection when the
        join keys cannot be skewed.
        """
        if self.is_small:
            return df.join(broadcast(self.table), list(on), how)
        if not skewed:
            return df.join(self.table.hint("merge"), list(on), how)
        num_salts = lit(_STREAM_SALTS)
        if not df.isStreaming:
            num_salts = CrowdedKeys.of(df, on).tasks_needed()
        # Salt by partition ID: it spreads even duplicate rows, reads no column and is retry-stable.
        salt_col = unique_column_name("salt", df, self.table)
        salted_df = df.withColumn(salt_col, spark_partition_id() % num_salts)
        replicated_df = self.table.withColumn(
            salt_col, explode(sequence(lit(0), num_salts - 1))
        )
        return salted_df.join(replicated_df.hint("merge"), [*on, salt_col], how).drop(
            salt_col
        )


def _estimate_row_bytes(df: DataFrame) -> Column:
    row_bytes = lit(_BYTES_PER_FIELD * len(df.columns)).cast("bigint")
    for field in df.schema:
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        ):
            row_bytes += coalesce(
                octet_length(named(field.name).cast("string")), lit(0)
            )
    return row_bytes
