"""Reconcile clean listings against a vendor table that has no shared ID.

Both sides are counted per car in a single aggregation. This avoids sorts and joins, makes the
comparison null-safe, and pre-aggregates heavily duplicated cars before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, lit, when

from forecourt.operators.cleaning import DROP_REASON_COLUMN

COMPARISON_COLUMNS = ("company", "year", "price", "kms_driven")

_CLEAN, _TRUSTED, _EXCLUDED = range(3)


def reconcile(clean: DataFrame, trusted: DataFrame) -> DataFrame:
    """Return one row with each side's total and unmatched row counts, and whether they match."""
    count_diff = col("clean_rows") - col("trusted_rows")
    totals = {
        "clean_rows": col("clean_rows"),
        "trusted_rows": col("trusted_rows"),
        "only_clean": greatest(count_diff, lit(0)),
        "only_trusted": greatest(-count_diff, lit(0)),
    }
    return (
        _count_rows_by_side(clean, lit(_CLEAN), trusted)
        .agg(
            *(
                coalesce(F.sum(value), lit(0)).alias(name)
                for name, value in totals.items()
            )
        )
        .withColumn("matches", (col("only_clean") == 0) & (col("only_trusted") == 0))
    )


def find_count_mismatches(typed_ads: DataFrame, trusted: DataFrame) -> DataFrame:
    """Return the cars whose counts differ, flagging those explained by the fuel type filter alone.

    `typed_ads` must contain all ads, both valid and rejected, as returned by `cleaning.typed`.
    """
    reason = col(DROP_REASON_COLUMN)
    side = when(reason.isNull(), _CLEAN).when(reason == "rare_fuel_type", _EXCLUDED)
    return (
        _count_rows_by_side(typed_ads.where(side.isNotNull()), side, trusted)
        .where(col("clean_rows") != col("trusted_rows"))
        .withColumn(
            "explained", col("clean_rows") + col("lpg_rows") == col("trusted_rows")
        )
    )


def _count_rows_by_side(
    source: DataFrame, side: Column, trusted: DataFrame
) -> DataFrame:
    side_codes = {"clean_rows": _CLEAN, "trusted_rows": _TRUSTED, "lpg_rows": _EXCLUDED}
    return (
        source.select(*COMPARISON_COLUMNS, side.alias("side"))
        .unionByName(trusted.select(*COMPARISON_COLUMNS, lit(_TRUSTED).alias("side")))
        .groupBy(*COMPARISON_COLUMNS)
        .agg(
            *(
                count_if(col("side") == code).alias(name)
                for name, code in side_codes.items()
            )
        )
    )
