"""Skew-tolerant ranking, lag/lead and exact quantiles within groups of any size.

A plain window sorts each group in one task, which fails when one group holds much of the table.
Here, skewed groups are range-partitioned into slices of similar size. Window functions run within
each slice, and only one summary row per slice is exchanged between the slices of a group.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from forecourt.operators.skew import CrowdedKeys
from forecourt.storage.scratch import checkpoint

RankFunction = Callable[[Column], Column]

_SLICE = "_slice"
_GROUP = "_group"
_LINK = "_link"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `by` and ordered by `order_by`, which must be unique within a group."""

    rows: DataFrame
    by: Sequence[str]
    order_by: Sequence[str]
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls, df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str]
    ) -> "OrderedGroups":
        """Checkpoint `df` and range-partition its skewed groups."""
        df = checkpoint(df)
        skewed_keys = CrowdedKeys.of(df, group_cols)
        if not skewed_keys.tasks:
            return cls(df, group_cols, order_by)
        sliced_df = _range_partition(
            df.where(skewed_keys.is_crowded()), [*group_cols, *order_by]
        )
        return cls(df.where(~skewed_keys.is_crowded()), group_cols, order_by, sliced_df)

    @classmethod
    def evenly(
        cls, df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str]
    ) -> "OrderedGroups":
        """Range-partition all rows without skew detection, for work with a high per-row cost."""
        return cls(
            df.limit(0),
            group_cols,
            order_by,
            _range_partition(df, [*group_cols, *order_by]),
        )

    def to_frame(self) -> DataFrame:
        """Return all rows as one DataFrame, including the columns added so far."""
        return (
            self.rows
            if self.sliced is None
            else self.rows.unionByName(self.sliced.drop(_SLICE))
        )

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter rows without repartitioning."""
        sliced_df = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, rows=self.rows.where(condition), sliced=sliced_df)

    def with_running_total(self, weight: Column) -> "OrderedGroups":
        """Add the sum of `weight` over the group's preceding rows (`before`) and all (`total`)."""

        def build_columns(window: WindowSpec) -> dict[str, Column]:
            running_total = F.sum(weight).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            )
            return {
                "before": running_total - weight,
                "total": F.sum(weight).over(_with_unbounded_frame(window)),
            }

        return self._with_windows(
            build_columns,
            summary=[F.sum(weight).alias("weight")],
            links={
                "before": (
                    F.sum("weight").over(_cross_partition_window()) - col("weight"),
                    operator.add,
                ),
                "total": (
                    F.sum("weight").over(
                        _with_unbounded_frame(_cross_partition_window())
                    )
                    - col("weight"),
                    operator.add,
                ),
            },
        )

    def with_neighbours(self, *columns: str) -> "OrderedGroups":
        """Add a 1-based row number (`place`) and `previous` and `following` structs of `columns`.

        The structs hold the lag and lead values, and are null at group boundaries.
        """
        value = struct(*columns)
        sort_key = struct(*self.order_by)

        def build_columns(window: WindowSpec) -> dict[str, Column]:
            return {
                "place": F.row_number().over(window).cast("bigint"),
                "previous": lag(value).over(window),
                "following": lead(value).over(window),
            }

        return self._with_windows(
            build_columns,
            summary=[
                count("*").alias("size"),
                min_by(value, sort_key).alias("head"),
                max_by(value, sort_key).alias("tail"),
            ],
            links={
                "place": (
                    F.sum("size").over(_cross_partition_window()) - col("size"),
                    operator.add,
                ),
                "previous": (lag("tail").over(_cross_partition_window()), coalesce),
                "following": (lead("head").over(_cross_partition_window()), coalesce),
            },
        )

    def with_maxima(self, exprs: Mapping[str, Column]) -> "OrderedGroups":
        """Add a column with the group maximum of each named expression."""
        return self._with_windows(
            lambda window: {
                name: F.max(exprs[name]).over(_with_unbounded_frame(window))
                for name in exprs
            },
            summary=[F.max(expr).alias(name) for name, expr in exprs.items()],
            links={
                name: (
                    F.max(name).over(_with_unbounded_frame(_cross_partition_window())),
                    greatest,
                )
                for name in exprs
            },
        )

    def _with_windows(
        self,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
        summary: Sequence[Column],
        links: Mapping[str, tuple[Column, Callable[[Column, Column], Column]]],
    ) -> "OrderedGroups":
        """Add the window columns returned by `build_columns`.

        For sliced groups, `links` maps each column to an adjustment computed from the other
        slices' `summary` aggregates, and a function that combines it with the slice-local value.
        """
        unsliced_df = self.rows.withColumns(
            build_columns(Window.partitionBy(*self.by).orderBy(*self.order_by))
        )
        if self.sliced is None:
            return replace(self, rows=unsliced_df)

        keyed_df = self.sliced.withColumn(_GROUP, struct(lit(0), *self.by))
        adjustments = struct(*(expr.alias(name) for name, (expr, _) in links.items()))
        adjustments_df = (
            keyed_df.groupBy(_SLICE, _GROUP)
            .agg(*summary)
            .withColumns(
                {
                    _LINK: adjustments,
                    "slices": count("*").over(
                        _with_unbounded_frame(_cross_partition_window())
                    ),
                }
            )
            .where(col("slices") > 1)
            .select(_SLICE, _GROUP, _LINK)
        )
        local_cols = build_columns(
            Window.partitionBy(_SLICE, *self.by).orderBy(*self.order_by)
        )
        adjusted_cols = {
            name: coalesce(combine(col(name), col(_LINK)[name]), name)
            for name, (_, combine) in links.items()
        }
        # Only a slice's first and last groups can span slices, so at most two rows each are broadcast.
        joined_df = keyed_df.withColumns(local_cols).join(
            broadcast(adjustments_df), [_SLICE, _GROUP], "left"
        )
        return replace(
            self,
            rows=unsliced_df,
            sliced=joined_df.withColumns(adjusted_cols).drop(_GROUP, _LINK),
        )


def with_running_totals(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], weight: Column
) -> DataFrame:
    """Add the `before` and `total` columns; see `OrderedGroups.with_running_total`."""
    return (
        OrderedGroups.of(df, group_cols, order_by).with_running_total(weight).to_frame()
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add `output_col`, a 1-based row number across the whole DataFrame."""
    ranked_df = with_running_totals(df, [], order_by, lit(1))
    return ranked_df.select(*df.columns, (col("before") + 1).alias(output_col))


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first `limit` rows of each group, with their 1-based row number as `place`.

    Spark also applies this limit before the shuffle, so each task emits at most `limit` rows per
    group, however large the group is.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= limit)


def order_statistics(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    ranks: Mapping[str, RankFunction],
) -> DataFrame:
    """Return each group's `size` and the exact value at each rank, in ascending order.

    Ranks are 1-based and given as functions of the group size. An out-of-range rank yields null.
    """
    counts_df = df.groupBy(*group_cols, value_col).agg(count("*").alias("copies"))
    ranked_df = with_running_totals(counts_df, group_cols, [value_col], col("copies"))
    aggregates = [
        F.max(value_at_rank(col(value_col), rank_fn)).alias(name)
        for name, rank_fn in ranks.items()
    ]
    return ranked_df.groupBy(*group_cols).agg(
        coalesce(F.sum("copies"), lit(0)).alias("size"), *aggregates
    )


def value_at_rank(value: Column, rank_fn: RankFunction) -> Column:
    """Return `value` on the row covering the rank, else null. Needs running totals of `copies`."""
    offset = rank_fn(col("total")) - col("before")
    return when((offset >= 1) & (offset <= col("copies")), value)


def quantile_rank(quantile: float) -> RankFunction:
    """Return a function that computes the rank `ceil(quantile * size)` in integer arithmetic."""
    numerator, denominator = Fraction(str(quantile)).as_integer_ratio()
    return lambda size: call_function(
        "div", size * numerator + (denominator - 1), lit(denominator)
    )


MEDIAN_RANKS: Mapping[str, RankFunction] = {
    "lower_middle": quantile_rank(0.5),
    "upper_middle": lambda size: shiftright(size, 1) + 1,
}


def median_column() -> Column:
    """Return the median as the mean of the two `MEDIAN_RANKS` columns."""
    return (col("lower_middle").cast("double") + col("upper_middle")) / 2


def medians(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's `size`, its two middle values and their mean as the exact `median`."""
    return order_statistics(df, group_cols, value_col, MEDIAN_RANKS).withColumn(
        "median", median_column()
    )


def _range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn(_SLICE, spark_partition_id())
    )


def _cross_partition_window() -> WindowSpec:
    return Window.partitionBy(_GROUP).orderBy(_SLICE)


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
