"""Deterministic, exact-size train/test splits without a global sort."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from forecourt.functions.draws import HASH_RANGE, digest, draw
from forecourt.settings import DEFAULTS, Settings
from forecourt.storage.scratch import store_with_metrics, stage

_DRAW, _GROUP = "_draw", "_group"
_BUCKETS = 2048
_SORTABLE_ROWS = 10_000


@dataclass(frozen=True)
class Split:
    """All materialized input rows (`offered`), labelled by `side`, and the train and test sizes."""

    offered: DataFrame
    train_rows: int
    test_rows: int

    @property
    def rows(self) -> DataFrame:
        """The rows assigned to `train` or `test`, excluding ineligible rows."""
        return self.offered.where(col("side").isNotNull())

    @property
    def train(self) -> DataFrame:
        """The training set."""
        return self.rows.where(col("side") == "train").drop("side")

    @property
    def test(self) -> DataFrame:
        """The held-out test set."""
        return self.rows.where(col("side") == "test").drop("side")


def split_listings(
    listings: DataFrame,
    keys: Sequence[str] = ("listing_id",),
    settings: Settings = DEFAULTS,
    *,
    stored: bool = False,
) -> Split:
    """Split the clean listings, excluding negative prices, which cannot be log-transformed."""
    return train_test_split(listings, keys, settings, col("price") >= 0, stored=stored)


def train_test_split(
    rows: DataFrame,
    keys: Sequence[str],
    settings: Settings = DEFAULTS,
    eligible: Column | None = None,
    *,
    stored: bool = False,
) -> Split:
    """Hold out the `ceil(test_fraction * n)` of `n` eligible rows with the lowest seeded hash.

    `keys` must uniquely identify a row. The input is materialized once, unless `stored` indicates
    that it already is; `side` is then assigned by a simple predicate.
    """
    seed = str(settings.seed)
    estimated_cutoff = int(settings.test_fraction * HASH_RANGE)
    row_hash = (
        draw(seed, keys) if eligible is None else when(eligible, draw(seed, keys))
    )
    rows = rows.withColumn(_DRAW, row_hash)
    counts = F.count(_DRAW).alias("size"), count_if(
        col(_DRAW) < estimated_cutoff
    ).alias("below")
    rows, metrics = (
        (rows, rows.agg(*counts).first())
        if stored
        else store_with_metrics(stage, rows, *counts)
    )

    size = metrics["size"]
    test_rows = math.ceil(Fraction(str(settings.test_fraction)) * size)
    sort_key = struct(digest(seed, keys).alias("digest"), *keys)
    is_test = lit(False)
    if size:
        cutoff = _find_cutoff_near_estimate(
            rows, sort_key, estimated_cutoff, test_rows - metrics["below"], size
        )
        is_test = _is_at_or_before_cutoff(
            cutoff
            or _find_cutoff_by_histogram(rows, sort_key, range(HASH_RANGE), test_rows),
            sort_key,
        )
    side = when(is_test, "test").when(col(_DRAW).isNotNull(), "train")
    return Split(rows.withColumn("side", side).drop(_DRAW), size - test_rows, test_rows)


def split_by_group(rows: DataFrame, group: str, settings: Settings = DEFAULTS) -> Split:
    """Apply `train_test_split` to the distinct values of `group`, keeping each group together.

    Null is treated as an empty string. `side` is assigned by a predicate on the value's hash, so
    the rows are neither joined nor shuffled, regardless of group size.
    """
    rows = stage(rows).withColumn(_GROUP, coalesce(col(group).cast("string"), lit("")))
    group_split = train_test_split(rows.select(_GROUP).distinct(), [_GROUP], settings)
    group_hash = digest(str(settings.seed), [_GROUP])
    is_test = group_hash <= group_split.test.agg(F.max(group_hash)).first()[0]
    assigned = rows.withColumn("side", when(is_test, "test").otherwise("train")).drop(
        _GROUP
    )
    sizes = dict(assigned.groupBy("side").count().collect())
    return Split(assigned, sizes.get("train", 0), sizes.get("test", 0))


def _find_cutoff_near_estimate(
    stored: DataFrame, sort_key: Column, cut: int, shortfall: int, size: int
) -> Row | None:
    """Return the last test row, or None if it is too far from the estimated cutoff `cut`.

    `shortfall` is the target test size minus the number of rows below `cut`. Hashes are uniformly
    distributed, so the last test row is usually about `sqrt(size)` rows from the estimate.
    """
    rank = shortfall if shortfall > 0 else 1 - shortfall
    if rank > _SORTABLE_ROWS:
        return None
    search_width = (2 * rank + 32) * HASH_RANGE // size + 1
    hash_range = (
        range(cut, cut + search_width)
        if shortfall > 0
        else range(cut - search_width, cut)
    )
    nearest = (
        _candidates(stored, sort_key, hash_range)
        .orderBy("order", ascending=shortfall > 0)
        .take(rank)
    )
    return nearest[-1] if len(nearest) == rank else None


def _find_cutoff_by_histogram(
    stored: DataFrame, sort_key: Column, hash_range: range, place: int
) -> Row:
    """Find the row at 1-based rank `place` in `hash_range` by recursively narrowing its bucket."""
    for hash_range, count in _histogram(stored, hash_range):
        if place <= count:
            break
        place -= count
    if count > _SORTABLE_ROWS and len(hash_range) > 1:
        return _find_cutoff_by_histogram(stored, sort_key, hash_range, place)
    return _candidates(stored, sort_key, hash_range).orderBy("order").take(place)[-1]


def _candidates(stored: DataFrame, sort_key: Column, hash_range: range) -> DataFrame:
    return stored.where(_in_hash_range(hash_range)).select(
        sort_key.alias("order"), _DRAW
    )


def _is_at_or_before_cutoff(last: Row, sort_key: Column) -> Column:
    cutoff_key = struct(
        *(lit(value).alias(name) for name, value in last["order"].asDict().items())
    )
    return (col(_DRAW) < last[_DRAW]) | (
        (col(_DRAW) == last[_DRAW]) & (sort_key <= cutoff_key)
    )


def _histogram(stored: DataFrame, hash_range: range) -> list[tuple[range, int]]:
    """Count rows in at most `_BUCKETS` equal-width buckets of `hash_range`, in ascending order."""
    width = max(len(hash_range) // _BUCKETS, 1)
    bucket_start = (col(_DRAW) - col(_DRAW) % width).alias("start")
    counts = (
        stored.where(_in_hash_range(hash_range)).groupBy(bucket_start).count().collect()
    )
    return [(range(start, start + width), count) for start, count in sorted(counts)]


def _in_hash_range(hash_range: range) -> Column:
    return col(_DRAW).between(hash_range[0], hash_range[-1])
