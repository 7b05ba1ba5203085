"""Mixing sources to target weights, without repeating any source too often.

Each source's target is its weight's share of the word budget. A source that would need more than
`max_epochs` passes is clamped there, and what it cannot supply is shared among the others by
weight, until every target can be met (water-filling). All documents of a source are then repeated
once per whole epoch, and a seeded draw picks those that make up the last, partial epoch.

Everything here is built-in expressions. Sources stay in tables, and texts are never shuffled
unless there are too many sources to broadcast.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    isnull,
    least,
    lit,
    regexp_count,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from forecourt.errors import SetupError
from forecourt.functions.columns import is_finite, named, unique_column_name
from forecourt.operators import ordering
from forecourt.operators.lookup import Lookup
from forecourt.storage.scratch import checkpoint, stage

# The partial epoch ends at a draw that is found by its leading bits first, then among the few
# documents that share those bits. So no task sorts a whole source.
_LEADING_BITS = 12


@dataclass(frozen=True)
class MeasuredCorpus:
    """Documents with the columns `doc_id`, `text` and `source`, and their sizes in words.

    A word is what stands between ASCII white space, so null and blank texts have size 0. Null is a
    source like any other. A repeated row counts each time.

    Attributes:
        sizes: `doc_id`, `source`, `size` and the seeded `draw` of every row.
        sources: each `source` and its `source_size`.
    """

    documents: DataFrame
    seed: int
    sizes: DataFrame
    sources: DataFrame

    @classmethod
    def of(cls, documents: DataFrame, seed: int = 0) -> "MeasuredCorpus":
        """Read every text once."""
        words = regexp_count(coalesce("text", lit("")), lit(r"[^\x20\x09-\x0D]+"))
        size = words.cast("bigint").alias("size")
        draw = _draw(seed).alias("draw")
        sizes = stage(documents.select("doc_id", "source", size, draw))
        sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        return cls(documents, seed, sizes, checkpoint(sources))


@dataclass(frozen=True)
class Mix:
    """How often each document of a corpus is taken. The same seed always gives the same mix."""

    corpus: MeasuredCorpus
    quotas: Lookup

    @classmethod
    def plan(
        cls,
        corpus: MeasuredCorpus,
        weights: DataFrame,
        *,
        max_epochs: float = 3.0,
        budget_share: float = 1.0,
    ) -> "Mix":
        """Plan a mix of `budget_share` times the corpus's words, from `source` and `weight` rows.

        Weights of one source add up. A source without a positive, finite weight is left out. If
        even `max_epochs` of every source fall short of the budget, the mix is that much smaller.

        Documents are taken whole, so a source misses its target by at most half a document. Equal
        rows are all taken equally often, and count as one document in that bound.
        """
        if not (0 < max_epochs < math.inf and 0 <= budget_share < math.inf):
            raise SetupError(
                "max_epochs must be positive and budget_share must not be negative"
            )
        targets = _allocate_targets(corpus.sources, weights, max_epochs, budget_share)
        epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
        rest = col("target") - epochs * col("source_size")
        targets = targets.withColumns({"whole_epochs": epochs, "rest": rest})
        quota = struct(
            "source_size", "target", "whole_epochs", "last_draw", "takes_last"
        )
        quotas = targets.join(
            _partial_epoch_cutoffs(corpus.sizes, targets), "key", "left"
        )
        return cls(corpus, Lookup.of(quotas.select("key", quota.alias("quota"))))

    def repetitions(self) -> DataFrame:
        """Per row: `doc_id`, `size`, `source_size`, `target`, `taken`, `copies` and `source`."""
        rows, quota = self._with_quota(self.corpus.sizes)
        copies = _copy_count(quota, col("draw"))
        return rows.select(
            "doc_id",
            "size",
            quota["source_size"].alias("source_size"),
            quota["target"].alias("target"),
            (copies * col("size")).alias("taken"),
            copies.alias("copies"),
            "source",
        )

    def documents(self) -> DataFrame:
        """The mixed corpus: every row as often as it is taken, with all its columns unchanged."""
        rows, quota = self._with_quota(self.corpus.documents)
        copies = _copy_count(quota, _draw(self.corpus.seed)).cast("int")
        each_copy = explode(array_repeat(lit(True), copies))
        repeated = rows.withColumn(unique_column_name("copy", rows), each_copy)
        return repeated.select(*map(named, self.corpus.documents.columns))

    def _with_quota(self, rows: DataFrame) -> tuple[DataFrame, Column]:
        key = unique_column_name("key", rows)
        quota = unique_column_name("quota", rows)
        quotas = self.quotas.narrowed_to(self.quotas.table.toDF(key, quota))
        return quotas.join_to(rows.withColumn(key, _key()), [key]), col(quota)


def assign_cyclic_weights(sources: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Give the distinct sources, by code point and null last, the weights of `pattern` in turn."""
    names = sources.select("source", isnull("source").alias("unnamed"))
    ranked = ordering.with_global_row_number(names, ["unnamed", "source"], "place")
    turn = ((col("place") - 1) % len(pattern)).cast("int")
    return ranked.select(
        "source", lit([float(w) for w in pattern])[turn].alias("weight")
    )


def _allocate_targets(
    sources: DataFrame, weights: DataFrame, max_epochs: float, share: float
) -> DataFrame:
    """Each source's `target`. The level is the words that one unit of weight is given."""
    weight = col("weight").cast("double")
    cap = col("source_size") * float(max_epochs)
    usable = weights.where((weight > 0) & is_finite(weight))
    summed = usable.groupBy(_key()).agg(F.sum(weight).alias("weight"))
    sized = sources.select(_key(), "source_size")
    weighted = checkpoint(sized.join(summed, "key", "left").fillna({"weight": 0.0}))

    level = 0.0
    while True:
        clamped = cap <= weight * level
        words, supplied, open_weight = weighted.agg(
            F.sum("source_size"),
            F.sum(when(clamped, cap)),
            F.sum(when(~clamped, weight)),
        ).first()
        raised = (
            (words * share - (supplied or 0)) / open_weight if open_weight else level
        )
        if raised <= level:
            return weighted.withColumn("target", least(cap, weight * level))
        level = raised


def _partial_epoch_cutoffs(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, the draw at which its `rest` is used up, and whether to take that document."""
    leading = shiftright("draw", 64 - _LEADING_BITS).alias("leading")
    rows = sizes.select(_key(), "size", "draw", leading)
    coarse = Lookup.of(
        _find_cumulative_cutoff(rows, "leading", targets).select(
            "key", "leading", "rest"
        )
    )
    near = coarse.join_to(rows, ["key", "leading"], "semi", skewed=False)
    takes_last = (col("rest") * 2 >= col("size")).alias("takes_last")
    fine = _find_cumulative_cutoff(near, "draw", coarse.table)
    return fine.select("key", col("draw").alias("last_draw"), takes_last)


def _find_cumulative_cutoff(
    rows: DataFrame, order_by: str, wanted: DataFrame
) -> DataFrame:
    """Per source, the value at which the running size passes `rest`, and the rest before it."""
    steps = rows.groupBy("key", order_by).agg(F.sum("size").alias("size"))
    before = F.sum("size").over(Window.partitionBy("key").orderBy(order_by)) - col(
        "size"
    )
    left = steps.join(wanted.select("key", "rest"), "key")
    left = left.withColumn("rest", col("rest") - before)
    return left.where((col("rest") > 0) & (col("rest") <= col("size")))


def _copy_count(quota: Column, draw: Column) -> Column:
    last = quota["last_draw"]
    once_more = when(quota["takes_last"], draw <= last).otherwise(draw < last)
    return quota["whole_epochs"] + when(once_more, 1).otherwise(0)


def _draw(seed: int) -> Column:
    return xxhash64(lit(f"mix:{seed}"), "doc_id", "text")


def _key() -> Column:
    """The source as a join key. Inside a struct, null equals null."""
    return struct("source").alias("key")
