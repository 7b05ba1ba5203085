"""Placing rows in shards by descending a weighted tree of regions, racks and shards.

At each level every child draws `ln(u) / weight`, where `u` is a hash of the row's key and the
child's number, and the highest draw wins (the straw buckets of Weil et al., "CRUSH", 2006). A child
so wins in proportion to its weight, and its draws do not depend on its siblings. When one weight
changes, rows therefore move only into or out of that child, and only within its parent.

Everything here is built-in expressions.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    elt,
    lit,
    log,
    pmod,
    row_number,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, VariantType

from forecourt.errors import SetupError
from forecourt.functions.columns import named, unique_column_name
from forecourt.functions.draws import hash_to_uniform
from forecourt.operators.lookup import Lookup
from forecourt.storage.store import TransactionalFolder

LEVELS = ("region", "rack", "shard")


@dataclass(frozen=True)
class Node:
    """A region with its racks, a rack with its shards, or a shard.

    The weight counts against the node's siblings only. Numbers are unique within a level.
    """

    number: int
    weight: float = 1.0
    children: Sequence["Node"] = ()


def build_balanced_tree(
    shards: int, regions: int = 2, racks_per_region: int = 2
) -> list[Node]:
    """Equal regions of equal racks, with shards 0 to `shards - 1` dealt to the racks in turn.

    One more shard changes no other weight, so it takes rows only into itself. Shards are equally
    likely when their number is a multiple of the racks'; otherwise a fuller rack has smaller ones.
    """
    racks = regions * racks_per_region
    filled = [
        Node(rack, children=[Node(shard) for shard in range(rack, shards, racks)])
        for rack in range(min(racks, shards))
    ]
    return [
        Node(at, children=filled[at::regions])
        for at in range(min(regions, len(filled)))
    ]


def shard_for_key(key: Column, regions: Sequence[Node], seed: int = 0) -> Column:
    """The shard of a key. A row draws only for the children of the nodes on its own path."""
    _validate_tree(regions)
    # Hashing the key as text gives a number the same shard whatever its integer type.
    hashed = xxhash64(lit(seed).cast("bigint"), key.cast("string"))

    def descend(siblings: Sequence[Node], level: int) -> Column:
        draws = [
            log(hash_to_uniform(hashed, lit(level), lit(node.number))) / node.weight
            for node in siblings
        ]
        winner = array_position(array(*draws), array_max(array(*draws))).cast("int")
        below = (
            (
                descend(node.children, level + 1)
                if node.children
                else lit(str(node.number))
            )
            for node in siblings
        )
        return elt(winner, *below)

    return descend(regions, 0).cast("int")


def assign_shards(
    rows: DataFrame, regions: Sequence[Node], key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add each row's `region`, `rack` and `shard`, without a shuffle.

    Rows with equal keys share a shard, and null is a key like any other. Columns that already have
    one of the three names are replaced. An empty table stays empty.
    """

    def ancestor(level: int) -> Column:
        below = defaultdict(list)
        for path in _leaf_paths(regions):
            below[path[level].number].append(path[-1].number)
        return coalesce(*(when(col("shard").isin(below[node]), node) for node in below))

    placed = rows.withColumn("shard", shard_for_key(named(key), regions, seed))
    return placed.withColumns({"region": ancestor(0), "rack": ancestor(1)})


def assign_slots(
    rows: DataFrame, shuffle_by: Sequence[str], seed: int = 0, cells: int = 1024
) -> DataFrame:
    """Add `slot`: each row's place within its `shard`, from 0 and without gaps.

    The order is a seeded shuffle on the columns `shuffle_by`, which should tell most rows apart.
    Ties are settled by the other plain columns, and rows equal in all of them take consecutive
    slots. No task sorts a whole shard: each is cut into `cells`, and only the cells' counts are
    added up in order. `rows` are read twice, once for `shuffle_by` and the shard alone.
    """
    cell = unique_column_name("cell", rows)
    first = unique_column_name("first", rows)
    draw = xxhash64(lit(f"slot:{seed}"), *map(named, shuffle_by))
    celled = rows.withColumn(cell, pmod(draw, lit(cells)))

    so_far = F.sum("count").over(Window.partitionBy("shard").orderBy(cell))
    counts = celled.groupBy("shard", cell).count()
    firsts = Lookup.of(
        counts.select("shard", cell, (so_far - col("count")).alias(first))
    )

    plain = [
        named(field.name)
        for field in rows.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    place = row_number().over(Window.partitionBy("shard", cell).orderBy(draw, *plain))
    numbered = firsts.join_to(celled, ["shard", cell], skewed=False)
    others = [named(name) for name in rows.columns if name.lower() != "slot"]
    return numbered.select(*others, (col(first) + place - 1).alias("slot"))


def write_shards(numbered: DataFrame, store: TransactionalFolder) -> str:
    """Put rows with a `shard` and a `slot` in force in `store`, and return their Parquet folder.

    Each shard is a subfolder `shard=<n>`, whose files in name order hold its slots in order. Many
    tasks write one shard.
    """
    ordered = numbered.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    with store.writing() as folder:
        ordered.write.partitionBy("shard").parquet(folder)
    return folder


def _leaf_paths(siblings: Sequence[Node]) -> Iterator[tuple[Node, ...]]:
    for node in siblings:
        for rest in _leaf_paths(node.children) if node.children else [()]:
            yield node, *rest


def _validate_tree(regions: Sequence[Node]) -> None:
    if {len(path) for path in _leaf_paths(regions)} != {len(LEVELS)}:
        raise SetupError(
            "A shard tree needs regions, each with racks, each with shards"
        )
    nodes = regions
    for level in LEVELS:
        if len({node.number for node in nodes}) < len(nodes):
            raise SetupError(f"Every {level} needs a number of its own")
        if not all(0 < node.weight < math.inf for node in nodes):
            raise SetupError(f"Every {level} needs a positive, finite weight")
        nodes = [child for node in nodes for child in node.children]
