"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows logarithmically with path length, the edge count never increases, and no
component has to be collected on a single machine.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, when

from forecourt.functions.columns import stack_columns
from forecourt.operators.lookup import Lookup
from forecourt.storage.scratch import release, stage, stage_and_clean_up


def connected_components(links: DataFrame) -> DataFrame:
    """Map each `node` to its component's `root`, given edges where `high` is greater than `low`.

    The root is the minimum node of a component. Roots themselves have no output row.
    """
    links = stage(links.select("high", "low").distinct())
    while not _is_star_forest(links):
        previous_links = links
        links = stage_and_clean_up(
            links.sparkSession, partial(_run_star_iteration, previous_links)
        )
        release(previous_links)
    return links.select(col("high").alias("node"), col("low").alias("root"))


def _run_star_iteration(links: DataFrame) -> DataFrame:
    return _small_star(_large_star(links))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's `low` node with that node's minimum neighbour, if it is smaller."""
    # The root of a large component is the `low` node of most edges, so this join is skewed.
    min_neighbours = Lookup.of(_min_neighbours(links).withColumnRenamed("high", "low"))
    joined = min_neighbours.join_to(links, ["low"])
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = links.join(_min_neighbours(links), "high")
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("lowest"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = links.select(
        stack_columns({"high": col("high"), "low": col("low")}, "end", "node")
    )
    not_converged = (count("*") > 1) & bool_or(col("end") == "high")
    return (
        endpoints.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )
