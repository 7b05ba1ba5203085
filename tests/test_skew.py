"""Check that lookups, running totals and connected components stay exact and balanced under skew."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lead,
    lit,
    median,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from forecourt.operators import ordering, skew
from forecourt.operators.components import connected_components
from forecourt.operators.lookup import BROADCAST_BYTES_KEY, Lookup
from forecourt.operators.ordering import OrderedGroups
from forecourt.storage.scratch import stage
from tests.helpers import assert_tables_equal, physical_plan, session_settings


@pytest.fixture
def crowded(spark):
    """Return 6,000 skewed rows: half keyed `hot`, a sixth null-keyed, the rest in small groups."""
    return spark.range(6000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 3 <> 0 THEN string(id % 499) END AS key",
        "nullif(pmod(hash(id), 40), 7) AS value",
    )


def largest_task_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_matches_plain_join(crowded, at_any_size, how):
    lookup_df = crowded.where("id < 300").groupBy("key").agg(F.max("id").alias("last"))
    joined = Lookup.of(lookup_df).join_to(crowded, ["key"], how)
    assert_tables_equal(joined, crowded.join(lookup_df, "key", how).toArrow())


def test_small_lookup_is_broadcast_without_shuffle(crowded):
    plan = physical_plan(
        Lookup.of(crowded.groupBy("key").count()).join_to(crowded, ["key"])
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_large_lookup_salts_hot_key_instead_of_broadcasting(crowded, as_if_large):
    joined = Lookup.of(crowded.groupBy("key").count()).join_to(crowded, ["key"])
    assert "Broadcast" not in physical_plan(joined)
    assert largest_task_share(joined.where("key = 'hot'")) < 0.5


def test_duplicate_rows_are_spread_across_partitions(spark, as_if_large):
    duplicates_df = spark.range(8000, numPartitions=8).selectExpr(
        "string(id DIV 8000) AS key"
    )
    joined = Lookup.of(duplicates_df.groupBy("key").count()).join_to(
        duplicates_df, ["key"]
    )
    assert joined.count() == 8000 and largest_task_share(joined) < 0.5


def test_large_lookup_prunes_unused_columns(crowded, as_if_large):
    df = stage(crowded.withColumn("salt", lit("a column of the caller's")))
    joined = Lookup.of(crowded.groupBy("key").count()).join_to(df, ["key"])
    assert joined.columns == ["key", "id", "value", "salt", "count"]
    assert "ReadSchema: struct<key:string>" in physical_plan(joined.select("count"))


def test_all_hot_keys_get_multiple_tasks_regardless_of_key_count(spark):
    df = spark.range(3100).selectExpr("if(id < 3000, id % 300, id) AS key")
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "1000", skew.HOT_KEY_MIN_ROWS_KEY: "1"}
    ):
        num_tasks = skew.CrowdedKeys.of(df, ["key"]).tasks_needed()
    assert dict(df.distinct().groupBy(num_tasks).count().collect()) == {4: 300, 1: 100}


def test_small_subset_of_large_lookup_is_broadcast(spark, crowded):
    with session_settings(spark, {BROADCAST_BYTES_KEY: "10000"}):
        lookup = Lookup.of(crowded)
        assert (
            not lookup.is_small
            and lookup.narrowed_to(lookup.table.where("id < 50")).is_small
        )


def test_lookup_size_includes_variable_length_columns(spark):
    lookup_df = spark.range(10).selectExpr(
        "repeat('x', 1000) AS key",
        "array(repeat('y', 500)) AS more",
        "binary(space(300)) AS bytes",
    )
    assert Lookup.of(lookup_df).size_in_bytes > 18_000


@pytest.mark.parametrize("by", [["key"], []])
def test_running_totals_match_plain_window(crowded, at_any_size, by):
    weight = col("id") % 3
    window = Window.partitionBy(*by)
    running_total = F.sum(weight).over(window.orderBy("value", "id"))
    expected = crowded.withColumns(
        {"before": running_total - weight, "total": F.sum(weight).over(window)}
    )
    actual = ordering.with_running_totals(crowded, by, ["value", "id"], weight)
    assert_tables_equal(actual.select(*expected.columns), expected.toArrow())


def test_neighbours_match_plain_window(crowded, as_if_large):
    # The filter empties entire slices, so lag and lead must skip over them.
    predicate = ~col("id").between(500, 5000)
    window = Window.partitionBy("key").orderBy("id")
    expected = crowded.where(predicate).withColumns(
        {
            "place": row_number().over(window).cast("bigint"),
            "previous": lag(struct("value")).over(window),
            "following": lead(struct("value")).over(window),
        }
    )
    actual = (
        OrderedGroups.of(crowded, ["key"], ["id"])
        .where(predicate)
        .with_neighbours("value")
    )
    assert_tables_equal(actual.to_frame(), expected.toArrow())


def test_maxima_match_plain_window(crowded, at_any_size):
    early_id = when(col("id") < 700, col("id"))
    expected = crowded.withColumn(
        "last", F.max(early_id).over(Window.partitionBy("key"))
    )
    actual = OrderedGroups.of(crowded, ["key"], ["id"]).with_maxima({"last": early_id})
    assert_tables_equal(actual.to_frame(), expected.toArrow())


def test_skewed_group_is_split_into_balanced_slices(crowded, as_if_large):
    assert largest_task_share(OrderedGroups.of(crowded, ["key"], ["id"]).sliced) < 0.2


def test_medians_are_exact(crowded, at_any_size):
    df = crowded.where("value IS NOT NULL")
    expected = df.groupBy("key").agg(
        count("*").alias("size"), median("value").alias("median")
    )
    actual = ordering.medians(df, ["key"], "value")
    assert_tables_equal(actual.select(*expected.columns), expected.toArrow())


def test_quantile_ranks_avoid_floating_point_error(spark):
    ranks = {"p": ordering.quantile_rank(0.07), "beyond": lambda size: size + 1}
    actual = ordering.order_statistics(spark.range(1, 101), [], "id", ranks)
    assert actual.first() == (100, 7, None)


def test_top_per_group_applies_partial_limit_before_shuffle(crowded):
    plan = physical_plan(ordering.top_per_group(crowded, ["key"], ["id"], 3))
    assert "Partial" in plan.split("Exchange")[1]


def test_connected_components_of_long_chains_and_large_stars(spark):
    nodes = random.Random(0).sample(range(900), 900)
    chain, star = nodes[:400], nodes[400:]
    pairs = [
        *zip(chain, chain[1:], strict=False),
        *((star[0], leaf) for leaf in star[1:]),
    ]
    edges = spark.createDataFrame(
        [(max(p), min(p)) for p in pairs * 2], "high long, low long"
    )
    expected = {
        node: min(component)
        for component in (chain, star)
        for node in component
        if node != min(component)
    }
    assert dict(connected_components(edges).collect()) == expected
