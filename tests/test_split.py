"""Check that the train/test split has exact sizes and is deterministic for a given set of keys."""

import pytest
from pyspark.sql.functions import col, desc

from forecourt import Settings
from forecourt.operators import split
from tests.brute_force import md5


def held_out(result):
    return {row.id for row in result.test.collect()}


def lowest(size, count, seed=42):
    return set(sorted(range(size), key=lambda key: md5(f"{seed}:{key}"))[:count])


@pytest.mark.parametrize(
    ("size", "test_rows"), [(0, 0), (1, 1), (5, 1), (15, 3), (814, 163)]
)
def test_holds_out_20_percent_rounded_up(spark, size, test_rows):
    result = split.train_test_split(spark.range(size), ["id"])
    assert (result.train_rows, result.test_rows) == (size - test_rows, test_rows)
    assert held_out(result) == lowest(size, test_rows)
    assert result.train.count() == size - test_rows


def test_split_is_independent_of_partitioning_and_row_order(spark):
    shuffled = spark.range(814).repartition(7).sortWithinPartitions(desc("id"))
    assert held_out(split.train_test_split(shuffled, ["id"])) == lowest(814, 163)


def test_fraction_and_seed_are_configurable(spark):
    result = split.train_test_split(
        spark.range(100), ["id"], Settings(test_fraction=0.07, seed=1)
    )
    assert held_out(result) == lowest(100, 7, seed=1)


def test_finds_cutoff_when_buckets_are_too_large_to_sort(spark, monkeypatch):
    monkeypatch.setattr(split, "_SORTABLE_ROWS", 0)
    assert held_out(split.train_test_split(spark.range(20_000), ["id"])) == lowest(
        20_000, 4000
    )


def test_hash_prefix_collisions_are_resolved_by_full_digest(spark):
    key_by_prefix = {}
    for key in range(10**6):
        first_key = key_by_prefix.setdefault(md5(f"42:{key}")[:8], key)
        if first_key != key:
            break
    colliding_df = spark.range(key + 1).where(col("id").isin(key, first_key))
    expected = min(key, first_key, key=lambda candidate: md5(f"42:{candidate}"))
    assert held_out(split.train_test_split(colliding_df, ["id"])) == {expected}


@pytest.mark.parametrize("size", [0, 1, 600])
def test_groups_do_not_span_train_and_test(spark, size):
    ads = [None if key % 3 == 0 else key % 50 for key in range(size)]
    df = spark.range(size).selectExpr("id", "if(id % 3 = 0, NULL, id % 50) AS ad")
    result = split.split_by_group(df, "ad")

    sorted_ads = sorted(set(ads), key=lambda ad: md5(f"42:{'' if ad is None else ad}"))
    expected = {
        key
        for key, ad in enumerate(ads)
        if ad in sorted_ads[: (len(sorted_ads) + 4) // 5]
    }
    assert held_out(result) == expected
    assert (result.train_rows, result.test_rows) == (
        size - len(expected),
        len(expected),
    )
