"""Tests for weighted shard assignment, minimal data movement on resharding, and contiguous slots."""

import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count_if, create_map

from forecourt.errors import SetupError
from forecourt.llm import jobs
from forecourt.llm.sharding import (
    Node,
    assign_shards,
    build_balanced_tree,
    assign_slots,
    shard_for_key,
    write_shards,
)
from forecourt.storage.store import TransactionalFolder
from tests.helpers import physical_plan, records
from tests.llm import made_up

NUM_KEYS = 60_000
TREE = [
    Node(0, 3, [Node(0, 1, [Node(0, 1), Node(1, 4)]), Node(1, 1, [Node(2)])]),
    Node(1, 1, [Node(2, 3, [Node(3), Node(4)]), Node(3, 1, [Node(5)])]),
]


def count_reassignments(spark, old_tree, new_tree) -> Counter:
    shard_pairs = spark.range(NUM_KEYS).groupBy(
        shard_for_key(col("id"), old_tree), shard_for_key(col("id"), new_tree)
    )
    return Counter(
        {
            (old, new): count
            for old, new, count in shard_pairs.count().collect()
            if old != new
        }
    )


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_fraction_is_product_of_normalized_path_weights(spark):
    counts_df = (
        assign_shards(spark.range(NUM_KEYS), TREE, "id")
        .groupBy("region", "rack", "shard")
        .count()
    )
    fractions = {row[:3]: row[3] / NUM_KEYS for row in counts_df.collect()}
    expected = {
        (0, 0, 0): 0.075,
        (0, 0, 1): 0.3,
        (0, 1, 2): 0.375,
        (1, 2, 3): 0.09375,
        (1, 2, 4): 0.09375,
        (1, 3, 5): 0.0625,
    }
    assert fractions == pytest.approx(expected, rel=0.05)


@pytest.mark.parametrize("shards", [1, 2, 3, 4, 7, 40])
def test_adding_shard_moves_rows_only_to_new_shard(spark, shards):
    reassignments = count_reassignments(
        spark, build_balanced_tree(shards), build_balanced_tree(shards + 1)
    )
    assert {new for _, new in reassignments} == {shards}
    assert 0.6 < reassignments.total() / (NUM_KEYS / (shards + 1)) < 1.1


def test_weight_change_moves_rows_only_within_parent_node(spark):
    unchanged_rack, reweighted_rack = TREE[1].children
    new_tree = [
        TREE[0],
        replace(TREE[1], children=[unchanged_rack, replace(reweighted_rack, weight=3)]),
    ]
    reassignments = count_reassignments(spark, TREE, new_tree)
    assert set(reassignments) == {(3, 5), (4, 5)}
    assert reassignments.total() / NUM_KEYS == pytest.approx(
        0.25 * (0.5 - 0.25), rel=0.1
    )


def test_assignment_depends_only_on_key_value_and_seed(spark):
    key, tree = col("id"), build_balanced_tree(8)
    int_key_shard = shard_for_key(key.cast("int"), tree)
    reseeded_shard = shard_for_key(key, tree, seed=1)
    mismatch_counts = [
        count_if(shard != shard_for_key(key, tree))
        for shard in (int_key_shard, reseeded_shard)
    ]
    assert spark.range(800).agg(*mismatch_counts).first() == (
        0,
        pytest.approx(700, rel=0.1),
    )


def test_slots_do_not_depend_on_partitioning(spark):
    def collect_assignments(num_partitions):
        df = spark.range(5000, numPartitions=num_partitions).withColumn(
            "doc_id", col("id") % 3000
        )
        assigned_df = assign_slots(assign_shards(df, TREE), ["doc_id"])
        assert "Python" not in physical_plan(
            assigned_df
        ) and "Arrow" not in physical_plan(assigned_df)
        return sorted(records(assigned_df), key=lambda row: row["id"])

    assert_contiguous_slots(rows := collect_assignments(1))
    assert rows == collect_assignments(7)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    edge_case_rows = [(None, None), (None, "a"), (1, ""), (1, ""), (2, "b")]
    docs_df = made_up.table(spark, "documents", edge_case_rows)
    docs_df = made_up.with_extra_columns(docs_df, "shard", "Slot").withColumn(
        "nested", create_map()
    )
    actual = records(
        assign_slots(assign_shards(docs_df, TREE), ["doc_id"]).drop("nested")
    )
    assert len(actual) == 5 and made_up.extra_columns_preserved(actual)
    assert len({(row["doc_id"], row["shard"]) for row in actual}) == 3
    assert_contiguous_slots(actual)


def test_shards_are_written_in_slot_order(spark, tmp_path, as_if_large):
    assigned_df = assign_slots(assign_shards(spark.range(2000), TREE, "id"), ["id"])
    output_dir = Path(write_shards(assigned_df, TransactionalFolder(spark, tmp_path)))
    files = sorted((output_dir / "shard=2").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(
        range(assigned_df.where("shard = 2").count())
    )
    assert spark.read.parquet(str(output_dir)).count() == 2000


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert not jobs.shard_documents(
        spark, made_up.write_data_folder(tmp_path, documents=[])
    ).collect()


@pytest.mark.parametrize(
    "tree",
    [
        [],
        [Node(0)],
        [TREE[0], TREE[0]],
        [replace(TREE[0], weight=0)],
        build_balanced_tree(0),
    ],
    ids=["empty", "shallow", "twice", "weightless", "no shards"],
)
def test_invalid_tree_raises_setup_error(spark, tree):
    with pytest.raises(SetupError):
        shard_for_key(col("id"), tree)


def test_job_returns_metadata_for_every_document(spark, tmp_path):
    texts = made_up.EDGE_CASE_TEXTS + [f"text {i}" for i in range(2000)]
    data_dir = made_up.write_data_folder(tmp_path, documents=enumerate(texts))
    rows = records(jobs.shard_documents(spark, data_dir))
    assert sorted(row["doc_id"] for row in rows) == list(range(len(texts)))
    for row in rows:
        encoded = (texts[row["doc_id"]] or "").encode()
        assert (row["size"], row["text_crc32"]) == (
            len(encoded) + 16,
            zlib.crc32(encoded),
        )
        assert row["law"] == "key" and row["grown_shard"] in (row["shard"], 40)
    assert {row["shard"] for row in rows} == set(range(40))
    assert_contiguous_slots(rows)
