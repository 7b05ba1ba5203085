"""Tests for atomic writes and staging of intermediate results in the shared scratch directory."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from forecourt.errors import SetupError
from forecourt.job import Job
from forecourt.operators import changes
from forecourt.operators.listing_store import ListingStore
from forecourt.plans.updates import merge_listing_updates
from forecourt.storage import filesystem, scratch
from forecourt.storage import store as store_module
from forecourt.storage.store import TransactionalFolder, StoredTable
from tests import made_up
from tests.helpers import (
    add_tables,
    assert_tables_equal,
    run_reference_sql,
    column,
    make_df,
    read_output_table,
)
from tests.made_up import ad, update


def ids(df):
    return sorted(row.id for row in df.collect())


def test_read_returns_latest_overwrite_and_later_appends(spark, tmp_path):
    table = StoredTable(spark, tmp_path / "odd, name")
    with pytest.raises(SetupError, match="No table"):
        table.read()
    first_snapshot = table.replace(spark.range(2))
    table.append(spark.range(5, 6), tag="batch-0")
    table.append(spark.range(5, 6), tag="batch-0")
    assert ids(table.read()) == [0, 1, 5]

    table.replace(spark.range(0))
    assert ids(table.read()) == [] and table.has("batch-0")
    assert ids(first_snapshot) == [0, 1]
    assert ids(spark.read.parquet(*table.superseded())) == [0, 1, 5]


def test_writer_compacts_parts_and_expires_only_its_own(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "_PARTS_PER_MERGE", 2)
    StoredTable(spark, tmp_path).replace(spark.range(1))
    table = StoredTable(spark, tmp_path)
    part_counts = []
    (other_writer_part,) = table.parts()
    for batch_id in range(1, 9):
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1),
            tag=f"batch.{batch_id}",
        )
        table.expire_own()
        part_counts.append(len(table.parts()))
    assert part_counts == [1, 2, 1, 2, 2, 3, 1, 2] and ids(table.read()) == list(
        range(9)
    )
    assert table.superseded() == [other_writer_part]


def test_write_does_not_scan_full_commit_history(spark, tmp_path, monkeypatch):
    folder = TransactionalFolder(spark, tmp_path)
    for _ in range(100):
        with folder.writing():
            pass
    monkeypatch.setattr(
        filesystem, "list_names", list_spy := Mock(wraps=filesystem.list_names)
    )
    with TransactionalFolder(spark, tmp_path).writing() as part_dir:
        assert Path(part_dir).name.startswith("0000000101-")
    assert list_spy.call_count < 16


def test_interrupted_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.replace(spark.range(2))
    with pytest.raises(KeyboardInterrupt), table.writing() as part_dir:
        spark.range(9).write.parquet(part_dir)
        raise KeyboardInterrupt
    assert ids(table.read()) == [0, 1]
    assert ids(table.replace(spark.range(1))) == ids(table.read()) == [0]


def test_intermediate_results_are_written_to_shared_scratch_dir(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    shared_dir = Path(spark.conf.get(scratch.CHECKPOINT_DIR_KEY))
    assert all(
        str(shared_dir) in file for file in scratch.stage(spark.range(3)).inputFiles()
    )
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    scratch.checkpoint(spark.range(3))
    assert set(shared_dir.glob("*/rdd-*")) - existing_checkpoints
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    scratch.get_scratch_root(spark)
    assert spark.sparkContext.getCheckpointDir() == checkpoint_dir


def test_staging_context_cleans_up_only_its_own_files(spark):
    outer_df = scratch.stage(spark.range(3))
    with scratch.staged_until_done(spark):
        inner_file = Path(urlparse(scratch.stage(spark.range(3)).inputFiles()[0]).path)
        assert inner_file.exists()
    assert not inner_file.parent.exists() and outer_df.count() == 3


def test_release_deletes_only_directly_staged_dataframes(spark, market_dir):
    def get_input_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    def stage_intermediate():
        intermediates.append(scratch.stage(spark.range(3)))
        return intermediates[0]

    intermediates = []
    source_df = spark.read.parquet(f"{market_dir}/raw_listings.parquet")
    result = scratch.stage_and_clean_up(spark, stage_intermediate)
    scratch.release(source_df)
    scratch.release(result.where("id > 0"))
    assert ids(result) == [0, 1, 2] and get_input_dir(source_df).exists()
    scratch.release(result)
    assert (
        not get_input_dir(result).exists()
        and not get_input_dir(intermediates[0]).exists()
    )


def test_cluster_requires_configured_checkpoint_dir():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(SetupError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(session)
    assert Job(session, "data").out_dir is None


def test_incremental_merges_with_compaction_match_single_merge(
    spark, market_dir, tmp_path
):
    tables = made_up.market()
    table = StoredTable(spark, tmp_path)
    store = ListingStore(table, rewrite_after=1)
    store.start_from(make_df(spark, "raw_listings", tables["raw_listings"]))
    for batch_id in range(3):
        updates = make_df(
            spark, "listing_updates", tables["listing_updates"][batch_id::3]
        )
        store.merge(store.winners(updates))
    assert len(table.parts()) == 2
    assert_tables_equal(
        store.live(), run_reference_sql(market_dir, "merge_listing_updates")
    )


def test_merge_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    updates = [
        update(1, 1, 1, price="7"),
        update(2, 2, 1, year="new"),
        update(3, 3, 1, withdrawn=True),
    ]
    data_dir = add_tables(
        tmp_path, raw_listings=map(ad, (1, 2, 3)), listing_updates=updates
    )
    store = ListingStore(StoredTable(spark, tmp_path / "live_listings"))
    store.start_from(make_df(spark, "raw_listings", map(ad, (1, 2, 3))))

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="executor lost"
    ):
        failing_df = spark.sql(
            "SELECT string(raise_error('executor lost')) AS name FROM range(1)"
        )
        patch.setattr(changes, "clean_versions", lambda *_: failing_df)
        merge_listing_updates(spark, data_dir, out_dir=tmp_path)
    assert store.live().count() == 3

    for _ in range(2):
        merged = merge_listing_updates(spark, data_dir, out_dir=tmp_path)
        assert column(merged, "price", by="listing_id") == {1: 7}
        quarantine = read_output_table(spark, tmp_path, "rejected_updates")
        assert column(quarantine, "reason", by="listing_id") == {2: "invalid_year"}
