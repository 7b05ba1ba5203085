"""Test that streaming results are independent of batching and correct after crash recovery."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from forecourt.cli import all_jobs
from forecourt.errors import ModelUnavailableError
from forecourt.sources.tables import CAR_FIELDS
from forecourt.storage import filesystem
from forecourt.storage.store import StoredTable
from forecourt.streaming import listings, monitors, quotes
from forecourt.streaming.runner import StreamJob, first_deliveries
from tests import brute_force, made_up
from tests.helpers import (
    add_tables,
    assert_tables_equal,
    run_reference_sql,
    column,
    records,
    read_output_table,
)
from tests.made_up import JULY, ad, make_request, make_saved_model, update

SOURCE_TABLE_BY_JOB = {
    "score_requests_stream": "valuation_requests",
    "model_rollout_stream": "valuation_requests",
    "request_traffic_stream": "valuation_requests",
    "most_requested_cars_stream": "valuation_requests",
    "ingest_listing_files_stream": "listing_files",
    "drop_audit_stream": "raw_listings",
    "refit_coefficients_stream": "raw_listings",
    "merge_listing_updates_stream": "listing_updates",
    "refresh_encoders_stream": "listing_updates",
    "accuracy_monitor_stream": "listing_updates",
}


def assert_final_result(job_name, result_df, market_dir):
    if job_name == "most_requested_cars_stream":
        deliveries = run_reference_sql(market_dir, "score_requests").to_pandas()
        by_car = deliveries.groupby(["company", "model", "year"])
        assert {tuple(row[:3]): row.deliveries for row in result_df.collect()} == dict(
            by_car.size()
        )
    elif job_name == "refit_coefficients_stream":
        pdf = run_reference_sql(market_dir, "valued_listings").to_pandas()
        pdf = pdf[(pdf.price >= 0) & pdf.fuel_type.isin(["CNG", "Petrol"])]
        matrix = pdf[["year", "kms_driven", "company_encoded", "model_encoded"]]
        indicators = {
            f"fuel_{fuel}": pdf.fuel_type == fuel for fuel in ("CNG", "Petrol")
        }
        matrix = (
            matrix.fillna(pdf.global_mean.iloc[0]).assign(**indicators).astype(float)
        )
        expected = brute_force.fit_least_squares(matrix, np.log1p(pdf.price)).terms()
        assert column(result_df, "coefficient", by="feature") == pytest.approx(expected)
        assert {row.listings for row in result_df.collect()} == {len(pdf)}
    else:
        assert_tables_equal(result_df, run_reference_sql(market_dir, job_name))


def crash_after_next_write(patch):
    """Simulate a crash after the next write succeeds but before the batch is checkpointed."""
    create_file = filesystem.create_file
    call_counter = count()

    def create_then_fail(*args):
        create_file(*args)
        if next(call_counter) == 0:
            raise OSError("power cut")

    patch.setattr(filesystem, "create_file", create_then_fail)


@pytest.mark.parametrize("name", SOURCE_TABLE_BY_JOB)
def test_result_is_independent_of_batching_and_restarts(
    spark, market_dir, tmp_path, monkeypatch, name
):
    job = all_jobs()[name]
    tables = made_up.market()
    source_table = SOURCE_TABLE_BY_JOB[name]
    rows = tables.pop(source_table)
    options = {"out_dir": tmp_path / "out", "files_per_batch": 1}
    data_dir = add_tables(tmp_path / "in", **tables, **{source_table: rows[0::3]})
    job(spark, data_dir, **options)

    for batch_index in (1, 2):
        add_tables(data_dir, **{source_table: rows[batch_index::3]})
    if name == "score_requests_stream":
        # This job uses Spark's built-in sink. Delete the last checkpoint commit to simulate a
        # crash between writing the output and committing the batch.
        job(spark, data_dir, **options)
        for commit_file in (tmp_path / "out/progress/streamed_answers/commits").glob(
            "*2*"
        ):
            commit_file.unlink()
    else:
        with monkeypatch.context() as patch:
            crash_after_next_write(patch)
            with pytest.raises(StreamingQueryException, match="power cut"):
                job(spark, data_dir, **options)

    assert_final_result(name, job(spark, data_dir, **options), market_dir)
    assert_final_result(name, job(spark, data_dir, **options), market_dir)
    if name == "ingest_listing_files_stream":
        ingested_df = read_output_table(spark, tmp_path / "out", "ingested_listings")
        assert_tables_equal(
            ingested_df, run_reference_sql(market_dir, "prepare_listing_files")
        )
        rejected_files = read_output_table(
            spark, tmp_path / "out", "ingest_refusals"
        ).collect()
        assert sorted(row.file_id for row in rejected_files) == [4, 5, 7, 8, 9, 11, 12]


def test_batches_clean_up_files_and_deduplicate_without_python_udfs(spark, tmp_path):
    for request_id in range(4):
        add_tables(tmp_path, valuation_requests=[make_request(request_id)])
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/*"))
    monitors.most_requested_cars_stream(
        spark, str(tmp_path), out_dir=tmp_path, files_per_batch=1
    )
    assert set(checkpoint_dir.glob("*/*")) <= checkpoints_before
    assert (
        len(StoredTable(spark, tmp_path / "requested_cars_summary").superseded()) == 1
    )

    requests_df = StreamJob(spark, str(tmp_path)).stream("valuation_requests")
    plan = (
        first_deliveries(requests_df, "request_id")
        ._jdf.queryExecution()
        .analyzed()
        .toString()
    )
    assert (
        plan.count("Deduplicate") == 2 and "Arrow" not in plan and "Python" not in plan
    )


@pytest.mark.parametrize("name", SOURCE_TABLE_BY_JOB)
def test_stream_starts_with_empty_source_directory(spark, tmp_path, name):
    tables = {"raw_listings": [], **make_saved_model(1)}
    tables.pop(SOURCE_TABLE_BY_JOB[name], None)
    (tmp_path / f"{SOURCE_TABLE_BY_JOB[name]}.parquet").mkdir()
    assert all_jobs()[name](spark, add_tables(tmp_path, **tables)).collect() == []


def test_late_update_does_not_restore_removed_listing(spark, tmp_path):
    newer_updates = [
        update(1, 1, 9, withdrawn=True),
        update(2, 2, 9, price="Call"),
        update(4, 3, 9, price="4"),
    ]
    data_dir = add_tables(
        tmp_path, raw_listings=[ad(1), ad(2)], listing_updates=newer_updates
    )
    listings.merge_listing_updates_stream(spark, data_dir, out_dir=tmp_path)

    add_tables(
        tmp_path, listing_updates=[update(5, 1, 8), update(6, 2, 8), update(3, 3, 9)]
    )
    active_df = listings.merge_listing_updates_stream(spark, data_dir, out_dir=tmp_path)
    assert column(active_df, "price", by="listing_id") == {3: 4}


def test_unobserved_fuel_type_gets_zero_coefficient(spark, tmp_path):
    data_dir = add_tables(
        tmp_path, raw_listings=[ad(1), ad(2, fuel_type="Steam")], **make_saved_model(1)
    )
    terms = column(
        listings.refit_coefficients_stream(spark, data_dir), "coefficient", by="feature"
    )
    assert terms.pop("intercept") == pytest.approx(np.log1p(325_000))
    assert terms == dict.fromkeys(
        make_saved_model(1)["saved_models"][0]["feature_columns"], 0
    )


def test_ingests_csv_files_regardless_of_age(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    options = {"csv_folders": {"listing_files": landing_dir}, "out_dir": tmp_path}
    for file_id in (1, 2):
        (landing_dir / f"{file_id}.csv").write_text(
            made_up.to_csv([ad(), ad(year=None)])
        )
        old_timestamp = time.time() - file_id * 365 * 86_400
        os.utime(landing_dir / f"{file_id}.csv", (old_timestamp, old_timestamp))
        log_df = listings.ingest_listing_files_stream(spark, "unused", **options)
    assert sorted(log_df.collect()) == [
        (1, "accepted", 2, 1, 1),
        (2, "accepted", 2, 1, 1),
    ]

    (landing_dir / "3.csv").touch()
    (landing_dir / "_4.csv").write_text(made_up.to_csv([ad()] * 3))
    for _ in range(2):
        log_df = listings.ingest_listing_files_stream(spark, "unused", **options)
    new_entries = sorted(
        row[1:4] for row in log_df.where("file_id NOT IN (1, 2)").collect()
    )
    assert new_entries == [("accepted", 3, 3), ("missing_columns", None, 0)]


def test_scoring_stream_raises_without_model(spark, tmp_path):
    with pytest.raises(ModelUnavailableError):
        quotes.score_requests_stream(
            spark, add_tables(tmp_path, valuation_requests=[make_request()])
        )


def test_rollout_without_model_versions_returns_error_response(spark, tmp_path):
    tables = {
        "valuation_requests": [make_request(year=1)],
        "saved_models": [],
        "saved_encodings": [],
    }
    responses_df = quotes.model_rollout_stream(spark, add_tables(tmp_path, **tables))
    assert responses_df.collect() == [(1, None, "no_model", None)]


def test_traffic_deduplicates_without_shuffling_car_columns(
    spark, market_dir, monkeypatch
):
    shuffled_dtypes = {}

    def deduplicate_spy(df, key):
        shuffled_dtypes.update(df.dtypes)
        return first_deliveries(df, key)

    monkeypatch.setattr(monitors, "first_deliveries", deduplicate_spy)
    hourly_df = monitors.request_traffic_stream(spark, market_dir)
    assert "request_id" in shuffled_dtypes and not shuffled_dtypes.keys() & CAR_FIELDS
    assert "string" not in shuffled_dtypes.values()
    assert_tables_equal(
        hourly_df, run_reference_sql(market_dir, "request_traffic_stream")
    )


def test_traffic_handles_nulls_duplicates_and_hour_boundaries(
    spark, tmp_path, at_any_size
):
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    hour = timedelta(hours=1)
    requests = [
        *[make_request(1, requested_at=JULY)] * 3,
        make_request(2, requested_at=JULY + hour - timedelta.resolution, company=None),
        *[
            make_request(
                None, requested_at=JULY + hour, company="Volvo", model="Unheard"
            )
        ]
        * 2,
        make_request(3, requested_at=epoch - timedelta.resolution, fuel_type=None),
        make_request(4, requested_at=None),
    ]
    add_tables(tmp_path, valuation_requests=requests, **make_saved_model(1))
    data_dir = add_tables(tmp_path, valuation_requests=requests)
    actual = records(
        monitors.request_traffic_stream(spark, data_dir).orderBy("hour_start")
    )
    assert [row.pop("mean_price") is None for row in actual] == [True, False, False]
    assert [tuple(row.values()) for row in actual] == [
        (epoch - hour, 1, 1, 0, 0),
        (JULY, 2, 1, 0, 0),
        (JULY + hour, 1, 0, 1, 1),
    ]


def test_stream_preserves_session_config(spark, market_dir):
    conf_before = spark.conf.getAll
    monitors.request_traffic_stream(spark, market_dir)
    assert spark.conf.getAll == conf_before


def test_running_stream_picks_up_new_model_version(spark, tmp_path):
    data_dir = add_tables(
        tmp_path / "in", valuation_requests=[make_request(1)], **make_saved_model(1)
    )
    output_table = StoredTable(spark, tmp_path / "rollout_answers")

    def wait_for_batches(num_batches):
        deadline = time.monotonic() + 90
        while len(output_table.parts()) < num_batches and not future.done():
            assert time.monotonic() < deadline
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        options = {"out_dir": tmp_path, "poll_every": "200 milliseconds"}
        future = pool.submit(quotes.model_rollout_stream, spark, data_dir, **options)
        try:
            wait_for_batches(1)
            add_tables(data_dir, **make_saved_model(2, day=5))
            staging_dir = add_tables(
                tmp_path / "later",
                valuation_requests=[make_request(1), make_request(2)],
            )
            (staged_file,) = Path(staging_dir).glob("*/*.parquet")
            os.link(
                staged_file, Path(data_dir, staged_file.parent.name, staged_file.name)
            )
            wait_for_batches(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    versions = future.result().select("request_id", "model_version").collect()
    assert sorted(versions) == [(1, 1), (2, 2)]
