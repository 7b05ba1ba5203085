"""Tests for feed consolidation and per-feed column mappings."""

import pyarrow.parquet as pq
import pytest

from forecourt.errors import MissingColumnsError
from forecourt.plans import preparation
from forecourt.plans.feeds import Feed, consolidate_listing_feeds
from forecourt.streaming import monitors
from tests.helpers import (
    add_tables,
    to_arrow,
    assert_tables_equal,
    run_reference_sql,
    column,
    reports,
    read_output_table,
)
from tests.made_up import ad

CLEAN_ROW = ("Orvel Larch GX", "Orvel", 2015, 325_000, 28_000, "Petrol", "Larch")


def write_with_renamed_columns(path, renames: dict) -> None:
    pq.write_table(to_arrow("raw_listings", [ad(7)]).rename_columns(renames), path)


def test_default_feeds_match_their_standalone_jobs(spark, market_dir, tmp_path):
    consolidated_df = consolidate_listing_feeds(spark, market_dir, out_dir=tmp_path)
    scraped = run_reference_sql(market_dir, "prepare_listings").drop_columns(
        "posted_at"
    )
    actual = consolidated_df.where("feed = 'scraped' AND record_no IS NULL").drop(
        "feed", "record_no"
    )
    assert_tables_equal(actual.toDF(*scraped.column_names), scraped)
    exported = run_reference_sql(market_dir, "prepare_listing_files")
    actual = consolidated_df.where("feed = 'exports'").drop("feed")
    assert_tables_equal(actual.toDF(*exported.column_names), exported)

    assert read_output_table(spark, tmp_path, "consolidated_listings").count() == len(
        scraped
    ) + len(exported)
    by_feed = {report["feed"]: report for report in reports(tmp_path, "feed_cleaning")}
    assert (
        by_feed["scraped"]["rows_out"] == len(scraped)
        and by_feed["scraped"]["invalid_year"] > 0
    )
    assert by_feed["exports"]["loaded_rows"] == len(exported)


def test_column_map_uses_first_case_sensitive_match(spark, tmp_path):
    renames = {"listing_id": "no", "year": "price", "price": "year"}
    write_with_renamed_columns(tmp_path / "dealer.parquet", renames)
    header = "name,company,year,kms_driven,fuel_type"
    values = "Orvel Larch GX,Orvel,2015,28000,Petrol"
    csv_texts = [
        f"{header},{price_cols}\n{values},325000,1"
        for price_cols in ("b,c", "a,b", "A,price")
    ]
    csv_texts.append(f"{header},b,a\n{values},1,325000")
    files = [
        {"file_id": file_id, "csv_text": text} for file_id, text in enumerate(csv_texts)
    ]
    feeds = [
        Feed("files", "listing_files", column_map={"price": ["a", "b"]}),
        Feed("dealer", "dealer", "no", {"year": ["Year", "price"], "price": ["year"]}),
    ]
    data_dir = add_tables(tmp_path, listing_files=files)
    rows = consolidate_listing_feeds(spark, data_dir, feeds, out_dir=tmp_path).collect()
    sources = [("dealer", 7, None), ("files", 0, 1), ("files", 1, 1), ("files", 3, 1)]
    assert sorted(rows) == [source + CLEAN_ROW for source in sources]
    rejected_df = read_output_table(spark, tmp_path, "refused_files")
    assert column(rejected_df, "missing_columns", by="file_id") == {2: ["a or b"]}


def test_table_with_missing_columns_fails_the_job(spark, tmp_path):
    write_with_renamed_columns(
        tmp_path / "raw_listings.parquet", {"year": "Year", "price": "asked"}
    )
    with pytest.raises(MissingColumnsError, match="year, price"):
        consolidate_listing_feeds(spark, str(tmp_path), out_dir=tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_batch_and_streaming_jobs_accept_column_maps(spark, tmp_path):
    write_with_renamed_columns(
        tmp_path / "raw_listings.parquet", {"name": "ad.title", "price": "asked"}
    )
    options = {
        "column_maps": {"raw_listings": {"name": ["ad.title"], "price": ["asked"]}}
    }
    assert preparation.prepare_listings(spark, str(tmp_path), **options).first()[
        :8
    ] == (7, *CLEAN_ROW)
    assert (
        monitors.drop_audit_stream(spark, str(tmp_path), **options).first().outcome
        == "kept"
    )
