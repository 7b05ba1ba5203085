"""Tests for reading and publishing the form's catalog. The malformed versions are synthetic."""

import json
from pathlib import Path

from forecourt.plans import catalog
from forecourt.sources import catalog_json
from tests.helpers import add_tables, column, make_df, reports, read_output_table
from tests.made_up import ad, make_request

MALFORMED_CATALOGS = [
    None,
    "",
    "[]",
    "null",
    '{"A": ["x"]',
    '{"A": ["x"]} {}',
    '{"A": ["x",]}',
    '{"A": "x"}',
    '{"A": null}',
    '{"A": [null]}',
    '{"A": [1]}',
    '{"A": [["x"]]}',
    "{'A': ['x']}",
    '{"A": ["\\q"]}',
    '{"A": ["line\nbreak"]}',
]


def make_catalog_versions(texts):
    return [
        {"catalog_version": version, "json_text": text}
        for version, text in enumerate(texts)
    ]


def test_reads_only_json_objects_of_string_arrays(spark, tmp_path):
    valid_catalogs = [
        '\n{ "b" : [ "y", "x", "y" ],"\\u00c9\\"":[ ], "A": ["old"], "A": ["new"] }\t'
    ]
    data_dir = add_tables(
        tmp_path,
        catalog_files=make_catalog_versions(valid_catalogs + MALFORMED_CATALOGS),
    )
    assert sorted(
        catalog.read_catalog(spark, data_dir, out_dir=tmp_path).collect()
    ) == [
        (0, "A", 1, ["new"], True),
        (0, "b", 2, ["y", "x", "y"], True),
        (0, 'É"', 3, [], True),
    ]
    assert read_output_table(
        spark, tmp_path, "unreadable_catalog_files"
    ).count() == len(MALFORMED_CATALOGS)


def test_empty_catalog_can_be_current_version(spark):
    files_df = make_df(
        spark, "catalog_files", make_catalog_versions(['{"A": ["x"]}', "{}"])
    )
    assert catalog_json.current_catalog(files_df).count() == 0


def test_no_models_offered_without_valid_catalog_version(spark, tmp_path):
    tables = {"valuation_requests": [make_request()], "raw_listings": [ad()]}
    data_dir = add_tables(
        tmp_path, catalog_files=make_catalog_versions(MALFORMED_CATALOGS), **tables
    )
    expected_models_row = (1, "Orvel", "Larch", [], False)
    assert catalog.models_for_company(spark, data_dir).collect() == [
        expected_models_row
    ]
    expected_gap_row = ("Orvel", "Larch", "not_offered", 1, False)
    assert catalog.catalog_gaps(spark, data_dir).collect() == [expected_gap_row]


def test_published_catalog_round_trips(spark, market_dir, tmp_path, at_any_size):
    published_df = catalog.publish_catalog(spark, market_dir, out_dir=tmp_path).orderBy(
        "position"
    )
    expected = column(published_df, "models", by="company")
    path = reports(tmp_path, "catalog")[-1]["file"]
    assert list(json.loads(Path(path).read_bytes()).items()) == list(expected.items())
    reloaded_df = catalog.read_catalog(spark, str(Path(path).parent))
    assert column(reloaded_df, "models", by="company") == expected


def test_publishes_empty_object_when_no_listings_exist(spark, tmp_path):
    catalog.publish_catalog(
        spark, add_tables(tmp_path, raw_listings=[]), out_dir=tmp_path
    )
    assert json.loads(Path(reports(tmp_path, "catalog")[-1]["file"]).read_bytes()) == {}
