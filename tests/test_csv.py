"""Tests for CSV ingestion, using synthetic malformed files."""

import csv
import io
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from forecourt import Settings
from forecourt.errors import MissingColumnsError
from forecourt.operators.identity import with_listing_ids
from forecourt.plans import exports
from forecourt.plans.training import train_price_model
from forecourt.sources import csv_files, csv_table
from forecourt.sources.tables import AD_FIELDS
from tests import made_up
from tests.helpers import (
    assert_tables_equal,
    run_reference_sql,
    column,
    make_df,
    physical_plan,
    records,
    reports,
    read_output_table,
)
from tests.made_up import ad, to_csv


def parse(spark, texts, headers):
    files = [
        {"file_id": file_id, "csv_text": text} for file_id, text in enumerate(texts)
    ]
    return csv_files.split_records(make_df(spark, "listing_files", files), headers)


def parse_with_stdlib(text):
    """Return the data rows, or None if a quote is unclosed or a row has more fields than the header."""
    header, *rows = filter(None, csv.reader(io.StringIO(text + "\nend", newline="")))
    if rows.pop() != ["end"] or any(len(row) > len(header) for row in rows):
        return None
    return [
        tuple(field or None for field in row + [""] * (len(header) - len(row)))
        for row in rows
    ]


def test_parser_matches_stdlib_on_random_files(spark):
    rng = random.Random(0)
    tokens = ['"', '""', ",", ",", "\n", "\r\n", "x", "y z", "\\", " ", "🚗", '"p,\nq"']
    texts = [
        "a,b,c\n" + "".join(rng.choices(tokens, k=rng.randint(0, 14)))
        for _ in range(3000)
    ]
    actual = {}
    for row in (
        parse(spark, texts, ["a", "b", "c"]).orderBy("file_id", "record_no").collect()
    ):
        actual.setdefault(row.file_id, None if row.problem else [])
        if row.record_no:
            actual[row.file_id].append((row.a, row.b, row.c))
    assert actual == {
        file_id: parse_with_stdlib(text) for file_id, text in enumerate(texts)
    }


def test_null_markers_must_match_entire_field(spark):
    values = [*csv_files.MISSING_VALUES, " NA", "NA ", "none", "Null"]
    text = "a,b\n" + "".join(f'{value},"{value}"\n' for value in values)
    rows = (
        parse(spark, [text], ["a", "b"]).orderBy("record_no").select("a", "b").collect()
    )
    assert rows == [(None, None)] * len(csv_files.MISSING_VALUES) + [
        (v, v) for v in values[-4:]
    ]


def test_long_files_and_fields_are_not_truncated(spark):
    field = 'say "hi",\r\n' * 50_000
    text = 'a,b\n"' + field.replace('"', '""') + '",end\n' + "1,2\n" * 100_000
    parsed_df = parse(spark, [text, text + '"'], ["a", "b"])
    assert dict(parsed_df.groupBy("problem").count().collect()) == {
        None: 100_001,
        "malformed": 1,
    }
    assert parsed_df.where("record_no = 1").first().a == field


def test_large_feed_avoids_shuffle_and_python_udfs(spark):
    files = spark.range(0, 10**6, 1, 10**4).selectExpr(
        "id AS file_id", "string(id) AS csv_text"
    )
    plan = physical_plan(csv_files.split_records(files, ["a"]))
    assert "Exchange" not in plan and "Python" not in plan


def test_large_file_records_are_balanced_across_partitions(spark):
    parsed_df = parse(spark, ["a\n" + "0123456789\n" * 100_000, "a\n1"], ["a"])
    partition_sizes = dict(
        parsed_df.groupBy(spark_partition_id()).count().collect()
    ).values()
    assert sum(partition_sizes) == 100_001
    assert (
        max(partition_sizes)
        < 1.5 * sum(partition_sizes) / spark.sparkContext.defaultParallelism
    )


def test_invalid_files_are_rejected_entirely_and_quarantined(
    spark, market_dir, tmp_path
):
    listings = exports.prepare_listing_files(spark, market_dir, out_dir=tmp_path)
    rejected_df = read_output_table(spark, tmp_path, "refused_files")
    assert column(rejected_df, "verdict", by="file_id") == {
        4: "bad_price",
        5: "bad_price",
        7: "malformed",
        8: "malformed",
        **dict.fromkeys([9, 11, 12], "missing_columns"),
    }
    assert (
        column(rejected_df, "csv_text", by="file_id")[9]
        == "name,company,price\nA B,A,7\n"
    )
    assert {row.file_id for row in listings.collect()} == {1, 2, 3, 6}
    (report,) = reports(tmp_path, "file_cleaning")
    assert (report["files_refused"], report["loaded_rows"]) == (7, listings.count())


def test_directory_source_matches_table_source(spark, market_dir, tmp_path):
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    for file in made_up.market()["listing_files"]:
        (exports_dir / f"{file['file_id']}.csv").write_bytes(
            (file["csv_text"] or "").encode()
        )
    (exports_dir / "broken export.csv").write_text('"')
    (exports_dir / "_hidden.csv").write_text(to_csv([ad()]))
    (exports_dir / ".empty.CSV").touch()
    (exports_dir / "notes.txt").write_text(to_csv([ad()]))

    options = {"csv_folders": {"listing_files": exports_dir}, "out_dir": tmp_path}
    directory_df = exports.read_listing_files(spark, "unused", **options)
    table_df = exports.read_listing_files(spark, market_dir)
    (hidden_file_row,) = set(directory_df.collect()) ^ set(table_df.collect())
    assert hidden_file_row.name == ad()["name"]
    unreadable_df = read_output_table(spark, tmp_path, "unreadable_listing_files")
    problems = column(unreadable_df, "problem", by="file_name")
    assert (
        problems["broken export.csv"] == "malformed"
        and problems["9.csv"] == "missing_columns"
    )
    assert problems[".empty.CSV"] == problems["11.csv"] == "missing_columns"
    assert reports(tmp_path, "unreadable_listing_files") == [{"files": len(problems)}]

    validation_df = exports.check_listing_files(spark, "unused", **options)
    expected = run_reference_sql(market_dir, "check_listing_files")
    assert validation_df.count() == len(expected) + 3
    assert_tables_equal(validation_df.where("file_id BETWEEN 1 AND 99"), expected)


def test_unreadable_vendor_files_are_quarantined(spark, market_dir, tmp_path):
    exports.read_trusted_files(spark, market_dir, out_dir=tmp_path)
    unreadable_df = read_output_table(spark, tmp_path, "unreadable_trusted_files")
    missing_columns = column(unreadable_df, "missing_columns", by="file_id")
    assert missing_columns == {3: ["Price"], 4: sorted(csv_files.TRUSTED_HEADERS)}


def test_csv_table_columns_are_resolved_by_header_name(spark, tmp_path):
    path = tmp_path / "ads.csv"
    header = "Price,note,name,company,year,kms_driven,fuel_type"
    path.write_text(
        f'{header}\n"3,25,000",,"Orvel ""Larch""\nGX",NA,02015, 5 kms,a\\b\n'
    )
    (row,) = records(csv_table.read_listings(spark, str(path), multi_line=True))
    expected = ['Orvel "Larch"\nGX', None, "02015", "3,25,000", " 5 kms", "a\\b"]
    assert [row[field] for field in AD_FIELDS] == expected


@pytest.mark.parametrize("index_header", ["", "Unnamed: 0"])
def test_vendor_index_column_is_dropped(spark, tmp_path, index_header):
    path = tmp_path / "vendor.csv"
    path.write_text(
        f"{index_header},company,year,Price,kms_driven\n0,Orvel,2015,-7,far\n"
    )
    rows = records(csv_table.read_trusted_listings(spark, str(path)))
    assert rows == [{"company": "Orvel", "year": 2015, "price": -7, "kms_driven": None}]
    with pytest.raises(MissingColumnsError, match="name, fuel_type"):
        csv_table.read_listings(spark, str(path))


@pytest.mark.parametrize("multi_line", [False, True])
def test_files_with_different_column_orders_are_rejected(spark, tmp_path, multi_line):
    (tmp_path / "a.csv").write_text(
        ",company,year,Price,kms_driven\n0,A,2014,800000,5\n"
    )
    (tmp_path / "b.csv").write_text(
        '"",company,year,Price,kms_driven\n0,A,2014,800000,5\n'
    )
    trusted_df = csv_table.read_trusted_listings(
        spark, str(tmp_path), multi_line=multi_line
    )
    assert trusted_df.collect() == [("A", 2014, 800_000, 5)] * 2

    (tmp_path / "c.csv").write_text(
        ",company,Price,year,kms_driven\n0,A,800000,2014,5\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        csv_table.read_trusted_listings(
            spark, str(tmp_path), multi_line=multi_line
        ).collect()


@pytest.mark.parametrize(
    ("record", "multi_line", "message"),
    [
        ("A B,A,2015,3,15,000,40000 kms,Petrol", False, "more fields than the header"),
        ("A B,A,2015,3,15,000,40000 kms,Petrol", True, "more fields than the header"),
        ("A B,A,2015,3,15,,Petrol", True, "more fields than the header"),
        ('"A\nB",A,2015,3,15,Petrol', False, "set multi_line_csv"),
        ('A B,A,2015,3,15,"Pet\nrol"', False, "set multi_line_csv"),
    ],
)
def test_misaligned_record_raises_instead_of_shifting_columns(
    spark, tmp_path, record, multi_line, message
):
    path = tmp_path / "ads.csv"
    valid_csv = ",".join(csv_files.LISTING_HEADERS) + '\nshort,A\n16" rims,A,1,2,3,\n'
    path.write_text(valid_csv)
    assert csv_table.read_listings(spark, str(path), multi_line=multi_line).count() == 2
    path.write_text(f"{valid_csv}{record}\n")
    with pytest.raises(Exception, match=message):
        csv_table.read_listings(spark, str(path), multi_line=multi_line).select(
            "year"
        ).collect()


def test_listing_ids_are_unique_and_independent_of_partitioning(spark, at_any_size):
    df = spark.range(25_000).selectExpr(
        "if(id < 22000, null, id % 700) AS `a.b`", "'x' AS first"
    )
    with_ids_df = with_listing_ids(df).orderBy("listing_id")
    assert len({row.listing_id for row in with_ids_df.collect()} - {None}) == 25_000
    assert "Sort " not in physical_plan(with_listing_ids(df))
    assert_tables_equal(with_ids_df.drop("listing_id"), df.toArrow())
    assert_tables_equal(with_listing_ids(df.repartition(3)), with_ids_df.toArrow())


def test_trains_model_from_raw_and_trusted_csv_tables(spark, tmp_path):
    listings = made_up.ads(200)
    (tmp_path / "raw_listings.csv").write_text(to_csv(listings), "utf-8")
    (tmp_path / "trusted_listings.csv").write_text(
        ",company,year,Price,kms_driven\n0,A,1,2,3\n"
    )
    options = {"out_dir": tmp_path, "settings": Settings(multi_line_csv=True)}
    coefficients = column(
        train_price_model(spark, str(tmp_path), **options), "coefficient", by="feature"
    )
    assert coefficients["year"] > 0
    assert reports(tmp_path, "cleaning")[0]["rows_in"] == len(listings)
    assert reports(tmp_path, "reconciliation")[0]["only_trusted"] == 1
