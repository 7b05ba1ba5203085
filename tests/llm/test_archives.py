"""Round-trip tests for ZIP-packaged web archives (WACZ). All pages are synthetic."""

import gzip
import hashlib
import io
import json
import zipfile
from pathlib import Path

import pyarrow as pa
import pytest

from forecourt.llm import jobs, warc
from forecourt.llm.archive_reader import (
    list_archives,
    read_index,
    read_records,
    restore_payloads,
)
from forecourt.llm.archive_writer import write_archives
from forecourt.llm.zip_directory import read_directory
from tests.helpers import assert_tables_equal, records, read_output_table
from tests.llm import made_up

RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\nPK\x05\x06"
PAGES = [
    *((page_id, f"http://a.example/{page_id}", "é" * 500) for page_id in (3, 9, -4)),
    *((page_id, "http://a.example/same", "x" * 999) for page_id in (10, 11)),
    *[(12, "http://a.example/twice", "y" * 1000)] * 2,
    (None, "http://a.example/no id\r\nPage-ID: 1", "y" * 1000),
    (13, None, RECORD_LIKE_PAYLOAD),
    (14, "", made_up.generate_text("long", 400_000)),
    *(
        (20 + i, f"http://b.example/ü{i}", text)
        for i, text in enumerate(made_up.EDGE_CASE_TEXTS)
    ),
]


def make_zip(members: dict[str, bytes], deflated=(), comment=b"") -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = comment
        for name, data in members.items():
            archive.writestr(
                name, data, zipfile.ZIP_DEFLATED if name in deflated else None
            )
    return buffer.getvalue()


def make_index_line(filename: str, offset: int, length: int) -> bytes:
    fields = {
        "url": "http://x/",
        "filename": filename,
        "offset": str(offset),
        "length": length,
    }
    return f"x)/ 20260101000000 {json.dumps(fields)}\n".encode()


@pytest.mark.parametrize("zip64", [False, True])
def test_read_directory_locates_all_members(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    members = {
        "empty": b"",
        "é/stored": b"0123456789" * 300_000,
        "deflated": b"abc" * 1_000_000,
    }
    data = make_zip(members, deflated=["deflated"], comment=b"PK\x05\x06" + b"." * 40)
    assert (b"PK\x06\x06" in data) == zip64
    file = pa.BufferReader(data)
    assert {
        member.name: b"".join(member.chunks(file)) for member in read_directory(file)
    } == members


def test_reads_member_at_offset_beyond_4_gib(tmp_path):
    with open(tmp_path / "sparse.zip", "wb") as file:
        file.seek(5 * 2**30)
        with zipfile.ZipFile(file, "w") as archive:
            archive.writestr("far", b"away")
    with pa.OSFile(str(tmp_path / "sparse.zip")) as file:
        (member,) = read_directory(file)
        assert member.header_offset == 5 * 2**30 and list(member.chunks(file)) == [
            b"away"
        ]


def test_payloads_round_trip_across_multiple_archives(spark, tmp_path):
    pages_df = made_up.with_extra_columns(
        made_up.table(spark, "pages", PAGES), "digest", "payload"
    )
    manifest_df = write_archives(
        pages_df.coalesce(1), str(tmp_path / "with space"), package_bytes=2000
    )
    assert manifest_df.count() > 3
    rows = records(
        restore_payloads(read_records(read_index(manifest_df), stretch_bytes=500))
    )
    assert len(rows) == len(PAGES) and not any(row["error"] for row in rows)

    page_id_by_record = {
        None: None,
        **{row["record_id"]: row["page_id"] for row in rows},
    }
    assert all(
        page_id_by_record[row["refers_to_record"]] == row["refers_to"] for row in rows
    )
    restored = {(row["page_id"], row["payload"]) for row in rows}
    assert restored == {(page_id, (html or "").encode()) for page_id, _, html in PAGES}
    assert {row["page_id"]: row["refers_to"] for row in rows if row["refers_to"]} == {
        3: 9,
        -4: 9,
    }
    urls = {row["page_id"]: row["url"] for row in rows}
    assert (urls[13], urls[20]) == ("urn:page:13", "http://b.example/ü0")
    assert urls[None] == "http://a.example/no%20id%0D%0APage-ID:%201"


def test_archives_are_readable_by_standard_tools(spark, tmp_path):
    write_archives(made_up.table(spark, "pages", PAGES[:3]).coalesce(1), str(tmp_path))
    with zipfile.ZipFile(next(tmp_path.glob("*.wacz"))) as archive:
        assert archive.testzip() is None
        for resource in json.loads(archive.read("datapackage.json"))["resources"]:
            digest = hashlib.sha256(archive.read(resource["path"])).hexdigest()
            assert resource["hash"] == f"sha256:{digest}"
        assert (
            gzip.decompress(archive.read("archive/data.warc.gz")).count(b"WARC/1.1\r\n")
            == 3
        )
        keys = [
            line.split()[0] for line in archive.read("indexes/index.cdxj").splitlines()
        ]
        assert keys == [b"example,a)/-4", b"example,a)/3", b"example,a)/9"]


def test_manifest_lists_only_latest_write_and_index_is_filterable(spark, tmp_path):
    for pages in (PAGES[3:5], PAGES[:3]):
        write_archives(made_up.table(spark, "pages", pages), str(tmp_path))
    index_df = read_index(read_output_table(spark, tmp_path, "manifest"))
    assert (
        index_df.count() == 3
        and read_index(list_archives(spark, str(tmp_path))).count() == 5
    )
    (row,) = read_records(
        index_df.where("url = 'http://a.example/3'"), payloads=False
    ).collect()
    assert (row.page_id, row.payload_bytes, row.payload) == (3, 1000, None)


def test_reads_third_party_archives_and_reports_corruption(spark, tmp_path):
    # Every record except the first is deliberately corrupted.
    valid_record = (
        b"WARC/1.0\r\nwarc-type:\r\n resource\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    )
    bad_digest_record = warc.encode(
        {"WARC-Payload-Digest": "sha1:" + "0" * 40}, {}, b"payload"
    )
    lines = [
        b"!meta 0 {}\n",
        make_index_line("a.warc", 0, len(valid_record)),
        make_index_line("a.warc", 1, 20),
        make_index_line("a.warc", 0, 999),
        make_index_line("b.warc.gz", 0, len(bad_digest_record)),
        make_index_line("b.warc.gz", 0, len(bad_digest_record) - 5),
        make_index_line("packed.warc", 0, 5),
        b"not an index line",
    ]
    members = {
        "archive/a.warc": valid_record,
        "archive/b.warc.gz": bad_digest_record,
        "packed.warc": valid_record,
    }
    index = {"indexes/index.cdx.gz": b"".join(map(gzip.compress, lines))}
    archives = {
        "mixed": make_zip(members | index, deflated=["packed.warc", *index]),
        "unindexed": make_zip(members),
        "cut": make_zip(members | index)[:-30],
    }
    for name, data in archives.items():
        (tmp_path / f"{name}.wacz").write_bytes(data)

    rows = records(read_records(read_index(list_archives(spark, str(tmp_path)))))
    (valid_row,) = [row for row in rows if not row["error"]]
    assert (valid_row["record_type"], valid_row["payload"], valid_row["page_id"]) == (
        "resource",
        b"hi",
        None,
    )
    corrupt_archives = sorted(Path(row["archive"]).stem for row in rows if row["error"])
    assert corrupt_archives == ["cut", *["mixed"] * 6, "unindexed"]


@pytest.mark.parametrize("pages", [PAGES, []], ids=["odd", "empty"])
def test_job_matches_reference_sql(spark, tmp_path, pages, at_any_size):
    data_dir = made_up.write_data_folder(tmp_path, pages=pages)
    expected = made_up.run_reference_sql(data_dir, "pages", "archived_records")
    assert_tables_equal(jobs.archive_pages(spark, data_dir), expected)
