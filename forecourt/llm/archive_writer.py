"""Write pages as ZIP-packaged web archives (WACZ): WARC records, a CDXJ index and metadata.

Each task streams its packages to the shared folder under names unique to the task attempt. Only
packages listed in the manifest are valid, and Spark commits the manifest once per task, so an
orphaned package from a lost executor is never read.
"""

import hashlib
import json
import posixpath
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, sha1, unhex, when
from pyspark.sql.pandas.types import from_arrow_schema

from forecourt.llm.batches import to_valid_utf8
from forecourt.llm.warc import IDENTICAL_PAYLOAD, format_digest, encode
from forecourt.operators.lookup import Lookup
from forecourt.storage import filesystem
from forecourt.storage.store import StoredTable

_MANIFEST_SCHEMA = pa.schema({"archive": pa.string(), "records": pa.int64()})
_WARC_NAME = "data.warc.gz"
_INVALID_FIELD_CHARS = re.compile(r"[\x00-\x20\x7f]")
_URL_PATTERN = re.compile(
    r"[a-z][a-z0-9+.-]*://(?:www\d*\.)?([^/?#:]*)(:\d*)?/?([^#]*)"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 1000,
    package_bytes: int = 128 * 2**20,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a WARC record for each (`page_id`, `url`, `html`) row and return the new manifest.

    The manifest lists each `archive` and its number of `records`. It is stored as the table
    `<folder>/manifest` and atomically replaces the manifest of any previous run. A package is
    closed once its records and index reach `package_bytes`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    ID is written as a response record and the others as revisit records that refer to it. Rows tied
    for that ID and rows with a null ID are all written as responses. Null HTML becomes an empty
    payload. A null or empty URL becomes `urn:page:<id>`, and spaces and control characters in URLs
    are percent-encoded. Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    payload = coalesce(col("html").cast("binary"), lit(b""))
    payloads_df = pages.select(
        col("page_id").cast("bigint"),
        to_valid_utf8("url"),
        payload.alias("payload"),
        unhex(sha1(payload)).alias("digest"),
    )
    by_digest = payloads_df.where(length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    id_ranges = by_digest.agg(
        F.max("page_id").alias("original"), F.min("page_id").alias("lowest")
    )
    originals = Lookup.of(id_ranges.where("lowest < original").drop("lowest"))
    refers_to = when(col("page_id") < col("original"), col("original"))

    write_partition = partial(
        _write_packages,
        folder=filesystem.to_absolute_uri(spark, folder),
        package_bytes=package_bytes,
        captured_at=(captured_at or datetime.now(UTC)).astimezone(UTC),
    )
    records_df = originals.join_to(payloads_df, ["digest"]).withColumn(
        "original", refers_to
    )
    manifest = records_df.mapInArrow(
        write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
    )
    return StoredTable(spark, filesystem.join(folder, "manifest")).replace(manifest)


def _write_packages(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    package_bytes: int,
    captured_at: datetime,
) -> Iterator[pa.RecordBatch]:
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    pages = (page for batch in batches for page in batch.to_pylist())
    for first_page in pages:
        archive_uri = posixpath.join(folder, f"{uuid.uuid4().hex}.wacz")
        fs, path = FileSystem.from_uri(archive_uri)
        fs.create_dir(posixpath.dirname(path))
        with fs.open_output_stream(path, buffer_size=2**20) as file:
            num_records = _write_package(
                file, chain([first_page], pages), date, package_bytes
            )
        yield pa.record_batch([[archive_uri], [num_records]], schema=_MANIFEST_SCHEMA)


def _write_package(
    file: pa.NativeFile, pages: Iterator[dict], date: str, max_bytes: int
) -> int:
    """Write one package, consuming `pages` until it is full, and return the record count."""
    index: list[bytes] = []
    with zipfile.ZipFile(file, "w") as package:
        resources = [
            _add_zip_member(
                package,
                f"archive/{_WARC_NAME}",
                _encode_records(pages, date, index, max_bytes),
            ),
            _add_zip_member(package, "indexes/index.cdxj", sorted(index)),
        ]
        metadata = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps({**metadata, "created": date}))
    return len(index)


def _encode_records(
    pages: Iterator[dict], date: str, index: list[bytes], max_bytes: int
) -> Iterator[bytes]:
    """Yield WARC records until the package is full, appending a CDXJ entry to `index` for each."""
    timestamp = re.sub(r"\D", "", date)
    offset = 0
    index_bytes = 0
    for page in pages:
        url = _INVALID_FIELD_CHARS.sub(lambda match: quote(match[0]), page["url"] or "")
        url = url or f"urn:page:{page['page_id']}"
        digest = format_digest(page["digest"])
        is_revisit = page["original"] is not None
        warc_headers = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": _record_id(page["page_id"], digest),
            "WARC-Date": date,
            "WARC-Target-URI": url,
            "WARC-Payload-Digest": digest,
            "Page-ID": page["page_id"],
        }
        if is_revisit:
            warc_headers["WARC-Profile"] = IDENTICAL_PAYLOAD
            warc_headers["WARC-Refers-To"] = _record_id(page["original"], digest)
            warc_headers["Refers-To-Page-ID"] = page["original"]
        http_headers = {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": len(page["payload"]),
        }
        record = encode(
            warc_headers, http_headers, b"" if is_revisit else page["payload"]
        )

        entry = {
            "url": url,
            "mime": "warc/revisit" if is_revisit else "text/html",
            "status": 200,
            "digest": digest,
            "filename": _WARC_NAME,
            "offset": offset,
            "length": len(record),
        }
        index.append(f"{_surt_key(url)} {timestamp} {json.dumps(entry)}\n".encode())
        offset = offset + len(record)
        index_bytes = index_bytes + len(index[-1])
        yield record
        if offset + index_bytes >= max_bytes:
            return


def _add_zip_member(
    package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]
) -> dict:
    """Write a ZIP member, uncompressed to allow random access, and return its resource metadata."""
    digest, size = hashlib.sha256(), 0
    with package.open(path, "w", force_zip64=True) as member:
        for chunk in chunks:
            size += member.write(chunk)
            digest.update(chunk)
    checksum = f"sha256:{digest.hexdigest()}"
    return {
        "name": posixpath.basename(path),
        "path": path,
        "hash": checksum,
        "bytes": size,
    }


def _record_id(page_id: int | None, digest: str) -> str:
    """Return a deterministic ID, so a revisit can refer to a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:page:{page_id}:{digest}').urn}>"


def _surt_key(url: str) -> str:
    """Return the URL in SURT form (host reversed), used as the index sort key."""
    match = _URL_PATTERN.match(url.lower())
    if not match:
        return url.lower()
    host, port, path_and_query = match.groups("")
    return f"{','.join(reversed(host.split('.')))}{port})/{path_and_query}"
