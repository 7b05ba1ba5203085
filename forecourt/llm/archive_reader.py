"""Read ZIP-packaged web archives (WACZ) in place, without extracting them.

The first step reads only each archive's ZIP directory and CDXJ indexes, and returns a filterable
DataFrame of record byte ranges. The second step groups the ranges into splits of a few megabytes,
so that even a single large archive is read in parallel by many tasks.

Corrupt data is reported in the `error` column and affects only the records involved. Filesystem
errors are raised instead, so that Spark retries the task.
"""

import json
import posixpath
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, floor, when
from pyspark.sql.pandas.types import from_arrow_schema

from forecourt.llm.arrays import run_bounds, slice_by_size
from forecourt.llm.batches import map_groups
from forecourt.llm.warc import GZIP_WBITS, decode, parse_int64
from forecourt.llm.zip_directory import (
    STORED,
    Member,
    decompress_chunks,
    read_directory,
)
from forecourt.operators.lookup import Lookup
from forecourt.storage.scratch import stage

_CORRUPT_DATA_ERRORS = (ValueError, zlib.error)
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_INDEX_BATCH_SIZE = 4096
# Maximum gap and combined size for coalescing nearby records into a single range request.
_GAP_BYTES, _REQUEST_BYTES = 2**16, 2**21

_INDEX_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "url": pa.string(),
        "timestamp": pa.string(),
        "mime": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "error": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "archive": pa.string(),
        "error": pa.string(),
    }
)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list `*.wacz` paths in an `archive` column, for collections with no manifest."""
    df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.wacz", recursiveFileLookup=True
    )
    return df.select(col("_metadata.file_path").alias("archive"))


def read_index(archives_df: DataFrame) -> DataFrame:
    """Read each record's `url`, `timestamp`, `mime` and byte range from the `archive` URIs.

    `offset` is relative to the start of the archive. An unreadable archive or index line produces
    a row with `error` set. Null URIs are skipped and duplicate URIs are read once.
    """
    num_partitions = int(
        archives_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # Set the partition count explicitly: the URIs are tiny, but the archives behind them are large.
    uris_df = (
        archives_df.select("archive")
        .dropna()
        .repartition(num_partitions, "archive")
        .distinct()
    )
    return uris_df.mapInArrow(_read_index_batches, from_arrow_schema(_INDEX_SCHEMA))


def read_records(
    index_df: DataFrame, *, payloads: bool = True, stretch_bytes: int = 4 * 2**20
) -> DataFrame:
    """Return one row per `read_index` entry, containing the referenced record or an `error`.

    `payload_bytes` and `payload_digest` (hex SHA-1) describe the full payload. For a revisit
    record, they describe the original record's payload, and its own `payload` is empty.
    Payloads are validated against their declared digest and returned as sent, along with their
    `http_headers`. With `payloads=False`, both columns are null to reduce data transfer. `page_id`
    and `refers_to` are null for archives written by other tools.
    """
    num_partitions = int(index_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    split_id = coalesce(
        floor(col("offset") / stretch_bytes), -1 - F.abs(F.hash("url") % num_partitions)
    )
    split_key = concat_ws(" ", "archive", split_id).alias("stretch")
    entries_df = index_df.select(
        split_key, "archive", "url", "offset", "length", "error"
    )
    read_fn = partial(_read_splits, payloads=payloads)
    return map_groups(
        entries_df, "stretch", ["offset"], read_fn, _RECORD_SCHEMA, num_partitions
    )


def restore_payloads(records_df: DataFrame) -> DataFrame:
    """Fill in the `payload` of revisit records from `read_records` by joining on payload digest.

    The payload is null if the input has no original record with a matching digest.
    """
    records_df = stage(records_df)
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisit_digests = Lookup.of(
        records_df.where(is_revisit).select("payload_digest").distinct()
    )
    originals_df = records_df.where(~is_revisit).selectExpr(
        "payload_digest", "payload AS original"
    )
    payload_lookup = Lookup.of(
        revisit_digests.join_to(originals_df, ["payload_digest"], "semi").distinct()
    )
    payload = when(is_revisit, col("original")).otherwise(col("payload"))
    joined_df = payload_lookup.join_to(records_df, ["payload_digest"])
    return joined_df.withColumn("payload", payload).select(*records_df.columns)


def _read_index_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    uris = (uri for batch in batches for uri in batch["archive"].to_pylist())
    entries = (
        {"archive": uri, **entry} for uri in uris for entry in _read_index_entries(uri)
    )
    while batch_rows := list(islice(entries, _INDEX_BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(batch_rows, _INDEX_SCHEMA)


def _read_index_entries(archive_uri: str) -> Iterator[dict]:
    with _open(archive_uri) as file:
        try:
            members = read_directory(file)
            extents = {
                posixpath.basename(member.name): (member.data_offset(file), member.size)
                for member in members
                if member.name.endswith((".warc", ".warc.gz"))
                and member.method == STORED
            }
            indexes = [
                member for member in members if member.name.endswith(_INDEX_SUFFIXES)
            ]
            if not indexes:
                raise ValueError("The package has no index")
            for index in indexes:
                lines = (
                    line for line in _read_index_lines(file, index) if line.strip()
                )
                yield from (
                    _parse_index_entry(line, extents)
                    for line in lines
                    if not line.startswith(b"!")
                )
        except _CORRUPT_DATA_ERRORS as error:
            yield {"error": str(error)}


def _read_index_lines(file: pa.NativeFile, index: Member) -> Iterator[bytes]:
    chunks, partial_line = index.chunks(file), b""
    for chunk in (
        decompress_chunks(chunks, GZIP_WBITS) if index.name.endswith(".gz") else chunks
    ):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _parse_index_entry(line: bytes, extents: dict[str, tuple[int, int]]) -> dict:
    try:
        _, timestamp, fields = line.decode(errors="replace").split(" ", 2)
        fields = json.loads(fields)
        filename = posixpath.basename(fields["filename"])
        offset = int(fields["offset"])
        length = int(fields["length"])
        entry = {
            key: fields[key].encode() for key in ("url", "mime") if fields.get(key)
        }
    except (ValueError, KeyError, TypeError, AttributeError, OverflowError):
        return {"error": f"An index line cannot be read: {line[:80]!r}"}
    if filename not in extents:
        return {
            **entry,
            "error": f"{filename!a} is not stored uncompressed in the package",
        }
    member_offset, member_size = extents[filename]
    if not 0 <= offset < offset + length <= member_size:
        return {**entry, "error": f"The record lies outside {filename}"}
    return {
        **entry,
        "timestamp": timestamp,
        "offset": member_offset + offset,
        "length": length,
    }


def _read_splits(
    entries: pa.RecordBatch, bounds: np.ndarray, payloads: bool
) -> Iterator[dict]:
    for start, end in zip(bounds, bounds[1:]):
        for rows in _read_split(entries[start:end], payloads):
            yield {
                name: [row.get(name) for row in rows] for name in _RECORD_SCHEMA.names
            }


def _read_split(entries: pa.RecordBatch, payloads: bool) -> Iterator[list[dict]]:
    if entries["offset"].null_count:
        yield entries.to_pylist()
        return
    starts = entries["offset"].to_numpy()
    ends = starts + entries["length"].to_numpy()
    group_bounds = run_bounds(np.cumsum(starts - np.roll(ends, 1) > _GAP_BYTES))
    with _open(entries["archive"][0].as_py()) as file:
        for lo, hi in zip(group_bounds, group_bounds[1:]):
            for read_slice in slice_by_size((ends - starts)[lo:hi], _REQUEST_BYTES):
                start, end = starts[lo:hi][read_slice][0], ends[lo:hi][read_slice].max()
                data, rows = (
                    file.read_at(end - start, start),
                    entries[lo:hi][read_slice].to_pylist(),
                )
                for row in rows:
                    offset = row["offset"] - start
                    row.update(
                        _parse_record(data[offset : offset + row["length"]], payloads)
                    )
                yield rows


def _parse_record(data: bytes, payloads: bool) -> dict:
    try:
        record = decode(data)
        return {
            "page_id": parse_int64(record.fields.get("page-id")),
            "refers_to": parse_int64(record.fields.get("refers-to-page-id")),
            "url": record.fields.get("warc-target-uri"),
            "record_type": record.fields.get("warc-type"),
            "record_id": record.fields.get("warc-record-id"),
            "refers_to_record": record.fields.get("warc-refers-to"),
            "payload_bytes": record.payload_bytes(),
            "payload_digest": record.payload_digest(),
            **(
                {"http_headers": record.http, "payload": record.payload}
                if payloads
                else {}
            ),
        }
    except _CORRUPT_DATA_ERRORS as error:
        return {"error": str(error)}


def _open(archive_uri: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(archive_uri)
    return fs.open_input_file(path)
