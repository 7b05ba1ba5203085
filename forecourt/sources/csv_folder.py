"""Read a directory of CSV files as one row per file, including empty and hidden files.

Spark's readers skip zero-byte files and files whose name starts with `_` or `.`. Each of those
gets a proxy file that Spark can read, in a second directory that is unioned with the first.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    replace,
    substr,
    url_decode,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from forecourt.functions import parsing
from forecourt.storage import filesystem

_CSV_GLOB = "*.[cC][sS][vV]"
_PROXY_PREFIX = "for-"


@dataclass(frozen=True)
class CsvFolder:
    """Reader for `*.csv` files in `path`; `stand_ins` is a job-owned directory for proxy files."""

    spark: SparkSession
    path: str
    stand_ins: str

    def read(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        """Read each file as one row of `file_id`, `file_name` and `csv_text`.

        `file_id` is the number in a numeric name such as `17.csv`, otherwise a hash of the name.
        """
        self.refresh()
        reader = reader.option("pathGlobFilter", _CSV_GLOB)
        decoded_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))

        def read_files(directory: str, prefix: str) -> DataFrame:
            file_name = substr(decoded_name, lit(len(prefix) + 1))
            numeric_stem = regexp_extract(file_name, r"\A(0|[1-9][0-9]*)\.csv\z", 1)
            return reader.text(directory, wholetext=True).select(
                coalesce(
                    parsing.parse_unsigned_int(numeric_stem), xxhash64(file_name)
                ).alias("file_id"),
                file_name.alias("file_name"),
                col("value").alias("csv_text"),
            )

        return read_files(self.path, "").union(
            read_files(self.stand_ins, _PROXY_PREFIX)
        )

    def refresh(self) -> None:
        """Create missing proxy files: a single newline for empty files, a copy for hidden ones."""
        filesystem.create_folder(self.spark, self.stand_ins)
        empty_files = filesystem.list_empty_files(self.spark, self.path, _CSV_GLOB)
        hidden_files = filesystem.list_names(self.spark, self.path, f"[_.]{_CSV_GLOB}")
        existing_proxies = filesystem.list_names(self.spark, self.stand_ins, _CSV_GLOB)
        for name in {*empty_files, *hidden_files} - {
            name.removeprefix(_PROXY_PREFIX) for name in existing_proxies
        }:
            temp_path = filesystem.join(self.stand_ins, uuid.uuid4().hex)
            if name in empty_files:
                filesystem.create_file(self.spark, temp_path, "\n")
            else:
                filesystem.copy(self.spark, filesystem.join(self.path, name), temp_path)
            proxy_path = filesystem.join(self.stand_ins, _PROXY_PREFIX + name)
            filesystem.rename(self.spark, temp_path, proxy_path)
