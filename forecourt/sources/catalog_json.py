"""Read and write the request form's catalog, a JSON object mapping companies to model lists."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    from_json,
    length,
    lit,
    max_by,
    posexplode,
    substr,
    to_json,
    when,
)

from forecourt.storage import filesystem
from forecourt.storage.store import TransactionalFolder

CATALOG_FILE = "catalog.json"

# Spark's JSON reader coerces numbers to strings and ignores trailing content, so the structure
# of the whole document is validated before parsing.
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_STRING_PATTERN = rf'{_WHITESPACE_PATTERN}"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{{4}})*+"{_WHITESPACE_PATTERN}'
_ENTRY_PATTERN = rf"{_STRING_PATTERN}:{_WHITESPACE_PATTERN}\[(?:{_STRING_PATTERN}(?:,{_STRING_PATTERN})*+|{_WHITESPACE_PATTERN})\]{_WHITESPACE_PATTERN}"
_CATALOG_PATTERN = rf"\A{_WHITESPACE_PATTERN}\{{(?:{_ENTRY_PATTERN}(?:,{_ENTRY_PATTERN})*+|{_WHITESPACE_PATTERN})\}}{_WHITESPACE_PATTERN}\z"


def is_valid_catalog_json() -> Column:
    """Check that `json_text` is a single JSON object whose values are all arrays of strings."""
    return coalesce(col("json_text").rlike(_CATALOG_PATTERN), lit(False))


def parse_editions(catalog_versions: DataFrame) -> DataFrame:
    """Parse valid catalogs into one row per `catalog_version` and `company`, with raw `models`.

    If a catalog has duplicate company keys, the last entry is kept.
    """
    entries = posexplode(from_json("json_text", "map<string,array<string>>"))
    return (
        catalog_versions.where(is_valid_catalog_json())
        .select("catalog_version", entries.alias("entry", "company", "models"))
        .groupBy("catalog_version", "company")
        .agg(max_by("models", "entry").alias("models"))
    )


def current_version(catalog_versions: DataFrame) -> int | None:
    """Return the highest catalog version with valid JSON, or None if there is none."""
    return (
        catalog_versions.where(is_valid_catalog_json())
        .agg(F.max("catalog_version"))
        .collect()[0][0]
    )


def current_catalog(catalog_versions: DataFrame) -> DataFrame:
    """Return `company` and `models` from the latest valid catalog; empty if none is valid."""
    latest = catalog_versions.where(
        col("catalog_version") == lit(current_version(catalog_versions))
    )
    return parse_editions(latest).drop("catalog_version")


def read_catalog_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a single JSON file as catalog version 1."""
    version = lit(1).cast("bigint").alias("catalog_version")
    return spark.read.text(path, wholetext=True).select(
        version, col("value").alias("json_text")
    )


def write_catalog_file(catalog: DataFrame, store: TransactionalFolder) -> str:
    """Write rows of `company`, `position` and `models` as one JSON file and return its path."""
    entry_json = to_json(create_map("company", "models"))
    line = concat(
        when(col("position") == 1, "  ").otherwise(", "),
        substr(entry_json, lit(2), length(entry_json) - 2),
    )
    body = catalog.select(lit(1).alias("section"), "position", line.alias("line"))
    braces = catalog.sparkSession.sql("VALUES (0, 0, '{'), (2, 0, '}')")
    # The form loads a single file, so write the lines (one per company) from a single partition.
    lines = (
        body.union(braces).repartition(1).sortWithinPartitions("section", "position")
    )
    with store.writing() as output_dir:
        lines.select("line").write.option("maxRecordsPerFile", 0).text(
            output_dir, compression="none"
        )
        (part_file,) = filesystem.list_names(store.spark, output_dir, "part-*")
        path = filesystem.join(output_dir, CATALOG_FILE)
        filesystem.rename(store.spark, filesystem.join(output_dir, part_file), path)
    return path
