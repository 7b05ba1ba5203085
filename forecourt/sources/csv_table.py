"""Read CSV tables of any size with a uniform column order, using Spark's parallel CSV reader.

To prevent silent column misalignment, the job fails on reading a file with a different column
order, a record with more fields than the header, or a quoted line break without `multi_line`.
For feeds in which individual files may be invalid, use `forecourt.sources.csv_files`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    format_string,
    isnotnull,
    lit,
    raise_error,
    regexp_count,
    size,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from forecourt.functions.columns import first_true_name, named, unique_column_name
from forecourt.sources import csv_files
from forecourt.sources.tables import ColumnMap, require_columns, apply_column_map

# Spark reads empty fields as this marker, including in the header. The schema must use it as the
# column name for Spark to validate an empty header, such as that of an exported row index.
_NULL_MARKER = "#N/A"
_INDEX_COLUMNS = ("_c0", "Unnamed: 0")


def read_listings(
    spark: SparkSession,
    path: str,
    *,
    multi_line: bool = False,
    column_map: ColumnMap | None = None,
) -> DataFrame:
    """Read raw listings as string columns, resolved by header name, with missing values as nulls.

    Set `multi_line` if quoted fields contain line breaks. Each file is then read by a single task.
    """
    listings = apply_column_map(
        _read_text_columns(spark, path, multi_line), column_map, path
    )
    require_columns(listings, csv_files.LISTING_HEADERS, path)
    return listings.withColumnRenamed("Price", "price")


def read_trusted_listings(
    spark: SparkSession,
    path: str,
    *,
    multi_line: bool = False,
    column_map: ColumnMap | None = None,
) -> DataFrame:
    """Read the vendor's clean listings, parse numeric columns and drop the exported row index."""
    listings = apply_column_map(
        _read_text_columns(spark, path, multi_line), column_map, path
    )
    require_columns(listings, csv_files.TRUSTED_HEADERS, path)
    listings = listings.drop(*_INDEX_COLUMNS).withColumnRenamed("Price", "price")
    return csv_files.with_trusted_types(listings)


def _read_text_columns(spark: SparkSession, path: str, multi_line: bool) -> DataFrame:
    reader = spark.read.options(
        escape='"', multiLine=multi_line, nullValue=_NULL_MARKER, header=True
    )
    raw_df = reader.csv(path)
    columns = raw_df.columns
    corrupt_column = unique_column_name("odd_record", raw_df)
    headers = [
        _NULL_MARKER if name == f"_c{index}" else name
        for index, name in enumerate(columns)
    ]
    schema = StructType(
        [StructField(name, StringType()) for name in (*headers, corrupt_column)]
    )
    validation_options = {
        "enforceSchema": False,
        "columnNameOfCorruptRecord": corrupt_column,
        "emptyValue": _NULL_MARKER,
    }
    parsed_df = reader.csv(path, schema, **validation_options).toDF(
        *columns, corrupt_column
    )

    # Spark marks records with too few or too many fields as corrupt. Short ones are just padded.
    has_extra_fields = named(columns[-1]).isNotNull() | (
        size(csv_files.fields(col(corrupt_column))) > len(columns)
    )
    is_truncated = (regexp_count(corrupt_column, lit('"')) % 2 == 1) & lit(
        not multi_line
    )
    error_message = first_true_name(
        {
            "A quoted field holds a line break; set multi_line_csv": is_truncated,
            "A record has more fields than the header": isnotnull(corrupt_column)
            & has_extra_fields,
        }
    )
    # Reference every column to prevent pruning; Spark only checks field counts if all are read.
    record = concat_ws(",", *map(named, columns))
    error = raise_error(
        format_string("%s. In %s: %s", error_message, lit(path), record)
    )
    validated_df = parsed_df.where(
        when(error_message.isNotNull(), error).otherwise(True)
    )
    return validated_df.select(
        *(csv_files.null_if_missing(named(name)).alias(name) for name in columns)
    )
