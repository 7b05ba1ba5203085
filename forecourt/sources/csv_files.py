"""Parse multi-file CSV feeds, validating each file separately against its own header.

Spark's CSV reader assumes one column order per directory and cannot report which file is
malformed. Here each file is one row, (`file_id`, `csv_text`), split into records with built-in
functions. Spark limits a value to 2 GB; for larger files use `forecourt.sources.csv_table`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    concat,
    get,
    lit,
    nullifzero,
    octet_length,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    substr,
    transform,
    when,
)

from forecourt.functions import parsing
from forecourt.functions.columns import (
    true_condition_names,
    evaluate_once,
    first_true_name,
)
from forecourt.sources.tables import ColumnMap

# Header names exactly as they appear in the feeds. Column names are the lowercased headers.
LISTING_HEADERS = ("name", "company", "year", "Price", "kms_driven", "fuel_type")
TRUSTED_HEADERS = ("company", "year", "Price", "kms_driven")

# Null markers written by spreadsheets and data tools, matched against the whole field.
MISSING_VALUES = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# File size skew is negligible with this many tasks per core, or with files this small.
_BALANCED_TASK_WAVES = 16
_SMALL_FILE_BYTES = 2**20

_FILE_COLUMNS = ("file_id", "problem", "missing_columns")
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Only a quote at the start of a field is special. The quantifiers are possessive, so matching
# takes linear time and constant stack space on files of any length.
_QUOTED_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_PATTERN = r"[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+"
_FIELD_PATTERN = rf'(?:"{_QUOTED_PATTERN}"|(?!")){_UNQUOTED_PATTERN}'
_NEXT_LINE_PATTERN = r"\G(?:\r?\n)*+(?!\z)"


def inspect_files(files: DataFrame, required: Sequence[str] | ColumnMap) -> DataFrame:
    """Validate each file and add its `header`, non-empty `lines`, `missing_columns` and `problem`.

    `problem` is `malformed` for an unclosed quote or a record with more fields than the header.
    Otherwise it is `missing_columns` if a required header is missing, or null for a valid file.
    """
    text = coalesce("csv_text", lit(""))
    text = when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)
    header_line = regexp_extract(
        "csv_text", rf"{_NEXT_LINE_PATTERN}({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)", 1
    )
    # Capture a line with no more fields than the header, or consume the rest without capturing.
    line_pattern = concat(
        lit(rf"{_NEXT_LINE_PATTERN}(?:({_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,"),
        (size("header") - 1).cast("string"),
        lit(r"}+)(?:\r?\n|\z)|(?s:.++))"),
    )
    required_aliases = sorted(_header_aliases(required).values())
    missing_headers = true_condition_names(
        {
            " or ".join(aliases): _header_index(aliases).isNull()
            for aliases in required_aliases
        }
    )
    rejection_reason = first_true_name(
        {
            "malformed": array_contains("lines", ""),
            "missing_columns": size(missing_headers) > 0,
        }
    )
    missing_columns = when(
        col("problem") == "missing_columns", missing_headers
    ).otherwise(array())
    return (
        files.withColumn("csv_text", text)
        .withColumn("header", evaluate_once(transform(fields(header_line), _unquote)))
        .withColumn(
            "lines", evaluate_once(regexp_extract_all("csv_text", line_pattern, 1))
        )
        .withColumn("problem", rejection_reason)
        .withColumn("missing_columns", missing_columns)
    )


def split_records(
    files: DataFrame, required: Sequence[str] | ColumnMap, optional: Sequence[str] = ()
) -> DataFrame:
    """Explode files into records with the file's `problem`, a 1-based `record_no` and the fields.

    A file that is invalid or has no records yields one placeholder row with a null `record_no`.
    Fields are strings; missing values, short records and absent optional headers yield null.

    Large feeds are not shuffled. Small feeds are repartitioned by file if there are fewer
    partitions than cores, and by line if one oversized file would cause a straggler task.
    """
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    num_partitions = files.rdd.getNumPartitions()
    is_skewed = (
        num_partitions < _BALANCED_TASK_WAVES * num_cores
        and _has_outsized_file(files, num_cores)
    )
    if num_partitions < num_cores:
        files = files.repartition(num_cores, "file_id")

    column_aliases = _header_aliases(required) | _header_aliases(optional)
    field_indexes = {
        column: _header_index(aliases) for column, aliases in column_aliases.items()
    }
    data_lines = when(col("problem").isNull(), F.slice("lines", 2, size("lines")))
    lines = (
        inspect_files(files, required)
        .withColumns(field_indexes)
        .select(
            *_FILE_COLUMNS,
            *field_indexes,
            posexplode_outer(data_lines).alias("index", "line"),
        )
    )
    if is_skewed:
        lines = lines.repartition(num_cores, "file_id", "index")
    return (
        lines.withColumn("fields", fields(col("line")))
        .withColumns(
            {column: _unquote(get("fields", col(column))) for column in field_indexes}
        )
        .select(
            *_FILE_COLUMNS,
            (col("index").cast("bigint") + 1).alias("record_no"),
            *(null_if_missing(col(column)).alias(column) for column in field_indexes),
        )
    )


def drop_placeholder_rows(records: DataFrame) -> DataFrame:
    """Drop placeholder rows and file validation columns from the output of `split_records`."""
    return records.where(col("record_no").isNotNull()).drop(
        "problem", "missing_columns"
    )


def null_if_missing(field: Column) -> Column:
    """Replace any value in `MISSING_VALUES` with null."""
    return when(~field.isin(*MISSING_VALUES), field)


def with_trusted_types(records: DataFrame) -> DataFrame:
    """Parse the vendor's numeric columns as integers. Invalid values become null; rows are kept."""
    numeric_columns = ("year", "price", "kms_driven")
    return records.withColumns(
        {name: parsing.parse_signed_int(col(name)) for name in numeric_columns}
    )


def fields(line: Column) -> Column:
    """Split a CSV record into raw fields, preserving quotes."""
    field_pattern = rf',((?:"{_QUOTED_PATTERN}")?+[^,]*+)'
    return regexp_extract_all(concat(lit(","), line), lit(field_pattern), 1)


def _header_aliases(headers: Sequence[str] | ColumnMap) -> dict[str, list[str]]:
    if isinstance(headers, Mapping):
        return {column: list(aliases) for column, aliases in headers.items()}
    return {name.lower(): [name] for name in headers}


def _header_index(aliases: Sequence[str]) -> Column:
    """Return the 0-based header index of the first matching alias, or null if none matches."""
    positions = (nullifzero(array_position("header", alias)) for alias in aliases)
    return coalesce(*positions).cast("int") - 1


def _has_outsized_file(files: DataFrame, num_cores: int) -> bool:
    file_bytes = octet_length("csv_text")
    max_bytes, total_bytes = files.agg(F.max(file_bytes), F.sum(file_bytes)).collect()[
        0
    ]
    return max_bytes is not None and max_bytes > max(
        total_bytes / num_cores, _SMALL_FILE_BYTES
    )


def _unquote(field: Column) -> Column:
    quoted_text, suffix = (
        regexp_extract(field, rf'(?s)"({_QUOTED_PATTERN})"(.*)', group)
        for group in (1, 2)
    )
    unquoted = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
    return when(field.startswith('"'), unquoted).otherwise(field)
