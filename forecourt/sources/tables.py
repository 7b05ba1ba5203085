"""Schemas and readers for input tables at `<data_dir>/<name>.parquet` (a file or a directory)."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from forecourt.errors import MissingColumnsError, SetupError
from forecourt.functions.columns import constant, named
from forecourt.storage import filesystem

# Maps canonical column names to the aliases that a source may use for them.
ColumnMap = Mapping[str, Sequence[str]]

AD_FIELDS = ("name", "company", "year", "price", "kms_driven", "fuel_type")
CAR_FIELDS = ("company", "model", "year", "kms_driven", "fuel_type")

_AD_SCHEMA = dict.fromkeys(AD_FIELDS, "string")
_FILES_SCHEMA = {"file_id": "bigint", "exported_at": "timestamp", "csv_text": "string"}

SCHEMAS = {
    "raw_listings": {"listing_id": "bigint", **_AD_SCHEMA, "posted_at": "timestamp"},
    "listing_updates": {
        "update_id": "bigint",
        "listing_id": "bigint",
        "changed_at": "timestamp",
        "withdrawn": "boolean",
        **_AD_SCHEMA,
    },
    "listing_files": _FILES_SCHEMA,
    "trusted_files": _FILES_SCHEMA,
    "trusted_listings": {
        "company": "string",
        "year": "bigint",
        "price": "bigint",
        "kms_driven": "bigint",
        "fuel_type": "string",
    },
    "valuation_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp",
        "company": "string",
        "model": "string",
        "year": "bigint",
        "kms_driven": "bigint",
        "fuel_type": "string",
    },
    "catalog_files": {"catalog_version": "bigint", "json_text": "string"},
    "saved_models": {
        "model_version": "bigint",
        "saved_at": "timestamp",
        "intercept": "double",
        "feature_columns": "array<string>",
        "coefficients": "array<double>",
        "fuel_types": "array<string>",
        "global_mean": "double",
    },
    "saved_encodings": {
        "model_version": "bigint",
        "encoder": "string",
        "category": "string",
        "encoded": "double",
    },
}

# Columns that only some jobs read, so a table without them is still usable.
_OPTIONAL_COLUMNS = {
    "raw_listings": "posted_at",
    "listing_files": "exported_at",
    "trusted_files": "exported_at",
    "trusted_listings": "fuel_type",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`."""
    return filesystem.join(data_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str, column_map: ColumnMap | None = None
) -> DataFrame:
    """Read a table with all its columns and validate that the required ones are present."""
    path = table_path(data_dir, name)
    if not filesystem.exists(spark, path):
        raise SetupError(f"There is no table {name} at {path}")
    df = apply_column_map(spark.read.parquet(path), column_map, name)
    require_columns(
        df, (c for c in SCHEMAS.get(name, ()) if c != _OPTIONAL_COLUMNS.get(name)), name
    )
    return df


def apply_column_map(
    df: DataFrame, column_map: ColumnMap | None, source_name: str
) -> DataFrame:
    """Rename each mapped column's first matching alias (case-sensitive) to its canonical name.

    An existing column that has a canonical name but was not the selected alias is dropped.
    """
    if not column_map:
        return df
    matches = {
        target: [alias for alias in column_map[target] if alias in df.columns][:1]
        for target in column_map
    }
    if missing := [
        " or ".join(column_map[target]) for target in matches if not matches[target]
    ]:
        raise MissingColumnsError(source_name, missing)
    columns = []
    for name in df.columns:
        renamed = [
            named(name).alias(target) for target in matches if matches[target] == [name]
        ]
        columns += renamed or ([] if name.lower() in matches else [named(name)])
    return df.select(*columns)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    options: Mapping[str, str],
    column_map: ColumnMap | None = None,
) -> DataFrame:
    """Read a table as a file stream that picks up new files as they arrive.

    With a column map, the schema is inferred from existing files, so at least one must exist.
    """
    declared_schema = to_ddl(SCHEMAS[name])
    schema = (
        spark.read.parquet(table_path(data_dir, name)).schema
        if column_map
        else declared_schema
    )
    # A file stream accepts a directory or a glob but not a file; a glob covers both layouts.
    path_glob = filesystem.join(data_dir, f"{{{name}.parquet}}")
    stream_df = spark.readStream.schema(schema).options(**options).parquet(path_glob)
    return apply_column_map(stream_df, column_map, name)


def require_columns(df: DataFrame, columns: Iterable[str], source_name: str) -> None:
    """Raise `MissingColumnsError` listing any missing columns. Case-insensitive, like Spark."""
    present = {column.lower() for column in df.columns}
    missing = [column for column in columns if column.lower() not in present]
    if missing:
        raise MissingColumnsError(source_name, missing)


def create_small_table(
    spark: SparkSession, schema: Mapping[str, str], rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a single-partition DataFrame from a few local rows without starting Python workers."""
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    records_literal = constant(records, f"array<struct<{to_ddl(schema)}>>")
    return spark.range(1, numPartitions=1).select(inline(records_literal))


def to_ddl(schema: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
