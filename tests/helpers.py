"""Test helpers for building small input tables and comparing results."""

import json
import math
import uuid
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from forecourt.operators.lookup import BROADCAST_BYTES_KEY
from forecourt.operators.skew import HOT_KEY_MIN_ROWS_KEY
from forecourt.sources.tables import SCHEMAS
from forecourt.statements import build_statement
from forecourt.storage.store import StoredTable

# Force the large-input code paths on small inputs: no broadcasts, salted keys and many partitions.
LARGE_DATA_CONF = {
    BROADCAST_BYTES_KEY: "0",
    HOT_KEY_MIN_ROWS_KEY: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}


def to_arrow(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of input table `name`. Missing fields are null."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with the schema of input table `name`. Missing fields are null."""
    return spark.createDataFrame(to_arrow(name, rows))


def add_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Append one Parquet file of rows to each named table in `data_dir`."""
    for name, rows in tables.items():
        folder = Path(data_dir) / f"{name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(to_arrow(name, rows), folder / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def column(df: DataFrame, name: str, by: str) -> dict:
    """Collect column `name` into a dict keyed by column `by`."""
    return dict(df.select(by, name).collect())


def read_output_table(spark, out_dir: Path, name: str) -> DataFrame:
    return StoredTable(spark, f"{out_dir}/{name}").read()


def reports(out_dir: Path, topic: str) -> list[dict]:
    """Load the job reports for a topic, oldest first."""
    paths = Path(out_dir, "reports", topic).glob("*.json")
    loaded_reports = [json.loads(path.read_text()) for path in paths]
    return sorted(loaded_reports, key=lambda report: report.pop("reported_at"))


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run one of the library's SQL statements in DuckDB and return the result."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            table = pq.read_table(path) if path.exists() else to_arrow(table_name, [])
            connection.register(table_name, table)
        return connection.sql(build_statement(name)).to_arrow_table()


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: pa.Table, tolerance: float = 1e-7
) -> None:
    """Assert that schemas and rows match, ignoring row order. Doubles may differ by `tolerance`."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert _column_types(actual_table) == _column_types(expected)
    assert actual_table.num_rows == expected.num_rows
    for row, expected_row in zip(
        _sorted_rows(actual_table), _sorted_rows(expected), strict=True
    ):
        for column, value in expected_row.items():
            assert _is_close(
                row[column], value, tolerance
            ), f"{column}: {row} != {expected_row}"


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark, settings: Mapping[str, str]):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (name, f"{dtype.value_type}[]" if pa.types.is_list(dtype) else str(dtype))
        for name, dtype in zip(table.schema.names, table.schema.types, strict=True)
    ]


def _sorted_rows(table: pa.Table) -> list[dict]:
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    other_cols = [name for name in table.column_names if name not in float_cols]
    return sorted(
        table.to_pylist(),
        key=lambda row: (
            [str(row[c]) for c in other_cols],
            [row[c] or 0.0 for c in float_cols],
        ),
    )


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-12)
    return actual == expected
