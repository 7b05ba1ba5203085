"""Pass text columns to NumPy code in chunks of bounded size.

A task's working memory scales with the larger of the chunk size and its longest text, rather than
with the partition size.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_schema

from forecourt.functions.columns import named, unique_column_name
from forecourt.llm.arrays import run_bounds, slice_by_size

CHUNK_BYTES = 2**19
_BYTES_PER_ROW = 256


def to_valid_utf8(name: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(named(name).cast("string")).alias(name)


def chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of consecutive rows that are small enough to process as one chunk."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    return slice_by_size(sizes + _BYTES_PER_ROW, max_bytes)


def map_chunks(
    df: DataFrame,
    text_col: str,
    func: Callable[[pa.RecordBatch], dict],
    schema: pa.Schema,
) -> DataFrame:
    """Apply `func` to each chunk of `df` and return its output columns as a DataFrame."""

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch[text_col]):
                yield pa.RecordBatch.from_pydict(func(batch[chunk]), schema)

    return df.mapInArrow(map_partition, from_arrow_schema(schema))


def compute_struct(
    inputs: list[Column], func: Callable[..., dict], schema: pa.Schema
) -> Column:
    """Apply `func` to each chunk of `inputs` and return its output as a struct column.

    The first input must be the text column. Only the inputs and results are transferred between
    the JVM and Python.
    """

    def map_batch(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[chunk] for column in columns))
            for chunk in chunk_slices(columns[0])
        )
        batches = [pa.RecordBatch.from_pydict(result, schema) for result in results]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    return arrow_udf(map_batch, from_arrow_schema(schema)).asNondeterministic()(*inputs)


def with_computed_columns(
    df: DataFrame, inputs: list[Column], func: Callable[..., dict], schema: pa.Schema
) -> DataFrame:
    """Add the fields from `compute_struct` as columns, overwriting any with the same names."""
    result_col = unique_column_name("result", df)
    df = df.withColumn(result_col, compute_struct(inputs, func, schema))
    return df.withColumns({name: col(result_col)[name] for name in schema.names}).drop(
        result_col
    )


def map_groups(
    df: DataFrame,
    key: str,
    order_by: list[Column | str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[dict]],
    schema: pa.Schema,
    tasks: int | None = None,
) -> DataFrame:
    """Apply `func` to batches of complete, sorted groups and their bounds, and combine the output.

    Unlike `applyInArrow`, this has no per-group overhead, which matters when most groups are tiny.
    Set `tasks` if rows are small but expensive to process, so Spark does not coalesce partitions.
    """

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches, key):
            for columns in func(batch, _group_bounds(batch[key])):
                yield pa.RecordBatch.from_pydict(columns, schema)

    partitioned_df = df.repartition(tasks, key) if tasks else df.repartition(key)
    return partitioned_df.sortWithinPartitions(key, *order_by).mapInArrow(
        map_partition, from_arrow_schema(schema)
    )


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield batches of complete groups, buffering each batch's last group in case it continues."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = int(_group_bounds(batch[key])[-2])
        if last_group_start or (pending and pending[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def _group_bounds(keys: pa.Array) -> np.ndarray:
    return run_bounds(keys.dictionary_encode(null_encoding="encode").indices.to_numpy())
