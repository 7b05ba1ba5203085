"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from forecourt.errors import SetupError
from forecourt.storage import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_staged_paths: ContextVar[list[str]] = ContextVar("staged_in_block")
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a session that runs on one machine may leave it unset. It then gets a temporary folder,
    which is removed again when the application ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir() or ""
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise SetupError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="forecourt-")
        filesystem.delete_on_exit(spark, folder)
    if folder != checkpoint_dir and not filesystem.is_inside(
        spark, checkpoint_dir, folder
    ):
        sc.setCheckpointDir(folder)
    return folder


def unique_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root."""
    return filesystem.join(
        get_scratch_root(spark), f"forecourt-{purpose}", uuid.uuid4().hex
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty scratch folder that is deleted on application exit, and return its path."""
    folder = unique_scratch_path(spark, purpose)
    filesystem.create_folder(spark, folder)
    filesystem.delete_on_exit(spark, folder)
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and truncate the lineage. Best for aggregates that are read in full."""
    # Spark only deletes checkpoint files on garbage collection, so stage for deterministic cleanup.
    if _staged_paths.get(None) is not None:
        return stage(rows)
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize `rows` as Parquet. Best for large tables that benefit from column pruning.

    Each table is written to its own folder, which is deleted on application exit.
    """
    spark = rows.sparkSession
    folder = unique_scratch_path(spark, "staged")
    rows.write.parquet(folder, compression=compression)
    filesystem.delete_on_exit(spark, folder)
    _staged_paths.get([]).append(folder)
    staged_df = spark.read.schema(rows.schema).parquet(folder)
    _folders[staged_df] = folder
    return staged_df


def stage_and_clean_up(
    spark: SparkSession, compute_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of `compute_fn` and delete any intermediate tables that it staged."""
    outer_context = copy_context()
    with staged_until_done(spark):
        return outer_context.run(stage, compute_fn())


def release(staged_df: DataFrame) -> None:
    """Delete the files backing a DataFrame returned by `stage`. No-op for any other DataFrame."""
    if folder := _folders.pop(staged_df, None):
        filesystem.delete_if_registered(staged_df.sparkSession, folder)


def store_with_metrics(
    store_fn: Callable[[DataFrame], DataFrame], rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, dict]:
    """Store `rows` and return the result with the named aggregates, observed in the same pass."""
    observation = Observation()
    return store_fn(rows.observe(observation, *aggregates)), observation.get


@contextmanager
def staged_until_done(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything that `stage` and `checkpoint` wrote inside the block."""
    staged_folders: list[str] = []
    token = _staged_paths.set(staged_folders)
    try:
        yield
    finally:
        _staged_paths.reset(token)
        for folder in staged_folders:
            filesystem.delete_if_registered(spark, folder)
