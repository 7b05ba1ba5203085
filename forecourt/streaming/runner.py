"""Run streaming queries with triggers, rate limits and checkpoint recovery."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import DataStreamWriter

from forecourt.functions.columns import unique_column_name
from forecourt.job import Job, JobOptions
from forecourt.sources import tables
from forecourt.sources.csv_folder import CsvFolder
from forecourt.storage import scratch

# Keep state in RocksDB on executor disks instead of on the heap, and checkpoint only the changes.
_LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_BYTES_PER_BATCH = 256 * 2**30
_MIN_STATE_PARTITIONS = 8
_NUM_BUCKETS = 1024


class StreamOptions(JobOptions, total=False):
    """Keyword arguments accepted by every streaming job. See `StreamJob` for details."""

    poll_every: str | None
    files_per_batch: int | None


@dataclass
class StreamJob(Job):
    """Context for a streaming job. Checkpoints are stored with its outputs, in `progress/<name>`.

    Attributes:
        poll_every: the trigger interval, such as `30 seconds`. If set, the job polls for new files
            until its query is stopped; otherwise, it stops after processing the available files.
        files_per_batch: the maximum number of input files per micro-batch. By default, batches are
            limited by their size in bytes.
    """

    poll_every: str | None = None
    files_per_batch: int | None = None
    _folders: list[CsvFolder] = field(default_factory=list, init=False)

    def stream(self, name: str) -> DataFrame:
        """Read an input table, or the CSV folder that overrides it, as a stream."""
        # By default Spark would skip a late file that is a week older than the newest one.
        options = {"maxFileAge": "36500d"}
        if self.files_per_batch:
            options["maxFilesPerTrigger"] = str(self.files_per_batch)
        else:
            options["maxBytesPerTrigger"] = str(_BYTES_PER_BATCH)
        if path := (self.csv_folders or {}).get(name):
            folder = CsvFolder(
                self.spark, str(path), self.out_path("progress", "stand_ins", name)
            )
            self._folders.append(folder)
            return folder.read(self.spark.readStream.options(**options))
        column_map = (self.column_maps or {}).get(name)
        return tables.stream_table(self.spark, self.data_dir, name, options, column_map)

    def run(
        self, name: str, writer: DataStreamWriter, *, large_state: bool = False
    ) -> None:
        """Start or resume a streaming query and wait for it to terminate."""
        checkpoint_dir = self.out_path("progress", name)
        trigger = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        # State partitions are never coalesced, and each adds overhead to every micro-batch.
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism, _MIN_STATE_PARTITIONS
        )
        defaults = {"spark.sql.shuffle.partitions": str(num_partitions)}
        with _session_defaults(
            self.spark, defaults | _LARGE_STATE_CONF if large_state else defaults
        ):
            query = (
                writer.option("checkpointLocation", checkpoint_dir)
                .trigger(**trigger)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def for_each_batch(
        self,
        name: str,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, str], None],
        *,
        large_state: bool = False,
    ) -> None:
        """Call `handler` with each micro-batch and an idempotency tag, stable across replays.

        `handler` must write table `name`. If no file has ever arrived, it gets one empty batch.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with self._tidied_up():
                handler(batch_df, f"{name}.{batch_id}")

        self.run(
            name,
            stream_df.writeStream.foreachBatch(process_batch),
            large_state=large_state,
        )
        if not self.output(name).exists():
            handler(_empty_like(stream_df), f"{name}.empty")

    def keep_current(
        self,
        name: str,
        agg_df: DataFrame,
        finish: Callable[[DataFrame], DataFrame] = lambda df: df,
        *,
        large_state: bool = False,
    ) -> DataFrame:
        """On each micro-batch, apply `finish` to a small aggregate and overwrite table `name`."""
        table = self.output(name)

        def write_batch(batch_df: DataFrame, _: int) -> None:
            with self._tidied_up():
                table.replace(finish(batch_df))

        writer = agg_df.writeStream.outputMode("complete").foreachBatch(write_batch)
        self.run(name, writer, large_state=large_state)
        return (
            table.read()
            if table.exists()
            else table.replace(finish(_empty_like(agg_df)))
        )

    @contextmanager
    def _tidied_up(self) -> Iterator[None]:
        """After a micro-batch, delete staged data, expire old parts and refresh CSV sources."""
        with scratch.staged_until_done(self.spark):
            yield
        for table in self._outputs.values():
            table.expire_own()
        for folder in self._folders:
            folder.refresh()


def first_deliveries(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate identical deliveries by `key`, with no time limit. Run with `large_state=True`.

    Spark shuffles all rows with the same key to one task. To avoid skew, rows are first
    deduplicated on a salted key, which spreads out a hot key and leaves one row per salt bucket.
    """
    salt_col = unique_column_name("lane", df)
    salted_df = df.withColumn(
        salt_col, spark_partition_id() % _NUM_BUCKETS
    ).dropDuplicates([key, salt_col])
    return salted_df.drop(salt_col).dropDuplicates([key])


def _empty_like(df: DataFrame) -> DataFrame:
    return tables.create_small_table(df.sparkSession, dict(df.dtypes), [])


@contextmanager
def _session_defaults(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A streaming query copies them on start."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
