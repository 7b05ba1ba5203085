"""Outputs with atomic commits, so that readers never see a partial write.

Each write goes to a new subfolder and is committed by creating an empty marker of the same name
in `_commits/<commit number>`. A failed job leaves the previous snapshot intact. Markers are looked
up by number rather than by listing the log, so writes do not slow down as the history grows.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from forecourt.concurrency import run_concurrently
from forecourt.errors import SetupError
from forecourt.storage import filesystem

_DEFAULT_TAG = "run"
_COMMIT_NUMBER_DIGITS = 10
# Only the latest write is ever retried, so tag lookups are limited to this many commits.
_RECENT_WRITES = 4
# Number of similarly sized appended parts that are compacted into one.
_PARTS_PER_MERGE = 16


class _Commit(NamedTuple):
    """Metadata for one write, which supersedes all earlier commits from number `since` onward."""

    number: int
    since: int
    attempt: str
    tag: str

    @property
    def name(self) -> str:
        return f"{self.number:0{_COMMIT_NUMBER_DIGITS}}-{self.since}-{self.attempt}-{self.tag}"


class TransactionalFolder:
    """A folder with atomic overwrites and appends. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)
        self._newest_seen = 0
        self._own_parts: set[str] = set()

    def parts(self) -> list[str]:
        """Return the subfolders in the current snapshot, oldest first."""
        return [self._part(commit) for commit in self._in_force(self._last_number())]

    def superseded(self) -> list[str]:
        """Return the obsolete subfolders, committed or not, that their owner may delete."""
        last = self._last_number()
        active_parts = self.parts()
        names = filesystem.list_names(
            self.spark, self.path, "[0-9]" * _COMMIT_NUMBER_DIGITS + "-*"
        )
        candidates = (
            filesystem.join(self.path, n)
            for n in names
            if int(n[:_COMMIT_NUMBER_DIGITS]) <= last
        )
        return [part for part in candidates if part not in active_parts]

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._commit(1) is not None

    def has(self, tag: str | None) -> bool:
        """Return whether a recent commit has this tag, so that a retry can skip the write."""
        last = self._last_number() if tag is not None else 0
        return any(
            self._commit(n).tag == tag for n in range(last, 0, -1)[:_RECENT_WRITES]
        )

    @contextmanager
    def writing(self, *, since: int = 1, tag: str | None = None) -> Iterator[str]:
        """Yield a new subfolder to write to, and commit it if the block exits without error.

        The commit supersedes those from number `since` onward, which by default is all of them.
        """
        commit = _Commit(
            self._last_number() + 1, since, uuid.uuid4().hex[:12], tag or _DEFAULT_TAG
        )
        yield self._part(commit)
        filesystem.create_file(
            self.spark, filesystem.join(self._slot(commit.number), commit.name)
        )
        self._own_parts.add(self._part(commit))

    def expire_own(self) -> None:
        """Delete subfolders written by this instance that are not in the last two snapshots.

        The previous snapshot is retained so that in-flight readers can finish.
        """
        last = self._last_number()
        retained = {
            self._part(commit) for n in (last, last - 1) for commit in self._in_force(n)
        }
        for expired_part in self._own_parts - retained:
            filesystem.delete_folder(self.spark, expired_part)
        self._own_parts &= retained

    def _in_force(self, last: int) -> list[_Commit]:
        commits = []
        while last > 0:
            commits.insert(0, self._commit(last))
            last = commits[0].since - 1
        return commits

    def _last_number(self) -> int:
        """Find the latest commit number by exponential search, as numbers are contiguous."""
        last, step = self._newest_seen, 1
        while self._commit(last + step):
            last, step = last + step, 2 * step
        while step := step // 2:
            last += step if self._commit(last + step) else 0
        self._newest_seen = last
        return last

    def _commit(self, number: int) -> _Commit | None:
        for name in filesystem.list_names(self.spark, self._slot(number), "[0-9]*"):
            _, since, attempt, tag = name.split("-", 3)
            return _Commit(number, int(since), attempt, tag)
        return None

    def _slot(self, number: int) -> str:
        return filesystem.join(self.path, "_commits", str(number))

    def _part(self, commit: _Commit) -> str:
        return filesystem.join(self.path, commit.name)


class StoredTable(TransactionalFolder):
    """A transactional folder that holds one Parquet table."""

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not change the returned DataFrame."""
        parts = self.parts()
        if not parts:
            raise SetupError(f"No table has been written to {self.path}")
        return self.spark.read.parquet(*parts)

    def replace(self, rows: DataFrame, tag: str | None = None) -> DataFrame:
        """Overwrite the table with `rows` and return a DataFrame backed by the written files."""
        with self.writing(tag=tag) as part:
            rows.write.parquet(part)
        return self.spark.read.schema(rows.schema).parquet(part)

    def append(
        self, rows: DataFrame, tag: str | None = None, *, compact: bool = True
    ) -> None:
        """Append `rows`, unless a recent commit has the same tag.

        With `compact`, every 16th write compacts the previous 15, every 256th the previous 255,
        and so on. This keeps the number of parts small while limiting write amplification.
        """
        if self.has(tag):
            return
        number, span = self._last_number() + 1, 1
        while compact and number % (span * _PARTS_PER_MERGE) == 0:
            span *= _PARTS_PER_MERGE
        active_commits = self._in_force(number - 1) if span > 1 else []
        to_compact = [
            commit for commit in active_commits if commit.since > number - span
        ]
        if to_compact:
            rows = self.spark.read.parquet(*map(self._part, to_compact)).unionByName(
                rows
            )
        with self.writing(
            since=to_compact[0].since if to_compact else number, tag=tag
        ) as part:
            rows.write.parquet(part)


def write_tables(spark: SparkSession, by_path: Mapping[str, DataFrame]) -> None:
    """Write the Parquet tables of one `TransactionalFolder.writing` block concurrently."""
    run_concurrently(
        spark, *(partial(df.write.parquet, path) for path, df in by_path.items())
    )
