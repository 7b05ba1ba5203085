"""Detect data skew: hot keys with more rows than an average shuffle partition."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, when, xxhash64

# Session config: keys at or below this row count are never worth splitting.
HOT_KEY_MIN_ROWS_KEY = "spark.forecourt.skew.minRows"
_DEFAULT_HOT_KEY_MIN_ROWS = 50_000


@dataclass(frozen=True)
class CrowdedKeys:
    """Hot key hashes mapped to the number of tasks each needs, always a power of two.

    Each hot key has more rows than an average shuffle partition, so there are fewer hot keys than
    partitions regardless of table size.
    """

    on: Sequence[str]
    tasks: dict[int, int]

    @classmethod
    def of(cls, df: DataFrame, on: Sequence[str]) -> "CrowdedKeys":
        """Detect hot keys by counting rows per key. If `on` is empty, all rows share one key."""
        conf = df.sparkSession.conf
        num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
        min_rows = int(conf.get(HOT_KEY_MIN_ROWS_KEY, str(_DEFAULT_HOT_KEY_MIN_ROWS)))
        counts = df.select(_hash_key(on).alias("key")).rollup("key").count()
        candidates = counts.where(col("count") > min_rows)
        top_counts = dict(
            candidates.orderBy(desc("count"), "key").take(num_partitions + 1)
        )
        threshold = max(top_counts.pop(None, 0) // num_partitions, min_rows)
        hot_keys = {key: size for key, size in top_counts.items() if size > threshold}
        return cls(
            on,
            {
                key: 2 ** (size // threshold).bit_length()
                for key, size in hot_keys.items()
            },
        )

    def is_crowded(self) -> Column:
        """Return whether the row has a hot key, one too large for a single task."""
        return _hash_key(self.on).isin(list(self.tasks))

    def tasks_needed(self) -> Column:
        """Return the number of tasks to distribute the row's key across."""
        keys_by_task_count = defaultdict(list)
        for key, tasks in self.tasks.items():
            keys_by_task_count[tasks].append(key)
        cases = (
            when(_hash_key(self.on).isin(keys), tasks)
            for tasks, keys in keys_by_task_count.items()
        )
        return coalesce(*cases, lit(1))


def _hash_key(on: Sequence[str]) -> Column:
    return xxhash64(lit(0), *on)
