"""Job that consolidates ad feeds with different schemas into one clean table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple, Unpack

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, lit

from forecourt.errors import SetupError
from forecourt.job import Job, JobOptions
from forecourt.operators import cleaning, intake
from forecourt.sources.tables import AD_FIELDS, ColumnMap, table_path, apply_column_map


@dataclass(frozen=True)
class Feed:
    """Configuration for a source of ads.

    Attributes:
        table: a table in the data directory. CSV feeds may also use a key in `csv_folders`.
        id_column: the ad ID column. If unset, the table has one row per CSV file.
        column_map: maps ad fields to candidate source column names (case-sensitive). The first
            one present in the table or file is used. Unmapped fields default to their own name.
    """

    name: str
    table: str
    id_column: str | None = None
    column_map: ColumnMap = field(default_factory=dict)

    @property
    def accepted_names(self) -> ColumnMap:
        """The column map for all six ad fields."""
        return {name: self.column_map.get(name, [name]) for name in AD_FIELDS}


FEEDS = (
    Feed("scraped", "raw_listings", id_column="listing_id"),
    Feed("exports", "listing_files", column_map={"price": ["Price", "price"]}),
)


def consolidate_listing_feeds(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[Feed] = FEEDS,
    **options: Unpack[JobOptions],
) -> DataFrame:
    """Map feeds to a common schema, clean them and write their union to `consolidated_listings`.

    A table with a missing column fails the job before any write. An invalid CSV file is skipped
    and quarantined in `refused_<feed>` with the reason. Drop counts are reported per feed and rule.
    Ads are not deduplicated, either within or across feeds.
    """
    if not feeds or len({feed.name for feed in feeds}) < len(feeds):
        raise SetupError("Give at least one feed, and each a name of its own")
    job = Job(spark, data_dir, **options)
    tables_first = sorted(feeds, key=lambda feed: feed.id_column is None)
    cleaned = {
        f.name: (_clean_table_feed if f.id_column else _clean_file_feed)(job, f)
        for f in tables_first
    }
    columns = ("source_id", "record_no", *AD_FIELDS, "model")
    dfs = (
        cleaned[name].rows.select(lit(name).alias("feed"), *columns) for name in cleaned
    )
    output_df = job.output("consolidated_listings").replace(
        reduce(DataFrame.union, dfs)
    )
    for name, feed in cleaned.items():
        job.report("feed_cleaning", feed=name, **feed.counts())
    return output_df


class _CleanedFeed(NamedTuple):
    """A feed's cleaned rows and a callable that returns drop counts after the rows are written."""

    rows: DataFrame
    counts: Callable[[], dict[str, int]]


def _clean_table_feed(job: Job, feed: Feed) -> _CleanedFeed:
    raw_df = job.spark.read.parquet(table_path(job.data_dir, feed.table))
    ads = apply_column_map(
        raw_df, {"source_id": [feed.id_column], **feed.accepted_names}, feed.table
    )
    ad_cols = (col(name).cast("string") for name in AD_FIELDS)
    id_cols = col("source_id").cast("bigint"), lit(None).cast("bigint").alias(
        "record_no"
    )
    observation = Observation()
    validated = cleaning.with_drop_reason(ads.select(*id_cols, *ad_cols), job.settings)
    observed = validated.observe(observation, *cleaning.drop_counts())
    return _CleanedFeed(cleaning.kept(observed, job.settings), lambda: observation.get)


def _clean_file_feed(job: Job, feed: Feed) -> _CleanedFeed:
    result = intake.ingest_files(
        job.files(feed.table), job.settings, feed.accepted_names
    )
    job.output(f"refused_{feed.name}").replace(result.refused_files)
    return _CleanedFeed(
        result.listings.withColumnRenamed("file_id", "source_id"), lambda: result.counts
    )
