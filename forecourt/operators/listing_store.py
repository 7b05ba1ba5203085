"""The persisted table of clean listings, with support for upserts and soft deletes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from forecourt.operators import changes
from forecourt.operators.changes import UPDATE_ORDER
from forecourt.operators.lookup import Lookup
from forecourt.settings import DEFAULTS, Settings
from forecourt.storage.scratch import checkpoint
from forecourt.storage.store import StoredTable

_KEY = ["listing_id"]


class ListingStore:
    """A merge-on-read table holding the latest version of each listing.

    A listing removed by an update leaves a tombstone (`live` is false), so that a stale update
    cannot restore it. Small batches of changes are appended and visible immediately; the table
    is only compacted by a full rewrite after `rewrite_after` such batches.
    """

    def __init__(
        self, table: StoredTable, settings: Settings = DEFAULTS, rewrite_after: int = 64
    ) -> None:
        self._table = table
        self._settings = settings
        self._rewrite_after = rewrite_after

    def start_from(self, ads_df: DataFrame) -> None:
        """Initialize the store with the clean listings in `ads_df`, unless it already exists."""
        if not self._table.exists():
            self._table.replace(
                changes.build_initial_versions(ads_df, self._settings).where("live")
            )

    def live(self) -> DataFrame:
        """Return the clean listings that are currently live."""
        return self._current().where("live").drop("live")

    def live_before(self, updates_df: DataFrame) -> DataFrame:
        """Return the live listings that `updates_df` (one row per listing) will replace."""
        return (
            changes.get_latest_versions(
                _filter_to_updated_ids(self._table.read(), updates_df)
            )
            .where("live")
            .drop("live")
        )

    def winners(self, updates_df: DataFrame) -> DataFrame:
        """Return the latest update for each listing, unless the stored version is newer."""
        incoming_df = checkpoint(changes.get_latest_versions(updates_df))
        edited_df = self._table.read().where(col("update_id").isNotNull())
        stored_df = _filter_to_updated_ids(edited_df, incoming_df).select(
            col("listing_id").alias("stored_id"),
            struct(*UPDATE_ORDER).alias("stored_order"),
        )
        ids_match = col("stored_id") == col("listing_id")
        is_stale = ids_match & (col("stored_order") > struct(*UPDATE_ORDER))
        return checkpoint(incoming_df.join(stored_df, is_stale, "anti"))

    def merge(self, updates_df: DataFrame, tag: str | None = None) -> None:
        """Atomically upsert the output of `winners`. Skip if `tag` has already been committed."""
        if self._table.has(tag):
            return
        versions_df = changes.clean_versions(updates_df, self._settings)
        if len(self._table.parts()) > self._rewrite_after:
            self._table.replace(_upsert(self._current(), versions_df), tag)
        else:
            self._table.append(versions_df, tag, compact=False)

    def _current(self) -> DataFrame:
        part_paths = self._table.parts()
        if len(part_paths) <= 1:
            return self._table.read()
        base_df = self._table.spark.read.parquet(part_paths[0])
        appended_df = self._table.spark.read.schema(base_df.schema).parquet(
            *part_paths[1:]
        )
        return _upsert(base_df, checkpoint(changes.get_latest_versions(appended_df)))


def _upsert(base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert `updates_df` into `base_df` by listing ID."""
    updated_ids = Lookup.measured(updates_df.select(*_KEY))
    return updated_ids.join_to(base_df, _KEY, "anti", skewed=False).unionByName(
        updates_df
    )


def _filter_to_updated_ids(df: DataFrame, updates_df: DataFrame) -> DataFrame:
    return Lookup.measured(updates_df.select(*_KEY)).join_to(
        df, _KEY, "semi", skewed=False
    )
