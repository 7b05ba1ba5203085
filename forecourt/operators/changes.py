"""Ad change history. Updates are ordered by `changed_at`, then `update_id`, never by arrival."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc_nulls_last, lit, try_subtract, when

from forecourt.concurrency import run_concurrently
from forecourt.operators import cleaning, ordering
from forecourt.operators.lookup import Lookup
from forecourt.operators.ordering import OrderedGroups
from forecourt.settings import DEFAULTS, Settings
from forecourt.sources.tables import AD_FIELDS
from forecourt.storage.scratch import stage

UPDATE_ORDER = ("changed_at", "update_id")
LISTING_COLUMNS = ("listing_id", *AD_FIELDS, "model", "update_id", "changed_at")


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each ad. Any update supersedes the initial version."""
    newest_first = [desc_nulls_last(column) for column in UPDATE_ORDER]
    return ordering.top_per_group(versions, ["listing_id"], newest_first, 1).drop(
        "place"
    )


def build_initial_versions(ads: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Convert scraped ads to the `clean_versions` schema with null `update_id` and `changed_at`."""
    update_defaults = {
        "update_id": lit(None).cast("bigint"),
        "changed_at": lit(None).cast("timestamp"),
        "withdrawn": lit(False),
    }
    return clean_versions(ads.withColumns(update_defaults), settings)


def clean_versions(updates: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Clean every update and flag it as `live` unless it is withdrawn or fails a cleaning rule."""
    is_live = ~col("withdrawn") & col(cleaning.DROP_REASON_COLUMN).isNull()
    cleaned = cleaning.typed(cleaning.with_drop_reason(updates, settings), settings)
    return cleaned.select(*LISTING_COLUMNS, is_live.alias("live"))


def rejected_updates(updates: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the raw updates that fail a cleaning rule, excluding withdrawals."""
    return cleaning.rejected(
        cleaning.with_drop_reason(updates.where(~col("withdrawn")), settings), settings
    )


def build_price_history(
    ads: DataFrame, updates: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build an SCD Type 2 price history per ad. The price is null while the ad is not live.

    Most ads are never updated. These get a single open-ended period without a shuffle or sort.
    """
    columns = [
        "listing_id",
        *UPDATE_ORDER,
        when(col("live"), col("price")).alias("price"),
    ]
    changes, originals = run_concurrently(
        ads.sparkSession,
        lambda: stage(clean_versions(updates, settings).select(*columns).distinct()),
        lambda: stage(build_initial_versions(ads, settings).select(*columns)),
    )
    changed_ids = Lookup.of(changes.select("listing_id").distinct())

    versions = changed_ids.join_to(
        originals, ["listing_id"], "semi", skewed=False
    ).unionByName(changes)
    is_new_price = col("previous").isNull() | ~col("previous.price").eqNullSafe(
        col("price")
    )
    periods = (
        OrderedGroups.of(versions, ["listing_id"], UPDATE_ORDER)
        .with_neighbours("price")
        .where(is_new_price)
        .with_neighbours("price", "changed_at")
        .to_frame()
    )

    unchanged = changed_ids.join_to(originals, ["listing_id"], "anti", skewed=False)
    return periods.select(*_period_columns()).unionByName(
        unchanged.select("listing_id", lit(1).alias("period_no"), "price"),
        allowMissingColumns=True,
    )


def _period_columns() -> list[Column]:
    return [
        col("listing_id"),
        col("place").cast("int").alias("period_no"),
        col("price"),
        col("changed_at").alias("valid_from"),
        col("following.changed_at").alias("valid_to"),
        try_subtract("price", "previous.price").alias("price_change"),
    ]
