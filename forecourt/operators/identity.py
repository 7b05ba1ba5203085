"""Surrogate keys for listings that arrive without an ID, such as rows from a plain CSV file."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    conv,
    explode,
    least,
    lit,
    sequence,
    struct,
    substring,
)

from forecourt.functions.columns import named
from forecourt.functions.draws import content_digest

_COPIES_PER_BLOCK = 10_000


def with_listing_ids(df: DataFrame) -> DataFrame:
    """Add a deterministic `listing_id`, or cast the column to bigint if it already exists.

    The ID is a 64-bit hash of the ad's content and its index among duplicates. It needs no sort
    and is stable across reordering, task retries and the arrival of other ads. With a billion
    ads, the probability of any collision is under 3%.
    """
    if "listing_id" in df.columns:
        return df.withColumn("listing_id", col("listing_id").cast("bigint"))
    num_copies = col("count")
    block_start = col("first")
    counts_df = df.groupBy(struct(*map(named, df.columns)).alias("ad")).count()
    block_starts = sequence(lit(1), num_copies, lit(_COPIES_PER_BLOCK))
    blocks_df = counts_df.withColumn("first", explode(block_starts))
    # Repartition heavily duplicated ads in blocks so that no single task explodes every copy.
    blocks_df = blocks_df.where(block_start == 1).union(
        blocks_df.where(block_start > 1).repartition("ad", "first")
    )
    copy_index = explode(
        sequence(block_start, least(block_start + _COPIES_PER_BLOCK - 1, num_copies))
    )
    digest = content_digest(col("copy"), *(col("ad")[name] for name in df.columns))
    listing_id = (
        conv(substring(digest, 1, 16), 16, -10).cast("bigint").alias("listing_id")
    )
    return blocks_df.withColumn("copy", copy_index).select(listing_id, "ad.*")
