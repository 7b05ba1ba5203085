"""Five-stage pipeline that turns raw documents into a sharded training mix.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages
except the last preserve the input columns, and none modifies document text. Empty input produces
empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forecourt.llm import decontamination, jobs, language, near_duplicates, sharding
from forecourt.llm.tables import read_table, use_small_batches
from forecourt.storage.scratch import release, stage_and_clean_up


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labels and drop documents it cannot confidently classify.

    Drops null text, text without letters, gibberish and scripts not seen in training. A null or
    incorrect label does not cause a document to be dropped, even if no document is labelled.
    """
    use_small_batches(spark)
    model = language.train_language_model(
        docs, language.TrainingConfig(other_windows=8)
    )
    return language.filter_by_language_score(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by five-word shingle similarity (>= 0.8), keeping the lowest ID per cluster."""
    use_small_batches(spark)
    return near_duplicates.drop_near_duplicates(
        docs, near_duplicates.SimilarityConfig(threshold=0.8)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return decontamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document appears zero to three times."""
    return jobs.build_production_mix(docs).documents()


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the `shard`, `region`, `rack` and `slot` (position within the shard) columns."""
    sharded_df = sharding.assign_shards(docs, sharding.build_balanced_tree(jobs.SHARDS))
    return sharding.assign_slots(sharded_df, ["doc_id"])


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is materialized as Parquet in shared storage, so executor loss never forces
    an earlier stage to be recomputed. Intermediate output is deleted once the next stage completes.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        previous_df = docs
        docs = stage_and_clean_up(spark, partial(stage_fn, spark, docs, sf_dir))
        release(previous_df)
    return docs
