"""Jobs that run the corpus operators on a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit

from forecourt.llm import (
    archive_reader,
    archive_writer,
    chat,
    decontamination,
    language,
    licenses,
    mixing,
    near_duplicates,
    page_differencing,
    quality,
    sharding,
)
from forecourt.llm.tables import read_table
from forecourt.llm.text_statistics import STATISTIC_TYPES
from forecourt.storage import scratch

SHARDS = 40
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3

_RECORD_HEADER_BYTES = 16


def shard_documents(
    spark: SparkSession, data_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Assign each document a shard and slot, and report its shard if one more shard were added.

    Uses the `key` placement strategy, which depends only on the id and the shard count. `size` is
    the stored record size, and `text_crc32` is a checksum for readers. Null text counts as empty.
    """
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("bigint") + _RECORD_HEADER_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    sharded = scratch.stage(
        sharding.assign_shards(records, sharding.build_balanced_tree(shards))
    )
    grown_shard = sharding.shard_for_key(
        col("doc_id"), sharding.build_balanced_tree(shards + 1)
    )
    return sharding.assign_slots(sharded, records.columns).select(
        *records.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        grown_shard.alias("grown_shard"),
        "region",
        "rack",
    )


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched item and its location."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.flag_leaks(documents, benchmark).drop("text")


def format_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as one training text with its loss mask spans."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% holdout split."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    model = language.train_language_model(documents.where(~is_held_out()))
    predictions = language.identify_languages(documents, model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    n_chars = length("text").cast("bigint").alias("n_chars")
    extracted = page_differencing.extract_main_text(pages)
    return extracted.select("page_id", "url", "text", n_chars, "template_lines")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the mix, along with its source's size and target."""
    return build_production_mix(read_table(spark, data_dir, "documents")).repetitions()


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to web archives, then read them back and return the record metadata.

    If `out_dir` is not set, the archives are written to a new directory in `spark.checkpoint.dir`.
    """
    archive_dir = out_dir or scratch.unique_scratch_path(spark, "archives")
    manifest = archive_writer.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir
    )
    records = archive_reader.read_records(
        archive_reader.read_index(manifest), payloads=False
    )
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )
    return records.select(*columns)


def scan_for_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the license notices in each document and the strictest terms among them."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "licenses", "terms", "matches")


def group_near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Label each document with the lowest id in its connected component of near duplicates."""
    documents = read_table(spark, data_dir, "documents")
    return near_duplicates.find_near_duplicates(
        documents, near_duplicates.SimilarityConfig(threshold)
    )


def assess_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess document quality using the base rules and language profiles fitted on the corpus."""
    documents = read_table(spark, data_dir, "documents")
    assessed = quality.assess_quality(documents, quality.fit_profiles(documents))
    profile_columns = ("profile", "class_distance", "word_distance")
    return assessed.select("doc_id", *STATISTIC_TYPES, "kept", *profile_columns)


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from language model training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def build_production_mix(documents: DataFrame) -> mixing.Mix:
    """Plan a corpus-sized mix, assigning `SOURCE_WEIGHTS` to the sources round-robin."""
    corpus = mixing.MeasuredCorpus.of(documents)
    weights = mixing.assign_cyclic_weights(corpus.sources, SOURCE_WEIGHTS)
    return mixing.Mix.plan(corpus, weights, max_epochs=MAX_EPOCHS)
