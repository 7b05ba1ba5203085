"""Corpus tables, each stored as a file or directory at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.tables import require_columns, table_path

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
    "conversations": ("conv_id", "turn", "role", "text"),
}

# Spark's default batch sizes suit short rows. With long texts they cause executor memory pressure.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with all its columns and validate that the required ones are present."""
    use_small_batches(spark)
    df = spark.read.parquet(table_path(data_dir, name))
    require_columns(df, REQUIRED_COLUMNS[name], name)
    return df


def use_small_batches(spark: SparkSession) -> None:
    """Reduce Parquet and Arrow batch sizes for long texts, unless already set on the session."""
    for key, value in _SMALL_BATCH_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
