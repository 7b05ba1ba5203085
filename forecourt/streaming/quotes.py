"""Streaming jobs that score incoming valuation requests."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from forecourt.models import model_store, scoring
from forecourt.storage.scratch import checkpoint
from forecourt.streaming.runner import StreamJob, StreamOptions, first_deliveries


def score_requests_stream(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Score every delivered request with the model that is current when the stream starts.

    Responses are appended to the Parquet folder `streamed_answers`. The query is stateless.
    """
    job = StreamJob(spark, data_dir, **options)
    model = job.current_model()
    scored_df = scoring.score_requests(
        job.stream("valuation_requests"), model, job.settings
    )
    responses = scored_df.select("request_id", *scoring.RESPONSE_COLUMNS)
    path = job.out_path("streamed_answers")
    job.run(
        "streamed_answers", responses.writeStream.format("parquet").option("path", path)
    )
    return spark.read.schema(responses.schema).parquet(path)


def model_rollout_stream(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Deduplicate requests and score each with the model version active at request time.

    Saved models are reloaded for every micro-batch, so a release needs no restart. Responses are
    appended to `rollout_answers`. A request that predates all versions gets the error `no_model`.
    """
    job = StreamJob(spark, data_dir, **options)
    responses = job.output("rollout_answers")

    def score_batch(batch_df: DataFrame, tag: str) -> None:
        # Consume the whole batch, even on a replay, so that Spark commits its deduplication state.
        requests = checkpoint(batch_df)
        models = model_store.load_versions(spark, job.model_dir)
        versioned_df = requests.withColumn(
            "model_version", models.in_service_at(col("requested_at"))
        )
        scored_df = scoring.score_requests(versioned_df, models, job.settings)
        error = when(col("model_version").isNull(), "no_model").otherwise(col("error"))
        columns = (
            "request_id",
            "model_version",
            error.alias("error"),
            "predicted_price",
        )
        responses.append(scored_df.select(*columns), tag)

    requests = first_deliveries(job.stream("valuation_requests"), "request_id")
    job.for_each_batch("rollout_answers", requests, score_batch, large_state=True)
    return responses.read()
