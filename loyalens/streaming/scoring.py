"""Streaming inference for churn and revenue scoring requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loyalens.ml.model import load_models
from loyalens.ml.scoring import answer_scoring_requests
from loyalens.schemas import ANSWER_SCHEMA
from loyalens.streaming.control import start

LIVE_RESPONSES = "live_answers"


def score_requests(
    requests_df: DataFrame,
    model_store: str,
    output_folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append one response per incoming request. Rejected requests retain their ``bad_field`` and ``body``.

    Models are loaded once, before the query starts. The query is stateless, and the file sink's commit log
    gives exactly-once output for each micro-batch.
    """
    spark = requests_df.sparkSession
    responses_df = answer_scoring_requests(
        requests_df, *load_models(spark, model_store, "churn", "value")
    )
    writer = responses_df.writeStream.format("parquet").option(
        "path", f"{output_folder}/{LIVE_RESPONSES}"
    )
    return start(spark, writer, output_folder, LIVE_RESPONSES, every)


def read_responses(spark: SparkSession, output_folder: str) -> DataFrame:
    return spark.read.schema(ANSWER_SCHEMA).parquet(f"{output_folder}/{LIVE_RESPONSES}")
