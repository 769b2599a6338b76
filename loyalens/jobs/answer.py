"""Batch request job: process a table of scoring service requests using published models and results.

Writes one JSON response per request to ``answers/``. The ``status`` is ``ok``, ``invalid`` if the request body
fails validation (see ``bad_field``), or ``not_found`` for an unknown id or endpoint.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loyalens.jobs import experiment
from loyalens.ml.model import load_models
from loyalens.ml.scoring import answer_scoring_requests
from loyalens.operators.requests import (
    SCORING_ENDPOINTS,
    lookup_responses,
    dedupe_requests,
    filter_by_endpoint,
)
from loyalens.schemas import REQUESTS, SEGMENTS
from loyalens.sources.reports import read_records, write_records
from loyalens.sources.tables import Source, csv_parquet_cache, read_source

ANSWERS = "answers"

_SCHEMA = (
    "request_id bigint, endpoint string, status string, churn_probability double, high_risk boolean,"
    " predicted_next_30d_revenue double, segment int, bad_field string,"
    f" experiment struct<{experiment.RESULT_SCHEMA}>"
)


@csv_parquet_cache
def answer_requests(
    spark: SparkSession,
    source: Source,
    model_store: str,
    segments: Source,
    results_folder: str,
    output_folder: str,
) -> None:
    """Write responses using saved models, a segment table and the experiment job's output. All three must exist."""
    requests = read_source(spark, source, REQUESTS)
    scores = dedupe_requests(
        answer_scoring_requests(
            requests, *load_models(spark, model_store, "churn", "value")
        )
    )
    segment_lookup = read_source(spark, segments, SEGMENTS).select(
        "customer_id", "segment"
    )
    segment_responses = lookup_responses(
        filter_by_endpoint(requests, "segment"), segment_lookup, "customer_id"
    )
    results = experiment.look_up_results(
        filter_by_endpoint(requests, "experiment"), results_folder
    )
    is_known_endpoint = (
        F.col("endpoint")
        .isin(*SCORING_ENDPOINTS, "segment", "experiment")
        .eqNullSafe(True)
    )

    status = F.expr("IF(found, 'ok', 'not_found') AS status")
    result_struct = F.when(
        F.col("found"), F.struct(*results.drop("request_id", "found").columns)
    )
    response_dfs = [
        scores.withColumn("status", F.expr("IF(bad_field IS NULL, 'ok', 'invalid')")),
        segment_responses.select(
            "request_id", F.lit("segment").alias("endpoint"), status, "segment"
        ),
        results.select(
            "request_id",
            F.lit("experiment").alias("endpoint"),
            status,
            result_struct.alias("experiment"),
        ),
        requests.filter(~is_known_endpoint)
        .selectExpr("request_id", "endpoint", "'not_found' AS status")
        .distinct(),
    ]
    responses = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), response_dfs
    )
    write_records(
        responses.select(StructType.fromDDL(_SCHEMA).names),
        f"{output_folder}/{ANSWERS}",
    )


def read_answers(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the stored responses. Experiment responses include the full nested result."""
    return read_records(spark, f"{output_folder}/{ANSWERS}", _SCHEMA)


def read_flat_answers(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read and flatten the stored responses, adding one row per experiment segment."""
    responses = read_answers(spark, output_folder)
    return experiment.flatten_results(
        responses.select("*", "experiment.*"), responses.drop("experiment").columns
    )
