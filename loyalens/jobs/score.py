"""Scoring jobs: append batch scores to the predictions table and validate scoring requests."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalens.ml.model import Model, load_models
from loyalens.ml.scoring import score_customers
from loyalens.operators.cleaning import (
    complete_rows,
    dedupe_customers,
    with_run_timestamp,
)
from loyalens.operators.features import customer_features
from loyalens.operators.requests import (
    SCORING_ENDPOINTS,
    dedupe_requests,
    filter_by_endpoint,
    validate_bodies,
)
from loyalens.runtime import run_concurrently
from loyalens.schemas import (
    CUSTOMERS,
    DEFAULT_AS_OF,
    EVENTS,
    FEATURES,
    PREDICTIONS,
    TRANSACTIONS,
)
from loyalens.sources.stores import BatchTable
from loyalens.sources.tables import csv_parquet_cache, read_tables, write_parquet

PREDICTIONS_TABLE = "predictions"
UNSCORED = "unscored_customers"
SCREENED_REQUESTS = "screened_requests"

# Customer columns that must be non-null to build all model features.
_REQUIRED_FIELDS = ("signup_date", "plan", "region")


def predictions_table(spark: SparkSession, output_folder: str) -> BatchTable:
    """Return the table of all scores in the declared predictions schema, with one batch per run."""
    return BatchTable(spark, f"{output_folder}/{PREDICTIONS_TABLE}", "run")


def unscored_customers(spark: SparkSession, output_folder: str) -> BatchTable:
    """Return the table of customers that each run could not score, with the ``reason``."""
    return BatchTable(spark, f"{output_folder}/{UNSCORED}", "run")


def load_scoring_models(spark: SparkSession, model_store: str) -> list[Model]:
    """Load the churn, value and segment models. Call this first so a missing model fails before any write."""
    return load_models(spark, model_store, "churn", "value", "segment")


def append_scores(
    features_df: DataFrame,
    models: list[Model],
    output_folder: str,
    run_id: str,
    scored_at: datetime | None = None,
) -> None:
    """Score the complete rows and append them as run ``run_id``, unless that run already exists."""
    scores_df = with_run_timestamp(
        score_customers(complete_rows(features_df), *models), "scored_at", scored_at
    )
    predictions_table(features_df.sparkSession, output_folder).add(
        run_id, scores_df.select(PREDICTIONS.columns)
    )


@csv_parquet_cache
def score_raw_tables(
    spark: SparkSession,
    input_folder: str,
    model_store: str,
    output_folder: str,
    run_id: str,
    as_of: datetime = DEFAULT_AS_OF,
) -> None:
    """Build features for every customer, labelled or not, and append their scores as run ``run_id``."""
    models = load_scoring_models(spark, model_store)
    customers_df, events_df, transactions_df = read_tables(
        spark, input_folder, CUSTOMERS, EVENTS, TRANSACTIONS
    )
    features_df = customer_features(customers_df, events_df, transactions_df, as_of)
    reason = F.concat_ws(
        ", ", *[F.when(F.isnull(name), f"no {name}") for name in _REQUIRED_FIELDS]
    )
    unscorable_df = (
        dedupe_customers(customers_df)
        .withColumn("reason", reason)
        .filter("reason != ''")
    )
    run_concurrently(
        spark,
        lambda: append_scores(features_df, models, output_folder, run_id),
        lambda: unscored_customers(spark, output_folder).add(run_id, unscorable_df),
    )


def validate_and_store_requests(
    requests_df: DataFrame, output_folder: str
) -> DataFrame:
    """Validate and deduplicate scoring requests, then write and return the validation results.

    Rejected requests are written to ``screened_requests/is_valid=false`` with their ``body`` and ``bad_field``.
    """
    validated_df = validate_bodies(
        filter_by_endpoint(requests_df, *SCORING_ENDPOINTS)
    ).selectExpr(
        "request_id",
        "endpoint",
        "bad_field",
        *FEATURES,
        "IF(is_valid, NULL, body) AS body",
        "is_valid",
    )
    folder = f"{output_folder}/{SCREENED_REQUESTS}"
    write_parquet(dedupe_requests(validated_df), folder, ["is_valid"])
    return requests_df.sparkSession.read.schema(validated_df.schema).parquet(folder)
