"""Run each streaming job over the currently available files and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from loyalens.plans import model_store_path
from loyalens.runtime import new_workspace_path
from loyalens.schemas import (
    CUSTOMERS,
    EVENTS,
    EXPERIMENTS,
    MODELING_TABLE,
    PREDICTIONS,
    REQUESTS,
    TRANSACTIONS,
)
from loyalens.sources.tables import read_table, stream_table
from loyalens.streaming import facts, results, scoring


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score or reject each incoming churn and revenue request."""
    output_dir = new_workspace_path(spark, "score-stream")
    requests = stream_table(spark, data_dir, REQUESTS)
    scoring.score_requests(
        requests, model_store_path(spark, data_dir), output_dir
    ).awaitTermination()
    return scoring.read_responses(spark, output_dir).drop("bad_field", "body")


def event_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the event stream and return daily counts of accepted and quarantined events."""
    output_dir = new_workspace_path(spark, "event-stream")
    events = stream_table(spark, data_dir, EVENTS)
    facts.ingest_events(
        events, read_table(spark, data_dir, CUSTOMERS), output_dir
    ).awaitTermination()
    return facts.ingested_by_day(spark, output_dir)


def customer_features_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current behavioural features for each customer id with recent events or transactions."""
    output_dir = new_workspace_path(spark, "feature-stream")
    events, transactions = (
        stream_table(spark, data_dir, table) for table in (EVENTS, TRANSACTIONS)
    )
    facts.track_features(events, transactions, output_dir).awaitTermination()
    return facts.live_features(spark, output_dir).read()


def ab_test_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current lift, confidence interval and recommendation for each experiment."""
    output_dir = new_workspace_path(spark, "experiment-stream")
    results.track_experiments(
        stream_table(spark, data_dir, EXPERIMENTS), output_dir
    ).awaitTermination()
    return results.live_experiments(spark, output_dir).read()


def latest_predictions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest predictions for each customer."""
    output_dir = new_workspace_path(spark, "prediction-stream")
    results.track_predictions(
        stream_table(spark, data_dir, PREDICTIONS), output_dir
    ).awaitTermination()
    return results.latest_predictions(spark, output_dir).read()


def request_drift_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily feature drift (PSI) of scoring requests relative to the training table."""
    output_dir = new_workspace_path(spark, "drift-stream")
    requests = stream_table(spark, data_dir, REQUESTS)
    results.track_request_drift(
        requests, read_table(spark, data_dir, MODELING_TABLE), output_dir
    ).awaitTermination()
    return results.request_drift(spark, output_dir).read()
