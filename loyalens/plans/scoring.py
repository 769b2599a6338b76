"""Batch scoring and request serving using the deployed models and stored predictions."""

from pyspark.sql import DataFrame, SparkSession

from loyalens.jobs import answer, experiment, score, train
from loyalens.ml import scoring, segmentation
from loyalens.ml.model import load_model
from loyalens.operators import predictions
from loyalens.operators.requests import (
    lookup_responses,
    dedupe_requests,
    filter_by_endpoint,
    validate_bodies,
)
from loyalens.plans import model_store_path
from loyalens.runtime import new_workspace_path, run_concurrently
from loyalens.schemas import (
    CUSTOMERS,
    DEFAULT_AS_OF,
    EXPERIMENTS,
    FEATURES,
    MODELING_TABLE,
    PREDICTIONS,
    REQUESTS,
)
from loyalens.sources.tables import read_table, read_tables

RUN_ID = f"as-of-{DEFAULT_AS_OF.date()}"


def validate_scoring_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scoring request's validation result and, if it is valid, its parsed features."""
    validated_df = score.validate_and_store_requests(
        read_table(spark, data_dir, REQUESTS), new_workspace_path(spark, "requests")
    )
    return validated_df.select("request_id", "is_valid", "bad_field", *FEATURES)


def _valid_requests(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    valid_df = validate_bodies(
        filter_by_endpoint(read_table(spark, data_dir, REQUESTS), endpoint)
    ).filter("is_valid")
    return dedupe_requests(valid_df.select("request_id", *FEATURES))


def score_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn probability and high-risk flag for each valid churn request."""
    probability = scoring.churn_probability(
        load_model(spark, model_store_path(spark, data_dir), "churn")
    )
    scored_df = _valid_requests(spark, data_dir, "churn").select(
        "request_id", probability.alias("churn_probability")
    )
    return scored_df.withColumn("high_risk", scoring.is_high_risk())


def score_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted revenue for each valid value request."""
    revenue = scoring.predicted_value(
        load_model(spark, model_store_path(spark, data_dir), "value")
    )
    return _valid_requests(spark, data_dir, "value").select(
        "request_id", revenue.alias("predicted_next_30d_revenue")
    )


def segment_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the customer's latest segment in the prediction log for each segment request."""
    requests, prediction_log = read_tables(spark, data_dir, REQUESTS, PREDICTIONS)
    return lookup_responses(
        filter_by_endpoint(requests, "segment"),
        predictions.get_latest_segments(prediction_log),
        "customer_id",
    )


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and feature means for each segment of the deployed model."""
    model = load_model(spark, model_store_path(spark, data_dir), "segment")
    segmented_df = segmentation.assign_segments(
        read_table(spark, data_dir, MODELING_TABLE), model
    )
    return segmentation.segment_profiles(segmented_df)


def predictions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a predictions table from the log, append scores for the modeling table and return the new run."""
    models = score.load_scoring_models(spark, model_store_path(spark, data_dir))
    prediction_log, features = read_tables(spark, data_dir, PREDICTIONS, MODELING_TABLE)
    output_dir = new_workspace_path(spark, "predictions")
    table = score.predictions_table(spark, output_dir)
    run_concurrently(
        spark,
        lambda: table.add("earlier-runs", prediction_log),
        lambda: score.append_scores(features, models, output_dir, RUN_ID),
    )
    return table.read([RUN_ID])


def mart_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's churn probability, revenue and segment from the raw tables."""
    output_dir = new_workspace_path(spark, "predictions")
    score.score_raw_tables(
        spark, data_dir, model_store_path(spark, data_dir), output_dir, RUN_ID
    )
    return score.predictions_table(spark, output_dir).read([RUN_ID]).drop("scored_at")


def retention_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 high-risk customers in each region by revenue at risk."""
    return predictions.retention_targets(
        *read_tables(spark, data_dir, PREDICTIONS, CUSTOMERS)
    )


def answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish segments and experiment results, then serve all four endpoints from the stored models and results."""
    requests, features, exposures = read_tables(
        spark, data_dir, REQUESTS, MODELING_TABLE, EXPERIMENTS
    )
    output_dir = new_workspace_path(spark, "serving")
    model_store = model_store_path(spark, data_dir)
    segmented_df = segmentation.assign_segments(
        features, load_model(spark, model_store, "segment")
    )
    run_concurrently(
        spark,
        lambda: train.write_segments(
            segmented_df.select("customer_id", "segment"), output_dir
        ),
        lambda: experiment.run_experiments(spark, exposures, output_dir),
    )
    answer.answer_requests(
        spark,
        requests,
        model_store,
        train.read_segments(spark, output_dir),
        output_dir,
        output_dir,
    )
    return answer.read_flat_answers(spark, output_dir).select(
        *(
            "request_id",
            "endpoint",
            "status",
            "churn_probability",
            "high_risk",
            "predicted_next_30d_revenue",
        ),
        *(
            "segment",
            "segment_hint",
            "control_rate",
            "treatment_rate",
            "absolute_lift",
            "relative_lift",
        ),
        *(
            "ci95_low",
            "ci95_high",
            "p_value",
            "significant",
            "sample_size_per_arm_for_3pp_lift",
            "recommendation",
        ),
    )
