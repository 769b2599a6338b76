"""Prediction log queries: latest scores per customer, joins to outcomes, and retention targeting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loyalens.functions.numeric import is_finite
from loyalens.operators.cleaning import dedupe_customers
from loyalens.operators.joins import join_lookup, join_per_customer
from loyalens.operators.metrics import HIGH_RISK_THRESHOLD
from loyalens.schemas import CHURN_LABEL, VALUE_LABEL

_HAS_PROBABILITY = "churn_probability >= 0 AND churn_probability <= 1"


def with_scoring_day(predictions: DataFrame) -> DataFrame:
    return predictions.withColumn("scored_on", F.col("scored_at").cast("date"))


def join_churn_outcomes(predictions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Join each valid churn probability to the customer's observed churn label."""
    labels = outcomes.filter(F.col(CHURN_LABEL).isin(0, 1)).select(
        "customer_id", CHURN_LABEL, "plan", "region"
    )
    scores = with_scoring_day(predictions).select(
        "customer_id", "scored_on", "churn_probability"
    )
    return join_lookup(scores.filter(_HAS_PROBABILITY), labels, "customer_id")


def join_value_outcomes(predictions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Join each finite revenue prediction to the customer's observed revenue."""
    labels = outcomes.filter(is_finite(VALUE_LABEL)).select("customer_id", VALUE_LABEL)
    scores = with_scoring_day(predictions).select(
        "customer_id", "scored_on", "predicted_value"
    )
    return join_lookup(
        scores.filter(is_finite("predicted_value")), labels, "customer_id"
    )


def latest_predictions(predictions: DataFrame) -> DataFrame:
    """Return the latest prediction for each customer from a batch or streaming DataFrame.

    Ties on ``scored_at`` are broken by highest probability, then highest value, then highest segment.
    Numbers take precedence over NaN, and NaN over null.
    """

    def sort_key_sql(name: str) -> str:
        return f"NOT isnan({name}) AND {name} IS NOT NULL AS has_{name}, {name}"

    latest = f"max(struct(scored_at, {sort_key_sql('churn_probability')}, {sort_key_sql('predicted_value')}, segment))"
    return (
        predictions.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(F.expr(latest).alias("newest"))
        .select("customer_id", "newest.*")
        .drop("has_churn_probability", "has_predicted_value")
    )


def get_latest_segments(predictions: DataFrame) -> DataFrame:
    """Return the latest non-null ``segment`` for each customer, breaking ties by lowest segment."""
    return (
        predictions.dropna(subset=["customer_id", "segment"])
        .groupBy("customer_id")
        .agg(F.expr("max_by(segment, struct(scored_at, -bigint(segment))) AS segment"))
    )


def retention_targets(
    predictions: DataFrame, customers: DataFrame, per_region: int = 100
) -> DataFrame:
    """Return each region's top high-risk customers by revenue at risk, using their latest valid scores.

    Spark applies the rank limit in every task before the shuffle, so no task receives a whole region.
    """
    latest_scores = (
        predictions.filter(_HAS_PROBABILITY)
        .filter(is_finite("predicted_value"))
        .groupBy("customer_id")
        .agg(
            F.max(F.struct("scored_at", "churn_probability", "predicted_value")).alias(
                "score"
            )
        )
        .select("customer_id", "score.*")
    )
    rank_window = Window.partitionBy("region").orderBy(
        F.desc("revenue_at_risk"), "customer_id"
    )
    high_risk_df = latest_scores.filter(
        F.col("churn_probability") >= HIGH_RISK_THRESHOLD
    )
    return (
        join_per_customer(high_risk_df, dedupe_customers(customers), how="inner")
        .withColumn(
            "revenue_at_risk",
            F.expr("churn_probability * greatest(predicted_value, 0)"),
        )
        .withColumn("target_rank", F.row_number().over(rank_window))
        .filter(F.col("target_rank") <= per_region)
        .select(
            "customer_id",
            "region",
            "target_rank",
            "churn_probability",
            "revenue_at_risk",
        )
    )
