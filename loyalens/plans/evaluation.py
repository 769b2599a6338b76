"""Evaluation of stored predictions and deployed models against observed outcomes."""

from pyspark.sql import DataFrame, SparkSession

from loyalens.ml.model import load_models
from loyalens.ml.selection import compare_churn_models
from loyalens.operators import backtest, metrics, predictions
from loyalens.plans import CHURN_MODELS, model_store_path
from loyalens.schemas import (
    CHURN_LABEL,
    CUSTOMERS,
    DEFAULT_AS_OF,
    EVENTS,
    MODELING_TABLE,
    PREDICTIONS,
    SNAPSHOTS,
    TRANSACTIONS,
    VALUE_LABEL,
)
from loyalens.sources.tables import read_table, read_tables


def _read_churn_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.join_churn_outcomes(
        *read_tables(spark, data_dir, PREDICTIONS, MODELING_TABLE)
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact metrics for stored churn scores, per scoring day and overall (null ``scored_on``)."""
    pairs = metrics.with_overall_group(_read_churn_pairs(spark, data_dir), "scored_on")
    results = metrics.classification_metrics(
        pairs, CHURN_LABEL, "churn_probability", ["scored_on"]
    )
    return results.drop("flagged_share")


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics at every possible high-risk threshold."""
    return metrics.threshold_curve(
        _read_churn_pairs(spark, data_dir), CHURN_LABEL, "churn_probability"
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC-AUC of stored churn scores by plan and region, to within 0.005."""
    pairs = _read_churn_pairs(spark, data_dir)
    return metrics.approximate_roc_auc(
        pairs, CHURN_LABEL, "churn_probability", ["plan", "region"]
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for stored revenue predictions, per scoring day and overall (null ``scored_on``)."""
    pairs = predictions.join_value_outcomes(
        *read_tables(spark, data_dir, PREDICTIONS, MODELING_TABLE)
    )
    pairs = metrics.with_overall_group(pairs, "scored_on")
    return metrics.regression_metrics(
        pairs, VALUE_LABEL, "predicted_value", ["scored_on"]
    )


def saved_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the deployed churn model with its challenger on every labelled snapshot."""
    models = dict(
        zip(
            CHURN_MODELS,
            load_models(spark, model_store_path(spark, data_dir), *CHURN_MODELS),
        )
    )
    return compare_churn_models(
        read_table(spark, data_dir, SNAPSHOTS), models, "snapshot_date"
    ).selectExpr(
        "snapshot_date",
        "model_name",
        "n",
        "roc_auc",
        "brier",
        "flagged_share AS high_risk_share",
        "is_best",
    )


def prediction_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest stored churn and revenue predictions against the next 30 days of events and payments."""
    return backtest.backtest(
        *read_tables(spark, data_dir, PREDICTIONS, CUSTOMERS, EVENTS, TRANSACTIONS),
        DEFAULT_AS_OF
    )
