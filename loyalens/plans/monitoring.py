"""Feature and score drift monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalens.jobs import etl, monitor
from loyalens.ml.model import load_model
from loyalens.ml.segmentation import segment_transitions
from loyalens.operators import drift
from loyalens.operators.predictions import with_scoring_day
from loyalens.operators.quantiles import approximate_quantiles
from loyalens.plans import model_store_path
from loyalens.runtime import new_workspace_path
from loyalens.schemas import (
    MODELING_TABLE,
    MONITORED_FEATURES,
    NUMERIC_FEATURES,
    PREDICTIONS,
    SNAPSHOTS,
)
from loyalens.sources.tables import read_table, read_tables

MONITORED_SCORES = ("churn_probability", "predicted_value")


def _fit_training_baseline(spark: SparkSession, data_dir: str) -> drift.Baseline:
    return drift.fit_baseline(
        read_table(spark, data_dir, MODELING_TABLE), MONITORED_FEATURES
    )


def monitoring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitoring job on two halves of the modeling table and return its report."""
    output_dir = new_workspace_path(spark, "monitoring")
    monitor.run_monitoring(
        spark, read_table(spark, data_dir, MODELING_TABLE), output_dir
    )
    return monitor.read_monitoring_rows(spark, output_dir)


def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare baseline and current counts and shares in each feature's training decile bins."""
    return drift.compare_bins(
        read_table(spark, data_dir, SNAPSHOTS), _fit_training_baseline(spark, data_dir)
    )


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PSI, missing rate and out-of-range share for each snapshot against the training baseline."""
    snapshots = read_table(spark, data_dir, SNAPSHOTS)
    baseline = _fit_training_baseline(spark, data_dir)
    drift_metrics = drift.measure_drift(snapshots, baseline, ["snapshot_date"])
    return drift_metrics.select(
        "snapshot_date", "feature", "psi", "missing_rate", "out_of_range_share"
    )


def mart_training_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew between the training data and features built from the raw tables."""
    drift_metrics = drift.measure_drift(
        etl.build_mart(spark, data_dir), _fit_training_baseline(spark, data_dir)
    )
    return drift_metrics.select(
        "feature", "psi", "out_of_range_share", "baseline_mean", "current_mean"
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily PSI for churn and revenue scores, using the first scoring day as the baseline."""
    prediction_log = with_scoring_day(read_table(spark, data_dir, PREDICTIONS))
    (first_day,) = prediction_log.agg(F.min("scored_on")).first()
    baseline = drift.fit_baseline(
        prediction_log.filter(F.col("scored_on") == first_day), MONITORED_SCORES
    )
    drift_metrics = drift.measure_drift(prediction_log, baseline, ["scored_on"])
    return drift_metrics.selectExpr("scored_on", "feature AS score_name", "n", "psi")


def approx_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PSI over all snapshots combined, using approximate deciles with unbounded outer bins."""
    baseline = drift.fit_unbounded_baseline(
        read_table(spark, data_dir, MODELING_TABLE), MONITORED_FEATURES
    )
    drift_metrics = drift.measure_drift(
        read_table(spark, data_dir, SNAPSHOTS), baseline
    )
    return drift_metrics.selectExpr(
        "feature", "slice(edges, 2, size(edges) - 2) AS edges", "psi"
    )


def approx_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the deciles of each numeric feature per snapshot, with at most 0.1% rank error."""
    sketches = approximate_quantiles(
        read_table(spark, data_dir, SNAPSHOTS), NUMERIC_FEATURES, ["snapshot_date"]
    )
    deciles = sketches.selectExpr("*", "posexplode(quantiles) AS (position, value)")
    return deciles.selectExpr(
        "snapshot_date", "feature", "position + 1 AS decile", "n", "value"
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute segment transitions between consecutive snapshots and their churn rates, using the deployed model."""
    model = load_model(spark, model_store_path(spark, data_dir), "segment")
    return segment_transitions(
        *read_tables(spark, data_dir, MODELING_TABLE, SNAPSHOTS), model
    )
