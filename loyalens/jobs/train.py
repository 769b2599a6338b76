"""Training job: compare candidate churn and revenue models, save the best ones and segment the customers.

The output folder contains:

- ``models/churn``, ``models/value`` and ``models/segment``, each with its preprocessing
- ``segments/``: each customer's segment and first two principal component scores, sorted by ID
- ``segments.csv/``: the same data as CSV
- ``run_history/``: one row per fitted candidate, across all runs
- ``metrics.json``: the holdout metrics and the segment profiles, written last
"""

import logging
import uuid
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalens.ml import segmentation
from loyalens.ml.model import save_model
from loyalens.ml.selection import (
    CHURN,
    VALUE,
    ModelComparison,
    Task,
    compare_candidates,
)
from loyalens.ml.training import DEFAULT_SETTINGS, Hyperparameters
from loyalens.operators.cleaning import with_run_timestamp
from loyalens.runtime import run_concurrently
from loyalens.schemas import MODELING_TABLE, NUMERIC_FEATURES, SEGMENTS
from loyalens.sources.csv_files import write_csv
from loyalens.sources.reports import read_report, write_report
from loyalens.sources.stores import BatchTable
from loyalens.sources.tables import (
    Source,
    csv_parquet_cache,
    read_source,
    write_parquet,
)

MODELS = "models"
SEGMENT_TABLE = "segments"
SEGMENT_EXPORT = "segments.csv"
RUN_HISTORY = "run_history"
METRICS_REPORT = "metrics.json"
METRIC_DECIMALS = 4

_SECTION_TYPE = "map<string, map<string, double>>"
_REPORT_SCHEMA = (
    f"classification {_SECTION_TYPE}, best_classifier string, regression {_SECTION_TYPE}, best_regressor string,"
    f" segments {_SECTION_TYPE}"
)

log = logging.getLogger(__name__)


@csv_parquet_cache
def run_training(
    spark: SparkSession,
    source: Source,
    output_folder: str,
    settings: Hyperparameters = DEFAULT_SETTINGS,
) -> dict[str, Any]:
    """Train on a table of features and labels, such as the modeling table or the mart; return the report."""
    df = read_source(spark, source, MODELING_TABLE)
    churn_comparison, value_comparison, profiles = run_concurrently(
        spark,
        lambda: select_model(df, CHURN, output_folder, settings),
        lambda: select_model(df, VALUE, output_folder, settings),
        lambda: _publish_segments(df, output_folder, settings),
    )
    report = {
        CHURN.family: _round_metrics(churn_comparison),
        "best_classifier": churn_comparison.winner,
        VALUE.family: _round_metrics(value_comparison),
        "best_regressor": value_comparison.winner,
        "segments": profiles,
    }
    write_report(spark, report, f"{output_folder}/{METRICS_REPORT}")
    return report


def select_model(
    df: DataFrame,
    task: Task,
    output_folder: str,
    settings: Hyperparameters = DEFAULT_SETTINGS,
) -> ModelComparison:
    """Compare the task's candidates, save the best model without refitting, and log all runs."""
    spark = df.sparkSession
    comparison = compare_candidates(df, task, settings)
    save_model(
        spark,
        comparison.models[comparison.winner],
        f"{output_folder}/{MODELS}",
        task.name,
    )
    try:
        run_history(spark, output_folder).add(
            f"{task.name}-{uuid.uuid4().hex}", _build_run_records(spark, comparison)
        )
    except Exception:
        log.exception(
            "The %s runs could not be added to the history. Training goes on.",
            task.name,
        )
    return comparison


def run_history(spark: SparkSession, output_folder: str) -> BatchTable:
    return BatchTable(spark, f"{output_folder}/{RUN_HISTORY}", "comparison")


def build_leaderboard(runs_df: DataFrame, task: Task) -> DataFrame:
    """Return the task's runs from the run history, with one rounded column per metric."""
    metric_cols = [
        F.bround(F.col("metrics")[name], METRIC_DECIMALS).alias(name)
        for name in task.metrics
    ]
    task_runs_df = runs_df.filter(F.col("model_family") == task.family)
    return task_runs_df.select(
        "model", "run_name", "train_rows", "test_rows", *metric_cols, "selected"
    )


def write_segments(segments_df: DataFrame, output_folder: str) -> None:
    """Write segment assignments sorted by customer ID to enable data skipping on point lookups."""
    write_parquet(
        segments_df.orderBy("customer_id"), f"{output_folder}/{SEGMENT_TABLE}"
    )


def read_segments(spark: SparkSession, output_folder: str) -> DataFrame:
    return read_source(spark, f"{output_folder}/{SEGMENT_TABLE}", SEGMENTS)


def look_up_segment(
    spark: SparkSession, output_folder: str, customer_id: int
) -> int | None:
    """Return a customer's stored segment, or None. Parquet statistics prune the scan to a single page."""
    row = (
        read_segments(spark, output_folder)
        .filter(F.col("customer_id") == customer_id)
        .select("segment")
        .first()
    )
    return row and row.segment


def read_metrics(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the metrics report as rows of ``section``, ``name``, ``metric`` and ``value``."""
    sections_df = read_report(
        spark, f"{output_folder}/{METRICS_REPORT}", _REPORT_SCHEMA
    ).selectExpr(
        """stack(3,
            'classification', classification, best_classifier,
            'regression', regression, best_regressor,
            'segments', segments, NULL
        ) AS (section, entries, best)"""
    )
    metrics_expr = "IF(best IS NULL, figures, map_concat(figures, map('selected', double(name = best))))"
    entries_df = sections_df.selectExpr(
        "section", "best", "explode(entries) AS (name, figures)"
    )
    return entries_df.selectExpr(
        "section", "name", f"explode({metrics_expr}) AS (metric, value)"
    )


def _publish_segments(
    df: DataFrame, output_folder: str, settings: Hyperparameters
) -> dict[str, dict[str, float]]:
    model = segmentation.fit_segments(df, settings)
    save_model(df.sparkSession, model, f"{output_folder}/{MODELS}", "segment")
    segments_df = segmentation.assign_segments(df, model)
    components = segmentation.principal_components(segments_df, model.inputs)
    write_segments(
        segments_df.select("customer_id", "segment", *components), output_folder
    )
    write_csv(
        read_segments(df.sparkSession, output_folder),
        f"{output_folder}/{SEGMENT_EXPORT}",
    )
    profiles = sorted(segmentation.segment_profiles(segments_df).collect())
    return {
        str(row.segment): {name: row[name] for name in NUMERIC_FEATURES}
        for row in profiles
    }


def _round_metrics(comparison: ModelComparison) -> dict[str, dict[str, float | None]]:
    return {
        name: {
            metric: value and round(value, METRIC_DECIMALS)
            for metric, value in scores.items()
        }
        for name, scores in comparison.scores.items()
    }


def _build_run_records(spark: SparkSession, comparison: ModelComparison) -> DataFrame:
    runs = [
        {
            "run_name": f"{comparison.task.name}-{name}",
            "model_family": comparison.task.family,
            "model": name,
            "train_rows": comparison.train_rows,
            "test_rows": comparison.test_rows,
            "selected": name == comparison.winner,
        }
        for name in comparison.scores
    ]
    metrics = pa.array(
        list(comparison.scores.values()), pa.map_(pa.string(), pa.float64())
    )
    arrow_table = pa.Table.from_pylist(runs).append_column("metrics", metrics)
    return with_run_timestamp(
        spark.createDataFrame(arrow_table).coalesce(1), "logged_at"
    )
