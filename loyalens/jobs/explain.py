"""Model explanation job: compute SHAP feature importance for the churn and revenue models.

Writes each task's full ranking to ``<task>_shap_importance.csv`` and the top features of every task
to ``shap_report.json``.
"""

import logging
from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from loyalens.ml.attributions import feature_importance, sampled_background
from loyalens.ml.model import load_model
from loyalens.operators.cleaning import complete_rows
from loyalens.operators.sampling import sample_n
from loyalens.runtime import checkpoint_df, run_concurrently
from loyalens.schemas import FEATURES, MODELING_TABLE
from loyalens.sources.reports import read_report, write_csv_report, write_report
from loyalens.sources.tables import Source, csv_parquet_cache, read_source

REPORT = "shap_report.json"
TASKS = ("churn", "value")
SAMPLE_SIZE = 400
NUM_TOP_FEATURES = 10

log = logging.getLogger(__name__)


@csv_parquet_cache
def run_explanation(
    spark: SparkSession,
    source: Source,
    model_store: str,
    output_folder: str,
    sample_size: int | None = SAMPLE_SIZE,
    tasks: Sequence[str] = TASKS,
) -> dict[str, Any]:
    """Explain the saved models in ``tasks`` on a deterministic sample, or on all rows if ``sample_size`` is None.

    A failed task is reported as skipped, with the reason, and does not stop the other tasks.
    """
    features_df = complete_rows(read_source(spark, source, MODELING_TABLE)).select(
        "customer_id", *FEATURES
    )
    if sample_size is not None:
        features_df = checkpoint_df(sample_n(features_df, sample_size))

    def explain_task(task: str) -> list[dict[str, Any]] | dict[str, str]:
        try:
            model = load_model(spark, model_store, task)
            ranking = feature_importance(
                features_df, model, sampled_background(features_df, model)
            ).collect()
        except Exception as error:
            log.warning("Skipping the explanation of %s: %s", task, error)
            return {"status": "skipped", "reason": str(error)}
        ranking.sort(key=lambda row: row.importance_rank)
        importances = [
            {"feature": row.feature, "mean_abs_shap": row.mean_abs_shap}
            for row in ranking
        ]
        write_csv_report(
            spark, importances, f"{output_folder}/{task}_shap_importance.csv"
        )
        return importances[:NUM_TOP_FEATURES]

    report = dict(
        zip(
            tasks,
            run_concurrently(spark, *[partial(explain_task, task) for task in tasks]),
        )
    )
    write_report(spark, report, f"{output_folder}/{REPORT}")
    return report


def read_top_features(
    spark: SparkSession, output_folder: str, tasks: Sequence[str] = TASKS
) -> DataFrame:
    """Read the SHAP report as one row per task and top feature. Skipped tasks produce no rows."""
    report_df = read_report(
        spark,
        f"{output_folder}/{REPORT}",
        ", ".join(f"`{task}` string" for task in tasks),
    )
    return (
        report_df.unpivot([], None, "task", "entry")
        .selectExpr(
            "task",
            "posexplode(from_json(entry, 'array<struct<feature string, mean_abs_shap double>>'))",
        )
        .filter("col.feature IS NOT NULL")
        .selectExpr(
            "task", "col.feature", "pos + 1 AS importance_rank", "col.mean_abs_shap"
        )
    )
