"""Streaming queries that upsert into keyed result tables.

Each query applies a batch operator to a stream. Update mode emits the full row for every changed key, so
replaying a micro-batch after a restart upserts the same rows and is idempotent.
No watermarks are used, so late data is never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loyalens.operators import drift, experiments, predictions
from loyalens.operators.requests import (
    SCORING_ENDPOINTS,
    filter_by_endpoint,
    validate_bodies,
)
from loyalens.schemas import MONITORED_FEATURES
from loyalens.sources import files
from loyalens.sources.reports import load_report, write_report
from loyalens.sources.stores import KeyedTable
from loyalens.streaming.control import start

LIVE_EXPERIMENTS = "live_experiments"
LATEST_PREDICTIONS = "latest_predictions"
REQUEST_DRIFT = "request_drift"
DRIFT_BASELINE = "request_drift_baseline"


def _upsert_writer(results_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    return results_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )


def live_experiments(spark: SparkSession, output_folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_folder}/{LIVE_EXPERIMENTS}", ["experiment_id"])


def track_experiments(
    exposures_df: DataFrame, output_folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each experiment's lift, confidence interval and recommendation in ``live_experiments``.

    This is a fixed-horizon test, so acting on the first significant result inflates the false positive rate.
    """
    spark = exposures_df.sparkSession
    results_df = experiments.estimate_effects(exposures_df).select(
        "experiment_id", *experiments.EFFECT_COLUMNS, "recommendation"
    )
    writer = _upsert_writer(results_df, live_experiments(spark, output_folder))
    return start(spark, writer, output_folder, LIVE_EXPERIMENTS, every)


def latest_predictions(spark: SparkSession, output_folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_folder}/{LATEST_PREDICTIONS}", ["customer_id"])


def track_predictions(
    prediction_log_df: DataFrame, output_folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each customer's latest scores in ``latest_predictions``, even if rows arrive out of order."""
    spark = prediction_log_df.sparkSession
    writer = _upsert_writer(
        predictions.latest_predictions(prediction_log_df),
        latest_predictions(spark, output_folder),
    )
    return start(
        spark, writer, output_folder, LATEST_PREDICTIONS, every, large_state=True
    )


def request_drift(spark: SparkSession, output_folder: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output_folder}/{REQUEST_DRIFT}", ["request_date", "feature"]
    )


def _get_or_create_baseline(
    training_df: DataFrame, output_folder: str
) -> drift.Baseline:
    """Load the baseline, fitting it on the first run. Streaming state holds per-bin counts, so bins must stay fixed."""
    spark = training_df.sparkSession
    folder = f"{output_folder}/{DRIFT_BASELINE}"
    if not files.is_write_complete(spark, folder):
        write_report(
            spark,
            drift.fit_baseline(training_df, MONITORED_FEATURES),
            f"{folder}/bins.json",
        )
        files.write_text(spark, f"{folder}/_SUCCESS")
    return load_report(spark, f"{folder}/bins.json")


def track_request_drift(
    requests_df: DataFrame,
    training_df: DataFrame,
    output_folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain daily feature drift (PSI) between valid scoring requests and the training data in ``request_drift``."""
    spark = requests_df.sparkSession
    valid_df = validate_bodies(
        filter_by_endpoint(requests_df, *SCORING_ENDPOINTS)
    ).filter("is_valid")
    daily_drift_df = drift.measure_drift(
        valid_df.withColumn("request_date", F.col("received_at").cast("date")),
        _get_or_create_baseline(training_df, output_folder),
        ["request_date"],
    )
    writer = _upsert_writer(
        daily_drift_df.select("request_date", "feature", "n", "psi"),
        request_drift(spark, output_folder),
    )
    return start(spark, writer, output_folder, REQUEST_DRIFT, every)
