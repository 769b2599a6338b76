"""Backfill job: compute point-in-time model features for past dates, partitioned by date."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalens.operators.features import point_in_time_features
from loyalens.runtime import (
    estimated_bytes,
    run_concurrently,
    session_settings,
    staged,
    task_size_settings,
)
from loyalens.schemas import CUSTOMERS, EVENTS, TRANSACTIONS
from loyalens.sources.stores import BatchTable
from loyalens.sources.tables import csv_parquet_cache, read_tables

FEATURE_HISTORY = "feature_history"


def _get_history_table(spark: SparkSession, output_folder: str) -> BatchTable:
    return BatchTable(spark, f"{output_folder}/{FEATURE_HISTORY}", "as_of_date")


@csv_parquet_cache
def run_backfill(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    dates: Sequence[date],
    *,
    replace: bool = False,
    dates_per_pass: int = 6,
    bytes_per_task: int = 8 << 20,
) -> list[date]:
    """Backfill the missing dates, or all given dates if ``replace`` is set, and return the dates written.

    Dates in the same batch share one scan and deduplication of the facts. An interruption loses at most one batch.

    Each task aggregates about ``bytes_per_task`` of the largest table's files. In memory, those rows take tens of
    times their size on disk. The session config is overridden during each batch to achieve this task size.
    """
    history = _get_history_table(spark, output_folder)
    tables = read_tables(spark, input_folder, CUSTOMERS, EVENTS, TRANSACTIONS)
    pending_dates = [
        day for day in sorted(set(dates)) if replace or not history.has(day.isoformat())
    ]
    task_size_conf = task_size_settings(
        spark, max(map(estimated_bytes, tables)), bytes_per_task
    )

    def write_partition(features: DataFrame, day: date) -> None:
        history.put(
            day.isoformat(),
            features.filter(F.col("as_of_date") == day).drop("as_of_date"),
        )

    for offset in range(0, len(pending_dates), dates_per_pass):
        batch_dates = pending_dates[offset : offset + dates_per_pass]
        # Sort by date so that each partition write can skip the pages of other dates.
        sorted_df = point_in_time_features(*tables, batch_dates).sortWithinPartitions(
            "as_of_date", "customer_id"
        )
        with session_settings(spark, task_size_conf), staged(sorted_df) as features:
            run_concurrently(
                spark, *[partial(write_partition, features, day) for day in batch_dates]
            )
    return pending_dates


def read_feature_history(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read all completed date partitions. Filters on ``as_of_date`` use partition pruning."""
    return (
        _get_history_table(spark, output_folder)
        .read_named()
        .selectExpr("date(as_of_date)", "* EXCEPT (as_of_date)")
    )
