"""Report I/O: a single file for fixed-size reports, and JSON Lines for reports that grow with the data."""

import csv
import io
import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from loyalens.sources import files


def write_report(spark: SparkSession, report: dict[str, Any], path: str) -> None:
    files.write_text(
        spark, path, json.dumps(report, indent=2, ensure_ascii=False) + "\n"
    )


def write_csv_report(
    spark: SparkSession, records: Sequence[dict[str, Any]], path: str
) -> None:
    """Write a small list of records to a single CSV file with a header, preserving their order."""
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, list(records[0]), lineterminator="\n")
    writer.writeheader()
    writer.writerows(records)
    files.write_text(spark, path, buffer.getvalue())


def load_report(spark: SparkSession, path: str) -> dict[str, Any]:
    return json.loads(files.read_text(spark, path))


def read_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a report written by ``write_report`` as a single-row DataFrame with nested columns."""
    if not files.exists(spark, path):
        raise files.MissingInputError(
            f"There is no report at {path}. Run the job that writes it first."
        )
    return spark.read.schema(schema).json(path, multiLine=True, mode="FAILFAST")


def write_records(df: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with JSON Lines files, preserving null fields."""
    files.overwrite_writer(df).json(folder, ignoreNullFields=False)


def read_records(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    if not files.is_write_complete(spark, folder):
        raise files.MissingInputError(
            f"There are no reports in {folder}. Run the job that writes them first."
        )
    return spark.read.schema(schema).json(folder, mode="FAILFAST")
