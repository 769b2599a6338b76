"""CSV ingestion and export analyses."""

from pyspark.sql import DataFrame, SparkSession

from loyalens.jobs import ingest
from loyalens.operators import deliveries
from loyalens.runtime import new_workspace_path
from loyalens.schemas import CUSTOMERS, EVENTS, LANDING_LINES, TRANSACTIONS, Table
from loyalens.sources.csv_files import read_csv, write_csv
from loyalens.sources.tables import read_table


def _run_ingest(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    output_dir = new_workspace_path(spark, "ingest")
    ingest.ingest_feed(read_table(spark, data_dir, LANDING_LINES), table, output_dir)
    return ingest.read_line_statuses(spark, output_dir, table)


def csv_ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the transaction landing files and return the status of each data line."""
    return _run_ingest(spark, data_dir, TRANSACTIONS)


def csv_ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the event landing files and return the status of each data line."""
    return _run_ingest(spark, data_dir, EVENTS)


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type of each column in each landing file."""
    return deliveries.infer_column_types(read_table(spark, data_dir, LANDING_LINES))


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cast failure count and most frequent invalid value for each typed column."""
    return deliveries.summarise_cast_failures(
        read_table(spark, data_dir, LANDING_LINES)
    )


def customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the customer landing files into the customer table and return each customer's merge result."""
    output_dir = new_workspace_path(spark, "customers")
    ingest.init_customer_table(read_table(spark, data_dir, CUSTOMERS), output_dir)
    ingest.upsert_customers(read_table(spark, data_dir, LANDING_LINES), output_dir)
    return ingest.read_last_merge(spark, output_dir)


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the customers to CSV and read them back. The round trip must be lossless."""
    export_path = f"{new_workspace_path(spark, 'export')}/customers.csv"
    write_csv(read_table(spark, data_dir, CUSTOMERS), export_path)
    return read_csv(spark, export_path, CUSTOMERS.schema)
