"""Ingestion jobs for raw CSV lines: load feeds into typed tables and upsert into the customer table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalens.operators.cleaning import dedupe_customers
from loyalens.operators.deliveries import (
    select_valid_rows,
    parse_feed,
    select_rejected_lines,
)
from loyalens.runtime import run_concurrently, staged
from loyalens.schemas import CUSTOMERS, Table
from loyalens.sources.stores import KeyedTable

QUARANTINE = "quarantined_lines"
CUSTOMER_TABLE = "customer_table"


def quarantined_lines(
    spark: SparkSession, output_folder: str, table: Table
) -> KeyedTable:
    """Return a feed's quarantine table (file name, line number, text and status), unique by ``line_id``."""
    return KeyedTable(
        spark, f"{output_folder}/{QUARANTINE}/{table.short_name}", ["line_id"]
    )


def get_typed_table(
    spark: SparkSession, output_folder: str, table: Table
) -> KeyedTable:
    """Return the table of a feed's valid rows in the declared schema, unique by ``line_id``."""
    return KeyedTable(
        spark, f"{output_folder}/delivered_{table.short_name}", ["line_id"]
    )


def ingest_feed(lines: DataFrame, table: Table, output_folder: str) -> None:
    """Upsert the feed's valid rows as typed Parquet and quarantine the rejected lines."""
    spark = lines.sparkSession
    parsed_df = parse_feed(lines, table)
    run_concurrently(
        spark,
        lambda: get_typed_table(spark, output_folder, table).upsert(
            select_valid_rows(parsed_df, table)
        ),
        lambda: quarantined_lines(spark, output_folder, table).upsert(
            select_rejected_lines(parsed_df)
        ),
    )


def read_line_statuses(
    spark: SparkSession, output_folder: str, table: Table
) -> DataFrame:
    """Read every ingested line with its ``status`` and any values that could be parsed."""
    rejected_df = (
        quarantined_lines(spark, output_folder, table)
        .read()
        .select("line_id", "status", *table.columns)
    )
    return rejected_df.unionByName(
        get_typed_table(spark, output_folder, table)
        .read()
        .withColumn("status", F.lit("good"))
    )


def customer_table(spark: SparkSession, output_folder: str) -> KeyedTable:
    """Return the table with one row per customer. Merged rows have ``line_id``, ``merge_no`` and ``change_type``."""
    return KeyedTable(
        spark, f"{output_folder}/{CUSTOMER_TABLE}", CUSTOMERS.key, bucketed=True
    )


def read_last_merge(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read all customers with their change type in the latest merge: ``inserted``, ``updated`` or ``kept``."""
    table = customer_table(spark, output_folder)
    change_type = F.when(
        F.col("merge_no") == table.last_upsert_number(), F.col("change_type")
    ).otherwise("kept")
    return table.read().select(*CUSTOMERS.columns, change_type.alias("change_type"))


def init_customer_table(customers: DataFrame, output_folder: str) -> None:
    """Initialise the customer table from a deduplicated customer export, unless the table already exists."""
    table = customer_table(customers.sparkSession, output_folder)
    if not table.exists():
        null_merge_cols = (
            "bigint(NULL) AS line_id",
            "bigint(NULL) AS merge_no",
            "string(NULL) AS change_type",
        )
        table.replace(dedupe_customers(customers).selectExpr("*", *null_merge_cols))


def upsert_customers(lines: DataFrame, output_folder: str) -> None:
    """Insert new customers and overwrite the full row of existing ones.

    The row with the highest ``line_id`` is retained, whether incoming or already stored. The final customer
    values therefore do not depend on how deliveries are batched or replayed. Only the buckets containing
    incoming IDs are read, and only those IDs are written.
    """
    spark = lines.sparkSession
    table = customer_table(spark, output_folder)
    quarantine = quarantined_lines(spark, output_folder, CUSTOMERS)

    def merge_updates(updates_df: DataFrame) -> None:
        ids_df = updates_df.select("customer_id").distinct()
        existing_df = (
            table.read_around(ids_df)
            .join(ids_df, "customer_id", "left_semi")
            .select(updates_df.columns)
        )
        versions_df = existing_df.withColumn("is_stored", F.lit(True)).union(
            updates_df.withColumn("is_stored", F.lit(False))
        )
        merged_df = versions_df.groupBy("customer_id").agg(
            F.max(F.struct("line_id", *CUSTOMERS.columns)).alias("row"),
            F.lit(table.next_number()).cast("long").alias("merge_no"),
            F.expr("IF(any(is_stored), 'updated', 'inserted') AS change_type"),
        )
        table.upsert(merged_df.select("row.*", "merge_no", "change_type"))

    with staged(parse_feed(lines, CUSTOMERS)) as parsed_df:
        valid_df = select_valid_rows(parsed_df, CUSTOMERS)
        rejected_df = select_rejected_lines(parsed_df)
        run_concurrently(
            spark,
            lambda: merge_updates(valid_df),
            lambda: quarantine.upsert(rejected_df),
        )
