"""SQL layer: five catalog tables with declared schemas and enforced key constraints.

Parquet tables cannot enforce keys, so they are enforced at load time. Each table is written in one pass,
partitioned by ``broken_key``. The ``none`` partition backs the catalog table; ``primary_key`` and ``foreign_key``
hold the rejected rows, deduplicated, with their counts in ``copies``.

The views ``sql_customer_features``, ``signup_cohorts`` and ``experiment_metrics`` expose those analyses in SQL.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalens.functions.numeric import quoted
from loyalens.operators.cleaning import dedupe_by_key
from loyalens.operators.history import MONTH_LOOKBACK_DAYS, DEFAULT_RECENCY_DAYS
from loyalens.operators.joins import with_registration_flag
from loyalens.operators.reshaping import union_with_label
from loyalens.runtime import run_concurrently
from loyalens.schemas import (
    CUSTOMERS,
    DEFAULT_AS_OF,
    EVENTS,
    EXPERIMENTS,
    PREDICTIONS,
    TRANSACTIONS,
    Table,
)
from loyalens.sources import files
from loyalens.sources.tables import csv_parquet_cache, read_table, write_parquet

SQL_TABLES = (CUSTOMERS, EVENTS, TRANSACTIONS, EXPERIMENTS, PREDICTIONS)
KEYED_TABLES = tuple(table for table in SQL_TABLES if table.key)
VIEWS = ("sql_customer_features", "signup_cohorts", "experiment_metrics")
DATABASE = "loyalens"
TABLES_FOLDER = "sql_tables"


def check_keys(df: DataFrame, table: Table, customers: DataFrame) -> DataFrame:
    """Flag key violations in ``broken_key``, with row counts in ``copies``. The smallest row per key is retained."""
    if not table.key:
        return df.selectExpr("*", "1L AS copies", "'none' AS broken_key")
    if table.belongs_to_customer:
        flagged_df = with_registration_flag(df, customers)
    else:
        flagged_df = df.withColumn("is_registered", F.lit(True))
    deduped_df = dedupe_by_key(flagged_df, table.key, rows=F.count("*"))
    violation_expr = f"""CASE
        WHEN {" OR ".join(f"{name} IS NULL" for name in table.key)} THEN 'primary_key'
        WHEN customer_id IS NOT NULL AND NOT is_registered THEN 'foreign_key'
        ELSE 'none'
    END"""
    if table.time_column:
        # Rows sharing a fact ID are exact duplicates of the retained row, so they need not be looked up.
        stack_expr = f"stack(2, 1L, {violation_expr}, rows - 1, 'primary_key') AS (copies, broken_key)"
        return deduped_df.selectExpr(*table.columns, stack_expr).filter("copies > 0")
    duplicates_df = (
        df.selectExpr("*", "1L AS copies")
        .union(deduped_df.selectExpr(*table.columns, "-1L"))
        .groupBy(table.columns)
        .agg(F.sum("copies").alias("copies"), F.lit("primary_key"))
        .filter("copies > 0")
    )
    return deduped_df.selectExpr(
        *table.columns, "1L AS copies", f"{violation_expr} AS broken_key"
    ).union(duplicates_df)


@csv_parquet_cache
def load_sql_layer(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    database: str = DATABASE,
    as_of: datetime = DEFAULT_AS_OF,
    tables: Sequence[Table] = SQL_TABLES,
) -> None:
    """Load the input into ``<database>.customers``, ``.events`` and so on, overwriting the previous load."""
    customers_df = read_table(spark, input_folder, CUSTOMERS)
    # The catalog would resolve a relative path against the warehouse directory.
    output_folder = files.qualify_path(spark, output_folder)
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder",
        {"name": quoted(database), "folder": f"{output_folder}/{TABLES_FOLDER}"},
    )

    def load_table(table: Table) -> None:
        folder = _get_table_folder(output_folder, table)
        write_parquet(
            check_keys(read_table(spark, input_folder, table), table, customers_df),
            folder,
            ["broken_key"],
        )
        sql_params = {
            "name": _name(database, table),
            "folder": f"{folder}/broken_key=none",
        }
        create_sql = f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({table.schema.toDDL()}) USING parquet"
        spark.sql(f"{create_sql} LOCATION :folder", sql_params)
        spark.sql("ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder", sql_params)

    run_concurrently(spark, *[partial(load_table, table) for table in tables])
    for name, definition in _build_view_definitions(quoted(database), as_of).items():
        spark.sql(f"CREATE OR REPLACE VIEW {quoted(database)}.{name} AS {definition}")


def _build_view_definitions(database: str, as_of: datetime) -> dict[str, str]:
    today, lookback_start = (
        f"TIMESTAMP_NTZ '{as_of.date() - timedelta(days)}'"
        for days in (0, MONTH_LOOKBACK_DAYS)
    )
    return {
        "sql_customer_features": f"""
            SELECT customer_id, plan, region, tenure_days,
                   nvl(extract(DAY FROM {today} - last_seen), {DEFAULT_RECENCY_DAYS}) AS recency_days,
                   nvl(uses, 0) AS frequency_30d, nvl(spend, 0) AS monetary_30d, nvl(depth, 0) AS engagement_score
            FROM {database}.customers
            LEFT JOIN (
                SELECT customer_id, max(event_ts) AS last_seen, count_if(event_ts >= {lookback_start}) AS uses,
                       count_if(event_type = 'feature_use') / count(*) AS depth
                FROM {database}.events GROUP BY ALL
            ) USING (customer_id)
            LEFT JOIN (
                SELECT customer_id, sum(amount) AS spend
                FROM {database}.transactions WHERE transaction_ts >= {lookback_start} GROUP BY ALL
            ) USING (customer_id)""",
        "signup_cohorts": f"""
            SELECT trunc(signup_date, 'month') AS signup_cohort, plan,
                   count(*) AS customers, avg(tenure_days) AS avg_tenure_days
            FROM {database}.customers GROUP BY ALL""",
        "experiment_metrics": f"""
            SELECT experiment_id, variant,
                   count(*) AS n, sum(converted) AS conversions, avg(converted) AS conversion_rate
            FROM {database}.experiments GROUP BY ALL""",
    }


def read_all_views(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """Union all views, tagging each row with its ``view_name`` and filling missing columns with nulls."""
    view_dfs = [
        spark.sql(f"SELECT '{name}' AS view_name, * FROM {quoted(database)}.{name}")
        for name in VIEWS
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), view_dfs)


def read_rejected_rows(
    spark: SparkSession, output_folder: str, table: Table
) -> DataFrame:
    schema = f"{table.schema.toDDL()}, copies bigint, broken_key string"
    return (
        spark.read.schema(schema)
        .parquet(_get_table_folder(output_folder, table))
        .filter("broken_key != 'none'")
    )


def summarise_load(
    spark: SparkSession, input_folder: str, output_folder: str, database: str = DATABASE
) -> DataFrame:
    """Return per-table counts of input rows, loaded rows, and primary and foreign key violations."""

    def count_rows(table: Table) -> DataFrame:
        tagged_df = (
            read_rejected_rows(spark, output_folder, table)
            .select("broken_key", "copies")
            .union(read_table(spark, input_folder, table).selectExpr("'input'", "1L"))
            .union(spark.table(_name(database, table)).selectExpr("'none'", "1L"))
        )
        aliases = {
            "input": "input",
            "none": "loaded",
            "primary_key": "repeated_key",
            "foreign_key": "orphan",
        }
        return tagged_df.selectExpr(
            *[
                f"nvl(sum(IF(broken_key = '{tag}', copies, 0)), 0) AS {alias}_rows"
                for tag, alias in aliases.items()
            ]
        )

    return union_with_label(
        "table_name", {table.name: count_rows(table) for table in SQL_TABLES}
    )


def _name(database: str, table: Table) -> str:
    return f"{quoted(database)}.{table.short_name}"


def _get_table_folder(output_folder: str, table: Table) -> str:
    return f"{output_folder}/{TABLES_FOLDER}/{table.short_name}"
