"""Data quality checks, deduplication and key constraint enforcement for the raw tables."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loyalens.jobs import etl, sql_layer
from loyalens.operators import gate, joins, quality
from loyalens.operators.cleaning import dedupe_with_versions
from loyalens.operators.reshaping import union_with_label
from loyalens.runtime import checkpoint_df, new_workspace_path
from loyalens.schemas import (
    CUSTOMERS,
    DEFAULT_AS_OF,
    EVENTS,
    EXPERIMENTS,
    MODELING_TABLE,
    SNAPSHOTS,
    TRANSACTIONS,
    Table,
)
from loyalens.sources.tables import read_table, read_tables

RAW_TABLES = (CUSTOMERS, EVENTS, TRANSACTIONS)
PROFILED_TABLES = (*RAW_TABLES, MODELING_TABLE, SNAPSHOTS)


def _check_tables(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[Table],
    check: Callable[[DataFrame, Table], DataFrame],
) -> DataFrame:
    return union_with_label(
        "table_name", {t.name: check(read_table(spark, data_dir, t), t) for t in tables}
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality gate counts before and after each cleaning step. The cleaned data must pass the gate."""
    stage_counts = checkpoint_df(
        gate.gate_counts_by_stage(
            *read_tables(spark, data_dir, *RAW_TABLES), DEFAULT_AS_OF
        )
    )
    etl.enforce_and_publish_gate(
        stage_counts, new_workspace_path(spark, "gate"), "cleaned"
    )
    return stage_counts


def gate_violation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events and transactions that fail the quality gate, with the rules they violate."""
    return gate.violation_rows(
        *read_tables(spark, data_dir, *RAW_TABLES), DEFAULT_AS_OF
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw and modeling table for missing values, duplicate ids, invalid numbers and target leakage."""

    def profile_table(df: DataFrame, table: Table) -> DataFrame:
        return quality.quality_report(df, DEFAULT_AS_OF.date(), table.columns[0])

    return _check_tables(spark, data_dir, PROFILED_TABLES, profile_table)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, non-finite and negative values in each column of the profiled tables."""
    return _check_tables(
        spark, data_dir, PROFILED_TABLES, lambda df, _: quality.column_profile(df)
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the raw tables and flag those with conflicting rows."""
    return _check_tables(
        spark,
        data_dir,
        RAW_TABLES,
        lambda df, table: quality.find_duplicate_keys(df, *table.key),
    )


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each declared primary key and foreign key constraint."""
    check = partial(
        quality.constraint_violations, customers=read_table(spark, data_dir, CUSTOMERS)
    )
    return _check_tables(spark, data_dir, (*RAW_TABLES, EXPERIMENTS), check)


def unknown_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each table's customer ids that are missing from the customers table, for upstream investigation."""
    customers = read_table(spark, data_dir, CUSTOMERS)
    tables = (EVENTS, TRANSACTIONS, EXPERIMENTS, MODELING_TABLE)
    return _check_tables(
        spark,
        data_dir,
        tables,
        lambda df, _: joins.find_orphan_customer_ids(df, customers),
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full event rows that have no matching customer, including duplicates."""
    return joins.orphan_rows(*read_tables(spark, data_dir, EVENTS, CUSTOMERS))


def dedupe_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate customers, adding the number of source rows and distinct versions for each."""
    return dedupe_with_versions(read_table(spark, data_dir, CUSTOMERS), CUSTOMERS.key)


def typed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the SQL layer's five tables and reconcile their row counts with the source.

    Uses the ``loyalens_trial`` database so that the production database keeps pointing at its own files.
    """
    output_dir = new_workspace_path(spark, "sql-layer")
    database = f"{sql_layer.DATABASE}_trial"
    sql_layer.load_sql_layer(spark, data_dir, output_dir, database)
    return sql_layer.summarise_load(spark, data_dir, output_dir, database)


def sql_layer_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the keyed tables into the ``loyalens_trial_views`` database and read its three views by name."""
    output_dir = new_workspace_path(spark, "sql-layer")
    database = f"{sql_layer.DATABASE}_trial_views"
    sql_layer.load_sql_layer(
        spark, data_dir, output_dir, database, tables=sql_layer.KEYED_TABLES
    )
    return sql_layer.read_all_views(spark, database)
