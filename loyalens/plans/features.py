"""Customer features from the raw tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalens.functions.behaviour import lifecycle_tag
from loyalens.jobs import backfill, etl, late_facts
from loyalens.operators import features, history
from loyalens.runtime import new_workspace_path
from loyalens.schemas import (
    CUSTOMERS,
    DEFAULT_AS_OF,
    EVENTS,
    LANDING_LINES,
    MODELING_TABLE,
    TRANSACTIONS,
)
from loyalens.sources.tables import read_table, read_tables

BACKFILL_MONTHS = 4


def feature_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL job and return the mart it published: one row of features per labelled customer."""
    output_dir = new_workspace_path(spark, "etl")
    etl.run_etl(spark, data_dir, output_dir)
    return etl.read_mart(spark, output_dir)


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mart features for all registered customers, including unlabelled ones."""
    return features.customer_features(
        *read_tables(spark, data_dir, CUSTOMERS, EVENTS, TRANSACTIONS), DEFAULT_AS_OF
    )


def event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, lookback counts, event type breadth, support counts and trend per ID with a recent event."""
    return features.event_features(read_table(spark, data_dir, EVENTS), DEFAULT_AS_OF)


def transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net spend, transaction count and order value per ID with a recent transaction, including refunds."""
    return features.transaction_features(
        read_table(spark, data_dir, TRANSACTIONS), DEFAULT_AS_OF, with_refunds=True
    )


def sql_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's features over the full history using the SQL layer's definitions."""
    return history.history_features(
        *read_tables(spark, data_dir, CUSTOMERS, EVENTS, TRANSACTIONS), DEFAULT_AS_OF
    )


def sql_event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the SQL layer's recency, frequency and engagement per ID with an event, registered or not."""
    return history.usage_history(read_table(spark, data_dir, EVENTS), DEFAULT_AS_OF)


def sql_monetary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact net spend per ID with a transaction in the as-of month or later, registered or not."""
    return history.current_month_spend(
        read_table(spark, data_dir, TRANSACTIONS), DEFAULT_AS_OF
    )


def feature_definition_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure discrepancies between the mart and the SQL layer for their five identically named features."""
    return history.compare_shared_features(
        etl.build_mart(spark, data_dir), sql_customer_features(spark, data_dir)
    )


def _month_ends(end_date: date, count: int) -> list[date]:
    dates = [end_date]
    while len(dates) < count:
        dates.insert(0, dates[0].replace(day=1) - timedelta(days=1))
    return dates


def feature_mart_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill point-in-time model features for the last four month ends."""
    output_dir = new_workspace_path(spark, "backfill")
    backfill.run_backfill(
        spark, data_dir, output_dir, _month_ends(DEFAULT_AS_OF.date(), BACKFILL_MONTHS)
    )
    return backfill.read_feature_history(spark, output_dir)


def feature_mart_late_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish features from the exported facts, apply late-arriving facts and return the refreshed table."""
    output_dir = new_workspace_path(spark, "late-facts")
    late_facts.publish_features(spark, data_dir, output_dir)
    late_facts.apply_deliveries(
        read_table(spark, data_dir, LANDING_LINES), data_dir, output_dir
    )
    return late_facts.published_features(spark, output_dir).read()


def lifecycle_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each customer as new, engaged or established."""
    tag = lifecycle_tag(F.col("tenure_days"), F.col("engagement_score"))
    return read_table(spark, data_dir, MODELING_TABLE).select(
        "customer_id", tag.alias("segment_hint")
    )
