"""Business KPIs by cohort, snapshot and day."""

from pyspark.sql import DataFrame, SparkSession

from loyalens.operators import kpis
from loyalens.schemas import (
    CUSTOMERS,
    DEFAULT_AS_OF,
    EVENTS,
    MODELING_TABLE,
    SNAPSHOTS,
    TRANSACTIONS,
)
from loyalens.sources.tables import read_table, read_tables


def signup_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer count and mean tenure by signup month and plan."""
    return kpis.signup_cohorts(read_table(spark, data_dir, CUSTOMERS))


def cohort_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity, spend, churn and revenue by signup month and plan."""
    tables = read_tables(
        spark, data_dir, CUSTOMERS, EVENTS, TRANSACTIONS, MODELING_TABLE
    )
    return kpis.cohort_kpis(*tables, DEFAULT_AS_OF)


def business_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rate and revenue per user for each snapshot."""
    return kpis.business_kpis(read_table(spark, data_dir, SNAPSHOTS), ["snapshot_date"])


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 7-, 30- and 90-day active customer counts for each day of the reporting quarter."""
    last_day = DEFAULT_AS_OF.date()
    first_day = last_day.replace(month=last_day.month - (last_day.month - 1) % 3, day=1)
    return kpis.active_customers(
        read_table(spark, data_dir, EVENTS), first_day, last_day
    )
