"""Customer features for the SQL layer. Five share a name with mart features but are defined differently.

==================  ================================  =======================================
Feature             Mart                              SQL layer
==================  ================================  =======================================
facts included      90 days, excluding refunds        all, including refunds and future-dated
"30d" window start  30 days back                      29 days back
recency_days        calendar days, 90 if no events    whole 24-hour periods, 30 if no events
engagement_score    blend of frequency and breadth    share of ``feature_use`` events
tenure_days         days since signup                 as stored in the customer table
monetary_30d        double                            decimal
==================  ================================  =======================================
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalens.functions.numeric import double_literal, sum_or_zero
from loyalens.functions.times import start_of_day
from loyalens.operators.cleaning import dedupe_customers
from loyalens.operators.joins import join_per_customer
from loyalens.operators.reshaping import aggregate_per_feature
from loyalens.schemas import EVENTS, TRANSACTIONS

MONTH_LOOKBACK_DAYS = 29
DEFAULT_RECENCY_DAYS = 30
SHARED_FEATURES = (
    "recency_days",
    "frequency_30d",
    "monetary_30d",
    "engagement_score",
    "tenure_days",
)


def usage_history(events: DataFrame, as_of: datetime) -> DataFrame:
    """Compute recency, 30-day frequency and engagement for each customer id with an event."""
    facts = events.filter("customer_id IS NOT NULL").selectExpr(
        "event_id",
        "customer_id",
        "event_ts",
        "event_type <=> 'feature_use' AS is_feature_use",
    )
    deduped = facts.dropDuplicates(list(EVENTS.key))
    return deduped.groupBy("customer_id").agg(
        F.extract(F.lit("DAY"), start_of_day(as_of) - F.max("event_ts")).alias(
            "recency_days"
        ),
        F.count_if(F.col("event_ts") >= start_of_day(as_of, MONTH_LOOKBACK_DAYS)).alias(
            "frequency_30d"
        ),
        (F.count_if("is_feature_use") / F.count("*")).alias("engagement_score"),
    )


def current_month_spend(transactions: DataFrame, as_of: datetime) -> DataFrame:
    """Compute exact net spend per customer id from transactions in or after the 30-day window."""
    return (
        transactions.filter(
            F.col("transaction_ts") >= start_of_day(as_of, MONTH_LOOKBACK_DAYS)
        )
        .filter("customer_id IS NOT NULL")
        .dropDuplicates(list(TRANSACTIONS.key))
        .groupBy("customer_id")
        .agg(sum_or_zero("amount").alias("monetary_30d"))
    )


def history_features(
    customers: DataFrame, events: DataFrame, transactions: DataFrame, as_of: datetime
) -> DataFrame:
    """Build one feature row per registered customer, including unlabelled customers."""
    usage = usage_history(events, as_of)
    spend = current_month_spend(transactions, as_of)
    return join_per_customer(dedupe_customers(customers), usage, spend).selectExpr(
        "customer_id",
        "plan",
        "region",
        "tenure_days",
        f"nvl(recency_days, {DEFAULT_RECENCY_DAYS}) AS recency_days",
        *[
            f"nvl({name}, 0) AS {name}"
            for name in ("frequency_30d", "monetary_30d", "engagement_score")
        ],
    )


def compare_shared_features(
    mart: DataFrame, history: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Compare ``SHARED_FEATURES`` by customer, returning mismatch counts and absolute differences per feature."""
    joined = join_per_customer(
        mart.alias("mart"), history.alias("history"), how="inner"
    )
    abs_diffs = joined.selectExpr(
        *[
            f"abs(double(mart.{n}) - double(history.{n})) AS {n}"
            for n in SHARED_FEATURES
        ]
    )
    agg_exprs = {name: f"""struct(
            count({name}) AS compared,
            count_if({name} > {double_literal(tolerance)}) AS differing,
            avg({name}) AS mean_abs_gap,
            max({name}) AS max_abs_gap
        )""" for name in SHARED_FEATURES}
    return aggregate_per_feature(abs_diffs, agg_exprs)
