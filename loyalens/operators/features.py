"""Recency, frequency and spend features per customer as of a reporting timestamp.

Facts are aggregated to one row per customer before any join. Every aggregation uses fixed-size state,
so a customer with a large share of the rows costs no more than any other.
"""

from collections.abc import Collection, Mapping, Sequence
from datetime import date, datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyalens.functions.behaviour import engagement_score, usage_trend
from loyalens.functions.numeric import ratio_or_zero, sum_or_zero
from loyalens.functions.times import (
    TimestampLike,
    days_since,
    end_of_day,
    in_lookback,
    to_utc_ntz,
)
from loyalens.operators.cleaning import dedupe_customers, dedupe_facts
from loyalens.operators.joins import join_per_customer
from loyalens.schemas import (
    CUSTOMERS,
    EVENTS,
    LABELS,
    NUMERIC_FEATURES,
    TRANSACTIONS,
    Table,
)

# The longest lookback window. Older facts are excluded from all features.
HISTORY_DAYS = 90

EVENT_FEATURES = (
    "recency_days",
    "frequency_30d",
    "events_7d",
    "events_prev_7d",
    "event_type_breadth",
    "support_events_90d",
    "usage_trend",
)
TRANSACTION_FEATURES = (
    "monetary_30d",
    "monetary_90d",
    "transactions_90d",
    "avg_order_value_90d",
)
MART_COLUMNS = (
    *CUSTOMERS.columns,
    *EVENT_FEATURES,
    *TRANSACTION_FEATURES,
    *LABELS,
    "engagement_score",
)

# For customers without facts, recency defaults to the full history window and all other features to zero.
INACTIVE_DEFAULTS = dict.fromkeys(EVENT_FEATURES + TRANSACTION_FEATURES, 0) | {
    "recency_days": HISTORY_DAYS
}

# Excludes refunds. A transaction with a null amount still counts as a payment.
IS_PAYMENT = "(amount IS NULL OR amount >= 0)"

# A single as-of timestamp, or a mapping of output column suffix to as-of timestamp.
Instants = TimestampLike | Mapping[str, TimestampLike]


def recent_facts(
    facts: DataFrame, table: Table, as_of: datetime, days: int = HISTORY_DAYS
) -> DataFrame:
    """Return deduplicated facts in the lookback window that have a non-null key and ``customer_id``.

    Rows with the same key are exact duplicates, so the filter can run first and be pushed down to the scan.
    """
    keys_not_null = " AND ".join(
        f"{name} IS NOT NULL" for name in (*table.key, "customer_id")
    )
    return dedupe_facts(
        facts.filter(in_lookback(table.time_column, as_of, days)).filter(keys_not_null),
        table,
    )


def _by_suffix(as_of: Instants) -> Mapping[str, TimestampLike]:
    return as_of if isinstance(as_of, Mapping) else {"": as_of}


def _with_age_days(facts: DataFrame, table: Table, as_of: Instants) -> DataFrame:
    """Add ``age``: calendar days from the fact to ``as_of``, or null if its timestamp is null or after ``as_of``."""
    fact_ts = F.col(table.time_column)
    for suffix, end in _by_suffix(as_of).items():
        facts = facts.withColumn(
            f"age{suffix}", F.when(fact_ts <= to_utc_ntz(end), days_since(fact_ts, end))
        )
    return facts


def _in_history(suffix: str) -> str:
    return f"age{suffix} <= {HISTORY_DAYS}"


def aggregate_events_by_type(
    events: DataFrame,
    /,
    as_of: Instants,
    by: Sequence[str] = ("customer_id",),
    **extra_aggs: Column,
) -> DataFrame:
    """Compute recency and lookback counts from deduplicated events, per group and ``recent_type``.

    Grouping by type first lets ``roll_up_event_types`` count distinct types without collecting them into a set.
    Events outside the history window contribute only to ``extra_aggs``, which must be additive.
    """
    suffixes, agg_exprs = list(_by_suffix(as_of)), []
    for suffix in suffixes:
        age = f"age{suffix}"
        in_history = _in_history(suffix)
        conditions = {
            "frequency_30d": f"{age} <= 30",
            "events_7d": f"{age} <= 7",
            "events_prev_7d": f"{age} > 7 AND {age} <= 14",
            "support_events_90d": f"{in_history} AND event_type = 'support'",
        }
        agg_exprs.append(f"min(IF({in_history}, {age}, NULL)) AS recency_days{suffix}")
        agg_exprs += [
            f"count(IF({condition}, 1, NULL)) AS {name}{suffix}"
            for name, condition in conditions.items()
        ]
    in_any_history = " OR ".join(map(_in_history, suffixes))
    return (
        _with_age_days(events, EVENTS, as_of)
        .groupBy(*by, F.expr(f"IF({in_any_history}, event_type, NULL) AS recent_type"))
        .agg(
            *map(F.expr, agg_exprs),
            *[expr.alias(name) for name, expr in extra_aggs.items()],
        )
    )


def roll_up_event_types(
    per_type: DataFrame,
    by: Sequence[str] = ("customer_id",),
    suffixes: Collection[str] = ("",),
) -> DataFrame:
    """Roll up ``aggregate_events_by_type`` output into ``EVENT_FEATURES`` and any extra aggregates per group."""
    agg_exprs, trends = {}, {}
    for suffix in suffixes:
        recency = f"recency_days{suffix}"
        agg_exprs[recency] = F.min(recency)
        # A type with null recency occurs only in the history window of another as-of timestamp.
        agg_exprs[f"event_type_breadth{suffix}"] = F.count(
            F.when(F.isnotnull(recency), F.col("recent_type"))
        )
        trends[f"usage_trend{suffix}"] = usage_trend(
            F.col(f"events_7d{suffix}"), F.col(f"events_prev_7d{suffix}")
        )
    additive_cols = [
        name
        for name in per_type.columns
        if name not in (*by, "recent_type", *agg_exprs)
    ]
    agg_exprs |= {name: F.sum(name) for name in additive_cols}
    summary = per_type.groupBy(*by).agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    feature_cols = [name + suffix for suffix in suffixes for name in EVENT_FEATURES]
    extra_cols = [name for name in additive_cols if name not in feature_cols]
    return summary.withColumns(trends).select(*by, *feature_cols, *extra_cols)


def summarise_events(
    events: DataFrame,
    /,
    as_of: Instants,
    by: Sequence[str] = ("customer_id",),
    **extra_aggs: Column,
) -> DataFrame:
    """Aggregate deduplicated events into ``EVENT_FEATURES`` and the additive ``extra_aggs`` per group."""
    return roll_up_event_types(
        aggregate_events_by_type(events, as_of, by, **extra_aggs),
        by,
        list(_by_suffix(as_of)),
    )


def summarise_transactions(
    transactions: DataFrame,
    /,
    as_of: Instants,
    by: Sequence[str] = ("customer_id",),
    *,
    with_refunds: bool = False,
    **extra_aggs: Column,
) -> DataFrame:
    """Aggregate deduplicated transactions into ``TRANSACTION_FEATURES`` and ``extra_aggs`` per group.

    Amounts are summed as decimals, so the result does not depend on row order.
    """
    agg_exprs = []
    for suffix in _by_suffix(as_of):
        condition = (
            _in_history(suffix)
            if with_refunds
            else f"{_in_history(suffix)} AND {IS_PAYMENT}"
        )
        amount = F.expr(f"IF({condition}, amount, NULL)")
        spend = sum_or_zero(amount).cast("double")
        agg_exprs += [
            sum_or_zero(F.when(F.col(f"age{suffix}") <= 30, amount))
            .cast("double")
            .alias(f"monetary_30d{suffix}"),
            spend.alias(f"monetary_90d{suffix}"),
            F.expr(f"count(IF({condition}, 1, NULL)) AS transactions_90d{suffix}"),
            ratio_or_zero(spend, F.count(amount)).alias(f"avg_order_value_90d{suffix}"),
        ]
    return (
        _with_age_days(transactions, TRANSACTIONS, as_of)
        .groupBy(*by)
        .agg(*agg_exprs, *[expr.alias(name) for name, expr in extra_aggs.items()])
    )


def event_features(events: DataFrame, as_of: datetime) -> DataFrame:
    """Compute ``EVENT_FEATURES`` for each customer id in the history window, registered or not."""
    return summarise_events(recent_facts(events, EVENTS, as_of), as_of)


def transaction_features(
    transactions: DataFrame, as_of: datetime, *, with_refunds: bool = False
) -> DataFrame:
    """Compute ``TRANSACTION_FEATURES`` for each customer id in the history window, registered or not."""
    recent_transactions = recent_facts(transactions, TRANSACTIONS, as_of)
    return summarise_transactions(recent_transactions, as_of, with_refunds=with_refunds)


def finalize_features(joined: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Fill ``INACTIVE_DEFAULTS`` and derive tenure and engagement for customers joined to their aggregates.

    Tenure is recomputed because the value stored in the customer table reflects its export date.
    """
    defaults = {
        name: value
        for name, value in INACTIVE_DEFAULTS.items()
        if name in joined.columns
    }
    return joined.fillna(defaults).withColumns(
        {
            "tenure_days": days_since(F.col("signup_date"), as_of),
            "engagement_score": engagement_score(
                F.col("frequency_30d"), F.col("event_type_breadth")
            ),
        }
    )


def customer_features(
    customers: DataFrame, events: DataFrame, transactions: DataFrame, as_of: datetime
) -> DataFrame:
    """Build all features per registered customer from raw tables, excluding refunds and facts after ``as_of``."""
    usage = event_features(events, as_of)
    spend = transaction_features(transactions, as_of)
    return finalize_features(
        join_per_customer(dedupe_customers(customers), usage, spend), as_of
    )


def with_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Build the mart by inner joining ``features`` to ``labels`` and selecting ``MART_COLUMNS``."""
    return join_per_customer(
        features, labels.select("customer_id", *LABELS), how="inner"
    ).select(*MART_COLUMNS)


def point_in_time_features(
    customers: DataFrame,
    events: DataFrame,
    transactions: DataFrame,
    dates: Sequence[date],
) -> DataFrame:
    """Compute the numeric features as of the end of each date, for customers who had signed up by then.

    Facts are scanned, deduplicated and aggregated once for all dates. Results stay in wide format, with one set of
    columns per date, until after the join, so no fact or customer is replicated in a shuffle.
    """
    cutoffs = {
        f"_{index}": end_of_day(day) for index, day in enumerate(sorted(set(dates)))
    }
    min_cutoff = end_of_day(min(dates))
    max_cutoff = end_of_day(max(dates))

    def filter_to_history(facts: DataFrame, table: Table) -> DataFrame:
        df = recent_facts(
            facts, table, max_cutoff, HISTORY_DAYS + (max_cutoff - min_cutoff).days
        )
        return df.filter(
            reduce(
                or_,
                [
                    in_lookback(table.time_column, end, HISTORY_DAYS)
                    for end in cutoffs.values()
                ],
            )
        )

    signups = dedupe_customers(customers.select("customer_id", "signup_date"))
    usage = summarise_events(filter_to_history(events, EVENTS), cutoffs)
    spend = summarise_transactions(
        filter_to_history(transactions, TRANSACTIONS), cutoffs
    )
    feature_cols = (
        "recency_days",
        "frequency_30d",
        "event_type_breadth",
        "usage_trend",
        "monetary_30d",
    )
    snapshot_structs = [
        F.struct(
            to_utc_ntz(end).alias("as_of"),
            *[F.col(name + suffix).alias(name) for name in feature_cols],
        )
        for suffix, end in cutoffs.items()
    ]
    snapshots = (
        join_per_customer(signups, usage, spend)
        .select("customer_id", "signup_date", F.inline(F.array(*snapshot_structs)))
        .filter("signup_date IS NULL OR signup_date <= date(as_of)")
    )
    as_of = F.col("as_of")
    return finalize_features(snapshots, as_of).select(
        as_of.cast("date").alias("as_of_date"), "customer_id", *NUMERIC_FEATURES
    )
