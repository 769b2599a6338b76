"""Business KPIs by cohort, experiment arm, snapshot and day."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyalens.functions.numeric import finite_or_null, sum_or_zero
from loyalens.functions.times import end_of_day, in_lookback
from loyalens.operators.cleaning import dedupe_customers
from loyalens.operators.joins import join_lookup, join_per_customer
from loyalens.schemas import CHURN_LABEL, EVENTS, LABELS, TRANSACTIONS, VALUE_LABEL

KPI_DAYS = 30


def _outcome_means() -> list[Column]:
    return [
        F.avg(finite_or_null(CHURN_LABEL)).alias("churn_rate"),
        F.avg(finite_or_null(VALUE_LABEL)).alias("revenue_per_user"),
    ]


def _mean_per_customer(col_name: str) -> Column:
    return sum_or_zero(col_name).cast("double") / F.count("*")


def business_kpis(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute churn rate and revenue per user from each group's known outcomes; null if there are none."""
    count_exprs = F.count("*").alias("customers"), F.count(CHURN_LABEL).alias(
        "labelled"
    )
    return df.groupBy(*by).agg(*count_exprs, *_outcome_means())


def _with_cohort(customers: DataFrame) -> DataFrame:
    return dedupe_customers(customers).withColumn(
        "signup_cohort", F.trunc("signup_date", "month")
    )


def signup_cohorts(customers: DataFrame) -> DataFrame:
    """Return customer count and mean stored tenure, grouped and sorted by signup month and plan."""
    return (
        _with_cohort(customers)
        .groupBy("signup_cohort", "plan")
        .agg(
            F.count("*").alias("customers"),
            F.avg("tenure_days").alias("avg_tenure_days"),
        )
        .orderBy(F.asc_nulls_last("signup_cohort"), F.asc_nulls_last("plan"))
    )


def _recent_events(events: DataFrame, as_of: datetime) -> DataFrame:
    return events.filter(in_lookback("event_ts", as_of, KPI_DAYS)).select(
        *EVENTS.key, "customer_id"
    )


def _recent_spend(transactions: DataFrame, as_of: datetime) -> DataFrame:
    payments = transactions.filter(
        in_lookback("transaction_ts", as_of, KPI_DAYS)
    ).filter("amount >= 0")
    deduped = payments.dropDuplicates(list(TRANSACTIONS.key))
    return deduped.groupBy("customer_id").agg(F.sum("amount").alias("spend"))


def cohort_kpis(
    customers: DataFrame,
    events: DataFrame,
    transactions: DataFrame,
    outcomes: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Compute activity, spend, revenue and churn KPIs per signup month and plan."""
    active_ids = (
        _recent_events(events, as_of)
        .select("customer_id")
        .distinct()
        .withColumn("active", F.lit(1))
    )
    spend = _recent_spend(transactions, as_of)
    labels = outcomes.select("customer_id", *LABELS)
    joined = join_per_customer(_with_cohort(customers), active_ids, spend, labels)
    return joined.groupBy("signup_cohort", "plan").agg(
        F.count("*").alias("customers"),
        _mean_per_customer("active").alias("active_share"),
        _mean_per_customer("spend").alias("spend_per_customer"),
        *_outcome_means(),
    )


def arm_kpis(
    exposures: DataFrame,
    events: DataFrame,
    transactions: DataFrame,
    outcomes: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Compute activity, spend and churn KPIs per experiment arm. A customer counts once in each arm they are in."""
    usage = _recent_events(events, as_of).dropDuplicates(list(EVENTS.key))
    customer_metrics = (
        usage.select("customer_id", F.lit(1).alias("events"))
        .unionByName(_recent_spend(transactions, as_of), allowMissingColumns=True)
        .unionByName(
            outcomes.select("customer_id", CHURN_LABEL), allowMissingColumns=True
        )
        .groupBy("customer_id")
        .agg(
            F.sum("events").alias("events"),
            F.sum("spend").alias("spend"),
            F.avg(CHURN_LABEL).alias("churn"),
        )
    )
    return (
        join_lookup(
            exposures.select("experiment_id", "variant", "customer_id"),
            customer_metrics,
            "customer_id",
            "left",
        )
        .distinct()
        .groupBy("experiment_id", "variant")
        .agg(
            F.count("*").alias("customers"),
            _mean_per_customer("events").alias("events_per_customer"),
            _mean_per_customer("spend").alias("spend_per_customer"),
            F.avg("churn").alias("churn_rate"),
        )
    )


def active_customers(
    events: DataFrame,
    start_date: date,
    end_date: date,
    lookbacks: Sequence[int] = (7, 30, 90),
    hll_precision: int = 14,
) -> DataFrame:
    """Estimate the number of distinct customer ids with an event, for each day and lookback window.

    Events are scanned once to build a HyperLogLog sketch per day, and each lookback window is a union of
    sketches. The relative standard error is about ``2 ** (-hll_precision / 2)``, 0.8% by default.
    """
    is_in_range = in_lookback(
        "event_ts", end_of_day(end_date), (end_date - start_date).days + max(lookbacks)
    )
    # The daily cutoff is 23:59:59 exactly. Events in the remaining fraction of a second count from the next day.
    daily_sketches = (
        events.filter(is_in_range)
        .groupBy(
            F.expr("date(event_ts) AS day"),
            F.expr("date(event_ts + INTERVAL 999999 MICROSECONDS) AS counts_from"),
        )
        .agg(F.hll_sketch_agg("customer_id", hll_precision).alias("sketch"))
    )
    exploded_sketches = daily_sketches.select(
        F.expr(
            f"explode(sequence(counts_from, day + {max(lookbacks) + 1})) AS as_of_date"
        ),
        "day",
        "sketch",
    )
    date_spine = events.sparkSession.range(
        (end_date - start_date).days + 1, numPartitions=1
    ).select(F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("as_of_date"))
    estimates_sql = ", ".join(
        f"{days}, hll_sketch_estimate(hll_union_agg(IF(day >= as_of_date - {days}, sketch, NULL), true))"
        for days in lookbacks
    )
    return (
        exploded_sketches.filter(F.col("as_of_date").between(start_date, end_date))
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("as_of_date")
        .agg(F.expr(f"map({estimates_sql}) AS estimates"))
        .selectExpr(
            "as_of_date", "explode(estimates) AS (lookback_days, active_customers)"
        )
    )
