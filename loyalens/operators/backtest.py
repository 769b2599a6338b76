"""Backtest stored predictions against subsequent events and payments.

Joining each prediction to its customer's facts would explode the row count for high-volume accounts. Instead, the
start and end of each horizon are added to the customer's timeline, and outcomes are differences of running totals.
These are computed within each hour and then across hours, so no task holds all of a customer's facts.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loyalens.functions.numeric import is_finite, sum_or_zero
from loyalens.functions.times import to_utc_ntz
from loyalens.operators.cleaning import dedupe_facts
from loyalens.operators.joins import join_lookup
from loyalens.operators.predictions import with_scoring_day
from loyalens.runtime import materialize, staged
from loyalens.schemas import TRANSACTIONS

HORIZON = timedelta(days=30)
RISK_BANDS = 10

_TOTALS = ("events", "spend")


def horizon_outcomes(
    horizon_starts: DataFrame, events: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute ``lapse`` (1 if there were no events) and ``spend`` per distinct ``customer_id`` and ``scored_at``.

    A horizon excludes its start and includes its end. Refunds are ignored.
    """
    min_ts, max_ts = horizon_starts.agg(
        F.min("scored_at"), F.max("scored_at") + HORIZON
    ).first()

    def filter_to_range(facts: DataFrame, ts_col: str) -> DataFrame:
        return facts.filter(
            F.col(ts_col).between(to_utc_ntz(min_ts), to_utc_ntz(max_ts))
            if min_ts
            else F.lit(False)
        )

    activity = (
        filter_to_range(events, "event_ts")
        .selectExpr("customer_id", "event_ts AS moment")
        .distinct()
    )
    payments = dedupe_facts(
        filter_to_range(transactions, "transaction_ts").filter("amount >= 0"),
        TRANSACTIONS,
    )
    payments = payments.groupBy("customer_id", F.col("transaction_ts").alias("moment"))
    horizons = horizon_starts.withColumn("end", F.col("scored_at") + HORIZON)
    timeline = (
        horizons.selectExpr(
            "customer_id",
            "scored_at",
            "stack(2, scored_at, -1, end, 1) AS (moment, sign)",
        )
        .unionByName(activity.withColumn("events", F.lit(1)), allowMissingColumns=True)
        .unionByName(
            payments.agg(F.sum("amount").alias("spend")), allowMissingColumns=True
        )
        .filter("customer_id IS NOT NULL")
        .withColumn("hour", F.expr("unix_date(date(moment)) * 24 + hour(moment)"))
    )

    hour_window = Window.partitionBy("customer_id", "hour").orderBy("moment")
    bounds = timeline.withColumns(
        {name: F.sum(name).over(hour_window) for name in _TOTALS}
    ).filter("sign IS NOT NULL")
    prior_hours = (
        Window.partitionBy("customer_id")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hourly = timeline.groupBy("customer_id", "hour").agg(
        *[F.sum(name).alias(name) for name in _TOTALS]
    )
    offsets = hourly.select(
        "customer_id",
        "hour",
        *[F.sum(n).over(prior_hours).alias(f"{n}_before") for n in _TOTALS],
    )

    deltas = {
        name: sum_or_zero(F.expr(f"sign * (nvl({name}, 0) + nvl({name}_before, 0))"))
        for name in _TOTALS
    }
    return (
        bounds.join(offsets.hint("merge"), ["customer_id", "hour"])
        .groupBy("customer_id", "scored_at")
        .agg(
            (deltas["events"] == 0).cast("int").alias("lapse"),
            deltas["spend"].cast("double").alias("spend"),
        )
    )


def backtest(
    prediction_log: DataFrame,
    customers: DataFrame,
    events: DataFrame,
    transactions: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Compare predictions with outcomes by scoring day and risk band. Means cover only horizons ended by ``as_of``."""
    valid_df = prediction_log.filter(
        F.col("churn_probability").between(0, 1) & is_finite("predicted_value")
    )
    valid_df = join_lookup(
        valid_df, customers.select("customer_id").distinct(), "customer_id", "left_semi"
    )
    matured_df = valid_df.filter(F.col("scored_at") <= to_utc_ntz(as_of - HORIZON))
    join_key = F.concat_ws(" ", "customer_id", "scored_at").alias("horizon")
    with staged(matured_df.select("customer_id", "scored_at").distinct()) as starts:
        outcomes = materialize(
            horizon_outcomes(starts, events, transactions).select(
                join_key, "lapse", "spend"
            )
        )

    metrics = {
        "mean_probability": "churn_probability",
        "lapse_rate": "lapse",
        "brier": "pow(churn_probability - lapse, 2)",
        "mean_predicted_value": "predicted_value",
        "mean_spend": "spend",
        "mae": "abs(predicted_value - spend)",
    }
    risk_band = F.expr(
        f"int(least({RISK_BANDS - 1}, floor({RISK_BANDS} * churn_probability))) AS risk_band"
    )
    joined_df = join_lookup(
        with_scoring_day(valid_df).select("*", join_key), outcomes, "horizon", "left"
    )
    return joined_df.groupBy("scored_on", risk_band).agg(
        F.count("*").alias("predictions"),
        F.count("lapse").alias("due_predictions"),
        *[
            F.expr(f"avg({expr}) FILTER (WHERE lapse IS NOT NULL) AS {name}")
            for name, expr in metrics.items()
        ],
    )
