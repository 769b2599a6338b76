from datetime import datetime

from loyalens.operators.backtest import backtest, horizon_outcomes
from loyalens.schemas import CUSTOMERS, EVENTS, PREDICTIONS, TRANSACTIONS
from tests.samples import CLEAN_CUSTOMERS
from tests.support import assert_rows_equal, create_df

START = "2026-08-01 10:30:00"
JUST_AFTER_START = "2026-08-01 10:30:00.000001"
END = "2026-08-31 10:30:00"
JUST_AFTER_END = "2026-08-31 10:30:00.000001"


def test_horizon_excludes_start_and_includes_end(spark):
    timestamps = list(
        enumerate(
            [START, JUST_AFTER_START, "2026-08-15 00:00:00", END, JUST_AFTER_END, None]
        )
    )
    starts_df = create_df(
        spark,
        "customer_id long, scored_at timestamp_ntz",
        [(i, START) for i, _ in timestamps] + [(3, END)],
    )
    events_df = create_df(spark, EVENTS, [(i, i, ts, "login") for i, ts in timestamps])
    transactions_df = create_df(
        spark,
        TRANSACTIONS,
        [(i, i, ts, "1.25") for i, ts in timestamps] * 2 + [(9, 2, END, "-1")],
    )
    expected = [
        (0, 1, 0.0),
        (1, 0, 1.25),
        (2, 0, 1.25),
        (3, 0, 1.25),
        (3, 1, 0.0),
        (4, 1, 0.0),
        (5, 1, 0.0),
    ]
    assert_rows_equal(
        horizon_outcomes(starts_df, events_df, transactions_df).drop("scored_at"),
        expected,
    )


def test_predictions_not_yet_due_are_counted_but_not_evaluated(spark):
    predictions_df = create_df(
        spark,
        PREDICTIONS,
        [(1, START, 1.0, 5.0, 0), (1, START, 0.3, 5.0, 0), (99, START, 0.3, 5.0, 0)],
    )
    source_dfs = (
        create_df(spark, CUSTOMERS, CLEAN_CUSTOMERS),
        create_df(spark, EVENTS, []),
        create_df(spark, TRANSACTIONS, []),
    )
    result_df = backtest(predictions_df, *source_dfs, datetime(2026, 8, 31, 10, 29))
    assert_rows_equal(
        result_df.select("risk_band", "predictions", "due_predictions", "mae"),
        [(9, 1, 0, None), (3, 1, 0, None)],
    )
