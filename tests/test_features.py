from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loyalens.functions.behaviour import engagement_score, lifecycle_tag
from loyalens.functions.times import end_of_day, to_utc_ntz
from loyalens.jobs.etl import build_mart
from loyalens.operators import features, history, kpis
from loyalens.runtime import session_settings
from loyalens.schemas import (
    CUSTOMERS,
    DEFAULT_AS_OF,
    EVENTS,
    NUMERIC_FEATURES,
    TRANSACTIONS,
)
from loyalens.sources.tables import read_table, read_tables
from tests.samples import EXPECTED_MART, write_raw_tables
from tests.support import (
    NAN,
    assert_rows_equal,
    create_df,
    physical_plan,
    collect_tuples,
)


@pytest.mark.parametrize("dirty", [False, True])
def test_mart_uses_inclusive_lookback_bounds_and_ignores_invalid_rows(
    spark, folder, dirty
):
    assert_rows_equal(build_mart(spark, write_raw_tables(folder, dirty)), EXPECTED_MART)


def test_history_features_use_history_specific_definitions(spark, folder):
    tables = read_tables(
        spark, write_raw_tables(folder), CUSTOMERS, EVENTS, TRANSACTIONS
    )
    inactive_features = ("pro", "east", 7, 30, 0, Decimal(0), 0.0)
    expected = [
        (1, "pro", "east", 7, 1, 6, Decimal(10), 2 / 9),
        (2, *inactive_features),
        (3, *inactive_features),
    ]
    assert_rows_equal(history.history_features(*tables, DEFAULT_AS_OF), expected)


def test_history_recency_truncates_toward_zero(spark):
    timestamps = [
        "2026-09-29 00:00:01",
        "2026-09-29 00:00:00",
        "2026-09-30 23:00:00",
        "2026-10-02 23:00:00",
        None,
    ]
    events = create_df(
        spark, EVENTS, [(n, n, ts, None) for n, ts in enumerate(timestamps)]
    )
    recency = history.usage_history(events, DEFAULT_AS_OF).select(
        "customer_id", "recency_days"
    )
    assert_rows_equal(recency, [(0, 0), (1, 1), (2, 0), (3, -2), (4, None)])


def test_event_types_match_exactly_and_distinct_count_excludes_null(spark):
    event_types = ["support", "Support", "support ", "", None]
    events = create_df(
        spark,
        EVENTS,
        [
            (n, 1, "2026-09-30 23:59:59", event_type)
            for n, event_type in enumerate(event_types)
        ],
    )
    assert_rows_equal(
        features.event_features(events, DEFAULT_AS_OF), [(1, 0, 5, 5, 0, 4, 1, 5.0)]
    )


def test_refunds_are_opt_in_and_mean_excludes_null_amounts(spark):
    amounts = ["10.00", "-4.00", None]
    transactions = create_df(
        spark,
        TRANSACTIONS,
        [(n, 1, "2026-09-29 00:00:00", amount) for n, amount in enumerate(amounts)],
    )
    assert_rows_equal(
        features.transaction_features(transactions, DEFAULT_AS_OF),
        [(1, 10.0, 10.0, 2, 10.0)],
    )
    assert_rows_equal(
        features.transaction_features(transactions, DEFAULT_AS_OF, with_refunds=True),
        [(1, 6.0, 6.0, 3, 3.0)],
    )


def test_lookback_filter_is_pushed_down(spark, folder):
    events = read_table(spark, write_raw_tables(folder), EVENTS)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = physical_plan(features.event_features(events, DEFAULT_AS_OF))
    assert "GreaterThanOrEqual(event_ts,2026-07-02T00:00)" in plan


def test_facts_are_partially_deduplicated_before_shuffle(spark, folder):
    events = read_table(spark, write_raw_tables(folder), EVENTS)
    assert "row_number(), 1, Partial" in physical_plan(
        features.event_features(events, DEFAULT_AS_OF)
    )


def test_point_in_time_features_match_per_date_builds(spark, folder):
    tables = read_tables(
        spark, write_raw_tables(folder, dirty=True), CUSTOMERS, EVENTS, TRANSACTIONS
    )
    as_of_dates = [
        date(2025, 12, 31),
        date(2026, 7, 1),
        date(2026, 9, 22),
        date(2026, 10, 1),
    ]
    expected = []
    for as_of_date in as_of_dates:
        snapshot = features.customer_features(*tables, end_of_day(as_of_date)).filter(
            "tenure_days >= 0"
        )
        expected += collect_tuples(
            snapshot.select(F.lit(as_of_date), "customer_id", *NUMERIC_FEATURES)
        )
    assert_rows_equal(features.point_in_time_features(*tables, as_of_dates), expected)


def test_rows_are_exploded_by_date_only_after_last_shuffle(spark, folder):
    tables = read_tables(
        spark, write_raw_tables(folder), CUSTOMERS, EVENTS, TRANSACTIONS
    )
    plan = physical_plan(
        features.point_in_time_features(*tables, [date(2026, 8, 31), date(2026, 9, 30)])
    )
    assert plan.count("Generate") == 1 and plan.index("Generate") < plan.index(
        "Join"
    ) < plan.index("Exchange")
    assert "support" not in plan


def test_point_in_time_features_isolate_dates_in_edge_cases(spark):
    march, august, september = as_of_dates = [
        date(2026, 3, 31),
        date(2026, 8, 31),
        date(2026, 9, 30),
    ]
    signups = [
        (1, "2026-03-31"),
        (1, None),
        (1, "2026-09-01"),
        (2, "2026-09-01"),
        (3, None),
        (None, "2026-09-30"),
    ]
    customers = create_df(
        spark, CUSTOMERS, [(*signup, None, None, None) for signup in signups]
    )
    # IDs 1 and 7 have conflicting duplicates. The row kept for 7 falls between two lookback windows, so it is never counted.
    events = [
        (1, 1, "2026-08-31 23:59:59", "login"),
        (1, 1, "2026-08-31 23:59:59", "login"),
        (1, 3, "2026-09-30", "search"),
        (2, 1, "2026-08-31 23:59:59.5", "invite"),
        (3, 1, "2026-06-02 00:00:00", "export"),
        (4, 2, "2026-09-20", None),
        (5, 3, None, "login"),
        (6, None, "2026-09-30", "login"),
        (7, 3, "2026-05-01", "login"),
        (7, 3, "2026-09-30", "login"),
        (None, 3, "2026-09-30", "login"),
    ]
    amounts = [(1, "5.00"), (1, "5.00"), (2, "-1.00"), (3, None), (None, "9.00")]
    transactions = [
        (transaction_id, 1, "2026-08-31", amount) for transaction_id, amount in amounts
    ]
    facts = create_df(spark, EVENTS, events), create_df(
        spark, TRANSACTIONS, transactions
    )
    inactive_features = (90, 0, 0.0, 0.0, 0.0)
    expected = [
        (march, 1, *inactive_features, 0),
        (august, 1, 0, 1, 5.0, 0.65 / 15 + 0.175, 1.0, 153),
        (september, 1, 30, 2, 5.0, 1.3 / 15 + 0.175, 0.0, 183),
        (september, 2, 10, 1, 0.0, 0.65 / 15, -1.0, 29),
        (september, None, *inactive_features, 0),
        *[(as_of_date, 3, *inactive_features, None) for as_of_date in as_of_dates],
    ]
    assert_rows_equal(
        features.point_in_time_features(customers, *facts, as_of_dates), expected
    )
    without_facts = features.point_in_time_features(
        customers, *[df.limit(0) for df in facts], as_of_dates
    )
    assert_rows_equal(
        without_facts, [(*row[:2], *inactive_features, row[-1]) for row in expected]
    )
    assert_rows_equal(
        features.point_in_time_features(customers.limit(0), *facts, as_of_dates), []
    )


def test_engagement_score_caps_only_the_total(spark):
    df = create_df(spark, "f bigint, b bigint", [(30, 0), (0, 8), (15, 4), (None, 1)])
    assert_rows_equal(
        df.select(engagement_score(F.col("f"), F.col("b"))),
        [(1.0,), (0.7,), (1.0,), (None,)],
    )


def test_lifecycle_thresholds_are_exclusive(spark):
    cases = [
        (179, 0.9, "new"),
        (180, 0.66, "engaged"),
        (180, 0.65, "established"),
        (None, 0.9, "engaged"),
        (200, NAN, "established"),
        (None, None, "established"),
    ]
    df = create_df(spark, "days int, score double, tag string", cases)
    assert_rows_equal(
        df.withColumn("tag", lifecycle_tag(F.col("days"), F.col("score"))), cases
    )


def test_timezone_aware_datetime_is_converted_to_utc(spark):
    timestamp = datetime(2026, 10, 1, 1, 30, tzinfo=timezone(timedelta(hours=2)))
    assert collect_tuples(spark.range(1).select(to_utc_ntz(timestamp))) == [
        (datetime(2026, 9, 30, 23, 30),)
    ]


def test_active_customers_respects_both_lookback_bounds(spark):
    events = [
        (1, 1, "2026-09-02 23:59:59", "a"),
        (2, 2, "2026-09-02 23:59:59.5", "a"),
        (3, None, "2026-09-05", "a"),
    ]
    counts = kpis.active_customers(
        create_df(spark, EVENTS, events), date(2026, 9, 1), date(2026, 9, 6), [2]
    )
    assert [row[2] for row in sorted(collect_tuples(counts))] == [0, 1, 2, 2, 0, 0]
