from datetime import date

import pytest

from loyalens.operators import gate, quality
from loyalens.operators.cleaning import dedupe_with_versions, normalize_types
from loyalens.schemas import CUSTOMERS, DEFAULT_AS_OF, EVENTS, EXPERIMENTS, TRANSACTIONS
from loyalens.sources.tables import read_tables
from tests.samples import CLEAN_CUSTOMERS, write_raw_tables
from tests.support import INF, NAN, assert_rows_equal, create_df

TODAY = date(2026, 9, 30)


def test_quality_report_counts_duplicate_ids_and_negative_spend(spark):
    schema = "customer_id bigint, monetary_30d bigint, churn_30d bigint, next_30d_revenue bigint"
    df = create_df(spark, schema, [(5, 12, 0, 3), (5, -2, 1, 4)])
    assert_rows_equal(quality.quality_report(df, TODAY), [(2, 4, 0, 1, 0, 1, None, "")])


def test_quality_report_distinguishes_missing_from_non_finite_without_id_column(spark):
    rows = [
        (x, "", signup_date)
        for x, signup_date in zip(
            [1.0, None, NAN, INF, -INF], ["2026-09-30"] * 4 + ["2026-10-01"]
        )
    ]
    report = quality.quality_report(
        create_df(spark, "`a.b` double, churn_flag string, signup_date date", rows),
        TODAY,
    )
    assert_rows_equal(report, [(5, 3, 2, None, 4, 0, 1, "churn_flag")])


def test_quality_report_handles_empty_input_and_null_ids(spark):
    assert_rows_equal(
        quality.quality_report(create_df(spark, CUSTOMERS, []), TODAY),
        [(0, 5, 0, 0, 0, 0, 0, "")],
    )
    null_ids_df = create_df(spark, "customer_id bigint", [(None,), (None,), (1,)])
    assert quality.quality_report(null_ids_df, TODAY).first().duplicate_ids == 1


@pytest.mark.parametrize("data_type", ["bigint", "string"])
def test_distinct_id_count_is_exact_across_bitmap_word_boundaries_and_signs(
    spark, data_type
):
    ids = [*range(-70, 130), -(2**63), 2**63 - 1, None]
    assert_rows_equal(
        quality.count_distinct_ids(
            create_df(spark, f"id {data_type}", [(n,) for n in ids * 2]), "id"
        ),
        [(len(ids),)],
    )


def test_leakage_candidates_ignore_case_and_exclude_only_exact_label_names():
    columns = [
        "churn_30d",
        "Churn_30d",
        "churn_flag",
        "next_30d_orders",
        "next_30d_revenue",
        "churned",
    ]
    assert quality.leakage_candidates(columns) == [
        "Churn_30d",
        "churn_flag",
        "next_30d_orders",
    ]


def test_find_duplicate_keys_distinguishes_exact_duplicates_from_conflicts(spark):
    rows = [(1, None, "a")] * 3 + [
        (2, None, "a"),
        (2, "a", None),
        (3, "a", "a"),
        (4, "a", "a"),
        (4, "a ", "a"),
    ]
    actual = quality.find_duplicate_keys(
        create_df(spark, "id bigint, x string, y string", rows), "id"
    )
    assert_rows_equal(actual, [(1, 3, 2, False), (2, 2, 1, True), (4, 2, 1, True)])


def test_dedupe_orders_by_code_point_with_nulls_last(spark):
    rows = [
        (1, None, 1),
        (1, "b", None),
        (1, "b", None),
        (1, "c", 0),
        (2, "\U0001f600", 1),
        (2, "～", 2),
    ]
    for input_rows in (rows, rows[::-1]):
        deduplicated = dedupe_with_versions(
            create_df(spark, "id bigint, x string, y int", input_rows), ["id"]
        )
        assert_rows_equal(deduplicated, [(1, "b", None, 4, 3), (2, "～", 2, 2, 2)])


def test_constraints_allow_null_foreign_keys_but_not_null_primary_keys(spark):
    keys = [
        ("a", 1),
        ("a", 1),
        ("a", 1),
        ("A", 1),
        ("a", None),
        ("a", None),
        (None, 2),
        ("b", 9),
        ("b", 9),
    ]
    exposures = create_df(
        spark, EXPERIMENTS, [(*key, "control", 0, None) for key in keys]
    )
    violations = quality.constraint_violations(
        exposures, EXPERIMENTS, create_df(spark, CUSTOMERS, CLEAN_CUSTOMERS * 2)
    )
    assert_rows_equal(
        violations,
        [("primary_key_null", 3), ("primary_key_duplicate", 2), ("foreign_key", 2)],
    )


def test_quality_gate_counts_row_under_every_violated_rule(spark, folder):
    tables = read_tables(
        spark, write_raw_tables(folder, dirty=True), CUSTOMERS, EVENTS, TRANSACTIONS
    )
    expected = [
        ("raw", 6, 16, 8, 2, 3, 1, 2, 2, 1, False),
        ("deduplicated", 3, 13, 7, 0, 2, 1, 2, 2, 1, False),
        ("cleaned", 3, 10, 5, 0, 0, 0, 0, 0, 0, True),
    ]
    assert_rows_equal(gate.gate_counts_by_stage(*tables, DEFAULT_AS_OF), expected)


def test_quality_gate_passes_empty_tables(spark):
    tables = [
        create_df(spark, table, []) for table in (CUSTOMERS, EVENTS, TRANSACTIONS)
    ]
    expected = [(stage, *[0] * 9, True) for stage in ("raw", "deduplicated", "cleaned")]
    assert_rows_equal(gate.gate_counts_by_stage(*tables, DEFAULT_AS_OF), expected)


def test_normalize_types_reorders_columns_and_reports_missing_columns(spark):
    schema = "event_type string, event_ts string, customer_id string, event_id string"
    raw_df = create_df(spark, schema, [("a", "x", "2.0", "1")])
    assert_rows_equal(normalize_types(raw_df, EVENTS.schema), [(1, 2, None, "a")])
    with pytest.raises(ValueError, match="event_ts"):
        normalize_types(raw_df.drop("event_ts"), EVENTS.schema)
