"""Tests for parsing and ingesting delivered CSV lines. The invalid lines are synthetic test data."""

from datetime import date, datetime
from decimal import Decimal

from loyalens.jobs import ingest
from loyalens.operators import deliveries
from loyalens.schemas import CUSTOMERS, LANDING_LINES, TRANSACTIONS
from tests.samples import CLEAN_CUSTOMERS, make_landing_lines
from tests.support import assert_rows_equal, create_df, collect_tuples

NOON = datetime(2026, 9, 1, 12)
MALFORMED = ("malformed", None, None, None, None)
TRANSACTION_LINES = {
    "1,2,2026-09-01 12:00:00,3.5": ("good", 1, 2, NOON, Decimal("3.50")),
    '"-01","2","2026-09-01T12:00:00","-9999999999.99"': (
        "good",
        -1,
        2,
        NOON,
        Decimal("-9999999999.99"),
    ),
    '9223372036854775807,"",2024-02-29,': (
        "good",
        2**63 - 1,
        None,
        datetime(2024, 2, 29),
        None,
    ),
    ",2,,": ("no_key", None, 2, None, None),
    ",x,,": ("bad_value", None, None, None, None),
    "9223372036854775808,2,,": ("bad_value", None, 2, None, None),
    "1, 2,,": ("bad_value", 1, None, None, None),
    "1,+2,,": ("bad_value", 1, None, None, None),
    "1,٢,,": ("bad_value", 1, None, None, None),
    '1,"2\n",,': ("bad_value", 1, None, None, None),
    "1,,2026-02-29,": ("bad_value", 1, None, None, None),
    "1,,2026-09-01 24:00:00,": ("bad_value", 1, None, None, None),
    "1,,2026-09-01 12:00,": ("bad_value", 1, None, None, None),
    "1,,,1.234": ("bad_value", 1, None, None, None),
    "1,,,12345678901": ("bad_value", 1, None, None, None),
    '1,,,"1,5"': ("bad_value", 1, None, None, None),
    "": MALFORMED,
    "1,2,3": MALFORMED,
    "1,2,,,": MALFORMED,
    "1,2\n,,": MALFORMED,
    '1,2",,': MALFORMED,
    '1,"2,,': MALFORMED,
    '1,"2"x,,': MALFORMED,
    '"' + 'junk "" ' * 30_000: MALFORMED,
}


def test_ingest_assigns_status_to_every_line_and_is_idempotent(spark, folder):
    rows = make_landing_lines(
        "transactions", list(TRANSACTION_LINES)
    ) + make_landing_lines("events", ["1,2,,a"], 100)
    for _ in range(2):
        ingest.ingest_feed(create_df(spark, LANDING_LINES, rows), TRANSACTIONS, folder)
    expected = [
        (line_id, *outcome)
        for line_id, outcome in enumerate(TRANSACTION_LINES.values(), 1)
    ]
    assert_rows_equal(ingest.read_line_statuses(spark, folder, TRANSACTIONS), expected)

    quarantined_df = (
        ingest.quarantined_lines(spark, folder, TRANSACTIONS)
        .read()
        .filter("line_id = 4")
    )
    assert_rows_equal(
        quarantined_df.select("file_name", "line_no", "line_text"),
        [("transactions_a.csv", 5, ",2,,")],
    )


def test_strings_are_unquoted_but_not_trimmed(spark):
    lines_df = create_df(
        spark,
        LANDING_LINES,
        make_landing_lines("customers", ['1,,"a, ""b""", east ,', '2,,"""",\\,']),
    )
    parsed_df = deliveries.parse_feed(lines_df, CUSTOMERS).select("plan", "region")
    assert_rows_equal(parsed_df, [('a, "b"', " east "), ('"', "\\")])


def test_schema_inference_selects_narrowest_compatible_type(spark):
    rows = (
        make_landing_lines(
            "customers",
            [
                "1,2026-01-01,1,2026-01-01,1",
                "2147483648,2026-01-01 00:00:00,1.5,,x",
                "y",
            ],
        )
        + make_landing_lines(
            "events", ["1,99999999999999999999,1,", "-2,1,2026-01-01,"], 10
        )
        + make_landing_lines("transactions", [], 20)
    )
    inferred = {
        row[:2]: row[2:]
        for row in collect_tuples(
            deliveries.infer_column_types(create_df(spark, LANDING_LINES, rows))
        )
    }
    customer_types = [inferred["customers_a.csv", name] for name in CUSTOMERS.columns]
    assert customer_types == [
        ("bigint", 2),
        ("timestamp", 2),
        ("double", 2),
        ("date", 1),
        ("string", 2),
    ]
    event_types = [
        inferred["events_a.csv", name]
        for name in ("event_id", "customer_id", "event_ts", "event_type")
    ]
    assert event_types == [("int", 2), ("double", 2), ("string", 2), ("string", 0)]
    assert (
        inferred["transactions_a.csv", "amount"] == ("string", 0)
        and len(inferred) == 13
    )


def test_cast_failure_summary_includes_empty_feeds_and_breaks_ties_lexicographically(
    spark,
):
    lines = [
        "1,,,,b",
        '2,,,,"b"',
        "3,,,,a",
        "4,,,,a",
        "5,,,,Z",
        "6,,,,7",
        "7,,,,",
        "short",
    ]
    report_df = deliveries.summarise_cast_failures(
        create_df(spark, LANDING_LINES, make_landing_lines("customers", lines))
    )
    column_stats = {row[:2]: row[2:] for row in collect_tuples(report_df)}
    assert len(column_stats) == 10
    assert column_stats["customers", "tenure_days"] == (1, 1, 1, 5, "a")
    assert column_stats["customers", "customer_id"] == (1, 0, 7, 0, None)
    assert column_stats["events", "event_ts"] == (0, 0, 0, 0, None)


def test_customer_upsert_is_independent_of_batching_and_replays(spark, tmp_path):
    early = make_landing_lines(
        "customers", ["1,2020-01-01,old,old,1", "4,,new,,", "2,bad date,x,x,1"]
    )
    late = make_landing_lines("customers", ["1,,newest,,"], 50, "b.csv")
    unchanged = (date(2026, 1, 1), "pro", "east", 7)
    expected = [
        (1, None, "newest", None, None),
        (2, *unchanged),
        (3, *unchanged),
        (4, None, "new", None, None),
    ]

    def upsert_batches(name, batches):
        ingest.init_customer_table(
            create_df(spark, CUSTOMERS, CLEAN_CUSTOMERS * 2), str(tmp_path / name)
        )
        for batch in batches:
            ingest.upsert_customers(
                create_df(spark, LANDING_LINES, batch), str(tmp_path / name)
            )
        return ingest.read_last_merge(spark, str(tmp_path / name))

    single_batch_df = upsert_batches("at_once", [early + late])
    assert_rows_equal(
        single_batch_df,
        [
            (*row, change)
            for row, change in zip(expected, ["updated", "kept", "kept", "inserted"])
        ],
    )
    assert_rows_equal(
        upsert_batches("repeated", [early, late, early]).select(CUSTOMERS.columns),
        expected,
    )
    assert (
        ingest.quarantined_lines(spark, str(tmp_path / "repeated"), CUSTOMERS)
        .read()
        .count()
        == 1
    )


def test_upsert_writes_only_delivered_customers(spark, folder):
    ingest.init_customer_table(create_df(spark, CUSTOMERS, CLEAN_CUSTOMERS), folder)
    for line_id, line in ((0, "4,,new,,"), (10, "1,,changed,,")):
        ingest.upsert_customers(
            create_df(
                spark, LANDING_LINES, make_landing_lines("customers", [line], line_id)
            ),
            folder,
        )
    assert (
        spark.read.parquet(f"{folder}/{ingest.CUSTOMER_TABLE}").count()
        == len(CLEAN_CUSTOMERS) + 2
    )
    changes_df = ingest.read_last_merge(spark, folder).select(
        "customer_id", "change_type"
    )
    assert_rows_equal(
        changes_df, [(1, "updated"), (2, "kept"), (3, "kept"), (4, "kept")]
    )
