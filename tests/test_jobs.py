"""Tests for batch job outputs, reruns and recovery from interrupted runs."""

import re
from datetime import date, datetime
from pathlib import Path

import pytest

from loyalens.cli import main
from loyalens.jobs import backfill, etl, ingest, late_facts, monitor, sql_layer
from loyalens.operators import experiments, gate, history, kpis
from loyalens.operators.gate import QualityGateError
from loyalens.plans.quality import typed_tables
from loyalens.runtime import session_settings, staged
from loyalens.schemas import (
    CUSTOMERS,
    DEFAULT_AS_OF,
    EVENTS,
    EXPERIMENTS,
    LANDING_LINES,
    MODELING_TABLE,
    PREDICTIONS,
    TRANSACTIONS,
)
from loyalens.sources.csv_files import read_csv, write_csv
from loyalens.sources.reports import load_report
from loyalens.sources.tables import read_table, read_tables
from tests.samples import (
    EXPECTED_MART,
    write_raw_tables,
    make_landing_lines,
    make_synthetic_customers,
)
from tests.support import (
    assert_rows_equal,
    append_rows,
    create_df,
    physical_plan,
    collect_tuples,
)

NOW = datetime(2026, 10, 1, 3)


def list_paths(folder) -> set[Path]:
    return set(Path(folder).rglob("*"))


@pytest.fixture
def dirty_tables(folder):
    return write_raw_tables(f"{folder}/dirty", dirty=True)


@pytest.fixture
def output(folder):
    return f"{folder}/out"


@pytest.mark.parametrize("broadcast_ids", [etl.MAX_BROADCAST_IDS, 0])
def test_etl_publishes_mart_export_quarantine_and_counts(
    spark, dirty_tables, output, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(etl, "MAX_BROADCAST_IDS", broadcast_ids)
    counts = etl.run_etl(spark, dirty_tables, output, now=NOW)

    mart = etl.read_mart(spark, output)
    assert_rows_equal(mart, [(*row, NOW) for row in EXPECTED_MART])
    assert_rows_equal(
        read_csv(spark, f"{output}/{etl.MART_EXPORT}", mart.drop("etl_run_ts").schema),
        EXPECTED_MART,
    )
    assert "etl_run_ts" not in read_csv(spark, f"{output}/{etl.MART_EXPORT}").columns
    assert list(counts.values()) == [3, 13, 7, 0, 2, 1, 2, 2, 1, 0, 0, False]
    assert load_report(spark, f"{output}/{etl.GATE_REPORT}") == counts

    def read_quarantine(table):
        return spark.read.parquet(f"{output}/{etl.QUARANTINE}/{table.name}").select(
            *table.key, "reasons"
        )

    assert_rows_equal(
        read_quarantine(EVENTS),
        [(10, ["orphan"]), (11, ["orphan", "future"]), (12, ["future"])],
    )
    assert_rows_equal(
        read_quarantine(TRANSACTIONS),
        [(5, ["negative"]), (6, ["orphan", "negative", "future"])],
    )


def test_etl_reads_csv_and_recovers_from_interrupted_run(
    spark, folder, dirty_tables, output
):
    for table in (CUSTOMERS, EVENTS, TRANSACTIONS, MODELING_TABLE):
        write_csv(
            read_table(spark, dirty_tables, table),
            f"{folder}/csv/{table.short_name}.csv",
        )
    Path(output, etl.MART).mkdir(parents=True)
    Path(output, etl.MART, "part-left-by-a-stop.parquet").write_text(
        "made up, and not Parquet"
    )
    etl.run_etl(spark, f"{folder}/csv", output)
    assert_rows_equal(etl.read_mart(spark, output).drop("etl_run_ts"), EXPECTED_MART)


def test_every_csv_row_is_counted_or_quarantined_with_unparseable_values(
    spark, tmp_path, output
):
    # The malformed values are synthetic test data.
    events = [
        "E1,1,2026-09-29,a",
        "E2,1,2026-09-29,a",
        "3,1,29/09/2026,a",
        ",1,,a",
        ",1,,b",
        "6,1,2026-09-29,a",
    ]
    lines_by_table = {
        CUSTOMERS: ["1,2026-01-01,pro,east,7", "2,soon,pro,east,7"],
        EVENTS: events,
        TRANSACTIONS: [
            '1,1,2026-09-29,"1,200.00"',
            "2,1,2026-09-29,-$5",
            "3,1,2026-09-29,4.50",
            '4,1,"",',
        ],
        MODELING_TABLE: ["1,unused,,,,,,,,0,9.5"],
    }
    for table, lines in lines_by_table.items():
        (tmp_path / f"{table.name}.csv").write_text(
            "\n".join([",".join(table.columns), *lines])
        )
    with pytest.raises(QualityGateError, match="bad_value_rows=6, no_key_rows=2"):
        etl.run_etl(spark, str(tmp_path), output, quarantine=False)
    assert not Path(output).exists()

    counts = etl.run_etl(spark, str(tmp_path), output)
    quarantined = {
        table: spark.read.parquet(f"{output}/{etl.QUARANTINE}/{table.name}")
        for table in lines_by_table
    }
    for table in (CUSTOMERS, EVENTS, TRANSACTIONS):
        assert counts[table.short_name] + quarantined[table].count() == len(
            lines_by_table[table]
        )
    unparseable_values = [
        ("event_id", "E1"),
        ("event_id", "E2"),
        ("event_ts", "29/09/2026"),
    ]
    expected = [(["bad_value"], [value]) for value in unparseable_values] + [
        (["no_key"], None)
    ] * 2
    assert_rows_equal(quarantined[EVENTS].select("reasons", "unreadable"), expected)
    assert not counts["passed"]
    assert_rows_equal(
        etl.read_mart(spark, output).select("frequency_30d", "monetary_30d"), [(1, 4.5)]
    )


def test_quarantine_write_skips_scan_for_clean_facts(
    spark, folder, output, monkeypatch
):
    plans, original_write = {}, etl.write_parquet

    def write_spy(df, path):
        plans[path] = physical_plan(df)
        original_write(df, path)

    monkeypatch.setattr(etl, "write_parquet", write_spy)
    etl.run_etl(spark, write_raw_tables(f"{folder}/clean"), output)
    quarantine_paths = [path for path in plans if f"/{etl.QUARANTINE}/" in path]
    assert len(quarantine_paths) == 4 and not any(
        "FileScan" in plans[path] for path in quarantine_paths
    )
    assert all(spark.read.parquet(path).isEmpty() for path in quarantine_paths)


def test_strict_etl_fails_before_modifying_existing_output(
    spark, folder, dirty_tables, output
):
    assert etl.run_etl(
        spark, write_raw_tables(f"{folder}/clean"), output, quarantine=False
    )["passed"]
    published_paths = list_paths(output)
    with pytest.raises(QualityGateError, match="orphan_events=2") as exc_info:
        etl.run_etl(spark, dirty_tables, output, quarantine=False)
    assert exc_info.value.counts["negative_transactions"] == 2
    assert list_paths(output) == published_paths
    assert load_report(spark, f"{output}/{etl.GATE_REPORT}")["passed"]


def test_quality_gate_writes_counts_only_on_success(spark, dirty_tables, output):
    counts = gate.gate_counts_by_stage(
        *read_tables(spark, dirty_tables, CUSTOMERS, EVENTS, TRANSACTIONS),
        DEFAULT_AS_OF,
    )
    with pytest.raises(QualityGateError, match="duplicate_customer_ids=2"):
        etl.enforce_and_publish_gate(counts, output, "raw")
    assert not Path(output).exists()
    etl.enforce_and_publish_gate(counts, output, "cleaned")
    assert load_report(spark, f"{output}/{etl.GATE_REPORT}")["events"] == 10


def test_backfill_resumes_and_overwrites_individual_partitions(
    spark, dirty_tables, output
):
    july = date(2026, 7, 31)
    august = date(2026, 8, 31)
    september = date(2026, 9, 30)

    def get_partition_path(as_of_date):
        return Path(output, backfill.FEATURE_HISTORY, f"as_of_date={as_of_date}")

    backfill.run_backfill(spark, dirty_tables, output, [july, august])
    (get_partition_path(august) / "_SUCCESS").unlink()
    july_files = list_paths(get_partition_path(july))
    backfilled_dates = backfill.run_backfill(
        spark, dirty_tables, output, [july, august, september], dates_per_pass=1
    )
    assert backfilled_dates == [august, september]

    append_rows(dirty_tables, EVENTS, [(50, 2, "2026-07-30 00:00:00", "login")])
    backfill.run_backfill(spark, dirty_tables, output, [august], replace=True)
    assert list_paths(get_partition_path(july)) == july_files
    feature_history = backfill.read_feature_history(spark, output).filter(
        "customer_id = 2"
    )
    assert_rows_equal(
        feature_history.select("as_of_date", "recency_days"),
        [(july, 90), (august, 32), (september, 90)],
    )


def test_backfill_scales_shuffle_partitions_with_input_and_restores_session_config(
    spark, dirty_tables, output, monkeypatch
):
    partition_counts = []

    def staged_spy(df):
        partition_counts.append(
            int(
                re.search(
                    r"hashpartitioning\(event_id#\w+, (\d+)\)", physical_plan(df)
                )[1]
            )
        )
        return staged(df)

    monkeypatch.setattr(backfill, "staged", staged_spy)
    original_conf = spark.conf.getAll
    for start_id in (1000, 2000):
        append_rows(
            dirty_tables,
            EVENTS,
            [(n, 2, "2026-09-29", "login") for n in range(start_id, start_id + 1000)],
        )
        backfill.run_backfill(
            spark,
            dirty_tables,
            output,
            [date(2026, 9, 30)],
            replace=True,
            bytes_per_task=800,
        )
    assert (
        partition_counts[0] < partition_counts[1] and spark.conf.getAll == original_conf
    )
    feature_history = backfill.read_feature_history(spark, output).filter(
        "customer_id = 2"
    )
    assert_rows_equal(feature_history.select("frequency_30d"), [(2000,)])


def test_late_facts_are_counted_exactly_once_after_interrupted_run(
    spark, dirty_tables, output
):
    # Event 1 already exists, and event 60 arrives twice with conflicting values.
    events = make_landing_lines(
        "events",
        ["1,3,2026-09-30,login", "60,2,2026-09-29,login", "60,3,2026-09-30,login", "x"],
    )
    transactions = make_landing_lines(
        "transactions",
        ["70,3,2026-09-30,5.25", "71,3,2026-09-30,-1", "72,99,2026-09-30,1"],
        10,
    )
    feature_table = late_facts.published_features(spark, output)

    def read_current_features():
        return feature_table.read().select(
            "customer_id", "recency_days", "frequency_30d", "monetary_30d"
        )

    late_facts.publish_features(spark, dirty_tables, output)
    late_facts.insert_new_facts(
        create_df(spark, LANDING_LINES, events), dirty_tables, output, EVENTS
    )
    assert_rows_equal(
        read_current_features(), [(1, 2, 7, 30.0), (2, 90, 0, 0.0), (3, 90, 0, 0.0)]
    )

    late_facts.apply_deliveries(
        create_df(spark, LANDING_LINES, transactions), dirty_tables, output
    )
    assert_rows_equal(
        read_current_features(), [(1, 2, 7, 30.0), (2, 1, 1, 0.0), (3, 90, 0, 5.25)]
    )

    version_paths = list_paths(f"{output}/{late_facts.PUBLISHED_FEATURES}")
    late_facts.apply_deliveries(
        create_df(spark, LANDING_LINES, events + transactions), dirty_tables, output
    )
    assert list_paths(f"{output}/{late_facts.PUBLISHED_FEATURES}") == version_paths
    assert collect_tuples(
        late_facts.late_facts(spark, output, EVENTS)
        .read()
        .select("event_id", "customer_id")
    ) == [(60, 2)]
    assert collect_tuples(
        ingest.quarantined_lines(spark, output, EVENTS).read().select("line_text")
    ) == [("x",)]


def test_new_customer_gets_features_and_new_as_of_triggers_full_rebuild(
    spark, dirty_tables, output
):
    lines = make_landing_lines(
        "customers", ["8,,pro,east,", "9,,,,"]
    ) + make_landing_lines("events", ["60,8,2026-09-29,login"], 10)
    append_rows(dirty_tables, LANDING_LINES, lines)
    # Customer 1 has an event just after the first as-of timestamp, so it only counts in the second run.
    for as_of, existing_customer_recency, new_customer_recency in (
        ("2026-09-30", 2, 1),
        ("2026-10-31", 31, 32),
    ):
        main(
            [
                "deliveries",
                "--input",
                dirty_tables,
                "--output",
                output,
                "--as-of",
                as_of,
            ]
        )
        recency = (
            late_facts.published_features(spark, output)
            .read()
            .select("customer_id", "recency_days")
        )
        assert_rows_equal(
            recency,
            [
                (1, existing_customer_recency),
                (2, 90),
                (3, 90),
                (8, new_customer_recency),
                (9, 90),
            ],
        )
    with pytest.raises(ValueError, match="cannot mix"):
        late_facts.refresh_features(spark, dirty_tables, output, DEFAULT_AS_OF)

    append_rows(
        dirty_tables,
        LANDING_LINES,
        make_landing_lines("customers", ["10,,,,"], 20, "b.csv"),
    )
    main(
        [
            "deliveries",
            "--input",
            dirty_tables,
            "--output",
            output,
            "--as-of",
            "2026-10-31",
        ]
    )
    assert (
        late_facts.published_features(spark, output)
        .read()
        .filter("customer_id = 10")
        .count()
        == 1
    )


def test_large_refresh_still_pushes_down_lookback_filters(spark, dirty_tables, output):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 999,
    }
    with session_settings(spark, settings):
        affected_customers = spark.range(3).toDF("customer_id")
        plan = physical_plan(
            late_facts.compute_features_for_customers(
                affected_customers, dirty_tables, output, DEFAULT_AS_OF
            )
        )
    pushed_filters = " ".join(re.findall(r"PushedFilters: \[.*?\]", plan))
    assert "_salt" in plan
    for ts_col in ("event_ts", "transaction_ts"):
        assert (
            f"GreaterThanOrEqual({ts_col}" in pushed_filters
            and f"LessThanOrEqual({ts_col}" in pushed_filters
        )


def test_sql_views_match_operators_and_are_unaffected_by_trial_load(
    spark, built_dir, output
):
    sql_layer.load_sql_layer(spark, built_dir, output)
    typed_tables(spark, built_dir)
    loaded_tables = [
        spark.table(f"{sql_layer.DATABASE}.{table.short_name}")
        for table in sql_layer.SQL_TABLES
    ]
    customers, events, transactions, exposures, _ = loaded_tables
    assert all(output in path for path in customers.inputFiles())
    expected_by_view = {
        "sql_customer_features": history.history_features(
            customers, events, transactions, DEFAULT_AS_OF
        ),
        "signup_cohorts": kpis.signup_cohorts(customers),
        "experiment_metrics": experiments.arm_metrics(exposures),
    }
    for view, expected in expected_by_view.items():
        assert spark.table(f"loyalens.{view}").dtypes == expected.dtypes
        assert_rows_equal(spark.table(f"loyalens.{view}"), expected)


def test_sql_layer_enforces_key_constraints_and_loads_idempotently(
    spark, dirty_tables, output
):
    exposures = [
        ("a", 1, "treatment", 0, None),
        ("a", 1, "control", 1, None),
        ("A", 1, None, None, None),
    ]
    append_rows(
        dirty_tables, EXPERIMENTS, exposures + [("a", 9, "control", 0, None)] * 3
    )
    append_rows(dirty_tables, PREDICTIONS, [(9, "2026-09-01", 0.5, 1.0, 0)] * 2)
    for _ in range(2):
        sql_layer.load_sql_layer(spark, dirty_tables, output, "layer_test")

    expected = [
        ("customers", 6, 3, 3, 0),
        ("customer_events", 16, 12, 3, 1),
        ("customer_transactions", 8, 6, 1, 1),
        ("experiments", 6, 2, 3, 1),
        ("prediction_log", 2, 2, 0, 0),
    ]
    assert_rows_equal(
        sql_layer.summarise_load(spark, dirty_tables, output, "layer_test"), expected
    )
    assert_rows_equal(spark.sql("SELECT * FROM layer_test.experiments"), exposures[1:])
    assert spark.table("layer_test.transactions").schema == TRANSACTIONS.schema
    assert_rows_equal(
        sql_layer.read_rejected_rows(spark, output, EXPERIMENTS).select(
            "customer_id", "variant", "copies", "broken_key"
        ),
        [
            (1, "treatment", 1, "primary_key"),
            (9, "control", 2, "primary_key"),
            (9, "control", 1, "foreign_key"),
        ],
    )

    assert spark.table("layer_test.experiment_metrics").count() == 2
    append_rows(dirty_tables, EXPERIMENTS, [("b", 2, "control", 1, None)])
    sql_layer.load_sql_layer(spark, dirty_tables, output, "layer_test")
    assert spark.table("layer_test.experiment_metrics").count() == 3


def test_monitoring_flags_only_drifted_feature(spark, output):
    baseline = create_df(spark, MODELING_TABLE, make_synthetic_customers(1500))
    current = create_df(
        spark, MODELING_TABLE, make_synthetic_customers(1500, seed=1)
    ).selectExpr(
        "* EXCEPT (monetary_30d, usage_trend)",
        "monetary_30d * 1.6 AS monetary_30d",
        "IF(customer_id < 300, NULL, usage_trend) AS usage_trend",
    )
    report = monitor.run_monitoring(spark, baseline, output, current)
    assert [name for name, psi in report["psi"].items() if psi > 0.1] == [
        "monetary_30d"
    ]
    assert report["missing_rates"]["usage_trend"] == 0.2
    assert load_report(spark, f"{output}/{monitor.REPORT}") == report
