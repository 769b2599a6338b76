from pathlib import Path

import pytest

from loyalens.runtime import session_settings
from loyalens.schemas import CUSTOMERS, EVENTS
from loyalens.sources import reports
from loyalens.sources.csv_files import SPLIT_CONF_KEY, read_csv, write_csv
from loyalens.sources.files import MissingInputError, OwnedDirectories, exists
from loyalens.sources.stores import BUCKETS_CONF_KEY, BatchTable, KeyedTable
from loyalens.sources.tables import csv_parquet_cache, read_source, read_table
from tests.samples import CLEAN_CUSTOMERS, DIRTY_EVENTS
from tests.support import assert_rows_equal, create_df

# Synthetic values that CSV writers and readers commonly mishandle.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " a ",
    "a,b",
    '"',
    '""',
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    "#",
    "null",
    "î",
    "北",
]


def test_csv_round_trip_preserves_values(spark, folder):
    rows = [
        (n, "0001-01-01", text, text, None)
        for n, text in enumerate([*EDGE_CASE_STRINGS, "plan", "x" * 50_000])
    ]
    for table, table_rows in (
        (CUSTOMERS, rows * 2),
        (EVENTS, DIRTY_EVENTS),
        (EVENTS, []),
    ):
        original = create_df(spark, table, table_rows).repartition(3)
        write_csv(original, f"{folder}/export")
        assert_rows_equal(read_csv(spark, f"{folder}/export", table.schema), original)


def test_csv_columns_are_matched_by_name_or_inferred(spark, tmp_path):
    (tmp_path / "events.csv").write_text(
        "event_type,extra,event_id,customer_id,event_ts\nlogin,1.5,1,,\n"
    )
    assert_rows_equal(
        read_table(spark, str(tmp_path), EVENTS), [(1, None, None, "login")]
    )
    inferred_types = dict(read_csv(spark, str(tmp_path / "events.csv")).dtypes)
    assert (inferred_types["extra"], inferred_types["event_id"]) == ("double", "int")


def test_read_source_supports_catalog_tables(spark):
    customers = create_df(spark, CUSTOMERS, CLEAN_CUSTOMERS)
    customers.createOrReplaceTempView("register")
    assert_rows_equal(read_source(spark, "table:register", CUSTOMERS), customers)


def test_missing_input_error_includes_path(spark, folder):
    readers = [
        lambda: read_table(spark, folder, EVENTS),
        lambda: read_source(spark, f"{folder}/events.csv", EVENTS),
        lambda: reports.load_report(spark, f"{folder}/report.json"),
        lambda: reports.read_report(spark, f"{folder}/report.json", "a int"),
        lambda: reports.read_records(spark, folder, "a int"),
        BatchTable(spark, folder).read,
        KeyedTable(spark, folder, ["id"]).read,
    ]
    for read in readers:
        with pytest.raises(MissingInputError, match=folder):
            read()


def test_report_round_trips_as_dict_or_row(spark, folder):
    report = {"psi": {"île": 0.1 + 0.2, "none": None}}
    reports.write_report(spark, {"old": "x" * 100}, f"{folder}/r.json")
    reports.write_report(spark, report, f"{folder}/r.json")
    assert reports.load_report(spark, f"{folder}/r.json") == report
    assert (
        reports.read_report(spark, f"{folder}/r.json", "psi map<string, double>")
        .first()
        .asDict()
        == report
    )


def create_id_value_df(spark, *rows):
    return create_df(spark, "id bigint, value string", list(rows))


def with_failing_column(df):
    return df.selectExpr("id", "string(raise_error('stopped')) AS value")


def test_batch_add_is_idempotent_and_uncommitted_batches_are_ignored(spark, folder):
    table = BatchTable(spark, folder)
    table.add("a", create_id_value_df(spark, (1, "first")))
    table.add("a", create_id_value_df(spark, (1, "again")))
    table.add("b", create_id_value_df(spark, (2, "cut short")))
    Path(table.path_of("b"), "_SUCCESS").unlink()
    assert_rows_equal(table.read(), [(1, "first")])
    table.add("b", create_id_value_df(spark, (2, "redone")))
    assert_rows_equal(table.read_named(), [(1, "first", "a"), (2, "redone", "b")])


def test_path_traversal_in_batch_name_is_rejected(spark, folder):
    with pytest.raises(ValueError, match="cannot name a batch"):
        BatchTable(spark, folder).put("x/../..", create_id_value_df(spark))


def test_upserts_keep_one_row_per_key_across_compactions(spark, folder):
    table = KeyedTable(spark, folder, ["id"], max_changes=2)
    expected = {}
    for step in range(8):
        changes = {step % 3: f"v{step}", 10 + step: "new", None: f"null{step}"}
        table.upsert(create_id_value_df(spark, *changes.items()))
        expected |= changes
        assert_rows_equal(table.read(), list(expected.items()))
    retained_versions = [
        name.lstrip("0") for name in BatchTable(spark, folder, "version").names()
    ]
    assert retained_versions == [
        "4-full",
        "5-changes",
        "6-changes",
        "7-changes",
        "8-full",
        "9-changes",
    ]


def test_failed_write_leaves_table_unchanged(spark, folder):
    table = KeyedTable(spark, folder, ["id"])
    table.replace(create_id_value_df(spark, (1, "old")))
    for write in (table.replace, table.upsert):
        with pytest.raises(Exception, match="stopped"):
            write(with_failing_column(spark.range(3)))
        assert_rows_equal(table.read(), [(1, "old")])
    table.upsert(create_id_value_df(spark, (1, "new")))
    assert_rows_equal(table.read(), [(1, "new")])


def test_small_upsert_reads_and_compacts_only_affected_bucket_and_retains_few_versions(
    spark, folder
):
    def open_table():
        return KeyedTable(spark, folder, ["id"], max_changes=3, bucketed=True)

    with session_settings(spark, {BUCKETS_CONF_KEY: 8}):
        open_table().replace(spark.range(400).selectExpr("id", "'old' AS value"))
    open_table().upsert(create_id_value_df(spark, (None, "no id"), (1, "once")))
    for step in range(30):
        open_table().upsert(create_id_value_df(spark, *[(7, f"v{step}")] * (step < 20)))
    expected = dict.fromkeys(range(400), "old") | {None: "no id", 1: "once", 7: "v19"}
    assert_rows_equal(open_table().read(), list(expected.items()))

    bucket_df = open_table().read_around(create_id_value_df(spark, (7, None)))
    assert (
        len({Path(path).parent.name for path in bucket_df.inputFiles()}) == 1
        and 30 < bucket_df.count() < 70
    )
    compacted_dirs = list(Path(folder).glob("version=*-folded"))
    assert compacted_dirs and all(
        len(list(version_dir.glob("bucket=*"))) == 1 for version_dir in compacted_dirs
    )
    assert len(list(Path(folder).glob("version=*"))) <= 12


def test_bucketed_table_can_be_empty(spark, folder):
    table = KeyedTable(spark, folder, ["id"], bucketed=True)
    table.upsert(create_id_value_df(spark))
    assert table.read().columns == ["id", "value"] and table.read().isEmpty()
    table.upsert(create_id_value_df(spark, (1, "first")))
    assert_rows_equal(table.read(), [(1, "first")])
    table.replace(create_id_value_df(spark))
    assert table.read().isEmpty()


@pytest.mark.parametrize("bucketed", [False, True])
def test_table_keeps_bucketing_layout_of_first_write(spark, folder, bucketed):
    KeyedTable(spark, folder, ["id"], bucketed=bucketed).replace(
        create_id_value_df(spark, (1, "old"), (2, "old"))
    )
    reopened = KeyedTable(spark, folder, ["id"], bucketed=not bucketed)
    reopened.upsert(create_id_value_df(spark, (2, "new")))
    assert_rows_equal(reopened.read(), [(1, "old"), (2, "new")])


def test_csv_is_cached_as_parquet_and_optionally_splittable(spark, tmp_path):
    (tmp_path / "events.csv").write_text(
        "event_id,customer_id,event_ts,event_type\n" + "1,2,,login\n" * 1_000
    )
    with csv_parquet_cache:
        input_files = [
            read_table(spark, str(tmp_path), EVENTS).inputFiles() for _ in range(2)
        ]
    assert (
        input_files[0] == input_files[1]
        and input_files[0][0].endswith(".parquet")
        and not exists(spark, input_files[0][0])
    )
    for splittable in ("true", "false"):
        with session_settings(
            spark,
            {SPLIT_CONF_KEY: splittable, "spark.sql.files.maxPartitionBytes": 2_000},
        ):
            events = read_table(spark, str(tmp_path), EVENTS)
            assert (events.rdd.getNumPartitions() > 1) == (
                splittable == "true"
            ) and events.count() == 1_000


def test_versions_from_previous_run_are_never_deleted(spark, folder):
    BatchTable(spark, folder, "version").put(
        "0000000000-full", create_id_value_df(spark, (1, "earlier run"))
    )
    table = KeyedTable(spark, folder, ["id"])
    for _ in range(3):
        table.replace(create_id_value_df(spark, (1, "this run")))
    assert [name[9] for name in BatchTable(spark, folder, "version").names()] == [
        "0",
        "2",
        "3",
    ]


def test_preexisting_directory_cannot_be_claimed(spark, tmp_path):
    owned_dirs = OwnedDirectories(spark)
    owned_dirs.claim(str(tmp_path))
    owned_dirs.discard(str(tmp_path))
    assert tmp_path.exists()
