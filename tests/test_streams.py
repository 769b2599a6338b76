"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import os
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from loyalens.cli import main
from loyalens.operators.joins import batch_with_registration
from loyalens.plans import streams_sql
from loyalens.runtime import get_shared_dir
from loyalens.schemas import EVENTS, EXPERIMENTS, PREDICTIONS, REQUESTS, TRANSACTIONS
from loyalens.sources.files import MissingInputError
from loyalens.sources.stores import KeyedTable
from loyalens.sources.tables import stream_table
from loyalens.streaming import facts, results, scoring
from tests.samples import CLEAN_EVENTS, DIRTY_EVENTS, request_body
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    append_rows,
    create_df,
    physical_plan,
)

# Stream name -> (source tables, output reader, reference SQL for the expected result).
STREAMS = {
    "scores": (
        [REQUESTS],
        lambda *args: scoring.read_responses(*args).drop("bad_field", "body"),
        streams_sql.SCORE_STREAM,
    ),
    "events": ([EVENTS], facts.ingested_by_day, streams_sql.EVENT_INGEST_STREAM),
    "features": (
        [EVENTS, TRANSACTIONS],
        lambda *args: facts.live_features(*args).read(),
        streams_sql.CUSTOMER_FEATURES_STREAM,
    ),
    "experiments": (
        [EXPERIMENTS],
        lambda *args: results.live_experiments(*args).read(),
        streams_sql.AB_TEST_STREAM,
    ),
    "predictions": (
        [PREDICTIONS],
        lambda *args: results.latest_predictions(*args).read(),
        streams_sql.LATEST_PREDICTIONS_STREAM,
    ),
    "drift": (
        [REQUESTS],
        lambda *args: results.request_drift(*args).read(),
        streams_sql.REQUEST_DRIFT_STREAM,
    ),
}


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a micro-batch."""
    (commits_dir,) = output_dir.glob("_checkpoints/*/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_after_out_of_order_input_and_replay(
    spark, small_data_dir, tmp_path, name
):
    source_tables, read_result, expected_sql = STREAMS[name]
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    for static_table in ("customers", "modeling_table", "saved_models"):
        (input_dir / f"{static_table}.parquet").symlink_to(
            f"{small_data_dir}/{static_table}.parquet"
        )

    initial_workspaces = set(Path(get_shared_dir(spark)).glob("loyalens/*"))
    for chunk_index in range(3):
        for table in source_tables:
            rows = pq.read_table(f"{small_data_dir}/{table.name}.parquet")
            append_rows(
                input_dir,
                table,
                rows.take(
                    np.random.default_rng(6).permutation(len(rows))[chunk_index::3]
                ),
            )
        main(["stream", name, "--input", str(input_dir), "--output", str(output_dir)])
        if chunk_index == 1:
            delete_last_commit(output_dir)
    assert_matches_sql(
        read_result(spark, str(output_dir)), small_data_dir, expected_sql
    )
    assert set(Path(get_shared_dir(spark)).glob("loyalens/*")) == initial_workspaces

    (offset_log,) = output_dir.glob("_checkpoints/*/offsets/0")
    assert ("RocksDBStateStoreProvider" in offset_log.read_text()) == (
        name in ("events", "features", "predictions")
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_stream_compacts_output_table_while_running(spark, folder, monkeypatch):
    monkeypatch.setattr(results, "KeyedTable", partial(KeyedTable, max_changes=1))
    for day in (3, 1, 5, 2, 4):
        append_rows(
            folder,
            PREDICTIONS,
            [(customer, f"2026-09-0{day}", 0.5, 1.0, day) for customer in (0, day)],
        )
    prediction_stream = stream_table(spark, folder, PREDICTIONS, max_bytes_per_batch=1)
    results.track_predictions(prediction_stream, folder).awaitTermination()
    stored = (
        results.latest_predictions(spark, folder)
        .read()
        .select("customer_id", "segment")
    )
    assert_rows_equal(stored, [(0, 5), *[(day, day) for day in range(1, 6)]])
    versions = sorted(
        path.name.removeprefix("version=000000000")
        for path in Path(folder).glob("latest_*/version=*")
    )
    assert versions == ["3-full", "4-changes", "5-changes", "6-full"]


def test_events_are_partially_deduplicated_before_shuffle(spark):
    events = create_df(spark, EVENTS, CLEAN_EVENTS[:1] * 50_000 + DIRTY_EVENTS)
    deduplicated = facts.deduplicate_within_batches(events, EVENTS)
    assert deduplicated.count() < 50 and "Exchange" not in physical_plan(deduplicated)
    assert_rows_equal(deduplicated.distinct(), events.distinct())


def test_each_event_updates_state_store_once(spark, folder):
    append_rows(folder, EVENTS, [(n, n % 5, "2026-09-01", "login") for n in range(40)])
    query = facts.ingest_events(
        stream_table(spark, folder, EVENTS), spark.range(4).toDF("customer_id"), folder
    )
    query.awaitTermination()
    assert (
        sum(
            progress.stateOperators[0].numRowsUpdated
            for progress in query.recentProgress
        )
        == 40
    )
    assert_rows_equal(
        facts.ingested_by_day(spark, folder).drop("event_date"),
        [("accepted", 32, 4), ("orphan", 8, 1)],
    )


@pytest.mark.parametrize(
    "max_broadcast_ids", [5, 1], ids=["all ids fit", "unknown ids fit"]
)
def test_micro_batch_is_scanned_once_for_ids_and_once_for_write(
    spark, folder, monkeypatch, max_broadcast_ids
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def instrumented_batch_with_registration(batch, registered_ids, **options):
        counted_df = batch.mapInArrow(count_rows, batch.schema)
        return batch_with_registration(
            counted_df, registered_ids, max_broadcast_ids, **options
        )

    monkeypatch.setattr(
        facts, "batch_with_registration", instrumented_batch_with_registration
    )
    initial_workspaces = set(Path(get_shared_dir(spark)).glob("loyalens/*"))
    append_rows(folder, EVENTS, [(n, n % 5, "2026-09-01", "login") for n in range(40)])
    customers = spark.range(4).toDF("customer_id")
    facts.ingest_events(
        stream_table(spark, folder, EVENTS), customers, folder
    ).awaitTermination()
    assert_rows_equal(
        facts.ingested_by_day(spark, folder).drop("event_date"),
        [("accepted", 32, 4), ("orphan", 8, 1)],
    )
    assert rows_read.value == 2 * 40
    assert set(Path(get_shared_dir(spark)).glob("loyalens/*")) == initial_workspaces


def test_ingest_handles_empty_duplicate_and_null_customer_batches(spark, folder):
    null_customer_rows = [(1, None, "2026-09-01", "login")] * 2
    edge_case_rows = [
        (2, 1, None, None),
        (3, 1, "2026-10-01", ""),
        (4, 9, "2026-10-01", "login"),
        (None, 1, None, "login"),
    ]
    customers = create_df(spark, "customer_id bigint", [(1,), (1,), (None,)])
    for rows in ([], null_customer_rows, null_customer_rows, edge_case_rows):
        append_rows(folder, EVENTS, rows)
        facts.ingest_events(
            stream_table(spark, folder, EVENTS), customers, folder
        ).awaitTermination()
    stored = facts.ingested_events(spark, folder).read().select("event_id", "status")
    assert_rows_equal(
        stored,
        [
            (1, "orphan"),
            (2, "accepted"),
            (3, "future"),
            (4, "orphan"),
            (None, "accepted"),
        ],
    )


def test_running_stream_scores_new_files_with_old_modification_times(
    spark, folder, sample_models
):
    append_rows(
        folder, REQUESTS, [(1, "2026-10-01", "churn", None, None, request_body())]
    )
    query = scoring.score_requests(
        stream_table(spark, folder, REQUESTS), sample_models, folder, "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert "Exchange" not in query._jsq.explainInternal(False)
        # The second body is deliberately truncated.
        rows = [
            (2, "value", request_body(monetary_30d="11")),
            (3, "value", '{"plan": '),
        ]
        append_rows(
            f"{folder}/staging",
            REQUESTS,
            [
                (n, "2026-10-01", endpoint, None, None, body)
                for n, endpoint, body in rows
            ],
        )
        (late_file,) = Path(folder, "staging").rglob("part-*")
        os.utime(late_file, (1e9, 1e9))
        late_file.rename(Path(folder, f"{REQUESTS.name}.parquet", "late.parquet"))
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    expected = [
        (1, "churn", "scored", 0.5, True, None, None, None),
        (2, "value", "scored", None, None, 21.0, None, None),
        (3, "value", "rejected", None, None, None, "body", '{"plan": '),
    ]
    assert_rows_equal(scoring.read_responses(spark, folder), expected)


def test_scoring_fails_fast_without_models(spark, small_data_dir, folder):
    with pytest.raises(MissingInputError, match="'churn' is missing"):
        scoring.score_requests(
            stream_table(spark, small_data_dir, REQUESTS), f"{folder}/models", folder
        )
    assert not list(Path(folder).iterdir())
