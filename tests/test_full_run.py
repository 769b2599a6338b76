"""End-to-end CLI tests for the five-job pipeline, using small ensembles."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from loyalens.cli import main
from loyalens.jobs import etl, train
from loyalens.ml.model import load_models
from loyalens.ml.selection import VALUE
from loyalens.ml.training import Hyperparameters
from loyalens.operators.metrics import regression_metrics
from loyalens.schemas import MODELING_TABLE
from loyalens.sources.reports import load_report
from loyalens.sources.tables import read_table
from tests.samples import write_raw_tables, make_synthetic_customers
from tests.support import create_df


def test_run_history_write_failure_does_not_stop_training(spark, folder, caplog):
    Path(folder, train.RUN_HISTORY).write_text("a file where the folder should be")
    train.select_model(
        create_df(spark, MODELING_TABLE, make_synthetic_customers(80)),
        VALUE,
        folder,
        Hyperparameters(trees=1),
    )
    assert load_models(spark, f"{folder}/{train.MODELS}", "value")
    assert "could not be added to the history" in caplog.text


def test_cli_prints_counts_or_exits_with_failure_reason(spark, folder, capsys):
    command = [
        "etl",
        "--input",
        write_raw_tables(f"{folder}/in"),
        "--output",
        f"{folder}/out",
        "--strict",
    ]
    with pytest.raises(SystemExit, match="future_events=1"):
        main([*command, "--as-of", "2026-09-28 11:59:59"])
    main([*command, "--as-of", "2026-09-28"])
    assert json.loads(capsys.readouterr().out)["passed"]


def test_cli_query_writes_analysis_or_reports_missing_input(spark, folder):
    main(
        [
            "query",
            "signup_cohorts",
            "--input",
            write_raw_tables(folder),
            "--output",
            folder,
        ]
    )
    assert spark.read.parquet(f"{folder}/signup_cohorts").first().customers == 3
    with pytest.raises(SystemExit, match="prediction_log is missing"):
        main(["query", "score_drift", "--input", folder])
