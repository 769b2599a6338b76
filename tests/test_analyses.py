"""Tests that compare the built-in analyses with their reference SQL."""

import importlib.util
from collections import defaultdict

import numpy as np
import pytest

from loyalens.plans import evaluation, evaluation_sql, kpis, kpis_sql, monitoring
from loyalens.plans.catalog import discover_analyses
from loyalens.plans.common_sql import NUMERIC_COLUMNS, unpivot_sql
from tests.support import assert_matches_sql, physical_plan, run_sql, collect_tuples

RUN_TIMESTAMP_COLUMNS = {"feature_mart": "etl_run_ts", "predictions_table": "scored_at"}


def get_reference_sql(analysis) -> str | None:
    module_name = f"{analysis.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(
        importlib.import_module(module_name), analysis.__name__.upper(), None
    )


ANALYSES_WITH_SQL = [
    name
    for name, analysis in discover_analyses().items()
    if get_reference_sql(analysis)
]


@pytest.mark.parametrize("name", ANALYSES_WITH_SQL)
def test_analysis_matches_reference_sql(spark, tables, name):
    analysis = discover_analyses()[name]
    result_df = analysis(spark, tables)
    if name in RUN_TIMESTAMP_COLUMNS:
        ((run_ts,),) = collect_tuples(
            result_df.select(RUN_TIMESTAMP_COLUMNS[name]).distinct()
        )
        assert run_ts is not None and run_ts.tzinfo is None
        result_df = result_df.drop(RUN_TIMESTAMP_COLUMNS[name])
    assert_matches_sql(result_df, tables, get_reference_sql(analysis))
    for unscalable_operator in (
        "CartesianProduct",
        "NestedLoopJoin",
        "BatchEvalPython",
    ):
        assert unscalable_operator not in physical_plan(result_df)


def finite_values(
    data_dir: str, table: str, group_by: str = "0"
) -> dict[tuple, np.ndarray]:
    values_by_key = defaultdict(list)
    for group, feature, x in collect_tuples(
        run_sql(
            data_dir,
            f"FROM {unpivot_sql(table, NUMERIC_COLUMNS, group_by)} WHERE isfinite(x)",
        )
    ):
        values_by_key[group, feature].append(x)
    return {key: np.array(values) for key, values in values_by_key.items()}


def is_near_quantile(value: float, values: np.ndarray, q: float) -> bool:
    n = len(values)
    num_below = (values < value).sum()
    num_at_or_below = (values <= value).sum()
    return (
        value in values
        and num_below <= (q + 0.001) * n + 1
        and num_at_or_below >= (q - 0.001) * n - 1
    )


def test_approx_deciles_are_within_rank_error_bound(spark, tables):
    values = finite_values(tables, "feature_snapshots", "snapshot_date")
    rows = collect_tuples(monitoring.approx_deciles(spark, tables))
    assert {row[:3] for row in rows} == {
        (*key, decile) for key in values for decile in range(1, 10)
    }
    for snapshot_date, feature, decile, n, value in rows:
        assert n == len(values[snapshot_date, feature])
        assert is_near_quantile(value, values[snapshot_date, feature], decile / 10)


def test_approx_psi_is_exact_for_reported_bin_edges(spark, tables):
    baseline = finite_values(tables, "modeling_table")
    current = finite_values(tables, "feature_snapshots")
    rows = collect_tuples(monitoring.approx_psi(spark, tables))
    assert len(rows) == 5
    for feature, edges, psi in rows:
        baseline_values, current_values = baseline[0, feature], current[0, feature]
        assert edges == sorted(set(edges))
        assert all(
            any(is_near_quantile(edge, baseline_values, k / 10) for edge in edges)
            for k in range(1, 10)
        )
        e, a = (
            np.bincount(np.searchsorted(edges, x), minlength=len(edges) + 1) / len(x)
            + 1e-6
            for x in (baseline_values, current_values)
        )
        assert psi == pytest.approx(((a - e) * np.log(a / e)).sum())


def test_approx_roc_auc_is_within_tolerance(spark, tables):
    exact = {
        row[:4]: row[4]
        for row in collect_tuples(run_sql(tables, evaluation_sql.EXACT_ROC_AUC))
    }
    estimated = {
        row[:4]: row[4]
        for row in collect_tuples(evaluation.approx_roc_auc(spark, tables))
    }
    assert estimated == pytest.approx(exact, abs=0.005)


def test_approx_active_customers_are_within_five_percent(spark, tables):
    exact = {
        row[:2]: row[2]
        for row in collect_tuples(run_sql(tables, kpis_sql.EXACT_ACTIVE_CUSTOMERS))
    }
    estimated = {
        row[:2]: row[2]
        for row in collect_tuples(kpis.approx_active_customers(spark, tables))
    }
    assert len(exact) == 276
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)
