import csv

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loyalens.jobs import explain
from loyalens.ml import trees
from loyalens.ml.model import Model, load_model, save_model
from loyalens.plans import model_store_path
from loyalens.plans.common_sql import IS_COMPLETE
from loyalens.runtime import session_settings
from loyalens.schemas import MODELING_TABLE
from loyalens.sources.reports import load_report
from tests import brute_force
from tests.samples import (
    INCOMPLETE_CUSTOMERS,
    VALUE_MODEL,
    make_synthetic_customers,
    random_tree,
)
from tests.support import assert_rows_equal, create_df, run_sql


def assert_matches_brute_force(forest, rows, background):
    model = Model([], trees=forest)
    assert trees.sum_of_leaves(forest, rows) == pytest.approx(
        brute_force.raw_output(model, rows)
    )
    expected = np.array(
        [brute_force.shapley_values(model, row, background) for row in rows]
    )
    assert trees.TreeShapley(forest, background)(rows) == pytest.approx(
        expected, abs=1e-12
    )


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(seed=st.integers(0, 2**32), width=st.integers(1, 6), depth=st.integers(0, 7))
def test_shap_values_match_brute_force(seed, width, depth):
    rng = np.random.default_rng(seed)
    rows, background = (
        rng.integers(-2, 3, (num_rows, width)).astype(float) for num_rows in (4, 5)
    )
    assert_matches_brute_force(
        [random_tree(rng, width, depth) for _ in range(3)], rows, background
    )


def test_shap_values_match_brute_force_with_long_paths_and_small_chunks(monkeypatch):
    monkeypatch.setattr(trees, "MAX_TABULATED_INPUTS", 2)
    monkeypatch.setattr(trees, "_CHUNK_ELEMENTS", 100)
    monkeypatch.setattr(trees, "_BLOCK_ELEMENTS", 2000)
    monkeypatch.setattr(trees, "_GROUP_NODES", 1)
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(7, 6))
    background = rng.normal(size=(5, 6))
    assert_matches_brute_force(
        [random_tree(rng, 6, 6, leaf_chance=0.05) for _ in range(2)], rows, background
    )


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(seed=st.integers(0, 2**32), width=st.integers(1, 5), depth=st.integers(0, 7))
def test_shap_values_match_brute_force_with_merged_rows(seed, width, depth):
    rng = np.random.default_rng(seed)
    rows, background = (
        rng.integers(-2, 3, (num_rows, width)).astype(float) for num_rows in (8, 5)
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(trees, "MIN_MERGED_ROWS", 1)
        assert_matches_brute_force(
            [random_tree(rng, width, depth) for _ in range(3)], rows, background
        )


@pytest.mark.parametrize("width", [6, 70])
def test_large_batch_avoids_evaluating_every_row_at_every_leaf(monkeypatch, width):
    rng = np.random.default_rng(7)
    rows = rng.normal(size=(6000, width))
    background = rng.normal(size=(9, width))
    explainer = trees.TreeShapley(
        [random_tree(rng, width, 8, leaf_chance=0.02) for _ in range(2)], background
    )
    expected = np.vstack([explainer(batch) for batch in np.split(rows, 3)])
    monkeypatch.setattr(
        trees, "_failed_tests", lambda *_: pytest.fail("Every row met every test.")
    )
    assert np.abs(explainer(rows) - expected).max() < 1e-12


@pytest.fixture(scope="module")
def shuffled_customers(tables):
    return run_sql(
        tables,
        f"FROM modeling_table WHERE {IS_COMPLETE} ORDER BY md5('42:' || customer_id)",
    ).to_pandas()


def ranked_importances(spark, tables, model_name, customers):
    model = load_model(spark, model_store_path(spark, tables), model_name)
    features = brute_force.encode(model.inputs, customers)
    if model.trees:
        shap_values = trees.TreeShapley(model.trees, features[:100])(features)
    else:
        shap_values = (features - features[:100].mean(axis=0)) * model.weights
    ranked = sorted(
        zip(
            -np.abs(shap_values).mean(axis=0),
            [model_input.feature for model_input in model.inputs],
        )
    )
    return [
        (model_name, feature, float(-neg_score), rank)
        for rank, (neg_score, feature) in enumerate(ranked, 1)
    ]


@pytest.mark.parametrize("sample_size", [20, None])
def test_explanation_skips_missing_model_and_runs_remaining_task(
    spark, folder, sample_size
):
    save_model(spark, VALUE_MODEL, f"{folder}/models", "value")
    df = create_df(
        spark, MODELING_TABLE, make_synthetic_customers(60) + INCOMPLETE_CUSTOMERS
    )
    explain.run_explanation(spark, df, f"{folder}/models", folder, sample_size)

    report = load_report(spark, f"{folder}/{explain.REPORT}")
    assert (
        report["churn"]["status"] == "skipped"
        and "'churn' is missing" in report["churn"]["reason"]
    )
    with open(f"{folder}/value_shap_importance.csv") as file:
        saved_features = [row["feature"] for row in csv.DictReader(file)]
    unused_features = sorted(
        f.feature for f in VALUE_MODEL.inputs if f.source_column != "monetary_30d"
    )
    assert saved_features == ["num__monetary_30d", *unused_features]
    top_features_df = explain.read_top_features(spark, folder).drop("mean_abs_shap")
    assert_rows_equal(
        top_features_df,
        [("value", feature, rank) for rank, feature in enumerate(saved_features, 1)],
    )
