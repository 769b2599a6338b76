"""Tests for random forests that train each tree on its own bootstrap sample."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from loyalens.ml import bagging, training
from loyalens.ml.selection import CHURN, VALUE
from loyalens.ml.training import Hyperparameters
from loyalens.ml.trees import sum_of_leaves
from loyalens.schemas import MODELING_TABLE
from tests import brute_force
from tests.samples import INCOMPLETE_CUSTOMERS, make_synthetic_customers
from tests.support import create_df, collect_tuples

SPLIT_CANDIDATES = [np.arange(9) + 0.5] * 2


def binned_rows(rng, num_rows):
    """Generate two numeric and three one-hot features, returned in binned form and as a dense matrix."""
    numeric = rng.integers(10, size=(num_rows, 2)).astype(float)
    category = rng.integers(3, size=num_rows)
    feature_indices = np.column_stack([np.tile([0, 1], (num_rows, 1)), 2 + category])
    binned = bagging._Binned.of(
        feature_indices,
        np.column_stack([numeric, np.ones(num_rows)]),
        SPLIT_CANDIDATES,
        5,
    )
    return binned, np.column_stack([numeric, np.eye(3)[category]])


def greedy_fit(features, labels, weights, min_leaf_rows):
    """Fit a reference tree by exhaustive split search and return each row's weighted leaf mean."""

    def weighted_mean(mask):
        return np.average(labels[mask], weights=weights[mask])

    def split_error(left):
        return sum(
            weights[mask] @ (labels[mask] - weighted_mean(mask)) ** 2
            for mask in (left, ~left)
        )

    predictions = np.full(len(labels), weighted_mean(slice(None)))
    candidates = [
        column <= value for column in features.T for value in np.unique(column)
    ]
    if valid_splits := [
        left
        for left in candidates
        if min_leaf_rows <= left.sum() <= len(labels) - min_leaf_rows
    ]:
        best_split = min(valid_splits, key=split_error)
        for mask in (best_split, ~best_split):
            predictions[mask] = greedy_fit(
                features[mask], labels[mask], weights[mask], min_leaf_rows
            )
    return predictions


@pytest.mark.parametrize("seed", range(3))
def test_tree_selects_best_split_until_min_leaf_size(seed):
    rng = np.random.default_rng(seed)
    binned, features = binned_rows(rng, 300)
    labels = 1e6 + features @ [1, -1, 4, 0, -4] + rng.normal(size=300)
    weights = rng.uniform(0.5, 2, 300)
    tree = bagging._grow_tree(
        binned, labels, weights, bagging.TreeParams(30, 64, 3, 5, False), rng
    )
    assert sum_of_leaves([tree], features) == pytest.approx(
        greedy_fit(features, labels, weights, 3), abs=1e-6
    )


def test_splits_use_only_sampled_features_and_skip_pure_nodes():
    rng = np.random.default_rng(0)
    binned, features = binned_rows(rng, 100)
    labels = features[:, 0] + rng.random(100)
    weights = np.ones(100)
    params = bagging.TreeParams(1, 64, 1, 1, False)
    root_features = [
        bagging._grow_tree(binned, labels, weights, params, rng).input_no[0]
        for _ in range(500)
    ]
    assert np.bincount(root_features) == pytest.approx([100] * 5, abs=35)
    assert bagging._grow_tree(
        binned, np.full(100, 0.1), weights, params, rng
    ).leaf_value.tolist() == [0.1]


def test_bootstrap_is_uniform_across_trees_and_duplicates_regardless_of_partitioning(
    spark,
):
    df = spark.range(20_000).select(F.greatest("id", F.lit(9_999)).alias("id"))
    first, second = (
        sorted(collect_tuples(bagging.bootstrap(df.repartition(n), 0.05, 8, 42)))
        for n in (2, 5)
    )
    ids, _, tree_ids = np.array(first).T
    assert first == second
    assert np.bincount(tree_ids[ids == 9_999]) == pytest.approx([500] * 8, abs=90)
    assert np.bincount(tree_ids[ids > 9_999]) == pytest.approx([500] * 8, abs=90)


@pytest.mark.parametrize("task", [CHURN, VALUE], ids=lambda task: task.name)
def test_large_table_is_subsampled_per_tree(spark, monkeypatch, task):
    monkeypatch.setattr(
        training.TrainingSet,
        "pinned_vectors",
        lambda *_: pytest.fail("All trees got all rows."),
    )
    train_df = create_df(
        spark, MODELING_TABLE, make_synthetic_customers(6000) + INCOMPLETE_CUSTOMERS
    )
    (model,) = task.fit(
        train_df, "random_forest", settings=Hyperparameters(trees=30, forest_rows=500)
    )
    holdout_df = create_df(
        spark, MODELING_TABLE, make_synthetic_customers(1000, seed=1)
    )
    scores, labels = np.array(
        holdout_df.select(task.predict(model), task.label).collect()
    ).T
    assert len({tree.leaf_value.tobytes() for tree in model.trees}) == 30
    if task is VALUE:
        assert 1 - ((scores - labels) ** 2).mean() / labels.var() > 0.85
    else:
        assert (
            brute_force.roc_auc(scores, labels) > 0.78
            and scores.mean() > labels.mean() + 0.04
        )
