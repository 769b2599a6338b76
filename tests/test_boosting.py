"""Tests for gradient-boosted trees trained on cached, binned features."""

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from loyalens.ml import boosting, training
from loyalens.ml.selection import CHURN, VALUE, compare_candidates
from loyalens.ml.training import Hyperparameters
from loyalens.schemas import MODELING_TABLE, NUMERIC_FEATURES
from tests import brute_force
from tests.samples import make_synthetic_customers
from tests.support import create_df

parametrize_tasks = pytest.mark.parametrize(
    "task", [CHURN, VALUE], ids=lambda task: task.name
)


def customers(spark, num_rows, regions=5):
    """Generate synthetic customers with low-cardinality features, so every threshold is a split candidate."""
    features = [
        f"pmod(xxhash64(id, {i}), 20) AS {name}"
        for i, name in enumerate(NUMERIC_FEATURES)
    ]
    categories = (
        "string(id % 3) AS plan",
        f"string(pmod(hash(id), {regions})) AS region",
    )
    signal = "monetary_30d - recency_days / 2 + IF(plan = '1', 6, 0) + IF(region = '99', 200, 0)"
    noisy_signal = f"{signal} + pmod(xxhash64(customer_id), 9973) / 1000"
    df = spark.range(num_rows).selectExpr("id AS customer_id", *features, *categories)
    return df.selectExpr(
        "*",
        f"int({noisy_signal} > 15) AS churn_30d",
        f"{noisy_signal} AS next_30d_revenue",
    )


def fit_and_predict_raw(task, df, settings):
    (model,) = task.fit(df, "boosted", settings=settings)
    return brute_force.raw_output(
        model, brute_force.encode(model.inputs, df.orderBy("customer_id").toPandas())
    )


@parametrize_tasks
def test_boosting_skips_vector_assembly_for_large_table(spark, monkeypatch, task):
    monkeypatch.setattr(
        training.TrainingSet,
        "vectors",
        lambda *_: pytest.fail("Every row became a vector."),
    )
    (model,) = task.fit(
        customers(spark, 120_000),
        "boosted",
        settings=Hyperparameters(trees=7, learning_rate=0.3),
    )
    scores, labels = np.array(
        customers(spark, 1000).select(task.predict(model), task.label).collect()
    ).T
    assert (
        len(model.trees) == 7 and max(len(tree.input_no) for tree in model.trees) == 31
    )
    if task is VALUE:
        assert 1 - ((scores - labels) ** 2).mean() / labels.var() > 0.8
    else:
        assert brute_force.roc_auc(scores, labels) > 0.9


@parametrize_tasks
def test_boosting_matches_mllib_without_subsampling(spark, monkeypatch, task):
    df = customers(spark, 4000)
    settings = Hyperparameters(
        trees=6, boosting_depth=3, learning_rate=0.2, draw_share=1.0
    )
    expected = fit_and_predict_raw(task, df, settings)
    monkeypatch.setattr(training, "MLLIB_MAX_BOOSTING_ROWS", 0)
    monkeypatch.setattr(boosting, "MAX_ROWS_PER_TASK", 1500)
    monkeypatch.setattr(boosting, "TREES_PER_UPDATE", 2)
    monkeypatch.setattr(boosting, "UPDATES_PER_CHECKPOINT", 2)
    assert fit_and_predict_raw(task, df, settings) == pytest.approx(expected, abs=1e-9)


def test_splits_on_feature_with_more_than_256_categories(spark, monkeypatch):
    monkeypatch.setattr(training, "MLLIB_MAX_BOOSTING_ROWS", 0)
    (model,) = VALUE.fit(
        customers(spark, 4000, regions=400),
        "boosted",
        settings=Hyperparameters(trees=1),
    )
    assert model.inputs[model.trees[0].input_no[0]].feature == "cat__region_99"


def test_subsampling_is_independent_of_parallelism_and_partitioning(spark, monkeypatch):
    monkeypatch.setattr(training, "MLLIB_MAX_BOOSTING_ROWS", 0)
    monkeypatch.setattr(boosting, "MIN_ROWS_PER_TASK", 100)
    monkeypatch.setattr(boosting, "FAN_IN", 3)
    df = create_df(spark, MODELING_TABLE, make_synthetic_customers(500) * 2)
    predictions = []
    for cores in (1, 6):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        predictions.append(
            fit_and_predict_raw(
                VALUE, df.repartition(cores), Hyperparameters(trees=2, boosting_depth=2)
            )
        )
    assert predictions[0] == pytest.approx(predictions[1])


def test_each_tree_independently_subsamples_duplicate_rows_with_null_ids(spark):
    df = (
        customers(spark, 1)
        .crossJoin(spark.range(10_000))
        .withColumn("customer_id", F.lit(None).cast("long"))
    )
    training_set = training.prepare_training_set(df, VALUE.label)
    sample_sizes = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            boosting,
            "_best_split",
            lambda _, totals, *args: sample_sizes.append(totals[0]),
        )
        params = boosting.BoostingParams(4, 4, 64, 0.05, 0.85, False)
        boosting.grow_trees(
            training_set.source_rows(),
            training_set.size,
            training_set.inputs,
            params,
            42,
        )
    assert (
        sample_sizes == pytest.approx([8500] * 4, abs=150)
        and len(set(sample_sizes)) > 1
    )


def large_comparison(spark, monkeypatch, task):
    monkeypatch.setattr(
        training.TrainingSet,
        "pinned_vectors",
        lambda *_: pytest.fail("Trees were fitted to vectors."),
    )
    comparison = compare_candidates(
        customers(spark, 140_000), task, Hyperparameters(trees=4, learning_rate=0.5)
    )
    assert (comparison.train_rows, comparison.test_rows, len(comparison.models)) == (
        105_000,
        35_000,
        3,
    )
    return comparison


def test_revenue_candidates_meet_r2_threshold_on_large_table(spark, monkeypatch):
    comparison = large_comparison(spark, monkeypatch, VALUE)
    assert all(metrics["r2"] > 0.75 for metrics in comparison.scores.values())
    assert comparison.winner == "elastic_net"


def test_churn_candidates_meet_auc_and_brier_thresholds_on_large_table(
    spark, monkeypatch
):
    comparison = large_comparison(spark, monkeypatch, CHURN)
    assert all(
        metrics["roc_auc"] > 0.9 and metrics["brier"] < 0.12
        for metrics in comparison.scores.values()
    )
    assert comparison.winner == "logistic"
