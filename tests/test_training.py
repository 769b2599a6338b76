"""Tests for model training, using synthetic data with a known signal and NumPy reference solutions."""

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from loyalens.ml import segmentation, training
from loyalens.ml.encoding import encode_dense, fit_inputs
from loyalens.ml.selection import CHURN, VALUE, ModelComparison
from loyalens.ml.training import Hyperparameters
from loyalens.plans import training as plans
from loyalens.plans.common_sql import IS_COMPLETE, HAS_FINITE_FEATURES
from loyalens.plans.features_sql import FEATURE_MART
from loyalens.schemas import MODELING_TABLE, NUMERIC_FEATURES
from tests import brute_force
from tests.samples import INCOMPLETE_CUSTOMERS, make_synthetic_customers
from tests.support import create_df, run_sql, collect_tuples

# Enough trees to learn the synthetic signal. The production ensemble size is tested separately.
SMALL_ENSEMBLE_SETTINGS = Hyperparameters(trees=12, forest_depth=8, learning_rate=0.2)


def fit_inputs_from_pandas(spark, pdf):
    return fit_inputs(spark.createDataFrame(pdf[[*NUMERIC_FEATURES, "plan", "region"]]))


def optimal_probabilities(spark, train_pdf, scoring_pdf):
    inputs = fit_inputs_from_pandas(spark, train_pdf)
    *weights, intercept = brute_force.logistic_optimum(
        brute_force.encode(inputs, train_pdf), train_pdf.churn_30d.to_numpy()
    )
    return 1 / (
        1 + np.exp(-brute_force.encode(inputs, scoring_pdf) @ weights - intercept)
    )


def test_logistic_scores_match_exact_optimum(spark, tables):
    train_pdf = run_sql(
        tables, f"FROM modeling_table WHERE {IS_COMPLETE} AND churn_30d IN (0, 1)"
    ).to_pandas()
    scoring_pdf = run_sql(
        tables, f"FROM feature_snapshots WHERE {IS_COMPLETE} ORDER BY 1, 2"
    ).to_pandas()
    scored = (
        plans.churn_logistic(spark, tables)
        .orderBy("customer_id", "snapshot_date")
        .toPandas()
    )
    assert set(scoring_pdf.plan) - set(train_pdf.plan)
    assert scored.churn_probability.to_numpy() == pytest.approx(
        optimal_probabilities(spark, train_pdf, scoring_pdf), rel=1e-6
    )


def test_mart_training_fits_only_on_train_split(spark, tables):
    mart = run_sql(
        tables,
        f"FROM ({FEATURE_MART}) WHERE {IS_COMPLETE} AND churn_30d IN (0, 1) ORDER BY 1",
    ).to_pandas()
    scored = plans.mart_churn_training(spark, tables).orderBy("customer_id").toPandas()
    assert list(scored.customer_id) == list(mart.customer_id)
    assert (scored.split == "test").sum() == np.ceil(len(mart) / 4)
    expected = optimal_probabilities(spark, mart[scored.split == "train"], mart)
    assert scored.churn_probability.to_numpy() == pytest.approx(expected, abs=1e-5)


def test_elastic_net_coefficients_match_exact_optimum(spark, tables):
    train_pdf = run_sql(
        tables,
        f"FROM modeling_table WHERE {IS_COMPLETE} AND isfinite(next_30d_revenue)",
    ).to_pandas()
    inputs = fit_inputs_from_pandas(spark, train_pdf)
    labels = train_pdf.next_30d_revenue.to_numpy()
    optimum = brute_force.elastic_net_optimum(
        brute_force.encode(inputs, train_pdf), labels, l1=0.015, l2=0.035
    )
    expected = dict(zip([*(spec.feature for spec in inputs), "intercept"], optimum))
    assert dict(plans.value_elastic_net(spark, tables).collect()) == pytest.approx(
        expected, abs=1e-4
    )


@pytest.fixture(scope="module")
def planted(spark):
    return create_df(
        spark, MODELING_TABLE, make_synthetic_customers(2000) + INCOMPLETE_CUSTOMERS
    )


@pytest.fixture(scope="module")
def held_out(spark):
    return create_df(spark, MODELING_TABLE, make_synthetic_customers(1000, seed=1))


@pytest.mark.parametrize("learner", ["random_forest", "boosted"])
@pytest.mark.parametrize("task", [CHURN, VALUE], ids=lambda task: task.name)
def test_exported_trees_match_mllib_scores_and_learn_signal(
    planted, held_out, monkeypatch, task, learner
):
    ensembles = []
    original_export = training._export_trees
    monkeypatch.setattr(
        training,
        "_export_trees",
        lambda *args: ensembles.append(args[1]) or original_export(*args),
    )
    (model,) = task.fit(planted, learner, settings=SMALL_ENSEMBLE_SETTINGS)
    assert len(model.trees) == 12 and "never" not in [
        spec.category for spec in model.inputs
    ]

    scores, labels = np.array(
        held_out.select(task.predict(model), task.label).collect()
    ).T
    vectors = held_out.withColumn(
        "features", array_to_vector(encode_dense(model.inputs))
    )
    output_col = (
        vector_to_array("probability")[1] if task is CHURN else F.col("prediction")
    )
    mllib_scores = [
        np.ravel(ensemble.transform(vectors).select(output_col).collect())
        for ensemble in ensembles
    ]
    assert scores == pytest.approx(
        np.average(
            mllib_scores, 0, [len(ensemble.treeWeights) for ensemble in ensembles]
        ),
        rel=1e-9,
    )
    assert len({tree.leaf_value.tobytes() for tree in model.trees}) == 12
    if task is VALUE:
        assert 1 - ((scores - labels) ** 2).mean() / labels.var() > 0.85
    else:
        assert brute_force.roc_auc(scores, labels) > 0.78
        assert (scores.mean() > labels.mean() + 0.04) == (learner == "random_forest")


def tree_depth(tree, node=0):
    if tree.input_no[node] < 0:
        return 0
    return 1 + max(
        tree_depth(tree, tree.left_no[node]), tree_depth(tree, tree.right_no[node])
    )


def test_rows_per_tree_limits_forest_leaf_count(planted):
    (model,) = VALUE.fit(
        planted, "random_forest", settings=Hyperparameters(trees=2, forest_rows=200)
    )
    assert all(200 / 12 < (tree.input_no < 0).sum() <= 250 / 3 for tree in model.trees)


def test_boosting_step_equals_learning_rate_times_mean_residual(planted):
    (model,) = VALUE.fit(
        planted, "boosted", settings=Hyperparameters(trees=2, draw_share=1.0)
    )
    train_pdf = VALUE.usable_rows(planted).toPandas()
    base_predictions, updates = (
        brute_force.tree_output(tree, brute_force.encode(model.inputs, train_pdf))
        for tree in model.trees
    )
    residuals = (train_pdf.next_30d_revenue - base_predictions).groupby(updates).mean()
    assert len(residuals) > 8 and residuals.index.to_numpy() == pytest.approx(
        0.05 * residuals.to_numpy()
    )


@pytest.mark.parametrize("learner", ["random_forest", "boosted"])
def test_model_is_independent_of_parallelism_and_partitioning(
    planted, monkeypatch, learner
):
    monkeypatch.setattr(training, "BOOSTING_ROWS_PER_TASK", 500)
    monkeypatch.setattr(training, "FOREST_ROWS_PER_TASK", 500)
    train_pdf = VALUE.usable_rows(planted).toPandas()
    outputs = []
    for cores in (2, 5):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        settings = Hyperparameters(trees=3, forest_depth=3, boosting_depth=2)
        (model,) = VALUE.fit(planted.repartition(cores), learner, settings=settings)
        outputs.append(
            brute_force.raw_output(model, brute_force.encode(model.inputs, train_pdf))
        )
    assert outputs[0] == pytest.approx(outputs[1])


def test_linear_model_converges_with_high_cardinality_feature(planted):
    train_df = CHURN.usable_rows(planted).withColumn(
        "region", F.expr("string(customer_id % 300)")
    )
    (model,) = CHURN.fit(train_df, "logistic")
    train_pdf = train_df.toPandas()
    optimum = brute_force.logistic_optimum(
        brute_force.encode(model.inputs, train_pdf), train_pdf.churn_30d.to_numpy()
    )
    assert len(model.inputs) > training.NEWTON_MAX_INPUTS
    assert [*model.weights, model.intercept] == pytest.approx(optimum, abs=2e-3)


def test_first_candidate_is_selected_for_tied_or_undefined_metrics():
    def select_best(task, metric, *values):
        scores = {name: {metric: value} for name, value in zip("abc", values)}
        return ModelComparison(task, dict.fromkeys(scores), scores, 3, 1).winner

    assert select_best(CHURN, "roc_auc", 0.70001, 0.70002, 0.70002) == "b"
    assert select_best(CHURN, "roc_auc", None, None, None) == "a"
    assert select_best(VALUE, "rmse", 2.0, 1.0, 1.0) == "b"


@pytest.fixture(scope="module")
def standardised(tables):
    pdf = run_sql(
        tables, f"FROM modeling_table WHERE {HAS_FINITE_FEATURES} ORDER BY 1"
    ).to_pandas()
    points = pdf[list(NUMERIC_FEATURES)].to_numpy(float)
    return (points - points.mean(axis=0)) / points.std(axis=0)


def test_kmeans_segments_are_near_optimal_and_ordered_by_centroid(
    spark, tables, standardised
):
    segments = (
        plans.kmeans_segments(spark, tables)
        .orderBy("customer_id")
        .toPandas()
        .segment.to_numpy()
    )
    centroids = brute_force.cluster_means(standardised, segments)
    assert len(centroids) == 4 and centroids.tolist() == sorted(centroids.tolist())
    assert (
        brute_force.nearest_centroids(standardised, centroids) == segments
    ).mean() >= 0.99
    assert (
        (standardised - centroids[segments]) ** 2
    ).sum() <= 1.01 * brute_force.best_kmeans_cost(standardised, 4, 20)


def test_single_outlier_gets_its_own_segment(spark):
    random_features = [
        f"rand({n}) AS {name}" for n, name in enumerate(NUMERIC_FEATURES[1:])
    ]
    df = spark.range(50_000).selectExpr(
        "id AS customer_id", "IF(id = 777, 1e6, 0) AS recency_days", *random_features
    )
    model = segmentation.fit_segments(df, Hyperparameters(kmeans_iterations=3))
    assert collect_tuples(
        segmentation.assign_segments(df, model)
        .where("segment = 3")
        .select("customer_id")
    ) == [(777,)]


def test_fewer_distinct_points_than_segments(spark):
    df = create_df(
        spark,
        MODELING_TABLE,
        [(n, n % 2, 1, 1.0, 1.0, 1.0, 1, None, None, None, None) for n in range(6)],
    )
    model = segmentation.fit_segments(df, Hyperparameters(kmeans_starts=2))
    assert all(
        row.segment == row.recency_days
        for row in segmentation.assign_segments(df, model).collect()
    )


def test_segment_ordering_breaks_ties_on_next_feature(spark):
    constants = [f"1 AS {name}" for name in NUMERIC_FEATURES[2:]]
    clustered = (
        "IF(id % 11 = 0, 77, 0) AS recency_days",
        "id % 7 DIV 3 * 10 * sign(id % 11) AS frequency_30d",
    )
    model = segmentation.fit_segments(
        spark.range(9_999).selectExpr("id AS customer_id", *clustered, *constants)
    )
    unscaled = [
        [z * spec.spread + spec.center for z, spec in zip(centroid, model.inputs[:2])]
        for centroid in model.centroids
    ]
    assert np.array(unscaled) == pytest.approx(
        np.array([[0, 0], [0, 10], [0, 20], [77, 0]]), abs=1e-9
    )


def make_local_aggregator(points):
    """Return an in-process equivalent of the distributed aggregator, with ``points`` split into two blocks."""
    hashes = np.random.default_rng(0).integers(-(2**52), 2**52, len(points))
    blocks = np.array_split(np.column_stack([points, np.ones(len(points)), hashes]), 2)
    return lambda statistic, merge=np.add: merge(
        *(statistic(block).ravel() for block in blocks)
    )


def test_centroid_candidates_are_sampled_from_all_rows_weighted_by_squared_distance():
    points = np.arange(5_000.0)[:, None]
    salts = (
        np.random.default_rng(1).integers(2**64, size=(1, 4_000), dtype=np.uint64) | 1
    )
    (cost,), candidates = segmentation._sample_centroid_candidates(
        make_local_aggregator(points), np.zeros((1, 1, 1)), salts
    )
    assert cost == (points**2).sum() and len(np.unique(candidates)) > 2_000
    assert np.quantile(candidates, [1 / 8, 27 / 64]) == pytest.approx(
        [2_500, 3_750], rel=0.04
    )


def test_empty_cluster_is_reinitialised_from_farthest_point():
    points = np.array([[0.0], [1.0], [10.0], [11.0], [30.0]])
    initial_centroids = np.array([[[0.0], [10.0], [-99.0]]])
    assert segmentation._run_lloyd(
        initial_centroids, make_local_aggregator(points), 10
    ).ravel().tolist() == [0.5, 10.5, 30.0]


def test_pca_projects_onto_leading_singular_vectors(spark, tables, standardised):
    components = np.linalg.svd(standardised, full_matrices=False).Vh[:2]
    components *= np.sign(
        [component[np.abs(component).argmax()] for component in components]
    )[:, None]
    actual = (
        plans.pca_projection(spark, tables)
        .orderBy("customer_id")
        .toPandas()[["pca1", "pca2"]]
    )
    assert actual.to_numpy() == pytest.approx(standardised @ components.T, abs=1e-9)


def test_loaded_and_fitted_models_produce_identical_scores(spark, tables):
    scores = plans.model_roundtrip(spark, tables).toPandas()
    assert (
        len(scores)
        == run_sql(tables, f"FROM feature_snapshots WHERE {IS_COMPLETE}").num_rows
    )
    for name in ("churn", "value", "segment"):
        assert (scores[f"{name}_fitted"] == scores[f"{name}_loaded"]).all()
    assert scores.value_loaded.min() >= 0 and set(scores.segment_loaded) == {0, 1, 2, 3}
