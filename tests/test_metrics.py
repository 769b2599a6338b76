import numpy as np
import pytest

from loyalens.operators import metrics
from loyalens.operators.ordering import with_descending_running_totals
from tests import brute_force
from tests.support import assert_rows_equal, create_df, collect_tuples

SCORE_LABEL_SCHEMA = "grp string, score double, label int"


def test_classification_metrics_match_known_values(spark):
    predictions = create_df(
        spark, "score double, label int", [(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1)]
    )
    expected = (4, 2, 0.75, 5 / 6, 1.0, 0.5, 2 / 3, 0.158125, 0.25)
    assert_rows_equal(
        metrics.classification_metrics(predictions, "label", "score"), [expected]
    )


def test_auc_metrics_match_brute_force_with_many_ties(spark):
    rng = np.random.default_rng(3)
    rows = []
    expected = []
    for group, decimals in (("coarse", 1), ("fine", 6), (None, 2)):
        scores = rng.random(900).round(decimals)
        labels = (rng.random(900) < scores).astype(int)
        rows += [(group, score, label) for score, label in zip(scores, labels)]
        average_precision = np.mean(
            [labels[scores >= score].mean() for score in scores[labels == 1]]
        )
        expected.append((group, brute_force.roc_auc(scores, labels), average_precision))
    actual = metrics.classification_metrics(
        create_df(spark, SCORE_LABEL_SCHEMA, rows), "label", "score", ["grp"]
    )
    assert_rows_equal(actual.select("grp", "roc_auc", "pr_auc"), expected)


def test_undefined_auc_is_null_for_single_class_groups(spark):
    predictions = create_df(
        spark, SCORE_LABEL_SCHEMA, [("stayed", 0.2, 0), ("left", 0.5, 1)]
    )
    assert_rows_equal(
        metrics.classification_metrics(predictions, "label", "score", ["grp"]).select(
            "grp", *metrics.CLASSIFICATION_METRICS
        ),
        [
            ("stayed", None, None, 0.0, 0.0, 0.0, 0.04),
            ("left", None, 1.0, 1.0, 1.0, 1.0, 0.25),
        ],
    )


def test_threshold_curve_groups_tied_scores(spark):
    predictions = create_df(
        spark,
        "score double, label int",
        [(0.9, 0), (0.5, 1), (0.5, 0), (0.0, 1), (-0.0, 1)],
    )
    expected = [
        (0.9, 0, 1, 0.0, 0.0, 0.5, 0.0),
        (0.5, 1, 2, 1 / 3, 1 / 3, 1.0, 1 / 3),
        (0.0, 3, 2, 0.6, 1.0, 1.0, 0.75),
    ]
    assert_rows_equal(metrics.threshold_curve(predictions, "label", "score"), expected)
    assert (
        metrics.threshold_curve(
            predictions.filter("label > 1"), "label", "score"
        ).count()
        == 0
    )


def test_running_totals_accumulate_across_range_partitions(spark):
    df = spark.range(-2000, 3000).selectExpr("double(id) AS x", "1L AS n")
    assert_rows_equal(
        with_descending_running_totals(df, "x", ["n"]),
        [(float(x), 1, 3000 - x, 5000) for x in range(-2000, 3000)],
    )


def test_approximate_roc_auc_falls_back_to_exact_when_scores_share_one_bin(spark):
    rng = np.random.default_rng(4)
    uniform_scores = rng.random(2000)
    labels = (rng.random(2000) < uniform_scores).astype(int)
    scores = {"spread": uniform_scores, None: 0.5 + uniform_scores * 1e-6}
    rows = [
        (group, score, label)
        for group in scores
        for score, label in zip(scores[group], labels)
    ]
    actual = metrics.approximate_roc_auc(
        create_df(spark, SCORE_LABEL_SCHEMA, [*rows, ("lone", 1.0, 1)]),
        "label",
        "score",
        ["grp"],
    )
    auc_by_group = {group: auc for group, _, _, auc in collect_tuples(actual)}
    exact_auc = brute_force.roc_auc(uniform_scores, labels)
    assert auc_by_group == {
        "spread": pytest.approx(exact_auc, abs=0.005),
        None: pytest.approx(exact_auc),
        "lone": None,
    }


def test_regression_metrics_handle_constant_labels(spark):
    rows = [("a", 1.0, 2.0), ("a", 2.0, 2.0), ("a", 6.0, 4.0)] + [
        ("flat", 0.1, -0.9)
    ] * 3
    actual = metrics.regression_metrics(
        create_df(spark, "grp string, y double, guess double", rows),
        "y",
        "guess",
        ["grp"],
    )
    assert_rows_equal(
        actual, [("a", 3, 1.0, (5 / 3) ** 0.5, 9 / 14), ("flat", 3, 1.0, 1.0, None)]
    )
