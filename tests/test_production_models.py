"""Tests for production-size ensembles, evaluated on later feature snapshots."""

from functools import partial

import numpy as np
import pytest

from loyalens.ml.encoding import fit_inputs
from loyalens.ml.selection import CHURN, VALUE
from loyalens.operators.cleaning import complete_rows
from loyalens.plans import training
from loyalens.plans.common_sql import IS_COMPLETE
from loyalens.runtime import run_concurrently
from loyalens.schemas import MODELING_TABLE
from loyalens.sources.tables import read_table
from tests import brute_force
from tests.support import run_sql, collect_tuples


def memoize_learner(learner):
    """Cache models by row count and hyperparameters. Here the count distinguishes the full table from its training split."""
    model_cache = {}

    def fit(training_data, hyperparameters):
        if (training_data.size, hyperparameters) not in model_cache:
            model_cache[training_data.size, hyperparameters] = learner(
                training_data, hyperparameters
            )
        return model_cache[training_data.size, hyperparameters]

    return fit


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Run the training analyses concurrently. Later analyses in this module reuse the cached models."""
    analyses = (
        *(
            training.churn_random_forest,
            training.churn_boosted,
            training.select_churn_model,
        ),
        *(
            training.value_random_forest,
            training.value_boosted,
            training.select_value_model,
        ),
    )
    with pytest.MonkeyPatch.context() as patch:
        for task in (CHURN, VALUE):
            for name, learner in task.learners.items():
                patch.setitem(task.learners, name, memoize_learner(learner))
        result_dfs = run_concurrently(
            spark, *[partial(analysis, spark, data_dir) for analysis in analyses]
        )
        yield {analysis: df.toPandas() for analysis, df in zip(analyses, result_dfs)}


def labelled(spark, data_dir, label_col, scores):
    """Return the labelled training and scored snapshot rows, each with a design matrix that includes an intercept."""
    encoding = fit_inputs(complete_rows(read_table(spark, data_dir, MODELING_TABLE)))
    train_pdf = run_sql(
        data_dir,
        f"FROM modeling_table WHERE {IS_COMPLETE} AND isfinite({label_col}::DOUBLE)",
    ).to_pandas()
    test_pdf = run_sql(
        data_dir, f"FROM feature_snapshots WHERE {IS_COMPLETE}"
    ).to_pandas()
    assert len(scores) == len(test_pdf)
    test_pdf = test_pdf[np.isfinite(test_pdf[label_col])].merge(scores)
    return [
        (pdf, np.column_stack([brute_force.encode(encoding, pdf), np.ones(len(pdf))]))
        for pdf in (train_pdf, test_pdf)
    ]


@pytest.mark.parametrize(
    ("analysis", "slack"),
    [(training.churn_random_forest, 0.05), (training.churn_boosted, 0.07)],
)
def test_churn_ensemble_auc_is_close_to_logistic_baseline(
    spark, data_dir, results, analysis, slack
):
    (train_pdf, x_train), (test_pdf, x_test) = labelled(
        spark, data_dir, "churn_30d", results[analysis]
    )
    log_odds = x_test @ brute_force.logistic_optimum(
        x_train[:, :-1], train_pdf.churn_30d.to_numpy()
    )
    scores = test_pdf.churn_probability.to_numpy()
    labels = test_pdf.churn_30d.to_numpy()
    assert 0 <= scores.min() and scores.max() <= 1
    assert (
        brute_force.roc_auc(scores, labels)
        >= brute_force.roc_auc(log_odds, labels) - slack
    )
    assert (scores.mean() > train_pdf.churn_30d.mean() + 0.04) == (
        analysis is training.churn_random_forest
    )


@pytest.mark.parametrize(
    "analysis", [training.value_random_forest, training.value_boosted]
)
def test_revenue_ensemble_r2_is_close_to_ols_baseline(
    spark, data_dir, results, analysis
):
    scores = results[analysis]
    (train_pdf, x_train), (test_pdf, x_test) = labelled(
        spark, data_dir, "next_30d_revenue", scores
    )
    ols_predictions = x_test @ np.linalg.lstsq(x_train, train_pdf.next_30d_revenue)[0]

    def r2(predictions):
        return 1 - (
            (predictions - test_pdf.next_30d_revenue) ** 2
        ).mean() / test_pdf.next_30d_revenue.var(ddof=0)

    assert r2(test_pdf.predicted_revenue) >= r2(ols_predictions) - 0.07
    if analysis is training.value_random_forest:
        assert scores.predicted_revenue.between(
            train_pdf.next_30d_revenue.min(), train_pdf.next_30d_revenue.max()
        ).all()


def test_churn_candidates_are_close_to_in_sample_logistic_baseline(
    spark, data_dir, results
):
    (train_pdf, x_train), _ = labelled(
        spark, data_dir, "churn_30d", results[training.churn_boosted]
    )
    labels = train_pdf.churn_30d.to_numpy()
    leaderboard = results[training.select_churn_model]
    baseline_auc = brute_force.roc_auc(
        x_train @ brute_force.logistic_optimum(x_train[:, :-1], labels), labels
    )
    assert list(leaderboard.roc_auc) == pytest.approx([baseline_auc] * 3, abs=0.12)
    assert list(leaderboard.roc_auc[leaderboard.selected]) == [
        leaderboard.roc_auc.max()
    ]


def test_revenue_candidates_are_close_to_in_sample_ols_baseline(
    spark, data_dir, results
):
    (train_pdf, x_train), _ = labelled(
        spark, data_dir, "next_30d_revenue", results[training.value_boosted]
    )
    labels = train_pdf.next_30d_revenue.to_numpy()
    leaderboard = results[training.select_value_model]
    baseline_r2 = (
        1
        - ((x_train @ np.linalg.lstsq(x_train, labels)[0] - labels) ** 2).mean()
        / labels.var()
    )
    assert list(leaderboard.r2) == pytest.approx([baseline_r2] * 3, abs=0.12)
    assert list(leaderboard.rmse[leaderboard.selected]) == [leaderboard.rmse.min()]


def test_training_report_lists_selected_models(spark, data_dir, results):
    report = training.train_all_models(spark, data_dir).toPandas()
    selected_models = report[
        (report.metric == "selected") & (report.value == 1)
    ].sort_values("section")
    leaderboards = (
        results[training.select_churn_model],
        results[training.select_value_model],
    )
    assert len(report) == 57 and list(selected_models.name) == [
        leaderboard.model[leaderboard.selected].item() for leaderboard in leaderboards
    ]


@pytest.mark.usefixtures("results")
def test_full_run_completes_on_second_attempt(spark, data_dir):
    summary = sorted(collect_tuples(training.full_run(spark, data_dir)))
    assert [row[2] for row in summary] == [1, 1, 1, 2, 2]
    assert [summary[stage][3] for stage in (1, 3, 4)] == [57, 20, 12]
