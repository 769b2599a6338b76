import json
import math
from pathlib import Path
from statistics import NormalDist

import pytest

from loyalens.functions.normal import normal_cdf, two_sided_p_value
from loyalens.jobs import experiment
from loyalens.operators import experiments
from loyalens.operators.experiments import DO_NOT_ROLL_OUT, ROLL_OUT, SAMPLE_SIZE
from loyalens.schemas import EXPERIMENTS
from loyalens.sources.csv_files import write_csv
from loyalens.sources.files import MissingInputError
from tests.support import assert_rows_equal, create_df, collect_tuples


def make_arm_rows(experiment_id, variant, conversions, size, segment_hint=None):
    return [
        (experiment_id, n, variant, int(n < conversions), segment_hint)
        for n in range(size)
    ]


WINNING_EXPERIMENT_ROWS = make_arm_rows("a", "control", 20, 100) + make_arm_rows(
    "a", "treatment", 35, 100
)


def test_normal_tail_preserves_relative_precision(spark):
    z_scores = [
        0.0,
        1e-12,
        0.014,
        0.0142,
        0.3,
        -1.0,
        1.96,
        5.0,
        8.88,
        -8.89,
        20.0,
        37.0,
        1e9,
    ]
    df = create_df(spark, "z double", [(z,) for z in [*z_scores, None]]).select(
        "z", two_sided_p_value("z"), normal_cdf("z")
    )
    actual = {z: probabilities for z, *probabilities in collect_tuples(df)}
    assert actual[None] == [None, None]
    for z in z_scores:
        expected = [math.erfc(abs(z) / math.sqrt(2)), math.erfc(-z / math.sqrt(2)) / 2]
        assert actual[z] == pytest.approx(expected, rel=1e-12, abs=0)


def test_recommends_rollout_for_significant_lift(spark):
    ignored_rows = [
        ("a", 1, "holdout", 1, None),
        ("a", 1, "Control", 1, None),
        ("a", 1, "control", None, None),
    ]
    report = experiments.experiment_report(
        create_df(spark, EXPERIMENTS, WINNING_EXPERIMENT_ROWS + ignored_rows)
    )
    expected = (
        "a",
        None,
        100,
        100,
        0.2,
        0.35,
        0.15,
        0.027991,
        0.272009,
        0.017529,
        0.75,
        True,
        2941,
        ROLL_OUT,
    )
    assert_rows_equal(report, [expected], tolerance=5e-5)


def test_estimate_effects_does_not_require_experiment_id(spark):
    exposures = create_df(spark, EXPERIMENTS, WINNING_EXPERIMENT_ROWS).select(
        "variant", "converted"
    )
    assert experiments.estimate_effects(exposures, by=()).first().z == pytest.approx(
        2.375423
    )


def test_rejects_rollout_for_undefined_or_negative_effects(spark):
    rows = (
        make_arm_rows("one arm", "treatment", 3, 9)
        + make_arm_rows("flat", "control", 0, 9)
        + make_arm_rows("flat", "treatment", 0, 9)
    )
    rows += make_arm_rows("harm", "control", 99, 100) + make_arm_rows(
        "harm", "treatment", 50, 100
    )
    report = experiments.experiment_report(create_df(spark, EXPERIMENTS, rows))
    actual = report.selectExpr(
        "experiment_id",
        "isnull(p_value)",
        "significant",
        f"isnull({SAMPLE_SIZE})",
        "recommendation",
    )
    expected = [
        ("one arm", True, False, True),
        ("flat", True, False, False),
        ("harm", False, True, True),
    ]
    assert_rows_equal(actual, [(*row, DO_NOT_ROLL_OUT) for row in expected])


@pytest.mark.parametrize(("alpha", "power"), [(0.05, 0.8), (0.01, 0.95), (0.2, 0.5)])
def test_required_noncentrality_accounts_for_both_tails(alpha, power):
    normal = NormalDist()
    noncentrality = experiments.required_noncentrality(alpha, power)
    z_critical = normal.inv_cdf(1 - alpha / 2)
    assert normal.cdf(noncentrality - z_critical) + normal.cdf(
        -noncentrality - z_critical
    ) == pytest.approx(power, abs=1e-9)


def test_planned_sample_size_achieves_target_power(spark):
    rows = make_arm_rows("a", "control", 588, 2940) + make_arm_rows(
        "a", "treatment", 0, 2942
    )
    actual = experiments.power_table(create_df(spark, EXPERIMENTS, rows), [3]).first()
    assert (actual.sample_size_per_arm, actual.achieved_power) == (
        2941,
        pytest.approx(0.8, abs=2e-4),
    )


def test_holm_correction_is_monotonic_and_adjusts_ties_equally(spark):
    cases = [
        ("a", 0.01, 0.05),
        ("a", 0.01, 0.05),
        ("a", 0.012, 0.05),
        ("a", 0.6, 1.0),
        ("a", 0.7, 1.0),
    ]
    cases += [("a", None, None), ("b", 0.04, 0.04)]
    p_values = create_df(
        spark, "experiment_id string, p_value double", [case[:2] for case in cases]
    )
    assert_rows_equal(
        experiments.apply_holm_correction(p_values),
        [(*case, case[0] == "b") for case in cases],
    )


def test_job_overwrites_output_with_one_nested_result_per_experiment(spark, folder):
    rows = (
        WINNING_EXPERIMENT_ROWS
        + make_arm_rows("b", "control", 1, 2, "new")
        + make_arm_rows("b", "treatment", 1, 2, "")
    )
    exposures = create_df(spark, EXPERIMENTS, rows)
    write_csv(exposures, f"{folder}/exposures.csv")
    experiment.run_experiments(
        spark,
        create_df(spark, EXPERIMENTS, make_arm_rows("old", "control", 1, 2)),
        folder,
    )
    experiment.run_experiments(spark, f"{folder}/exposures.csv", folder)

    lines = [
        line
        for part in Path(folder, experiment.RESULTS).glob("*.json")
        for line in part.read_text().splitlines()
    ]
    results_by_id = {
        result["experiment_id"]: result for result in map(json.loads, lines)
    }
    assert len(lines) == 2 and results_by_id["a"]["segment_effects"] == {}
    assert results_by_id["b"]["segment_effects"]["new"]["ci95"] == [None, None]
    assert results_by_id["b"]["segment_effects"][""]["control_rate"] is None
    assert_rows_equal(
        experiment.read_flat_results(spark, folder),
        experiments.experiment_report(exposures),
        tolerance=0,
    )


def test_lookups_require_stored_results(spark, folder):
    requests = create_df(
        spark,
        "request_id bigint, experiment_id string",
        [(1, "a"), (2, "A"), (3, None)],
    )
    with pytest.raises(MissingInputError, match="no reports"):
        experiment.look_up_results(requests, folder)
    experiment.run_experiments(
        spark, create_df(spark, EXPERIMENTS, WINNING_EXPERIMENT_ROWS), folder
    )
    assert_rows_equal(
        experiment.look_up_summaries(requests, folder).select(
            "request_id", "found", "segment_count", "recommendation"
        ),
        [(1, True, 0, ROLL_OUT), (2, False, None, None), (3, False, None, None)],
    )
