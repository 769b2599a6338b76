import numpy as np
import pandas as pd
import pytest

from loyalens.operators import drift
from loyalens.operators.quantiles import exact_quantiles
from tests.support import INF, NAN, assert_rows_equal, create_df


def column(spark, values):
    return create_df(spark, "x double", [(value,) for value in values])


def test_exact_quantiles_match_numpy_on_pathological_distributions(spark):
    rng, size = np.random.default_rng(1), 50_004
    columns = {
        "normal": rng.normal(size=size),
        "mostly zero": rng.gamma(2, 9, size).round(2) * (rng.random(size) < 0.4),
        "crowded": 1 + rng.random(size) ** 9 * 1e-7 + (np.arange(size) == 0) * 1e-3,
        "all magnitudes": rng.choice([-1, 1], size)
        * 10.0 ** rng.uniform(-300, 300, size),
        "constant": np.full(size, -7.25),
    }
    actual = exact_quantiles(
        spark.createDataFrame(pd.DataFrame(columns)), list(columns)
    )
    for name, values in columns.items():
        ordered, positions = np.sort(values), [
            divmod((size - 1) * k, 10) for k in range(11)
        ]
        expected = [
            ordered[i] + (ordered[i + bool(tenths)] - ordered[i]) * (tenths / 10)
            for i, tenths in positions
        ]
        assert actual[name] == expected
        assert actual[name] == pytest.approx(np.quantile(values, np.arange(11) / 10))


def test_quantiles_ignore_non_finite_values(spark):
    assert exact_quantiles(
        column(spark, [None, NAN, INF, -INF, 1.0, 3.0]), ["x"], 2
    ) == {"x": [1.0, 2.0, 3.0]}
    assert exact_quantiles(column(spark, [None, NAN]), ["x"]) == {"x": []}


@pytest.mark.parametrize(
    ("quantiles", "edges"),
    [
        ([1, 5.5, 10], [0.999, 5.5, 10]),
        ([0, 0, 0.00123456, 12.34567], [-0.001, 0.00123, 12.346]),
        ([1.00001, 1.00002, 2], [1.0, 1.00002, 2]),
        ([-0.56789, 2.0625, 1e308], [-0.569, 2.062, 1e308]),
        ([], []),
    ],
)
def test_bin_edges_use_lowest_precision_that_keeps_them_distinct(quantiles, edges):
    assert drift.round_bin_edges(quantiles) == pytest.approx(edges, rel=1e-12)


def test_psi_excludes_and_reports_missing_and_out_of_range_values(spark):
    baseline = drift.fit_baseline(column(spark, np.arange(1.0, 11)), ["x"], bins=2)
    current_df = column(spark, [1, 2, 5.5, 6, 99, INF, None, NAN])
    assert_rows_equal(
        drift.compare_bins(current_df, baseline),
        [("x", 1, 0.999, 5.5, 5, 3, 0.5, 0.75), ("x", 2, 5.5, 10.0, 5, 1, 0.5, 0.25)],
    )
    drift_df = drift.measure_drift(current_df, baseline).drop("edges")
    assert_rows_equal(
        drift_df, [("x", 5, 0.274652, 2 / 8, 2 / 6, 5.5, 22.7)], tolerance=1e-5
    )


def test_bins_match_pandas_qcut(spark):
    rng = np.random.default_rng(2)
    baseline = rng.gamma(2, 0.2, 777)
    current = rng.gamma(2, 0.3, 500)
    intervals = pd.qcut(baseline, 10).categories
    bins_df = drift.compare_bins(
        column(spark, current), drift.fit_baseline(column(spark, baseline), ["x"])
    )
    expected = [
        (i.left, i.right, int(((current > i.left) & (current <= i.right)).sum()))
        for i in intervals
    ]
    assert_rows_equal(
        bins_df.select("lower_edge", "upper_edge", "current_count"), expected
    )


@pytest.mark.parametrize(
    ("old", "new", "expected"),
    [
        ([3.0, 3.0], [3.0], (None, 0.0, 1.0)),
        ([], [3.0], (None, 0.0, 1.0)),
        ([1.0, 2.0], [NAN], (None, 1.0, None)),
        ([1.0, 2.0], [], (None, None, None)),
        ([1.0, 2.0], [2.0, 1.0], (0.0, 0.0, 0.0)),
    ],
)
def test_psi_is_null_unless_baseline_and_current_have_binned_values(
    spark, old, new, expected
):
    drift_df = drift.measure_drift(
        column(spark, new), drift.fit_baseline(column(spark, old), ["x"])
    )
    assert_rows_equal(
        drift_df.select("psi", "missing_rate", "out_of_range_share"), [expected]
    )


def test_unbounded_bins_detect_drift_beyond_baseline_range(spark):
    baseline = drift.fit_unbounded_baseline(column(spark, np.arange(100.0)), ["x"])
    metrics = drift.measure_drift(column(spark, [1e9] * 10), baseline).first()
    assert metrics.psi > 10 and metrics.out_of_range_share == 0
