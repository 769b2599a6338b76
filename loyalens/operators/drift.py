"""Feature drift against a baseline, measured with the population stability index (PSI).

A baseline is fitted once and stored as a few statistics per feature. Comparing any amount of current data with it
takes a single aggregation and no join, so it works the same for batch and streaming DataFrames.
"""

import json
import math
from collections.abc import Mapping, Sequence
from itertools import count
from typing import TypedDict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalens.functions.numeric import double_literal, quoted
from loyalens.operators.quantiles import approximate_quantiles, exact_quantiles
from loyalens.operators.reshaping import aggregate_per_feature

# Smoothing term added to every bin proportion to avoid log(0) for empty bins.
SHARE_FLOOR = 1e-6
MIN_EDGE_DIGITS = 3

_OUTSIDE, _INFINITE = 0, -1
_BASELINE_TYPE = (
    "map<string, struct<edges array<double>, counts array<bigint>, mean double>>"
)


class FeatureBaseline(TypedDict):
    """A feature's baseline histogram. Bin ``n`` spans ``edges[n]`` to ``edges[n + 1]`` and has ``counts[n]`` values.

    Bins are right-closed and the first is also left-closed. With fewer than two edges there are no bins.
    """

    edges: list[float]
    counts: list[int]
    mean: float | None


Baseline = dict[str, FeatureBaseline]


def _round_edge(value: float, digits: int) -> float:
    """Round half-even to ``digits`` decimals, or to that many significant digits below magnitude 1."""
    if 0 < abs(value) < 1:
        digits -= math.floor(math.log10(abs(value))) + 1
    try:
        return round(value * 10.0**digits) / 10.0**digits
    except OverflowError:
        return value


def round_bin_edges(quantiles: Sequence[float]) -> list[float]:
    """Round unique quantiles to the fewest digits that keep them distinct. Lower the first to include the minimum."""
    exact_edges = sorted(set(quantiles))
    for digits in count(MIN_EDGE_DIGITS):
        edges = (
            [_round_edge(value, digits) for value in exact_edges]
            if digits < 20
            else exact_edges
        )
        if len(set(edges)) == len(exact_edges):
            return [edge - 10.0**-digits for edge in edges[:1]] + edges[1:]


def _bin_sql(name: str, edges: Sequence[float]) -> str:
    """Build SQL for a value's 1-based bin: null if missing, ``_INFINITE`` if infinite, ``_OUTSIDE`` if out of range."""
    value = f"double({quoted(name)})"
    cases = [
        f"isnan({value}) OR isnull({value}) THEN NULL",
        f"abs({value}) = double('inf') THEN {_INFINITE}",
    ]
    cases += [f"{value} < {double_literal(edge)} THEN {_OUTSIDE}" for edge in edges[:1]]
    cases += [
        f"{value} <= {double_literal(edge)} THEN {n}"
        for n, edge in enumerate(edges[1:], 1)
    ]
    return f"CASE WHEN {' WHEN '.join(cases)} ELSE {_OUTSIDE} END"


def bin_counts(
    df: DataFrame, edges: Mapping[str, Sequence[float]], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute bin ``counts`` and the ``rows``, ``present`` and ``finite`` totals per group and ``feature``.

    ``mean`` averages the finite values. Without ``group_cols``, every feature gets a row even if the input is empty.
    """
    binned_df = df.selectExpr(
        *group_cols,
        *[f"{_bin_sql(name, edges[name])} AS bin_{n}" for n, name in enumerate(edges)],
        *[f"double({quoted(name)}) AS value_{n}" for n, name in enumerate(edges)],
    )

    def summary_sql(n: int, name: str) -> str:
        count_exprs = ", ".join(
            f"count_if(bin_{n} = {bin_no})" for bin_no in range(1, len(edges[name]))
        )
        return f"""struct(
            count(*) AS rows,
            count(bin_{n}) AS present,
            count_if(bin_{n} != {_INFINITE}) AS finite,
            avg(IF(bin_{n} != {_INFINITE}, value_{n}, NULL)) AS mean,
            cast(array({count_exprs}) AS array<bigint>) AS counts
        )"""

    return aggregate_per_feature(
        binned_df,
        {name: summary_sql(n, name) for n, name in enumerate(edges)},
        group_cols,
    )


def _collect_baseline(df: DataFrame, edges: Mapping[str, list[float]]) -> Baseline:
    return {
        row.feature: FeatureBaseline(
            edges=edges[row.feature], counts=row.counts, mean=row.mean
        )
        for row in bin_counts(df, edges).collect()
    }


def fit_baseline(df: DataFrame, features: Sequence[str], bins: int = 10) -> Baseline:
    """Fit a baseline with exact quantiles as bin edges. Values outside the baseline's range are not binned."""
    quantiles = exact_quantiles(df, features, bins)
    return _collect_baseline(
        df, {name: round_bin_edges(quantiles[name]) for name in features}
    )


def fit_unbounded_baseline(
    df: DataFrame, features: Sequence[str], bins: int = 10
) -> Baseline:
    """Fit a baseline from approximate quantiles. The outer bins are unbounded, so every finite value is binned."""
    sketches = approximate_quantiles(df, features, parts=bins).collect()
    return _collect_baseline(
        df,
        {s.feature: [-math.inf, *sorted(set(s.quantiles)), math.inf] for s in sketches},
    )


def _bin_counts_with_baseline(
    current_df: DataFrame, baseline: Baseline, group_cols: Sequence[str]
) -> DataFrame:
    counts_df = bin_counts(
        current_df, {name: bins["edges"] for name, bins in baseline.items()}, group_cols
    )
    baseline_map = F.from_json(F.lit(json.dumps(baseline)), _BASELINE_TYPE)
    return counts_df.withColumn("baseline", baseline_map[F.col("feature")]).selectExpr(
        "*",
        "aggregate(counts, 0L, (total, n) -> total + n) AS binned",
        "aggregate(baseline.counts, 0L, (total, n) -> total + n) AS baseline_binned",
    )


def measure_drift(
    current_df: DataFrame, baseline: Baseline, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the population stability index and supplementary drift metrics per group and ``feature``.

    ``psi`` compares the proportions of binned values only and is null if either side has none, so read it
    together with ``missing_rate`` and ``out_of_range_share``. ``n`` counts the finite current values.
    """
    epsilon = double_literal(SHARE_FLOOR)
    return _bin_counts_with_baseline(current_df, baseline, group_cols).selectExpr(
        *group_cols,
        "feature",
        "finite AS n",
        f"""IF(binned > 0 AND baseline_binned > 0, aggregate(
            zip_with(
                transform(counts, n -> n / binned + {epsilon}),
                transform(baseline.counts, n -> n / baseline_binned + {epsilon}),
                (now, before) -> (now - before) * ln(now / before)
            ), 0D, (total, term) -> total + term), NULL) AS psi""",
        "try_divide(rows - present, rows) AS missing_rate",
        "try_divide(present - binned, present) AS out_of_range_share",
        "baseline.mean AS baseline_mean",
        "mean AS current_mean",
        "baseline.edges",
    )


def compare_bins(current_df: DataFrame, baseline: Baseline) -> DataFrame:
    """Return baseline and current counts and proportions per feature and bin, including empty bins."""
    bins = _bin_counts_with_baseline(current_df, baseline, ()).selectExpr(
        "*", "posexplode(counts) AS (n, current_count)"
    )
    return bins.selectExpr(
        "feature",
        "n + 1 AS bin_no",
        "baseline.edges[n] AS lower_edge",
        "baseline.edges[n + 1] AS upper_edge",
        "baseline.counts[n] AS baseline_count",
        "current_count",
        "try_divide(baseline.counts[n], baseline_binned) AS baseline_share",
        "try_divide(current_count, binned) AS current_share",
    )
