"""Scalable exact and approximate quantiles.

Spark's exact ``percentile`` collects every distinct value in one task. ``exact_quantiles`` instead builds
a histogram per column and iteratively refines the few bins that contain a target rank. Each pass is one
scan with a bounded result size and narrows a bin by a factor of 16,384. Two or three passes are typical,
and five exhaust double precision.
"""

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalens.functions.numeric import double_literal, finite_or_null, quoted
from loyalens.operators.reshaping import aggregate_per_feature
from loyalens.runtime import coalesce_to_cores

BINS_PER_DOUBLING = 64
REFINEMENT_FACTOR = 16_384
# Keeps the bin index above zero for all positive doubles, down to 2 ** -1074.
_BIN_OFFSET = 1075 * BINS_PER_DOUBLING


class _HistogramBin(NamedTuple):
    low: float
    high: float
    size: int

    def value_at(self, position: int) -> float | None:
        """Return the value at ``position`` in the bin, or None if the bounds do not determine it."""
        if position == 0 or self.low == self.high:
            return self.low
        return self.high if position == self.size - 1 else None


def _log_bin_sql(col_name: str) -> str:
    quoted_col = quoted(col_name)
    bin_index = f"floor(log2(abs({quoted_col})) * {BINS_PER_DOUBLING}) + {_BIN_OFFSET}"
    return f"IF({quoted_col} = 0, 0, bigint(signum({quoted_col})) * ({bin_index}))"


def _refined_bin_sql(col_name: str, bins: Sequence[_HistogramBin]) -> str:
    quoted_col = quoted(col_name)
    cases = [
        f"WHEN {quoted_col} BETWEEN {double_literal(low)} AND {double_literal(high)} THEN {i * (REFINEMENT_FACTOR + 1)}"
        f" + floor(({quoted_col} - {double_literal(low)}) / {double_literal(high - low)} * {REFINEMENT_FACTOR})"
        for i, (low, high, _) in enumerate(bins)
    ]
    return f"CASE {' '.join(cases)} END"


def _collect_histograms(
    df: DataFrame, bin_sql: Mapping[str, str]
) -> dict[str, list[_HistogramBin]]:
    """Collect each column's non-empty bins in ascending order, skipping values with a null bin index."""
    col_names = list(bin_sql)
    entries = [
        f"struct({i} AS n, {bin_sql[c]} AS cell, {quoted(c)} AS value)"
        for i, c in enumerate(col_names)
    ]
    bins_df = (
        df.selectExpr(f"inline(array({', '.join(entries)}))")
        .filter("cell IS NOT NULL")
        .groupBy("n", "cell")
        .agg(F.min("value"), F.max("value"), F.count("*"))
    )
    histograms = {name: [] for name in col_names}
    for i, _, *bin_stats in bins_df.collect():
        histograms[col_names[i]].append(_HistogramBin(*bin_stats))
    return {name: sorted(bins) for name, bins in histograms.items()}


def _resolve_quantiles(
    bins: Sequence[_HistogramBin], parts: int
) -> tuple[list[float], set[_HistogramBin]]:
    """Return the quantiles that the current bins determine, and the bins that need further refinement."""
    start_ranks = [0, *accumulate(b.size for b in bins)]
    quantiles, coarse_bins = [], set()

    def resolve_rank(rank: int) -> float | None:
        bin_index = bisect_right(start_ranks, rank) - 1
        value = bins[bin_index].value_at(rank - start_ranks[bin_index])
        if value is None:
            coarse_bins.add(bins[bin_index])
        return value

    for i in range(parts + 1 if bins else 0):
        rank, remainder = divmod((start_ranks[-1] - 1) * i, parts)
        lower = resolve_rank(rank)
        upper = resolve_rank(rank + 1 if remainder else rank)
        if lower is not None and upper is not None:
            quantiles.append(lower + (upper - lower) * (remainder / parts))
    return quantiles, coarse_bins


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], parts: int = 10
) -> dict[str, list[float]]:
    """Return linearly interpolated quantiles 0, 1/parts, ..., 1 of each column's finite values ([] if none)."""
    finite_df = df.select([finite_or_null(name).alias(name) for name in columns])
    histograms = _collect_histograms(
        finite_df, {name: _log_bin_sql(name) for name in columns}
    )
    while True:
        results = {
            name: _resolve_quantiles(histograms[name], parts) for name in columns
        }
        to_refine = {
            name: coarse_bins
            for name, (_, coarse_bins) in results.items()
            if coarse_bins
        }
        if not to_refine:
            return {name: quantiles for name, (quantiles, _) in results.items()}
        refined = _collect_histograms(
            finite_df, {c: _refined_bin_sql(c, sorted(to_refine[c])) for c in to_refine}
        )
        for name in to_refine:
            histograms[name] = sorted(
                [*set(histograms[name]) - to_refine[name], *refined[name]]
            )


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    parts: int = 10,
    rank_error: float = 0.001,
) -> DataFrame:
    """Return the finite value count ``n`` and approximate interior ``quantiles`` per group and ``feature``.

    Each quantile is an observed value within ``rank_error * n`` ranks of the exact quantile. Sketches are
    merged map-side, so this scales to any group size. ``quantiles`` is empty if there are no finite values.
    """
    probabilities = ", ".join(double_literal(i / parts) for i in range(1, parts))

    def build_summary_sql(name: str) -> str:
        quantiles = f"percentile_approx({quoted(name)}, array({probabilities}), {round(2 / rank_error)})"
        return f"struct(count({quoted(name)}) AS n, coalesce({quantiles}, array()) AS quantiles)"

    finite_df = df.select(*by, *[finite_or_null(name).alias(name) for name in columns])
    return aggregate_per_feature(
        coalesce_to_cores(finite_df),
        {name: build_summary_sql(name) for name in columns},
        by,
    )
