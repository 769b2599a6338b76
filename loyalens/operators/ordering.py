"""Distributed running totals that avoid a single-partition sort."""

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loyalens.runtime import materialize, get_shuffle_partitions

_SAMPLES_PER_RANGE = 100


def with_descending_running_totals(
    df: DataFrame, order: str, count_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a running total ``<count>_so_far`` by descending ``order``, and a group total ``<count>_in_all``.

    ``order`` must be a double column that is unique within each group and never null or NaN.

    Rows are bucketed into ranges of similar size. Each range gets a leading offset row holding the sum
    of all higher ranges, so a window partitioned by range yields running totals for the whole group.
    Range boundaries are estimated from a sample, which affects partition balance but not the result.
    """
    df = materialize(df)
    num_ranges = 4 * get_shuffle_partitions(df.sparkSession)
    sample_df = df.sample(
        min(1.0, _SAMPLES_PER_RANGE * num_ranges / max(df.count(), 1)), seed=0
    )
    boundaries = sample_df.approxQuantile(
        order, [i / num_ranges for i in range(1, num_ranges)], 0.25 / num_ranges
    )
    splits = sorted({float("-inf"), 0.0, *boundaries, float("inf")})
    bucketed_df = Bucketizer(
        splits=splits, inputCol=order, outputCol="_range"
    ).transform(df)

    # This window processes one row per range, so it stays small even without partition columns.
    group_window = Window.partitionBy(*by).orderBy(F.desc("_range"))
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    range_sums = bucketed_df.groupBy(*by, "_range").agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )
    range_offsets = range_sums.select(
        *by,
        "_range",
        *[F.sum(name).over(full_window).alias(f"{name}_in_all") for name in count_cols],
        *[F.sum(name).over(preceding_window).alias(name) for name in count_cols],
    )

    running_window = (
        Window.partitionBy(*by, "_range")
        .orderBy(F.desc_nulls_first(order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = bucketed_df.unionByName(range_offsets, allowMissingColumns=True).select(
        *df.columns,
        *[
            F.sum(name).over(running_window).alias(f"{name}_so_far")
            for name in count_cols
        ],
        *[
            F.first(f"{name}_in_all").over(running_window).alias(f"{name}_in_all")
            for name in count_cols
        ],
    )
    return totals.filter(F.isnotnull(order))
