"""DataFrame reshaping helpers shared by other operators."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same schema, prepending a ``label_col`` column with each one's mapping key."""
    labelled_dfs = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def aggregate_per_feature(
    rows: DataFrame, agg_exprs: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and ``feature``, given a SQL struct of aggregates for each feature.

    All features are computed in a single aggregation, and only its small result is unpivoted.
    """
    wide_df = rows.groupBy(*by).agg(
        *[F.expr(sql).alias(name) for name, sql in agg_exprs.items()]
    )
    return wide_df.unpivot(list(by), None, "feature", "summary").select(
        *by, "feature", "summary.*"
    )


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed text, without re-evaluation in later filters and projections.

    Predicate pushdown inlines a regular column's expression into each filter. Filters on a generator's
    output cannot be pushed below it, so a single-row generator acts as an optimizer barrier.
    """
    return rows.select(
        "*",
        F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))),
    )
