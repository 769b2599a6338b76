"""Joins and intermediate tables that stay bounded in size under heavy data skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyalens.runtime import materialize, session_settings

# Tables with a few numeric columns are broadcast up to this row count. Larger ones use a shuffle join.
MAX_BROADCAST_ROWS = 500_000

# One salt per bit of a long.
_NUM_SALTS = 64


def materialise(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to the shared folder, clean up its upstream shuffle files, and read it back."""
    with session_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df, folder)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow, materialised DataFrame and add a broadcast hint if it is within ``MAX_BROADCAST_ROWS``."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def _salt(member_col: str) -> Column:
    return F.pmod(F.xxhash64(member_col), _NUM_SALTS).cast("int")


def salt_bitmask(member_col: str) -> Column:
    """Return the ``salts`` aggregate: a bitmask of the salts that a group's ``member_col`` values hash to."""
    return F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), _salt(member_col))
    ).alias("salts")


def join_group_aggregates(
    df: DataFrame, agg_df: DataFrame, group_col: str, member_col: str
) -> DataFrame:
    """Join rows to their group's aggregates with a salted inner join. ``agg_df`` must include ``salt_bitmask(member_col)``.

    A large group is split across 64 salts, and further by Spark's skew join handling. Aggregates are replicated only
    for the salts in use, so small groups add no overhead and hot keys do not need to be detected.
    """
    used_salts = F.filter(
        F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)),
        lambda salt: F.getbit("salts", salt) == 1,
    )
    replicated = agg_df.withColumn("salt", F.explode(used_salts)).drop("salts")
    return (
        df.withColumn("salt", _salt(member_col))
        .join(replicated.hint("merge"), [group_col, "salt"])
        .drop("salt")
    )


def with_group_aggregates(
    df: DataFrame, group_col: str, member_col: str, **aggregates: Column
) -> DataFrame:
    """Add aggregates like a window partitioned by ``group_col``, without sending a whole group to one task."""
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return join_group_aggregates(
        df,
        df.groupBy(group_col).agg(*agg_exprs, salt_bitmask(member_col)),
        group_col,
        member_col,
    )
