"""Join helpers that handle skewed keys."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyalens.runtime import (
    fits_broadcast,
    coalesce_to_cores,
    materialize,
    get_shuffle_partitions,
)

# Keys with at least this share of the rows are salted, so there are at most 1 / share hot keys.
HOT_KEY_SHARE = 0.002
_SAMPLE_FRACTION = 0.01
# A key sampled fewer times than this has only a few hundred rows, even if it dominates a small table.
_MIN_SAMPLE_HITS = 5
MAX_BROADCAST_IDS = 2_000_000
_ID_COUNT_ERROR = 0.05


def join_per_customer(
    df: DataFrame,
    *others: DataFrame,
    how: str = "left",
    on: Sequence[str] = ("customer_id",),
) -> DataFrame:
    """Inner or outer join DataFrames that each have one row per customer, and therefore no key skew.

    All inputs grow with the data, and aggregated inputs are already partitioned by the join key, which a sort-merge
    join reuses. Without the hint, Spark would broadcast them based on the compressed size of their sources.
    """
    return reduce(
        lambda joined, other: joined.join(other.hint("merge"), list(on), how),
        others,
        df,
    )


def hot_keys(df: DataFrame, key: str) -> list:
    """Detect hot keys, possibly including null, from a sample. Sampling error affects skew, never correctness."""
    sample = coalesce_to_cores(df.select(key).sample(_SAMPLE_FRACTION, seed=0))
    counts = sample.rollup(key).agg(
        F.count("*").alias("hits"), F.grouping(key).alias("is_total")
    )
    ranked = counts.orderBy(F.desc("is_total"), F.desc("hits")).take(
        1 + round(1 / HOT_KEY_SHARE)
    )
    if not ranked:
        return []
    total, *top_counts = ranked
    return [
        row[key]
        for row in top_counts
        if row.hits >= max(HOT_KEY_SHARE * total.hits, _MIN_SAMPLE_HITS)
    ]


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    hot_values: list | None = None,
) -> DataFrame:
    """Shuffle join that salts hot and null keys, replicating each hot key's lookup rows for every salt value.

    The salt is a hash of the row and its input partition id, so exact duplicates are also spread across partitions.
    Unlike a random salt, it is deterministic across task retries.
    """
    num_salts = 4 * get_shuffle_partitions(df.sparkSession)
    is_hot = F.col(key).isin(hot_keys(df, key) if hot_values is None else hot_values)
    hash_bucket = F.pmod(F.hash(F.spark_partition_id(), *df.columns), num_salts)
    row_salt = F.when(is_hot | F.isnull(key), hash_bucket).otherwise(0)
    lookup_salts = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    return (
        df.withColumn("_salt", row_salt)
        .join(lookup.withColumn("_salt", F.explode(lookup_salts)), [key, "_salt"], how)
        .drop("_salt")
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    hot_values: list | None = None,
) -> DataFrame:
    """Inner, left, semi or anti join ``df`` to a ``lookup`` that has at most one row per key.

    If the lookup fits the session's broadcast threshold, Spark picks the join strategy. Otherwise hot keys are
    salted, because AQE skew join handling does not apply when one side of the join is an aggregate.

    Pass ``hot_values`` to reuse a precomputed ``hot_keys`` result. An empty list disables salting, so data
    already partitioned by the join key is not reshuffled.
    """
    if hot_values == [] or fits_broadcast(lookup):
        return df.join(lookup, key, how)
    return salted_join(df, lookup, key, how, hot_values)


def find_orphan_customer_ids(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each non-null ``customer_id`` in ``df`` that is missing from ``customers``, with its ``row_count``."""
    id_counts = (
        df.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(F.count("*").alias("row_count"))
    )
    registered_ids = (
        customers.select("customer_id").distinct().withColumn("_listed", F.lit(True))
    )
    # Avoid an anti join: Spark may push it below the aggregate, where the data is still skewed.
    return (
        join_per_customer(id_counts, registered_ids)
        .filter("_listed IS NULL")
        .drop("_listed")
    )


def with_registration_flag(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``is_registered``: whether the row's ``customer_id`` is in ``customers``. False for null ids.

    When the registered ids are too large to broadcast, the orphan ids usually still fit. In that case they are
    computed from the id column alone and used as the lookup instead, which avoids shuffling the full rows.
    """
    lookup_ids = customers.select("customer_id").distinct()
    is_registered = F.isnotnull("_listed")
    if not fits_broadcast(lookup_ids):
        lookup_ids = materialize(
            find_orphan_customer_ids(df, customers).select("customer_id")
        )
        is_registered = F.isnull("_listed") & F.isnotnull("customer_id")
    joined = join_lookup(
        df, lookup_ids.withColumn("_listed", F.lit(True)), "customer_id", "left"
    )
    return joined.select(*df.columns, is_registered.alias("is_registered"))


def id_summary() -> list[Column]:
    """Build aggregates for the ``lowest`` and ``highest`` customer id and the distinct count ``ids``, including null.

    The count is approximate so that it can be observed during a write, and is padded by three standard errors.
    """
    approx_count = F.approx_count_distinct(F.xxhash64("customer_id"), _ID_COUNT_ERROR)
    return [
        F.floor(approx_count * (1 + 3 * _ID_COUNT_ERROR)).alias("ids"),
        F.min("customer_id").alias("lowest"),
        F.max("customer_id").alias("highest"),
    ]


def batch_with_registration(
    batch: DataFrame,
    registered_ids: DataFrame,
    max_broadcast_ids: int = MAX_BROADCAST_IDS,
    *,
    summary: Mapping[str, int | None] | None = None,
    scratch: str | None = None,
) -> DataFrame:
    """Like ``with_registration_flag``, for a stored batch that is small relative to the distinct ``registered_ids``.

    If the batch has at most ``max_broadcast_ids`` ids, they are broadcast to filter ``registered_ids``, so neither
    side is shuffled. For larger batches the orphan ids are broadcast instead. If those also exceed the limit,
    this falls back to a salted join.

    Two optional arguments each save a scan of the batch: ``summary``, the ``id_summary`` observed when the batch was
    written, and ``scratch``, a new directory where orphan ids are materialized before being counted and broadcast.
    """
    summary = summary or batch.agg(*id_summary()).first()
    is_in_range = F.col("customer_id").between(summary["lowest"], summary["highest"])
    ids_in_range = registered_ids.filter(is_in_range).withColumn("_listed", F.lit(True))
    is_registered = F.isnotnull("_listed")
    if summary["ids"] <= max_broadcast_ids:
        matched_ids = ids_in_range.join(
            F.broadcast(batch.select("customer_id").distinct()),
            "customer_id",
            "left_semi",
        )
        joined = batch.join(F.broadcast(matched_ids), "customer_id", "left")
    else:
        orphan_ids = find_orphan_customer_ids(batch, ids_in_range).select(
            "customer_id", F.lit(True).alias("_listed")
        )
        if scratch:
            orphan_ids = materialize(orphan_ids, scratch)
        if orphan_ids.count() <= max_broadcast_ids:
            joined = batch.join(F.broadcast(orphan_ids), "customer_id", "left")
            is_registered = F.isnull("_listed") & F.isnotnull("customer_id")
        else:
            joined = salted_join(batch, ids_in_range, "customer_id", "left")
    return joined.select(*batch.columns, is_registered.alias("is_registered"))


def orphan_rows(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the rows whose ``customer_id`` is null or not in ``customers``."""
    return (
        with_registration_flag(df, customers)
        .filter("NOT is_registered")
        .drop("is_registered")
    )
