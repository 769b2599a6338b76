"""Resample corpus sources to target weights using only built-in Spark expressions.

Sizes are summed per source and each source is assigned a sampling rate. Every document is emitted ``floor(rate)``
times, plus once more with probability equal to the fractional part of the rate. Sampling is based on a hash of the
seed and the id, so it is deterministic across reruns and task retries.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loyalens.functions.hashing import seeded_uniform
from loyalens.llm.corpus import temp_column_name, text_or_empty
from loyalens.llm.shuffles import join_group_aggregates, salt_bitmask
from loyalens.runtime import materialize, staged

# Takes a DataFrame with one row per ``source`` and adds a ``weight`` column.
WeightFunction = Callable[[DataFrame], DataFrame]

_BYTES_PER_RATE = 64


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Null text counts as 0."""
    return F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def sampling_key() -> Column:
    """Return the key hashed for sampling: ``doc_id``, or the MD5 of the text when the id is null."""
    return F.coalesce(F.col("doc_id").cast("string"), F.md5(text_or_empty()))


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. The ``None`` key sets the weight of the null source."""
    map_args = [
        F.lit(item)
        for name, weight in weights.items()
        if name is not None
        for item in (name, float(weight))
    ]
    weight_by_name = F.try_element_at(
        F.create_map(*map_args).cast("map<string, double>"), F.col("source")
    )
    weight = F.coalesce(
        F.when(F.isnull("source"), weights.get(None)), weight_by_name, F.lit(default)
    )
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        # Ids are consecutive within a partition but have gaps between them. The window sees only one row per partition.
        index_cols = {
            "part": F.spark_partition_id(),
            "number": F.monotonically_increasing_id(),
        }
        indexed = materialize(
            sources.orderBy(F.asc_nulls_last("source")).withColumns(index_cols)
        )
        partitions = indexed.groupBy("part").agg(
            F.count("*").alias("size"), F.min("number").alias("first")
        )
        offset = F.sum("size").over(Window.orderBy("part")) - F.col("size")
        with_offsets = indexed.join(
            partitions.select("part", (offset - F.col("first")).alias("shift")), "part"
        )
        cycle_index = ((F.col("number") + F.col("shift")) % len(cycle)).cast("int")
        return with_offsets.select(
            *sources.columns,
            F.lit([float(weight) for weight in cycle])[cycle_index].alias("weight")
        )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    size: Column | None = None,
    share: float = 1.0,
    max_repeats: float = 3.0,
) -> DataFrame:
    """Compute the ``source_size``, ``weight``, ``target`` size and sampling ``rate`` of each ``source``.

    ``size`` is the document size expression and defaults to the word count. The budget, ``share`` of the total
    size, is allocated to sources by weight. Each target is capped at ``max_repeats`` times its source's size, and
    the excess is redistributed to the other sources. Null is treated as a regular source. A source with no size or
    weight gets a target and rate of 0.
    """
    size = word_count() if size is None else size
    totals = docs.groupBy("source").agg(
        F.coalesce(F.sum(size), F.lit(0)).alias("source_size"), salt_bitmask("doc_id")
    )
    with staged(totals) as source_sizes:
        sources = weight_fn(source_sizes)
        size_cap = F.when(
            F.col("weight") > 0, F.col("source_size") * float(max_repeats)
        ).otherwise(0.0)
        size_per_weight = _solve_size_per_weight(sources, size_cap, share)
        target = F.greatest(
            F.least(size_cap, size_per_weight * F.col("weight")), F.lit(0.0)
        )
        rate = F.coalesce(F.try_divide(target, F.col("source_size")), F.lit(0.0))
        return materialize(sources.withColumns({"target": target, "rate": rate}))


def join_mix_plan(
    docs: DataFrame,
    plan: DataFrame,
    output_col: str,
    max_broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Join each document to its source's plan row, added as the struct column ``output_col``.

    ``plan`` must be the ``plan_mix`` result for these documents. It is broadcast if its measured size is within
    ``max_broadcast_bytes``. Otherwise the join key is salted for large sources.
    """
    join_key = F.struct("source").alias("key")
    keyed_docs = docs.select(join_key, "doc_id", F.struct("*").alias("row"))
    keyed_plan = plan.select(
        join_key,
        "salts",
        F.struct("source_size", "weight", "target", "rate").alias("plan"),
    )
    plan_bytes = (
        plan.agg(
            F.sum(F.coalesce(F.octet_length("source"), F.lit(0)) + _BYTES_PER_RATE)
        ).first()[0]
        or 0
    )
    if plan_bytes <= max_broadcast_bytes:
        joined = keyed_docs.join(F.broadcast(keyed_plan), "key")
    else:
        joined = join_group_aggregates(keyed_docs, keyed_plan, "key", "doc_id")
    temp_col = temp_column_name()
    return (
        joined.select("row.*", F.col("plan").alias(temp_col))
        .withColumn(output_col, F.col(temp_col))
        .drop(temp_col)
    )


def resample_documents(
    docs: DataFrame, plan: DataFrame, seed: int = 0, key: Column | None = None
) -> DataFrame:
    """Emit each row unchanged zero or more times, according to the ``plan_mix`` result for these documents.

    Duplicate rows are counted and emitted individually. Rows with the same ``key`` (default: ``sampling_key``) get
    the same random value, so rows with a null id are sampled independently unless their texts are equal.
    """
    plan_col = temp_column_name()
    copy_col = temp_column_name()
    rate = F.col(plan_col)["rate"]
    random_value = seeded_uniform(sampling_key() if key is None else key, seed)
    n_copies = F.floor(rate) + (random_value < rate - F.floor(rate)).cast("int")
    resampled = join_mix_plan(docs, plan, plan_col).withColumn(
        copy_col, F.explode(F.array_repeat(F.lit(0), n_copies.cast("int")))
    )
    return resampled.drop(plan_col, copy_col)


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    size: Column | None = None,
    share: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Run ``plan_mix``, then ``resample_documents``. Null text has size 0, and an empty corpus gives an empty mix."""
    return resample_documents(
        docs, plan_mix(docs, weight_fn, size, share, max_repeats), seed
    )


def _solve_size_per_weight(sources: DataFrame, size_cap: Column, share: float) -> float:
    """Solve for the target size per unit of weight, iteratively redistributing the excess of capped sources."""
    size_per_weight, prev_n_uncapped = 0.0, None
    while True:
        is_uncapped = (F.col("weight") > 0) & (
            size_per_weight * F.col("weight") < size_cap
        )
        remaining_budget = share * F.sum("source_size") - F.sum(
            F.when(is_uncapped, 0.0).otherwise(size_cap)
        )
        uncapped_weight = F.sum(F.when(is_uncapped, F.col("weight")))
        n_uncapped, next_estimate = sources.agg(
            F.count_if(is_uncapped), remaining_budget / uncapped_weight
        ).first()
        if n_uncapped in (0, prev_n_uncapped):
            return size_per_weight
        size_per_weight = max(size_per_weight, next_estimate)
        prev_n_uncapped = n_uncapped
