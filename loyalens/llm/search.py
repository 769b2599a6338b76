"""Exact top-k search by inner product.

Queries are hash-partitioned into blocks and candidates into shards. Each (block, shard) pair forms a tile of bounded
size, processed by a matrix multiplication followed by a partial selection. The per-query results of the tiles are
then merged by tree aggregation. Neither side is broadcast, so both can be arbitrarily large.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyalens.llm.arrays import to_list_array, sizes_to_offsets
from loyalens.runtime import run_concurrently, get_shuffle_partitions

_MAX_SCORES_PER_BATCH = 1 << 20
_LONG_MAX = 2**63 - 1


def quantise(vector: Column, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite component."""
    values = vector.cast("array<double>")
    is_valid = F.forall(values, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False)))
    return F.when(is_valid, F.transform(values, lambda x: F.floor(x * scale)))


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    block_values: int = 1 << 20,
    fan_in: int = 32,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties are broken by lowest id.
    Scores are exact, but are clamped to the range of a long. Rows with a null id, vector or component are dropped,
    and shorter vectors are zero-padded. Queries are deduplicated by id, keeping the minimum vector, while duplicate
    candidate rows are ranked separately.

    Each block or shard holds about ``block_values`` components, and ``fan_in`` result lists are merged at a time.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and the fan-in at least 2.")
    spark = queries.sparkSession
    queries, candidates = _filter_valid_vectors(queries), _filter_valid_vectors(
        candidates
    )
    num_blocks, num_shards = run_concurrently(
        spark,
        lambda: _block_count(queries, block_values),
        lambda: _block_count(candidates, block_values),
    )
    num_shards = max(num_shards, spark.sparkContext.defaultParallelism // num_blocks)

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        bucketed = df.withColumn(
            bucket_col, F.pmod(F.xxhash64("vec_id", "vector"), num_buckets).cast("int")
        )
        replicated = bucketed.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        num_partitions = min(
            num_blocks * num_shards,
            max(get_shuffle_partitions(spark), num_blocks, num_shards),
        )
        return replicated.repartition(num_partitions, "block", "shard").groupBy(
            "block", "shard"
        )

    query_tiles = group_by_tile(
        queries.groupBy("vec_id").agg(F.min("vector").alias("vector")),
        "block",
        num_blocks,
        "shard",
        num_shards,
    )
    top_k = query_tiles.cogroup(
        group_by_tile(candidates, "shard", num_shards, "block", num_blocks)
    ).applyInArrow(
        lambda block, shard: _search_tile(block, shard, k, skip_own_id),
        "query_id long, shard int, best array<struct<negated_score: long, vec_id: long>>",
    )
    while num_shards > 1:
        merged = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k)
        top_k = top_k.groupBy(
            "query_id", F.floor(F.col("shard") / fan_in).alias("shard")
        ).agg(merged.alias("best"))
        num_shards = math.ceil(num_shards / fan_in)
    ranked = top_k.select("query_id", F.posexplode("best").alias("place", "hit"))
    return ranked.selectExpr(
        "query_id", "place + 1 AS rank", "hit.vec_id", "-hit.negated_score AS score"
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed_df.filter("vec_id IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")


def _block_count(df: DataFrame, block_values: int) -> int:
    """Return the number of blocks, sized for the longest vector because each block is padded to its longest."""
    num_rows, max_dim = df.agg(F.count("*"), F.max(F.size("vector"))).first()
    return max(
        min(math.ceil(num_rows * ((max_dim or 0) + 1) / block_values), num_rows), 1
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _cast_to_exact_dtype(
    block: pa.Table, shard: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return both matrices in the fastest dtype that represents every partial sum of their product exactly."""
    left = _to_matrix(block["vector"])
    right = _to_matrix(shard["vector"])
    dim = min(left.shape[1], right.shape[1])
    bound = dim * math.prod(
        max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
        for matrix in (left, right)
    )
    dtype = np.float32 if bound <= 2**24 else np.float64 if bound <= 2**53 else object
    return left[:, :dim].astype(dtype), right[:, :dim].astype(dtype)


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    queries, candidates = _cast_to_exact_dtype(block, shard)
    hits = [np.zeros((3, 0), np.int64)]
    batch_size = max(_MAX_SCORES_PER_BATCH // max(len(candidate_ids), 1), 1)
    for start in range(0, len(query_ids) if len(candidate_ids) else 0, batch_size):
        scores = queries[start : start + batch_size] @ candidates.T
        if scores.dtype == object:
            scores = scores.clip(-_LONG_MAX, _LONG_MAX)
        if skip_own_id:
            scores[query_ids[start : start + batch_size, None] == candidate_ids] = (
                -math.inf
            )
        rows, columns = _top_k_indices(scores, min(k, len(candidate_ids)))
        hits.append(
            np.array(
                [
                    rows + start,
                    -scores[rows, columns].astype(np.int64),
                    candidate_ids[columns],
                ]
            )
        )

    hits = np.hstack(hits)
    rows, *fields = hits[:, np.lexsort(hits[::-1])]
    top_k = pa.StructArray.from_arrays(fields, ["negated_score", "vec_id"])
    sizes = np.bincount(rows, minlength=len(query_ids))
    return pa.table(
        {
            "query_id": query_ids,
            "shard": block["shard"],
            "best": to_list_array(top_k, sizes_to_offsets(sizes)),
        }
    )


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``k`` finite scores without sorting. Ties are broken by lowest column."""
    cutoffs = np.partition(scores, -k, axis=1)[:, -k]
    rows, columns = np.divmod(
        np.flatnonzero(scores >= cutoffs[:, None]), scores.shape[1]
    )
    is_tied = scores[rows, columns] == cutoffs[rows]
    cumulative_ties = sizes_to_offsets(is_tied)
    tie_rank = (
        cumulative_ties[1:]
        - cumulative_ties[np.searchsorted(rows, np.arange(len(scores)))][rows]
    )
    remaining_slots = k - np.bincount(rows[~is_tied], minlength=len(scores))
    is_selected = (~is_tied | (tie_rank <= remaining_slots[rows])) & (
        scores[rows, columns] > -math.inf
    )
    return rows[is_selected], columns[is_selected]
