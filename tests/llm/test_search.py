import random

import pytest
from pyspark.sql import functions as F

from loyalens.llm.search import quantise, top_k_inner_products
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    create_df,
    physical_plan,
    collect_tuples,
)

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    hits = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), n)
            for n, vector in candidates
            if n != query_id
        ]
        hits += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(sorted(scores)[:k], 1)
        ]
    return hits


@pytest.mark.parametrize("magnitude", [1, 10**6, 10**9])
def test_tiled_search_with_deep_merge_tree_matches_brute_force(spark, magnitude):
    rng = random.Random(magnitude)
    rows = [
        (n, [rng.randint(-magnitude, magnitude) for _ in range(4)]) for n in range(200)
    ]
    rows += [(n, rows[0][1]) for n in range(200, 300)]
    actual = top_k_inner_products(
        create_df(spark, VECTOR_SCHEMA, rows[::5]),
        create_df(spark, VECTOR_SCHEMA, rows),
        5,
        True,
        150,
        fan_in=3,
    )
    assert_rows_equal(actual, brute_force_top_k(rows[::5], rows, 5))
    assert "Broadcast" not in physical_plan(
        actual
    ) and "Cartesian" not in physical_plan(actual)


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (2, [3]), (3, []), (4, [-1, -1, 7])]
    df = create_df(
        spark, VECTOR_SCHEMA, [*valid_rows, (None, [9, 9]), (5, None), (6, [1, None])]
    ).selectExpr("*", "0 AS shard")
    assert_rows_equal(
        top_k_inner_products(df, df, 10),
        brute_force_top_k(dict(valid_rows).items(), valid_rows, 10),
    )
    assert_rows_equal(
        top_k_inner_products(df.filter("vec_id = 1"), df, 1, skip_own_id=False),
        [(1, 1, 1, 5)],
    )


def test_clamps_scores_on_long_overflow(spark):
    df = create_df(spark, VECTOR_SCHEMA, [(1, [2**62]), (2, [2**62]), (3, [-(2**62)])])
    assert_rows_equal(
        top_k_inner_products(df.limit(1), df, 2),
        [(1, 1, 2, 2**63 - 1), (1, 2, 3, 1 - 2**63)],
    )


def test_empty_tables_and_single_vector(spark):
    empty_df = create_df(spark, VECTOR_SCHEMA, [])
    single_df = create_df(spark, VECTOR_SCHEMA, [(1, [1])])
    for queries, candidates in (
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ):
        assert top_k_inner_products(queries, candidates, 5).collect() == []


def test_quantise_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    df = create_df(
        spark,
        "x array<float>",
        [([0.5, -0.001, 0.999],), ([NAN],), ([1.0, -INF],), ([None, 1.0],), (None,)],
    )
    assert collect_tuples(df.select(quantise(F.col("x")))) == [
        ([128, -1, 255],),
        *[(None,)] * 4,
    ]
