import pytest
from pyspark.sql import functions as F

from loyalens.operators.joins import (
    batch_with_registration,
    hot_keys,
    join_lookup,
    orphan_rows,
    find_orphan_customer_ids,
    with_registration_flag,
)
from loyalens.runtime import session_settings
from tests.support import assert_rows_equal, create_df, physical_plan, collect_tuples


@pytest.fixture
def without_broadcasts(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows are identical and a sixth have null keys."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 = 1 THEN NULL ELSE id END AS customer_id"
    return spark.range(0, 30_000, numPartitions=32).selectExpr(key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, without_broadcasts, skewed, how):
    lookup = spark.range(5, 20_000).selectExpr("id AS customer_id", "-id AS answer")
    joined = join_lookup(skewed, lookup, "customer_id", how)
    assert "_salt" in physical_plan(joined)
    assert_rows_equal(joined, skewed.join(lookup, "customer_id", how))


@pytest.mark.parametrize("in_one_partition", [False, True])
def test_salting_spreads_hot_key_across_partitions(
    spark, without_broadcasts, skewed, in_one_partition
):
    if in_one_partition:
        skewed = spark.range(0, 30_000, numPartitions=1).selectExpr(
            "IF(id % 3 = 0, 7, id) AS customer_id", "id"
        )
    assert 7 in hot_keys(skewed, "customer_id")
    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        joined = join_lookup(
            skewed, spark.range(30_000).toDF("customer_id"), "customer_id", "left"
        )
        partition_sizes = [
            size
            for _, size in collect_tuples(
                joined.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert max(partition_sizes) < 0.2 * sum(partition_sizes)


def test_hot_keys_returns_only_high_frequency_keys(spark, skewed):
    assert hot_keys(skewed, "customer_id") == [7, None]
    assert hot_keys(spark.range(30_000).selectExpr("7 AS id"), "id") == [7]
    assert [hot_keys(spark.range(size), "id") for size in (0, 3000, 1_000_000)] == [
        [],
        [],
        [],
    ]


def test_find_orphan_customer_ids_aggregates_before_join(spark, skewed):
    orphan_ids = find_orphan_customer_ids(
        skewed, spark.range(8, 30_000).toDF("customer_id")
    )
    plan = physical_plan(orphan_ids)
    assert (
        plan.index("SortMergeJoin") < plan.index("count(1)") and "Broadcast" not in plan
    )
    assert_rows_equal(orphan_ids, [(2, 1), (4, 1), (5, 1), (7, 10_000)])


def test_small_lookup_is_broadcast(spark, skewed):
    plan = physical_plan(
        join_lookup(skewed, spark.range(9).toDF("customer_id"), "customer_id")
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


@pytest.mark.parametrize(
    "limit",
    [-1, "20k", "10m"],
    ids=["neither fits", "unknown ids fit", "register fits"],
)
def test_duplicate_customers_do_not_fan_out_and_null_keys_are_orphans(spark, limit):
    df = create_df(spark, "id int, customer_id bigint", [(1, 1), (2, -2), (3, None)])
    customers = spark.range(50_000).selectExpr("nullif(id DIV 2, 0) AS customer_id")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        flagged = with_registration_flag(df, customers)
        assert ("BroadcastHashJoin" in physical_plan(flagged)) == (limit != -1)
        assert_rows_equal(flagged, [(1, 1, True), (2, -2, False), (3, None, False)])
        assert_rows_equal(orphan_rows(df, customers), [(2, -2), (3, None)])


@pytest.mark.parametrize("max_broadcast_ids", [3, 2])
def test_customers_are_shuffled_only_when_batch_exceeds_broadcast_limit(
    spark, without_broadcasts, max_broadcast_ids
):
    batch = create_df(
        spark, "id int, customer_id bigint", [(1, 1), (2, -2), (3, None), (4, 1)]
    )
    flagged = batch_with_registration(
        batch, spark.range(50_000).toDF("customer_id"), max_broadcast_ids
    )
    assert ("SortMergeJoin" in physical_plan(flagged)) == (max_broadcast_ids == 2)
    assert_rows_equal(
        flagged, [(1, 1, True), (2, -2, False), (3, None, False), (4, 1, True)]
    )


@pytest.mark.parametrize("max_broadcast_ids", [2, 1])
def test_large_batch_is_shuffled_only_when_orphan_ids_exceed_broadcast_limit(
    spark, without_broadcasts, max_broadcast_ids
):
    batch = create_df(
        spark,
        "id int, customer_id bigint",
        [(1, 1), (2, -2), (3, None), (4, 7), (5, -3)],
    )
    flagged = batch_with_registration(
        batch, spark.range(50_000).toDF("customer_id"), max_broadcast_ids
    )
    assert ("_salt" in physical_plan(flagged)) == (max_broadcast_ids == 1)
    assert_rows_equal(
        flagged,
        [(1, 1, True), (2, -2, False), (3, None, False), (4, 7, True), (5, -3, False)],
    )
