import hashlib
import math
from collections import Counter

import pytest

from loyalens.operators import sampling
from tests.support import assert_rows_equal, physical_plan, collect_tuples


def sort_by_hash(ids, seed):
    return sorted(
        ids,
        key=lambda customer_id: hashlib.md5(
            f"{seed}:{customer_id}".encode()
        ).hexdigest(),
    )


def customers(spark, count, partitions=3):
    label_expr = (
        "CASE WHEN id % 7 = 0 THEN 1 WHEN id % 11 = 0 THEN NULL ELSE 0 END AS label"
    )
    return spark.range(0, count, numPartitions=partitions).selectExpr(
        "id AS customer_id", label_expr
    )


def test_sample_n_returns_up_to_n_rows_with_lowest_hashes(spark):
    assert [
        row[0] for row in collect_tuples(sampling.sample_n(customers(spark, 900), 5))
    ] == sort_by_hash(range(900), 42)[:5]
    assert sampling.sample_n(customers(spark, 3)).count() == 3


@pytest.mark.parametrize("count", [0, 1, 5, 7, 60_001])
def test_baseline_is_exactly_first_half_in_hash_order(spark, count):
    split_df = sampling.baseline_current_split(customers(spark, count))
    baseline_ids = {
        row[0] for row in collect_tuples(split_df.filter("split = 'baseline'"))
    }
    assert baseline_ids == set(sort_by_hash(range(count), 1)[: round(count / 2)])
    assert "Exchange" not in physical_plan(split_df)


def test_hash_cutoff_is_found_over_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_PREFIX_STEP", 1)
    monkeypatch.setattr(sampling, "_PREFIXES_PER_STEP", 16)
    df = customers(spark, 20_000)
    sample_df = df.filter(
        sampling.build_sample_predicate(df, lambda _: 1234, 5, "customer_id")
    )
    assert {row[0] for row in collect_tuples(sample_df)} == set(
        sort_by_hash(range(20_000), 5)[:1234]
    )


@pytest.mark.parametrize("count", [1, 2, 13, 50_003])
def test_stratified_split_is_exact_and_proportional(spark, count):
    rows = collect_tuples(
        sampling.train_test_split(customers(spark, count), stratify_by="label")
    )
    stratum_sizes = Counter(row[1] for row in rows)
    test_sizes = Counter(row[1] for row in rows if row[2] == "test")
    assert len(rows) == count and test_sizes.total() == math.ceil(count / 4)
    assert all(
        abs(test_sizes[label] - test_sizes.total() * size / count) < 1
        for label, size in stratum_sizes.items()
    )


def test_split_depends_on_seed_but_not_partitioning(spark):
    def collect_split(partitions, seed):
        return set(
            collect_tuples(
                sampling.train_test_split(customers(spark, 500, partitions), seed=seed)
            )
        )

    assert collect_split(1, 42) == collect_split(9, 42) != collect_split(1, 43)


def test_rows_with_same_key_are_assigned_to_same_split(spark):
    df = spark.range(30).selectExpr("id % 3 AS customer_id")
    assert sampling.baseline_current_split(df).distinct().count() == 3


def test_stratifying_by_high_cardinality_column_raises(spark):
    with pytest.raises(ValueError, match="Too many strata"):
        sampling.train_test_split(customers(spark, 100), stratify_by="customer_id")


def test_variant_assignment_is_balanced_independent_and_deterministic(spark):
    variants = {
        row[:2]: row[2]
        for row in collect_tuples(
            sampling.assign_variants(customers(spark, 10_000), ["a", "b"])
        )
    }
    assert abs(sum(variants["a", n] == "treatment" for n in range(10_000)) - 5000) < 250
    assert (
        abs(sum(variants["a", n] == variants["b", n] for n in range(10_000)) - 5000)
        < 250
    )
    subset = customers(spark, 20)
    assert_rows_equal(
        sampling.assign_variants(subset.union(subset), ["b"]),
        [("b", n, variants["b", n]) for n in range(20)],
    )
