"""Deterministic sampling, exact-size splits and experiment variant assignment.

Rows are ordered by a seeded digest of their key. Splits never sort or shuffle the rows: they count digests
by prefix to find a cutoff, then compare each row's digest against it.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyalens.functions.hashing import DIGEST_LENGTH, seeded_digest, seeded_uniform
from loyalens.runtime import collect_bounded

DEFAULT_MAX_STRATA = 50
_PREFIX_STEP = 3
_PREFIXES_PER_STEP = 16**_PREFIX_STEP
_ABOVE_ALL_DIGESTS = "g"


def sample_n(
    rows: DataFrame, n: int = 400, seed: int = 42, key: str = "customer_id"
) -> DataFrame:
    """Return the first ``n`` rows in ascending digest order. Each task emits only its local top ``n``."""
    return (
        rows.withColumn("_digest", seeded_digest(key, seed))
        .orderBy("_digest", key)
        .limit(n)
        .drop("_digest")
    )


def _map_stratum_values(stratum_col: Column, mapping: Mapping[Any, str]) -> Column:
    def add_case(acc: Column, stratum: Any) -> Column:
        return F.when(stratum_col.eqNullSafe(stratum), mapping[stratum]).otherwise(acc)

    return reduce(add_case, mapping, F.lit(None).cast("string"))


def _prefix_counts(
    digests: DataFrame, prefix_len: int, max_strata: int
) -> dict[Any, list[tuple[str, int]]]:
    counts_df = digests.groupBy("stratum", F.substring("digest", 1, prefix_len)).count()
    counts_by_stratum = defaultdict(list)
    for stratum, prefix, count in collect_bounded(
        counts_df, max_strata * _PREFIXES_PER_STEP, "stratum prefixes"
    ):
        counts_by_stratum[stratum].append((prefix, count))
    if len(counts_by_stratum) > max_strata:
        raise ValueError(f"Too many strata: the limit is {max_strata}.")
    return {
        stratum: sorted(counts_by_stratum[stratum])
        for stratum in sorted(counts_by_stratum, key=str)
    }


def _allocate_proportionally(sizes: Mapping[Any, int], total: int) -> dict[Any, int]:
    """Allocate ``total`` in proportion to ``sizes`` using the largest remainder method."""
    quotas = {
        stratum: divmod(total * size, sum(sizes.values()))
        for stratum, size in sizes.items()
    }
    unallocated = total - sum(base for base, _ in quotas.values())
    rounded_up = sorted(quotas, key=lambda stratum: -quotas[stratum][1])[:unallocated]
    return {
        stratum: base + (stratum in rounded_up) for stratum, (base, _) in quotas.items()
    }


def _find_cutoff_prefix(
    counts: Sequence[tuple[str, int]], remaining: int
) -> tuple[str, int, int]:
    """Return the first excluded row's prefix, that prefix's row count, and how many of its rows to include."""
    for prefix, count in counts:
        if remaining < count:
            return prefix, count, remaining
        remaining -= count
    return _ABOVE_ALL_DIGESTS, 0, 0


def build_sample_predicate(
    rows: DataFrame,
    sample_size_fn: Callable[[int], int],
    seed: int | str,
    key: str,
    stratify_by: str | None = None,
    max_strata: int = DEFAULT_MAX_STRATA,
) -> Column:
    """Build a predicate that selects the ``sample_size_fn(row count)`` rows with the smallest digests.

    With ``stratify_by``, each stratum is sampled proportionally. Rows that share a key are selected
    together, so the size is exact if keys are unique. Counts for every stratum are collected to the driver,
    so exceeding ``max_strata`` raises an error.
    """
    stratum_col = F.col(stratify_by) if stratify_by else F.lit("all")
    digests = rows.select(
        stratum_col.alias("stratum"), seeded_digest(key, seed).alias("digest")
    )

    prefix_len = _PREFIX_STEP
    counts = _prefix_counts(digests, prefix_len, max_strata)
    sizes = {
        stratum: sum(count for _, count in prefixes)
        for stratum, prefixes in counts.items()
    }
    remaining = _allocate_proportionally(sizes, sample_size_fn(sum(sizes.values())))
    cutoffs = {}
    while True:
        unresolved = {}
        for stratum, prefixes in counts.items():
            cutoffs[stratum], count, remaining[stratum] = _find_cutoff_prefix(
                prefixes, remaining[stratum]
            )
            if remaining[stratum]:
                unresolved[stratum] = count
        if not unresolved or prefix_len >= DIGEST_LENGTH:
            return seeded_digest(key, seed) < _map_stratum_values(stratum_col, cutoffs)
        prefix_len = (
            DIGEST_LENGTH
            if max(unresolved.values()) <= _PREFIXES_PER_STEP
            else prefix_len + _PREFIX_STEP
        )
        cutoff_prefix = _map_stratum_values(
            F.col("stratum"), {stratum: cutoffs[stratum] for stratum in unresolved}
        )
        counts = _prefix_counts(
            digests.filter(F.col("digest").startswith(cutoff_prefix)),
            prefix_len,
            max_strata,
        )


def train_test_split(
    rows: DataFrame,
    test_fraction: float = 0.25,
    seed: int = 42,
    key: str = "customer_id",
    stratify_by: str | None = None,
    max_strata: int = DEFAULT_MAX_STRATA,
) -> DataFrame:
    """Add a ``split`` column: ``test`` for ``test_fraction`` of the rows (rounded up), otherwise ``train``."""
    # Prefix the seed so the test set is independent of a sample drawn with the same seed.
    is_test = build_sample_predicate(
        rows,
        lambda n: math.ceil(n * test_fraction),
        f"split-{seed}",
        key,
        stratify_by,
        max_strata,
    )
    return rows.withColumn("split", F.when(is_test, "test").otherwise("train"))


def baseline_current_split(
    rows: DataFrame,
    baseline_fraction: float = 0.5,
    seed: int = 1,
    key: str = "customer_id",
) -> DataFrame:
    """Add ``split``: ``baseline`` for ``baseline_fraction`` of the rows (rounded half-even), otherwise ``current``."""
    is_baseline = build_sample_predicate(
        rows, lambda n: round(n * baseline_fraction), seed, key
    )
    return rows.withColumn(
        "split", F.when(is_baseline, "baseline").otherwise("current")
    )


def assign_variants(
    customers: DataFrame, experiment_ids: Sequence[str], treatment_fraction: float = 0.5
) -> DataFrame:
    """Assign each customer a variant per experiment by hashing only the experiment and customer IDs."""
    is_treated = (
        seeded_uniform("customer_id", F.col("experiment_id")) < treatment_fraction
    )
    return (
        customers.select("customer_id")
        .distinct()
        .select(
            F.explode(F.lit(list(experiment_ids))).alias("experiment_id"), "customer_id"
        )
        .withColumn("variant", F.when(is_treated, "treatment").otherwise("control"))
    )
