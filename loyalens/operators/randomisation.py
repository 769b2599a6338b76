"""Randomisation checks (sample ratio mismatch, covariate balance) to run before analysing an experiment."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loyalens.functions.normal import two_sided_p_value
from loyalens.functions.numeric import finite_or_null
from loyalens.operators.cleaning import dedupe_facts
from loyalens.operators.joins import hot_keys, join_lookup, join_per_customer
from loyalens.schemas import CUSTOMERS, NUMERIC_FEATURES

_GROUPS = {
    "control_only": "in_control AND NOT in_treatment",
    "treatment_only": "in_treatment AND NOT in_control",
    "both_arms": "in_control AND in_treatment",
    "neither_arm": "NOT (in_control OR in_treatment)",
    "unregistered": "is_registered IS NULL",
    "without_outcome": "NOT has_outcome",
}


def _standardised_mean_difference(feature: str) -> Column:
    """Return the absolute standardised mean difference, or null if an arm is empty or both are constant."""
    arms = [
        F.when(F.expr(_GROUPS[arm]), finite_or_null(feature))
        for arm in ("control_only", "treatment_only")
    ]
    control, treatment = arms
    has_variance = (F.min(control) < F.max(control)) | (
        F.min(treatment) < F.max(treatment)
    )
    pooled_stddev = F.sqrt((F.var_pop(control) + F.var_pop(treatment)) / 2)
    return F.when(
        has_variance,
        F.try_divide(F.abs(F.avg(treatment) - F.avg(control)), pooled_stddev),
    )


def _enrolments(exposures: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Aggregate exposures to one row per customer and experiment, with arm and outcome flags.

    String min/max uses a sort-based aggregate, so each task buffers the rows once, already sorted for a
    sort-merge join.
    """
    arm = F.expr("IF(variant IN ('control', 'treatment'), variant, NULL)")
    return exposures.groupBy("customer_id", "experiment_id", *extra_group_cols).agg(
        F.min(arm).eqNullSafe("control").alias("in_control"),
        F.max(arm).eqNullSafe("treatment").alias("in_treatment"),
        F.expr("count_if(converted IN (0, 1)) > 0 AS has_outcome"),
    )


def _dedupe_features(features: DataFrame) -> DataFrame:
    """Deduplicate the numeric feature rows. Unlike ``distinct``, this shares its shuffle with the join."""
    window = Window.partitionBy("customer_id").orderBy(*NUMERIC_FEATURES)
    flagged_df = features.withColumn(
        "_is_copy", F.row_number().over(window) > F.rank().over(window)
    )
    return flagged_df.filter("NOT _is_copy").select("customer_id", *NUMERIC_FEATURES)


def audit_randomisation(
    exposures: DataFrame, customers: DataFrame, features: DataFrame
) -> DataFrame:
    """Return distinct customer counts by arm and data issue, plus balance statistics, for each experiment.

    ``split_p_value`` tests for a 50/50 split among customers in exactly one arm. ``max_imbalance`` is the
    largest standardised mean difference between those two groups across the numeric features.
    """
    # Window deduplication shares the sort-merge join's sort; ``distinct`` would buffer the IDs a second time.
    registered_df = dedupe_facts(
        customers.select("customer_id", F.lit(True).alias("is_registered")), CUSTOMERS
    )
    hot_ids = hot_keys(exposures, "customer_id")
    if hot_ids:
        # Spread hot keys across partitions for the join, then pre-aggregate per experiment before the shuffle.
        enrolments = _enrolments(
            join_lookup(exposures, registered_df, "customer_id", "left", hot_ids),
            "is_registered",
        )
    else:
        # Repartition by customer so the aggregation and both joins share one shuffle.
        partitioned_df = exposures.repartition("customer_id")
        enrolments = join_lookup(
            _enrolments(partitioned_df), registered_df, "customer_id", "left", hot_ids
        )
    # Join the features last so they are shuffled once per customer and not again with each enrolment.
    enriched_df = join_per_customer(enrolments, _dedupe_features(features))
    totals = enriched_df.groupBy("experiment_id").agg(
        F.count("*").alias("enrolled"),
        *[
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in _GROUPS.items()
        ],
        F.greatest(*map(_standardised_mean_difference, NUMERIC_FEATURES)).alias(
            "max_imbalance"
        ),
    )
    z_score = F.expr(
        "try_divide(treatment_only - control_only, sqrt(treatment_only + control_only))"
    )
    p_value = two_sided_p_value("z").alias("split_p_value")
    return totals.withColumn("z", z_score).select(
        "experiment_id", "enrolled", *_GROUPS, p_value, "max_imbalance"
    )
