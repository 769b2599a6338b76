"""DuckDB SQL equivalents of the queries in ``experiments``."""

from loyalens.plans.common_sql import (
    HAS_FINITE_FEATURES,
    NUMERIC_COLUMNS,
    nearest_segments,
    unpivot_sql,
)
from loyalens.plans.features_sql import mart_features_sql

EFFECT_COLUMNS_SQL = "control_n, treatment_n, control_rate, treatment_rate, absolute_lift, ci95_low, ci95_high, p_value"


def _two_sided_p_value_sql(z: str) -> str:
    """Build SQL for a two-sided p-value using the erf power series, or its continued fraction in the tails."""
    x = f"(abs({z}) / sqrt(2))"
    return f"""CASE
        WHEN {x} = 0 THEN 1
        WHEN {x} < 2 THEN 1 - list_sum([exp((2 * k + 1) * ln({x}) - {x} ^ 2 - lgamma(k + 1.5)) FOR k IN range(60)])
        ELSE exp(-({x} ^ 2)) / sqrt(pi())
             / list_reduce([k / 2 FOR k IN range(200, 0, -1)], lambda rest, half: {x} + half / rest)
    END"""


def _sample_size_sql(lift: str) -> str:
    return f"""
        if(control_n > 0, least(control_rate + {lift}, 0.99), NULL) AS target_rate,
        2 * asin(sqrt(control_rate)) - 2 * asin(sqrt(target_rate)) AS h,
        ceil(2 * (2.801581787 / nullif(h, 0)) ^ 2)::BIGINT AS sample_size
    """


def effects_sql(exposures: str, group_by: str) -> str:
    """Build SQL that computes ``EFFECT_COLUMNS_SQL``, ``significant`` and ``recommendation`` per exposure group."""
    return f"""(
        SELECT *, (p_value < 0.05) IS TRUE AS significant,
               if(p_value < 0.05 AND ci95_low > 0, 'ROLL OUT', 'DO NOT ROLL OUT YET') AS recommendation
        FROM (SELECT *, {_two_sided_p_value_sql("z")} AS p_value FROM (
            SELECT *, treatment_rate - control_rate AS absolute_lift,
                   1.96 * sqrt(treatment_rate * (1 - treatment_rate) / treatment_n
                               + control_rate * (1 - control_rate) / control_n) AS margin,
                   absolute_lift - margin AS ci95_low, absolute_lift + margin AS ci95_high,
                   absolute_lift / nullif(sqrt(pooled * (1 - pooled)
                       * (1 / nullif(treatment_n, 0) + 1 / nullif(control_n, 0))), 0) AS z
            FROM (
                SELECT {group_by}, avg(converted) FILTER (variant IN ('control', 'treatment')) AS pooled,
                       count(converted) FILTER (variant = 'control') AS control_n,
                       count(converted) FILTER (variant = 'treatment') AS treatment_n,
                       avg(converted) FILTER (variant = 'control') AS control_rate,
                       avg(converted) FILTER (variant = 'treatment') AS treatment_rate
                FROM {exposures} GROUP BY {group_by}
            )
        ))
    )"""


_OVERALL_EFFECTS = effects_sql("experiments", "experiment_id")
_EFFECTS_BY_SEGMENT_HINT = effects_sql(
    "(SELECT * FROM experiments WHERE segment_hint IS NOT NULL)",
    "experiment_id, segment_hint",
)

AB_TEST_REPORT = f"""
SELECT experiment_id, segment_hint, {EFFECT_COLUMNS_SQL}, absolute_lift / nullif(control_rate, 0) AS relative_lift,
       significant, sample_size AS sample_size_per_arm_for_3pp_lift,
       if(segment_hint IS NULL, recommendation, NULL) AS recommendation
FROM (SELECT *, {_sample_size_sql("0.03")} FROM ({_OVERALL_EFFECTS} UNION ALL BY NAME {_EFFECTS_BY_SEGMENT_HINT}))
"""

EXPERIMENT_LOOKUP = f"""
SELECT request_id, experiment_id, recommendation IS NOT NULL AS found, absolute_lift, ci95_low, ci95_high,
       p_value, segment_count, recommendation
FROM (SELECT DISTINCT request_id, experiment_id FROM api_requests WHERE endpoint = 'experiment')
LEFT JOIN {_OVERALL_EFFECTS} USING (experiment_id)
LEFT JOIN (SELECT experiment_id, count(DISTINCT segment_hint)::INT AS segment_count FROM experiments GROUP BY ALL)
USING (experiment_id)
"""

EXPERIMENT_METRICS = """
SELECT experiment_id, variant, count(*) AS n, sum(converted)::BIGINT AS conversions,
       conversions / nullif(count(converted), 0) AS conversion_rate
FROM experiments GROUP BY experiment_id, variant ORDER BY ALL
"""

AB_POWER = f"""
SELECT experiment_id, lift_points, control_n, treatment_n, target_rate, sample_size AS sample_size_per_arm,
       if(near < 0, near_tails / 2, 1 - near_tails / 2) + far_tails / 2 AS achieved_power
FROM (SELECT *, {_two_sided_p_value_sql("near")} AS near_tails, {_two_sided_p_value_sql("far")} AS far_tails FROM (
    SELECT *, {_sample_size_sql("lift_points / 100")},
           abs(h) * sqrt(nullif(control_n * treatment_n, 0) / (control_n + treatment_n)) AS d,
           d - 1.959963985 AS near, d + 1.959963985 AS far
    FROM {_OVERALL_EFFECTS}, (VALUES (1), (3), (5)) l(lift_points)
))
"""

AB_SEGMENT_EFFECTS_ADJUSTED = f"""
SELECT experiment_id, segment_hint, control_n, treatment_n, absolute_lift, p_value,
       if(p_value IS NULL, NULL, least(1, max(scaled) OVER (PARTITION BY experiment_id ORDER BY j)))
           AS adjusted_p_value,
       (adjusted_p_value < 0.05) IS TRUE AS significant
FROM (
    SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY p_value) AS j,
           (count(p_value) OVER (PARTITION BY experiment_id) - j + 1) * p_value AS scaled
    FROM {_EFFECTS_BY_SEGMENT_HINT}
)
"""

_SEGMENTED_EXPOSURES = f"""(
    SELECT e.*, coalesce(segment, -1) AS segment FROM experiments e
    LEFT JOIN {nearest_segments(f"(SELECT * FROM modeling_table WHERE {HAS_FINITE_FEATURES})")} USING (customer_id)
)"""
AB_EFFECTS_BY_SEGMENT = f"""
SELECT experiment_id, segment, {EFFECT_COLUMNS_SQL} FROM {effects_sql(_SEGMENTED_EXPOSURES, "experiment_id, segment")}
"""

_ARM_MEMBERS = """(
    SELECT DISTINCT experiment_id, variant, customer_id, NULL::DATE AS signup_date, NULL AS tenure_days
    FROM experiments
)"""
EXPERIMENT_ARM_KPIS = f"""
SELECT experiment_id, variant, count(*) AS customers, avg(f.frequency_30d) AS events_per_customer,
       avg(f.monetary_30d) AS spend_per_customer, avg(churn_30d) AS churn_rate
FROM {mart_features_sql(_ARM_MEMBERS)} f LEFT JOIN modeling_table USING (customer_id) GROUP BY ALL
"""

ASSIGN_VARIANTS = """
SELECT DISTINCT experiment_id, customer_id,
       if(md5(experiment_id || ':' || customer_id) < '8', 'treatment', 'control') AS variant
FROM customers, (VALUES ('renewal_a'), ('renewal_b')) e(experiment_id)
"""

EXPERIMENT_INTEGRITY = f"""
WITH enrolment AS (
    SELECT experiment_id, customer_id, count(*) FILTER (converted IN (0, 1)) AS outcomes,
           bit_or(CASE variant WHEN 'control' THEN 1 WHEN 'treatment' THEN 2 ELSE 0 END) AS arms,
           customer_id NOT IN (SELECT customer_id FROM customers) AS is_unknown
    FROM experiments GROUP BY experiment_id, customer_id
), gaps AS (
    SELECT experiment_id, abs(avg(x) FILTER (arms = 2) - avg(x) FILTER (arms = 1))
           / nullif(sqrt((var_pop(x) FILTER (arms = 2) + var_pop(x) FILTER (arms = 1)) / 2), 0) AS gap
    FROM enrolment JOIN {unpivot_sql("modeling_table", NUMERIC_COLUMNS, "customer_id")} ON grp = customer_id
    WHERE isfinite(x) GROUP BY experiment_id, feature
), counted AS (
    SELECT experiment_id, count(*) AS enrolled, count(*) FILTER (arms = 1) AS control_only,
           count(*) FILTER (arms = 2) AS treatment_only, count(*) FILTER (arms = 3) AS both_arms,
           count(*) FILTER (arms = 0) AS neither_arm, count(*) FILTER (is_unknown) AS unregistered,
           count(*) FILTER (outcomes = 0) AS without_outcome,
           (treatment_only - control_only) / nullif(sqrt(treatment_only + control_only), 0) AS z
    FROM enrolment GROUP BY experiment_id
)
SELECT * EXCLUDE (z), {_two_sided_p_value_sql("z")} AS split_p_value,
       (SELECT max(gap) FROM gaps WHERE gaps.experiment_id = counted.experiment_id) AS max_imbalance
FROM counted
"""
