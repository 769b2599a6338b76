"""DuckDB SQL equivalents of the exact queries in ``monitoring``."""

from loyalens.plans.common_sql import (
    HAS_FINITE_FEATURES,
    MONITORED_COLUMNS,
    nearest_segments,
    unpivot_sql,
)
from loyalens.plans.features_sql import FEATURE_MART
from loyalens.plans.preparation_sql import BASELINE_CURRENT_SPLIT

TRAINING_VALUES = unpivot_sql("modeling_table", MONITORED_COLUMNS)


def drift_ctes(baseline: str, current: str) -> str:
    """Build the ``shares`` (per bin) and ``drift`` (per feature) CTEs from two ``unpivot_sql`` tables."""
    return f"""
    old_values AS MATERIALIZED (SELECT * FROM {baseline} WHERE isfinite(x)),
    new_values AS MATERIALIZED {current},
    deciles AS (
        SELECT DISTINCT feature,
               xs[whole + 1] + (coalesce(xs[whole + 2], 0) - xs[whole + 1]) * (tenths / 10) AS q
        FROM (
            SELECT *, (len(xs) - 1) * k // 10 AS whole, (len(xs) - 1) * k % 10 AS tenths
            FROM (SELECT feature, list(x ORDER BY x) AS xs FROM old_values GROUP BY ALL), range(11) r(k)
        )
    ), shortened AS (
        SELECT *, 10 ^ if(q = 0 OR abs(q) >= 1, p, p - 1 - floor(log10(abs(q)))) AS unit,
               round_even(q * unit, 0) / unit AS edge
        FROM deciles, range(3, 20) r(p)
    ), edges AS (
        SELECT feature, row_number() OVER (PARTITION BY feature ORDER BY q)::INT AS bin_no,
               edge - if(bin_no = 1, 10 ^ (-p), 0) AS lower_edge,
               lead(edge) OVER (PARTITION BY feature ORDER BY q) AS upper_edge
        FROM shortened SEMI JOIN (
            SELECT feature, min(p) AS p FROM (
                SELECT feature, p FROM shortened GROUP BY ALL HAVING count(DISTINCT edge) = count(*)
            ) GROUP BY ALL
        ) USING (feature, p)
    ), bins AS (
        SELECT *, (SELECT count(*) FROM old_values v WHERE v.feature = e.feature AND x <= upper_edge
                   AND (x > lower_edge OR x = lower_edge AND bin_no = 1)) AS baseline_count
        FROM edges e WHERE upper_edge IS NOT NULL
    ), totals AS (
        SELECT grp, feature, count(*) AS cells, count(*) FILTER (NOT isnan(x)) AS present,
               count(*) FILTER (isfinite(x)) AS n, avg(x) FILTER (isfinite(x)) AS current_mean
        FROM new_values GROUP BY ALL
    ), shares AS (
        SELECT *, baseline_count / nullif(sum(baseline_count) OVER side, 0) AS baseline_share,
               current_count / nullif(sum(current_count) OVER side, 0) AS current_share
        FROM (
            SELECT t.grp, b.*, count(x) AS current_count FROM totals t JOIN bins b USING (feature)
            LEFT JOIN new_values v ON v.grp = t.grp AND v.feature = t.feature AND x <= upper_edge
                                  AND (x > lower_edge OR x = lower_edge AND bin_no = 1)
            GROUP BY ALL
        ) WINDOW side AS (PARTITION BY grp, feature)
    ), drift AS (
        SELECT t.*, psi, 1 - present / cells AS missing_rate,
               1 - coalesce(binned, 0) / nullif(present, 0) AS out_of_range_share
        FROM totals t LEFT JOIN (
            SELECT grp, feature, sum(current_count) AS binned,
                   sum((current_share - baseline_share) * ln((current_share + 1e-6) / (baseline_share + 1e-6)))
                       AS psi
            FROM shares GROUP BY ALL
        ) USING (grp, feature)
    )
    """


_SPLIT_DRIFT_CTES = drift_ctes(
    unpivot_sql("first_half", MONITORED_COLUMNS),
    unpivot_sql("second_half", MONITORED_COLUMNS),
)
MONITORING_REPORT = f"""
WITH first_half AS (
    SELECT * FROM modeling_table NATURAL JOIN ({BASELINE_CURRENT_SPLIT}) WHERE split = 'baseline'
), second_half AS (SELECT * FROM modeling_table ANTI JOIN first_half USING (customer_id)), {_SPLIT_DRIFT_CTES}
SELECT 'missing_rates' AS section, feature AS name, missing_rate AS value FROM drift
UNION ALL SELECT 'psi', feature, psi FROM drift
UNION ALL SELECT 'business', 'churn_rate', avg(churn_30d) FROM second_half
UNION ALL
SELECT 'business', 'revenue_per_user', avg(next_30d_revenue) FROM second_half WHERE isfinite(next_30d_revenue)
"""

QUANTILE_BINS = f"""
WITH {drift_ctes(TRAINING_VALUES, unpivot_sql("feature_snapshots", MONITORED_COLUMNS))}
SELECT * EXCLUDE (grp) FROM shares
"""

SNAPSHOT_DRIFT = f"""
WITH {drift_ctes(TRAINING_VALUES, unpivot_sql("feature_snapshots", MONITORED_COLUMNS, "snapshot_date"))}
SELECT grp AS snapshot_date, feature, psi, missing_rate, out_of_range_share FROM drift
"""

MART_TRAINING_SKEW = f"""
WITH mart AS MATERIALIZED ({FEATURE_MART}), {drift_ctes(TRAINING_VALUES, unpivot_sql("mart", MONITORED_COLUMNS))}
SELECT feature, psi, out_of_range_share,
       (SELECT avg(x) FROM old_values v WHERE v.feature = d.feature) AS baseline_mean, current_mean
FROM drift d
"""

SCORE_DRIFT = f"""
WITH scores AS {unpivot_sql("prediction_log", ("churn_probability", "predicted_value"), "scored_at::DATE")},
{drift_ctes("(SELECT * FROM scores WHERE grp = (SELECT min(grp) FROM scores))", "(SELECT * FROM scores)")}
SELECT grp AS scored_on, feature AS score_name, n, psi FROM drift
"""

SEGMENT_MIGRATION = f"""
WITH observed AS (
    FROM (FROM feature_snapshots UNION ALL BY NAME SELECT *, DATE '-infinity' AS snapshot_date FROM modeling_table)
    WHERE {HAS_FINITE_FEATURES}
), placed AS MATERIALIZED (FROM {nearest_segments("observed", "customer_id, snapshot_date")})
SELECT now.snapshot_date, coalesce(earlier.segment, -1) AS from_segment, now.segment AS to_segment,
       count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY now.snapshot_date, earlier.segment) AS share,
       avg(churn_30d) FILTER (churn_30d IN (0, 1)) AS churn_rate
FROM (FROM placed JOIN feature_snapshots USING (customer_id, snapshot_date)) now
ASOF LEFT JOIN placed earlier ON now.customer_id = earlier.customer_id AND now.snapshot_date > earlier.snapshot_date
GROUP BY now.snapshot_date, earlier.segment, now.segment
"""
