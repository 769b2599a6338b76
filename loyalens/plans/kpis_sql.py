"""DuckDB SQL equivalents of the queries in ``kpis``."""

from loyalens.plans.common_sql import AS_OF, UNIQUE_CUSTOMERS
from loyalens.plans.features_sql import mart_features_sql

_COHORT = "make_date(year(signup_date), month(signup_date), 1) AS signup_cohort"
_OUTCOME_MEANS = """
    avg(churn_30d) AS churn_rate, avg(next_30d_revenue) FILTER (isfinite(next_30d_revenue)) AS revenue_per_user
"""

SIGNUP_COHORTS = f"""
SELECT {_COHORT}, plan, count(*) AS customers, avg(tenure_days) AS avg_tenure_days
FROM {UNIQUE_CUSTOMERS} GROUP BY ALL ORDER BY ALL
"""

COHORT_KPIS = f"""
SELECT {_COHORT}, f.plan, count(*) AS customers, avg((f.frequency_30d > 0)::INT) AS active_share,
       avg(f.monetary_30d) AS spend_per_customer, {_OUTCOME_MEANS}
FROM {mart_features_sql()} f LEFT JOIN modeling_table USING (customer_id) GROUP BY ALL
"""

BUSINESS_KPIS = f"""
SELECT snapshot_date, count(*) AS customers, count(churn_30d) AS labelled, {_OUTCOME_MEANS}
FROM feature_snapshots GROUP BY ALL
"""

# Exact reference values for approx_active_customers.
EXACT_ACTIVE_CUSTOMERS = f"""
SELECT as_of::DATE AS as_of_date, lookback_days, count(DISTINCT customer_id) AS active_customers
FROM (
    SELECT * FROM generate_series(TIMESTAMP '2026-07-01 23:59:59', {AS_OF}, INTERVAL 1 DAY) d(as_of),
                  (VALUES (7), (30), (90)) l(lookback_days)
) LEFT JOIN customer_events ON event_ts BETWEEN as_of::DATE - lookback_days AND as_of
GROUP BY ALL
"""
