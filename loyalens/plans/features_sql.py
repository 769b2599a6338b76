"""DuckDB SQL equivalents of the queries in ``features``."""

from loyalens.plans.common_sql import (
    AS_OF,
    MONITORED_COLUMNS,
    NUMERIC_COLUMNS,
    UNIQUE_CUSTOMERS,
    UNIQUE_EVENTS,
    UNIQUE_TRANSACTIONS,
)
from loyalens.plans.deliveries_sql import parsed_lines


def _event_features_sql(events: str, as_of: str) -> str:
    return f"""(
        SELECT customer_id, min(age)::INT AS recency_days, count(*) FILTER (age <= 30) AS frequency_30d,
               count(*) FILTER (age <= 7) AS events_7d, count(*) FILTER (age BETWEEN 8 AND 14) AS events_prev_7d,
               count(DISTINCT event_type) AS event_type_breadth,
               count(*) FILTER (event_type = 'support') AS support_events_90d,
               (events_7d - events_prev_7d) / greatest(1, events_prev_7d) AS usage_trend
        FROM (SELECT *, ({as_of})::DATE - event_ts::DATE AS age FROM {events} WHERE event_ts <= {as_of})
        WHERE age <= 90 AND customer_id IS NOT NULL GROUP BY customer_id
    )"""


def _transaction_features_sql(transactions: str, as_of: str) -> str:
    return f"""(
        SELECT customer_id, coalesce(sum(amount) FILTER (age <= 30), 0)::DOUBLE AS monetary_30d,
               coalesce(sum(amount), 0)::DOUBLE AS monetary_90d, count(*) AS transactions_90d,
               coalesce(avg(amount), 0) AS avg_order_value_90d
        FROM (SELECT *, ({as_of})::DATE - transaction_ts::DATE AS age FROM {transactions})
        WHERE age <= 90 AND transaction_ts <= {as_of} AND customer_id IS NOT NULL GROUP BY customer_id
    )"""


def mart_features_sql(
    customers: str = UNIQUE_CUSTOMERS,
    events: str = UNIQUE_EVENTS,
    transactions: str = UNIQUE_TRANSACTIONS,
    as_of: str = AS_OF,
) -> str:
    """Build SQL that computes mart features and an ``is_active`` flag for the given customers."""
    payments = f"(SELECT * FROM {transactions} WHERE coalesce(amount, 0) >= 0)"
    zero_fill_columns = (
        "frequency_30d events_7d events_prev_7d event_type_breadth support_events_90d usage_trend"
        " monetary_30d monetary_90d transactions_90d avg_order_value_90d"
    )
    return f"""(
        SELECT c.* REPLACE ((({as_of})::DATE - signup_date)::INT AS tenure_days),
               coalesce(recency_days, 90) AS recency_days,
               {", ".join(f"coalesce({name}, 0) AS {name}" for name in zero_fill_columns.split())},
               least(1, coalesce(0.65 * u.frequency_30d / 15 + 0.35 * u.event_type_breadth / 4, 0))
                   AS engagement_score,
               coalesce(u.customer_id, s.customer_id) IS NOT NULL AS is_active
        FROM {customers} c
        LEFT JOIN {_event_features_sql(events, as_of)} u ON u.customer_id = c.customer_id
        LEFT JOIN {_transaction_features_sql(payments, as_of)} s ON s.customer_id = c.customer_id
    )"""


# Omit etl_run_ts because it changes on every run.
FEATURE_MART = f"""
SELECT f.* EXCLUDE (engagement_score, is_active), churn_30d, next_30d_revenue, f.engagement_score
FROM {mart_features_sql()} f JOIN modeling_table USING (customer_id)
"""

EVENT_FEATURES = f"SELECT * FROM {_event_features_sql(UNIQUE_EVENTS, AS_OF)}"

TRANSACTION_FEATURES = (
    f"SELECT * FROM {_transaction_features_sql(UNIQUE_TRANSACTIONS, AS_OF)}"
)

SQL_EVENT_FEATURES = f"""
SELECT customer_id, min((epoch_us(DATE '2026-09-30') - epoch_us(event_ts)) // 86400000000)::INT AS recency_days,
       count(if(event_ts::DATE >= '2026-09-01', 1, NULL)) AS frequency_30d,
       avg(if(event_type = 'feature_use', 1, 0)) AS engagement_score
FROM {UNIQUE_EVENTS} WHERE customer_id IS NOT NULL GROUP BY ALL
"""

SQL_MONETARY = f"""
SELECT customer_id, sum(coalesce(amount, 0))::DECIMAL(22,2) AS monetary_30d
FROM {UNIQUE_TRANSACTIONS} WHERE customer_id IS NOT NULL AND transaction_ts::DATE >= '2026-09-01' GROUP BY ALL
"""

SQL_CUSTOMER_FEATURES = f"""
SELECT c.* EXCLUDE (signup_date), ifnull(recency_days, 30) AS recency_days,
       ifnull(frequency_30d, 0) AS frequency_30d, ifnull(monetary_30d, 0)::DECIMAL(22,2) AS monetary_30d,
       ifnull(engagement_score, 0) AS engagement_score
FROM {UNIQUE_CUSTOMERS} c NATURAL LEFT JOIN ({SQL_EVENT_FEATURES}) NATURAL LEFT JOIN ({SQL_MONETARY})
"""

FEATURE_DEFINITION_GAP = f"WITH m AS ({FEATURE_MART}), s AS ({SQL_CUSTOMER_FEATURES})" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS feature, count(gap) AS compared, count(*) FILTER (gap > 1e-6) AS differing,
           avg(gap) AS mean_abs_gap, max(gap) AS max_abs_gap
    FROM (SELECT abs(m.{name}::DOUBLE - s.{name}::DOUBLE) AS gap FROM m JOIN s USING (customer_id))
    """
    for name in (
        "recency_days",
        "frequency_30d",
        "monetary_30d",
        "engagement_score",
        "tenure_days",
    )
)

FEATURE_MART_BACKFILL = " UNION ALL ".join(f"""
    SELECT DATE '{day}' AS as_of_date, customer_id, {", ".join(NUMERIC_COLUMNS)}
    FROM {mart_features_sql(as_of=f"TIMESTAMP '{day} 23:59:59'")} WHERE coalesce(tenure_days, 0) >= 0
    """ for day in ("2026-06-30", "2026-07-31", "2026-08-31", "2026-09-30"))


def _with_late_facts(existing_facts: str, feed: str, key: str) -> str:
    return f"""(
        SELECT * FROM {existing_facts}
        UNION ALL
        SELECT * EXCLUDE (line_id, status) FROM {parsed_lines(feed)} ANTI JOIN {existing_facts} USING ({key})
        WHERE status = 'good' QUALIFY line_id = min(line_id) OVER (PARTITION BY {key})
    )"""


_REFRESHED_FEATURES = mart_features_sql(
    events=_with_late_facts(UNIQUE_EVENTS, "events", "event_id"),
    transactions=_with_late_facts(
        UNIQUE_TRANSACTIONS, "transactions", "transaction_id"
    ),
)
FEATURE_MART_LATE_REFRESH = (
    f"SELECT customer_id, {', '.join(MONITORED_COLUMNS)} FROM {_REFRESHED_FEATURES}"
)

LIFECYCLE_SEGMENT = """
SELECT customer_id, CASE WHEN tenure_days < 180 THEN 'new'
                         WHEN NOT isnan(engagement_score) AND engagement_score > 0.65 THEN 'engaged'
                         ELSE 'established' END AS segment_hint
FROM modeling_table
"""
