"""DuckDB SQL equivalents of the analyses in ``quality``."""

from loyalens.plans.common_sql import (
    AS_OF,
    IS_ORPHAN,
    NUMERIC_COLUMNS,
    UNIQUE_CUSTOMERS,
    UNIQUE_EVENTS,
    UNIQUE_TRANSACTIONS,
)
from loyalens.plans.experiments_sql import EXPERIMENT_METRICS
from loyalens.plans.features_sql import SQL_CUSTOMER_FEATURES
from loyalens.plans.kpis_sql import SIGNUP_COHORTS

_RAW_KEYS = {
    "customers": "customer_id",
    "customer_events": "event_id",
    "customer_transactions": "transaction_id",
}
_KEYS = _RAW_KEYS | {"experiments": "experiment_id, customer_id"}
_IS_UNKNOWN_CUSTOMER = (
    "customer_id NOT IN (SELECT customer_id FROM customers) AND customer_id IS NOT NULL"
)


def _gate_counts_sql(stage: str, customers: str, events: str, transactions: str) -> str:
    return f"""
    SELECT '{stage}' AS stage,
           (SELECT count(*) FROM {customers}) AS customers,
           (SELECT count(*) FROM {events}) AS events,
           (SELECT count(*) FROM {transactions}) AS transactions,
           (SELECT count(*) FROM (SELECT 1 FROM {customers} GROUP BY customer_id HAVING count(*) > 1))
               AS duplicate_customer_ids,
           (SELECT count(*) FROM {events} WHERE {IS_ORPHAN}) AS orphan_events,
           (SELECT count(*) FROM {transactions} WHERE {IS_ORPHAN}) AS orphan_transactions,
           (SELECT count(*) FROM {transactions} WHERE amount < 0) AS negative_transactions,
           (SELECT count(*) FROM {events} WHERE event_ts > {AS_OF}) AS future_events,
           (SELECT count(*) FROM {transactions} WHERE transaction_ts > {AS_OF}) AS future_transactions
    """


_CLEAN_EVENTS = f"(SELECT * FROM {UNIQUE_EVENTS} WHERE ({IS_ORPHAN} OR event_ts > {AS_OF}) IS NOT TRUE)"
_CLEAN_TRANSACTIONS = f"""(
    SELECT * FROM {UNIQUE_TRANSACTIONS} WHERE ({IS_ORPHAN} OR transaction_ts > {AS_OF} OR amount < 0) IS NOT TRUE
)"""

QUALITY_GATE = f"""
SELECT *, duplicate_customer_ids + orphan_events + orphan_transactions + negative_transactions
          + future_events + future_transactions = 0 AS passed
FROM (
    {_gate_counts_sql("raw", "customers", "customer_events", "customer_transactions")}
    UNION ALL {_gate_counts_sql("deduplicated", UNIQUE_CUSTOMERS, UNIQUE_EVENTS, UNIQUE_TRANSACTIONS)}
    UNION ALL {_gate_counts_sql("cleaned", UNIQUE_CUSTOMERS, _CLEAN_EVENTS, _CLEAN_TRANSACTIONS)}
)
"""

GATE_VIOLATION_ROWS = f"""
SELECT table_name, row_id, customer_id, fact_ts, {IS_ORPHAN} AS is_orphan,
       (amount < 0) IS TRUE AS is_negative, (fact_ts > {AS_OF}) IS TRUE AS is_future
FROM (
    SELECT 'customer_events', event_id, customer_id, event_ts, NULL FROM customer_events
    UNION SELECT 'customer_transactions', * FROM customer_transactions
) facts(table_name, row_id, customer_id, fact_ts, amount)
WHERE {IS_ORPHAN} OR is_negative OR is_future
"""


# Numeric and non-numeric columns of each profiled table. The id column comes first.
_MODELING_NUMERIC_COLUMNS = (
    "customer_id",
    *NUMERIC_COLUMNS,
    "churn_30d",
    "next_30d_revenue",
)
_PROFILED_COLUMNS = {
    "customers": (("customer_id", "tenure_days"), ("signup_date", "plan", "region")),
    "customer_events": (("event_id", "customer_id"), ("event_ts", "event_type")),
    "customer_transactions": (
        ("transaction_id", "customer_id", "amount"),
        ("transaction_ts",),
    ),
    "modeling_table": (_MODELING_NUMERIC_COLUMNS, ("plan", "region")),
    "feature_snapshots": (
        (*_MODELING_NUMERIC_COLUMNS, "next_30d_orders"),
        ("snapshot_date", "plan", "region", "churn_reason"),
    ),
}
_LEAKAGE_COLUMNS = ("churn_reason", "next_30d_orders")


def _column_stats_sql(table: str, column: str, is_numeric: bool) -> str:
    counts = f"""count(*) FILTER (isnan({column}::DOUBLE) IS NOT FALSE),
        count(*) FILTER (isfinite({column}::DOUBLE) IS NOT TRUE), count(*) FILTER ({column} < 0)"""
    if not is_numeric:
        counts = f"count(*) - count({column}), NULL, NULL"
    return f"SELECT '{table}', '{column}', {counts}, {column in _LEAKAGE_COLUMNS} FROM {table}"


_COLUMN_STATS = " UNION ALL ".join(
    _column_stats_sql(table, column, column in numeric_columns)
    for table, (numeric_columns, other_columns) in _PROFILED_COLUMNS.items()
    for column in numeric_columns + other_columns
)
COLUMN_PROFILE = f"""
SELECT * FROM ({_COLUMN_STATS})
    c(table_name, column_name, missing_values, unusable_values, negative_values, may_leak_label)
"""

QUALITY_REPORT = f"WITH profile AS MATERIALIZED ({COLUMN_PROFILE})" + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS row_count, count(*)::INT AS column_count,
           sum(missing_values)::BIGINT AS missing_cells,
           (SELECT count(*) - count(DISTINCT {numeric_columns[0]}) FROM {table}) AS duplicate_ids,
           sum(unusable_values)::BIGINT AS infinite_values,
           sum(if(column_name = 'monetary_30d', negative_values, 0))::BIGINT AS negative_monetary,
           if('{table}' = 'customers', (SELECT count(*) FROM customers WHERE signup_date > '2026-09-30'), NULL)
               AS future_signup_dates,
           ifnull(string_agg(column_name, ',' ORDER BY column_name) FILTER (may_leak_label), '')
               AS target_leakage_candidates
    FROM profile WHERE profile.table_name = '{table}'
    """ for table, (numeric_columns, _) in _PROFILED_COLUMNS.items()
)

DUPLICATE_KEYS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS copies, count(*) - 1 AS surplus_rows,
           count(DISTINCT t) > 1 AS conflicting
    FROM {table} t GROUP BY {key} HAVING count(*) > 1
    """ for table, key in _RAW_KEYS.items())

CONSTRAINT_CHECK = " UNION ALL ".join(
    [f"""
        SELECT '{table}' AS table_name, 'primary_key_null' AS check_name, count(*) AS violations
        FROM {table} WHERE {key.replace(",", " IS NULL OR")} IS NULL
        UNION ALL
        SELECT '{table}', 'primary_key_duplicate', count(*)
        FROM (SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) > 1) WHERE COLUMNS(*) IS NOT NULL
        """ for table, key in _KEYS.items()]
    + [
        f"SELECT '{table}', 'foreign_key', count(*) FROM {table} WHERE {_IS_UNKNOWN_CUSTOMER}"
        for table in list(_KEYS)[1:]
    ]
)

UNKNOWN_CUSTOMERS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, customer_id, count(*) AS row_count"
    f" FROM {table} WHERE {_IS_UNKNOWN_CUSTOMER} GROUP BY ALL"
    for table in (
        "customer_events",
        "customer_transactions",
        "experiments",
        "modeling_table",
    )
)

ORPHAN_ROWS = f"SELECT * FROM customer_events WHERE {IS_ORPHAN}"

DEDUPE_CUSTOMERS = f"""
SELECT * FROM {UNIQUE_CUSTOMERS}
JOIN (SELECT customer_id, count(*) AS copies, count(DISTINCT c) AS versions FROM customers c GROUP BY ALL)
USING (customer_id)
"""

TYPED_TABLES = " UNION ALL ".join(
    [f"""
        SELECT '{table}' AS table_name, count(*) AS input_rows,
               count(*) FILTER (nth = 1 AND NOT is_unknown) AS loaded_rows,
               count(*) FILTER (nth > 1) AS repeated_key_rows, count(*) FILTER (nth = 1 AND is_unknown) AS orphan_rows
        FROM (SELECT row_number() OVER (PARTITION BY {key}) AS nth, {_IS_UNKNOWN_CUSTOMER} AS is_unknown FROM {table})
        """ for table, key in _KEYS.items()]
    + ["SELECT 'prediction_log', count(*), count(*), 0, 0 FROM prediction_log"]
)

_LOADED_EXPERIMENTS = f"""(
    FROM experiments WHERE NOT ({_IS_UNKNOWN_CUSTOMER})
    QUALIFY row_number() OVER (PARTITION BY experiment_id, customer_id ORDER BY variant, converted, segment_hint) = 1
)"""

# The first two queries already exclude the rows that the load drops.
SQL_LAYER_VIEWS = f"""
SELECT 'sql_customer_features' AS view_name, * FROM ({SQL_CUSTOMER_FEATURES})
UNION ALL BY NAME SELECT 'signup_cohorts' AS view_name, * FROM ({SIGNUP_COHORTS})
UNION ALL BY NAME SELECT 'experiment_metrics' AS view_name, *
FROM ({EXPERIMENT_METRICS.replace("FROM experiments", f"FROM {_LOADED_EXPERIMENTS}")})
"""
