"""DuckDB SQL equivalents of the queries in ``deliveries``."""

from loyalens.plans.common_sql import UNIQUE_CUSTOMERS

_FEED_SCHEMAS = {
    "customers": {
        "customer_id": "BIGINT",
        "signup_date": "DATE",
        "plan": "TEXT",
        "region": "TEXT",
        "tenure_days": "INT",
    },
    "events": {
        "event_id": "BIGINT",
        "customer_id": "BIGINT",
        "event_ts": "TIMESTAMP",
        "event_type": "TEXT",
    },
    "transactions": {
        "transaction_id": "BIGINT",
        "customer_id": "BIGINT",
        "transaction_ts": "TIMESTAMP",
        "amount": "DECIMAL(12,2)",
    },
}
_TYPE_PATTERNS = {
    "INT": r"-?\d+",
    "BIGINT": r"-?\d+",
    "DOUBLE": r"-?\d+(\.\d+)?",
    "DECIMAL(12,2)": r"-?\d{1,10}(\.\d\d?)?",
    "DATE": r"\d{4}-\d\d-\d\d",
    "TIMESTAMP": r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?",
    "TEXT": "(?s).+",
}


def _read(expr: str, data_type: str) -> str:
    return f"if(regexp_full_match({expr}, '{_TYPE_PATTERNS[data_type]}'), try_cast({expr} AS {data_type}), NULL)"


def _split_fields_sql(feed: str) -> str:
    """Build SQL that splits feed lines into unquoted ``raw_<column>`` fields, null for headers and malformed lines."""
    record_pattern = (
        "^"
        + ",".join([r'("(?:[^"]|"")*"|[^",\r\n]*)'] * len(_FEED_SCHEMAS[feed]))
        + "$"
    )
    fields = [
        f"""if(line_no > 1 AND regexp_matches(line_text, '{record_pattern}'), replace(
            regexp_replace(regexp_extract(line_text, '{record_pattern}', {n}), '(?s)^"(.*)"$', '\\1'), '""', '"'
        ), NULL) AS raw_{name}""" for n, name in enumerate(_FEED_SCHEMAS[feed], 1)
    ]
    return f"(SELECT *, {', '.join(fields)} FROM landing_lines WHERE feed = '{feed}')"


def parsed_lines(feed: str) -> str:
    """Build SQL that parses the feed's data lines into ``line_id``, ``status`` and typed columns."""
    columns = _FEED_SCHEMAS[feed]
    key = next(iter(columns))
    cast_exprs = ", ".join(
        f"{_read(f'raw_{name}', data_type)} AS {name}"
        for name, data_type in columns.items()
    )
    cast_failed = " OR ".join(
        f"(raw_{name} <> '' AND {name} IS NULL)" for name in columns
    )
    return f"""(
        SELECT line_id, CASE WHEN raw_{key} IS NULL THEN 'malformed' WHEN {cast_failed} THEN 'bad_value'
                             WHEN raw_{key} = '' THEN 'no_key' ELSE 'good' END AS status, {", ".join(columns)}
        FROM (SELECT *, {cast_exprs} FROM {_split_fields_sql(feed)} WHERE line_no > 1)
    )"""


_CELLS = " UNION ALL ".join(
    f"""SELECT feed, file_name, line_no, '{name}' AS column_name, '{data_type}' AS declared, raw_{name} AS cell,
        {_read(f"raw_{name}", data_type)} IS NOT NULL AS converts FROM {_split_fields_sql(feed)}"""
    for feed, columns in _FEED_SCHEMAS.items()
    for name, data_type in columns.items()
)

CSV_INGEST_TRANSACTIONS = f"SELECT * FROM {parsed_lines('transactions')}"

CSV_INGEST_EVENTS = f"SELECT * FROM {parsed_lines('events')}"

_NARROWEST_TYPE = " ".join(
    f"WHEN count({_read('cell', data_type)}) = value_count THEN '{data_type.lower()}'"
    for data_type in ("INT", "BIGINT", "DOUBLE", "DATE", "TIMESTAMP")
)

CSV_SCHEMA_INFERENCE = f"""
SELECT file_name, column_name, inferred_type, value_count FROM (
    SELECT file_name, column_name, count(nullif(cell, '')) AS value_count,
           CASE WHEN value_count = 0 THEN 'string' {_NARROWEST_TYPE} ELSE 'string' END AS inferred_type
    FROM ({_CELLS}) GROUP BY file_name, column_name
)
"""

CAST_FAILURE_REPORT = f"""
SELECT feed, column_name,
       count(*) FILTER (line_no > 1 AND cell IS NULL) AS malformed_lines,
       count(*) FILTER (cell = '') AS empty_values,
       count(*) FILTER (converts) AS converted_values,
       count(*) FILTER (cell <> '' AND NOT converts) AS failed_values,
       first(cell ORDER BY times DESC, cell) FILTER (cell <> '' AND NOT converts) AS top_failed_value
FROM (SELECT *, count(*) OVER (PARTITION BY feed, column_name, cell) AS times FROM ({_CELLS}))
WHERE declared <> 'TEXT' GROUP BY ALL
"""

CUSTOMER_UPSERT = f"""
WITH changes AS (
    SELECT * EXCLUDE (line_id, status) FROM {parsed_lines("customers")} WHERE status = 'good'
    QUALIFY line_id = max(line_id) OVER (PARTITION BY customer_id)
)
SELECT *, if(customer_id IN (SELECT customer_id FROM customers), 'updated', 'inserted') AS change_type
FROM changes
UNION ALL
SELECT *, 'kept' FROM {UNIQUE_CUSTOMERS} ANTI JOIN changes USING (customer_id)
"""

CSV_ROUNDTRIP = "SELECT * FROM customers"
