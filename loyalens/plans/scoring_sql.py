"""DuckDB SQL equivalents of the analyses in ``scoring``."""

from loyalens.plans.common_sql import (
    IS_COMPLETE,
    HAS_FINITE_FEATURES,
    NUMERIC_COLUMNS,
    UNIQUE_CUSTOMERS,
    nearest_segments,
    raw_outputs,
)
from loyalens.plans.experiments_sql import AB_TEST_REPORT
from loyalens.plans.features_sql import mart_features_sql

_FIELDS = (*NUMERIC_COLUMNS, "plan", "region")


def _parse_field_sql(name: str) -> str:
    text = f"json_extract_string(members, '$.{name}')"
    if name not in NUMERIC_COLUMNS:
        return f"if(json_type(members, '$.{name}') = 'VARCHAR', {text}, NULL) AS {name}"
    is_numeric = rf"regexp_full_match({text}, '-?(0|[1-9]\d*)(\.\d+)?([eE][-+]?\d+)?')"
    return f"if({is_numeric} AND isfinite(try_cast({text} AS DOUBLE)), try_cast({text} AS DOUBLE), NULL) AS {name}"


# All scoring requests, including duplicates, with their parsed fields and the first invalid field.
PARSED_REQUESTS = f"""(
    SELECT *, CASE WHEN members IS NULL THEN 'body'
                   {" ".join(f"WHEN {name} IS NULL THEN '{name}'" for name in _FIELDS)} END AS bad_field
    FROM (SELECT *, {", ".join(map(_parse_field_sql, _FIELDS))} FROM (
        SELECT request_id, received_at, endpoint,
               if(json_type(try_cast(body AS JSON)) = 'OBJECT', body, NULL) AS members
        FROM api_requests WHERE endpoint IN ('churn', 'value')
    ))
)"""


def _request_predictions_sql(endpoint: str) -> str:
    valid_requests = f"(SELECT DISTINCT * FROM {PARSED_REQUESTS} WHERE endpoint = '{endpoint}' AND bad_field IS NULL)"
    return raw_outputs(valid_requests, "request_id", endpoint)


def _customer_scores_sql(source: str) -> str:
    return f"""
    WITH scorable AS MATERIALIZED (SELECT * FROM {source} WHERE {IS_COMPLETE})
    SELECT customer_id, 1 / (1 + exp(-c.raw)) AS churn_probability, greatest(v.raw, 0) AS predicted_value, segment
    FROM {raw_outputs("scorable", "customer_id", "churn")} c
    JOIN {raw_outputs("scorable", "customer_id", "value")} v USING (customer_id)
    JOIN {nearest_segments("scorable")} USING (customer_id)
    """


VALIDATE_SCORING_INPUT = f"""
SELECT DISTINCT request_id, bad_field IS NULL AS is_valid, bad_field,
       {", ".join(f"if(bad_field IS NULL, {name}, NULL) AS {name}" for name in _FIELDS)}
FROM {PARSED_REQUESTS}
"""

SCORE_CHURN = f"""
SELECT request_id, 1 / (1 + exp(-raw)) AS churn_probability, churn_probability >= 0.5 AS high_risk
FROM {_request_predictions_sql("churn")}
"""

SCORE_VALUE = f"SELECT request_id, greatest(raw, 0) AS predicted_next_30d_revenue FROM {_request_predictions_sql('value')}"

SEGMENT_LOOKUP = """
SELECT DISTINCT request_id, customer_id, segment IS NOT NULL AS found, segment
FROM api_requests LEFT JOIN (
    SELECT customer_id, first(segment ORDER BY scored_at DESC, segment) AS segment
    FROM prediction_log WHERE segment IS NOT NULL GROUP BY ALL
) USING (customer_id)
WHERE endpoint = 'segment'
"""

SEGMENT_PROFILES = f"""
SELECT segment, count(*) AS customers, {", ".join(f"round_even(avg({name}), 2) AS {name}" for name in NUMERIC_COLUMNS)}
FROM modeling_table JOIN {nearest_segments(f"(SELECT * FROM modeling_table WHERE {HAS_FINITE_FEATURES})")}
USING (customer_id) GROUP BY segment
"""

# Excludes scored_at, which differs between runs.
PREDICTIONS_TABLE = _customer_scores_sql("modeling_table")

MART_SCORING = _customer_scores_sql(mart_features_sql())

RETENTION_TARGETS = f"""
SELECT customer_id, region,
       row_number() OVER (PARTITION BY region ORDER BY revenue_at_risk DESC, customer_id)::INT AS target_rank,
       churn_probability, revenue_at_risk
FROM (
    SELECT DISTINCT ON (customer_id) *, churn_probability * greatest(0, predicted_value) AS revenue_at_risk
    FROM prediction_log
    WHERE isfinite(churn_probability) AND churn_probability BETWEEN 0 AND 1 AND isfinite(predicted_value)
    ORDER BY scored_at DESC, churn_probability DESC, predicted_value DESC
) JOIN {UNIQUE_CUSTOMERS} USING (customer_id)
WHERE churn_probability >= 0.5 QUALIFY target_rank <= 100
"""

ANSWER_REQUESTS = f"""
SELECT request_id, endpoint,
       CASE WHEN coalesce(churn_probability, predicted_next_30d_revenue, segment, control_n) IS NOT NULL THEN 'ok'
            WHEN endpoint IN ('churn', 'value') THEN 'invalid' ELSE 'not_found' END AS status,
       churn_probability, high_risk, predicted_next_30d_revenue, segment, segment_hint, control_rate, treatment_rate,
       absolute_lift, relative_lift, ci95_low, ci95_high, p_value, significant, sample_size_per_arm_for_3pp_lift,
       recommendation
FROM (
    SELECT DISTINCT request_id, endpoint, if(endpoint = 'segment', customer_id, NULL) AS customer_id,
           if(endpoint = 'experiment', experiment_id, NULL) AS experiment_id
    FROM api_requests
)
LEFT JOIN ({SCORE_CHURN}) USING (request_id)
LEFT JOIN ({SCORE_VALUE}) USING (request_id)
LEFT JOIN {nearest_segments(f"(FROM modeling_table WHERE {HAS_FINITE_FEATURES})")} USING (customer_id)
LEFT JOIN ({AB_TEST_REPORT}) USING (experiment_id)
"""
