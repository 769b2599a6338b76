"""DuckDB SQL for the expected output of the jobs in ``streams`` once all input has been processed."""

from loyalens.plans.common_sql import (
    AS_OF,
    IS_ORPHAN,
    MONITORED_COLUMNS,
    UNIQUE_EVENTS,
    unpivot_sql,
)
from loyalens.plans.experiments_sql import EFFECT_COLUMNS_SQL, effects_sql
from loyalens.plans.features_sql import mart_features_sql
from loyalens.plans.monitoring_sql import TRAINING_VALUES, drift_ctes
from loyalens.plans.scoring_sql import PARSED_REQUESTS, SCORE_CHURN, SCORE_VALUE

SCORE_STREAM = f"""
SELECT request_id, endpoint, if(bad_field IS NULL, 'scored', 'rejected') AS status, churn_probability,
       high_risk, predicted_next_30d_revenue
FROM {PARSED_REQUESTS}
LEFT JOIN ({SCORE_CHURN}) USING (request_id)
LEFT JOIN ({SCORE_VALUE}) USING (request_id)
"""

EVENT_INGEST_STREAM = f"""
SELECT event_date, status, count(*) AS events, count(DISTINCT customer_id) AS customers
FROM (
    SELECT event_ts::DATE AS event_date, customer_id,
           CASE WHEN {IS_ORPHAN} THEN 'orphan' WHEN event_ts > {AS_OF} THEN 'future' ELSE 'accepted' END AS status
    FROM {UNIQUE_EVENTS}
) GROUP BY ALL
"""

_IDS_WITH_FACTS = """(
    SELECT customer_id, NULL::DATE AS signup_date, NULL AS tenure_days
    FROM (SELECT customer_id FROM customer_events UNION SELECT customer_id FROM customer_transactions)
)"""
CUSTOMER_FEATURES_STREAM = f"""
SELECT customer_id, {", ".join(MONITORED_COLUMNS)} FROM {mart_features_sql(_IDS_WITH_FACTS)} WHERE is_active
"""

AB_TEST_STREAM = f"SELECT experiment_id, {EFFECT_COLUMNS_SQL}, recommendation FROM {effects_sql('experiments', 'experiment_id')}"

LATEST_PREDICTIONS_STREAM = """
SELECT DISTINCT ON (customer_id) * FROM prediction_log WHERE customer_id IS NOT NULL
ORDER BY scored_at DESC, isnan(churn_probability), churn_probability DESC,
         isnan(predicted_value), predicted_value DESC, segment DESC
"""

REQUEST_DRIFT_STREAM = f"""
WITH valid AS MATERIALIZED (SELECT * FROM {PARSED_REQUESTS} WHERE bad_field IS NULL),
{drift_ctes(TRAINING_VALUES, unpivot_sql("valid", MONITORED_COLUMNS, "received_at::DATE"))}
SELECT grp AS request_date, feature, n, psi FROM drift
"""
