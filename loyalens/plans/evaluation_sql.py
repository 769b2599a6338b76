"""DuckDB SQL equivalents of the queries in ``evaluation``."""

from loyalens.plans.common_sql import (
    AS_OF,
    IS_COMPLETE,
    UNIQUE_TRANSACTIONS,
    raw_outputs,
)

_CHURN_PAIRS = """(
    SELECT scored_at::DATE AS scored_on, plan, region, churn_probability AS score, churn_30d AS y
    FROM prediction_log JOIN modeling_table USING (customer_id)
    WHERE isfinite(score) AND score BETWEEN 0 AND 1 AND y IN (0, 1)
)"""
_VALUE_PAIRS = """(
    SELECT scored_at::DATE AS scored_on, predicted_value - next_30d_revenue AS miss, next_30d_revenue AS y
    FROM prediction_log JOIN modeling_table USING (customer_id) WHERE isfinite(predicted_value) AND isfinite(y)
)"""


def _daily_and_overall(pairs: str) -> str:
    return f"(SELECT * FROM {pairs} UNION ALL SELECT * REPLACE (NULL AS scored_on) FROM {pairs})"


def _classification_metrics_sql(pairs: str, group_by: str) -> str:
    """Build SQL for classification metrics per group.

    ROC-AUC uses the rank sum of the positives; average precision is the mean precision at their scores.
    """
    return f"""(
        SELECT {group_by}, count(*) AS n, sum(y)::BIGINT AS positives,
               (sum(y * mid_rank) - positives * (positives + 1) / 2) / nullif(positives * (n - positives), 0)
                   AS roc_auc,
               avg(precision_here) FILTER (y = 1) AS pr_auc,
               coalesce(avg(y) FILTER (score >= 0.5), 0) AS precision,
               coalesce(avg((score >= 0.5)::INT) FILTER (y = 1), 0) AS recall,
               coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
               avg((score - y) ^ 2) AS brier, avg((score >= 0.5)::INT) AS high_risk_share
        FROM (
            SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
                   avg(y) OVER (PARTITION BY {group_by} ORDER BY score DESC) AS precision_here
            FROM {pairs} WINDOW rising AS (PARTITION BY {group_by} ORDER BY score)
        ) GROUP BY {group_by}
    )"""


CLASSIFICATION_METRICS = f"""
SELECT * EXCLUDE (high_risk_share) FROM {_classification_metrics_sql(_daily_and_overall(_CHURN_PAIRS), "scored_on")}
"""

# Exact reference values for approx_roc_auc.
EXACT_ROC_AUC = f"SELECT plan, region, n, positives, roc_auc FROM {_classification_metrics_sql(_CHURN_PAIRS, 'plan, region')}"

THRESHOLD_CURVE = f"""
SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM (
    SELECT DISTINCT score AS threshold, (sum(y) OVER falling)::BIGINT AS true_positives,
           (sum(1 - y) OVER falling)::BIGINT AS false_positives,
           true_positives / (true_positives + false_positives) AS precision,
           coalesce(true_positives / nullif(sum(y) OVER (), 0), 0) AS recall,
           coalesce(false_positives / nullif(sum(1 - y) OVER (), 0), 0) AS false_positive_rate
    FROM {_CHURN_PAIRS} WINDOW falling AS (ORDER BY score DESC)
)
"""

REGRESSION_METRICS = f"""
SELECT scored_on, count(*) AS n, avg(abs(miss)) AS mae, sqrt(avg(miss ^ 2)) AS rmse,
       1 - sum(miss ^ 2) / nullif(regr_sxx(y, y), 0) AS r2
FROM {_daily_and_overall(_VALUE_PAIRS)} GROUP BY ALL
"""

_SNAPSHOT_SCORES = " UNION ALL ".join(f"""
    SELECT snapshot_date, '{model}' AS model_name, round(1 / (1 + exp(-raw)), 9) AS score, churn_30d AS y
    FROM {raw_outputs("labelled", "customer_id, snapshot_date", model)}
    JOIN labelled USING (customer_id, snapshot_date)
    """ for model in ("churn", "churn_challenger"))

SAVED_MODEL_COMPARISON = f"""
WITH labelled AS (SELECT * FROM feature_snapshots WHERE {IS_COMPLETE} AND churn_30d IN (0, 1))
SELECT snapshot_date, model_name, n, roc_auc, brier, high_risk_share,
       row_number() OVER (PARTITION BY snapshot_date ORDER BY roc_auc DESC, model_name) = 1 AS is_best
FROM {_classification_metrics_sql(f"({_SNAPSHOT_SCORES})", "snapshot_date, model_name")}
"""

PREDICTION_BACKTEST = f"""
SELECT scored_at::DATE AS scored_on, least(9, floor(10 * churn_probability))::INT AS risk_band,
       count(*) AS predictions, count(*) FILTER (due) AS due_predictions,
       avg(churn_probability) FILTER (due) AS mean_probability, avg(lapse) FILTER (due) AS lapse_rate,
       avg((churn_probability - lapse) ^ 2) FILTER (due) AS brier,
       avg(predicted_value) FILTER (due) AS mean_predicted_value, avg(spend) FILTER (due) AS mean_spend,
       avg(abs(predicted_value - spend)) FILTER (due) AS mae
FROM (
    SELECT *, horizon_end <= {AS_OF} AS due,
           (NOT EXISTS (FROM customer_events e WHERE e.customer_id = p.customer_id
                        AND event_ts > scored_at AND event_ts <= horizon_end))::INT AS lapse,
           (SELECT coalesce(sum(amount), 0)::DOUBLE FROM {UNIQUE_TRANSACTIONS} t WHERE t.customer_id = p.customer_id
            AND transaction_ts > scored_at AND transaction_ts <= horizon_end AND amount >= 0) AS spend
    FROM (SELECT *, scored_at + INTERVAL 720 HOURS AS horizon_end FROM prediction_log) p
    WHERE isfinite(churn_probability) AND churn_probability BETWEEN 0 AND 1 AND isfinite(predicted_value)
      AND customer_id IN (SELECT customer_id FROM customers)
) GROUP BY ALL
"""
