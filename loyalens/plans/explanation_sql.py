"""DuckDB SQL equivalents of the linear model queries in ``explanation``."""

from loyalens.plans.common_sql import IS_COMPLETE, model_inputs, raw_outputs

_CUSTOMERS = f"(SELECT * FROM modeling_table WHERE {IS_COMPLETE})"
_CONTRIBUTIONS = f"""(
    SELECT *, weight * (z - avg(z) OVER (PARTITION BY input_no)) AS contribution
    FROM {model_inputs(_CUSTOMERS, "customer_id", "churn")}
)"""

LINEAR_ATTRIBUTIONS = f"""
SELECT customer_id, feature, z AS feature_value, contribution AS attribution FROM {_CONTRIBUTIONS}
"""

TOP_CHURN_DRIVERS = f"""
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY attribution DESC, source_column)::INT AS driver_rank,
       source_column, attribution, 1 / (1 + exp(-raw)) AS churn_probability
FROM (SELECT customer_id, source_column, sum(contribution) AS attribution FROM {_CONTRIBUTIONS} GROUP BY ALL)
JOIN {raw_outputs(_CUSTOMERS, "customer_id", "churn")} USING (customer_id)
WHERE churn_probability >= 0.5 AND attribution > 0 QUALIFY driver_rank <= 3
"""
