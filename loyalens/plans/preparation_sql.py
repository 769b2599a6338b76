"""DuckDB SQL equivalents of the analyses in ``preparation``."""

from loyalens.plans.common_sql import (
    IS_COMPLETE,
    HAS_FINITE_FEATURES,
    NUMERIC_COLUMNS,
    unpivot_sql,
)

SAMPLE_N = f"""
SELECT customer_id, {", ".join(NUMERIC_COLUMNS)}, plan, region FROM modeling_table
ORDER BY md5('42:' || customer_id), customer_id LIMIT 400
"""

RANDOM_SPLIT = """
SELECT customer_id,
       if(row_number() OVER (ORDER BY md5('split-42:' || customer_id)) <= ceil(count(*) OVER () / 4),
          'test', 'train') AS split
FROM modeling_table WHERE isfinite(next_30d_revenue)
"""

# Largest remainder method: with two labels, it reduces to rounding each quota. Ties go to label 0.
STRATIFIED_SPLIT = """
SELECT customer_id, churn_30d,
       if(place <= if(churn_30d = 0, floor(quota + 0.5), ceil(quota - 0.5)), 'test', 'train') AS split
FROM (
    SELECT *, row_number() OVER (PARTITION BY churn_30d ORDER BY md5('split-42:' || customer_id)) AS place,
           ceil(count(*) OVER () / 4) * count(*) OVER (PARTITION BY churn_30d) / count(*) OVER () AS quota
    FROM modeling_table WHERE churn_30d IN (0, 1)
)
"""

BASELINE_CURRENT_SPLIT = """
SELECT customer_id,
       if(row_number() OVER (ORDER BY md5('1:' || customer_id)) <= round_even(count(*) OVER () / 2, 0),
          'baseline', 'current') AS split
FROM modeling_table
"""

_STANDARDIZED_COLUMNS = ", ".join(
    f"({name} - avg({name}) OVER ()) / coalesce(nullif(stddev_pop({name}) OVER (), 0), 1) AS {name}"
    for name in NUMERIC_COLUMNS
)
STANDARDIZE = f"SELECT customer_id, {_STANDARDIZED_COLUMNS} FROM (SELECT * FROM modeling_table WHERE {HAS_FINITE_FEATURES})"

ENCODE_FEATURES = f"""
WITH learned AS (SELECT * FROM modeling_table WHERE {IS_COMPLETE}),
later AS (SELECT * FROM feature_snapshots WHERE {IS_COMPLETE}),
scales AS (
    SELECT feature, avg(x) AS center, coalesce(nullif(stddev_pop(x), 0), 1) AS spread
    FROM {unpivot_sql("learned", NUMERIC_COLUMNS)} GROUP BY ALL
), categories AS (
    SELECT *, 5 + row_number() OVER (ORDER BY name, category) AS input_no
    FROM (SELECT 'plan' AS name, plan AS category FROM learned UNION SELECT 'region', region FROM learned)
)
SELECT grp.customer_id, grp.snapshot_date, (list_position({list(NUMERIC_COLUMNS)}, feature) - 1)::INT AS input_no,
       'num__' || feature AS feature, (x - center) / spread AS value
FROM {unpivot_sql("later", NUMERIC_COLUMNS, "struct_pack(customer_id, snapshot_date)")} JOIN scales USING (feature)
UNION ALL
SELECT customer_id, snapshot_date, input_no::INT, 'cat__' || name || '_' || category,
       (category = if(name = 'plan', plan, region))::DOUBLE
FROM later, categories
"""
