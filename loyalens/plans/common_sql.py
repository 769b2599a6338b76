"""DuckDB SQL fragments shared by the ``*_sql`` modules. Each table is exposed as a view of the same name.

Dates and constants are hardcoded rather than imported, so the SQL also verifies the library's values.
"""

AS_OF = "TIMESTAMP '2026-09-30 23:59:59'"
MONITORED_COLUMNS = (
    "recency_days",
    "frequency_30d",
    "monetary_30d",
    "engagement_score",
    "usage_trend",
)
NUMERIC_COLUMNS = (*MONITORED_COLUMNS, "tenure_days")

HAS_FINITE_FEATURES = " AND ".join(
    f"isfinite({name}::DOUBLE)" for name in NUMERIC_COLUMNS
)
IS_COMPLETE = f"{HAS_FINITE_FEATURES} AND plan IS NOT NULL AND region IS NOT NULL"

UNIQUE_CUSTOMERS = """(
    SELECT * FROM customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY signup_date, plan, region, tenure_days) = 1
)"""
UNIQUE_EVENTS = "(SELECT DISTINCT * FROM customer_events)"
UNIQUE_TRANSACTIONS = "(SELECT DISTINCT * FROM customer_transactions)"
IS_ORPHAN = (
    "(customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customers))"
)


def unpivot_sql(table: str, columns: tuple[str, ...], group_expr: str = "0") -> str:
    """Build SQL that unpivots ``columns`` into ``grp``, ``feature`` and ``x``, keeping nulls."""
    selects = [
        f"SELECT {group_expr} AS grp, '{name}' AS feature, {name}::DOUBLE AS x FROM {table}"
        for name in columns
    ]
    return f"({' UNION ALL '.join(selects)})"


def model_inputs(table: str, key: str, model_name: str) -> str:
    """Build SQL returning the encoded value ``z`` and ``weight`` for each ``key`` and saved model input."""
    numeric_cases = " ".join(
        f"WHEN '{name}' THEN r.{name}::DOUBLE" for name in NUMERIC_COLUMNS
    )
    return f"""(
        SELECT {key}, m.input_no, m.i.feature AS feature, m.i.source_column AS source_column, m.weight,
               CASE WHEN m.i.category IS NULL THEN (CASE m.i.source_column {numeric_cases} END - m.i.center) / m.i.spread
                    ELSE (m.i.category = if(m.i.source_column = 'plan', r.plan, r.region))::DOUBLE END AS z
        FROM {table} r, (
            SELECT unnest(inputs) AS i, generate_subscripts(inputs, 1) - 1 AS input_no, unnest(weights) AS weight
            FROM saved_models WHERE model_name = '{model_name}'
        ) m
    )"""


def raw_outputs(table: str, key: str, model_name: str) -> str:
    """Build SQL returning the saved model's ``raw`` prediction for each ``key``."""
    return f"""(
        WITH RECURSIVE encoded AS MATERIALIZED (
            SELECT {key}, list(z ORDER BY input_no) AS zs, coalesce(sum(weight * z), 0) AS linear
            FROM {model_inputs(table, key, model_name)} GROUP BY ALL
        ), nodes AS MATERIALIZED (
            SELECT tree_no, generate_subscripts(tree, 1) - 1 AS node_no, unnest(tree) AS node
            FROM (SELECT row_number() OVER () AS tree_no, tree
                  FROM (SELECT unnest(trees) AS tree FROM saved_models WHERE model_name = '{model_name}'))
        ), visited AS (
            SELECT {key}, zs, tree_no, node FROM encoded, nodes WHERE node_no = 0
            UNION ALL
            SELECT {key}, zs, v.tree_no, n.node FROM visited v JOIN nodes n ON n.tree_no = v.tree_no
             AND n.node_no = if(zs[v.node.input_no + 1] <= v.node.threshold, v.node.left_no, v.node.right_no)
        )
        SELECT {key}, sum(part) + (SELECT sum(intercept) FROM saved_models WHERE model_name = '{model_name}') AS raw
        FROM (SELECT {key}, linear AS part FROM encoded UNION ALL SELECT {key}, node.leaf_value FROM visited)
        GROUP BY {key}
    )"""


def nearest_segments(table: str, key: str = "customer_id") -> str:
    """Build SQL that assigns each ``key`` to the ``segment`` with the nearest saved centroid."""
    return f"""(
        SELECT {key}, first(segment ORDER BY distance, segment)::INT AS segment FROM (
            SELECT {key}, segment, sum((z - centroid[input_no + 1]) ^ 2) AS distance
            FROM {model_inputs(table, key, "segment")}, (
                SELECT generate_subscripts(centroids, 1) - 1 AS segment, unnest(centroids) AS centroid
                FROM saved_models WHERE model_name = 'segment'
            ) GROUP BY ALL
        ) GROUP BY ALL
    )"""
