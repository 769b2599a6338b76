import math
import re

import pytest

from loyalens.operators import randomisation
from loyalens.operators.randomisation import audit_randomisation
from loyalens.runtime import session_settings
from loyalens.schemas import EXPERIMENTS, NUMERIC_FEATURES
from tests.support import INF, NAN, assert_rows_equal, create_df, physical_plan

FEATURE_SCHEMA = ", ".join(
    ["customer_id bigint", *[f"{name} double" for name in NUMERIC_FEATURES]]
)


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


def run_audit(spark, customer_id_expr: str):
    columns = [
        "string(id % 2) AS experiment_id",
        "IF(id % 4 < 2, 'control', 'treatment') AS variant",
        "0 AS converted",
    ]
    exposures = spark.range(20_000).selectExpr(
        f"{customer_id_expr} AS customer_id", *columns
    )
    customers = spark.range(20_000).selectExpr(
        "abs(id) AS customer_id", *[f"id AS {n}" for n in NUMERIC_FEATURES]
    )
    return audit_randomisation(exposures, customers, customers)


def test_audit_shuffles_each_table_once_and_sorts_exposures_once(spark):
    plan = physical_plan(run_audit(spark, "id DIV 2"))
    assert re.findall(r"Exchange \w+\((\w+)", plan) == [
        "experiment_id",
        *["customer_id"] * 3,
    ]
    assert (
        len(re.findall(r"Sort \[.*experiment_id", plan)) == 1
        and "Broadcast" not in plan
    )


def test_hot_key_is_salted_and_aggregated_before_feature_join(spark):
    audit = run_audit(spark, "IF(id % 5 = 0, 0, id)")
    plan = physical_plan(audit)
    assert (
        plan.index("SortMergeJoin") < plan.index("SortAggregate") < plan.index("_salt")
    )
    assert "REPARTITION_BY_COL" not in plan
    assert_rows_equal(
        audit.drop("max_imbalance"),
        [(name, 8001, 4000, 4000, 1, 0, 0, 0, 1.0) for name in "01"],
    )


@pytest.mark.parametrize("hot", [[], [1, None]], ids=["even", "skewed"])
def test_audit_handles_null_duplicate_and_missing_rows(spark, monkeypatch, hot):
    monkeypatch.setattr(randomisation, "hot_keys", lambda *_: hot)
    rows = [
        *[("a", 1, "control", 1)] * 2,
        ("a", 1, "banner", None),
        ("a", 2, "control", 2),
        ("a", 3, "treatment", None),
        ("a", 3, "waitlist", 0),
        ("a", 4, "treatment", 1),
        ("a", 5, "control", 0),
        ("a", 5, "treatment", 0),
        ("a", 6, "Control", 0),
        *[("a", None, None, None)] * 2,
        (None, 1, "control", 0),
        ("b", 7, None, 1),
    ]
    exposures = create_df(spark, EXPERIMENTS, [(*row, None) for row in rows])
    customers = create_df(
        spark, "customer_id bigint", [(n,) for n in (1, 1, 2, 3, 4, 5, 7, None)]
    )
    # Duplicate feature rows count once. Customer 7 has two distinct rows, so both count.
    values = [
        (1, 1.0),
        (1, 1.0),
        (2, 3.0),
        (3, 5.0),
        (4, 7.0),
        (5, 99.0),
        (7, 1.0),
        (7, 2.0),
        (None, 9.0),
    ]
    features = create_df(
        spark,
        FEATURE_SCHEMA,
        [(n, value, NAN, INF, None, 1.0, 0.0) for n, value in values],
    )
    single_customer_p_value = math.erfc(math.sqrt(0.5))
    expected = [
        ("a", 7, 2, 2, 1, 2, 2, 2, 1.0, 4.0),
        (None, 1, 1, 0, 0, 0, 0, 0, single_customer_p_value, None),
        ("b", 2, 0, 0, 0, 2, 0, 0, None, None),
    ]
    assert_rows_equal(audit_randomisation(exposures, customers, features), expected)
    unmatched = audit_randomisation(exposures, customers.limit(0), features.limit(0))
    assert_rows_equal(
        unmatched.select("enrolled", "unregistered", "max_imbalance"),
        [(7, 7, None), (1, 1, None), (1, 1, None)],
    )
    assert_rows_equal(audit_randomisation(exposures.limit(0), customers, features), [])
