"""Tests for scoring requests and stored predictions. The malformed request bodies are synthetic."""

from loyalens.jobs.score import validate_and_store_requests
from loyalens.operators import predictions
from loyalens.operators.requests import lookup_responses, validate_bodies
from loyalens.schemas import CUSTOMERS, FEATURES, PREDICTIONS, REQUESTS
from tests.samples import request_body
from tests.support import INF, NAN, assert_rows_equal, create_df, physical_plan

VALID_BODY = request_body()
VALIDATION_CASES = [
    (VALID_BODY, None),
    (f" \n{VALID_BODY}\t", None),
    (
        request_body(
            extra='{"plan": 1, "plan": [2]}', plan='""', usage_trend='"-1.5e3"'
        ),
        None,
    ),
    (None, "body"),
    ("", "body"),
    ("null", "body"),
    (f"[{VALID_BODY}]", "body"),
    (VALID_BODY[:-1], "body"),
    (f"{VALID_BODY} x", "body"),
    (f"{VALID_BODY}]", "body"),
    (f"{VALID_BODY},{VALID_BODY}", "body"),
    (VALID_BODY.replace('"', "'"), "body"),
    (request_body(monetary_30d="NaN"), "body"),
    ("{}", "recency_days"),
    (request_body(frequency_30d="null", plan=None), "frequency_30d"),
    *[
        (request_body(usage_trend=text), "usage_trend")
        for text in ("true", "[1]", "1e999", '"NaN"', '""')
    ],
    *[
        (request_body(tenure_days=f'"{text}"'), "tenure_days")
        for text in (" 1", "1\\n", "01", "+1", "1.", "1d")
    ],
    (request_body(plan="2"), "plan"),
    (request_body(plan=None, Plan='"free"'), "plan"),
    (request_body(region='["east"]'), "region"),
    (VALID_BODY[:-1] + ', "region": null}', "region"),
]


def test_validation_reports_first_invalid_field(spark):
    validated = validate_bodies(
        create_df(spark, "body string", [(body,) for body, _ in VALIDATION_CASES])
    )
    assert_rows_equal(
        validated.select("body", "bad_field", "is_valid"),
        [(*case, case[1] is None) for case in VALIDATION_CASES],
    )
    assert_rows_equal(
        validated.filter("NOT is_valid").select(*FEATURES).distinct(), [(None,) * 8]
    )


def test_parsing_is_lossless_and_keeps_last_value_of_duplicate_key(spark):
    body = request_body(
        recency_days="1.5",
        frequency_30d="1" + "0" * 30,
        monetary_30d='"1e308"',
        plan='"\\u00ee\\n"',
    )
    body = body[:-1] + ', "tenure_days": 0.1234567890123456, "regio\\u006e": "2"}'
    parsed = validate_bodies(create_df(spark, "body string", [(body,)])).select(
        *FEATURES
    )
    assert_rows_equal(
        parsed,
        [(1.5, 1e30, 1e308, 2.0, 2.0, 0.1234567890123456, "î\n", "2")],
        tolerance=0,
    )


def test_body_is_parsed_once_when_filtered(spark):
    bodies = spark.range(3).selectExpr("string(id) AS body")
    assert (
        physical_plan(validate_bodies(bodies).filter("is_valid")).count("from_json")
        == 1
    )


def test_validation_keeps_rejected_bodies_and_deduplicates_requests(spark, folder):
    rows = [
        (1, "churn", VALID_BODY),
        (1, "churn", VALID_BODY),
        (2, "value", "{}"),
        (3, "Churn", VALID_BODY),
        (4, "segment", None),
    ]
    requests = create_df(
        spark,
        REQUESTS,
        [(n, "2026-10-01", endpoint, None, None, body) for n, endpoint, body in rows],
    )
    validated = validate_and_store_requests(requests, folder).select(
        "request_id", "is_valid", "bad_field", "body"
    )
    assert_rows_equal(
        validated, [(1, True, None, None), (2, False, "recency_days", "{}")]
    )


def test_segment_lookup_returns_latest_stored_segment(spark):
    rows = [
        (1, "2026-09-01", 0),
        (1, "2026-09-02", 3),
        (1, "2026-09-02", 2),
        (1, "2026-09-03", None),
    ]
    rows += [(2, "2026-09-01", None), (None, "2026-09-01", 1)]
    prediction_log = create_df(
        spark,
        PREDICTIONS,
        [(customer, day, 0.5, 1.0, segment) for customer, day, segment in rows],
    )
    requests = create_df(
        spark,
        "request_id bigint, customer_id bigint",
        [(1, 1), (1, 1), (2, 2), (3, None), (4, 9)],
    )
    responses = lookup_responses(
        requests, predictions.get_latest_segments(prediction_log), "customer_id"
    )
    assert_rows_equal(
        responses,
        [
            (1, 1, True, 2),
            (2, 2, False, None),
            (3, None, False, None),
            (4, 9, False, None),
        ],
    )


def test_timestamp_ties_prefer_numbers_then_nan_then_null(spark):
    scores = [(1, NAN, 9.0, 1), (1, -INF, 1.0, 1), (2, None, 9.0, 1), (2, NAN, None, 1)]
    scores += [(3, 0.5, NAN, None), (3, 0.5, NAN, 0)]
    prediction_log = create_df(
        spark,
        PREDICTIONS,
        [(customer, "2026-09-01", *rest) for customer, *rest in scores],
    )
    assert_rows_equal(
        predictions.latest_predictions(prediction_log).drop("scored_at"), scores[1::2]
    )


def test_retention_targets_use_latest_scores_and_apply_limit_before_shuffle(spark):
    scores = [
        (1, "2026-09-01", 0.9, 99.0),
        (1, "2026-09-02", 0.4, 99.0),
        (2, "2026-09-01", 0.5, 10.0),
    ]
    scores += [
        (2, "2026-09-02", NAN, 1.0),
        (3, "2026-09-01", 1.0, 5.0),
        (4, "2026-09-01", 0.8, -3.0),
    ]
    prediction_log = create_df(spark, PREDICTIONS, [(*score, 0) for score in scores])
    customers = create_df(
        spark,
        CUSTOMERS,
        [(n, None, None, "east" if n < 4 else None, None) for n in range(1, 5)],
    )
    targets = predictions.retention_targets(prediction_log, customers, per_region=1)
    assert "row_number(), 1, Partial" in physical_plan(targets)
    assert_rows_equal(targets, [(2, "east", 1, 0.5, 5.0), (4, None, 1, 0.8, 0.0)])
