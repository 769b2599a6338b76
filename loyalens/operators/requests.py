"""Bulk validation and response lookup for scoring service requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalens.functions.json_text import (
    parse_json_number,
    parse_json_object,
    parse_json_string,
)
from loyalens.operators.cleaning import dedupe_by_key
from loyalens.operators.joins import join_lookup
from loyalens.operators.reshaping import with_columns_evaluated_once
from loyalens.runtime import spread
from loyalens.schemas import CATEGORY_FEATURES, FEATURES, NUMERIC_FEATURES

SCORING_ENDPOINTS = ("churn", "value")


def filter_by_endpoint(requests: DataFrame, *endpoints: str) -> DataFrame:
    return requests.filter(F.col("endpoint").isin(*endpoints))


def dedupe_requests(requests: DataFrame) -> DataFrame:
    return dedupe_by_key(requests, ["request_id"])


def validate_bodies(requests: DataFrame) -> DataFrame:
    """Parse each JSON ``body`` and add ``is_valid``, ``bad_field`` and the features (batch or streaming).

    ``bad_field`` is ``body`` if the body is not a JSON object, otherwise the first feature that is missing
    or has the wrong type. All features are null for invalid requests. Ranges and categories are not checked.
    """
    json_fields = parse_json_object(F.col("body"), NUMERIC_FEATURES, CATEGORY_FEATURES)
    parsed_df = with_columns_evaluated_once(
        with_columns_evaluated_once(spread(requests), _members=json_fields),
        **{
            name: parse_json_number(F.col(f"_members.{name}"))
            for name in NUMERIC_FEATURES
        },
        **{
            name: parse_json_string(F.col(f"_members.{name}"))
            for name in CATEGORY_FEATURES
        },
    )
    null_checks = " ".join(f"WHEN {name} IS NULL THEN '{name}'" for name in FEATURES)
    checked_df = parsed_df.withColumn(
        "bad_field", F.expr(f"CASE WHEN _members IS NULL THEN 'body' {null_checks} END")
    )
    return checked_df.selectExpr(
        *requests.columns,
        "bad_field IS NULL AS is_valid",
        "bad_field",
        *[f"IF(bad_field IS NULL, {name}, NULL) AS {name}" for name in FEATURES],
    )


def lookup_responses(requests: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join requests to a lookup table unique on ``key`` and deduplicate. ``found`` indicates a match."""
    request_keys = requests.select("request_id", key)
    responses = join_lookup(
        request_keys, lookup_df.withColumn("found", F.lit(True)), key, "left"
    )
    value_cols = [name for name in lookup_df.columns if name != key]
    return responses.select(
        "request_id", key, F.isnotnull("found").alias("found"), *value_cols
    ).distinct()
