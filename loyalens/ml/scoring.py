"""Model scoring as column expressions. No join or shuffle is needed, so batch and streaming use the same code."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyalens.functions.numeric import double_literal, sum_sql
from loyalens.ml.encoding import encode_sparse, weighted_sum
from loyalens.ml.model import Model
from loyalens.ml.trees import compile_ensemble, apply_to_complete_rows
from loyalens.operators.metrics import HIGH_RISK_THRESHOLD
from loyalens.operators.requests import (
    SCORING_ENDPOINTS,
    filter_by_endpoint,
    validate_bodies,
)
from loyalens.runtime import spread
from loyalens.schemas import ANSWER_SCHEMA

_OVERFLOW_HEADROOM = 2.0**200


def repartition_for_scoring(model: Model, df: DataFrame) -> DataFrame:
    """Repartition for tree models, whose per-row cost justifies using every core even on a small table."""
    return spread(df) if model.trees else df


def _linear_score(model: Model) -> Column:
    # Very large inputs can overflow to opposite infinities and sum to NaN. If so, recompute at a smaller scale.
    downscaled_inputs = [
        (
            feature._replace(spread=feature.spread * _OVERFLOW_HEADROOM)
            if feature.category is None
            else feature
        )
        for feature in model.inputs
    ]
    fallback_score = weighted_sum(downscaled_inputs, model.weights) * _OVERFLOW_HEADROOM
    return F.nanvl(weighted_sum(model.inputs, model.weights), fallback_score)


def _tree_score(model: Model, only_if: Column) -> Column:
    """Evaluate the trees in NumPy. As nested conditions, even a small forest is too large for the JVM to compile."""
    predict = compile_ensemble(model.trees)
    num_features = len(model.inputs)

    @F.arrow_udf("double")
    def sum_leaf_values(indices: pa.Array, values: pa.Array) -> pa.Array:
        return pa.array(
            apply_to_complete_rows(predict, indices, values, num_features),
            from_pandas=True,
        )

    # Spark evaluates a Python UDF for every row, even inside a conditional, so apply the condition to its input.
    indices, values = encode_sparse(model.inputs)
    return sum_leaf_values(indices, F.when(only_if, values))


def raw_output(model: Model, only_if: Column | bool = True) -> Column:
    """Return the model's raw output, or null if any feature is null or ``only_if`` is not true."""
    output = F.lit(model.intercept)
    if model.weights:
        output += _linear_score(model)
    if model.trees:
        output += _tree_score(model, F.lit(only_if))
    return F.when(F.lit(only_if), output)


def _clip_lower(value: Column, lower_bound: float) -> Column:
    return F.when(value < lower_bound, lower_bound).otherwise(value)


def churn_probability(model: Model, only_if: Column | bool = True) -> Column:
    output = raw_output(model, only_if)
    if model.outputs_probability:
        # Rounding error can push the sum of the tree outputs slightly above 1.
        return F.when(output > 1, 1.0).otherwise(output)
    return 1 / (1 + F.exp(-output))


def is_high_risk(probability_col: str = "churn_probability") -> Column:
    return F.col(probability_col) >= HIGH_RISK_THRESHOLD


def predicted_value(model: Model, only_if: Column | bool = True) -> Column:
    """Return next month's predicted revenue, clipped at zero."""
    return _clip_lower(raw_output(model, only_if), 0.0)


def nearest_segment(model: Model) -> Column:
    """Return the index of the nearest centroid, or the lowest index on ties. Numeric features must be finite."""

    def squared_distance(centroid: Iterable[float]) -> str:
        diffs = [
            f"({feature.scaled_sql()} - {double_literal(coord)})"
            for feature, coord in zip(model.inputs, centroid)
        ]
        return sum_sql([f"pow({diff}, 2)" for diff in diffs])

    candidates = [
        f"struct({squared_distance(c)} AS distance, {i} AS n)"
        for i, c in enumerate(model.centroids)
    ]
    return F.expr(f"array_min(array({', '.join(candidates)})).n")


def score_customers(
    df: DataFrame, churn_model: Model, value_model: Model, segment_model: Model
) -> DataFrame:
    """Return the churn probability, predicted value and segment for each complete row."""
    return df.select(
        "customer_id",
        churn_probability(churn_model).alias("churn_probability"),
        predicted_value(value_model).alias("predicted_value"),
        nearest_segment(segment_model).alias("segment"),
    )


def answer_scoring_requests(
    requests_df: DataFrame, churn_model: Model, value_model: Model
) -> DataFrame:
    """Return one ``ANSWER_SCHEMA`` row per churn or value request in a batch or streaming DataFrame.

    Valid requests get the prediction for their endpoint. Rejected requests keep their validation error and body.
    """

    def is_valid_request_for(endpoint: str) -> Column:
        return F.col("is_valid") & (F.col("endpoint") == endpoint)

    response_cols = {
        "status": F.expr("IF(is_valid, 'scored', 'rejected')"),
        "churn_probability": churn_probability(
            churn_model, is_valid_request_for("churn")
        ),
        "predicted_next_30d_revenue": predicted_value(
            value_model, is_valid_request_for("value")
        ),
        "body": F.expr("IF(is_valid, NULL, body)"),
    }
    validated_df = validate_bodies(filter_by_endpoint(requests_df, *SCORING_ENDPOINTS))
    return (
        validated_df.withColumns(response_cols)
        .withColumn("high_risk", is_high_risk())
        .select(ANSWER_SCHEMA.fieldNames())
    )
