import math
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from loyalens.jobs import score
from loyalens.ml import encoding, scoring
from loyalens.ml.encoding import InputFeature
from loyalens.ml.model import Model, load_model, save_model
from loyalens.ml.trees import apply_to_complete_rows
from loyalens.schemas import CUSTOMERS, MODELING_TABLE, PREDICTIONS
from loyalens.sources.files import MissingInputError
from tests.samples import (
    CHURN_MODEL,
    INCOMPLETE_CUSTOMERS,
    SEGMENT_MODEL,
    VALUE_MODEL,
    write_raw_tables,
)
from tests.support import assert_rows_equal, append_rows, create_df

# Customer 1 is exactly at the tree's split threshold and equidistant from the centroids.
FEATURE_ROWS = [
    (1, 5, 0, 10.0, 0.0, 0.0, 0, "Pro", "east", None, None),
    (2, 6, 0, 10.01, 0.0, 0.0, 0, "pro", "east", None, None),
]
EXPECTED_SCORES = [
    (1, 1 / (1 + math.exp(-3)), 0.0, 0),
    (2, 1 / (1 + math.exp(-3)), 21.0, 1),
]


def test_scaling_uses_population_stddev_and_handles_constant_columns(spark):
    df = create_df(spark, "x int, flat double", [(1, 0.1), (2, 0.1), (3, 0.1)])
    scaled = encoding.encode_wide(df, encoding.fit_scaling(df, ["x", "flat"]), [])
    assert_rows_equal(scaled, [(-(1.5**0.5), 0.0), (0.0, 0.0), (1.5**0.5, 0.0)])


def test_one_hot_encoding_sorts_categories_and_encodes_unseen_as_zeros(spark):
    categories = ["b", "' OR '\\", "", "B", "${env:HOME}"]
    inputs = encoding.fit_one_hot_encoding(
        create_df(spark, "plan string", [(plan,) for plan in categories * 2]), ["plan"]
    )
    assert [spec.feature for spec in inputs] == [
        f"cat__plan_{plan}" for plan in sorted(categories)
    ]
    plans = [*categories, "b "]
    actual = create_df(spark, "plan string", [(plan,) for plan in plans]).select(
        "plan", encoding.encode_dense(inputs)
    )
    assert_rows_equal(
        actual,
        [
            (plan, [float(plan == category) for category in sorted(categories)])
            for plan in plans
        ],
    )


def test_encoding_rejects_empty_input_and_too_many_categories(spark):
    with pytest.raises(ValueError, match="no usable rows"):
        encoding.fit_inputs(create_df(spark, MODELING_TABLE, []))
    with pytest.raises(ValueError, match="Too many distinct values in plan"):
        encoding.fit_one_hot_encoding(
            spark.range(1_001).selectExpr("string(id) AS plan"),
            ["plan"],
            max_categories=1_000,
        )


def test_collect_feature_matrix_enforces_row_limit(spark):
    inputs = [InputFeature("id", "id", None, 1.0, 2.0)]
    assert encoding.collect_feature_matrix(
        spark.range(100).orderBy("id").limit(2), inputs, 2
    ).tolist() == [[-0.5], [0.0]]
    with pytest.raises(ValueError, match="Too many sampled rows"):
        encoding.collect_feature_matrix(spark.range(10_001), inputs, 10_000)


def test_probabilities_stay_in_range_when_inputs_overflow(spark):
    inputs = [
        InputFeature("a", "a", None, 0.0, 0.25),
        InputFeature("b", "b", None, 0.0, 0.25),
    ]
    df = create_df(
        spark,
        "a double, b double",
        [(1e308, 0.9e308), (0.9e308, 1e308), (-1e300, 0.0), (None, 0.0)],
    )
    actual = df.select("a", scoring.churn_probability(Model(inputs, 0.0, [1.0, -1.0])))
    assert_rows_equal(
        actual, [(1e308, 1.0), (0.9e308, 0.0), (-1e300, 0.0), (None, None)]
    )


def test_high_cardinality_column_is_encoded_and_scored_without_dropping_categories(
    spark,
):
    df = spark.range(5_001).selectExpr("id", "format_string('%04d', id) AS plan")
    inputs = encoding.fit_one_hot_encoding(df.filter("id < 5000"), ["plan"])
    model = Model(inputs, 0.5, [float(n) for n in range(5_000)])
    dense = encoding.encode_dense(inputs)
    actual = df.select(
        "id", F.size(dense), F.array_position(dense, 1.0) - 1, scoring.raw_output(model)
    )
    assert_rows_equal(
        actual,
        [*((n, 5_000, n, n + 0.5) for n in range(5_000)), (5_000, 5_000, -1, 0.5)],
    )
    assert df.filter("id = 987").select(encoding.encode_vector(inputs)).first()[
        0
    ] == SparseVector(5_000, {987: 1.0})


def test_trees_are_evaluated_only_for_complete_rows():
    evaluated_rows = []
    indices = pa.array([[0, 2]] * 3)
    values = pa.array([None, [5.0, 1.0], [None, 1.0]])
    totals = apply_to_complete_rows(
        lambda inputs: evaluated_rows.extend(inputs.tolist()) or inputs.sum(axis=1),
        indices,
        values,
        3,
    )
    assert evaluated_rows == [[5.0, 0.0, 1.0]] and totals == pytest.approx(
        [math.nan, 6.0, math.nan], nan_ok=True
    )


def test_missing_feature_yields_null_prediction(spark):
    df = create_df(spark, MODELING_TABLE, INCOMPLETE_CUSTOMERS[:2])
    assert_rows_equal(
        df.select(scoring.predicted_value(VALUE_MODEL)), [(None,), (None,)]
    )


def test_saved_models_match_original_scores(spark, sample_models):
    df = create_df(spark, MODELING_TABLE, FEATURE_ROWS)
    assert_rows_equal(
        scoring.score_customers(df, CHURN_MODEL, VALUE_MODEL, SEGMENT_MODEL),
        EXPECTED_SCORES,
    )
    assert_rows_equal(
        scoring.score_customers(df, *score.load_scoring_models(spark, sample_models)),
        EXPECTED_SCORES,
    )


def test_save_overwrites_model_and_load_validates_name(spark, folder):
    save_model(spark, CHURN_MODEL, folder, "value")
    save_model(spark, VALUE_MODEL, folder, "value")
    assert load_model(spark, folder, "value").intercept == VALUE_MODEL.intercept
    for model_dir in (folder, f"{folder}/nowhere"):
        with pytest.raises(MissingInputError, match="'churn' is missing"):
            load_model(spark, model_dir, "churn")
    with pytest.raises(ValueError, match="cannot name a model"):
        save_model(spark, CHURN_MODEL, folder, "..")
    save_model(spark, VALUE_MODEL, f"{folder}/nested", "value")
    with pytest.raises(ValueError, match="several models named"):
        load_model(spark, folder, "value")


def test_append_scores_is_idempotent_and_preserves_existing_rows(spark, folder):
    table = score.predictions_table(spark, folder)
    now = datetime(2026, 10, 1, 6)
    existing_rows = [(None, datetime(2026, 9, 1), 0.5, -1.0, None)] * 2
    table.add("earlier", create_df(spark, PREDICTIONS, existing_rows))
    df = create_df(spark, MODELING_TABLE, FEATURE_ROWS + INCOMPLETE_CUSTOMERS)
    for scored_at in (now, None):
        score.append_scores(
            df,
            [CHURN_MODEL, VALUE_MODEL, SEGMENT_MODEL],
            folder,
            "weekly-40",
            scored_at,
        )
    assert table.read().schema == PREDICTIONS.schema
    assert_rows_equal(
        table.read(),
        existing_rows + [(customer, now, *rest) for customer, *rest in EXPECTED_SCORES],
    )


def test_scoring_raw_tables_quarantines_incomplete_customers(
    spark, folder, sample_models
):
    input_dir = write_raw_tables(f"{folder}/in")
    output_dir = f"{folder}/out"
    append_rows(input_dir, CUSTOMERS, [(4, None, "pro", None, 1)])
    with pytest.raises(MissingInputError):
        score.score_raw_tables(
            spark, input_dir, f"{folder}/no-models", output_dir, "first"
        )
    assert not Path(output_dir).exists()

    score.score_raw_tables(spark, input_dir, sample_models, output_dir, "first")
    scores = (
        score.predictions_table(spark, output_dir)
        .read()
        .select("customer_id", "predicted_value", "segment")
    )
    assert_rows_equal(scores, [(1, 21.0, 0), (2, 0.0, 1), (3, 0.0, 1)])
    unscored = (
        score.unscored_customers(spark, output_dir)
        .read()
        .select("customer_id", "reason")
    )
    assert_rows_equal(unscored, [(4, "no signup_date, no region")])
