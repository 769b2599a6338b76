"""Fitting, comparing and saving models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loyalens.jobs import etl, stages, train
from loyalens.ml import scoring, segmentation
from loyalens.ml.encoding import fit_scaling
from loyalens.ml.model import load_models, read_coefficients, save_model
from loyalens.ml.selection import CHURN, VALUE, Task
from loyalens.operators.cleaning import complete_rows, filter_finite_features
from loyalens.runtime import materialize, new_workspace_path, run_concurrently
from loyalens.schemas import FEATURES, MODELING_TABLE, SNAPSHOTS
from loyalens.sources.tables import read_table, read_tables


def _score_snapshots(
    spark: SparkSession, data_dir: str, task: Task, learner: str, name: str
) -> DataFrame:
    train_df, snapshots_df = read_tables(spark, data_dir, MODELING_TABLE, SNAPSHOTS)
    (model,) = task.fit(train_df, learner)
    scoring_df = scoring.repartition_for_scoring(model, complete_rows(snapshots_df))
    return scoring_df.select(*SNAPSHOTS.key, task.predict(model).alias(name))


def churn_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict churn probabilities for the feature snapshots with a regularised logistic regression."""
    return _score_snapshots(spark, data_dir, CHURN, "logistic", "churn_probability")


def churn_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict churn probabilities for the feature snapshots with a class-balanced random forest."""
    return _score_snapshots(
        spark, data_dir, CHURN, "random_forest", "churn_probability"
    )


def churn_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict churn probabilities for the feature snapshots with gradient-boosted trees."""
    return _score_snapshots(spark, data_dir, CHURN, "boosted", "churn_probability")


def value_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict 30-day revenue for the feature snapshots with a random forest."""
    return _score_snapshots(
        spark, data_dir, VALUE, "random_forest", "predicted_revenue"
    )


def value_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict 30-day revenue for the feature snapshots with gradient-boosted trees, without clipping at zero."""
    return _score_snapshots(spark, data_dir, VALUE, "boosted", "predicted_revenue")


def value_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the elastic-net revenue model and return its coefficients."""
    model_store = new_workspace_path(spark, "models")
    (model,) = VALUE.fit(read_table(spark, data_dir, MODELING_TABLE), "elastic_net")
    save_model(spark, model, model_store, VALUE.name)
    return read_coefficients(spark, model_store, VALUE.name)


def _leaderboard(spark: SparkSession, data_dir: str, task: Task) -> DataFrame:
    output_dir = new_workspace_path(spark, f"select-{task.name}")
    train.select_model(read_table(spark, data_dir, MODELING_TABLE), task, output_dir)
    return train.build_leaderboard(train.run_history(spark, output_dir).read(), task)


def select_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three churn models on one stratified holdout set and save the one with the best ROC-AUC."""
    return _leaderboard(spark, data_dir, CHURN)


def select_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three revenue models on one holdout set and save the one with the lowest RMSE."""
    return _leaderboard(spark, data_dir, VALUE)


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a k-means model and return each customer's segment."""
    df = read_table(spark, data_dir, MODELING_TABLE)
    model = segmentation.fit_segments(df)
    save_model(spark, model, new_workspace_path(spark, "models"), "segment")
    return segmentation.assign_segments(df, model).select("customer_id", "segment")


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each customer's features onto the first two principal components."""
    df = filter_finite_features(read_table(spark, data_dir, MODELING_TABLE))
    return df.select(
        "customer_id", *segmentation.principal_components(df, fit_scaling(df))
    )


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feature snapshots with three models, before and after a save/load round trip."""
    train_df, snapshots_df = map(
        complete_rows, read_tables(spark, data_dir, MODELING_TABLE, SNAPSHOTS)
    )
    scorers = {
        "churn": scoring.churn_probability,
        "value": scoring.predicted_value,
        "segment": scoring.nearest_segment,
    }
    fitted = run_concurrently(
        spark,
        lambda: CHURN.fit(train_df, "logistic")[0],
        lambda: VALUE.fit(train_df, "elastic_net")[0],
        lambda: segmentation.fit_segments(train_df),
    )
    model_store = new_workspace_path(spark, "models")
    run_concurrently(
        spark,
        *[
            partial(save_model, spark, model, model_store, name)
            for name, model in zip(scorers, fitted)
        ],
    )
    loaded = load_models(spark, model_store, *scorers)

    columns = []
    for (name, scorer), fitted_model, loaded_model in zip(
        scorers.items(), fitted, loaded
    ):
        columns += [
            scorer(fitted_model).alias(f"{name}_fitted"),
            scorer(loaded_model).alias(f"{name}_loaded"),
        ]
    return snapshots_df.select(*SNAPSHOTS.key, *columns)


def mart_churn_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the logistic churn model on features from the raw tables, then score the train and test splits."""
    mart = materialize(
        CHURN.usable_rows(etl.build_mart(spark, data_dir)).select(
            "customer_id", *FEATURES, CHURN.label
        )
    )
    split_df = CHURN.split(mart)
    (model,) = CHURN.fit(split_df.filter("split = 'train'"), "logistic")
    save_model(spark, model, new_workspace_path(spark, "models"), CHURN.name)
    return split_df.select(
        "customer_id",
        CHURN.label,
        "split",
        CHURN.predict(model).alias("churn_probability"),
    )


def train_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and return the metrics of the six candidate models and the segment profiles."""
    output_dir = new_workspace_path(spark, "training")
    train.run_training(spark, read_table(spark, data_dir, MODELING_TABLE), output_dir)
    return train.read_metrics(spark, output_dir)


def full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five jobs, stopping after the experiment stage and then resuming, and return the run summary."""
    output_dir = new_workspace_path(spark, "full-run")
    stages.run_stages(spark, data_dir, output_dir, stop_after="experiment")
    stages.run_stages(spark, data_dir, output_dir)
    return stages.run_summary(spark, output_dir)
