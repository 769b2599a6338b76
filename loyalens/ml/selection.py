"""Model selection: compare new candidates on a shared holdout set, and deployed models on later outcomes."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loyalens.functions.numeric import is_finite
from loyalens.ml import training
from loyalens.ml.model import Model
from loyalens.ml.scoring import churn_probability, raw_output
from loyalens.ml.training import DEFAULT_SETTINGS, Hyperparameters, TrainingSet
from loyalens.operators import metrics
from loyalens.operators.cleaning import complete_rows
from loyalens.operators.sampling import train_test_split
from loyalens.runtime import cached, run_concurrently, spread
from loyalens.schemas import CHURN_LABEL, FEATURES, VALUE_LABEL

# Round scores so that those differing only by floating-point noise count as ties.
SCORE_DECIMALS = 9


@dataclass(frozen=True)
class Task:
    """A prediction problem: its label, its candidate learners in order of preference, and how to rank them."""

    name: str
    family: str
    label: str
    has_label: Callable[[], Column]
    stratify_by: str | None
    learners: Mapping[str, Callable[[TrainingSet, Hyperparameters], Model]]
    predict: Callable[[Model], Column]
    evaluate: Callable[..., DataFrame]
    metrics: Sequence[str]
    merit: Callable[[Mapping[str, float | None]], float]

    def usable_rows(self, df: DataFrame) -> DataFrame:
        return complete_rows(df).filter(self.has_label())

    def split(
        self, df: DataFrame, settings: Hyperparameters = DEFAULT_SETTINGS
    ) -> DataFrame:
        return train_test_split(
            df, settings.test_share, settings.seed, stratify_by=self.stratify_by
        )

    def fit(
        self,
        df: DataFrame,
        *learner_names: str,
        settings: Hyperparameters = DEFAULT_SETTINGS
    ) -> list[Model]:
        """Fit the named learners concurrently on the complete, labelled rows, with shared preprocessing."""
        training_set = training.prepare_training_set(
            self.usable_rows(df), self.label, settings
        )
        fit_jobs = [
            partial(self.learners[name], training_set, settings)
            for name in learner_names
        ]
        return run_concurrently(df.sparkSession, *fit_jobs)


CHURN = Task(
    name="churn",
    family="classification",
    label=CHURN_LABEL,
    has_label=lambda: F.col(CHURN_LABEL).isin(0, 1),
    stratify_by=CHURN_LABEL,
    learners={
        "logistic": training.fit_logistic,
        "random_forest": training.fit_churn_forest,
        "boosted": training.fit_churn_boosted,
    },
    predict=churn_probability,
    evaluate=metrics.classification_metrics,
    metrics=metrics.CLASSIFICATION_METRICS,
    merit=lambda scores: -math.inf if scores["roc_auc"] is None else scores["roc_auc"],
)

VALUE = Task(
    name="value",
    family="regression",
    label=VALUE_LABEL,
    has_label=lambda: is_finite(VALUE_LABEL),
    stratify_by=None,
    learners={
        "elastic_net": training.fit_elastic_net,
        "random_forest": training.fit_value_forest,
        "boosted": training.fit_value_boosted,
    },
    predict=raw_output,
    evaluate=metrics.regression_metrics,
    metrics=metrics.REGRESSION_METRICS,
    merit=lambda scores: -scores["rmse"],
)


@dataclass(frozen=True)
class ModelComparison:
    """A task's candidate models and their unrounded holdout metrics."""

    task: Task
    models: dict[str, Model]
    scores: dict[str, dict[str, float | None]]
    train_rows: int
    test_rows: int

    @property
    def winner(self) -> str:
        """The name of the best model. Ties go to the first candidate."""
        return max(self.models, key=lambda name: self.task.merit(self.scores[name]))


def _score_with_models(
    df: DataFrame, keep_cols: Sequence[str], score_exprs: Mapping[str, Column]
) -> DataFrame:
    """Score with several models in one scan and unpivot the results to ``model_name`` and ``score``."""
    wide_df = df.select(
        *keep_cols, *[score.alias(name) for name, score in score_exprs.items()]
    )
    return wide_df.unpivot(list(keep_cols), None, "model_name", "score")


def compare_candidates(
    df: DataFrame, task: Task, settings: Hyperparameters = DEFAULT_SETTINGS
) -> ModelComparison:
    """Fit the preprocessing and all of the task's learners on the train split, and evaluate on the test split."""
    valid_df = task.usable_rows(df).select("customer_id", *FEATURES, task.label)
    # Without caching, each of about ten scans would re-read the table and re-hash every ID.
    with cached(task.split(valid_df, settings)) as split_df:
        train_df = split_df.filter("split = 'train'")
        test_df = spread(split_df.filter("split = 'test'"))
        train_count = train_df.count()
        models = dict(
            zip(task.learners, task.fit(train_df, *task.learners, settings=settings))
        )
        scored_df = _score_with_models(
            test_df,
            [task.label],
            {name: task.predict(model) for name, model in models.items()},
        )
        results = {
            row.model_name: row
            for row in task.evaluate(
                scored_df, task.label, "score", ["model_name"]
            ).collect()
        }
    scores = {
        name: {metric: results[name][metric] for metric in task.metrics}
        for name in models
    }
    return ModelComparison(
        task, models, scores, train_count, next(iter(results.values())).n
    )


def compare_churn_models(
    df: DataFrame, models: Mapping[str, Model], group_col: str
) -> DataFrame:
    """Evaluate fitted churn models on each group of labelled rows, flagging one model per group as ``is_best``.

    Models are ranked by descending ROC-AUC, with ties broken by their order in ``models``.
    """
    score_exprs = {
        name: F.round(churn_probability(model), SCORE_DECIMALS)
        for name, model in models.items()
    }
    scored_df = _score_with_models(
        CHURN.usable_rows(df), [group_col, CHURN_LABEL], score_exprs
    )
    tiebreaker = F.array_position(F.lit(list(models)), F.col("model_name"))
    rank = F.row_number().over(
        Window.partitionBy(group_col).orderBy(F.desc("roc_auc"), tiebreaker)
    )
    metrics_df = metrics.classification_metrics(
        scored_df, CHURN_LABEL, "score", [group_col, "model_name"]
    )
    return metrics_df.withColumn("is_best", rank == 1)
