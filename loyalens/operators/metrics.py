"""Classification and regression metrics for prediction/label pairs, with optional grouping."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loyalens.functions.numeric import double_literal, ratio_or_zero
from loyalens.operators.joins import join_lookup
from loyalens.operators.ordering import with_descending_running_totals
from loyalens.runtime import checkpoint_df

# Customers with a churn probability at or above this threshold are flagged as high risk.
HIGH_RISK_THRESHOLD = 0.5

CLASSIFICATION_METRICS = ("roc_auc", "pr_auc", "f1", "precision", "recall", "brier")
REGRESSION_METRICS = ("mae", "rmse", "r2")

_PAIR_COUNT_SQL = "double(sum(positives)) * sum(negatives)"
# For each negative, count the positives with a higher score. Ties count as half.
_ROC_AUC_SQL = f"try_divide(sum(negatives * (positives_so_far - positives / 2)), {_PAIR_COUNT_SQL}) AS roc_auc"
_COUNT_EXPRS = ("sum(positives + negatives) AS n", "sum(positives) AS positives")


def with_overall_group(df: DataFrame, group_col: str) -> DataFrame:
    """Duplicate each row with a null ``group_col`` to form an overall group. The column must have no nulls."""
    return df.withColumn(group_col, F.explode(F.array(F.col(group_col), F.lit(None))))


def _class_counts(label: str) -> list[Column]:
    return [
        F.count_if(F.col(label) == 1).alias("positives"),
        F.count_if(F.col(label) == 0).alias("negatives"),
    ]


def _cumulative_class_counts(
    pairs: DataFrame, label: str, score: str, by: Sequence[str]
) -> DataFrame:
    """Return class counts per distinct score, with running totals in descending score order."""
    score_counts = pairs.groupBy(*by, F.col(score).cast("double").alias("score")).agg(
        *_class_counts(label)
    )
    return with_descending_running_totals(
        score_counts, "score", ["positives", "negatives"], by
    )


def classification_metrics(
    pairs: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    threshold: float = HIGH_RISK_THRESHOLD,
) -> DataFrame:
    """Compute ``n``, ``positives``, ``flagged_share`` and exact ``CLASSIFICATION_METRICS`` for finite scores.

    ``pr_auc`` is non-interpolated average precision. Precision, recall and F1 treat scores at or above
    ``threshold`` as positive predictions and are 0 when undefined. Both AUCs are null when undefined.
    """
    is_flagged = f"score >= {double_literal(threshold)}"
    true_positives = f"sum(IF({is_flagged}, positives, 0))"
    flagged_count = f"sum(IF({is_flagged}, positives + negatives, 0))"
    precision_at_score = (
        "try_divide(positives_so_far, positives_so_far + negatives_so_far)"
    )
    metric_exprs = [
        *_COUNT_EXPRS,
        _ROC_AUC_SQL,
        f"try_divide(sum(positives * {precision_at_score}), sum(positives)) AS pr_auc",
        f"coalesce(try_divide({true_positives}, {flagged_count}), 0) AS precision",
        f"coalesce(try_divide({true_positives}, sum(positives)), 0) AS recall",
        f"coalesce(try_divide(2 * {true_positives}, {flagged_count} + sum(positives)), 0) AS f1",
        "try_divide(sum(positives * pow(1 - score, 2) + negatives * pow(score, 2)),"
        " sum(positives + negatives)) AS brier",
        f"try_divide({flagged_count}, sum(positives + negatives)) AS flagged_share",
    ]
    return (
        _cumulative_class_counts(pairs, label, score, by)
        .groupBy(*by)
        .agg(*map(F.expr, metric_exprs))
    )


def threshold_curve(pairs: DataFrame, label: str, score: str) -> DataFrame:
    """Compute the ROC and precision-recall curves, using each distinct score as an inclusive threshold."""
    tp = F.col("positives_so_far")
    fp = F.col("negatives_so_far")
    return _cumulative_class_counts(pairs, label, score, ()).select(
        F.col("score").alias("threshold"),
        tp.alias("true_positives"),
        fp.alias("false_positives"),
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, "positives_in_all").alias("recall"),
        ratio_or_zero(fp, "negatives_in_all").alias("false_positive_rate"),
        ratio_or_zero(2 * tp, tp + fp + F.col("positives_in_all")).alias("f1"),
    )


def approximate_roc_auc(
    pairs: DataFrame,
    label: str,
    score: str,
    by: Sequence[str],
    max_error: float = 0.005,
    bins: int = 16_384,
) -> DataFrame:
    """Compute ``n``, ``positives`` and ``roc_auc`` (within ``max_error``) per group, for scores in [0, 1].

    The estimate shuffles only a histogram per group and treats scores in the same bin as tied. The
    histogram also gives an error bound. Groups whose bound is too large, because their scores are
    concentrated in a few bins, fall back to the exact computation.
    """
    pairs = pairs.select(F.struct(*by).alias("_group"), label, score)
    histogram = pairs.groupBy("_group", F.floor(F.col(score) * bins).alias("bin")).agg(
        *_class_counts(label), (F.min(score) < F.max(score)).alias("is_mixed")
    )
    cumulative_positives = F.sum("positives").over(
        Window.partitionBy("_group").orderBy(F.desc("bin"))
    )
    error_bound = f"try_divide(sum(IF(is_mixed, positives / 2 * negatives, 0)), {_PAIR_COUNT_SQL})"
    within_tolerance = (
        f"coalesce({error_bound}, 0) < {double_literal(max_error)} AS is_close"
    )
    estimates = checkpoint_df(
        histogram.withColumn("positives_so_far", cumulative_positives)
        .groupBy("_group")
        .agg(*map(F.expr, [*_COUNT_EXPRS, _ROC_AUC_SQL, within_tolerance]))
    )
    results = estimates.filter("is_close")
    fallback_groups = estimates.filter("NOT is_close")
    if not fallback_groups.isEmpty():
        join_key = F.to_json("_group").alias("_name")
        fallback_df = join_lookup(
            pairs.select("*", join_key),
            fallback_groups.select(join_key),
            "_name",
            "left_semi",
        )
        exact_metrics = classification_metrics(fallback_df, label, score, ["_group"])
        results = results.unionByName(exact_metrics, allowMissingColumns=True)
    return results.select("_group.*", "n", "positives", "roc_auc")


def regression_metrics(
    pairs: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n`` and ``REGRESSION_METRICS`` for finite pairs. ``r2`` is null if all labels are equal."""
    error = F.col(prediction) - F.col(label)
    mse = F.avg(error * error)
    return pairs.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(mse).alias("rmse"),
        F.when(
            F.min(label) < F.max(label), 1 - F.try_divide(mse, F.var_pop(label))
        ).alias("r2"),
    )
