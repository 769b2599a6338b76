"""A/B tests on conversion.

Exposures are aggregated to four counts per group, and every statistic is a column expression over those counts,
so one job covers any number of experiments and segments. Statistics that are undefined because of a missing arm
or zero variance are null.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loyalens.functions.normal import normal_cdf, two_sided_p_value
from loyalens.operators.joins import join_lookup

# Significance level and planned power of the two-sided test.
ALPHA = 0.05
POWER = 0.8
# Critical z-value for a 95% confidence interval, rounded to two decimals by convention.
Z_CRITICAL_95 = 1.96
# Absolute lift used for sample size planning, and the cap on the resulting target rate.
PLANNED_LIFT = 0.03
MAX_TARGET_RATE = 0.99

# Recommendation labels used in reports.
ROLL_OUT = "ROLL OUT"
DO_NOT_ROLL_OUT = "DO NOT ROLL OUT YET"

NO_SEGMENT = -1

EFFECT_COLUMNS = (
    "control_n",
    "treatment_n",
    "control_rate",
    "treatment_rate",
    "absolute_lift",
    "ci95_low",
    "ci95_high",
    "p_value",
)
SAMPLE_SIZE = "sample_size_per_arm_for_3pp_lift"
RESULT_COLUMNS = (*EFFECT_COLUMNS, "relative_lift", "significant", SAMPLE_SIZE)


def arm_metrics(exposures: DataFrame) -> DataFrame:
    """Return sample size, conversions and conversion rate per arm, sorted. Null outcomes count only toward ``n``."""
    return (
        exposures.groupBy("experiment_id", "variant")
        .agg(
            F.count("*").alias("n"),
            F.sum("converted").alias("conversions"),
            F.avg("converted").alias("conversion_rate"),
        )
        .orderBy(F.asc_nulls_last("experiment_id"), F.asc_nulls_last("variant"))
    )


def _arm_counts() -> list[Column]:
    """Build counts of known outcomes and conversions for control and treatment. Other variants are ignored."""
    return [
        F.expr(
            f"count_if(variant = '{arm}' AND converted IN ({outcomes})) AS {arm}_{name}"
        )
        for arm in ("control", "treatment")
        for name, outcomes in (("n", "0, 1"), ("conversions", "1"))
    ]


def _with_effects(counts: DataFrame, alpha: float) -> DataFrame:
    """Add conversion rates, lift, confidence interval, z-test results and a recommendation.

    The z-test uses pooled variance and the interval uses unpooled variance, so they can disagree in borderline cases.
    """
    rates = counts.selectExpr(
        "*",
        "try_divide(control_conversions, control_n) AS control_rate",
        "try_divide(treatment_conversions, treatment_n) AS treatment_rate",
        "try_divide(control_conversions + treatment_conversions, control_n + treatment_n) AS pooled_rate",
    )

    def standard_error_sql(control_rate: str, treatment_rate: str) -> str:
        return (
            f"sqrt(try_divide({treatment_rate} * (1 - {treatment_rate}), treatment_n)"
            f" + try_divide({control_rate} * (1 - {control_rate}), control_n))"
        )

    lift = "(treatment_rate - control_rate)"
    margin = (
        f"{Z_CRITICAL_95}D * {standard_error_sql('control_rate', 'treatment_rate')}"
    )
    estimates = rates.selectExpr(
        "* EXCEPT (pooled_rate)",
        f"{lift} AS absolute_lift",
        f"try_divide({lift}, control_rate) AS relative_lift",
        f"{lift} - {margin} AS ci95_low",
        f"{lift} + {margin} AS ci95_high",
        f"try_divide({lift}, {standard_error_sql('pooled_rate', 'pooled_rate')}) AS z",
    )
    is_significant = F.coalesce(F.col("p_value") < alpha, F.lit(False))
    return estimates.withColumn("p_value", two_sided_p_value("z")).withColumns(
        {
            "significant": is_significant,
            "recommendation": F.when(
                is_significant & (F.col("ci95_low") > 0), ROLL_OUT
            ).otherwise(DO_NOT_ROLL_OUT),
        }
    )


def estimate_effects(
    exposures: DataFrame, by: Sequence[str] = ("experiment_id",), alpha: float = ALPHA
) -> DataFrame:
    """Compute ``EFFECT_COLUMNS``, ``relative_lift``, ``z``, ``significant`` and ``recommendation`` per group.

    Also supports streaming DataFrames, where the aggregation state is four counts per group.
    """
    return _with_effects(exposures.groupBy(*by).agg(*_arm_counts()), alpha)


def required_noncentrality(alpha: float = ALPHA, power: float = POWER) -> float:
    """Return the difference between arms, in standard errors, needed for a two-sided test to reach ``power``."""
    normal = NormalDist()
    z_critical = normal.inv_cdf(1 - alpha / 2)
    noncentrality = z_critical + normal.inv_cdf(power)
    # The standard formula above ignores rejections in the opposite tail. Correct for them with fixed-point
    # iteration, which converges quickly.
    for _ in range(50):
        noncentrality = z_critical + normal.inv_cdf(
            power - normal.cdf(-noncentrality - z_critical)
        )
    return round(noncentrality, 9)


def _target_rate(lift: Column | float) -> Column:
    uncapped_rate = F.col("control_rate") + lift
    return F.when(uncapped_rate > MAX_TARGET_RATE, MAX_TARGET_RATE).otherwise(
        uncapped_rate
    )


def _cohens_h(target_rate: Column) -> Column:
    return 2 * F.asin(F.sqrt("control_rate")) - 2 * F.asin(F.sqrt(target_rate))


def sample_size_per_arm(
    lift: Column | float, alpha: float = ALPHA, power: float = POWER
) -> Column:
    """Return the sample size per arm needed to detect ``lift`` over the row's ``control_rate``."""
    noncentrality = F.lit(required_noncentrality(alpha, power))
    return F.ceil(
        2 * F.pow(F.try_divide(noncentrality, _cohens_h(_target_rate(lift))), 2)
    )


def experiment_report(exposures: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Compute ``RESULT_COLUMNS`` for each experiment overall (null ``segment_hint``) and per tagged segment.

    Segment effects are exploratory: they are not corrected for multiple comparisons and get no recommendation.
    """
    grouping_sets = [["experiment_id"], ["experiment_id", "segment_hint"]]
    counts = (
        exposures.groupingSets(grouping_sets, "experiment_id", "segment_hint")
        .agg(F.grouping("segment_hint").alias("is_overall"), *_arm_counts())
        .filter("is_overall = 1 OR segment_hint IS NOT NULL")
    )
    results = _with_effects(counts, alpha).withColumn(
        SAMPLE_SIZE, sample_size_per_arm(PLANNED_LIFT, alpha)
    )
    return results.selectExpr(
        "experiment_id",
        "segment_hint",
        *RESULT_COLUMNS,
        "IF(is_overall = 1, recommendation, NULL) AS recommendation",
    )


def power_table(
    exposures: DataFrame,
    lift_points: Sequence[int] = (1, 3, 5),
    alpha: float = ALPHA,
    power: float = POWER,
) -> DataFrame:
    """Compute the required sample size and achieved power per experiment and lift (in percentage points)."""
    z_critical = NormalDist().inv_cdf(1 - alpha / 2)
    lift = F.col("lift_points") / 100
    effective_size = F.expr(
        "1 / (try_divide(1D, control_n) + try_divide(1D, treatment_n))"
    )
    noncentrality = F.abs(_cohens_h(_target_rate(lift))) * F.sqrt(effective_size)
    return (
        estimate_effects(exposures)
        .withColumn("lift_points", F.explode(F.lit(list(lift_points))))
        .withColumns(
            {
                "near_tail": noncentrality - z_critical,
                "far_tail": -noncentrality - z_critical,
            }
        )
        .select(
            "experiment_id",
            "lift_points",
            "control_n",
            "treatment_n",
            _target_rate(lift).alias("target_rate"),
            sample_size_per_arm(lift, alpha, power).alias("sample_size_per_arm"),
            (normal_cdf("near_tail") + normal_cdf("far_tail")).alias("achieved_power"),
        )
    )


def apply_holm_correction(
    results: DataFrame, family_col: str = "experiment_id", alpha: float = ALPHA
) -> DataFrame:
    """Add ``adjusted_p_value`` using Holm's step-down method per test family, and recompute ``significant``."""
    rank_window = Window.partitionBy(family_col).orderBy(F.asc_nulls_last("p_value"))
    family_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_tests = (
        F.count("p_value").over(family_window) - F.rank().over(rank_window) + 1
    )
    adjusted_p_value = F.when(
        F.isnotnull("p_value"), F.least(F.max("_scaled").over(rank_window), F.lit(1.0))
    )
    return (
        results.withColumn("_scaled", remaining_tests * F.col("p_value"))
        .withColumn("adjusted_p_value", adjusted_p_value)
        .withColumn(
            "significant", F.coalesce(F.col("adjusted_p_value") < alpha, F.lit(False))
        )
        .drop("_scaled")
    )


def effects_by_segment(exposures: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute ``EFFECT_COLUMNS`` per experiment and customer ``segment``, which defaults to ``NO_SEGMENT``."""
    segmented = join_lookup(
        exposures, segments.select("customer_id", "segment"), "customer_id", "left"
    )
    by = ["experiment_id", "segment"]
    return estimate_effects(segmented.fillna({"segment": NO_SEGMENT}), by).select(
        *by, *EFFECT_COLUMNS
    )
