"""A/B test planning, variant assignment and analysis."""

from pyspark.sql import DataFrame, SparkSession

from loyalens.jobs import experiment
from loyalens.ml.model import load_model
from loyalens.ml.segmentation import assign_segments
from loyalens.operators import experiments, kpis, randomisation, sampling
from loyalens.operators.requests import filter_by_endpoint
from loyalens.plans import model_store_path
from loyalens.runtime import new_workspace_path
from loyalens.schemas import (
    CUSTOMERS,
    DEFAULT_AS_OF,
    EVENTS,
    EXPERIMENTS,
    MODELING_TABLE,
    REQUESTS,
    TRANSACTIONS,
)
from loyalens.sources.tables import read_table, read_tables

UPCOMING_EXPERIMENTS = ("renewal_a", "renewal_b")


def _run_experiment_job(spark: SparkSession, data_dir: str) -> str:
    output_dir = new_workspace_path(spark, "experiments")
    experiment.run_experiments(
        spark, read_table(spark, data_dir, EXPERIMENTS), output_dir
    )
    return output_dir


def ab_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the experiment job and return overall results with a recommendation, plus results per tagged segment."""
    return experiment.read_flat_results(spark, _run_experiment_job(spark, data_dir))


def experiment_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the requested experiment results in the stored reports."""
    requests = filter_by_endpoint(read_table(spark, data_dir, REQUESTS), "experiment")
    return experiment.look_up_summaries(requests, _run_experiment_job(spark, data_dir))


def experiment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sample size, conversions and conversion rate per arm."""
    return experiments.arm_metrics(read_table(spark, data_dir, EXPERIMENTS))


def ab_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each experiment's required sample size and achieved power for lifts of 1, 3 and 5 percentage points."""
    return experiments.power_table(read_table(spark, data_dir, EXPERIMENTS))


def ab_segment_effects_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate segment effects with Holm-adjusted p-values within each experiment."""
    group_by = ["experiment_id", "segment_hint"]
    tagged_exposures = read_table(spark, data_dir, EXPERIMENTS).filter(
        "segment_hint IS NOT NULL"
    )
    return experiments.apply_holm_correction(
        experiments.estimate_effects(tagged_exposures, group_by)
    ).select(
        *group_by,
        "control_n",
        "treatment_n",
        "absolute_lift",
        "p_value",
        "adjusted_p_value",
        "significant"
    )


def ab_effects_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each experiment's effect per segment of the deployed clustering model."""
    exposures, customers = read_tables(spark, data_dir, EXPERIMENTS, MODELING_TABLE)
    model = load_model(spark, model_store_path(spark, data_dir), "segment")
    return experiments.effects_by_segment(exposures, assign_segments(customers, model))


def experiment_arm_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute guardrail metrics (activity, spend and churn) per arm to detect side effects of a conversion lift."""
    tables = read_tables(
        spark, data_dir, EXPERIMENTS, EVENTS, TRANSACTIONS, MODELING_TABLE
    )
    return kpis.arm_kpis(*tables, DEFAULT_AS_OF)


def assign_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every customer to an arm of each upcoming experiment."""
    return sampling.assign_variants(
        read_table(spark, data_dir, CUSTOMERS), UPCOMING_EXPERIMENTS
    )


def experiment_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each experiment for sample ratio mismatch, overlapping arms, missing data and covariate imbalance."""
    return randomisation.audit_randomisation(
        *read_tables(spark, data_dir, EXPERIMENTS, CUSTOMERS, MODELING_TABLE)
    )
