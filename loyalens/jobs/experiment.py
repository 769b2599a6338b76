"""Experiment job: write one nested JSON result per A/B test to ``experiment_results/``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalens.operators.experiments import (
    RESULT_COLUMNS,
    SAMPLE_SIZE,
    experiment_report,
)
from loyalens.operators.requests import lookup_responses
from loyalens.schemas import EXPERIMENTS
from loyalens.sources.reports import read_records, write_records
from loyalens.sources.tables import Source, read_source

RESULTS = "experiment_results"

# Treatment effect metrics, stored for the overall experiment and for each segment.
_EFFECT_COLUMN_TYPES = {
    "control_n": "bigint",
    "treatment_n": "bigint",
    "control_rate": "double",
    "treatment_rate": "double",
    "absolute_lift": "double",
    "relative_lift": "double",
    "ci95": "array<double>",
    "p_value": "double",
    "significant": "boolean",
    SAMPLE_SIZE: "bigint",
}
_EFFECT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _EFFECT_COLUMN_TYPES.items()
)
RESULT_SCHEMA = (
    f"experiment_id string, {_EFFECT_SCHEMA}, segment_effects map<string, struct<{_EFFECT_SCHEMA}>>,"
    " recommendation string"
)
_INTERVAL_BOUNDS = ("ci95[0] AS ci95_low", "ci95[1] AS ci95_high")


def run_experiments(spark: SparkSession, source: Source, output_folder: str) -> None:
    """Analyse every experiment in an exposure table and overwrite any previous results."""
    report = experiment_report(read_source(spark, source, EXPERIMENTS))
    effect = F.struct(*_EFFECT_COLUMN_TYPES)
    is_segment = F.isnotnull("segment_hint")
    segment_entries = F.sort_array(
        F.collect_list(F.when(is_segment, F.struct("segment_hint", effect)))
    )
    nested_df = (
        report.withColumn("ci95", F.array("ci95_low", "ci95_high"))
        .groupBy("experiment_id")
        .agg(
            F.first(F.when(~is_segment, effect), ignorenulls=True).alias("overall"),
            F.map_from_entries(segment_entries).alias("segment_effects"),
            F.max("recommendation").alias("recommendation"),
        )
        .select("experiment_id", "overall.*", "segment_effects", "recommendation")
    )
    write_records(nested_df, f"{output_folder}/{RESULTS}")


def read_results(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the stored results as one nested row per experiment."""
    return read_records(spark, f"{output_folder}/{RESULTS}", RESULT_SCHEMA)


def read_flat_results(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the stored results, flattened to the ``experiment_report`` schema."""
    return flatten_results(read_results(spark, output_folder), ["experiment_id"])


def flatten_results(
    nested_df: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Explode each result into one overall row and one row per segment, keeping ``passthrough_columns``."""
    overall = f"struct(string(NULL) AS key, struct({', '.join(_EFFECT_COLUMN_TYPES)}) AS value)"
    entries = f"concat(array({overall}), nvl(map_entries(segment_effects), array()))"
    return (
        nested_df.selectExpr(
            *passthrough_columns,
            "recommendation",
            f"inline({entries}) AS (segment_hint, effect)",
        )
        .selectExpr("* EXCEPT (effect)", "effect.*")
        .selectExpr("*", *_INTERVAL_BOUNDS)
        .selectExpr(
            *passthrough_columns,
            "segment_hint",
            *RESULT_COLUMNS,
            "IF(segment_hint IS NULL, recommendation, NULL) AS recommendation",
        )
    )


def look_up_results(requests: DataFrame, output_folder: str) -> DataFrame:
    """Look up the full stored result, including segment effects, for each requested ``experiment_id``."""
    # Responses are deduplicated with distinct(), which does not support map columns, so convert the map to an array.
    results = read_results(requests.sparkSession, output_folder)
    lookup_df = results.withColumn("segment_effects", F.map_entries("segment_effects"))
    responses = lookup_responses(requests, lookup_df, "experiment_id")
    return responses.withColumn(
        "segment_effects", F.map_from_entries("segment_effects")
    )


def look_up_summaries(requests: DataFrame, output_folder: str) -> DataFrame:
    """Look up each requested experiment's lift, confidence interval, p-value, segment count and recommendation."""
    summaries = read_results(requests.sparkSession, output_folder).selectExpr(
        "experiment_id",
        "absolute_lift",
        *_INTERVAL_BOUNDS,
        "p_value",
        "size(segment_effects) AS segment_count",
        "recommendation",
    )
    return lookup_responses(requests, summaries, "experiment_id")
