"""Monitoring job: write missing rates, population stability index (PSI) and business KPIs to one JSON report."""

from pyspark.sql import DataFrame, SparkSession

from loyalens.operators.drift import fit_baseline, measure_drift
from loyalens.operators.kpis import business_kpis
from loyalens.operators.sampling import baseline_current_split
from loyalens.runtime import run_concurrently
from loyalens.schemas import MODELING_TABLE, MONITORED_FEATURES
from loyalens.sources.reports import read_report, write_report
from loyalens.sources.tables import Source, csv_parquet_cache, read_source

REPORT = "monitoring_report.json"
SECTIONS = ("missing_rates", "psi", "business")


@csv_parquet_cache
def run_monitoring(
    spark: SparkSession,
    source: Source,
    output_folder: str,
    current_source: Source | None = None,
) -> dict[str, dict[str, float | None]]:
    """Compare ``current_source`` with the baseline in ``source``, then overwrite and return the report.

    Without ``current_source``, one random half of the customers is compared with the other. This shows
    the PSI to expect from sampling noise alone.
    """
    baseline_df = read_source(spark, source, MODELING_TABLE)
    if current_source is None:
        split_df = baseline_current_split(baseline_df)
        baseline_df, current_df = split_df.filter(
            "split = 'baseline'"
        ), split_df.filter("split = 'current'")
    else:
        current_df = read_source(spark, current_source, MODELING_TABLE)

    drift_rows, kpis = run_concurrently(
        spark,
        lambda: measure_drift(
            current_df, fit_baseline(baseline_df, MONITORED_FEATURES)
        ).collect(),
        business_kpis(current_df).first,
    )
    report = {
        "missing_rates": {row.feature: row.missing_rate for row in drift_rows},
        "psi": {row.feature: row.psi for row in drift_rows},
        "business": {
            "churn_rate": kpis.churn_rate,
            "revenue_per_user": kpis.revenue_per_user,
        },
    }
    write_report(spark, report, f"{output_folder}/{REPORT}")
    return report


def read_monitoring_rows(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the monitoring report as rows of ``section``, ``name`` and ``value``."""
    schema = ", ".join(f"{section} map<string, double>" for section in SECTIONS)
    sections_df = read_report(spark, f"{output_folder}/{REPORT}", schema).unpivot(
        [], None, "section", "figures"
    )
    return sections_df.selectExpr("section", "explode(figures) AS (name, value)")
