"""ETL job: clean and validate the raw tables, then publish the feature mart.

The output folder contains:

- ``customer_features/``: the mart as Parquet
- ``customer_features.csv/``: a CSV export of the mart without ``etl_run_ts``
- ``quarantine/<table>/``: rows that failed validation, with their ``reasons`` and any ``unreadable`` values
- ``data_quality.json``: quality gate counts for the deduplicated input, written last
"""

from dataclasses import replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loyalens.operators import features, gate
from loyalens.operators.cleaning import (
    dedupe_customers,
    dedupe_facts,
    with_run_timestamp,
)
from loyalens.operators.joins import MAX_BROADCAST_IDS, join_per_customer, salted_join
from loyalens.runtime import run_concurrently, staged
from loyalens.schemas import (
    CUSTOMERS,
    DEFAULT_AS_OF,
    EVENTS,
    LABELS,
    MODELING_TABLE,
    TRANSACTIONS,
    Table,
)
from loyalens.sources import files
from loyalens.sources.csv_files import write_csv
from loyalens.sources.reports import write_report
from loyalens.sources.tables import (
    UNREADABLE_COLUMN,
    csv_parquet_cache,
    read_table_with_parse_errors,
    write_parquet,
)

MART = "customer_features"
MART_EXPORT = "customer_features.csv"
QUARANTINE = "quarantine"
GATE_REPORT = "data_quality.json"

_LABELS_ONLY = replace(
    MODELING_TABLE,
    schema=StructType([MODELING_TABLE.schema[n] for n in ("customer_id", *LABELS)]),
)
INPUTS = (CUSTOMERS, EVENTS, TRANSACTIONS, _LABELS_ONLY)


@csv_parquet_cache
def run_etl(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    as_of: datetime = DEFAULT_AS_OF,
    *,
    quarantine: bool = True,
    now: datetime | None = None,
) -> dict[str, int]:
    """Publish one feature row per labelled customer and return the quality gate counts.

    The input folder contains customers, events, transactions and the modeling table (for its labels), each
    as Parquet or CSV. Duplicates are always removed. Facts that fail validation are quarantined, as are rows
    with an unparseable value or a null key. If ``quarantine`` is false, any such row raises
    ``QualityGateError`` before anything is published. Fact tables are rescanned only if they have violations.
    """
    valid_dfs, invalid_dfs = zip(
        *[
            _split_valid_rows(
                read_table_with_parse_errors(spark, input_folder, table), table
            )
            for table in INPUTS
        ]
    )
    customers, events, transactions, labels = valid_dfs
    with staged(
        _build_customer_summary(customers, events, transactions, as_of)
    ) as summary_df:
        orphan_ids = summary_df.filter("customers IS NULL").select("customer_id")
        totals, invalid_counts, orphan_count = run_concurrently(
            spark,
            gate.aggregate_gate_counts(summary_df).first,
            _count_invalid_rows(invalid_dfs).first,
            orphan_ids.count,
        )
        counts = totals.asDict() | invalid_counts.asDict()
        counts["passed"] = counts.pop("passed") and not any(invalid_counts)
        if not quarantine:
            gate.enforce_quality_gate(counts)

        def publish_mart() -> None:
            mart = features.with_labels(
                features.finalize_features(summary_df.filter("customers > 0"), as_of),
                labels,
            )
            write_parquet(
                with_run_timestamp(mart, "etl_run_ts", now), f"{output_folder}/{MART}"
            )
            export_df = spark.read.schema(mart.schema).parquet(
                f"{output_folder}/{MART}"
            )
            write_csv(export_df, f"{output_folder}/{MART_EXPORT}")

        def publish_quarantine(
            table: Table, df: DataFrame, rejected_df: DataFrame
        ) -> None:
            rejected_df = rejected_df.filter(F.lit(any(invalid_counts)))
            if any(
                counts[name]
                for name in gate.VIOLATION_COLUMNS
                if name.endswith(f"_{table.short_name}")
            ):
                violations = gate.find_fact_violations(
                    _with_registration_flag(df, orphan_ids, orphan_count), table, as_of
                )
                rejected_df = rejected_df.unionByName(
                    _with_rejection_reasons(violations, table), allowMissingColumns=True
                )
            write_parquet(rejected_df, f"{output_folder}/{QUARANTINE}/{table.name}")

        quarantine_tasks = [
            partial(publish_quarantine, *args)
            for args in zip(INPUTS, valid_dfs, invalid_dfs)
        ]
        run_concurrently(spark, publish_mart, *quarantine_tasks)
    write_report(spark, counts, f"{output_folder}/{GATE_REPORT}")
    return counts


def read_mart(spark: SparkSession, output_folder: str) -> DataFrame:
    if not files.is_write_complete(spark, f"{output_folder}/{MART}"):
        raise files.MissingInputError(
            f"There is no complete mart in {output_folder}. Run the ETL job first."
        )
    return spark.read.parquet(f"{output_folder}/{MART}")


def build_mart(
    spark: SparkSession, input_folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Build the mart that ``run_etl`` would publish, for use in other jobs. Only recent facts are read."""
    *source_dfs, labels = [
        _split_valid_rows(
            read_table_with_parse_errors(spark, input_folder, table), table
        )[0]
        for table in INPUTS
    ]
    return features.with_labels(features.customer_features(*source_dfs, as_of), labels)


def enforce_and_publish_gate(
    stage_counts: DataFrame, output_folder: str, stage: str = "deduplicated"
) -> dict[str, int]:
    """Enforce the quality gate on one row of ``gate_counts_by_stage`` and write its counts only if it passes."""
    counts = stage_counts.filter(F.col("stage") == stage).drop("stage").first().asDict()
    gate.enforce_quality_gate(counts)
    write_report(stage_counts.sparkSession, counts, f"{output_folder}/{GATE_REPORT}")
    return counts


def _split_valid_rows(raw_df: DataFrame, table: Table) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows (non-null key, no parse errors) and invalid rows with their ``reasons``."""
    (key,) = table.key
    is_valid = F.isnotnull(key) & F.isnull(UNREADABLE_COLUMN)
    reason = F.when(F.isnotnull(UNREADABLE_COLUMN), "bad_value").otherwise("no_key")
    return (
        raw_df.filter(is_valid).drop(UNREADABLE_COLUMN),
        raw_df.filter(~is_valid).select(
            *table.columns, F.array(reason).alias("reasons"), UNREADABLE_COLUMN
        ),
    )


def _count_invalid_rows(invalid_dfs: tuple[DataFrame, ...]) -> DataFrame:
    """Count invalid rows by reason. Parquet stores null counts, so only file footers are read for clean input."""
    reasons = reduce(
        DataFrame.union,
        (df.selectExpr("reasons[0] || '_rows' AS reason") for df in invalid_dfs),
    )
    return reasons.select(
        *[
            F.count_if(F.col("reason") == name).alias(name)
            for name in gate.INVALID_ROW_COLUMNS
        ]
    )


def _build_customer_summary(
    customers: DataFrame, events: DataFrame, transactions: DataFrame, as_of: datetime
) -> DataFrame:
    """Return customer attributes, activity aggregates and quality counts for every customer id in any table.

    The facts are deduplicated and aggregated once for both the quality gate and the features.
    """
    usage = features.summarise_events(
        dedupe_facts(events, EVENTS),
        as_of,
        events=F.count("*"),
        future_events=F.count_if(gate.is_future(EVENTS, as_of)),
    )
    spend = features.summarise_transactions(
        dedupe_facts(transactions, TRANSACTIONS),
        as_of,
        transactions=F.count("*"),
        negative_transactions=F.count_if(gate.is_negative(TRANSACTIONS)),
        future_transactions=F.count_if(gate.is_future(TRANSACTIONS, as_of)),
    )
    customer_dim = dedupe_customers(customers).withColumn("customers", F.lit(1))
    return join_per_customer(customer_dim, usage, spend, how="full")


def _with_registration_flag(
    facts: DataFrame, orphan_ids: DataFrame, orphan_count: int
) -> DataFrame:
    """Add ``is_registered``. Orphan ids are usually few enough to broadcast, which avoids shuffling the facts."""
    orphan_lookup = orphan_ids.withColumn("is_unknown", F.lit(True))
    if orphan_count <= MAX_BROADCAST_IDS:
        joined_df = facts.join(F.broadcast(orphan_lookup), "customer_id", "left")
    else:
        joined_df = salted_join(facts, orphan_lookup, "customer_id", "left")
    return joined_df.withColumn(
        "is_registered", F.expr("customer_id IS NOT NULL AND is_unknown IS NULL")
    )


def _with_rejection_reasons(violations: DataFrame, table: Table) -> DataFrame:
    reasons = [
        F.when(F.col(f"is_{reason}"), reason)
        for reason in ("orphan", "negative", "future")
    ]
    return violations.select(
        *table.columns, F.array_compact(F.array(*reasons)).alias("reasons")
    )
