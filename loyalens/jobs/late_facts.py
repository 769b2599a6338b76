"""Late-arriving data job: ingest events and transactions delivered after the export and refresh the features.

Exported facts are never rewritten. New facts are appended to ``late_<feed>/``, and only the affected
customers are recomputed and upserted into ``published_features/``. If the output folder contains a merged
customer table, it is used as the customer source, and features are also computed for its new customers.
"""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalens.functions.times import in_lookback
from loyalens.jobs.ingest import customer_table, quarantined_lines
from loyalens.operators.cleaning import dedupe_by_key
from loyalens.operators.deliveries import (
    select_valid_rows,
    parse_feed,
    select_rejected_lines,
)
from loyalens.operators.features import HISTORY_DAYS, customer_features
from loyalens.operators.joins import join_lookup
from loyalens.runtime import run_concurrently, staged
from loyalens.schemas import (
    CUSTOMERS,
    DEFAULT_AS_OF,
    EVENTS,
    MONITORED_FEATURES,
    TRANSACTIONS,
    Table,
)
from loyalens.sources import files
from loyalens.sources.stores import BatchTable, KeyedTable
from loyalens.sources.tables import csv_parquet_cache, read_table

PUBLISHED_FEATURES = "published_features"
FACTS = (EVENTS, TRANSACTIONS)
# Marker file written to a batch of late facts once it has been applied to the published features.
_REFLECTED = "_REFLECTED"
# Marker file holding the as-of timestamp of all published rows. Empty while they are being overwritten.
_AS_OF = "_as_of"


def published_features(spark: SparkSession, output_folder: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output_folder}/{PUBLISHED_FEATURES}", ["customer_id"], bucketed=True
    )


def late_facts(spark: SparkSession, output_folder: str, table: Table) -> BatchTable:
    return BatchTable(spark, f"{output_folder}/late_{table.short_name}")


def read_all_facts(
    spark: SparkSession, input_folder: str, output_folder: str, table: Table
) -> DataFrame:
    """Return the union of the exported facts and all late-arriving facts ingested so far."""
    exported_df = read_table(spark, input_folder, table)
    late_table = late_facts(spark, output_folder, table)
    return (
        exported_df.unionByName(late_table.read())
        if late_table.names()
        else exported_df
    )


def _read_customers(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    merged_table = customer_table(spark, output_folder)
    return (
        merged_table.read().select(CUSTOMERS.columns)
        if merged_table.exists()
        else read_table(spark, input_folder, CUSTOMERS)
    )


def _is_published(spark: SparkSession, output_folder: str, as_of: datetime) -> bool:
    marker_path = f"{output_folder}/{PUBLISHED_FEATURES}/{_AS_OF}"
    return (
        files.exists(spark, marker_path)
        and files.read_text(spark, marker_path) == as_of.isoformat()
    )


def _compute_features(
    customers: DataFrame, events: DataFrame, transactions: DataFrame, as_of: datetime
) -> DataFrame:
    return customer_features(customers, events, transactions, as_of).select(
        "customer_id", *MONITORED_FEATURES
    )


def publish_features(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    as_of: datetime = DEFAULT_AS_OF,
) -> None:
    """Rebuild and publish the behavioural features of all registered customers from all stored facts."""
    fact_dfs = [
        read_all_facts(spark, input_folder, output_folder, table) for table in FACTS
    ]
    features_df = _compute_features(
        _read_customers(spark, input_folder, output_folder), *fact_dfs, as_of
    )
    marker_path = f"{output_folder}/{PUBLISHED_FEATURES}/{_AS_OF}"
    files.write_text(spark, marker_path)
    published_features(spark, output_folder).replace(features_df)
    files.write_text(spark, marker_path, as_of.isoformat())


def insert_new_facts(
    lines: DataFrame, input_folder: str, output_folder: str, table: Table
) -> None:
    """Insert facts with new IDs, keeping the first line per ID, and quarantine the rejected lines."""
    spark, (key,) = lines.sparkSession, table.key
    late_table = late_facts(spark, output_folder, table)
    quarantine = quarantined_lines(spark, output_folder, table)
    existing_ids_df = read_all_facts(spark, input_folder, output_folder, table).select(
        key
    )

    def insert_batch(incoming_df: DataFrame) -> None:
        # Keep the existing IDs on the left of the semi join to avoid shuffling them when the batch is small.
        in_range_df = existing_ids_df.filter(
            F.col(key).between(*incoming_df.agg(F.min(key), F.max(key)).first())
        )
        matched_ids_df = in_range_df.join(
            incoming_df.select(key).distinct(), key, "left_semi"
        ).distinct()
        with staged(
            dedupe_by_key(incoming_df, table.key)
            .join(matched_ids_df, key, "left_anti")
            .drop("line_id")
        ) as new_df:
            if not new_df.isEmpty():
                late_table.put(f"{len(late_table.names()):010d}", new_df)

    with staged(parse_feed(lines, table)) as parsed_df:
        run_concurrently(
            spark,
            lambda: insert_batch(select_valid_rows(parsed_df, table)),
            lambda: quarantine.upsert(select_rejected_lines(parsed_df)),
        )


def compute_features_for_customers(
    ids_df: DataFrame, input_folder: str, output_folder: str, as_of: datetime
) -> DataFrame:
    """Compute features for the registered customers in ``ids_df`` (distinct IDs), using only their recent facts."""
    spark = ids_df.sparkSession

    def read_recent_facts(table: Table) -> DataFrame:
        # Filter before joining: the salted join used for a large lookup blocks predicate pushdown.
        facts_df = read_all_facts(spark, input_folder, output_folder, table)
        recent_df = facts_df.filter(in_lookback(table.time_column, as_of, HISTORY_DAYS))
        return join_lookup(recent_df, ids_df, "customer_id", "left_semi")

    customers_df = _read_customers(spark, input_folder, output_folder).join(
        ids_df, "customer_id", "left_semi"
    )
    return _compute_features(customers_df, *map(read_recent_facts, FACTS), as_of)


def _find_new_customers(spark: SparkSession, output_folder: str) -> list[DataFrame]:
    """Return the IDs of ingested customers without published features as a one-DataFrame list, or ``[]`` if none."""
    merged_table = customer_table(spark, output_folder)
    if not merged_table.exists():
        return []
    ingested_df = (
        merged_table.read().filter("line_id IS NOT NULL").select("customer_id")
    )
    published_df = published_features(spark, output_folder).read_around(ingested_df)
    new_df = ingested_df.join(
        published_df.join(ingested_df, "customer_id", "left_semi"),
        "customer_id",
        "left_anti",
    )
    return [] if new_df.isEmpty() else [new_df]


def refresh_features(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    as_of: datetime = DEFAULT_AS_OF,
) -> None:
    """Incrementally recompute features for new customers and customers with unprocessed late facts."""
    if not _is_published(spark, output_folder, as_of):
        raise ValueError(
            f"No features are published as of {as_of}, and one table cannot mix reporting instants."
        )
    late_tables = [late_facts(spark, output_folder, table) for table in FACTS]
    batch_paths = [
        late_table.path_of(name)
        for late_table in late_tables
        for name in late_table.names()
    ]
    pending_paths = [
        path for path in batch_paths if not files.exists(spark, f"{path}/{_REFLECTED}")
    ]
    id_dfs = _find_new_customers(spark, output_folder)
    if pending_paths:
        id_dfs.append(spark.read.schema("customer_id bigint").parquet(*pending_paths))
    if not id_dfs:
        return
    with staged(reduce(DataFrame.union, id_dfs).distinct()) as affected_ids_df:
        published_features(spark, output_folder).upsert(
            compute_features_for_customers(
                affected_ids_df, input_folder, output_folder, as_of
            )
        )
    for path in pending_paths:
        files.write_text(spark, f"{path}/{_REFLECTED}")


@csv_parquet_cache
def apply_deliveries(
    lines: DataFrame,
    input_folder: str,
    output_folder: str,
    as_of: datetime = DEFAULT_AS_OF,
) -> None:
    """Ingest delivered lines and refresh the features. Idempotent, and safe to rerun after an interruption.

    Features published for a different ``as_of`` are first rebuilt for all customers.
    """
    spark = lines.sparkSession
    if not _is_published(spark, output_folder, as_of):
        publish_features(spark, input_folder, output_folder, as_of)
    run_concurrently(
        spark,
        *[
            partial(insert_new_facts, lines, input_folder, output_folder, t)
            for t in FACTS
        ],
    )
    refresh_features(spark, input_folder, output_folder, as_of)
