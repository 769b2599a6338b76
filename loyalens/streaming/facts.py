"""Streaming versions of the ETL's validation rules and features for events and transactions.

Duplicates can arrive arbitrarily late, so every id seen stays in the state store indefinitely.
"""

from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loyalens.functions.behaviour import engagement_score
from loyalens.functions.times import in_lookback
from loyalens.operators import features
from loyalens.operators.gate import is_future
from loyalens.operators.joins import batch_with_registration, id_summary
from loyalens.runtime import cached, scratch_folder, staged
from loyalens.schemas import (
    DEFAULT_AS_OF,
    EVENTS,
    MONITORED_FEATURES,
    TRANSACTIONS,
    Table,
)
from loyalens.sources.stores import BatchTable, KeyedTable
from loyalens.sources.tables import write_parquet
from loyalens.streaming.control import start

INGESTED_EVENTS = "ingested_events"
REGISTERED_IDS = "registered_ids"
LIVE_FEATURES = "live_features"
ACTIVITY_BY_TYPE = "live_activity_by_type"


def deduplicate_within_batches(df: DataFrame, table: Table) -> DataFrame:
    """Deduplicate rows by the table's key within each Arrow batch.

    Streaming ``dropDuplicates`` has no map-side step, so all duplicates of a hot key would go to a single task.
    """
    (key,) = table.key

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return df.mapInArrow(deduplicate, df.schema)


def ingested_events(spark: SparkSession, output_folder: str) -> BatchTable:
    """Return the table of ingested events, partitioned by ``status``.

    Valid events are ``accepted``. The rest are quarantined as ``orphan`` or ``future``, in that order of precedence.
    """
    return BatchTable(
        spark,
        f"{output_folder}/{INGESTED_EVENTS}",
        schema=f"{EVENTS.schema.toDDL()}, status string",
    )


def ingest_events(
    events: DataFrame,
    customers: DataFrame,
    output_folder: str,
    as_of: datetime = DEFAULT_AS_OF,
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate events by id and write each as accepted or quarantined.

    Each micro-batch is written under its batch id, so replays are idempotent. Registered customer ids are
    snapshotted once per query start, and every micro-batch is checked against that snapshot.
    """
    spark = events.sparkSession
    ids_folder = f"{output_folder}/{REGISTERED_IDS}"
    write_parquet(
        customers.select("customer_id").distinct().sortWithinPartitions("customer_id"),
        ids_folder,
    )
    registered_ids_df = spark.read.parquet(ids_folder)
    table = ingested_events(spark, output_folder)
    status = (
        F.when(~F.col("is_registered"), "orphan")
        .when(is_future(EVENTS, as_of), "future")
        .otherwise("accepted")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        observation = Observation()
        observed_df = batch_df.observe(observation, *id_summary())
        # Staging consumes the batch and commits its state, which a replay needs even if it has nothing to write.
        # Caching is not enough: Spark misses the cache on a self-join and re-executes the stateful operator.
        with staged(observed_df) as staged_df, scratch_folder(
            spark, "unknown-ids"
        ) as scratch:
            flagged_df = batch_with_registration(
                staged_df, registered_ids_df, summary=observation.get, scratch=scratch
            )
            table.add(
                f"{batch_id:010d}",
                flagged_df.select(*EVENTS.columns, status.alias("status")),
                ["status"],
            )

    writer = (
        deduplicate_within_batches(events, EVENTS)
        .dropDuplicates(list(EVENTS.key))
        .writeStream.foreachBatch(write_batch)
    )
    return start(spark, writer, output_folder, INGESTED_EVENTS, every, large_state=True)


def ingested_by_day(spark: SparkSession, output_folder: str) -> DataFrame:
    """Count ingested events and distinct customers by event date and status."""
    events_df = ingested_events(spark, output_folder).read()
    grouped = events_df.groupBy(
        F.col("event_ts").cast("date").alias("event_date"), "status"
    )
    return grouped.agg(
        F.count("*").alias("events"), F.count_distinct("customer_id").alias("customers")
    )


def live_features(spark: SparkSession, output_folder: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output_folder}/{LIVE_FEATURES}", ["customer_id"], bucketed=True
    )


def track_features(
    events: DataFrame,
    transactions: DataFrame,
    output_folder: str,
    as_of: datetime = DEFAULT_AS_OF,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain behavioural features in ``live_features`` for every customer id with a qualifying event or payment.

    The stream aggregates by customer and event type, so each state row has a fixed size. These aggregates are
    upserted into an intermediate table, and updated customers are rolled up from the affected buckets.
    """
    spark = events.sparkSession
    activity_table = KeyedTable(
        spark,
        f"{output_folder}/{ACTIVITY_BY_TYPE}",
        ["customer_id", "recent_type"],
        bucketed=True,
    )
    features_table = live_features(spark, output_folder)

    recent_events_df = events.filter(
        in_lookback("event_ts", as_of, features.HISTORY_DAYS)
    )
    recent_transactions_df = transactions.filter(
        in_lookback("transaction_ts", as_of, features.HISTORY_DAYS)
    )
    facts_df = (
        deduplicate_within_batches(recent_events_df, EVENTS)
        .unionByName(
            deduplicate_within_batches(
                recent_transactions_df.filter(features.IS_PAYMENT), TRANSACTIONS
            ),
            allowMissingColumns=True,
        )
        .filter("customer_id IS NOT NULL")
        .dropDuplicates(["event_id", "transaction_id"])
    )
    spend_30d = F.sum(F.when(in_lookback("transaction_ts", as_of, 30), F.col("amount")))
    derived_columns = {
        "monetary_30d": F.expr("double(nvl(monetary_30d, 0))"),
        "recency_days": F.coalesce("recency_days", F.lit(features.HISTORY_DAYS)),
        "engagement_score": engagement_score(
            F.col("frequency_30d"), F.col("event_type_breadth")
        ),
    }

    def upsert_features(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            activity_table.upsert(batch_df)
            updated_ids_df = batch_df.select("customer_id").distinct()
            activity_df = activity_table.read_around(updated_ids_df).join(
                updated_ids_df, "customer_id", "left_semi"
            )
            rollup_df = features.roll_up_event_types(activity_df)
            features_table.upsert(
                rollup_df.withColumns(derived_columns).select(
                    "customer_id", *MONITORED_FEATURES
                )
            )

    aggregates_df = features.aggregate_events_by_type(
        facts_df, as_of, monetary_30d=spend_30d
    )
    writer = aggregates_df.writeStream.outputMode("update").foreachBatch(
        upsert_features
    )
    return start(spark, writer, output_folder, LIVE_FEATURES, every, large_state=True)
