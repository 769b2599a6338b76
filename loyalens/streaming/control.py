"""Start streaming queries with their checkpoint, trigger and state store configuration."""

from threading import Lock

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loyalens.runtime import session_settings, get_shuffle_partitions

# For state that grows with the data: store it in RocksDB instead of on the heap, with changelog checkpointing.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SMALL_STATE_PARTITIONS = 8
_QUERY_START_LOCK = Lock()


def _state_settings(spark: SparkSession, large_state: bool) -> dict[str, str]:
    """Return the RocksDB settings not already set in the session for large state, or a partition cap otherwise."""
    if large_state:
        return {
            key: value
            for key, value in _LARGE_STATE_SETTINGS.items()
            if spark.conf.get(key, None) is None
        }
    # Every state partition writes a file per micro-batch, no matter how few keys it holds.
    return {
        "spark.sql.shuffle.partitions": str(
            min(get_shuffle_partitions(spark), _SMALL_STATE_PARTITIONS)
        )
    }


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_folder: str,
    name: str,
    trigger_interval: str | None,
    *,
    large_state: bool = False,
) -> StreamingQuery:
    """Start a streaming query that resumes from ``<output_folder>/_checkpoints/<name>``.

    ``trigger_interval`` is a processing-time interval such as ``"1 minute"``. If None, the query processes all
    available data and then stops. Set ``large_state`` if the query keeps state per customer or per fact.
    """
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    # A query copies the session config on start, so the overrides can be reverted immediately afterwards.
    with _QUERY_START_LOCK, session_settings(
        spark, _state_settings(spark, large_state)
    ):
        return writer.option(
            "checkpointLocation", f"{output_folder}/_checkpoints/{name}"
        ).start()
