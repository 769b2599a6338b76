"""Spark session helpers for shared scratch space, checkpointing, caching and concurrent actions."""

import atexit
import math
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from loyalens.sources.files import OwnedDirectories

MAX_CONCURRENT_ACTIONS = 10


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, and then gets a temporary folder until the process ends.
    On a cluster such a folder would be private to one machine and lost with it.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="loyalens-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_workspace_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/loyalens/{label}-{uuid.uuid4().hex}"


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, truncating lineage but preserving partitions and row order."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to shared storage and read it back, so it is computed once and survives executor loss."""
    path = path or new_workspace_path(rows.sparkSession, "stage")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a path from ``new_workspace_path`` and delete it when the ``with`` block exits."""
    path = new_workspace_path(spark, label)
    owned_dirs = OwnedDirectories(spark)
    owned_dirs.claim(path)
    try:
        yield path
    finally:
        owned_dirs.discard(path)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` in a scratch directory for the duration of a ``with`` block."""
    with scratch_folder(rows.sparkSession, "stage") as staging_dir:
        yield materialize(rows, staging_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost blocks are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, Any]
) -> Iterator[None]:
    """Override session configuration for the duration of a ``with`` block."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    If one fails, the others finish before its error is raised, so no write is left running.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect ``rows`` to the driver, raising above ``max_rows`` to avoid truncation or running out of memory."""
    collected = rows.take(max_rows + 1)
    if len(collected) > max_rows:
        raise ValueError(f"Too many {description}: the limit is {max_rows}.")
    return collected


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a plain scan is the total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``, so that a join broadcasts it."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_size_settings(
    spark: SparkSession, input_bytes: int, bytes_per_task: int
) -> dict[str, int]:
    """Return settings that size shuffle partitions to about ``bytes_per_task``, or the session's size if smaller.

    Spark coalesces small shuffle partitions but does not split those of an aggregation, so the partition count must
    scale with the input. Scan tasks read up to four times as much, because each writes a shuffle block per partition.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    limits = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": bytes_per_task,
        "spark.sql.files.maxPartitionBytes": 4 * bytes_per_task,
    }
    sizes = {
        key: min(limit, parse_bytes(spark.conf.get(key)))
        for key, limit in limits.items()
    }
    num_partitions = max(
        get_shuffle_partitions(spark), math.ceil(input_bytes / bytes_per_task)
    )
    return sizes | {"spark.sql.shuffle.partitions": num_partitions}


def compute_task_count(
    size: int, min_per_task: int, max_per_task: int, preferred: int
) -> int:
    """Return the task count for an iterative fit: ``preferred``, clamped by the per-task size limits."""
    return max(1, min(preferred, size // min_per_task), math.ceil(size / max_per_task))


def coalesce_to_cores(rows: DataFrame) -> DataFrame:
    """Coalesce to about one partition per core, since each task builds a sketch that is merged on a single node."""
    spark = rows.sparkSession
    # The core count alone is too low while executors are still being allocated.
    return rows.coalesce(
        max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
    )


def spread(rows: DataFrame, bytes_per_task: int = 16 << 20) -> DataFrame:
    """Repartition a small input across all cores, since it may have too few file splits to use them.

    The shuffle is only worthwhile before expensive per-row work. Large tables are returned unchanged,
    as are streaming DataFrames, whose micro-batches can be any size.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small = (
        not rows.isStreaming and estimated_bytes(rows) < num_cores * bytes_per_task
    )
    return rows.repartition(num_cores) if is_small else rows
