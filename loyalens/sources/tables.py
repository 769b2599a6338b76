"""Batch and streaming readers for the declared tables, and the Parquet sink."""

from collections.abc import Sequence
from contextlib import ContextDecorator, ExitStack
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

from loyalens.runtime import staged
from loyalens.schemas import Table
from loyalens.sources import files
from loyalens.sources.csv_files import read_csv

# A DataFrame, a Parquet path, a CSV path (ending in .csv), or "table:<catalog name>".
Source = DataFrame | str

# The column in which ``read_table_with_parse_errors`` reports values that failed to cast to their declared types.
UNREADABLE_COLUMN = "unreadable"


class _CsvParquetCache(ContextDecorator):
    """Parses each CSV input once and caches it as Parquet in the shared directory while any job is in this context.

    Cached files are deleted when the outermost job exits, so results that read them must be materialized first.
    """

    def __init__(self):
        self._lock, self._jobs = RLock(), 0
        self._copies: dict[tuple[str, str], DataFrame] = {}
        self._folders = ExitStack()

    def __enter__(self) -> None:
        with self._lock:
            self._jobs += 1

    def __exit__(self, *_) -> None:
        with self._lock:
            self._jobs -= 1
            if not self._jobs:
                self._copies.clear()
                self._folders.close()

    def read(self, spark: SparkSession, path: str, table: Table) -> DataFrame:
        cache_key = files.fingerprint(spark, path), table.name
        with self._lock:
            if cache_key not in self._copies:
                parsed_df = read_csv(
                    spark, path, table.schema, report_as=UNREADABLE_COLUMN
                )
                if not self._jobs:
                    return parsed_df
                self._copies[cache_key] = self._folders.enter_context(staged(parsed_df))
            return self._copies[cache_key]


csv_parquet_cache = _CsvParquetCache()


def read_source(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    """Read a job's input. CSV is cast to the table's schema; other sources keep their own types."""
    if isinstance(source, DataFrame):
        return source
    if source.startswith("table:"):
        return spark.table(source.removeprefix("table:"))
    if not files.exists(spark, source):
        raise files.MissingInputError(
            f"Table {table.name} is missing: there is no {source}."
        )
    if source.rstrip("/").endswith(".csv"):
        return csv_parquet_cache.read(spark, source, table).drop(UNREADABLE_COLUMN)
    return spark.read.parquet(source)


def resolve_table_path(spark: SparkSession, folder: str, table: Table) -> str:
    """Find the table's path in ``folder`` by its name or short name, preferring Parquet over CSV."""
    for suffix in (".parquet", ".csv", ""):
        for name in (table.name, table.short_name):
            path = f"{folder}/{name}{suffix}"
            if files.exists(spark, path):
                return path
    raise files.MissingInputError(
        f"Table {table.name} is missing: {folder} has no Parquet or CSV for it."
    )


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table from ``folder`` with its declared schema, avoiding a schema inference job."""
    path = resolve_table_path(spark, folder, table)
    if path.endswith(".csv"):
        return csv_parquet_cache.read(spark, path, table).drop(UNREADABLE_COLUMN)
    return spark.read.schema(table.schema).parquet(path)


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, folder, table) for table in tables]


def read_table_with_parse_errors(
    spark: SparkSession, folder: str, table: Table
) -> DataFrame:
    """Like ``read_table``, but include ``UNREADABLE_COLUMN``, which is null for rows without parse errors."""
    path = resolve_table_path(spark, folder, table)
    if path.endswith(".csv"):
        return csv_parquet_cache.read(spark, path, table)
    return read_table(spark, folder, table).selectExpr(
        "*", f"CAST(NULL AS map<string, string>) AS {UNREADABLE_COLUMN}"
    )


def stream_table(
    spark: SparkSession,
    folder: str,
    table: Table,
    *,
    max_bytes_per_batch: int = 256 << 30,
) -> DataFrame:
    """Stream the table's Parquet files as they arrive, processing any backlog in size-limited micro-batches."""
    path = resolve_table_path(spark, folder, table)
    if path.endswith(".csv"):
        raise ValueError(f"Only Parquet can be streamed, and {path} is CSV.")
    if not files.is_directory(spark, path):
        # The file source requires a directory or a glob, so wrap a single file name in a glob.
        parent, _, name = path.rpartition("/")
        path = f"{parent}/{{{name}}}"
    reader = spark.readStream.schema(table.schema).option(
        "maxBytesPerTrigger", max_bytes_per_batch
    )
    # By default Spark skips files over a week older than the newest one, which could drop late-arriving copies.
    return reader.option("maxFileAge", "36500d").parquet(path)


def write_parquet(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite a Parquet table. The ``_SUCCESS`` marker is created once the write completes."""
    files.overwrite_writer(rows).partitionBy(*partition_by).parquet(folder)
