"""Parquet tables with atomic appends and upserts, so an interrupted job never leaves a partial update.

Each change is a single Spark write to its own subdirectory, and is committed once its ``_SUCCESS`` marker
exists. Concurrent writers to the same table are not supported.
"""

from collections.abc import Collection, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalens.sources import files
from loyalens.sources.tables import write_parquet

# Session config for the number of buckets in new per-customer tables.
BUCKETS_CONF_KEY = "spark.loyalens.table.buckets"
DEFAULT_BUCKETS = 16


class BatchTable:
    """A table appended to in named batches, each stored at ``<folder>/<column>=<name>``.

    Pass a ``schema`` if batches are partitioned, because an empty batch then has no files to infer it from.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        column: str = "batch",
        schema: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.column = column
        self.schema = schema

    def path_of(self, name: str) -> str:
        if not name or not all(char.isalnum() or char in "-_." for char in name):
            raise ValueError(
                f"{name!r} cannot name a batch: use letters, digits, '-', '_' and '.'."
            )
        return f"{self.folder}/{self.column}={name}"

    def has(self, name: str) -> bool:
        return files.is_write_complete(self.spark, self.path_of(name))

    def started_names(self) -> list[str]:
        """Return the sorted names of all batches, including uncommitted ones from interrupted writes."""
        prefix = f"{self.column}="
        entries = files.list_names(self.spark, self.folder)
        return [
            entry.removeprefix(prefix) for entry in entries if entry.startswith(prefix)
        ]

    def names(self) -> list[str]:
        return list(filter(self.has, self.started_names()))

    def put(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write a batch, overwriting only the batch with the same name."""
        write_parquet(df, self.path_of(name), partition_by)

    def add(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write a batch unless it is already committed, so that reruns are idempotent."""
        if not self.has(name):
            self.put(name, df, partition_by)

    def read_named(self, names: Sequence[str] | None = None) -> DataFrame:
        """Read the given batches (default: all committed batches), with the batch name in ``column``."""
        names = self.names() if names is None else names
        if not names:
            raise files.MissingInputError(
                f"Nothing has been stored in {self.folder} yet."
            )
        return self.spark.read.load(
            list(map(self.path_of, names)), "parquet", self.schema, basePath=self.folder
        )

    def read(self, names: Sequence[str] | None = None) -> DataFrame:
        return self.read_named(names).drop(self.column)


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a full snapshot plus subsequent deltas.

    An upsert writes only the changed rows, as a delta. Once there are more than ``max_changes`` deltas, they
    are compacted into a new snapshot, which bounds the cost of a read.

    A ``bucketed`` table is hash-partitioned on the first key column, and each bucket is read and compacted
    independently. The bucket count is taken from ``BUCKETS_CONF_KEY`` when the table is first written.

    A version is deleted once neither the current state nor the state before the last compaction needs it, and
    only by the process that wrote it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        max_changes: int = 20,
        bucketed: bool = False,
    ):
        self.key = list(key)
        self.max_changes = max_changes
        self._spark = spark
        self._versions = BatchTable(spark, folder, "version")
        # An existing table keeps its original layout.
        self._bucketed = (
            files.exists(spark, self._count_path) if self.exists() else bucketed
        )
        self._own_folders = files.OwnedDirectories(spark)
        self._buckets_by_version: dict[str, set[int]] = {}

    def exists(self) -> bool:
        return any(map(self._versions.has, self._versions.started_names()))

    def next_number(self) -> int:
        """Return the next version number."""
        return max(map(_parse_version_number, self._versions.names()), default=-1) + 1

    def last_upsert_number(self) -> int | None:
        return max(
            (
                _parse_version_number(name)
                for name in self._versions.names()
                if name.endswith("-changes")
            ),
            default=None,
        )

    def read(self) -> DataFrame:
        return self._read(range(self._bucket_count))

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Read only the buckets that the first key column of ``keys_df`` hashes to."""
        return self._read(
            [
                bucket
                for (bucket,) in keys_df.select(self._bucket()).distinct().collect()
            ]
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._supersede("full", df)

    def upsert(self, updates_df: DataFrame) -> None:
        """Idempotently insert or replace rows. ``updates_df`` must have at most one row per key."""
        if not self.exists():
            return self.replace(updates_df)
        empty_deltas = [
            name
            for name in self._versions.names()
            if name.endswith("-changes") and not self._buckets_of(name)
        ]
        self._commit("changes", updates_df)
        self._discard(empty_deltas)
        buckets_to_compact = [
            bucket
            for bucket, names in self._live_versions().items()
            if sum(name.endswith("-changes") for name in names) > self.max_changes
        ]
        if buckets_to_compact:
            self._supersede(
                "full" if len(buckets_to_compact) == self._bucket_count else "folded",
                self._read(buckets_to_compact),
            )

    @cached_property
    def _bucket_count(self) -> int:
        if not self._bucketed:
            return 1
        if files.exists(self._spark, self._count_path):
            return int(files.read_text(self._spark, self._count_path))
        return int(self._spark.conf.get(BUCKETS_CONF_KEY, str(DEFAULT_BUCKETS)))

    @property
    def _count_path(self) -> str:
        return f"{self._versions.folder}/_buckets"

    @property
    def _schema_path(self) -> str:
        return f"{self._versions.folder}/_schema"

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key[0]), self._bucket_count).alias("bucket")

    def _buckets_of(self, name: str) -> set[int]:
        if name not in self._buckets_by_version:
            entries = (
                files.list_names(self._spark, self._versions.path_of(name))
                if self._bucketed
                else ["bucket=0"]
            )
            bucket_ids = (
                entry.removeprefix("bucket=")
                for entry in entries
                if entry.startswith("bucket=")
            )
            self._buckets_by_version[name] = set(map(int, bucket_ids))
        return self._buckets_by_version[name]

    def _live_versions(self) -> dict[int, list[str]]:
        """Map each non-empty bucket to its latest snapshot version, if any, followed by its later deltas."""
        live_versions = {}
        for name in filter(
            self._versions.has, reversed(self._versions.started_names())
        ):
            for bucket in self._buckets_of(name):
                if bucket not in live_versions or live_versions[bucket][0].endswith(
                    "-changes"
                ):
                    live_versions.setdefault(bucket, []).insert(0, name)
            if name.endswith("-full"):
                break
        return live_versions

    def _read(self, buckets: Collection[int]) -> DataFrame:
        if not self.exists():
            raise files.MissingInputError(
                f"Nothing has been stored in {self._versions.folder} yet."
            )
        schema = (
            files.read_text(self._spark, self._schema_path) if self._bucketed else None
        )
        live_versions = self._live_versions()
        snapshot_paths = []
        delta_paths = []
        for bucket in buckets:
            for name in live_versions.get(bucket, []):
                path = self._versions.path_of(name) + (
                    f"/bucket={bucket}" if self._bucketed else ""
                )
                (delta_paths if name.endswith("-changes") else snapshot_paths).append(
                    path
                )

        def read_paths(paths: list[str]) -> DataFrame:
            return self._spark.read.load(
                paths, "parquet", schema, basePath=self._versions.folder
            )

        snapshot_df = read_paths(snapshot_paths).drop("version", "bucket")
        if not delta_paths:
            return snapshot_df
        latest_row = F.max_by(F.struct(*snapshot_df.columns), "version").alias("row")
        updates_df = (
            read_paths(delta_paths).groupBy(self.key).agg(latest_row).select("row.*")
        )
        join_condition = F.expr(
            " AND ".join(f"old.{col_name} <=> new.{col_name}" for col_name in self.key)
        )
        return (
            snapshot_df.alias("old")
            .join(updates_df.alias("new"), join_condition, "left_anti")
            .unionByName(updates_df)
        )

    def _supersede(self, version_type: str, df: DataFrame) -> None:
        """Commit a snapshot of entire buckets, retaining the previous state for in-flight readers."""
        committed_versions = self._versions.names()
        # Retain these even if empty: the latest version sets the next number, and the latest full one masks older ones.
        retained_versions = {
            *committed_versions[-1:],
            *[name for name in committed_versions if name.endswith("-full")][-1:],
        }
        obsolete_versions = set(self._versions.started_names()).difference(
            retained_versions, *self._live_versions().values()
        )
        new_version = self._commit(version_type, df)
        self._discard(obsolete_versions - {new_version})

    def _discard(self, names: Collection[str]) -> None:
        for name in names:
            self._own_folders.discard(self._versions.path_of(name))
            self._buckets_by_version.pop(name, None)

    def _commit(self, version_type: str, df: DataFrame) -> str:
        version_number = self.next_number()
        name = f"{version_number:010d}-{version_type}"
        self._own_folders.claim(self._versions.path_of(name))
        if not self._bucketed:
            self._versions.put(name, df)
            return name
        if version_number == 0:
            # Persist the bucket count and schema: an empty partitioned write leaves no files to infer them from.
            files.write_text(self._spark, self._count_path, str(self._bucket_count))
            files.write_text(
                self._spark, self._schema_path, df.schema.toNullable().toDDL()
            )
        self._versions.put(
            name, df.select("*", self._bucket()).hint("rebalance", "bucket"), ["bucket"]
        )
        return name


def _parse_version_number(version: str) -> int:
    return int(version.partition("-")[0])
