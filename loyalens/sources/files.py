"""Helpers for marker files and small text files on any Hadoop-compatible file system."""

from typing import ClassVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


class MissingInputError(FileNotFoundError):
    """Raised when a table, report or model required by a job does not exist."""


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint for detecting changes to a file or a directory's file set. Reads metadata only."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    summary = fs.getContentSummary(hadoop_path)
    return f"{status.getPath()} {status.getModificationTime()} {summary.getFileCount()} {summary.getLength()}"


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise MissingInputError(f"There is no file {path}.")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites all partitions and writes ``_SUCCESS``, regardless of session config."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a Spark write to ``folder`` has completed."""
    return exists(spark, f"{folder}/_SUCCESS")


class OwnedDirectories:
    """Tracks the directories created by this process, which are the only ones it may delete."""

    _created: ClassVar[set[str]] = set()

    def __init__(self, spark: SparkSession):
        self._spark = spark

    def claim(self, folder: str) -> None:
        """Take ownership of ``folder``. Call before writing: an existing directory belongs to another run."""
        if not exists(self._spark, folder):
            self._created.add(folder)

    def discard(self, folder: str) -> None:
        """Delete ``folder`` only if this run created it."""
        if folder in self._created:
            fs, hadoop_path = _get_fs_and_path(self._spark, folder)
            fs.delete(hadoop_path, True)
            self._created.remove(folder)
