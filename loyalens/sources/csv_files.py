"""Read and write CSV files with headers, following RFC 4180 so that values round-trip unchanged."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loyalens.operators.cleaning import normalize_types
from loyalens.sources import files

# Session config: set to "true" to make CSV files splittable. Only safe if no CSV input has multiline values.
SPLIT_CONF_KEY = "spark.loyalens.csv.split"


def write_csv(df: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with UTF-8 CSV files, each with a header.

    Nulls are written as empty fields and empty strings as ``""``.
    """
    files.overwrite_writer(df).options(
        header=True,
        encoding="UTF-8",
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
    ).csv(folder)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    multiline: bool | None = None,
    report_as: str | None = None,
) -> DataFrame:
    """Read a CSV file or directory and cast it to ``schema``, or infer the schema if none is given.

    Columns are matched by header name. Values that fail to cast become null and are recorded in the
    ``report_as`` column. Mismatched headers across files raise an error.

    ``multiline`` allows line breaks in quoted values, but each file must then be read by a single task. It is
    enabled by default unless ``SPLIT_CONF_KEY`` is "true".
    """
    if multiline is None:
        multiline = spark.conf.get(SPLIT_CONF_KEY, "false") != "true"
    reader = spark.read.options(
        header=True,
        encoding="UTF-8",
        escape='"',
        multiLine=multiline,
        enforceSchema=False,
        # Spark reads values equal to nullValue as null. A random sentinel preserves empty strings.
        nullValue=uuid.uuid4().hex,
    )
    if schema is None:
        return reader.csv(path, inferSchema=True)
    return normalize_types(reader.csv(path), schema, report_as)
