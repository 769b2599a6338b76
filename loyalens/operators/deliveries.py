"""Parse delivered CSV files, stored as one row per line, into typed columns and report cast failures.

Invalid lines never fail the job; each line gets a status instead. The first line of a file is its header.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from loyalens.functions.csv_text import parse_csv_fields, parse_value
from loyalens.operators.reshaping import with_columns_evaluated_once
from loyalens.runtime import spread
from loyalens.schemas import FEEDS, Table

LINE_COLUMNS = ("line_id", "file_name", "line_no", "line_text")

# Candidate types for schema inference, narrowest first, each with the wider types that also accept its values.
_INFERABLE_TYPES = {
    "int": (IntegerType(), ("bigint", "double")),
    "bigint": (LongType(), ("double",)),
    "double": (DoubleType(), ()),
    "date": (DateType(), ("timestamp",)),
    "timestamp": (TimestampNTZType(), ()),
}
_TYPE_BIT = {name: 1 << n for n, name in enumerate(_INFERABLE_TYPES)}


def _split_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Split the feed's lines into a ``fields`` array, which is null for headers and malformed lines."""
    fields = F.when(F.col("line_no") > 1, parse_csv_fields(F.col("line_text")))
    split_df = with_columns_evaluated_once(
        spread(lines.filter(F.col("feed") == table.short_name)), fields=fields
    )
    return split_df.withColumn(
        "fields", F.expr(f"IF(size(fields) = {len(table.columns)}, fields, NULL)")
    )


def _cast_fields(lines: DataFrame, table: Table) -> DataFrame:
    typed_cols = {
        f.name: parse_value(F.expr(f"get(fields, {n})"), f.dataType)
        for n, f in enumerate(table.schema)
    }
    return with_columns_evaluated_once(
        _split_lines(lines.filter("line_no > 1"), table), **typed_cols
    )


def parse_feed(lines: DataFrame, table: Table) -> DataFrame:
    """Parse the data lines of the table's feed into ``LINE_COLUMNS``, a ``status`` and typed columns.

    The status is the first match among ``malformed`` (not a single record with the expected number of
    fields), ``bad_value`` (a non-empty field cannot be cast), ``no_key`` and ``good``.
    """
    has_cast_failure = " OR ".join(
        f"(fields[{n}] != '' AND {name} IS NULL)"
        for n, name in enumerate(table.columns)
    )
    status = f"""CASE
        WHEN fields IS NULL THEN 'malformed'
        WHEN {has_cast_failure} THEN 'bad_value'
        WHEN {table.key[0]} IS NULL THEN 'no_key'
        ELSE 'good'
    END AS status"""
    return _cast_fields(lines, table).selectExpr(*LINE_COLUMNS, status, *table.columns)


def select_valid_rows(parsed_df: DataFrame, table: Table) -> DataFrame:
    return parsed_df.filter("status = 'good'").select("line_id", *table.columns)


def select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("status != 'good'")


def summarise_cast_failures(
    lines: DataFrame, tables: Sequence[Table] = FEEDS
) -> DataFrame:
    """Count cast outcomes per feed and non-string column, and report the most frequent failing value."""

    def get_cast_results(table: Table) -> DataFrame:
        structs = [
            f"struct('{f.name}' AS column_name, get(fields, {n}) AS text, {f.name} IS NOT NULL AS is_read)"
            for n, f in enumerate(table.schema)
            if not isinstance(f.dataType, StringType)
        ]
        return _cast_fields(lines, table).selectExpr(
            "feed", f"inline(array({', '.join(structs)}))"
        )

    value_counts = (
        reduce(DataFrame.union, map(get_cast_results, tables))
        .groupBy(
            "feed", "column_name", "is_read", F.expr("IF(is_read, NULL, text) AS text")
        )
        .agg(F.count("*").alias("n"))
    )
    # Zero-count rows keep a column in the report when its feed is empty.
    placeholders = ", ".join(
        f"('{table.short_name}', '{f.name}', true, NULL, 0)"
        for table in tables
        for f in table.schema
        if not isinstance(f.dataType, StringType)
    )
    agg_exprs = [
        "sum(IF(NOT is_read AND text IS NULL, n, 0)) AS malformed_lines",
        "sum(IF(text = '', n, 0)) AS empty_values",
        "sum(IF(is_read, n, 0)) AS converted_values",
        "sum(IF(text != '', n, 0)) AS failed_values",
        "min(IF(text != '', struct(-n, text), NULL)).text AS top_failed_value",
    ]
    padded_df = value_counts.union(lines.sparkSession.sql(f"VALUES {placeholders}"))
    return padded_df.groupBy("feed", "column_name").agg(*map(F.expr, agg_exprs))


def _castable_type_mask(text: Column) -> Column:
    """Return a bitmask of the inferable types that a value can be cast to."""
    cases = [
        F.when(
            F.isnotnull(parse_value(text, data_type)),
            sum(_TYPE_BIT[type_name] for type_name in (name, *wider)),
        )
        for name, (data_type, wider) in _INFERABLE_TYPES.items()
    ]
    return F.coalesce(*cases, F.lit(0))


def infer_column_types(lines: DataFrame, tables: Sequence[Table] = FEEDS) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values per file and column, and count those values."""

    def unpivot_fields(table: Table) -> DataFrame:
        pairs = ", ".join(
            f"'{name}', nullif(get(fields, {n}), '')"
            for n, name in enumerate(table.columns)
        )
        return _split_lines(lines, table).selectExpr(
            "file_name", f"stack({len(table.columns)}, {pairs}) AS (column_name, text)"
        )

    text = F.col("text")
    column_stats = (
        reduce(DataFrame.union, map(unpivot_fields, tables))
        .groupBy("file_name", "column_name")
        .agg(
            F.bit_and(F.when(F.isnotnull(text), _castable_type_mask(text))).alias(
                "fits"
            ),
            F.count(text).alias("value_count"),
        )
    )
    type_cases = " ".join(
        f"WHEN (fits & {bit}) != 0 THEN '{name}'" for name, bit in _TYPE_BIT.items()
    )
    return column_stats.selectExpr(
        "file_name",
        "column_name",
        f"CASE {type_cases} ELSE 'string' END AS inferred_type",
        "value_count",
    )
