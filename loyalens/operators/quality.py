"""Data quality profiling and key constraint checks. Each profile is one aggregation built from the schema."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StructField,
)

from loyalens.functions.numeric import is_finite, is_missing, quoted, sum_or_zero
from loyalens.operators.cleaning import nulls_last_sort_key
from loyalens.operators.joins import find_orphan_customer_ids
from loyalens.schemas import LABELS, Table

# Columns that share a prefix with a label probably hold post-outcome data (target leakage).
LEAKAGE_PREFIXES = ("churn_", "next_30d")


def leakage_candidates(columns: Iterable[str]) -> list[str]:
    """Return the non-label columns whose names start with a label prefix (case-insensitive)."""
    non_label_cols = (name for name in columns if name not in LABELS)
    return [
        name for name in non_label_cols if name.lower().startswith(LEAKAGE_PREFIXES)
    ]


def _is_missing_cell(field: StructField) -> Column:
    if isinstance(field.dataType, FloatType | DoubleType):
        return is_missing(field.name)
    return F.isnull(quoted(field.name))


def _sum_condition_counts(conditions: Iterable[Column]) -> Column:
    return sum(
        (F.count_if(condition) for condition in conditions), F.lit(0).cast("long")
    )


def missing_cells(rows: DataFrame) -> Column:
    """Return an aggregate counting nulls and NaNs across all columns. Empty strings are not missing."""
    return _sum_condition_counts(map(_is_missing_cell, rows.schema))


def count_non_finite_cells(rows: DataFrame) -> Column:
    """Return an aggregate counting null, NaN and infinite values across numeric columns."""
    return _sum_condition_counts(
        ~is_finite(f.name) for f in rows.schema if isinstance(f.dataType, NumericType)
    )


def negative_values(rows: DataFrame, col_name: str) -> Column:
    """Return an aggregate counting negative values, or 0 if the column does not exist."""
    return _sum_condition_counts(
        [F.col(quoted(col_name)) < 0] if col_name in rows.columns else []
    )


def count_future_dates(rows: DataFrame, col_name: str, today: date) -> Column:
    """Return an aggregate counting dates after ``today``, or null if the column does not exist."""
    if col_name not in rows.columns:
        return F.lit(None).cast("long")
    return F.count_if(F.col(col_name).try_cast("date") > today)


def count_distinct_ids(rows: DataFrame, col_name: str) -> DataFrame:
    """Return one row with the exact distinct count as ``ids``. Null counts as a distinct value.

    Integers are packed into 64-bit bitmaps. Sequential IDs are clustered in the files, so map-side
    aggregation greatly reduces the shuffle size.
    """
    quoted_col = quoted(col_name)
    if not isinstance(rows.schema[col_name].dataType, IntegralType):
        return rows.select(quoted_col).distinct().agg(F.count("*").alias("ids"))
    bit_count = F.expr(
        f"nvl(bit_count(bit_or(shiftleft(1L, int({quoted_col} & 63)))), 1) AS seen"
    )
    return (
        rows.groupBy(F.expr(f"shiftright({quoted_col}, 6)"))
        .agg(bit_count)
        .agg(sum_or_zero("seen").alias("ids"))
    )


def quality_report(
    rows: DataFrame, today: date, id_column: str = "customer_id"
) -> DataFrame:
    """Return a single-row data quality summary of a table.

    ``duplicate_ids`` counts rows beyond the first for each ID, and is null if ``id_column`` is absent.
    The cell counts need no shuffle, so the IDs are shuffled separately, without those counters.
    """
    stats = rows.agg(
        F.count("*").alias("row_count"),
        missing_cells(rows).alias("missing_cells"),
        count_non_finite_cells(rows).alias("infinite_values"),
        negative_values(rows, "monetary_30d").alias("negative_monetary"),
        count_future_dates(rows, "signup_date", today).alias("future_signup_dates"),
        F.lit(None).cast("long").alias("ids"),
    )
    if id_column in rows.columns:
        combined_stats = stats.unionByName(
            count_distinct_ids(rows, id_column), allowMissingColumns=True
        )
        stats = combined_stats.selectExpr(
            *[f"max({name}) AS {name}" for name in combined_stats.columns]
        )
    return stats.select(
        "row_count",
        F.lit(len(rows.columns)).alias("column_count"),
        "missing_cells",
        F.expr("row_count - ids AS duplicate_ids"),
        "infinite_values",
        "negative_monetary",
        "future_signup_dates",
        F.lit(",".join(leakage_candidates(rows.columns))).alias(
            "target_leakage_candidates"
        ),
    )


def column_profile(rows: DataFrame) -> DataFrame:
    """Break down ``quality_report`` by column. Unusable and negative counts are null for non-numeric columns."""
    leakage_cols = leakage_candidates(rows.columns)

    def build_column_stats(field: StructField) -> Column:
        is_numeric = isinstance(field.dataType, NumericType)
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count_if(_is_missing_cell(field)).alias("missing_values"),
            (F.count_if(~is_finite(field.name)) if is_numeric else F.lit(None)).alias(
                "unusable_values"
            ),
            (negative_values(rows, field.name) if is_numeric else F.lit(None)).alias(
                "negative_values"
            ),
            F.lit(field.name in leakage_cols).alias("may_leak_label"),
        )

    return rows.agg(
        F.array(*map(build_column_stats, rows.schema)).alias("columns")
    ).select(F.inline("columns"))


def find_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return each duplicate key with its row count and whether its rows have conflicting values."""
    sort_key = nulls_last_sort_key([name for name in rows.columns if name != key])
    grouped = rows.select(F.col(key).alias("key_value"), sort_key.alias("row")).groupBy(
        "key_value"
    )
    return (
        grouped.agg(
            F.count("*").alias("copies"),
            (F.min("row") != F.max("row")).alias("conflicting"),
        )
        .filter("copies > 1")
        .selectExpr("key_value", "copies", "copies - 1 AS surplus_rows", "conflicting")
    )


def constraint_violations(
    rows: DataFrame, table: Table, customers: DataFrame
) -> DataFrame:
    """Count primary and foreign key violations, returning ``check_name`` and ``violations``.

    ``primary_key_null`` counts rows, while ``primary_key_duplicate`` counts distinct keys. ``foreign_key``
    counts rows that reference an unknown customer. As in SQL, a null foreign key is not a violation.
    """
    has_null_key = F.expr(" OR ".join(f"{name} IS NULL" for name in table.key))
    key_counts = rows.groupBy(*table.key).agg(F.count("*").alias("copies"))
    checks = key_counts.agg(
        sum_or_zero(F.when(has_null_key, F.col("copies"))).alias("primary_key_null"),
        F.count_if(~has_null_key & (F.col("copies") > 1)).alias(
            "primary_key_duplicate"
        ),
    ).unpivot([], None, "check_name", "violations")
    if not table.belongs_to_customer:
        return checks
    return checks.union(
        find_orphan_customer_ids(rows, customers).agg(
            F.lit("foreign_key"), sum_or_zero("row_count")
        )
    )
