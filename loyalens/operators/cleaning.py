"""Cleaning for raw exports: deduplication by key and casting to the declared schema."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from loyalens.functions.numeric import all_finite, quoted
from loyalens.functions.times import to_utc_ntz, utc_now
from loyalens.schemas import CATEGORY_FEATURES, NUMERIC_FEATURES, Table


def nulls_last_sort_key(columns: Sequence[str]) -> Column:
    """Build a struct that contains ``columns`` and sorts by them in order, with nulls last."""
    fields = [
        f"isnull({quoted(name)}) AS _null_{n}, {quoted(name)}"
        for n, name in enumerate(columns)
    ]
    return F.expr(f"struct({', '.join(fields)})")


def dedupe_by_key(
    rows: DataFrame, /, key: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Keep the row that sorts first for each key, ordering by the non-key columns with nulls last.

    Exports do not indicate which version of a row is newer, so the tie-break is arbitrary but deterministic.
    Partial aggregation reduces a hot key to one row per task before the shuffle. ``aggregates`` are
    additional aggregate expressions computed per key.
    """
    value_cols = [name for name in rows.columns if name not in key]
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    deduped_df = rows.groupBy(*key).agg(
        F.min(nulls_last_sort_key(value_cols)).alias("_least"), *agg_exprs
    )
    output_cols = [
        quoted(name) if name in key else f"_least.{quoted(name)}"
        for name in rows.columns
    ]
    return deduped_df.selectExpr(*output_cols, *aggregates)


def dedupe_customers(customers: DataFrame) -> DataFrame:
    return dedupe_by_key(customers, ["customer_id"])


def dedupe_facts(facts: DataFrame, table: Table) -> DataFrame:
    """Deduplicate a large fact table like ``dedupe_by_key``, using a window rank, which is cheaper at this scale.

    Spark applies the rank limit in every task before the shuffle, so heavily duplicated keys do not cause skew.
    """
    sort_cols = [
        F.asc_nulls_last(name) for name in facts.columns if name not in table.key
    ]
    rank = F.row_number().over(Window.partitionBy(*table.key).orderBy(*sort_cols))
    return facts.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def dedupe_with_versions(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Apply ``dedupe_by_key`` and add each key's row count (``copies``) and distinct row count (``versions``)."""
    versions = rows.groupBy(*rows.columns).agg(F.count("*").alias("_rows"))
    return dedupe_by_key(
        versions, key, copies=F.sum("_rows"), versions=F.count("*")
    ).drop("_rows")


def normalize_types(
    rows: DataFrame, schema: StructType, errors_col: str | None = None
) -> DataFrame:
    """Select and cast columns to match ``schema``. Values that cannot be cast become null.

    ``errors_col`` names an extra column that maps each column whose cast failed to its original value as a string,
    or is null if none failed. Empty strings count as missing values, not cast failures.
    """
    missing_cols = [name for name in schema.fieldNames() if name not in rows.columns]
    if missing_cols:
        raise ValueError(
            f"The input lacks the columns {missing_cols}; it has {rows.columns}."
        )

    def cast_field(field: StructField) -> Column:
        value = F.col(quoted(field.name))
        if isinstance(field.dataType, IntegralType) and isinstance(
            rows.schema[field.name].dataType, StringType
        ):
            # pandas exports an integer column that has missing values as 1.0, 2.0, ...
            value = F.regexp_replace(value, r"\.0\z", "")
        return value.try_cast(field.dataType).alias(field.name)

    def cast_error(field: StructField) -> Column:
        text = F.col(quoted(field.name)).cast("string")
        return F.when(
            F.isnull(cast_field(field)) & (text != ""),
            F.struct(F.lit(field.name), text),
        )

    if errors_col is None:
        return rows.select(*map(cast_field, schema))
    errors = [cast_error(field) for field in schema]
    error_map = F.when(
        F.isnotnull(F.coalesce(*errors)),
        F.map_from_entries(F.array_compact(F.array(*errors))),
    )
    return rows.select(*map(cast_field, schema), error_map.alias(errors_col))


def filter_finite_features(rows: DataFrame) -> DataFrame:
    """Keep rows whose numeric features are all finite, the only requirement for segmentation."""
    return rows.where(all_finite(NUMERIC_FEATURES))


def complete_rows(rows: DataFrame) -> DataFrame:
    """Keep rows that a churn or revenue model can use: finite numeric and non-null categorical features."""
    return filter_finite_features(rows).where(
        " AND ".join(f"{name} IS NOT NULL" for name in CATEGORY_FEATURES)
    )


def with_run_timestamp(
    rows: DataFrame, name: str, now: datetime | None = None
) -> DataFrame:
    """Add the run timestamp as a literal, so it is identical across outputs and task retries."""
    return rows.withColumn(name, to_utc_ntz(now or utc_now()))
