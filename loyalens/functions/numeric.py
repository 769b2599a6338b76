"""Predicates and arithmetic for numeric columns that may contain null, NaN or infinity."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that dots, spaces and keywords are safe."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float) -> str:
    """Return SQL that evaluates to exactly this double. Spark would parse a bare ``0.65`` as a decimal."""
    return f"double('{float(value)!r}')"


def sum_sql(terms: Sequence[str]) -> str:
    """Build SQL that sums the terms as a balanced tree. Chaining hundreds of terms is too deep for Spark's parser."""
    if len(terms) == 1:
        return f"({terms[0]})"
    middle = len(terms) // 2
    return f"({sum_sql(terms[:middle])} + {sum_sql(terms[middle:])})"


def _finite_sql(name: str) -> str:
    # Spark orders NaN above infinity, so one comparison excludes both.
    return (
        f"({quoted(name)} IS NOT NULL AND abs(double({quoted(name)})) < double('inf'))"
    )


def is_finite(name: str) -> Column:
    """Return true unless the column is null, NaN or infinite. The result is never null."""
    return F.expr(_finite_sql(name))


def all_finite(columns: Iterable[str]) -> Column:
    return F.expr(" AND ".join(map(_finite_sql, columns)) or "true")


def finite_or_null(name: str) -> Column:
    """Cast the column to double, replacing NaN and infinities with null so that aggregates skip them."""
    return F.expr(f"IF({_finite_sql(name)}, double({quoted(name)}), NULL)")


def is_missing(name: str) -> Column:
    """Return true where a numeric column is null or NaN."""
    return F.expr(f"({quoted(name)} IS NULL OR isnan({quoted(name)}))")


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sum_or_zero(column: Column | str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))
